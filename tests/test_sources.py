from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.support import to_multiset, settings, table
from vaultwright.sources.json_records import (
    conform_records,
    parse_records,
    read_records,
)
from vaultwright.sources.scratch import measure, new_scratch_path, get_checkpoint_dir


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark)
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("limit, fits", [("1MB", True), ("100k", False), ("-1", False)])
def test_measure_compares_size_to_broadcast_threshold(spark, limit, fits):
    with settings({"spark.sql.autoBroadcastJoinThreshold": limit}):
        stats = measure(
            spark.range(200).selectExpr("id", "repeat('x', 1000) AS text"),
            marked="id < 7",
        )
    assert (stats.rows, stats.marked_rows, stats.fits_broadcast) == (200, 7, fits)


def test_parse_records_requires_single_complete_array_of_objects():
    valid = ["[]", " [ {} ]\n", '[{"a": "]"}]']
    # Synthetic response bodies that are intentionally invalid.
    invalid = [
        None,
        "",
        "null",
        "{}",
        "[{}",
        "[{}]]",
        "[{}] x",
        "[{}][{}]",
        "[{},]",
        "[{}, null]",
        '[{}, ""]',
    ]
    invalid += [
        "[[]]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[], "seal": "x"}',
        '[], "more": []',
    ]
    bodies_df = table("body string", [(body,) for body in valid + invalid])
    assert to_multiset(
        bodies_df.where(parse_records("body").isNotNull())
    ) == to_multiset((body,) for body in valid)


def test_conform_records_uppercases_keys_and_keeps_last_duplicate():
    body = r"""[{"name": "a", "NAME": null, "Note": "xé"},
                {"NAME": 1, "name": {"k": [1, true]}, "note": null}, {}]"""
    records_df = table("body string", [(body,)]).select(
        parse_records("body").alias("records")
    )
    result = conform_records(
        records_df.selectExpr("explode(records) AS record"), "record", ["NAME", "OTHER"]
    )
    assert result.columns == ["NAME", "OTHER", "EXTRA_FIELDS"]
    assert to_multiset(result) == to_multiset(
        [
            (None, None, {"NOTE": "xé"}),
            ('{"k":[1,true]}', None, {"NOTE": None}),
            (None, None, {}),
        ]
    )


def test_read_records_loads_json_and_reports_malformed_file(spark, tmp_path):
    (tmp_path / "one.json").write_text('[{"name": "a"},\n {"name": "b"}]')
    (tmp_path / "two.json").write_text("[]")
    assert to_multiset(read_records(spark, str(tmp_path), ["NAME"])) == to_multiset(
        [("a", {}), ("b", {})]
    )

    (tmp_path / "cut_off.json").write_text('[{"name": ')
    with pytest.raises(Exception, match="cut_off.json"):
        read_records(spark, str(tmp_path), ["NAME"]).collect()


def test_parse_records_preserves_numeric_literals():
    body = r"""[{"a": 12345678901234567890.12, "b": 1e400, "c": 1.10, "d": [-0.50, 7, {"e": 2E-3}],
                 "f": "say \"1.50, \\", "g": 12345678901234567890123, "h": true}]"""
    # The last four bodies are intentionally malformed.
    bodies = [body, '[{"a": 01.5}]', '[{"a": 1.}]', "[{1.5: 2}]", '[{"a": 1.5}] 2.5,']
    parsed, *malformed = (
        table("body string", [(body,) for body in bodies])
        .select(parse_records("body"))
        .collect()
    )
    numbers = {
        "a": "12345678901234567890.12",
        "b": "1e400",
        "c": "1.10",
        "d": '[-0.50,7,{"e":2E-3}]',
    }
    assert parsed[0] == [
        numbers | {"f": 'say "1.50, \\', "g": "12345678901234567890123", "h": "true"}
    ]
    assert malformed == [(None,)] * 4
