from __future__ import annotations

import pytest

from tests.support import to_multiset, settings, table
from vaultwright.operators import joins


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0 and some keys are null."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 <> 1 THEN id % 5000 END AS key"
    )
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "md5(string(id)) AS payload", key_expr
    )


@pytest.mark.parametrize("join", [joins.look_up, joins.join_metadata])
def test_skew_join_optimization_applies_when_right_side_is_aggregated(
    skewed, capsys, join
):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(skew_join_conf):
        joined_df = join(skewed, skewed.groupBy("key").count(), ["key"], "left")
        assert len(joined_df.collect()) == 30_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_group_totals_match_window_aggregate(skewed):
    result_df = joins.with_group_totals(skewed, ["key"], "count(*) AS size")
    assert to_multiset(result_df) == to_multiset(
        skewed.selectExpr("*", "count(*) OVER (PARTITION BY key)")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "limit", ["10m", "100k", "-1"], ids=["broadcast", "too large", "switched off"]
)
def test_metadata_join_result_is_independent_of_broadcast_threshold(
    spark, skewed, how, limit
):
    metadata_df = spark.range(30_000).selectExpr(
        "IF(id < 8000, id % 4000, -id) AS key", "id AS load"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": limit}):
        result = to_multiset(
            joins.join_metadata(skewed, metadata_df, ["key"], how).select(
                "key", "payload", "load"
            )
        )
    assert result == to_multiset(skewed.join(metadata_df, "key", how))


def test_prefilter_keeps_all_batch_keys_with_few_false_positives(spark):
    stored_df = spark.range(200_000).selectExpr(
        "array(string(nullif(id, 0))) AS key", "id % 2 AS source"
    )
    batch_df = stored_df.where("key[0] IS NULL OR key[0] LIKE '%00'")
    filtered_rows = to_multiset(
        joins.prefilter_by_batch_keys(stored_df, batch_df, ["key", "source"])
    )
    assert (
        not to_multiset(batch_df) - filtered_rows
        and filtered_rows.total() < 2 * batch_df.count()
    )
