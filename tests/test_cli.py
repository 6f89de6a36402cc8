from __future__ import annotations

import pytest

from tests.support import assert_matches_expected_sql
from vaultwright.cli import JOBS, main
from vaultwright.sources.stored import StoredTable


@pytest.mark.parametrize("command", JOBS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and "--show" in capsys.readouterr().out


def test_query_writes_result_to_target(spark, tangled, target):
    main(
        ["query", "--name", "revenue_growth", "--data-dir", tangled, "--target", target]
    )
    assert_matches_expected_sql(
        StoredTable(spark, f"{target}/revenue_growth").read(), "revenue_growth", tangled
    )


def test_sql_accepts_json_arguments(tangled, capsys):
    main(
        [
            "sql",
            "--data-dir",
            tangled,
            "--statement",
            "SELECT typeof(:rate)",
            "--arguments",
            '{"rate": 1.50}',
        ]
    )
    assert "decimal(3,2)" in capsys.readouterr().out


def test_stream_accepts_files_per_batch_option(tangled, target, capsys):
    main(
        [
            "stream-daily-revenue",
            "--data-dir",
            tangled,
            "--target",
            target,
            "--files-per-batch",
            "1",
        ]
    )
    assert "late_revenue" in capsys.readouterr().out
