"""Command-line interface with one subcommand per job and options derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from vaultwright.plans import (
    catalog,
    loadconfig,
    marts,
    metadata,
    semantic,
    typed_vault,
    vault,
)
from vaultwright.registry import all_queries
from vaultwright.session import build_session
from vaultwright.sources.stored import StoredTable
from vaultwright.streaming.catalog import maintain_catalog
from vaultwright.streaming.landing import maintain_landing_monitor
from vaultwright.streaming.revenue import maintain_daily_revenue
from vaultwright.streaming.runner import TriggerConfig
from vaultwright.streaming.vault import (
    maintain_customer_hub,
    maintain_customer_satellite,
    maintain_order_links,
)


def run_query(
    spark: SparkSession, data_dir: str, name: str, target: str | None = None
) -> DataFrame:
    """Run a registered query, writing the result to ``<target>/<name>`` if a target is given."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"unknown query {name!r}; choose from {', '.join(queries)}")
    result = queries[name](spark, data_dir)
    return StoredTable(spark, f"{target}/{name}").replace(result) if target else result


JOBS: dict[str, Callable[..., DataFrame]] = {
    "query": run_query,
    "sync-sources": catalog.sync_sources,
    "sync-rules": catalog.sync_rules,
    "sync-vault-config": loadconfig.sync_vault_config,
    "refresh-metadata": metadata.refresh_metadata,
    "patch-catalog": catalog.patch_catalog,
    "export-catalog": catalog.export_catalog,
    "import-config": loadconfig.import_config,
    "import-config-files": loadconfig.import_config_files,
    "validate-stage": vault.validate_stage,
    "load-vault": vault.load_vault,
    "load-typed-vault": typed_vault.load_typed_vault,
    "build-access-layer": vault.build_access_layer,
    "build-customer-dimension": marts.build_customer_dimension,
    "build-point-in-time": marts.build_point_in_time,
    "build-line-bridge": marts.build_line_bridge,
    "build-typed-revenue": marts.build_typed_revenue,
    "build-staged-revenue": marts.build_staged_revenue,
    "merge-revenue": marts.merge_revenue,
    "stream-customer-hub": maintain_customer_hub,
    "stream-order-links": maintain_order_links,
    "stream-customer-satellite": maintain_customer_satellite,
    "stream-catalog": maintain_catalog,
    "stream-daily-revenue": maintain_daily_revenue,
    "stream-landing-monitor": maintain_landing_monitor,
    "sql": semantic.run_sql,
    "verified-query": semantic.run_verified_query,
    "metrics": semantic.run_metrics,
    "ask": semantic.ask,
    "chat": semantic.chat,
    "replay-log": semantic.replay_log,
    "answer-log": semantic.answer_log,
}

# Option parsers, keyed by the leading type name in the parameter's annotation.
_OPTION_TYPES = {
    "str": str,
    "int": int,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
    "Sequence": lambda text: text.split(","),
    "Mapping": lambda text: json.loads(text, parse_float=Decimal),
}


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if name == "pace":
            _add_options(parser, TriggerConfig)
        elif name != "spark":
            required = parameter.default is parameter.empty
            parser.add_argument(
                "--" + name.replace("_", "-"),
                type=_OPTION_TYPES[re.match(r"\w+", parameter.annotation)[0]],
                required=required,
                default=None if required else parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vaultwright", description="Metadata-driven warehousing on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for command, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            command, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print (default: 20)"
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("command")]
    rows_to_show = options.pop("show")
    if "pace" in inspect.signature(job).parameters:
        options["pace"] = TriggerConfig(
            *(options.pop(field.name) for field in fields(TriggerConfig))
        )
    job(build_session(), **options).show(rows_to_show, truncate=80)
