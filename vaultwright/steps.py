"""Run job steps concurrently, and skip completed steps after a restart."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar
from urllib.parse import quote, unquote

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from vaultwright.sources import files

Result = TypeVar("Result")

_MAX_CONCURRENT_STEPS = 8


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently to use otherwise idle cores.

    Wait for all steps to finish, then return their results or raise the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@dataclass(frozen=True)
class RunLog:
    """Tracks completed steps with marker files, so that a restart skips them."""

    spark: SparkSession
    folder: str

    def finished(self) -> set[str]:
        markers = files.list_names(self.spark, self.folder)
        return {unquote(marker.removesuffix(".done")) for marker in markers}

    def record(self, step_name: str) -> None:
        files.touch(self.spark, f"{self.folder}/{quote(step_name, safe='')}.done")

    def run_once(self, step_name: str, step: Callable[[], object]) -> None:
        if step_name not in self.finished():
            step()
            self.record(step_name)
