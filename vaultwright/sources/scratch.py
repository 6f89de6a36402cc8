"""Intermediate results in the folder that all executors share, ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast

from vaultwright.functions.sql import exprs, quoted
from vaultwright.session import get_shuffle_partitions, estimate_task_count
from vaultwright.sources import files

_BYTES_PER_FIELD = 8
_SPLIT_BYTES = 8 * 1024**2
_MERGED_BYTES = 16 * 1024**2
_ROWS_PER_PARTITION = 400_000
_OPEN_FILES = 8

_settings_lock = threading.Lock()
_saved_settings: WeakKeyDictionary[SparkSession, dict[str, list[str | None]]] = (
    WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. Configuring it is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vaultwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/work-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint that survives executor loss.

    A plain checkpoint retains the original plan's statistics and constraints. In a loop, every
    self-join then squares the size estimate until planning takes minutes, and stale constraints
    can break a later union. The DataFrame is rebuilt from the checkpointed RDD to discard both.
    """
    spark = frame.sparkSession
    get_checkpoint_dir(spark)
    checkpointed_jdf = frame.checkpoint()._jdf
    rdd = checkpointed_jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            rdd, checkpointed_jdf.schema(), False
        ),
        spark,
    )


@contextmanager
def parked(frame: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame as temporary Parquet files, much smaller than a checkpoint, and delete them on exit.

    The ``partition_by`` columns enable partition pruning and should have low cardinality.
    """
    spark = frame.sparkSession
    scratch_dir = new_scratch_path(spark)
    # With one concurrent writer per partition, tasks can skip sorting by the partition columns.
    with _override_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", lambda: _OPEN_FILES
    ):
        frame.write.format("parquet").option("compression", "zstd").partitionBy(
            *partition_by
        ).save(scratch_dir)
    try:
        yield spark.read.schema(frame.schema).parquet(scratch_dir)
    finally:
        file_system, hadoop_path = files.locate(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Cap the input split size for jobs that run within the context.

    A task that shuffles to many partitions buffers all its rows uncompressed, and staged payloads expand to
    many times their Parquet size. A smaller configured split size is preserved. Contexts in
    different threads may overlap; the last one to exit restores the original setting.
    """
    with _cap_byte_setting(spark, "spark.sql.files.maxPartitionBytes", _SPLIT_BYTES):
        yield


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Apply ``small_splits`` and give shuffles within the context enough partitions for ``rows`` rows.

    AQE coalesces partitions but never adds any, so join tasks would otherwise grow with the
    input. Unlike ``repartition``, this still allows broadcast joins and skew join optimization.
    """
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

    def get_partition_count() -> int:
        configured_count = int(
            spark.conf.get(initial_partitions_key, None)
            or get_shuffle_partitions(spark)
        )
        return max(
            configured_count, estimate_task_count(spark, rows, _ROWS_PER_PARTITION)
        )

    with (
        small_splits(spark),
        _cap_byte_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", _MERGED_BYTES
        ),
        _override_setting(spark, initial_partitions_key, get_partition_count),
    ):
        yield


def _cap_byte_setting(
    spark: SparkSession, name: str, max_bytes: int
) -> AbstractContextManager[None]:
    return _override_setting(
        spark, name, lambda: min(_get_byte_setting(spark, name), max_bytes)
    )


@contextmanager
def _override_setting(
    spark: SparkSession, name: str, value: Callable[[], int]
) -> Iterator[None]:
    with _settings_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value())
        saved_values = _saved_settings.setdefault(spark, {}).setdefault(name, [])
        saved_values.append(previous_value)
    try:
        yield
    finally:
        with _settings_lock:
            original_value = saved_values.pop()
            if not saved_values:
                if original_value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


@dataclass(frozen=True)
class MeasuredCheckpoint:
    """A checkpointed DataFrame and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    marked_rows: int
    fits_broadcast: bool

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if its measured size is within the broadcast threshold."""
        return broadcast(self.frame) if self.fits_broadcast else self.frame


def measure(frame: DataFrame, marked: str = "false") -> MeasuredCheckpoint:
    """Checkpoint a DataFrame, collecting its row count, byte size and number of rows matching ``marked``."""
    row_size_expr = " + ".join(
        f"coalesce(octet_length(string({quoted(name)})), 0L) + {_BYTES_PER_FIELD}"
        for name in frame.columns
    )
    metric_exprs = exprs(
        "count(*) AS rows",
        f"count_if({marked}) AS marked",
        f"sum({row_size_expr}) AS size",
    )
    observation = Observation()
    checkpointed_df = checkpoint(frame.observe(observation, *metric_exprs))
    metrics = observation.get
    fits_broadcast = (metrics["size"] or 0) <= _get_byte_setting(
        frame.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return MeasuredCheckpoint(
        checkpointed_df, metrics["rows"], metrics["marked"], fits_broadcast
    )


def _get_byte_setting(spark: SparkSession, name: str) -> int:
    setting = spark.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
