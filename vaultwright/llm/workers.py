"""Helpers for running Python functions over Arrow batches of text, with memory bounded by the slice size."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vaultwright.functions.sql import quoted
from vaultwright.sources import files
from vaultwright.sources.scratch import new_scratch_path

SLICE_LENGTH = 2**20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
    path = f"{new_scratch_path(spark)}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def sanitize_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(quoted(column)).cast("string")), lit(""))


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def add_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is wrapped in a generator (``explode``) to stop the optimizer from re-evaluating it
    for every field and filter that references it.
    """
    temp_col = temp_column_name("fields")
    with_struct = df.withColumn(temp_col, explode(array(struct)))
    field_names = with_struct.schema[temp_col].dataType.fieldNames()
    return with_struct.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def iter_batch_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or list array into row slices of at most ``SLICE_LENGTH`` bytes or elements, plus one row."""
    sizes = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )(values).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_LENGTH
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def compute_fields(
    df: DataFrame,
    input_col: str | Column,
    func: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each slice of ``input_col`` and add the columns it returns, in ``schema`` order.

    ``input_col`` is the name of a text column, or a string or array expression that is never null.
    """
    distribute_package(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for batch_slice in iter_batch_slices(values):
                columns = zip(func(values[batch_slice]), fields, strict=True)
                arrays = [_as_array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    udf_input = sanitize_text(input_col) if isinstance(input_col, str) else input_col
    return add_struct_fields(df, arrow_udf(process_slices, result_type)(udf_input))


def _as_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each batch's columns in ``schema`` order."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                _as_array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    is_large_type = texts.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large_type else np.int32,
        texts.offset + len(texts) + 1,
    )
    offsets = offsets[texts.offset :]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, np.cumsum([0, *map(len, texts)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
