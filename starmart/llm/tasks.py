"""Helpers for running this package's array code on executors in size-limited batches of text."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from starmart.llm.arrays import run_start_mask
from starmart.llm.columns import text_bytes
from starmart.storage.scratch import create_scratch_folder

# Small enough for the working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18

_ARCHIVE = "starmart-tasks.zip"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20
_BYTES_PER_ROW = 256
_setup_lock = threading.Lock()


def prepare(spark: SparkSession) -> None:
    """Ship the library to the executors, and limit Arrow batches to 2 MB unless the session already sets a limit."""
    with _setup_lock:
        if spark.conf.get(_BATCH_SETTING, None) is None:
            spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
        if not any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
            archive = create_scratch_folder(spark, "code") / _ARCHIVE
            archive.write_new_bytes(_build_library_zip())
            spark.sparkContext.addPyFile(archive.uri())


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``slice_bytes`` each. A text is never split, regardless of its length."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    starts = np.flatnonzero(
        run_start_mask((np.cumsum(row_sizes) - row_sizes) // slice_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. Other columns stay in the JVM."""
    prepare(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]).cast(arrow_type)
            for row_slice in iter_slices(texts, slice_bytes)
        ]
        # Workers are reused, and Arrow would otherwise retain its peak memory allocation for their lifetime.
        pa.default_memory_pool().release_unused()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not inline it into a filter and evaluate it twice.
    return arrow_udf(process_batch, result_type).asNondeterministic()(text_bytes())


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields each batch's columns as arrays or lists in ``schema`` order."""
    prepare(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _build_library_zip() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()
