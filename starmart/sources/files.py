"""Recursive readers for the files under a storage prefix.

As in an object store, a prefix is a literal string and may end mid-name: ``logs/2020-03-2`` matches ten days
of files. A large log may be split into ``<name>``, ``<name>.segment-000001`` and so on; the segments are read
as a single logical file ``<name>``.

Only marker and temporary files, such as ``_SUCCESS``, are ignored. Spark's readers also skip every other name
that starts with ``_`` or ``.``, so these hidden files are listed separately and read from temporary copies.
"""

import json
import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    instr,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from starmart.functions.text import is_blank
from starmart.operators.frames import estimate_size_bytes
from starmart.storage.paths import SharedPath, escape_glob
from starmart.storage.scratch import create_scratch_folder

SEGMENT_FORMAT = "%s.segment-%06d"
# Marker, metadata and temporary files that writers and file browsers create alongside the data.
MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.DS_Store|\.draft-\w+|\..*\.(crc|tmp)"
)

_SEGMENT_SUFFIX = r"\.segment-([0-9]+)$"
_SPLIT_KEY = ["file_path", "segment", "split_start"]
_DOCUMENT_BYTES_PER_TASK = 512 << 10


class MissingSourceError(FileNotFoundError):
    """Raised when a prefix matches no files or folders, usually because of a typo."""


def require_source(spark: SparkSession, prefix: str) -> None:
    """Raise ``MissingSourceError`` if ``prefix`` matches no file or folder. The readers return no rows instead."""
    if not _list_root_paths(spark, prefix):
        raise MissingSourceError(f"nothing lies under {prefix}")


def get_source_size_bytes(spark: SparkSession, prefix: str) -> int:
    """Return the total size of the files under ``prefix``."""
    return sum(root.total_bytes() for root in _list_root_paths(spark, prefix))


def read_lines(spark: SparkSession, prefix: str) -> DataFrame:
    """Read the files under ``prefix`` as one ``raw_record`` per line, with its file, segment and split offset."""
    return _select_line_records(_scan_prefix(spark, prefix, "text"))


def read_lines_from_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Like ``read_lines``, but read an explicit list of physical files."""
    visible_df = _scan(
        spark, [escape_glob(file) for file in files if not _is_hidden(file)], "text"
    )
    return _select_line_records(
        _union_hidden_files(
            spark, visible_df, [file for file in files if _is_hidden(file)], "text"
        )
    )


def stream_lines(
    spark: SparkSession, prefix: str, max_files_per_batch: int = 100_000
) -> DataFrame:
    """Like ``read_lines``, but stream files as they arrive under ``prefix``.

    Streams skip names that start with ``_`` or ``.``. Those files are left for an incremental file load to process.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    return _select_line_records(
        _with_paths(reader.text(_prefix_to_glob(prefix), recursiveFileLookup=True))
    )


def read_documents(spark: SparkSession, prefix: str) -> DataFrame:
    """Read one ``raw_record`` per non-empty file under ``prefix``, with its ``file_path`` and a ``line_no`` of 1."""
    files_df = _scan_prefix(spark, prefix, "binaryFile")
    documents_df = files_df.selectExpr(
        "stored_path AS file_path", "1L AS line_no", "string(content) AS raw_record"
    )
    # By default each task gets only a few dozen of these small files, so scheduling overhead would dominate.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(files_df) // _DOCUMENT_BYTES_PER_TASK,
    )
    return documents_df.coalesce(num_partitions)


def list_files(spark: SparkSession, prefix: str) -> DataFrame:
    """List the ``file_path`` and ``stored_path`` of each non-empty file or segment. Only hidden files are opened."""
    return _scan_prefix(spark, prefix, "binaryFile").select("file_path", "stored_path")


def with_read_order(records: DataFrame) -> DataFrame:
    """Add the ``read_order`` column used by ``with_line_numbers``. Call this immediately after the read."""
    if "line_no" in records.columns:
        return records
    return records.withColumn("read_order", monotonically_increasing_id())


def with_line_numbers(subset_df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to a subset of ``all_lines_df``, which must be materialized with ``read_order``.

    Spark reads a large file in independent splits and does not number lines. A line's number is its offset
    within its split plus the line count of the file's earlier splits, which avoids processing a file in one task.
    """
    if "line_no" in subset_df.columns:
        return subset_df
    splits_df = all_lines_df.groupBy(*_SPLIT_KEY).agg(
        count("*").alias("lines"), F.min("read_order").alias("first")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("segment", "split_start")
    )
    offsets_df = splits_df.select(
        *_SPLIT_KEY,
        (cumulative_lines - col("lines") - col("first") + 1).alias("_shift"),
    )
    return (
        subset_df.join(offsets_df, _SPLIT_KEY)
        .withColumn("line_no", col("read_order") + col("_shift"))
        .drop("_shift")
    )


def measure_files(records: DataFrame) -> DataFrame:
    """Return the count and UTF-8 byte size of non-blank records per file, omitting files that have none."""
    return (
        records.filter(~is_blank("raw_record"))
        .groupBy("file_path")
        .agg(
            count("*").alias("record_count"),
            F.sum(octet_length("raw_record")).alias("byte_count"),
        )
    )


def relative_path(root: SharedPath) -> Column:
    """Return ``file_path`` relative to ``root``."""
    root_prefix = unquote(urlsplit(root.uri()).path).rstrip("/") + "/"
    return substr(
        "file_path", instr("file_path", root_prefix) + len(root_prefix)
    ).alias("file_path")


def _prefix_to_glob(prefix: str) -> str:
    return escape_glob(prefix) + ("" if prefix.endswith("/") else "*")


def _basename(path: str | SharedPath) -> str:
    return str(path).rpartition("/")[2]


def _is_hidden(path: str | SharedPath) -> bool:
    return _basename(path).startswith(("_", "."))


def _list_root_paths(spark: SparkSession, prefix: str) -> list[SharedPath]:
    matches = SharedPath(spark, _prefix_to_glob(prefix)).matches()
    return [
        SharedPath(spark, path)
        for path in matches
        if not MARKER_FILE_PATTERN.fullmatch(_basename(path))
    ]


def _scan_prefix(spark: SparkSession, prefix: str, file_format: str) -> DataFrame:
    roots = _list_root_paths(spark, prefix)
    visible_df = _scan(
        spark,
        [escape_glob(root) for root in roots if not _is_hidden(root)],
        file_format,
    )
    # Equal byte totals mean the scan covers all the data, so the common case skips listing hidden files.
    is_scan_complete = (estimate_size_bytes(visible_df) if visible_df else 0) == sum(
        root.total_bytes() for root in roots
    )
    hidden_files = (
        []
        if is_scan_complete
        else [file for root in roots for file in _iter_hidden_files(root)]
    )
    return _union_hidden_files(spark, visible_df, hidden_files, file_format)


def _iter_hidden_files(root: SharedPath) -> Iterator[str]:
    """Yield the data files with a hidden path component at or below ``root``, in breadth-first order."""
    pattern = escape_glob(root)
    root_name_offset = len(str(root)) - len(_basename(root))
    while paths := SharedPath(root.spark, pattern).matches():
        for path in paths:
            components = path[root_name_offset:].split("/")
            is_hidden_data = any(map(_is_hidden, components)) and not any(
                map(MARKER_FILE_PATTERN.fullmatch, components)
            )
            if is_hidden_data and not SharedPath(root.spark, path).is_folder():
                yield path
        pattern += "/*"


def _scan(
    spark: SparkSession, patterns: Sequence[str], file_format: str
) -> DataFrame | None:
    return (
        spark.read.format(file_format).load(patterns, recursiveFileLookup=True)
        if patterns
        else None
    )


def _union_hidden_files(
    spark: SparkSession,
    visible_df: DataFrame | None,
    hidden_files: Sequence[str],
    file_format: str,
) -> DataFrame:
    """Union ``visible_df`` with the rows of ``hidden_files``, read from visible copies, and add path columns."""
    if visible_df and not hidden_files:
        return _with_paths(visible_df)
    scratch_folder = create_scratch_folder(spark, "unhidden")
    # Preserve the file extension, which Spark uses to detect the compression codec.
    paths_by_copy_name = {
        f"{index}.{re.search('[a-z0-9]*$', file)[0]}": file
        for index, file in enumerate(hidden_files)
    }
    for copy_name, file in paths_by_copy_name.items():
        SharedPath(spark, file).copy_to(scratch_folder / copy_name)
    original_path = from_json(
        lit(json.dumps(paths_by_copy_name)), "map<string, string>"
    )[col("_metadata.file_name")]
    hidden_df = _with_paths(
        _scan(spark, [escape_glob(scratch_folder)], file_format), original_path
    )
    return _with_paths(visible_df).union(hidden_df) if visible_df else hidden_df


def _select_line_records(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "file_path", "segment", "split_start", "value AS raw_record"
    )


def _with_paths(df: DataFrame, stored_path: Column | None = None) -> DataFrame:
    """Add each row's ``stored_path``, the ``file_path`` and ``segment`` parsed from it, and its ``split_start``.

    This runs for every line, so URL decoding and regex matching are guarded by cheap checks that most paths fail.
    """
    # Spark reports a percent-encoded URI in which "+" is a literal plus sign, not a space.
    uri = col("_metadata.file_path")
    stored_col = col("stored_path")
    decoded_uri = when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)
    is_segment = stored_col.contains(".segment-") & stored_col.rlike(_SEGMENT_SUFFIX)
    return df.withColumn(
        "stored_path", decoded_uri if stored_path is None else stored_path
    ).withColumns(
        {
            "file_path": when(
                is_segment, regexp_replace(stored_col, _SEGMENT_SUFFIX, "")
            ).otherwise(stored_col),
            "segment": when(
                is_segment, regexp_extract(stored_col, _SEGMENT_SUFFIX, 1).cast("int")
            ).otherwise(0),
            "split_start": col("_metadata.file_block_start"),
        }
    )
