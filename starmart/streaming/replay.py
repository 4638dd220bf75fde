"""Replays stored data through a streaming job, to backfill it or validate it against batch results.

The data is split into chunks that each span all dates, so every chunk is late data relative to the previous ones.
The job is stopped after each chunk and restarted from its checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from starmart.sources.archive import restore_logs
from starmart.sources.files import stream_lines
from starmart.storage.paths import SharedPath
from starmart.storage.scratch import create_scratch_folder, writing_unsorted
from starmart.streaming.jobs import StreamJob


def replay_table(job: StreamJob, df: DataFrame, num_chunks: int = 3) -> None:
    """Replay ``df`` through ``job`` as a stream of Parquet files."""
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark, "replay")
    pending_dir = scratch_dir / "waiting"
    input_dir = scratch_dir / "inbox"
    chunked_df = df.withColumn("wave", monotonically_increasing_id() % num_chunks)
    with writing_unsorted(spark, num_chunks):
        chunked_df.write.partitionBy("wave").parquet(str(pending_dir))
    input_dir.make_folder()
    stream_df = spark.readStream.schema(df.schema).parquet(
        str(input_dir), recursiveFileLookup=True
    )
    for chunk in (name for name in pending_dir.names() if name.startswith("wave=")):
        (pending_dir / chunk).rename_to(input_dir / chunk)
        job.catch_up(stream_df)


def replay_logs(
    job: StreamJob, lines_df: DataFrame, input_dir: SharedPath, num_chunks: int = 3
) -> None:
    """Replay archived log lines through ``job`` as a stream of JSON files written to ``input_dir``."""
    for chunk in range(num_chunks):
        restore_logs(
            lines_df.filter(pmod(xxhash64("file_path"), lit(num_chunks)) == chunk),
            input_dir,
        )
        job.catch_up(stream_lines(input_dir.spark, f"{input_dir}/"))
