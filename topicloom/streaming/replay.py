"""Replay a stored table through a streaming job, for example to run a backfill."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from topicloom.runtime import new_scratch_path, ensure_min_partitions
from topicloom.sources import files

StreamingJob = Callable[[DataFrame], Sequence[DataStreamWriter]]


def run_available(writers: Sequence[DataStreamWriter]) -> None:
    """Run a job's writers until all available data is processed, then stop the queries."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_as_stream(
    table: DataFrame,
    job: StreamingJob,
    num_chunks: int = 3,
    batch_bytes: int = 8 * 2**30,
) -> None:
    """Split the table into chunks and stream them to the job, not ordered by time or key.

    The job is restarted for each chunk and resumes from its checkpoint. A large chunk is read
    in multiple micro-batches of about ``batch_bytes``.
    """
    spark = table.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    chunk_col = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(num_chunks))
    chunked_df = ensure_min_partitions(table).withColumn("delivery", chunk_col)
    chunked_df.write.partitionBy("delivery").parquet(f"{scratch_dir}/waiting")
    chunk_ids = files.list_partition_numbers(
        spark, f"{scratch_dir}/waiting", "delivery"
    )
    if not chunk_ids:
        # Trigger one batch even for an empty table, so that the job publishes its empty result.
        table.write.parquet(f"{scratch_dir}/waiting/delivery=0")

    files.make_dirs(spark, f"{scratch_dir}/inbox")
    reader = spark.readStream.schema(table.schema)
    reader = reader.options(recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes)
    for chunk_id in chunk_ids or [0]:
        files.rename(
            spark,
            f"{scratch_dir}/waiting/delivery={chunk_id}",
            f"{scratch_dir}/inbox/{chunk_id}",
        )
        run_available(job(reader.parquet(f"{scratch_dir}/inbox")))
