"""Exactly-once micro-batch sinks.

Each micro-batch writes into its own ``batch_id=<n>`` partition with dynamic
overwrite, so a batch replayed after a failure replaces its own output
instead of appending a second copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

PARTITIONS = "spark.sql.shuffle.partitions"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").format(fmt).save(path))


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, processing_time: str = "5 minutes", stateful: bool = False) -> StreamingQuery:
    """Start a stream that gives each micro-batch to ``write``: once over the
    available input, or every ``processing_time`` until stopped.

    Every shuffle partition of a ``stateful`` stream writes state files in
    every batch, however few its rows, so such a stream gets no more than two
    partitions per core.  A stream that restarts keeps the number it began with.
    """
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    spark = stream.sparkSession
    partitions = spark.conf.get(PARTITIONS)
    if stateful:
        spark.conf.set(PARTITIONS, str(min(int(partitions), max(16, 2 * spark.sparkContext.defaultParallelism))))
    try:
        return writer.trigger(**trigger).start()  # The stream copies the settings when it starts.
    finally:
        spark.conf.set(PARTITIONS, partitions)
