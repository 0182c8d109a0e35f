"""Streaming collector: landed feed pages to snapshot files.

Pages are consumed in landing order.  Every micro-batch (1) quarantines
null or undecodable payloads, (2) adds its distinct pages to a page store
partitioned by area, and (3) rebuilds the snapshot files of the polls it
touched from all stored pages of those polls, replacing just those files.
A page that lands late therefore ends up in its poll's file, a redelivered
page adds nothing, and a replayed batch rewrites the same output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timeparse import instant_to_local, minute_key_text
from ..sources import feed as FD
from ..sources import snapshots as SN
from .sinks import run_batches, write_batch


def collect_batch(batch: DataFrame, batch_id: int, areas: DataFrame, out_root: str) -> None:
    """One micro-batch of the collector (idempotent under replay)."""
    spark = batch.sparkSession
    batch = batch.persist()
    write_batch(FD.bad_payloads(batch), os.path.join(out_root, "quarantine"), batch_id)
    pages_path = os.path.join(out_root, "pages")
    local = instant_to_local(F.col("fetched_at"), F.col("time_zone"))
    pages = (batch.join(areas.select("area_id", "time_zone"), on="area_id")
             .withColumn("poll_minute", minute_key_text(local))
             .withColumn("poll_date", F.to_date(local))
             .drop("time_zone"))
    # The page store is partitioned by area and local poll date, so a batch
    # reads back only the partitions of the polls it touched.
    (pages.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("area_id", "poll_date", "batch_id").parquet(pages_path))
    touched = pages.select("area_id", "poll_date", "poll_minute").distinct().persist()
    # The touched (area, date) pairs of one batch are few; listing them
    # lets the read prune the store's partitions.
    keys = touched.select("area_id", "poll_date").distinct().collect()
    if keys:
        cond = None
        for k in keys:
            c = (F.col("area_id") == k.area_id) & (F.col("poll_date") == k.poll_date)
            cond = c if cond is None else (cond | c)
        stored = spark.read.parquet(pages_path).filter(cond)
        polls = stored.join(touched, on=["area_id", "poll_date", "poll_minute"], how="left_semi")
        rows = FD.snapshot_rows(polls.drop("poll_minute", "poll_date", "batch_id"), areas)
        SN.snapshot_sink(rows, out_root)
    touched.unpersist()
    batch.unpersist()


def start_feed_stream(payload_stream: DataFrame, areas: DataFrame, out_root: str, checkpoint: str,
                      available_now: bool = True, processing_time: str = "5 minutes"):
    """Run the collector every ``processing_time`` or once over available input."""
    return run_batches(payload_stream, lambda df, bid: collect_batch(df, bid, areas, out_root), checkpoint,
                       available_now, processing_time)
