"""One compact table from many small snapshot files.

A poll leaves one small file per area, so a year leaves millions.  Each load
takes the rows of files that the table does not hold yet and adds them to
their days, a few large files per area and day.  Under ``root`` are

* ``rows``: the sightings, partitioned by version, area and day;
* ``files``: the snapshot files of each version, so that none is loaded twice;
* ``log``: one row per version and day.  Writing it publishes a load, so one
  that fails before that leaves nothing that readers see.

A day that several loads have added to is written anew as one version after
``MERGE_AFTER`` of them.  Readers take each day's versions since that one.
One load runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.paths import area_code, file_minute
from ..schemas import CAR_SIGHTINGS
from .tables import if_present

DAY = ["area_code", "file_date"]
MERGE_AFTER = 8
_LOG = "version string, area_code string, file_date date, number bigint, whole boolean"
_KEYS = "version string, area_code string, file_date date"


def _log(spark: SparkSession, root: str) -> DataFrame:
    """Versions that count, by day: those since the day was last written as a whole."""
    log = if_present(lambda: spark.read.schema(_LOG).parquet(f"{root}/log"))
    if log is None:
        return spark.createDataFrame([], _LOG)
    day = Window.partitionBy(*DAY)
    return (log.withColumn("_from", F.max(F.when(F.col("whole"), F.col("number"))).over(day))
            .filter("_from is null or number >= _from").drop("_from"))


def _held(spark: SparkSession, root: str, table: str, columns: str, log: DataFrame) -> DataFrame:
    """Rows of the versions in ``log``; only their partitions are read."""
    rows = if_present(lambda: spark.read.schema(f"{columns}, {_KEYS}").parquet(f"{root}/{table}"))
    if rows is None:
        return spark.createDataFrame([], f"{columns}, {_KEYS}")
    keys = log.select("version", *(F.col(c).alias(f"_{c}") for c in DAY))
    same = [rows[c].eqNullSafe(keys[f"_{c}"]) for c in DAY]
    return rows.join(keys, [rows["version"] == keys["version"], *same], "left_semi")


_ROWS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CAR_SIGHTINGS)


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """All sightings loaded so far, with ``area_code`` and ``file_date``."""
    return _held(spark, root, "rows", _ROWS, _log(spark, root)).drop("version")


def compact_snapshots(raw: DataFrame, root: str) -> DataFrame:
    """Add the rows of new snapshot files to the table under ``root``; returns the table.

    A row belongs to the area and date in its file's name, whenever it landed.
    Rows that share file and line are copies and count once.  A file that the
    table holds is not loaded again, and a load without new files changes nothing.
    """
    spark = raw.sparkSession
    named = raw.select(*CAR_SIGHTINGS.fieldNames(), area_code("source_file").alias("area_code"),
                       F.to_date(file_minute("source_file")).alias("file_date"))
    log = _log(spark, root)
    known = _held(spark, root, "files", "source_file string", log).select("source_file").distinct()
    # The first load has nothing to compare with.
    new = named if log.isEmpty() else named.join(known, on="source_file", how="left_anti")
    # Files are written by day, so that each day gets one file, or a few if it is large.  Copies
    # share their day, so with the day among its keys their removal needs no shuffle of its own.
    fresh = (new.repartition(*DAY)
             .dropDuplicates([*DAY, "source_file", "line_no"]))
    version = uuid.uuid4().hex
    (fresh.write.option("maxRecordsPerFile", 5_000_000).partitionBy(*DAY).parquet(f"{root}/rows/version={version}"))
    added = spark.read.schema(f"{_ROWS}, {_KEYS.partition(', ')[2]}").parquet(f"{root}/rows/version={version}")
    days = added.select(*DAY).distinct().withColumn("version", F.lit(version))
    if days.isEmpty():
        return read_compacted(spark, root)
    number = (log.agg(F.max("number")).first()[0] or 0) + 1
    (added.select("source_file", *DAY).distinct().repartition(*DAY).write.partitionBy(*DAY).parquet(f"{root}/files/version={version}"))
    _publish(days, number, False, root)
    log = _log(spark, root)
    crowded = log.groupBy(*DAY).count().filter(F.col("count") > MERGE_AFTER).select(*DAY)
    if not crowded.isEmpty():
        _merge(spark, root, log, crowded, number + 1)
    return read_compacted(spark, root)


def _merge(spark: SparkSession, root: str, log: DataFrame, crowded: DataFrame, number: int) -> None:
    """Write the ``crowded`` days as one version each."""
    version = uuid.uuid4().hex
    keys = crowded.select(*(F.col(c).alias(f"_{c}") for c in DAY))
    parts = log.join(keys, [log[c].eqNullSafe(keys[f"_{c}"]) for c in DAY], "left_semi")
    for table, columns in (("rows", _ROWS), ("files", "source_file string")):
        held = _held(spark, root, table, columns, parts).drop("version")
        held.repartition(*DAY).write.option("maxRecordsPerFile", 5_000_000).partitionBy(*DAY).parquet(f"{root}/{table}/version={version}")
    _publish(parts.select(*DAY).distinct().withColumn("version", F.lit(version)), number, True, root)


def _publish(days: DataFrame, number: int, whole: bool, root: str) -> None:
    rows = days.select("version", *DAY, F.lit(number).cast("bigint").alias("number"), F.lit(whole).alias("whole"))
    rows.coalesce(1).write.mode("append").parquet(f"{root}/log")
