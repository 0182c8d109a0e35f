"""Fleet and data-quality reports over snapshot rows.

All reports are aggregations with partial (map-side) combining; the few
ordered steps run over tiny per-file or per-minute tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.paths import area_code, file_minute
from ..functions.timeparse import local_to_instant, ntz_micros
from .sightings import SIGHTING_ORDER, rejection_reason

COLLECTOR_ZONE = "America/Los_Angeles"
# A file name in the repeated autumn hour was written by the second pass
# (the first pass's file of the same name was overwritten), so its minute is
# read with the later, standard-time offset.
NAME_MINUTE_AMBIGUITY = "later"
LATE_AFTER_MINUTES = 15
POLL_MINUTES = 5


def _late_micros(minutes: int) -> int:
    return minutes * 60 * 1000000


def file_landing(raw: DataFrame, zone: str = COLLECTOR_ZONE) -> DataFrame:
    """Per snapshot file: its poll instant (name minute in ``zone``), landing and rows."""
    files = raw.groupBy("source_file").agg(F.min("file_landed_at").alias("landed_at"),
                                           F.count(F.lit(1)).alias("rows"))
    return files.withColumn("poll_at", local_to_instant(file_minute("source_file"), zone,
                                                        NAME_MINUTE_AMBIGUITY))


def late_files(raw: DataFrame, zone: str = COLLECTOR_ZONE,
               after_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Files that landed more than ``after_minutes`` after their poll minute."""
    delay = F.unix_micros("landed_at") - F.unix_micros("poll_at")
    return (file_landing(raw, zone)
            .filter(delay > _late_micros(after_minutes))
            .select("source_file", "poll_at", "landed_at",
                    F.floor(delay / F.lit(60000000)).cast("bigint").alias("delay_minutes"), "rows"))


def sighting_quality_report(raw: DataFrame, zone: str = COLLECTOR_ZONE,
                            after_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Per area and file date: rows, files, repeats, bad values and late files.

    Repeats are counted against the (source_file, line_no) key, under which
    equal rows are copies.  Rows are first reduced per file (small), then per
    area and date.  Bitmaps hold the lines of a file, so tasks reduce their
    rows before the shuffle.
    """
    reasons = ("bad_time", "missing_position", "energy_range", "plate_format")
    parts = raw.withColumn("_reason", rejection_reason()).groupBy("source_file", F.bitmap_bucket_number("line_no").alias("_bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("_lines"),
        *[F.count_if(F.col("_reason") == r).alias(r) for r in reasons], F.min("file_landed_at").alias("_landed"))
    # Rows without a line number count as one line.
    lines = F.when(F.col("_bucket").isNull(), 1).otherwise(F.bitmap_count("_lines"))
    per_file = parts.groupBy("source_file").agg(
        F.sum("rows").alias("rows"), F.sum(lines).alias("_distinct"), *[F.sum(r).alias(r) for r in reasons],
        F.min("_landed").alias("landed_at"))
    minute = file_minute("source_file")
    delay = F.unix_micros("landed_at") - F.unix_micros(local_to_instant(minute, zone,
                                                                        NAME_MINUTE_AMBIGUITY))
    per_file = per_file.select(
        "*", area_code("source_file").alias("area_code"), F.to_date(minute).alias("file_date"),
        F.coalesce(delay > _late_micros(after_minutes), F.lit(False)).alias("_late"))
    return per_file.groupBy("area_code", "file_date").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
        (F.sum("rows") - F.sum("_distinct")).alias("repeated_rows"),
        *[F.sum(r).cast("bigint").alias(r) for r in ("bad_time", "missing_position",
                                                     "energy_range", "plate_format")],
        F.sum(F.col("_late").cast("bigint")).alias("late_files"))


def missed_polls(raw: DataFrame, every_minutes: int = POLL_MINUTES) -> DataFrame:
    """Gaps longer than ``every_minutes`` in each area's poll minutes."""
    polls = (raw.select(area_code("source_file").alias("area_code"),
                        file_minute("source_file").alias("poll_minute"))
             .filter(F.col("poll_minute").isNotNull()).distinct())
    w = Window.partitionBy("area_code").orderBy("poll_minute")
    nxt = polls.withColumn("gap_end", F.lead("poll_minute").over(w))
    minutes = F.floor((ntz_micros("gap_end") - ntz_micros("poll_minute")) / 60_000_000)
    return (nxt.filter(F.col("gap_end").isNotNull() & (minutes > every_minutes))
            .select("area_code", F.col("poll_minute").alias("gap_start"), "gap_end",
                    (F.floor(minutes / F.lit(every_minutes)) - 1).cast("bigint").alias("missing")))


def last_known_positions(sightings: DataFrame) -> DataFrame:
    """Each plate's latest valid sighting (ties by file, then line)."""
    order = F.struct(*[F.col(c) for c in SIGHTING_ORDER])
    vals = F.struct("id", "lat", "lon", "energyLevel", "observed_at")
    return (sightings.groupBy("plate").agg(F.max_by(vals, order).alias("_v"))
            .select("plate", "_v.id", "_v.lat", "_v.lon", "_v.energyLevel", "_v.observed_at"))


def daily_fleet_size(sightings: DataFrame) -> DataFrame:
    """Vehicles and plates per area and day, and the peak in any one poll."""
    s = sightings.select(area_code("source_file").alias("area_code"),
                         F.to_date("observed_at").alias("day"), "source_file", "id", "plate")
    per_file = s.groupBy("area_code", "day", "source_file").agg(
        F.count_distinct("id").alias("_ids"))
    totals = s.groupBy("area_code", "day").agg(F.count_distinct("id").alias("vehicles"),
                                               F.count_distinct("plate").alias("plates"))
    peak = per_file.groupBy("area_code", "day").agg(F.max("_ids").alias("peak_available"))
    return totals.join(peak, on=["area_code", "day"], how="inner")


def approx_daily_active_vehicles(sightings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicle ids per area and day."""
    s = sightings.select(area_code("source_file").alias("area_code"),
                         F.to_date("observed_at").alias("day"), "id")
    return s.groupBy("area_code", "day").agg(
        F.greatest(F.approx_count_distinct("id", rsd), F.lit(1)).cast("bigint").alias("approx_vehicles"))


def plate_id_conflicts(raw: DataFrame) -> DataFrame:
    """Plates with several ids and ids with several plates (exact text)."""
    def side(key: str, other: str, kind: str) -> DataFrame:
        return (raw.groupBy(key).agg(F.count_distinct(other).alias("distinct_others"),
                                     F.count(F.lit(1)).alias("rows"))
                .filter(F.col("distinct_others") > 1)
                .select(F.lit(kind).alias("kind"), F.col(key).alias("value"),
                        "distinct_others", "rows"))
    return side("plate", "id", "plate").unionByName(side("id", "plate", "id"))


def fleet_availability_per_poll(sightings: DataFrame) -> DataFrame:
    """Per snapshot file: available vehicles and their mean valid energy.

    Each id counts once, with the energy of its first line in the file.  Few
    ids repeat in a file, so rows are brought together by file at once: to
    combine them before the shuffle would only fill memory and spill.
    """
    rows = sightings.select("source_file", "id", "line_no", "energyLevel", "observed_at").repartition("source_file")
    per_id = rows.groupBy("source_file", "id").agg(
        F.min_by("energyLevel", "line_no").alias("_energy"),
        F.min("observed_at").alias("_t"))
    e = F.col("_energy")
    return per_id.groupBy("source_file").agg(
        F.min("_t").alias("observed_at"), F.count(F.lit(1)).alias("available"),
        F.avg(F.when((e >= 0) & (e <= 100), e)).alias("mean_energy")
    ).select("source_file", area_code("source_file").alias("area_code"), "observed_at",
             "available", "mean_energy")
