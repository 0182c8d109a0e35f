"""Typed, validated sightings from raw snapshot rows.

A raw row is valid when its local date and time text parse (see
``functions.timeparse.local_timestamp``).  Valid rows become *sightings* with
an ``observed_at`` wall-clock timestamp; NaN coordinates become null so that
every later comparison treats a missing coordinate one way.  Invalid rows go
to a quarantine with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.paths import area_code
from ..functions.timeparse import local_timestamp

# Sighting order within a plate: time, then file, then line.
SIGHTING_ORDER = ["observed_at", "source_file", "line_no"]


def _no_nan(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def with_observed_at(raw: DataFrame) -> DataFrame:
    """All raw rows plus ``observed_at`` (null where the text is not valid).

    The value is produced by a one-row generator.  A filter on a plain
    computed column is rewritten by the optimizer to repeat the computation
    (the parse would run twice per row, once in the filter and once in the
    projection); a generator output cannot be inlined, so it runs once.
    """
    parsed = F.struct(local_timestamp("retrieved_datestamp", "retrieved_timestamp").alias("observed_at"))
    return raw.select("*", F.inline(F.array(parsed)))


def sightings(raw: DataFrame) -> DataFrame:
    """Valid rows with all raw columns, NaN coordinates nulled, ``observed_at`` set."""
    return (with_observed_at(raw)
            .filter(F.col("observed_at").isNotNull())
            .withColumn("lat", _no_nan("lat"))
            .withColumn("lon", _no_nan("lon")))


def parse_observed_at(raw: DataFrame) -> DataFrame:
    """Valid sightings in their published shape (exact repeats kept)."""
    return sightings(raw).select("source_file", "line_no", "plate", "lat", "lon",
                                 "energyLevel", "observed_at")


def invalid_time_rows(raw: DataFrame) -> DataFrame:
    """Rows whose date or time text does not parse, for the quarantine."""
    return (with_observed_at(raw).filter(F.col("observed_at").isNull())
            .select("source_file", "line_no", "plate", "retrieved_datestamp",
                    "retrieved_timestamp", F.lit("bad_time").alias("reason")))


def coerce_timestamp(raw: DataFrame) -> DataFrame:
    """Every raw row with ``observed_at`` or null; never fails on bad text."""
    return with_observed_at(raw).select("source_file", "line_no", "plate", "observed_at")


def rejection_reason() -> Column:
    """First failing check of a raw row, or null when all pass.

    Order: bad_time, missing_position, energy_range, plate_format.  A null
    energy level passes; a plate must equal its trimmed, upper-cased self.
    """
    obs = local_timestamp("retrieved_datestamp", "retrieved_timestamp")
    lat, lon, energy, plate = F.col("lat"), F.col("lon"), F.col("energyLevel"), F.col("plate")
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    return (F.when(obs.isNull(), F.lit("bad_time"))
            .when(missing, F.lit("missing_position"))
            .when(energy.isNotNull() & ((energy < 0) | (energy > 100)), F.lit("energy_range"))
            .when(plate != F.upper(F.trim(plate)), F.lit("plate_format")))


def quarantine_bad_sightings(raw: DataFrame) -> DataFrame:
    """One row per raw row with ``reason`` (null for clean rows)."""
    return raw.select("source_file", "line_no", "plate", rejection_reason().alias("reason"))


def with_area(df: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Add ``area_code`` taken from the snapshot file's folder."""
    return df.withColumn("area_code", area_code(source_col))
