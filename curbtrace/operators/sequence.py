"""Ordered per-key computations that stay parallel when one key is huge.

Trip detection walks each vehicle's sightings in time order.  A window
partitioned by plate alone sends every row of a plate to one task, and the
feed's placeholder plate alone holds a tenth of all rows.  These helpers
partition by ``(key, segment)`` instead, where ``segment`` is a coarse time
bucket that increases with the order, and then repair the first row of each
segment from a small per-segment summary (one row per key and segment).

The results are exact: they equal a plain ``Window.partitionBy(key)``
computation, but no task holds more than one key's rows of one segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timeparse import ntz_hours

SEGMENT_COL = "_segment"
FIRST_SEGMENT = -(2 ** 62)


def time_segment(ts, hours: int = 24) -> Column:
    """Bucket of a TIMESTAMP_NTZ: whole ``hours``-wide steps since 1970.

    Monotone in the timestamp, so ordering by time never goes backwards
    across segments.  A null time (it sorts first) gets the lowest bucket,
    so the bucket is never null.
    """
    bucket = F.floor(ntz_hours(ts) / F.lit(hours)).cast("bigint")
    return F.coalesce(bucket, F.lit(FIRST_SEGMENT))


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def cluster(df: DataFrame, key, segment: str = SEGMENT_COL) -> DataFrame:
    """Hash-partition rows with a key by (key, segment) once.

    The ordered window and the per-segment summary both read this one
    exchange, so the input is scanned and shuffled once.  For Spark to reuse
    the exchange, both branches must see the same input: the summary is
    joined back by key, from which the optimizer would infer a not-null
    filter on that branch alone, so rows without a key (which an ordered
    walk cannot follow anyway) are filtered here, for both.
    """
    keys = _keys(key)
    keyed = df.filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    return keyed.repartition(*keys, segment)


def previous_row(df: DataFrame, key, order: Sequence[str], values: Sequence[str],
                 segment: str = SEGMENT_COL, out: str = "_prev", clustered: bool = False) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the previous row of the key.

    Rows are ordered by ``order`` (ascending, nulls first) within each key;
    ``segment`` must be non-decreasing in that order.  The first row of a key
    gets a null struct.  ``clustered`` says the input is already partitioned
    by (key, segment), as the output of these helpers is.
    """
    keys = _keys(key)
    if not clustered:
        df = cluster(df, keys, segment)
    vals = F.struct(*[F.col(c) for c in values])
    within = Window.partitionBy(*keys, segment).orderBy(*[F.col(c) for c in order])
    local = df.withColumn(out, F.lag(vals).over(within))
    tails = df.groupBy(*keys, segment).agg(
        F.max_by(vals, F.struct(*[F.col(c) for c in order])).alias("_tail"))
    across = Window.partitionBy(*keys).orderBy(segment)
    carry = tails.select(*keys, segment, F.lag("_tail").over(across).alias("_carry"))
    return (local.join(carry, on=[*keys, segment], how="left")
            .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
            .drop("_carry"))


def row_number_in_order(df: DataFrame, key, order: Sequence[str],
                        segment: str = SEGMENT_COL, out: str = "row_num",
                        clustered: bool = False) -> DataFrame:
    """Add ``out``: 1, 2, ... per key in ``order`` with no gaps or ties."""
    keys = _keys(key)
    if not clustered:
        df = cluster(df, keys, segment)
    within = Window.partitionBy(*keys, segment).orderBy(*[F.col(c) for c in order])
    local = df.withColumn("_rn", F.row_number().over(within))
    counts = df.groupBy(*keys, segment).agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*keys).orderBy(segment)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*keys, segment, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, on=[*keys, segment], how="left")
            .withColumn(out, (F.col("_off") + F.col("_rn")).cast("int"))
            .drop("_rn", "_off"))
