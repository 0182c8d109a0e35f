"""One ordered pass over each vehicle's sightings: movement, origins, runs.

The position-change rule needs, for every sighting, the previous sighting's
position (to class it new, parked or moved) and the latest earlier *start*
(a new or moved sighting: the origin a moved sighting departs from).  Both
are computed in one windowed pass partitioned by (plate, time segment), so a
huge plate is spread over many tasks:

1. Within each segment, ordered by sighting order: the in-segment previous
   position, whether a row (other than the segment's first) starts a run,
   and the latest in-segment start before each row.
2. A per-segment summary, one row per (plate, segment), taken from the same
   window output: the first row, the last position, the last in-segment
   start.  Walking these small rows in segment order decides whether each
   segment's first row starts a run and which start precedes the segment.
3. The summary is joined back on (plate, segment), which completes every
   row.

The input is shuffled once; the window runs over that shuffle (the summary
branch reuses it).  Results equal a walk over each plate's full history.

Trips and vehicle states need the starts only.  ``starts`` finds them with one
window over all sightings and takes the later steps over those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .sequence import SEGMENT_COL, cluster, time_segment
from .sightings import SIGHTING_ORDER

# Values carried for a run's start: position, text, energy and order key.
START_VALUES = ["lat", "lon", "retrieved_datestamp", "retrieved_timestamp", "energyLevel",
                "observed_at", "source_file", "line_no"]


def _same_position(a: Column, b: Column) -> Column:
    """Both coordinates equal and non-null (a missing value never matches)."""
    return F.coalesce((a.getField("lat") == b.getField("lat")) & (a.getField("lon") == b.getField("lon")),
                      F.lit(False))


def walk(sightings: DataFrame, keys=("plate",), segment_hours: int = 1,
         start_values=START_VALUES) -> DataFrame:
    """Add to every sighting: ``movement``, ``is_start``, ``start_before``
    (the latest start strictly before it), ``run_start`` (the start of its
    run: itself when it is a start) and ``seen_before`` (position and time
    text of the sighting before it).  The start structs hold ``start_values``.
    """
    keys = list(keys)
    seg = SEGMENT_COL
    # ``cluster`` keeps rows with a key (every snapshot row carries a plate)
    # and shuffles once for both branches below.
    df = cluster(sightings.withColumn(seg, time_segment("observed_at", segment_hours)), keys, seg)
    order = [F.col(c).asc_nulls_first() for c in SIGHTING_ORDER]
    w = Window.partitionBy(*keys, seg).orderBy(*order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    pos = F.struct("lat", "lon", "retrieved_datestamp", "retrieved_timestamp")
    vals = F.struct(*[F.col(c) for c in start_values])

    # Step 1: in-segment facts.  Exact repeats tie on the order; they are
    # identical rows, so either order of them gives the same result.
    w1 = (df.withColumn("_rn", F.row_number().over(w))
          .withColumn("_n", F.count(F.lit(1)).over(whole))
          .withColumn("_prev_pos", F.lag(pos).over(w)))
    w1 = w1.withColumn("_internal_start", (F.col("_rn") > 1) & ~_same_position(pos, F.col("_prev_pos")))
    w1 = (w1.withColumn("_vals", vals)
          .withColumn("_start_before_in", F.last(F.when(F.col("_internal_start"), F.col("_vals")),
                                                 ignorenulls=True).over(before))
          .withColumn("_first_vals", F.first(F.col("_vals")).over(whole)))

    # Step 2: one summary row per segment (its last row), walked in order.
    last_start_in = F.coalesce(F.when(F.col("_internal_start"), F.col("_vals")), F.col("_start_before_in"))
    summary = (w1.filter(F.col("_rn") == F.col("_n"))
               .select(*keys, seg, pos.alias("_last_pos"), last_start_in.alias("_last_start_in"),
                       "_first_vals"))
    across = Window.partitionBy(*keys).orderBy(seg)
    first_pos = F.struct(F.col("_first_vals.lat").alias("lat"), F.col("_first_vals.lon").alias("lon"))
    summary = (summary.withColumn("_prev_last_pos", F.lag("_last_pos").over(across))
               .withColumn("_has_prev", F.row_number().over(across) > 1))
    summary = summary.withColumn(
        "_first_is_start", ~F.col("_has_prev") | ~_same_position(first_pos, F.col("_prev_last_pos")))
    seg_last_start = F.coalesce(F.col("_last_start_in"),
                                F.when(F.col("_first_is_start"), F.col("_first_vals")))
    summary = (summary.withColumn("_seg_last_start", seg_last_start)
               .withColumn("_carry", F.last("_seg_last_start", ignorenulls=True).over(
                   across.rowsBetween(Window.unboundedPreceding, -1)))
               .select(*keys, seg, "_has_prev", "_first_is_start", "_carry", "_prev_last_pos"))

    # Step 3: complete each row.  Every row's segment has a summary row; a
    # left join keeps the optimizer from adding a filter below the shuffle
    # on this branch only, so both branches read the same exchange.
    j = w1.join(summary, on=[*keys, seg], how="left")
    first = F.col("_rn") == 1
    is_start = F.when(first, F.col("_first_is_start")).otherwise(F.col("_internal_start"))
    movement = (F.when(first & ~F.col("_has_prev"), F.lit("new"))
                .when(is_start, F.lit("moved")).otherwise(F.lit("parked")))
    start_before = F.when(first, F.col("_carry")).otherwise(F.coalesce(
        F.col("_start_before_in"), F.when(F.col("_first_is_start"), F.col("_first_vals")), F.col("_carry")))
    out = (j.withColumn("movement", movement).withColumn("is_start", is_start)
           .withColumn("start_before", start_before)
           .withColumn("seen_before", F.when(first, F.col("_prev_last_pos")).otherwise(F.col("_prev_pos")))
           .withColumn("run_start", F.when(F.col("is_start"), F.col("_vals")).otherwise(F.col("start_before"))))
    return out.drop("_rn", "_n", "_prev_pos", "_internal_start", "_vals", "_start_before_in",
                    "_first_vals", "_has_prev", "_first_is_start", "_carry", "_prev_last_pos")


def starts(sightings: DataFrame, keys=("plate",), segment_hours: int = 6, seen_before: bool = False) -> DataFrame:
    """The starts among the sightings, as ``walk`` gives them: ``START_VALUES``,
    ``movement``, ``is_start``, ``start_before`` and, if asked for, ``seen_before``.

    Between two starts a vehicle stays where it is, so the start before a
    sighting also holds the position of the sighting before it.
    """
    keys, seg = list(keys), SEGMENT_COL
    keyed = sightings.filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    w = Window.partitionBy(*keys, seg).orderBy(*[F.col(c).asc_nulls_first() for c in SIGHTING_ORDER])
    seen = ["lat", "lon", *["retrieved_datestamp", "retrieved_timestamp"] * seen_before]
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Structs are built behind the window, so that no value is shuffled twice.
    ordered = keyed.withColumn(seg, time_segment("observed_at", segment_hours)).select(
        *dict.fromkeys([*keys, seg, *START_VALUES]), F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias(f"_before_{c}") for c in seen], *[F.last(c).over(whole).alias(f"_last_{c}") for c in seen if seen_before])

    def pack(prefix: str) -> Column:
        return F.struct(*[F.col(prefix + c).alias(c) for c in seen])

    # A segment's first sighting and those away from the one before.  Both branches below read this
    # shuffle; in the window's order of columns Spark would drop it and run the window for each.
    turns = (ordered.filter((F.col("_rn") == 1) | ~_same_position(F.struct("lat", "lon"), pack("_before_")))
             .select(*keys, seg, "_rn", F.struct(*START_VALUES).alias("_row"),
                     *[pack(f"_{k}_").alias(f"_{k}") for k in ("before", "last") if seen_before])
             .repartition(seg, *keys))

    across = Window.partitionBy(*keys).orderBy(seg)
    summary = (turns.groupBy(*keys, seg).agg(F.min_by("_row", "_rn").alias("_first"), F.max_by("_row", "_rn").alias("_end"),
                                             F.count(F.lit(1)).alias("_n"), *[F.first("_last").alias("_last")] * seen_before)
               .withColumn("_prev_end", F.lag("_end").over(across)))
    summary = summary.withColumn("_first_is_start", F.col("_prev_end").isNull() | ~_same_position(F.col("_first"), F.col("_prev_end")))
    start = F.when((F.col("_n") > 1) | F.col("_first_is_start"), F.col("_end"))
    carry = F.last(start, ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.select(*keys, seg, "_first_is_start", carry.alias("_carry"),
                             *[F.lag("_last").over(across).alias("_prev_last")] * seen_before)

    within = Window.partitionBy(*keys, seg).orderBy("_rn")
    near = (turns.withColumn("_earlier", F.lag("_row").over(within)).withColumn("_earlier_rn", F.lag("_rn").over(within))
            .join(summary, on=[*keys, seg], how="left"))
    first = F.col("_rn") == 1
    inside = ~first & ((F.col("_earlier_rn") > 1) | F.col("_first_is_start"))
    out = near.filter(~first | F.col("_first_is_start")).withColumn(
        "start_before", F.when(inside, F.col("_earlier")).otherwise(F.col("_carry")))
    values = [F.col(f"_row.{c}").alias(c) for c in START_VALUES if c not in keys]
    return out.select(*keys, *values, F.when(F.col("start_before").isNull(), "new").otherwise("moved").alias("movement"),
                      F.lit(True).alias("is_start"), "start_before",
                      *[F.when(first, F.col("_prev_last")).otherwise(F.col("_before")).alias("seen_before")] * seen_before)
