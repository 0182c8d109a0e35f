"""Forecast hourly departures per service area for a week.

Departures repeat by hour and weekday, but a single earlier week is noisy.
The forecast blends two averages of the weeks before: of the same weekday and
hour, and of the same hour on all days.  How much each counts is decided on
the last week before the forecast, which is predicted from earlier weeks in
the same way.  Nothing observed after the forecast begins is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import area_code
from ..functions.timeparse import ntz_from_micros, ntz_hours
from .movement import position_starts, trips_from_starts

WEEK = 7 * 24
# Weights of the weekday average that the last known week chooses from.
BLENDS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _averages(hours: DataFrame, week: int) -> DataFrame:
    """Both averages for each area and hour of the week ``week`` weeks back, from the weeks before it."""
    past = hours.filter(F.col("week") > week)
    slot = past.groupBy("area_code", "slot").agg(F.avg("departures").alias("same_slot"))
    daily = past.groupBy("area_code", (F.col("slot") % 24).alias("hour_of_day")).agg(F.avg("departures").alias("same_hour"))
    return (slot.withColumn("hour_of_day", F.col("slot") % 24).join(daily, on=["area_code", "hour_of_day"])
            .select("area_code", "slot", "same_slot", "same_hour"))


def _blend(weight: float):
    return F.lit(weight) * F.col("same_slot") + F.lit(1 - weight) * F.col("same_hour")


def demand_forecast(sightings: DataFrame) -> DataFrame:
    """Rows (area_code, hour, departures, predicted) for the 7 dates before the latest sighting's date.

    A departure is a change trip, counted when the vehicle was last seen at its
    old position, in the area that reports it next.  Every area with a sighting
    has a row for every hour.  Areas without earlier sightings are predicted 0.
    """
    seen = sightings.select(area_code("source_file").alias("area_code"), "observed_at").filter("area_code is not null")
    latest = seen.agg(F.max("observed_at").alias("t")).select(F.unix_date(F.to_date("t")) * 24).first()[0]
    if latest is None:
        return seen.select("area_code", F.col("observed_at").alias("hour"), F.lit(0).cast("bigint").alias("departures"), F.lit(0.0).alias("predicted")).limit(0)
    begin = latest - WEEK
    areas = seen.groupBy("area_code").agg(F.min(ntz_hours("observed_at")).alias("first_hour"))
    trips = trips_from_starts(position_starts(sightings, origin_time="last_seen"))
    counts = (trips.select(area_code("to_source_file").alias("area_code"), ntz_hours("from_observed_at").alias("hour_no"),
                           (ntz_hours("to_observed_at") < begin).alias("known"))
              .groupBy("area_code", "hour_no").agg(F.count(F.lit(1)).alias("departures"), F.count_if("known").alias("known")))
    # Weeks count back from the forecast; the first hour of an area may be incomplete.
    since = F.least(F.col("first_hour") + 1, F.lit(begin))
    hours = (areas.select("area_code", F.explode(F.sequence(since, F.lit(latest - 1).cast("bigint"))).alias("hour_no"))
             .join(counts, on=["area_code", "hour_no"], how="left")
             .select("area_code", "hour_no", F.coalesce("departures", F.lit(0)).alias("departures"), F.coalesce("known", F.lit(0)).alias("known"),
                     F.floor((F.lit(latest - 1) - F.col("hour_no")) / WEEK).alias("week"), F.pmod(F.col("hour_no") - begin, F.lit(WEEK)).alias("slot")))
    history = hours.filter("week > 0").select("area_code", "slot", "week", F.col("known").alias("departures"))
    tried = history.filter("week = 1").join(_averages(history, 1), on=["area_code", "slot"])
    errors = tried.agg(*(F.sum(F.pow(_blend(w) - F.col("departures"), 2)).alias(str(k)) for k, w in enumerate(BLENDS))).first()
    # With a single known week there is nothing to compare; its own hours are the forecast.
    best = 1.0 if errors[0] is None else BLENDS[min(range(len(BLENDS)), key=lambda k: errors[k])]
    return (hours.filter("week = 0").join(_averages(history, 0), on=["area_code", "slot"], how="left")
            .select("area_code", ntz_from_micros(F.col("hour_no") * 3_600_000_000).alias("hour"), "departures",
                    F.coalesce(_blend(best), F.lit(0.0)).alias("predicted")))
