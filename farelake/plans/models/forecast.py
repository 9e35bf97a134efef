"""Daily pickup forecasts per zone for the coming weeks.

Recent data for a single zone is too sparse to fit, while citywide volume varies widely over the years. The citywide
level is therefore estimated separately from each zone and weekday's share of weekly trips. Both apply exponential
decay to the full history, with a much shorter half-life for the level.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import YELLOW
from farelake.functions.clock import to_date
from farelake.functions.predicates import between_days
from farelake.sources.tables import read_services, read_zones
from farelake.workspace import checkpoint_dataframe

FIRST_DAY = date(2019, 1, 1)
LAST_KNOWN_DAY = date(2021, 6, 30)
LAST_FORECAST_DAY = date(2021, 7, 31)

LEVEL_HALF_LIFE_WEEKS = 4
SHARE_HALF_LIFE_DAYS = 365
# Pseudo-count, in trips, for smoothing a zone's weekday distribution towards the citywide one.
PRIOR_TRIPS = 50


def forecast_pickups(
    trips: DataFrame,
    zones: DataFrame,
    first_day: date,
    last_known_day: date,
    last_forecast_day: date,
) -> DataFrame:
    """Return ``actual_trips`` and ``forecast_trips`` for each zone in the lookup and day after ``last_known_day``."""
    daily_counts = checkpoint_dataframe(
        trips.filter(between_days("pickup_datetime", first_day, last_forecast_day))
        .groupBy(
            F.col("pickup_locationid").alias("locationid"),
            to_date("pickup_datetime").alias("day"),
        )
        .agg(F.count("*").alias("trips"))
    )
    age_days = F.datediff(F.lit(last_known_day), "day")
    history = daily_counts.withColumn("age", age_days).filter("age >= 0")
    level, slope = _fit_weekly_trend(history, (last_known_day - first_day).days + 1)

    horizon = F.sequence(
        F.lit(last_known_day + timedelta(days=1)), F.lit(last_forecast_day)
    )
    grid = zones.select("locationid", F.explode(horizon).alias("day")).withColumn(
        "weekday", F.weekday("day")
    )
    weeks_ahead = (3 - age_days) / 7
    city_weekly_trips = F.greatest(level + slope * weeks_ahead, F.lit(0.0))
    return (
        grid.join(_compute_weekday_shares(history), ["locationid", "weekday"], "left")
        .join(daily_counts, ["locationid", "day"], "left")
        .fillna(0, ["share", "trips"])
        .select("locationid", "day", "trips", city_weekly_trips * F.col("share"))
        .toDF("locationid", "forecast_date", "actual_trips", "forecast_trips")
    )


def _fit_weekly_trend(history: DataFrame, num_days: int) -> tuple[float, float]:
    """Fit a linear trend to citywide weekly trips and return the latest week's level and the weekly slope.

    Weeks are weighted by recency and by the fraction of days covered. The slope is shrunk by its estimated variance
    and by a weak prior, to avoid extrapolating from noise or from only a few days of history.
    """
    trips_by_age = dict(history.groupBy(F.expr("age DIV 7")).sum("trips").collect())
    coverage = np.bincount(np.arange(num_days) // 7) / 7
    ages = np.arange(len(coverage))
    totals = np.array([trips_by_age.get(age, 0) for age in ages]) / coverage
    weights = coverage * 0.5 ** (ages / LEVEL_HALF_LIFE_WEEKS)
    mean = np.average(totals, weights=weights)
    offsets = np.average(ages, weights=weights) - ages
    slope_weights = weights * offsets / (weights @ offsets**2 + 1)
    slope = slope_weights @ totals
    if slope:
        slope *= max(
            1 - slope_weights**2 @ (totals - mean - slope * offsets) ** 2 / slope**2, 0
        )
    return float(mean + slope * offsets[0]), float(slope)


def _compute_weekday_shares(history: DataFrame) -> DataFrame:
    """Compute the recency-weighted ``share`` of weekly trips for each zone and weekday."""
    weighted = history.selectExpr(
        "locationid",
        "weekday(day) AS weekday",
        f"trips * pow(0.5, age / {SHARE_HALF_LIFE_DAYS}) AS weight",
    )
    city_weights = dict(weighted.groupBy("weekday").sum("weight").collect())
    total = sum(city_weights.values()) or 1.0
    share_exprs = [
        f"(sum(if(weekday = {weekday}, weight, 0)) + {PRIOR_TRIPS * city_weights.get(weekday, 0) / total}D)"
        f" / (sum(weight) + {PRIOR_TRIPS}) * sum(weight) / {total}D"
        for weekday in range(7)
    ]
    per_zone = weighted.groupBy("locationid").agg(
        F.expr(f"array({', '.join(share_exprs)}) AS shares")
    )
    return per_zone.selectExpr("locationid", "posexplode(shares) AS (weekday, share)")


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's daily yellow pickups for July 2021 from earlier data, and return them with the actuals."""
    trips = read_services(spark, data_dir, [YELLOW])
    zones = read_zones(spark, data_dir)
    return forecast_pickups(trips, zones, FIRST_DAY, LAST_KNOWN_DAY, LAST_FORECAST_DAY)
