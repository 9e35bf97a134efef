"""Trip duration prediction from zones, distance and pickup time."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import YELLOW
from farelake.functions.clock import iso_weekday, with_duration
from farelake.operators.joins import join_lookup, join_null_safe
from farelake.operators.zones import ROUTE_KEYS
from farelake.plans.models.holdout import split_by_file_month
from farelake.sources.tables import read_services, with_source_id_names
from farelake.workspace import checkpoint_dataframe

MAX_TRIP_SECONDS = 10_800
# Metered distances outside this range, in miles, are invalid and are imputed from the route's average.
SHORTEST_DISTANCE, LONGEST_DISTANCE = 0.05, 100
# Priors: the duration predicted without training data, and the pseudo-count that shrinks route effects.
PRIOR_SECONDS = 600
PRIOR_ROUTE_TRIPS = 20

_FEATURES = ("log_miles", "hour", "weekend")
_DAILY_FOURIER_TERMS = [
    f"{func}({order} * hour * pi() / 12)" for order in (1, 2) for func in ("sin", "cos")
]
_REGRESSION_TERMS = [
    "log_miles",
    "log_miles * log_miles",
    "weekend",
    *_DAILY_FOURIER_TERMS,
    *[f"weekend * {term}" for term in _DAILY_FOURIER_TERMS],
]


@dataclass(frozen=True)
class DurationModel:
    """A regression of log duration on log distance and time of day, with a per-route residual correction.

    ``routes`` also holds each route's mean log distance, used to impute missing or out-of-range distances.
    """

    formula: str
    usual_log_miles: float
    routes: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel":
        """Fit on trips with a positive ``duration_seconds``, including those without a valid distance."""
        totals = _with_features(trips).groupBy(*ROUTE_KEYS, *_FEATURES)
        totals = checkpoint_dataframe(
            totals.agg(
                F.expr("sum(ln(duration_seconds)) AS labels"),
                F.expr("count(*) AS trips"),
            )
        )
        mean_log_miles = (
            "sum(log_miles * trips) / sum(if(log_miles IS NULL, NULL, trips))"
        )
        [[global_log_miles]] = totals.selectExpr(
            f"coalesce({mean_log_miles}, 0)"
        ).collect()
        route_log_miles = totals.groupBy(*ROUTE_KEYS).agg(
            F.expr(f"rint({mean_log_miles} * 16) / 16 AS route_log_miles")
        )
        examples = _impute_distance(
            join_null_safe(totals, route_log_miles, ROUTE_KEYS), global_log_miles
        )
        formula = _fit_regression(examples)
        routes = examples.groupBy(*ROUTE_KEYS, "route_log_miles").agg(
            F.expr(
                f"sum(labels - trips * ({formula})) / (sum(trips) + {PRIOR_ROUTE_TRIPS}) AS route_effect"
            )
        )
        return cls(formula, global_log_miles, checkpoint_dataframe(routes))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, which is positive and finite for any input."""
        features = _impute_distance(
            join_lookup(_with_features(trips), self.routes, ROUTE_KEYS, "left"),
            self.usual_log_miles,
        )
        seconds = f"exp({self.formula} + coalesce(route_effect, 0))"
        clamped = f"least(greatest({seconds}, 1), {MAX_TRIP_SECONDS})"
        return features.selectExpr(*trips.columns, f"{clamped} AS predicted_seconds")


def _with_features(trips: DataFrame) -> DataFrame:
    is_valid_distance = (
        f"trip_distance BETWEEN {SHORTEST_DISTANCE} AND {LONGEST_DISTANCE}"
    )
    return trips.withColumns(
        {
            "log_miles": F.expr(
                f"if({is_valid_distance}, rint(ln(trip_distance) * 16) / 16, NULL)"
            ),
            "hour": F.expr("coalesce(hour(pickup_datetime), 12)"),
            "weekend": F.when(iso_weekday("pickup_datetime") >= 6, 1).otherwise(0),
        }
    )


def _impute_distance(df: DataFrame, global_log_miles: float) -> DataFrame:
    return df.withColumn(
        "log_miles", F.coalesce("log_miles", "route_log_miles", F.lit(global_log_miles))
    )


def _fit_regression(examples: DataFrame) -> str:
    """Fit the regression and return its formula as a SQL expression.

    Trips with identical features are averaged first. Weighted by trip count, those few thousand rows give the same fit.
    """
    aggregations = F.expr("sum(labels) / sum(trips) AS label"), F.expr(
        "sum(trips) AS trips"
    )
    aggregated = checkpoint_dataframe(examples.groupBy(*_FEATURES).agg(*aggregations))
    if aggregated.isEmpty():
        return f"{math.log(PRIOR_SECONDS)}D"
    term_columns = [f"term_{i}" for i in range(len(_REGRESSION_TERMS))]
    train = aggregated.selectExpr("label", "trips", *_REGRESSION_TERMS).toDF(
        "label", "trips", *term_columns
    )
    regression = LinearRegression(weightCol="trips", solver="normal", regParam=1e-6)
    model = regression.fit(
        VectorAssembler(inputCols=term_columns, outputCol="features").transform(train)
    )
    weighted_terms = [
        f"{weight}D * {term}"
        for weight, term in zip(
            model.coefficients.toArray().tolist(), _REGRESSION_TERMS, strict=True
        )
    ]
    return " + ".join([f"{model.intercept}D", *weighted_terms])


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on yellow trips of up to three hours from file months before 2021, and predict later trips' durations."""
    trips = with_duration(read_services(spark, data_dir, [YELLOW]))
    train, holdout = split_by_file_month(
        trips.filter(F.col("duration_seconds").between(1, MAX_TRIP_SECONDS))
    )
    return with_source_id_names(DurationModel.fit(train).predict(holdout)).select(
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "duration_seconds",
        "predicted_seconds",
    )
