"""Predict delivery duration at the time an order is placed."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sin,
    unix_micros,
    when,
    zeroifnull,
)

from tallyflow.delivery.events import (
    ORDER_DELIVERED,
    destination,
    filter_order_events,
    orders,
    event_location,
)
from tallyflow.functions.geo import distance_m
from tallyflow.functions.times import DAY, SECOND, elapsed
from tallyflow.storage.folders import Folder

HOLDOUT_MODULUS = 5
FITTING_PASSES = 3

_DAILY_HARMONICS = (1, 2, 3, 4)
# Each scale defines a feature that grows with distance and saturates beyond that scale, which
# limits the leverage of bad coordinates.
_DISTANCE_SCALES_KM = (1, 5, 25, 125)


def build_examples(events: DataFrame) -> DataFrame:
    """Return one row per order with `features`, `actual_s` (if delivered) and a `held_out` flag."""
    deliveries = (
        filter_order_events(events, ORDER_DELIVERED)
        .groupBy("order_id")
        .agg(F.min("event_time").alias("delivered_at"))
    )
    km = distance_m(event_location(), destination()) / 1_000
    duration_s = elapsed("created_at", "delivered_at", SECOND)
    return (
        orders(events, km.alias("km"))
        .join(deliveries, "order_id", "left")
        .select(
            "order_id",
            (col("order_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
            when(duration_s >= 0, duration_s).alias("actual_s"),
            _build_features().alias("features"),
        )
    )


def _build_features() -> Column:
    """Build distance and time-of-day features using only data available at order creation."""
    km = col("km")
    day_angle = pmod(unix_micros("created_at"), lit(DAY)) * (math.tau / DAY)
    time_features = [
        trig_fn(day_angle * n) for n in _DAILY_HARMONICS for trig_fn in (sin, cos)
    ]
    distance_features = [zeroifnull(km / (km + scale)) for scale in _DISTANCE_SCALES_KM]
    return array_to_vector(
        array(*distance_features, km.isNull().cast("double"), *time_features)
    )


class EtaModel:
    """A linear model of delivery times, stored in numbered versions under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def train(self, examples: DataFrame, num_iterations: int = FITTING_PASSES) -> None:
        """Fit and save a new version on the labelled `examples` outside the holdout set, if any.

        Uses Huber loss so that deliveries reported days late do not distort the fit. Starting from
        the median, each iteration downweights residuals above twice the median absolute error.
        """
        training = examples.filter(~col("held_out") & col("actual_s").isNotNull())
        labelled = training.select(
            "features", col("actual_s").cast("double").alias("label")
        )
        median = labelled.agg(percentile_approx("label", 0.5)).first()[0]
        if median is None:
            return
        predictions = labelled.withColumn("prediction", lit(median))
        error = F.abs(col("label") - col("prediction"))
        regression = LinearRegression(solver="normal", regParam=1.0, weightCol="weight")
        for _ in range(num_iterations):
            huber_delta = lit(
                max(2 * predictions.agg(percentile_approx(error, 0.5)).first()[0], 1.0)
            )
            weighted = predictions.withColumn(
                "weight", huber_delta / greatest(error, huber_delta)
            )
            model = regression.fit(weighted.drop("prediction"))
            predictions = model.transform(labelled)
        version = max(self._folder.numbers("version"), default=0) + 1
        self._folder.publish(f"version={version}", model.save)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace `features` with `predicted_s` from the latest model, or 0 if none is saved."""
        versions = self._folder.numbers("version")
        if not versions:
            return examples.drop("features").withColumn("predicted_s", lit(0.0))
        model = LinearRegressionModel.load(
            self._folder.child(f"version={versions[-1]}")
        )
        return (
            model.transform(examples)
            .withColumn("predicted_s", greatest("prediction", lit(0.0)))
            .drop("features", "prediction")
        )


def compute_holdout_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout MAE of the model and of a training-median baseline."""
    actual = col("actual_s")
    held_out = col("held_out")
    median = predictions.filter(~held_out).agg(percentile_approx(actual, 0.5)).scalar()
    return (
        predictions.filter(held_out)
        .withColumn("median_s", median)
        .agg(
            count(actual).alias("orders"),
            avg(F.abs(actual - col("predicted_s"))).alias("mean_error_s"),
            avg(F.abs(actual - col("median_s"))).alias("median_guess_error_s"),
        )
    )
