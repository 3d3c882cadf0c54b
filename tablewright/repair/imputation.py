"""Simple models that impute missing product categories and order delivery times.

Both are based on frequency tables, fitted with aggregations and applied with joins. This makes them
deterministic, and nothing has to fit in one machine's memory regardless of word or city cardinality.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import match_key, squeeze_spaces, words
from tablewright.operators.joins import lookup_join, join_lookups
from tablewright.operators.medians import compute_histogram_medians
from tablewright.runtime import materialize

# Integer vote weights make the total independent of summation order.
_VOTE_SCALE = 1_000_000
# The abbreviation for "city" that may precede a city's name.
_CITY_PREFIX = r"^г\. ?"
_MIN_CITY_ORDERS = 3


def _argmax(value_column: str, score_column: str) -> Column:
    """Return the ``value_column`` with the highest ``score_column``, breaking ties by the smallest value."""
    return F.min_by(value_column, F.struct(-F.col(score_column), value_column))


@dataclass(frozen=True)
class WordVoteClassifier:
    """A text classifier in which each word votes for its most frequent label.

    A vote's weight increases with how exclusively and how often the word occurs with that label. Words
    that occur under every label therefore carry little weight, so no stop-word list is needed.
    """

    votes: DataFrame
    commonest_label: str | None

    @classmethod
    def fit(
        cls, examples: DataFrame, text_column: str, label_column: str
    ) -> WordVoteClassifier:
        counts = (
            examples.select(F.explode(words(text_column)).alias("word"), label_column)
            .groupBy("word", label_column)
            .count()
        )
        purity = F.max("count") / (F.sum("count") + 2)
        votes = counts.groupBy("word").agg(
            _argmax(label_column, "count").alias("vote"),
            F.ceil(F.pow(purity, 4) * _VOTE_SCALE).alias("weight"),
        )
        return cls(
            materialize(votes),
            examples.groupBy(label_column)
            .count()
            .agg(_argmax(label_column, "count"))
            .first()[0],
        )

    def predict(
        self, df: DataFrame, id_column: str, text_column: str, output_column: str
    ) -> DataFrame:
        """Add the predicted label as ``output_column``; text with no known words gets the most frequent label."""
        tokens = df.select(id_column, F.explode(words(text_column)).alias("word"))
        predictions = (
            lookup_join(tokens, self.votes, "word", spread_by=[id_column])
            .groupBy(id_column, "vote")
            .agg(F.sum("weight").alias("score"))
            .groupBy(id_column)
            .agg(_argmax("vote", "score").alias(output_column))
        )
        return df.join(predictions, id_column, "left").withColumn(
            output_column, F.coalesce(output_column, F.lit(self.commonest_label))
        )


def with_delivery_features(orders: DataFrame, points: DataFrame) -> DataFrame:
    """Add the normalized ``city`` of each order's pickup point and the ``weekday`` of its order date."""
    city = F.regexp_replace(match_key(squeeze_spaces("city")), _CITY_PREFIX, "")
    cities = points.select("pickup_point_id", city.alias("city"))
    joined = lookup_join(
        orders, cities, "pickup_point_id", "left", spread_by=["order_id"]
    )
    return joined.withColumn("weekday", F.weekday("order_date"))


@dataclass(frozen=True)
class DeliveryTimeModel:
    """A model of delivery time as the city's median plus the median residual for the order's weekday.

    Medians minimize absolute error and are robust to outliers such as mistyped years. Input rows need
    the columns added by ``with_delivery_features``.
    """

    cities: DataFrame
    weekdays: DataFrame
    overall_days: float | None

    @classmethod
    def fit(cls, orders: DataFrame, days_column: str) -> DeliveryTimeModel:
        histogram = materialize(orders.groupBy("city", "weekday", days_column).count())
        city_medians = compute_histogram_medians(
            histogram, ["city"], days_column, "count"
        ).filter(F.col("value_count") >= _MIN_CITY_ORDERS)
        cities = city_medians.select("city", F.col("median").alias("city_days"))
        joined = lookup_join(histogram, cities, "city", spread_by=[days_column])
        residuals = joined.withColumn("delay", F.col(days_column) - F.col("city_days"))
        weekday_medians = compute_histogram_medians(
            residuals, ["weekday"], "delay", "count"
        )
        weekdays = materialize(
            weekday_medians.select("weekday", F.col("median").alias("delay"))
        )
        return cls(
            cities,
            weekdays,
            histogram.agg(F.percentile(days_column, 0.5, F.col("count"))).first()[0],
        )

    def predict(self, orders: DataFrame, output_column: str) -> DataFrame:
        """Add the predicted delivery days as ``output_column``; unknown cities fall back to the overall median."""
        joined = join_lookups(
            orders,
            {"city": self.cities, "weekday": self.weekdays},
            "left",
            spread_by=["order_id"],
        )
        days = F.coalesce("city_days", F.lit(self.overall_days)) + F.coalesce(
            "delay", F.lit(0)
        )
        return joined.select(
            *orders.columns,
            F.when(days < 0, 0).otherwise(days).cast("double").alias(output_column),
        )
