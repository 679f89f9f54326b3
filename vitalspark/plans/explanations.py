"""Reasons behind a score: how far each measurement moves the probability.

The classifier is linear in the preprocessed features, so leaving a feature out
changes its sum by one term.  All ten probabilities of a request come from one
projection, without scoring it again and without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vitalspark import spec
from vitalspark.functions.columns import nan_to_null
from vitalspark.plans.training import fit_family_on_all
from vitalspark.sources.tables import read_table


def explain_requests(requests: DataFrame, prepare, weights: list[float], intercept: float) -> DataFrame:
    """One row per request and feature: its raw ``value``, the request's
    ``probability_disease``, ``probability_without`` (the feature alone were
    missing), their difference ``effect`` and its ``rank`` by size.

    ``prepare`` preprocesses the features, which ``weights`` and ``intercept``
    turn into log odds.  Missing values have no effect.
    """
    missing = requests.sparkSession.createDataFrame(
        [(None,) * len(spec.FEATURES)], StructType([StructField(c, DoubleType()) for c in spec.FEATURES]))
    filled = prepare.transform(missing).select(*spec.FEATURES).first()
    raw = {f"_raw_{c}": nan_to_null(F.col(c)) for c in spec.FEATURES}
    rows = prepare.transform(requests.select("request_id", *spec.FEATURES).withColumns(raw))
    odds = F.lit(intercept)
    for feature, weight in zip(spec.FEATURES, weights):
        odds = odds + F.lit(weight) * F.col(feature)
    rows = rows.withColumn("_odds", odds)

    def probability(log_odds):
        return 1 / (1 + F.exp(-log_odds))

    whole = probability(F.col("_odds"))
    reasons = []
    for place, (feature, weight) in enumerate(zip(spec.FEATURES, weights)):
        without = probability(F.col("_odds") + F.lit(weight) * (F.lit(filled[feature]) - F.col(feature)))
        reasons.append(F.struct((-F.abs(whole - without)).alias("size"), F.lit(place).alias("place"),
                                F.lit(feature).alias("feature"), F.col(f"_raw_{feature}").alias("value"),
                                without.alias("without")))
    ranked = rows.select("request_id", whole.alias("probability_disease"),
                         F.posexplode(F.sort_array(F.array(*reasons))).alias("pos", "reason"))
    return ranked.select(
        "request_id", "reason.feature", "reason.value", "probability_disease",
        F.col("reason.without").alias("probability_without"),
        (F.col("probability_disease") - F.col("reason.without")).alias("effect"), (F.col("pos") + 1).alias("rank"))


def explain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The reasons behind the score of every scoring request, under a logistic
    model fitted on the whole training table."""
    _, prepare, model = fit_family_on_all(spark, folder, "LogisticRegression")
    return explain_requests(read_table(spark, folder, "scoring_batches"), prepare,
                            [float(w) for w in model.coefficients], float(model.intercept))
