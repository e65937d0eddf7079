"""Order propensity from early-session behaviour.

Features come only from a session's first hits (hit numbers up to
``early_hits``): which screens were reached
(screen names normalised for case, spacing and hyphens), how many early hits
there were and how fast they came, the platform and device, and the visit
number. Transaction ids and the order confirmation screen are never used as
features. The label is whether any hit of the session carries a transaction id
(``(not set)`` marks a hit without one). Where one of the first hits does, there is nothing
left to predict: such sessions are marked ``ordered_early`` and are neither fitted nor evaluated.

Visitors are split into training and held-out sets by a seeded hash of their
id, so all sessions of a visitor are on one side and the split is stable across runs. The model is a
Spark ML logistic regression, fitted with distributed tree aggregation; every
session is then scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeys.functions.columns import session_key
from journeys.operators.sessions import hit_fields
from journeys.plans.sessions import normalised_screen
from journeys.sources.tables import session_export

#: Screens whose early presence is a feature (after normalisation).
EARLY_SCREENS = ("home", "shop_list", "shop_details", "search", "cart", "checkout", "account", "other")


def early_session_features(sessions: DataFrame, early_hits: int = 3) -> DataFrame:
    """One row per session: label, early screen flags, pace, platform, device and visit number.

    All per-row values are computed inside the row with array functions; one
    aggregation by session combines midnight splits and repeated rows with
    ``max``, so copies never count twice.
    """
    early = F.filter(
        hit_fields(sessions, "hitNumber", "time", "transactionId", "customDimensions"), lambda h: h["hitNumber"] <= early_hits
    )
    early_screens = F.flatten(
        F.transform(
            early,
            lambda h: F.transform(
                F.filter(F.coalesce(h["customDimensions"], F.array()), lambda d: d["index"] == 11),
                lambda d: normalised_screen(d["value"]),
            ),
        )
    )

    def is_order(transaction):
        return F.coalesce(~F.btrim(transaction).isin("", "(not set)"), F.lit(False))

    rows = sessions.select(
        session_key().alias("session"),
        "fullvisitorid",
        "operatingSystem",
        F.col("device.deviceCategory").alias("device"),
        F.col("device.isMobile").alias("is_mobile"),
        "visitNumber",
        F.coalesce(F.exists("hit.transactionId", is_order), F.lit(False)).alias("ordered"),
        F.coalesce(F.exists(early, lambda h: is_order(h["transactionId"])), F.lit(False)).alias("ordered_early"),
        F.greatest(F.coalesce(F.size(early), F.lit(0)), F.lit(0)).alias("early_count"),
        F.array_max(F.transform(early, lambda h: h["time"])).alias("early_ms"),
        *[F.array_contains(early_screens, s).alias(f"saw_{s}") for s in EARLY_SCREENS],
    ).where(F.col("session").isNotNull())
    return rows.groupBy("session").agg(
        F.max("fullvisitorid").alias("fullvisitorid"),
        F.max("ordered").cast("double").alias("label"),
        F.max("ordered_early").alias("ordered_early"),
        F.coalesce(F.max("operatingSystem"), F.lit("(none)")).alias("platform"),
        F.coalesce(F.max("device"), F.lit("(none)")).alias("device"),
        F.coalesce(F.max(F.col("is_mobile").cast("double")), F.lit(0.0)).alias("is_mobile"),
        F.log1p(F.coalesce(F.max("visitNumber"), F.lit(0)).cast("double")).alias("log_visit_number"),
        F.max("early_count").cast("double").alias("early_count"),
        F.log1p(F.coalesce(F.max("early_ms"), F.lit(0)).cast("double") / 1000.0).alias("log_early_seconds"),
        *[F.coalesce(F.max(f"saw_{s}"), F.lit(False)).cast("double").alias(f"saw_{s}") for s in EARLY_SCREENS],
    )


def held_out(visitor, seed: int = 17, fraction: float = 0.2):
    """True for the held-out share of visitors, chosen by a seeded hash of the id."""
    unit = F.pmod(F.xxhash64(F.lit(seed), visitor), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return unit < F.lit(fraction)


def _pipeline() -> Pipeline:
    numeric = ["is_mobile", "log_visit_number", "early_count", "log_early_seconds"] + [
        f"saw_{s}" for s in EARLY_SCREENS
    ]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["platform", "device"], outputCols=["platform_ix", "device_ix"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["platform_ix", "device_ix"], outputCols=["platform_vec", "device_vec"]),
            VectorAssembler(inputCols=numeric + ["platform_vec", "device_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return early_session_features(session_export(spark, folder)).withColumn("held_out", held_out(F.col("fullvisitorid")))


def _scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).select(
        "session",
        "fullvisitorid",
        "held_out",
        "ordered_early",
        "label",
        vector_to_array("probability")[1].alias("probability"),
        "prediction",
    )


def fit_order_propensity(spark: SparkSession, folder: str, model_path: str | None = None) -> PipelineModel:
    """Fit the model on the training sessions; save it to ``model_path`` when given."""
    model = _pipeline().fit(_features(spark, folder).where("NOT held_out AND NOT ordered_early"))
    if model_path is not None:
        model.write().overwrite().save(model_path)
    return model


def score_order_propensity(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Score every session of ``folder`` with a model saved by :func:`fit_order_propensity`."""
    return _scores(PipelineModel.load(model_path), _features(spark, folder))


def order_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every session with its probability of placing an order.

    Columns: session, fullvisitorid, held_out (not used for fitting),
    ordered_early (an order was among the first hits), label (1.0 if the session ordered), probability and prediction.
    """
    return _scores(fit_order_propensity(spark, folder), _features(spark, folder))


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out sessions that had not ordered early."""
    test = scored.where("held_out AND NOT ordered_early").select("label", F.col("probability").alias("rawPrediction"))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(test)
