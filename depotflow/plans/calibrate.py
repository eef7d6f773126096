"""Calibrated warehouse probabilities, fitted on held-out rows and stored beside the model.

The assign job compares candidates by raw probabilities unless it is given
:func:`calibrated_scorer`.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.assignment import Scorer
from depotflow.operators.calibration import CORRECTIONS, corrected, fit_corrections, reliability
from depotflow.operators.features import PAIR
from depotflow.operators.forest import ModelBundle
from depotflow.operators.split import ClassQuota, quota_table, split_rows
from depotflow.plans.model import TrainedModel, trained
from depotflow.session import new_version_name, work_dir


def class_scores(bundle: ModelBundle, rows: DataFrame) -> DataFrame:
    """``(warehouse_id, probability, is_true, judged)`` for every row and class."""
    scored = bundle.transform(rows).select(
        F.col("warehouse_id").alias("actual"), "judged", F.posexplode(vector_to_array("probability")).alias("label", "probability")
    )
    warehouse = bundle.warehouse_of(F.col("label"))
    return scored.select(warehouse.alias("warehouse_id"), "probability", (warehouse == F.col("actual")).alias("is_true"), "judged")


def calibrate(spark: SparkSession, run: TrainedModel, seed: int = 42) -> DataFrame:
    """Fit corrections on half of the held-out rows, store them beside the model, and judge them on the rest.

    Returns :func:`reliability` of the ``raw`` and ``calibrated`` probabilities.
    """
    held_out = spark.read.parquet(run.split_dir).where("is_test").drop("is_test").withColumn("everything", F.lit(0).cast("bigint"))
    n = held_out.count()
    halves = split_rows(held_out, quota_table(spark, [ClassQuota(0, n, -(-n // 2))]), PAIR, seed, "everything")
    scores_dir = work_dir(spark, "calibration", new_version_name())
    class_scores(run.bundle, halves.withColumnRenamed("is_test", "judged")).write.parquet(scores_dir)
    scores = spark.read.parquet(scores_dir)
    fit_corrections(scores.where("not judged")).write.mode("overwrite").parquet(f"{run.bundle_dir}/corrections")

    raw = scores.where("judged")
    tables = {"raw": raw, "calibrated": corrected(raw, stored_corrections(spark, run.bundle_dir))}
    before, after = (reliability(table).withColumn("method", F.lit(name)) for name, table in tables.items())
    return before.unionByName(after).select("method", "tenth", "pairs", "mean_probability", "observed_share")


def stored_corrections(spark: SparkSession, bundle_dir: str) -> DataFrame:
    return spark.read.schema(CORRECTIONS).parquet(f"{bundle_dir}/corrections")


def calibrated_scorer(spark: SparkSession, bundle: ModelBundle, bundle_dir: str) -> Scorer:
    """Scores candidates by the corrected probability of their own warehouse."""
    return lambda pairs: corrected(bundle.own_class_probability(pairs), stored_corrections(spark, bundle_dir))


def calibrate_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the model's probabilities match what happened, before and after correcting them."""
    return calibrate(spark, trained(spark, tables_dir))
