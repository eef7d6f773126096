"""Hold-out metrics of a classifier, as aggregates over the prediction rows.

Rows carry the true class in ``actual`` and the predicted class in
``predicted`` (both warehouse ids).  Per class: precision = correct /
predicted, recall = correct / actual, F1 their harmonic mean, with 0/0 read
as 0; a class that is only predicted has support 0.  The averages follow:
"macro avg" is the plain mean of the class rows, "weighted avg" weights them
by support, and both carry the test size as support.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def accuracy(predictions: DataFrame) -> DataFrame:
    """One row: ``test_rows`` and the share predicted correctly."""
    return predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"),
    )


def per_class(predictions: DataFrame) -> DataFrame:
    """``(warehouse_id, precision, recall, f1, support)`` for every true or predicted class."""
    actual = predictions.groupBy(F.col("actual").alias("warehouse_id")).agg(
        F.count(F.lit(1)).alias("support"),
        F.sum((F.col("actual") == F.col("predicted")).cast("long")).alias("correct"),
    )
    predicted = predictions.groupBy(F.col("predicted").alias("warehouse_id")).agg(
        F.count(F.lit(1)).alias("n_predicted")
    )
    joined = actual.join(predicted, "warehouse_id", "full_outer").na.fill(
        0, ["support", "correct", "n_predicted"]
    )
    precision = _ratio(F.col("correct"), F.col("n_predicted"))
    recall = _ratio(F.col("correct"), F.col("support"))
    return joined.select(
        "warehouse_id",
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"),
        F.col("support").cast("bigint").alias("support"),
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Class rows named by warehouse id, then 'macro avg' and 'weighted avg'."""
    classes = per_class(predictions)
    rows = classes.select(
        F.col("warehouse_id").cast("string").alias("class"), "precision", "recall", "f1", "support"
    )
    total = F.sum("support")
    averages = classes.agg(
        F.avg("precision").alias("m_p"),
        F.avg("recall").alias("m_r"),
        F.avg("f1").alias("m_f"),
        _ratio(F.sum(F.col("precision") * F.col("support")), total).alias("w_p"),
        _ratio(F.sum(F.col("recall") * F.col("support")), total).alias("w_r"),
        _ratio(F.sum(F.col("f1") * F.col("support")), total).alias("w_f"),
        total.cast("bigint").alias("n"),
    )
    macro = averages.select(
        F.lit("macro avg").alias("class"),
        F.col("m_p").alias("precision"),
        F.col("m_r").alias("recall"),
        F.col("m_f").alias("f1"),
        F.col("n").alias("support"),
    )
    weighted = averages.select(
        F.lit("weighted avg").alias("class"),
        F.col("w_p").alias("precision"),
        F.col("w_r").alias("recall"),
        F.col("w_f").alias("f1"),
        F.col("n").alias("support"),
    )
    return rows.unionByName(macro).unionByName(weighted)
