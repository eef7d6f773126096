"""Correcting probabilities so that they say how often a class is really the right one.

For every class a step function that never falls is fitted to held-out rows (isotonic
regression).  Rows are first counted by class and probability rounded to ``BINS``, so a
fit holds no more than that many numbers however many rows there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct probabilities that a fit tells apart.
BINS = 10_000

CORRECTIONS = "warehouse_id bigint, upto array<double>, corrected array<double>"


def rising_steps(hits: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last place and share of hits of each step of the best fit that never falls."""
    steps: list[list[float]] = []
    for place, (hit, n) in enumerate(zip(hits.tolist(), rows.tolist())):
        steps.append([place, hit, n])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last, hit, n = steps.pop()
            steps[-1] = [last, steps[-1][1] + hit, steps[-1][2] + n]
    return np.array([int(x[0]) for x in steps]), np.array([x[1] / x[2] for x in steps])


def fit_corrections(scored: DataFrame) -> DataFrame:
    """``(warehouse_id, upto, corrected)``: each class's steps, from rows ``(warehouse_id, probability, is_true)``."""
    binned = scored.groupBy("warehouse_id", F.round(F.col("probability") * BINS).alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_true").alias("hits"), F.max("probability").alias("upto")
    )

    def fit(bins: pd.DataFrame) -> pd.DataFrame:
        bins = bins.sort_values("bin")
        last, shares = rising_steps(bins["hits"].to_numpy(), bins["rows"].to_numpy())
        upto = bins["upto"].to_numpy()[last]
        return pd.DataFrame({"warehouse_id": bins["warehouse_id"].iloc[:1], "upto": [upto], "corrected": [shares]})

    return binned.groupBy("warehouse_id").applyInPandas(fit, CORRECTIONS)


def corrected(scored: DataFrame, corrections: DataFrame) -> DataFrame:
    """``scored`` with corrected ``probability``; above the last step its share counts, unknown classes stay as they are."""
    step = F.least(F.size(F.filter("upto", lambda x: x < F.col("probability"))), F.size("upto") - 1)
    value = F.coalesce(F.get("corrected", step), F.col("probability"))
    # one row for each class
    return scored.join(F.broadcast(corrections), "warehouse_id", "left").withColumn("probability", value).select(scored.columns)


def reliability(scored: DataFrame) -> DataFrame:
    """For each tenth of ``probability``: rows, their mean probability, and the share for which ``is_true``."""
    tenth = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return scored.groupBy(tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("is_true").cast("double")).alias("observed_share"),
    )
