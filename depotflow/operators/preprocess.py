"""Feature preparation: labels, scaling and one-hot levels, fitted once.

The fitted state is small -- k labels, eight numbers and the level lists of
two categorical columns -- and is the only thing that reaches the driver.
It is turned into a Spark ML ``PipelineModel`` so it is saved, loaded and
applied like any other model stage:

* ``SQLTransformer`` -- NULL numbers read as 0, min-max scaling written as
  column arithmetic (Spark's ``MinMaxScaler`` maps a constant column to 0.5;
  here it maps to ``x - min``), and the level text of each categorical column;
* ``StringIndexerModel.from_labels`` -- levels in code-point order, unseen
  levels sent to the extra "keep" index;
* ``OneHotEncoderModel`` with ``dropLast`` -- the "keep" index is the dropped
  slot, so an unseen level encodes as all zeros;
* ``VectorAssembler`` -- numbers first, then the two one-hot blocks.

Labels are numbered in ascending numeric ``warehouse_id`` order (``StringIndexer``
would order ``"10"`` before ``"2"``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from depotflow.functions.categories import NULL_CATEGORIES_LEVEL, categories_level
from depotflow.operators.features import NUMERIC_FEATURES

#: Level text standing for a NULL product category inside the model.  It
#: holds a control character, so no real category text can equal it.
NULL_CATEGORY_TOKEN = "\u0001None"

#: How a NULL category is shown in level and slot names.
NULL_CATEGORY_NAME = "None"

#: Prefix of every level text inside the model: ML attribute names may not be
#: empty, and an empty category is a level of its own.
LEVEL_PREFIX = "="

CATEGORICAL_FEATURES = ("category", "categories")

_SCALED = [f"_scaled_{c}" for c in NUMERIC_FEATURES]


def encode_labels(training: DataFrame) -> DataFrame:
    """``(warehouse_id, label)``: classes 0..k-1 in ascending numeric order.

    The window has no partition key, but it runs over the distinct labels
    only, one row per class.
    """
    return (
        training.select("warehouse_id")
        .distinct()
        .select(
            "warehouse_id",
            (F.row_number().over(Window.orderBy("warehouse_id")) - 1).cast("int").alias("label"),
        )
    )


@dataclass(frozen=True)
class PrepState:
    """What feature preparation learned from the training rows."""

    mins: tuple[float, ...]
    maxs: tuple[float, ...]
    category_levels: tuple[str | None, ...]
    categories_levels: tuple[str, ...]

    @property
    def slot_names(self) -> list[str]:
        names = list(NUMERIC_FEATURES)
        names += [f"category_{NULL_CATEGORY_NAME if v is None else v}" for v in self.category_levels]
        names += [f"categories_{v}" for v in self.categories_levels]
        return names


def _code_point_order(values: list[str | None]) -> list[str | None]:
    """Sort texts by code point; a NULL goes last."""
    present = sorted(v for v in values if v is not None)
    return present + ([None] if any(v is None for v in values) else [])


def fit_prep_state(training: DataFrame) -> PrepState:
    """Fit ranges and levels over all training rows (one aggregate job each)."""
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("double") for c in NUMERIC_FEATURES]
    aggs = [F.min(x).alias(f"min_{c}") for x, c in zip(filled, NUMERIC_FEATURES)]
    aggs += [F.max(x).alias(f"max_{c}") for x, c in zip(filled, NUMERIC_FEATURES)]
    aggs += [
        F.collect_set(F.coalesce(F.col("category"), F.lit(NULL_CATEGORY_TOKEN))).alias("cat"),
        F.collect_set(categories_level(F.col("categories"))).alias("cats"),
    ]
    row = training.agg(*aggs).first()
    if row is None or row[f"min_{NUMERIC_FEATURES[0]}"] is None:
        raise ValueError("no training rows to fit feature preparation on")
    cat = [None if v == NULL_CATEGORY_TOKEN else v for v in row["cat"]]
    return PrepState(
        mins=tuple(float(row[f"min_{c}"]) for c in NUMERIC_FEATURES),
        maxs=tuple(float(row[f"max_{c}"]) for c in NUMERIC_FEATURES),
        category_levels=tuple(_code_point_order(cat)),
        categories_levels=tuple(_code_point_order(list(row["cats"]))),
    )


def _sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("\u0001", "\\u0001")
    return f"'{escaped}'"


def _scaling_sql(state: PrepState) -> str:
    parts = ["SELECT *"]
    for name, out, lo, hi in zip(NUMERIC_FEATURES, _SCALED, state.mins, state.maxs):
        span = hi - lo if hi != lo else 1.0
        parts.append(f"(CAST(coalesce({name}, 0) AS DOUBLE) - ({lo!r})) / ({span!r}) AS {out}")
    prefix = _sql_string(LEVEL_PREFIX)
    parts.append(
        f"coalesce(concat({prefix}, category), {_sql_string(NULL_CATEGORY_TOKEN)}) AS _level_category"
    )
    parts.append(
        f"concat({prefix}, coalesce(categories, {_sql_string(NULL_CATEGORIES_LEVEL)})) AS _level_categories"
    )
    return ", ".join(parts) + " FROM __THIS__"


def build_prep_model(state: PrepState, training: DataFrame) -> PipelineModel:
    """The fitted state as a ``PipelineModel`` producing a ``features`` vector."""
    scale = SQLTransformer(statement=_scaling_sql(state))
    cat_labels = [NULL_CATEGORY_TOKEN if v is None else LEVEL_PREFIX + v for v in state.category_levels]
    index_cat = StringIndexerModel.from_labels(
        cat_labels, inputCol="_level_category", outputCol="_index_category", handleInvalid="keep"
    )
    index_cats = StringIndexerModel.from_labels(
        [LEVEL_PREFIX + v for v in state.categories_levels],
        inputCol="_level_categories",
        outputCol="_index_categories",
        handleInvalid="keep",
    )
    indexed = index_cats.transform(index_cat.transform(scale.transform(training.limit(0))))
    one_hot = OneHotEncoder(
        inputCols=["_index_category", "_index_categories"],
        outputCols=["_onehot_category", "_onehot_categories"],
        dropLast=True,
    ).fit(indexed)
    assemble = VectorAssembler(
        inputCols=[*_SCALED, "_onehot_category", "_onehot_categories"], outputCol="features"
    )
    return PipelineModel(stages=[scale, index_cat, index_cats, one_hot, assemble])


def minmax_table(spark: SparkSession, state: PrepState) -> DataFrame:
    """``(feature, min_value, max_value)`` of the fitted scaling."""
    schema = StructType(
        [
            StructField("feature", StringType()),
            StructField("min_value", DoubleType()),
            StructField("max_value", DoubleType()),
        ]
    )
    rows = list(zip(NUMERIC_FEATURES, state.mins, state.maxs))
    return spark.createDataFrame(rows, schema)


def levels_table(spark: SparkSession, state: PrepState) -> DataFrame:
    """``(feature, level, slot)`` of the fitted one-hot levels."""
    schema = StructType(
        [
            StructField("feature", StringType()),
            StructField("level", StringType()),
            StructField("slot", IntegerType()),
        ]
    )
    rows = [
        ("category", NULL_CATEGORY_NAME if v is None else v, i)
        for i, v in enumerate(state.category_levels)
    ]
    rows += [("categories", v, i) for i, v in enumerate(state.categories_levels)]
    return spark.createDataFrame(rows, schema)


def slot_names_of(prep: PipelineModel) -> list[str]:
    """Slot names of a fitted preparation model, in vector order."""
    index_cat, index_cats = prep.stages[1], prep.stages[2]
    names = list(NUMERIC_FEATURES)
    cut = len(LEVEL_PREFIX)
    names += [
        f"category_{NULL_CATEGORY_NAME if v == NULL_CATEGORY_TOKEN else v[cut:]}"
        for v in index_cat.labels
    ]
    names += [f"categories_{v[cut:]}" for v in index_cats.labels]
    return names


def coded_columns(prep: PipelineModel) -> tuple[list[str], dict[str, int]]:
    """What ``features`` is assembled from: the scaled numbers, and the level indexes with their number of levels."""
    return list(_SCALED), {index.getOutputCol(): len(index.labels) for index in prep.stages[1:3]}


LABEL_SCHEMA = StructType([StructField("warehouse_id", LongType()), StructField("label", IntegerType())])
