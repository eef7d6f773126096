"""Training the warehouse classifier, and the reports around it.

``train(spark, tables_dir)`` is the train job: training rows, labels, feature
preparation fitted on all rows, the seeded stratified split, balanced class
weights, a 200-tree forest fitted on the training side, hold-out predictions,
and the saved bundle.  The training rows and the split are written once to
the shared work folder, so the fit, the reports and a retried task read a
stable input instead of recomputing the joins.

A session trains once per tables folder; the report functions below reuse
that run.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from depotflow.operators import metrics
from depotflow.operators.assignment import pending_pair_features
from depotflow.operators.features import PAIR, assert_unique_pairs, assigned_pairs, training_set
from depotflow.operators.forest import (
    MAX_DEPTH,
    NUM_TREES,
    SEED,
    ModelBundle,
    fit_forest,
    load_bundle,
    publish_bundle,
    published_bundle_dir,
    save_bundle,
)
from depotflow.operators.neighbours import majority, nearest_neighbours
from depotflow.operators.preprocess import (
    LABEL_SCHEMA,
    PrepState,
    build_prep_model,
    coded_columns,
    encode_labels as label_table,
    fit_prep_state,
    levels_table,
    minmax_table,
)
from depotflow.operators.split import (
    DEFAULT_TEST_FRACTION,
    ClassQuota,
    allot_test_quotas,
    balanced_weights as class_weights,
    class_sizes,
    quota_table,
    split_rows,
)
from depotflow.session import new_version_name, work_dir
from depotflow.sources.committed import table_state
from depotflow.sources.tables import OPERATIONAL_TABLES, Tables, load_tables, table_path


@dataclass
class TrainedModel:
    """Everything one training run produced."""

    bundle_dir: str
    bundle: ModelBundle
    state: PrepState
    quotas: list[ClassQuota]
    split_dir: str
    predictions_dir: str
    #: Share of held-out rows whose warehouse is predicted; also written to ``report/accuracy`` beside the model.
    accuracy: float
    #: The slots with the largest importance; also in ``report/top_features``.
    top_features: list[tuple[str, float]]


_RUNS: dict[tuple, TrainedModel] = {}
_ROWS: dict[tuple, str] = {}


def _tables_key(tables_dir: str) -> str:
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def models_dir(spark: SparkSession, tables_dir: str) -> str:
    """Folder of all models trained on ``tables_dir``, one version each."""
    return work_dir(spark, "models", _tables_key(tables_dir))


def _session_key(spark: SparkSession, tables_dir: str) -> tuple:
    """Names the tables as they stand: reports share a run only until a table changes."""
    states = (table_state(spark, table_path(tables_dir, name)) for name in OPERATIONAL_TABLES)
    return (spark.sparkContext.applicationId, *states)


def write_training_rows(spark: SparkSession, tables: Tables, sales_mode: str = "per_receipt") -> str:
    """Build the training rows once and write them to a new folder; returns its path."""
    assert_unique_pairs(tables.capacities, tables.inventory)
    rows_dir = work_dir(spark, "training", new_version_name(), "rows")
    training_set(tables, sales_mode).write.parquet(rows_dir)
    return rows_dir


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The session's written training rows for ``tables_dir`` (built on first use)."""
    key = _session_key(spark, tables_dir)
    if key not in _ROWS:
        _ROWS[key] = write_training_rows(spark, load_tables(spark, tables_dir))
    return spark.read.parquet(_ROWS[key])


def fit_classifier(
    rows: DataFrame,
    prep: PipelineModel,
    weights: dict[int, float],
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> ModelBundle:
    """A forest over all ``rows``, prepared by ``prep``, one class per warehouse in ``weights``.

    The same rows and seed give the same trees on any cluster.
    """
    bundle = ModelBundle(prep, None, [(warehouse, label) for label, warehouse in enumerate(sorted(weights))])
    labelled = prep.transform(rows).withColumn("label", bundle.label_of(F.col("warehouse_id")))
    scratch_dir = work_dir(rows.sparkSession, "training", new_version_name(), "forest")
    class_weights = [weights[warehouse] for warehouse, _ in bundle.labels]
    bundle.forest = fit_forest(labelled, *coded_columns(prep), class_weights, scratch_dir, num_trees, max_depth, seed)
    return bundle


def train(
    spark: SparkSession,
    rows: DataFrame,
    bundle_dir: str,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    test_fraction: tuple[int, int] = DEFAULT_TEST_FRACTION,
    fit_on: str = "all",
) -> TrainedModel:
    """Run the train job on written training ``rows``; save the bundle and its report to ``bundle_dir``.

    ``test_fraction`` (numerator, denominator) of the rows is held out.  Ranges and
    levels of the features come from all rows, or with ``fit_on="train"`` only from
    those that aren't held out.
    """
    if fit_on not in ("all", "train"):
        raise ValueError(f"unknown fit_on {fit_on!r}")
    run_dir = work_dir(spark, "training", new_version_name())
    quotas = allot_test_quotas(class_sizes(rows), test_fraction)
    split_dir = f"{run_dir}/split"
    split_rows(rows, quota_table(spark, quotas), PAIR, seed).write.parquet(split_dir)
    split = spark.read.parquet(split_dir)
    train_side, test_side = split.where(~F.col("is_test")), split.where(F.col("is_test"))

    state = fit_prep_state(rows if fit_on == "all" else train_side)
    bundle = fit_classifier(train_side, build_prep_model(state, rows), class_weights(quotas), num_trees, max_depth, seed)
    save_bundle(spark, bundle, bundle_dir)

    predictions_dir = f"{run_dir}/predictions"
    bundle.predict(test_side).select(
        *PAIR, F.col("warehouse_id").alias("actual"), "predicted"
    ).write.parquet(predictions_dir)
    predictions = spark.read.parquet(predictions_dir)
    tables = {
        "accuracy": metrics.accuracy(predictions),
        "classes": metrics.classification_report(predictions),
        "top_features": feature_importances(spark, bundle),
    }
    for name, table in tables.items():
        table.coalesce(1).write.mode("overwrite").parquet(f"{bundle_dir}/report/{name}")
    accuracy = spark.read.parquet(f"{bundle_dir}/report/accuracy").first()["accuracy"]
    top = [tuple(row) for row in spark.read.parquet(f"{bundle_dir}/report/top_features").collect()]
    return TrainedModel(bundle_dir, bundle, state, quotas, split_dir, predictions_dir, accuracy, top)


def feature_importances(spark: SparkSession, bundle: ModelBundle, top_n: int = 10) -> DataFrame:
    """The ``top_n`` feature slots with the largest forest importance."""
    importances = bundle.forest.featureImportances.toArray().tolist()
    schema = StructType([StructField("slot", StringType()), StructField("importance", DoubleType())])
    table = spark.createDataFrame(list(zip(bundle.slot_names, importances)), schema)
    return table.orderBy(F.desc("importance"), "slot").limit(top_n)


def trained(spark: SparkSession, tables_dir: str) -> TrainedModel:
    """The session's training run on the tables as they stand, training and publishing on first use."""
    key = _session_key(spark, tables_dir)
    if key not in _RUNS:
        rows = training_rows(spark, tables_dir)
        version = new_version_name()
        _RUNS[key] = train(spark, rows, f"{models_dir(spark, tables_dir)}/{version}")
        publish_bundle(spark, models_dir(spark, tables_dir), version)
    return _RUNS[key]


def published_bundle(spark: SparkSession, tables_dir: str) -> ModelBundle:
    """The newest published model; a missing part aborts.  Trains only if none was ever published."""
    saved = published_bundle_dir(spark, models_dir(spark, tables_dir))
    return load_bundle(spark, saved or trained(spark, tables_dir).bundle_dir)


# ---------------------------------------------------------------- reports


def train_warehouse_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, evaluate and save; one row per class with split sizes and hold-out scores."""
    run = trained(spark, tables_dir)
    scores = metrics.per_class(spark.read.parquet(run.predictions_dir))
    sizes = quota_table(spark, run.quotas)
    return sizes.join(scores, "warehouse_id", "left").select(
        "warehouse_id",
        "train_rows",
        "test_rows",
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        F.coalesce("recall", F.lit(0.0)).alias("recall"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"),
    )


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows and the share whose warehouse the model predicts."""
    return metrics.accuracy(spark.read.parquet(trained(spark, tables_dir).predictions_dir))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per warehouse, with macro and weighted averages."""
    return metrics.classification_report(
        spark.read.parquet(trained(spark, tables_dir).predictions_dir)
    )


def top_features(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` feature slots with the largest forest importance."""
    return feature_importances(spark, trained(spark, tables_dir).bundle, top_n)


def save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the trained bundle as the newest version and return its label table."""
    run = trained(spark, tables_dir)
    models, version = models_dir(spark, tables_dir), new_version_name()
    save_bundle(spark, run.bundle, f"{models}/{version}")
    return spark.read.schema(LABEL_SCHEMA).parquet(f"{publish_bundle(spark, models, version)}/labels")


def candidate_scores(spark: SparkSession, tables: Tables, bundle: ModelBundle) -> DataFrame:
    """Class probabilities and own-class probability of every candidate pair."""
    assert_unique_pairs(tables.capacities, tables.inventory)
    return bundle.score(pending_pair_features(tables)).select(
        "product_id", "warehouse_id", "probabilities", "probability"
    )


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved bundle (failing if a part is missing) and score the candidates."""
    bundle = published_bundle(spark, tables_dir)
    return candidate_scores(spark, load_tables(spark, tables_dir), bundle).drop("probabilities")


def score_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All class probabilities and the own-class probability of every candidate pair."""
    bundle = published_bundle(spark, tables_dir)
    return candidate_scores(spark, load_tables(spark, tables_dir), bundle)


# ------------------------------------------------- preparation-only reports


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouses seen in training numbered 0..k-1 in ascending id order."""
    return label_table(assigned_pairs(load_tables(spark, tables_dir)))


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range of each numeric feature over all training rows."""
    return minmax_table(spark, fit_prep_state(training_rows(spark, tables_dir)))


def one_hot_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot slots of the two categorical features, in code-point order."""
    return levels_table(spark, fit_prep_state(training_rows(spark, tables_dir)))


def _prepared(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, object, list[tuple[int, int]]]:
    rows = training_rows(spark, tables_dir)
    state = fit_prep_state(rows)
    prep = build_prep_model(state, rows)
    labels = sorted((int(r.warehouse_id), int(r.label)) for r in label_table(rows).collect())
    return rows, prep, labels


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training row as its dense feature array and class label."""
    rows, prep, labels = _prepared(spark, tables_dir)
    bundle = ModelBundle(prep, None, labels)
    return prep.transform(rows).select(
        "product_id",
        "warehouse_id",
        bundle.label_of(F.col("warehouse_id")).alias("label"),
        vector_to_array("features").alias("features"),
    )


def candidate_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate pairs encoded with the preparation fitted on training rows."""
    rows, prep, _ = _prepared(spark, tables_dir)
    candidates = pending_pair_features(load_tables(spark, tables_dir))
    return prep.transform(candidates).select(
        "product_id", "warehouse_id", vector_to_array("features").alias("features")
    )


def _neighbours(spark: SparkSession, tables_dir: str, exact: bool) -> DataFrame:
    columns = [*PAIR, "features"]
    known, asked = (matrix(spark, tables_dir).select(*columns) for matrix in (feature_matrix, candidate_feature_matrix))
    return nearest_neighbours(known, asked, 5, work_dir(spark, "neighbours", new_version_name()), exact=exact)


def knn_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse of each candidate pair by majority vote of its five nearest training rows."""
    return majority(_neighbours(spark, tables_dir, exact=True))


def knn_classify_approximate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same vote among near training rows, searching one cell for each candidate pair."""
    return majority(_neighbours(spark, tables_dir, exact=False)).drop("votes")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, test rows and train rows per class of the seeded 80/20 split."""
    rows = training_rows(spark, tables_dir)
    quotas = allot_test_quotas(class_sizes(rows))
    return quota_table(spark, quotas).select("warehouse_id", "rows", "test_rows", "train_rows")


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: training rows and the weight ``N / (k * train_rows)``."""
    quotas = allot_test_quotas(class_sizes(training_rows(spark, tables_dir)))
    weights = class_weights(quotas)
    schema = "warehouse_id bigint, train_rows bigint, weight double"
    return spark.createDataFrame(
        [(q.warehouse_id, q.train_rows, weights[q.warehouse_id]) for q in quotas], schema
    )
