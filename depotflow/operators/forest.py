"""The warehouse classifier: a random forest over the prepared features.

A fitted model is a *bundle* of three parts saved in one folder:

* ``prep/``   -- the feature preparation ``PipelineModel``;
* ``forest/`` -- the ``RandomForestClassificationModel``;
* ``labels/`` -- the label table ``(warehouse_id, label)`` as Parquet.

Loading fails if any part is missing.  A models folder holds one bundle per version, and
``published/<version>`` beside them, written last, names those that jobs may load: "never
published" and "a part is gone" stay apart.  Scoring adds the probability of every
class and the probability of the candidate's *own* warehouse class -- 0.0
when the model never saw that warehouse.  Only the label table (one row per
class) is read to the driver; it becomes a literal map in the plan, so no
join is needed to look a class up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.sources.committed import committed_folders
from depotflow.operators.preprocess import LABEL_SCHEMA, slot_names_of
from depotflow.operators.tree_growth import grow_trees

#: Forest settings: 200 trees, Gini, bootstrap, square-root feature sampling.
#: Trees grow as deep as Spark allows (30 levels).
NUM_TREES = 200
MAX_DEPTH = 30
SEED = 42


def spread_for_scoring(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before the CPU-heavy tree traversal.

    Candidate tables are small in bytes, so adaptive execution coalesces them
    into very few partitions; scoring 200 deep trees per row would then run
    in one task.  An explicit partition count (the larger of the cluster's
    parallelism and the shuffle partition setting) is kept as given.
    """
    spark = df.sparkSession
    count = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "200")),
    )
    return df.repartition(count)


class MissingModelPart(FileNotFoundError):
    """A part of a saved model bundle is missing or unreadable."""


def fit_forest(
    rows: DataFrame,
    numbers: list[str],
    levels: dict[str, int],
    class_weights: list[float],
    scratch_dir: str,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> RandomForestClassificationModel:
    """Fit on the columns ``numbers``, the level indexes ``levels`` (with their number of levels) and ``label``.

    The model reads the same as a ``features`` vector: numbers first, then a one-hot block for
    each column of levels.  ``scratch_dir`` is a new folder that all tasks can reach.
    """
    spark, slots = rows.sparkSession, len(numbers) + sum(levels.values())
    nodes = grow_trees(rows, numbers, levels, class_weights, scratch_dir, num_trees, max_depth, seed)
    # A forest of bare roots brings Spark's model settings; the grown nodes take their place.
    roots = spark.createDataFrame([(Vectors.sparse(slots, {}), float(c)) for c in range(len(class_weights))], ["features", "label"])
    RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, seed=seed, featureSubsetStrategy="sqrt").fit(roots).save(f"{scratch_dir}/forest")
    nodes.write.mode("overwrite").parquet(f"{scratch_dir}/forest/data")
    return RandomForestClassificationModel.load(f"{scratch_dir}/forest")


@dataclass
class ModelBundle:
    prep: PipelineModel
    forest: RandomForestClassificationModel
    labels: list[tuple[int, int]]

    @property
    def slot_names(self) -> list[str]:
        return slot_names_of(self.prep)

    def label_of(self, warehouse_id: Column) -> Column:
        """The class index of a warehouse, NULL when the model lacks it."""
        if not self.labels:
            return F.lit(None).cast("int")
        pairs = []
        for wid, label in self.labels:
            pairs += [F.lit(wid).cast("bigint"), F.lit(label).cast("int")]
        return F.element_at(F.create_map(*pairs), warehouse_id)

    def warehouse_of(self, label: Column) -> Column:
        """The warehouse id of a class index."""
        pairs = []
        for wid, lab in self.labels:
            pairs += [F.lit(lab).cast("int"), F.lit(wid).cast("bigint")]
        return F.element_at(F.create_map(*pairs), label.cast("int"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Prepared features plus the forest's ``probability`` and ``prediction`` columns."""
        return self.forest.transform(self.prep.transform(spread_for_scoring(df)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` (one per class, label order) and own-class ``probability``."""
        out = self.transform(df).withColumn("probabilities", vector_to_array("probability"))
        own = F.try_element_at(F.col("probabilities"), self.label_of(F.col("warehouse_id")) + 1)
        keep = [c for c in df.columns]
        return out.select(*keep, "probabilities", F.coalesce(own, F.lit(0.0)).alias("probability"))

    def own_class_probability(self, df: DataFrame) -> DataFrame:
        """Scorer for the assignment rules: ``df`` plus ``probability``."""
        return self.score(df).drop("probabilities")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``: the warehouse of the most probable class."""
        out = self.transform(df)
        return out.select(*df.columns, self.warehouse_of(F.col("prediction")).alias("predicted"))


def save_bundle(spark: SparkSession, bundle: ModelBundle, path: str) -> str:
    """Write the three parts below ``path``."""
    bundle.prep.write().overwrite().save(f"{path}/prep")
    bundle.forest.write().overwrite().save(f"{path}/forest")
    spark.createDataFrame(bundle.labels, LABEL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{path}/labels"
    )
    return path


def publish_bundle(spark: SparkSession, models_dir: str, version: str) -> str:
    """Make the saved bundle ``version`` the one that jobs load; returns its path."""
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").parquet(f"{models_dir}/published/{version}")
    return f"{models_dir}/{version}"


def published_bundle_dir(spark: SparkSession, models_dir: str) -> str | None:
    """The newest published version in ``models_dir``, whether or not all its parts are still there."""
    published = committed_folders(spark, f"{models_dir}/published/v*")
    return f"{models_dir}/{published[-1].rpartition('/')[2]}" if published else None


def load_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Read a bundle; raise :class:`MissingModelPart` if a part is missing."""
    try:
        prep = PipelineModel.load(f"{path}/prep")
    except Exception as exc:
        raise MissingModelPart(f"feature preparation missing or unreadable under {path}") from exc
    try:
        forest = RandomForestClassificationModel.load(f"{path}/forest")
    except Exception as exc:
        raise MissingModelPart(f"forest missing or unreadable under {path}") from exc
    try:
        rows = spark.read.schema(LABEL_SCHEMA).parquet(f"{path}/labels").collect()
    except Exception as exc:
        raise MissingModelPart(f"label table missing or unreadable under {path}") from exc
    labels = sorted((int(r.warehouse_id), int(r.label)) for r in rows)
    if not labels or len(labels) != forest.numClasses:
        raise MissingModelPart(
            f"label table under {path} has {len(labels)} classes, the forest {forest.numClasses}"
        )
    return ModelBundle(prep, forest, labels)
