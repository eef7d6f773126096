"""Session settings and the shared work folder.

Jobs that persist something (model bundles, receipt snapshots, staged
decisions, stream progress) write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared storage on a real cluster, so
a lost executor or a restarted driver still finds what was written.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

#: Settings the jobs are written for.  AQE re-plans joins from runtime sizes
#: (so small sides are broadcast only after their size is measured) and splits
#: skewed shuffle partitions, which the hot products in receipts and sales need.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a machine-local fallback would not
    survive the loss of the machine that wrote it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call SparkContext.setCheckpointDir) before running jobs that write"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_dir(spark, "models", "latest")``."""
    return "/".join([checkpoint_root(spark), "depotflow", *parts])


def new_version_name() -> str:
    """A sortable, unique folder name for a new table version."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"
