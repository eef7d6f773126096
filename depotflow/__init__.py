"""Warehouse put-away on Spark.

Goods receipts arrive as documents, become receipt rows, and each pending
receipt is placed in one warehouse.  The package rebuilds the three batch jobs
of that workflow -- ingest, train and assign -- as set-at-a-time DataFrame and
Spark ML plans:

* ``sources``   -- table schemas, Parquet/JDBC readers, document listings and
  the table writers (appends and snapshots).
* ``functions`` -- column expressions: text cleaning, category lists, the
  capacity rule and receipt-field patterns.
* ``operators`` -- DataFrame -> DataFrame building blocks (features,
  eligibility, capacity, preprocessing, split, metrics, neighbours, ingest).
* ``plans``     -- the end-to-end jobs and one function per report, each
  taking ``(spark, tables_dir)``.
* ``streaming`` -- incremental forms of ingest and assignment.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
