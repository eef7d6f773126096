"""Which tables below a folder a job has finished writing.

A Spark write leaves ``_SUCCESS`` in the folder as its last step, so a folder without
it is an interrupted write.  Errors of the storage itself are raised, never read as
"nothing there".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    files, located = _located(spark, path)
    return files.exists(located) and files.getFileStatus(located).isDirectory()


def mounted_folder(spark: SparkSession, path: str) -> tuple[str, str] | None:
    """A folder of the machines' own file system as Python opens it, and what paths in it start with in Spark.

    None if ``path`` lies in another store or is no folder.
    """
    files, located = _located(spark, path)
    if files.getUri().getScheme() != "file" or not is_folder(spark, path):
        return None
    full = files.makeQualified(located)
    return full.toUri().getPath(), f"{full.toString().rstrip('/')}/"


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The finished tables whose paths match ``pattern``, in order of name."""
    files, located = _located(spark, f"{pattern}/_SUCCESS")
    return sorted(found.getPath().getParent().toString() for found in files.globStatus(located) or [])


def committed_table(spark: SparkSession, pattern: str) -> DataFrame | None:
    """All finished tables whose paths match ``pattern`` as one, or None if there is none."""
    folders = committed_folders(spark, pattern)
    return spark.read.parquet(*folders) if folders else None


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter with which a stream reads the table at ``path``, a folder or one file."""
    if is_folder(spark, path):
        return path, None
    folder, _, name = path.rpartition("/")
    return folder, name


def table_state(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of every file of the table at ``path``; differs as soon as the table does."""
    files, located = _located(spark, path)
    found, state = files.listFiles(located, True), []
    while found.hasNext():
        file = found.next()
        state.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(state))
