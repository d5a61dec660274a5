"""Tables replaced whole, one committed version at a time.

Each version of a table is written to its own folder, ``v00000``, ``v00001``
and so on, under the table path.  A version counts only once Spark has written
its ``_SUCCESS`` marker at job commit, so a job stopped half-way leaves a
folder that readers ignore, and a rerun writes the next folder instead of
mixing with partial files.  Readers always see exactly one complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v"
_WIDTH = 5


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _versions(spark: SparkSession, table_path: str) -> list[tuple[int, bool]]:
    """(version number, committed) for every version folder under the table."""
    fs, jvm = _filesystem(spark, table_path)
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(name[len(_PREFIX):]), committed))
    return sorted(found)


def _version_path(table_path: str, number: int) -> str:
    return f"{table_path.rstrip('/')}/{_PREFIX}{number:0{_WIDTH}d}"


def latest_version(spark: SparkSession, table_path: str) -> str | None:
    committed = [n for n, ok in _versions(spark, table_path) if ok]
    return _version_path(table_path, committed[-1]) if committed else None


def read_latest(spark: SparkSession, table_path: str) -> DataFrame | None:
    path = latest_version(spark, table_path)
    return spark.read.parquet(path) if path else None


def commit_version(spark: SparkSession, df: DataFrame, table_path: str) -> str:
    """Write ``df`` as the table's next version and return its path.

    The new folder number follows every existing folder, committed or not, so
    a retry never writes into the leftovers of a stopped attempt.
    """
    existing = _versions(spark, table_path)
    number = existing[-1][0] + 1 if existing else 0
    path = _version_path(table_path, number)
    df.write.parquet(path)
    return path


def begin_version(spark: SparkSession, table_path: str) -> str:
    """Path of the next version folder, for a job that writes several outputs."""
    existing = _versions(spark, table_path)
    number = existing[-1][0] + 1 if existing else 0
    return _version_path(table_path, number)


def mark_committed(spark: SparkSession, version_path: str) -> None:
    """Publish a version folder whose outputs are all written."""
    fs, jvm = _filesystem(spark, version_path)
    marker = jvm.org.apache.hadoop.fs.Path(version_path, "_SUCCESS")
    fs.create(marker, True).close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = _filesystem(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Immediate subfolders of ``path`` in name order; none if it does not exist."""
    fs, jvm = _filesystem(spark, path)
    root = jvm.org.apache.hadoop.fs.Path(path)
    found = fs.listStatus(root) if fs.exists(root) else []
    return sorted(status.getPath().toString() for status in found if status.isDirectory())


def committed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Immediate subfolders of ``path`` whose write completed (``_SUCCESS`` present)."""
    return [folder for folder in subfolders(spark, path) if path_exists(spark, f"{folder}/_SUCCESS")]
