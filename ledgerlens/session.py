"""Spark session defaults and the shared working folder.

Jobs that write intermediate or published tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared by every
executor, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: adaptive execution for runtime re-planning
# (partition coalescing and skew-join splitting), UTC session time, and ANSI
# mode left on so that bad arithmetic fails loudly instead of producing NULLs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerlens",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the library's recommended settings.

    ``checkpoint_dir`` is applied only when given; on a cluster it should come
    from the cluster configuration, not from here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, from ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``.
    Raises when neither is set, because writing to a machine-local folder would
    lose data when an executor goes away.
    """
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_value:
        try:
            conf_value = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf_value = None
    if not conf_value:
        conf_value = spark.sparkContext.getCheckpointDir()
    if not conf_value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return conf_value.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A per-job folder under the shared folder."""
    return f"{shared_dir(spark)}/ledgerlens/{job}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-reused folder for one run of ``job``."""
    return f"{job_dir(spark, job)}/run-{uuid.uuid4().hex}"
