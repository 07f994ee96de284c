"""Session construction and the shared work folder.

Jobs that must write tables (side tables, quarantines, streaming state and
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared storage on a cluster, so
written tables survive the loss of any executor. The library never invents a
machine-local folder: when the setting is absent, a job fails with a clear
message, and only callers such as tests set it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "eventide",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    UTC session time keeps hour and day windows aligned to UTC; AQE lets Spark
    coalesce small shuffles and split skewed ones at run time. The master and
    the number of shuffle partitions stay as submitted unless given here.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_DIR_KEY, checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_base(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_base(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, read from the session."""
    value = None
    try:
        value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY)
    except Exception:
        value = None
    if not value:
        try:
            value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        except Exception:
            value = None
    if not value:
        try:
            value = spark.sparkContext.getCheckpointDir()
        except Exception:
            value = None
    if not value and required:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set: jobs that write tables need a shared folder; "
            "set it on the session (for example with build_session(checkpoint_dir=...))"
        )
    return value.rstrip("/") if value else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's folder; set ``fallback`` only when none is configured."""
    base = checkpoint_base(spark, required=False)
    if base:
        return base
    spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_base(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_base(spark)}/eventide/{job}/{uuid.uuid4().hex}"
