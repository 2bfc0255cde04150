"""Session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Shared folder for the outputs and checkpoints of named streaming jobs.
JOBS_DIR_CONF = "txwatch.jobs.dir"

# Settings every txwatch job expects. The UTC zone keeps zone-less payload
# text and day/hour boundaries stable; AQE re-plans joins and splits skewed
# join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.stateSchemaCheck": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "txwatch",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`.

    Streaming checkpoints and staged outputs go below it, so that a lost
    executor or a restarted query finds them again. On a cluster the setting
    must name a folder every executor can reach; a local-mode session
    without one gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = None
    if not root:
        try:
            context = spark.sparkContext
        except Exception:
            context = None
        root = context.getCheckpointDir() if context is not None else None
    if not root and context is not None and context.master.startswith("local"):
        # A single-machine session has no other executors to share with.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="txwatch-"))
        root = context.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on the cluster's distributed file system)"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def job_path(spark: SparkSession, name: str) -> str:
    """The folder of a named job: the same for every run below `txwatch.jobs.dir`,
    so that a stopped stream goes on where it was. Without that setting each run
    gets a fresh folder."""
    root = spark.conf.get(JOBS_DIR_CONF, None)
    return f"{root.rstrip('/')}/{name}" if root else scratch_path(spark, name)
