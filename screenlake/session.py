"""Spark session settings and the shared work folder.

Jobs that write tables or streaming checkpoints need a folder every executor
can reach.  On a cluster that is ``spark.checkpoint.dir``; it is read from the
session and never replaced.  Only a local session without that setting gets
a fresh temporary folder, so that ad-hoc runs and tests work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution (runtime join strategy,
# partition coalescing, skew-join splitting), UTC for hour arithmetic, no UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "screenlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir``, then the context's checkpoint folder if
    one was set in code.  A local session with neither gets a new temporary
    folder, set as its checkpoint folder; a cluster session with neither is
    an error, since a machine-local folder would be invisible to other
    executors.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set: point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="screenlake-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/screenlake/{purpose}-{uuid.uuid4().hex}"


def written_copy(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written once to the shared work folder and read back."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
