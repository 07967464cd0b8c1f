"""Session settings and the shared work folder used for checkpoints and sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution (runtime
# partition coalescing and skew-join splitting) and Arrow for pandas exchange.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shoplake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the session to UTC and make sure adaptive execution is on."""
    for key, value in JOB_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session (the cluster's shared
    folder). When it is unset, the session's warehouse folder is used; on a
    cluster that must not be a folder of one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shoplake"
        if root.startswith("file:") and spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared work root if nothing is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = work_root(spark) + "/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root
