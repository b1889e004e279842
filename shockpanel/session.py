"""Session settings and the shared work folder used to cut lineage and stage job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution re-plans joins and coalesces
# small shuffle partitions at run time, skew-join splits oversized partitions, and a
# fixed UTC session time zone keeps timestamp parsing reproducible across executors.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shockpanel", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs stage outputs and checkpoints there because it is visible to every executor; a
    machine-local temporary folder would not survive the loss of the executor that wrote it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/shockpanel-runs/{name}-{uuid.uuid4().hex}"


def kept_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder for a table that later runs read and bring up to date."""
    return f"{shared_dir(spark)}/shockpanel-tables/{name}"
