"""Spark session settings and the shared storage root used by stateful jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every ledgerflow job relies on: UTC wall clock (timestamps in the
# sources are UTC wall time), adaptive execution for shuffle sizing and skew.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "ledgerflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.ui."):
            continue
        spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for persisted tables, landed files and checkpoints.

    This is the folder the cluster names in ``spark.checkpoint.dir``. When the
    session does not name one, Spark's own warehouse location is used instead
    and registered as the checkpoint folder, so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerflow-state"
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root.rstrip("/")


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder under the storage root for one run of ``job``."""
    return f"{storage_root(spark)}/ledgerflow/{job}/run-{uuid.uuid4().hex}"
