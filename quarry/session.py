"""Session helpers: recommended settings and the shared work folder for stage tables."""

from __future__ import annotations

import logging
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job assumes: UTC session time, adaptive execution (runtime broadcast of
# small shuffled sides, partition coalescing, skew-join splitting) and Arrow transfer for pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the library relies on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stage tables.

    Reads ``spark.checkpoint.dir`` from the session (a cluster names a shared file system folder
    there). Only when it is unset and Spark runs in this one process, a fresh local folder is
    created and registered; on a cluster, whose machines share no local folder, this is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="quarry-checkpoint-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint folder for one run's stage tables."""
    return f"{checkpoint_dir(spark)}/quarry-work/{name}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` now and keep it in the checkpoint folder, for results that several passes read."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
