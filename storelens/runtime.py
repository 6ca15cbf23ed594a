"""Where jobs write: the shared folder the cluster names in ``spark.checkpoint.dir``.

Jobs that must write a table take its path as an argument. The named queries
that run without one write below the session's checkpoint folder, which every
executor can reach, in a fresh folder per run so that nothing earlier is
replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
    return d.rstrip("/")


def use_shared_checkpoints(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared folder named by the session."""
    d = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        spark.conf.set("spark.checkpoint.dir", fallback)
        d = fallback
    spark.sparkContext.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/storelens/{job}/{uuid.uuid4().hex}"


# Session settings the jobs are designed for on a large cluster: adaptive
# execution (runtime join choice, partition coalescing, skew splitting),
# runtime bloom filters that prune pageview scans to the sessions a report
# needs, and the RocksDB state store for the streaming jobs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
}


def recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder
