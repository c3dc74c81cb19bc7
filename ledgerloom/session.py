"""Session helpers: a tuned SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job of the library is written for. AQE re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "ledgerloom", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder (shared storage on a cluster)."""
    path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def table_root(spark: SparkSession, source_dir: str) -> str:
    """Folder under the warehouse that holds the tables built from one source folder.

    Each source folder gets its own root, so tables loaded from different feeds
    (or scale factors) never mix.
    """
    src = os.path.abspath(source_dir.rstrip("/"))
    tag = hashlib.sha256(src.encode("utf-8")).hexdigest()[:10]
    name = os.path.basename(src) or "root"
    return os.path.join(warehouse_dir(spark), f"ledgerloom_{name}_{tag}")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for lineage-cutting checkpoints.

    Uses ``spark.checkpoint.dir`` as configured for the cluster; only when it is
    unset (local runs) does it fall back to a folder under the warehouse.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    path = configured or os.path.join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path
