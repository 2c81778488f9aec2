"""Storage zones of the data lake and the shared work folder.

A lake has three zones under one root URI: ``raw`` (JSON lines as they
land), ``cleaned`` (columnar datasets) and ``aggregated`` (the weekly fact
and its category tables), plus ``quarantine`` for lines that do not parse
and ``rejected`` for events left out of the counts.  The root may be any
Hadoop URI; for an S3-compatible store, pass :func:`s3a_options` to the
session builder.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

RAW = "raw"
CLEANED = "cleaned"
AGGREGATED = "aggregated"
QUARANTINE = "quarantine"
REJECTED = "rejected"

FACT = "weekly_fact"
CATALOG = "categories"
BRIDGE = "business_name_and_category"


@dataclass(frozen=True)
class Zones:
    """Paths of datasets by zone and name under ``root``."""

    root: str

    def path(self, zone: str, dataset: str) -> str:
        return f"{self.root.rstrip('/')}/{zone}/{dataset}"

    def raw(self, dataset: str) -> str:
        return self.path(RAW, dataset)

    def cleaned(self, dataset: str) -> str:
        return self.path(CLEANED, dataset)

    def aggregated(self, dataset: str) -> str:
        return self.path(AGGREGATED, dataset)

    def quarantine(self, dataset: str) -> str:
        return self.path(QUARANTINE, dataset)

    def rejected(self, dataset: str) -> str:
        return self.path(REJECTED, dataset)


def s3a_options(endpoint: str, access_key: str, secret_key: str, path_style: bool = True, ssl: bool = False) -> dict[str, str]:
    """Session settings for an S3-compatible object store reached through ``s3a://``."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach; a cluster session without one is an error.
    Only a local session without one gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="weekpulse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_root(spark: SparkSession, name: str = "lake") -> str:
    """A new, empty folder for one run's outputs inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared checkpoint folder and read back.

    This cuts the lineage.  Spark knows the size of a stored table, so it
    broadcasts it only below the session's threshold, and it splits hot keys
    of a join with it.
    """
    path = work_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def has_committed_data(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    p, fs = _hadoop_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none if it does not exist."""
    p, fs = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
