"""Session settings the jobs are designed around.

Adaptive execution re-plans joins from measured sizes (broadcasting a side
only when it is measured below the threshold), coalesces small shuffle
partitions and splits skewed ones; the RocksDB state store keeps large
streaming state (seen review ids, weekly totals) off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def recommended_conf(cores: int, checkpoint_dir: str | None = None) -> dict[str, str]:
    """Settings for a cluster with ``cores`` executor cores in total."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        # Three tasks per core before coalescing; adaptive execution merges the small ones.
        "spark.sql.shuffle.partitions": str(max(8, 3 * cores)),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf


def build_session(
    app: str, cores: int, checkpoint_dir: str | None = None, master: str | None = None, ui: bool = False, **extra: str
) -> SparkSession:
    """A session with :func:`recommended_conf`; the web UI stays off unless asked for."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", str(ui).lower())
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(cores, checkpoint_dir), **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
