"""Session settings the jobs are designed for.

The jobs only declare DataFrame plans; how well those plans run on a large
cluster depends on a few session settings. ``CLUSTER_CONF`` collects them:

* adaptive execution re-plans joins and shuffles with measured sizes,
  coalesces small shuffle partitions and splits skewed ones (a placeholder
  device id or coordinate can hold a large share of all rows);
* broadcast joins are left to Spark's size check against
  ``autoBroadcastJoinThreshold``, measured again at run time;
* the RocksDB state store keeps large streaming state (per-device keys) off
  the JVM heap;
* Parquet output is snappy-compressed;
* the JVM never compiles a method above 8000 bytes; where whole-stage code
  would be larger (the 85-column log projection), Spark generates smaller parts;
* JSON bodies may repeat a key, of which the last value counts.

``spark.checkpoint.dir`` must name a folder every executor can reach; the
builder sets it only when a value is given.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
}


def cluster_session(app_name: str = "adlens", checkpoint_dir: str | None = None, **extra: str) -> SparkSession:
    """A session with ``CLUSTER_CONF`` applied; ``extra`` settings win over it."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**CLUSTER_CONF, **extra}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
