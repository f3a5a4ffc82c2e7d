"""Where jobs keep checkpoints and write their outputs.

Jobs never pick a machine-local folder on a cluster. They use the shared
folder named by ``spark.checkpoint.dir`` (or the one already set on the
SparkContext); outputs go under ``adlens.output.dir`` when that is set, else
under ``<checkpoint dir>/adlens-output``. Only a local-mode session without
any such setting gets a fresh temporary folder, as in tests.

What one run leaves for the next (profile versions, the coordinate cache, the
checkpoints and outputs of streams) goes under ``adlens.state.dir``. Without
that setting every run starts from the tables alone.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "adlens.output.dir"
STATE_DIR_CONF = "adlens.state.dir"


def _strip_uuid_suffix(path: str) -> str:
    # SparkContext.getCheckpointDir() returns <dir>/<uuid>; use its parent.
    head, tail = os.path.split(path.rstrip("/"))
    try:
        uuid.UUID(tail)
        return head
    except ValueError:
        return path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting one only in local mode."""
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return _strip_uuid_suffix(sc_dir)
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local_dir = tempfile.mkdtemp(prefix="adlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes sure ``Dataset.checkpoint()`` has a folder; returns the root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/adlens-output"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path that no earlier run used: ``<output root>/<name>-<uuid>``."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """The folder ``name`` that all runs share under ``adlens.state.dir``; a new one when that is unset."""
    root = spark.conf.get(STATE_DIR_CONF, None)
    return f"{root.rstrip('/')}/{name}" if root else new_output_dir(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back.

    Cuts the lineage: what follows recomputes from the files, also after an
    executor is lost, and plans with their real size. All such tables of a Spark
    application lie in one folder, ``intermediate-<application id>`` under the
    output folder, which can be removed once the results are saved.
    """
    spark = df.sparkSession
    path = f"{output_root(spark)}/intermediate-{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
