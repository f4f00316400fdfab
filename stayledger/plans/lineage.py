"""Reliable checkpointing of intermediate results so that they survive executor loss."""

import tempfile
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    context = spark.sparkContext
    current_dir = context.getCheckpointDir()
    if configured_dir := spark.conf.get("spark.checkpoint.dir", None):
        if urlparse(configured_dir).path.rstrip("/") + "/" not in (current_dir or ""):
            context.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stayledger-"))
    return context.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{checkpoint_dir(spark)}/scratch-{uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its partitioning."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
