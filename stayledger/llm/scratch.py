"""Intermediate tables on shared cluster storage, which survive executor loss.

Operators run in steps that each materialize a table. A step's shuffle files are cleaned up once
its table is written, so peak disk usage is that of the largest step rather than the sum of all.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from stayledger.plans.lineage import checkpointed, new_scratch_dir
from stayledger.sources.folders import Folder

# Clean up shuffle files and send small Arrow batches to Python, unless the session overrides this.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Values can be megabytes long and hashes never repeat, so check sizes after every row, keep row
# groups small and disable dictionary encoding.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.statistics.truncate.length": 64,
}


class Scratch(Folder):
    """A new folder under ``spark.checkpoint.dir``. Leaving its ``with`` block removes it again."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_dir(spark))
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._files.delete(self._resolve(""), True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame. The result is readable until the directory is deleted."""
        return write_table(df, self.path(f"table-{next(self._numbers)}"))

    def create_file(self, name: str, content: bytes) -> str:
        stream = self._files.create(self._resolve(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.path(name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    with _with_step_conf(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Checkpoint a result so that its lineage no longer depends on scratch tables."""
    with _with_step_conf(df.sparkSession):
        return checkpointed(df.select("*"))


@contextmanager
def _with_step_conf(spark: SparkSession) -> Iterator[None]:
    unset_keys = [key for key in _STEP_SPARK_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STEP_SPARK_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
