"""Run a streaming query into a target folder with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stayledger.plans.lineage import new_scratch_dir
from stayledger.session import shuffles_fitted_to_machine
from stayledger.sources.segments import TableLayout, week_of
from stayledger.sources.snapshots import Draft, Snapshot

BatchHandler = Callable[[DataFrame, Draft], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and rate-limit settings for a streaming query.

    Without an ``interval``, the query processes all available data and then stops. With one, such
    as ``"1 minute"``, it runs until stopped. ``files_per_batch`` limits the size of a micro-batch.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class LiveTable:
    """A sink table, clustered by its first key column and partitioned by week of ``dated_by``."""

    name: str
    columns: str
    key: Sequence[str]
    dated_by: str | None = None

    def filing(self) -> TableLayout:
        return TableLayout(
            self.key[0], week_of(self.dated_by) if self.dated_by else None
        )

    def staged(self, batch_df: DataFrame, out: Draft) -> DataFrame:
        """Materialize a micro-batch before joining it to a static table.

        Spark then knows its size, and can broadcast a small batch instead of shuffling that table.
        """
        return out.replace(f"{self.name}_last_batch", batch_df)

    def upsert(
        self, df: DataFrame, out: Draft, remove: DataFrame | None = None
    ) -> None:
        out.upsert(self.name, self._shown(df), self.key, self.filing(), remove)

    def extend(self, df: DataFrame, out: Draft) -> None:
        """Append rows whose keys are known to be new."""
        out.extend(self.name, self._shown(df), self.filing())

    def _shown(self, df: DataFrame) -> DataFrame:
        return df.select(StructType.fromDDL(self.columns).names)


def run_stream(
    table: LiveTable,
    stream_df: DataFrame,
    target: str | None,
    pace: Pace,
    handler: BatchHandler | None = None,
) -> DataFrame:
    """Pass each micro-batch of ``stream_df`` to ``handler`` (default: upsert) and return the table.

    The checkpoint is also stored in the target, so a run with the same target resumes from it. The
    batch id is committed atomically with the batch's changes, which makes writes idempotent: a
    batch replayed after a restart is detected and skipped. Without a target, a scratch folder is
    used.
    """
    spark = stream_df.sparkSession
    folder = str(target or new_scratch_dir(spark))
    progress_key = f"{table.name}.batch"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        out = Draft(spark, folder)
        last_batch_id = out.marks.get(progress_key, -1)
        if batch_id == last_batch_id:
            # The replayed batch must still be fully consumed for Spark to commit its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"{folder} is at batch {last_batch_id} but its stream is at {batch_id}"
            )
        (handler or table.upsert)(batch_df, out)
        out.marks[progress_key] = batch_id
        out.publish()

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_streams/{table.name}")
        .trigger(**trigger)
        .foreachBatch(publish_batch)
    )
    with shuffles_fitted_to_machine(spark):
        query = writer.start()
    query.awaitTermination()
    return Snapshot(spark, folder).read(
        table.name, like=spark.createDataFrame([], table.columns)
    )
