"""Job input: the hotel chain's tables, resolved by name from one or more folders."""

from collections.abc import Sequence
from hashlib import sha256
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import ArrayType

from stayledger.plans.joins import lookup
from stayledger.plans.merges import union_all
from stayledger.sources.schemas import REFERENCING_COLUMNS, TABLE_SCHEMAS
from stayledger.sources.snapshots import Draft, Snapshot

Source = str | PathLike | Sequence[str | PathLike]

APPLIED_ACTIONS_TABLE = "applied_actions"
REMOVED_RECORDS_TABLE = "removed_records"


def source_folders(source: Source) -> list[str]:
    return (
        [str(source)]
        if isinstance(source, str | PathLike)
        else [str(f) for f in source]
    )


class Tables:
    """Reads ``tables.folios``, ``tables.payments`` and so on with their declared schemas.

    A folder is either an extract, with one ``<table>.parquet`` file or directory per table, or the
    target of an earlier job. With several folders, the last one containing a record takes
    precedence, so ``[extract, changes]`` is the extract with those jobs' changes applied, plus any
    records added to the extract since. Records deleted by a job stay deleted, and a table in an
    extract overrides that table in all earlier folders.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._layers = [
            Snapshot(spark, folder) for folder in reversed(source_folders(source))
        ]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        table = self.find(name)
        if table is None:
            raise self._missing(name)
        setattr(self, name, table)
        return table

    def find(self, name: str) -> DataFrame | None:
        """Return an extracted or published table, or None if no folder contains it."""
        table = None
        for layer in reversed(self._suppliers(name)):
            if name not in layer:
                path = layer.folder.path(f"{name}.parquet")
                table = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
            elif table is None:
                table = layer.read(name)
            else:
                newer_df = layer.read(name)
                superseded_ids = newer_df.select(newer_df.columns[0])
                if REMOVED_RECORDS_TABLE in layer:
                    superseded_ids = superseded_ids.union(
                        _removed_ids(name, layer.read(REMOVED_RECORDS_TABLE))
                    )
                table = union_all(
                    newer_df,
                    lookup(table, superseded_ids, newer_df.columns[0], "left_anti"),
                )
        return table

    def fingerprint(self, *names: str) -> str:
        """Return a digest that changes whenever the files backing any of these tables change."""
        file_listings = [
            (
                layer.paths(name)
                if name in layer
                else layer.folder.describe(f"{name}.parquet")
            )
            for name in names
            for layer in self._suppliers(name)
        ]
        return sha256(repr(file_listings).encode()).hexdigest()

    def ids_in_use(self, name: str) -> DataFrame:
        """Return a table's current and deleted ids, plus foreign keys to it in available tables.

        A new record must not reuse any of them, or orphaned rows would end up referencing it.
        """
        table_df = getattr(self, name)
        ids = [table_df.select(table_df.columns[0])]
        for table, column in REFERENCING_COLUMNS.get(name, ()):
            if (referencing_df := self.find(table)) is not None:
                is_array = isinstance(referencing_df.schema[column].dataType, ArrayType)
                ids.append(
                    referencing_df.select(explode(column) if is_array else column)
                )
        if (tombstones := self.find(REMOVED_RECORDS_TABLE)) is not None:
            ids.append(_removed_ids(name, tombstones))
        return union_all(*(df.toDF("id") for df in ids))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table from the extract as a file stream."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        for layer in self._layers:
            if layer.folder.has(f"{name}.parquet"):
                # A file stream needs a directory or a glob; the glob also matches a single file.
                return reader.parquet(layer.folder.path(f"{{{name}.parquet}}"))
        raise self._missing(name)

    def pending_actions(self) -> DataFrame:
        """Return the desk actions that have not been applied to these tables yet."""
        applied = self.find(APPLIED_ACTIONS_TABLE)
        if applied is None:
            return self.desk_actions
        return self.desk_actions.join(applied, "action_id", "left_anti")

    def record_applied(self, actions: DataFrame, out: Draft) -> None:
        """Mark ``actions`` as applied, in the same snapshot as the changes they produced."""
        applied = actions.select("action_id").distinct()
        existing = self.find(APPLIED_ACTIONS_TABLE)
        out.replace(
            APPLIED_ACTIONS_TABLE,
            applied if existing is None else existing.unionByName(applied),
        )

    def record_removed(self, out: Draft, **ids: DataFrame) -> None:
        """Write tombstones for each table's deleted ids so the extract does not restore them."""
        tombstones = [
            df.select(lit(name).alias("table"), col(df.columns[0]).alias("id"))
            for name, df in ids.items()
        ]
        if (existing := self.find(REMOVED_RECORDS_TABLE)) is not None:
            tombstones.append(existing)
        out.replace(REMOVED_RECORDS_TABLE, union_all(*tombstones))

    def _suppliers(self, name: str) -> list[Snapshot]:
        """Return the layers a table is read from, highest precedence first."""
        layers = []
        for layer in self._layers:
            if (
                name in layer
                or name in TABLE_SCHEMAS
                and layer.folder.has(f"{name}.parquet")
            ):
                layers.append(layer)
                if name not in layer or name not in TABLE_SCHEMAS:
                    break
        return layers

    def _missing(self, name: str) -> FileNotFoundError:
        folders = ", ".join(layer.folder.location for layer in self._layers)
        return FileNotFoundError(f"no table {name!r} in {folders}")


def _removed_ids(name: str, tombstones: DataFrame) -> DataFrame:
    return tombstones.where(col("table") == name).select("id")
