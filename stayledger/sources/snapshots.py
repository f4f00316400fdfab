"""Versioned output folders with atomic multi-table commits.

Parquet has no transactions, so a run never modifies a published file. It writes its tables to a
new subfolder and then commits one small manifest listing the paths of every current table::

    _manifests/00000002.json
    v00000002-5f1c09aa/folios/part-*.parquet
    v00000002-5f1c09aa/live_shift_takings/segment=2560/part-00003.parquet

Readers use the latest manifest, and a table consists of the rows at its listed paths. An
interrupted run writes no manifest, so readers never see its output. Each folder supports only one
writer at a time.

Tables that receive many small updates are *clustered* (see :mod:`stayledger.sources.segments`):
the manifest lists each data file with its segment (partition) and min/max id. An update rewrites
the affected files and skips the rest.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64
from pyspark.sql.types import StructType

from stayledger.functions.columns import coalesce_zero
from stayledger.plans.joins import lookup
from stayledger.plans.lineage import checkpointed
from stayledger.plans.merges import union_all
from stayledger.session import SHUFFLE_PARTITIONS_CONF
from stayledger.sources.folders import Folder
from stayledger.sources.segments import TableLayout, Reach

MANIFESTS_DIR = "_manifests"
SEGMENT_COLUMN = "segment"

# Maximum rows per file in a clustered table, which roughly bounds the cost of a single-row update.
ROWS_PER_FILE_CONF = "spark.stayledger.rowsPerFile"
DEFAULT_ROWS_PER_FILE = 100_000
ROWS_PER_PAGE = 1024

# Once a segment has this many files under a quarter full, the next write compacts them.
MAX_SMALL_FILES = 16


class Snapshot:
    """The latest published tables in a folder, and their progress metadata (``marks``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        manifests = self.folder.names_like(r"\d{8}\.json", MANIFESTS_DIR)
        manifest = {"version": 0, "tables": {}, "marks": {}}
        if manifests:
            manifest = json.loads(
                self.folder.read_text(f"{MANIFESTS_DIR}/{manifests[-1]}")
            )
        self.version = manifest["version"]
        self.tables = manifest["tables"]
        self.marks = manifest["marks"]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``like`` if absent."""
        if name in self:
            return self._read(name, self.tables[name]["parts"])
        if like is None:
            raise KeyError(f"{self.folder.location} holds no table {name!r}")
        return like.limit(0)

    def read_near(
        self, name: str, bounds: Reach, like: DataFrame | None = None
    ) -> DataFrame:
        """Read a clustered table pruned to ``bounds``. The result may include extra rows.

        If the table does not exist yet, return an empty DataFrame with the schema of ``like``.
        """
        if name not in self:
            return self.read(name, like)
        rows = self._read(name, self._within(name, bounds))
        return rows.where(bounds.covers(self.tables[name]["by"]))

    def not_held(
        self, name: str, rows: DataFrame, key: Sequence[str], layout: TableLayout
    ) -> DataFrame:
        """Anti-join ``rows`` to a clustered table, scanning only their segments and id ranges."""
        if name not in self:
            return rows
        rows = checkpointed(rows)
        existing_df = self.read_near(name, layout.reach_of(rows))
        return lookup(rows, existing_df.select(*key), key, "left_anti")

    def paths(self, name: str) -> list[str]:
        """Return the Parquet folders or files that make up a table."""
        return [self.folder.path(part["path"]) for part in self.tables[name]["parts"]]

    def unused_paths(self) -> list[str]:
        """Return unreferenced folders from earlier versions, for a retention policy to expire."""
        referenced_dirs = {
            part["path"].split("/")[0]
            for table in self.tables.values()
            for part in table["parts"]
        }
        return [
            self.folder.path(name)
            for name in self.folder.names_like(r"v\d{8}-[0-9a-f]{8}")
            if name < _version_prefix(self.version) and name not in referenced_dirs
        ]

    def _within(self, name: str, bounds: Reach) -> list[dict]:
        return [
            file
            for file in self._files(name)
            if bounds.meets(file[SEGMENT_COLUMN], *file["ids"])
        ]

    def _files(self, name: str) -> list[dict]:
        table = self.tables[name]
        if table["parts"] and "by" not in table:
            raise ValueError(
                f"table {name!r} is not filed by an id; start a new target"
            )
        return table["parts"]

    def _read(self, name: str, parts: list[dict]) -> DataFrame:
        schema = StructType.fromJson(self.tables[name]["schema"])
        reader = self.spark.read.schema(schema)
        paths = [self.folder.path(part["path"]) for part in parts]
        if self.tables[name]["split_by"]:
            return union_all(*map(reader.parquet, paths)).select(schema.names)
        return reader.parquet(*paths)


class Draft(Snapshot):
    """An uncommitted snapshot. It reads its own writes; other readers see them once published.

    Each write runs eagerly and returns the materialized rows, so later steps of a job can reuse
    them without recomputation. A draft modifies each table at most once.

    ``attempt`` is a fingerprint of the run's input (eight hex digits) that makes the run resumable:
    tables completed by an interrupted run with the same fingerprint are reused, not recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str, attempt: str | None = None):
        super().__init__(spark, folder)
        self.version += 1
        self._resumes = attempt is not None
        self._subfolder = _version_prefix(self.version) + (attempt or uuid4().hex[:8])

    def replace(
        self, name: str, rows: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``rows``, partitioned by the ``split_by`` columns."""
        self.drop(name)
        return self.append(name, rows, split_by)

    def drop(self, name: str) -> None:
        self.tables.pop(name, None)

    def append(
        self, name: str, rows: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table."""
        parts = self._parts(name, rows, split_by)
        parts.append({"path": self._write(name, rows, split_by)})
        return self._read(name, parts[-1:])

    def insert_new(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        split_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append the rows whose key is not already in the table."""
        if name in self:
            rows = lookup(rows, self.read(name).select(*key), key, "left_anti")
        return self.append(name, rows, split_by)

    def extend(self, name: str, rows: DataFrame, layout: TableLayout) -> DataFrame:
        """Add rows to an append-only clustered table as new files."""
        rows = checkpointed(rows)
        self._file(name, rows, layout)
        return rows

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        layout: TableLayout,
        remove: DataFrame | None = None,
    ) -> DataFrame:
        """Delete the rows in ``remove`` from a clustered table, then upsert ``rows``.

        A row replaces one with the same key only if their segment and clustering id also match.
        Otherwise, pass the old row in ``remove``.
        """
        rows = checkpointed(rows)
        if not self._parts(name, rows, ()):
            self._file(name, rows, layout)
            return rows
        changed_df = rows if remove is None else union_all(rows, checkpointed(remove))
        affected_files = self._within(name, layout.reach_of(changed_df))
        self._file(name, rows, layout, affected_files, outdated=changed_df.select(*key))
        return rows

    def revise(
        self, name: str, rows: DataFrame, group_keys: DataFrame, layout: TableLayout
    ) -> None:
        """Overwrite the groups identified by ``group_keys`` in a clustered table with ``rows``.

        Insert-only changes, which are common, are appended. Other changes rewrite the groups' files.
        """
        rows = checkpointed(rows)
        if not self._parts(name, rows, ()):
            self._file(name, rows, layout)
            return
        bounds = layout.reach_of(group_keys)
        existing_df = lookup(
            self.read_near(name, bounds), group_keys, group_keys.columns, "left_semi"
        )
        if existing_df.exceptAll(rows).isEmpty():
            self.extend(name, rows.exceptAll(existing_df), layout)
        else:
            self._file(
                name, rows, layout, self._within(name, bounds), outdated=group_keys
            )

    def mirror(
        self, name: str, rows: DataFrame, layout: TableLayout, fingerprint: str
    ) -> None:
        """Maintain a clustered copy of a static table, rebuilt when its ``fingerprint`` changes."""
        if self.marks.get(name) != fingerprint:
            self.drop(name)
            self._file(name, rows, layout)
            self.marks[name] = fingerprint

    def publish(self) -> None:
        manifest = {"version": self.version, "tables": self.tables, "marks": self.marks}
        self.folder.create_text(
            f"{MANIFESTS_DIR}/{self.version:08d}.json", json.dumps(manifest)
        )

    def _parts(self, name: str, rows: DataFrame, split_by: Sequence[str]) -> list[dict]:
        new_entry = {
            "schema": rows.schema.jsonValue(),
            "split_by": list(split_by),
            "parts": [],
        }
        table = self.tables.setdefault(name, new_entry)
        if (
            StructType.fromJson(table["schema"]).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(f"table {name!r} was published with other columns")
        return table["parts"]

    def _file(
        self,
        name: str,
        rows: DataFrame,
        layout: TableLayout,
        affected_files: Sequence[dict] = (),
        outdated: DataFrame | None = None,
    ) -> None:
        """Write ``rows`` to sorted files, merging in ``affected_files`` minus ``outdated`` keys."""
        rows_per_file = int(
            self.spark.conf.get(ROWS_PER_FILE_CONF, str(DEFAULT_ROWS_PER_FILE))
        )
        self._parts(name, rows, ())
        files_to_rewrite = [
            *affected_files,
            *_files_to_compact(
                _exclude_parts(self._files(name), affected_files), rows_per_file
            ),
        ]
        parts = _exclude_parts(self._files(name), files_to_rewrite)
        total_rows = rows.count()
        if files_to_rewrite:
            existing_df = self._read(name, files_to_rewrite)
            existing_df = (
                lookup(existing_df, outdated, outdated.columns, "left_anti")
                if affected_files
                else existing_df
            )
            rows = existing_df.unionByName(rows)
            total_rows = total_rows + sum(file["rows"] for file in files_to_rewrite)
        segment = lit(0) if layout.segment is None else layout.segment
        rows = rows.withColumn(SEGMENT_COLUMN, segment.cast("long"))
        path = f"{self._subfolder}/{name}"
        id_col = coalesce_zero(layout.by)
        # Target files two-thirds full. The hash salts the key so a skewed id can span several tasks.
        num_partitions = (
            1
            if total_rows <= rows_per_file
            else 3 * total_rows // (2 * rows_per_file) + 1
        )
        num_partitions = min(
            num_partitions, int(self.spark.conf.get(SHUFFLE_PARTITIONS_CONF))
        )
        partitioned_df = rows.repartitionByRange(
            num_partitions, SEGMENT_COLUMN, id_col, xxhash64(*rows.columns)
        )
        options = {
            "maxRecordsPerFile": rows_per_file,
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
        }
        writer = partitioned_df.sortWithinPartitions(
            SEGMENT_COLUMN, id_col
        ).write.options(**options)
        writer.partitionBy(SEGMENT_COLUMN).parquet(self.folder.path(path))

        written_df = self.spark.read.schema(rows.schema).parquet(self.folder.path(path))
        by_file = written_df.groupBy(SEGMENT_COLUMN, "_metadata.file_name")
        for segment_id, file_name, row_count, *id_range in by_file.agg(
            count("*"), F.min(id_col), F.max(id_col)
        ).collect():
            file_path = f"{path}/{SEGMENT_COLUMN}={segment_id}/{file_name}"
            parts.append(
                {
                    "path": file_path,
                    SEGMENT_COLUMN: segment_id,
                    "rows": row_count,
                    "ids": id_range,
                }
            )
        self.tables[name].update(parts=parts, by=layout.by)

    def _write(self, name: str, rows: DataFrame, split_by: Sequence[str]) -> str:
        path = f"{self._subfolder}/{name}"
        success_marker = f"{path}.finished"
        if self._resumes:
            if self.folder.has(success_marker):
                return self.folder.read_text(success_marker)
            path = f"{path}-{uuid4().hex[:8]}"
        if split_by:
            rows = rows.hint("rebalance", *split_by)
        rows.write.partitionBy(*split_by).parquet(self.folder.path(path))
        if self._resumes:
            self.folder.create_text(success_marker, path)
        return path


@contextmanager
def publishing(
    spark: SparkSession, folder: str, attempt: str | None = None
) -> Iterator[Draft]:
    """Stage changes to a folder's tables and publish them atomically on success."""
    draft = Draft(spark, folder, attempt)
    yield draft
    draft.publish()


def publish_result(
    rows: DataFrame, target: str | None, name: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Return a job's single output table, publishing it first if a target folder is given."""
    if not target:
        return rows
    with publishing(rows.sparkSession, target) as out:
        return out.replace(name, rows, split_by)


def _files_to_compact(parts: list[dict], rows_per_file: int) -> list[dict]:
    """Return the small files of each segment that has at least ``MAX_SMALL_FILES`` of them."""
    small_files = defaultdict(list)
    for part in parts:
        if 4 * part["rows"] < rows_per_file:
            small_files[part[SEGMENT_COLUMN]].append(part)
    return [
        part
        for files in small_files.values()
        if len(files) >= MAX_SMALL_FILES
        for part in files
    ]


def _exclude_parts(parts: list[dict], excluded: Sequence[dict]) -> list[dict]:
    excluded_paths = {part["path"] for part in excluded}
    return [part for part in parts if part["path"] not in excluded_paths]


def _version_prefix(version: int) -> str:
    return f"v{version:08d}-"
