"""Helpers for building small test tables and comparing results regardless of row order."""

import json
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayledger.plans.ordered import HOT_KEY_ROWS_CONF
from stayledger.sources.schemas import TABLE_SCHEMAS
from stayledger.sources.snapshots import Snapshot

CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_CONF: "1",
}
NON_UTC_CLUSTER_SETTINGS = CLUSTER_SETTINGS | {
    "spark.sql.session.timeZone": "America/New_York"
}


def run_concurrently(func: Callable, names: Iterable[str]) -> dict[str, Future]:
    """Run ``func`` for each name in a thread pool. Tiny Spark jobs mostly wait, so they overlap well."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(func, name) for name in names}


def day(offset_days: float) -> datetime:
    """Return the timestamp ``offset_days`` days after 2018-12-31 13:00."""
    return datetime(2018, 12, 31, 13) + timedelta(days=offset_days)


def to_money(amount: float | str) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.01"))


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named source table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def write_extract(folder: Path, **tables: list[dict]) -> Path:
    """Write every source table to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def stored(folder: Path, name: str) -> list[dict]:
    """Read a table from an extract without Spark, deduplicated by id (the first column)."""
    table = pq.read_table(folder / f"{name}.parquet")
    return list({row[table.column_names[0]]: row for row in table.to_pylist()}.values())


def index_by_id(rows: list[dict] | DataFrame) -> dict:
    """Index rows by their first column, which must be unique."""
    rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    rows_by_id = {next(iter(row.values())): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(
        tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. ``explain`` only prints it, which is hard to capture per thread."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_sizes(collected_df: DataFrame) -> list[list[int]]:
    """Return the partition sizes in bytes for each shuffle of an already collected DataFrame."""
    sizes = []
    nodes = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(n) for n in range(node.children().size())]
    return sizes


class ShuffleWrite(NamedTuple):
    rows: int
    size: int


@contextmanager
def shuffle_writes(spark) -> Iterator[list[ShuffleWrite]]:
    """Yield a list that is filled on exit with per-task shuffle write metrics from an event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    writes = []
    log_conf = jvm.SparkConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener_args = (
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, log_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield writes
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if metrics := event.get("Task Metrics", {}).get("Shuffle Write Metrics"):
                rows, size = (
                    metrics["Shuffle Records Written"],
                    metrics["Shuffle Bytes Written"],
                )
                writes.append(ShuffleWrite(rows, size))


def read_published_table(spark, folder: Path, name: str) -> DataFrame:
    return Snapshot(spark, folder).read(name)


def run_sql(folder: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in folder.glob("*.parquet"):
            if table_path.stem in sql:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, folder: Path, sql: str) -> None:
    """Assert that the schema and rows match the SQL result, allowing rounding error in doubles."""
    actual = result_df.toArrow()
    expected = run_sql(folder, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = sort_rows(zip(*actual.to_pydict().values()))
    expected_rows = sort_rows(zip(*expected.to_pydict().values()))
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-6)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]
