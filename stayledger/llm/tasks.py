"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache, partial
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayledger.llm.arrays import run_offsets, iter_slices
from stayledger.llm.scratch import Scratch

# Target bytes of text per chunk. Temporary arrays use tens of times this much memory. A text that
# exceeds the target is never split.
CHUNK_BYTES = 1 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]
BatchTransform = Callable[[pa.RecordBatch], Columns]


def map_column(
    rows: DataFrame,
    column: Column | str,
    compute: Callable[[pa.Array], Columns],
    schema: str,
) -> Column:
    """Apply ``compute`` to chunks of one column and return a struct column of ``schema``.

    The input column must hold strings, arrays, or structs whose first field is one of those.
    """
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def process_partition(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in arrays:
            for chunk in _chunk_slices(values, CHUNK_BYTES):
                yield _to_record_batch(
                    compute(values[chunk]), arrow_schema
                ).to_struct_array()

    return arrow_udf(process_partition, StructType.fromDDL(schema))(column)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same name."""
    field_names = rows.select(struct).schema[0].dataType.names
    return rows.withColumns({name: struct[name] for name in field_names})


def map_texts(
    rows: DataFrame,
    compute: BatchTransform,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows, sized by ``text`` bytes, to any number of rows of ``schema``."""
    return map_text_partitions(rows, partial(map, compute), schema, chunk_bytes)


def map_text_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like :func:`map_texts`, but pass ``compute`` an iterator over all chunks of a partition."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in _chunk_slices(batch["text"], chunk_bytes)
        )
        return (_to_record_batch(columns, arrow_schema) for columns in compute(chunks))

    return rows.mapInArrow(process_partition, schema)


def map_rows(rows: DataFrame, compute: BatchTransform, schema: str) -> DataFrame:
    """Map each row, which holds a whole block of data, to rows of ``schema``."""
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield _to_record_batch(compute(batch[i : i + 1]), arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame, keys: Sequence[str], compute: BatchTransform, schema: str
) -> DataFrame:
    """Map each group to rows of ``schema``. Keys must be integers; the caller bounds group size.

    Unlike ``applyInArrow``, this packs many small groups into one Arrow batch. The shuffle
    partition count is fixed to prevent coalescing, since small inputs can be expensive to process.
    """
    arrow_schema = _prepare_arrow_task(rows.sparkSession, schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for group in _iter_groups(batches, keys):
            results.append(_to_record_batch(compute(group), arrow_schema))
            buffered_bytes += results[-1].get_total_buffer_size()
            if buffered_bytes >= CHUNK_BYTES or len(results) >= 1000:
                yield pa.concat_batches(results)
                results, buffered_bytes = [], 0
        if results:
            yield pa.concat_batches(results)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    group_batches, current_key = [], None
    for batch in batches:
        key_columns = numpy_columns(batch, *keys)
        for span in iter_slices(run_offsets(*key_columns)):
            key = [column[span.start] for column in key_columns]
            if group_batches and key != current_key:
                yield pa.concat_batches(group_batches)
                group_batches = []
            group_batches.append(batch[span])
            current_key = key
    if group_batches:
        yield pa.concat_batches(group_batches)


def _chunk_slices(values: pa.Array, chunk_size: int) -> Iterator[slice]:
    if pa.types.is_struct(values.type):
        values = values.field(0)
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy()
    return iter_slices(run_offsets(np.cumsum(lengths, dtype=np.int64) // chunk_size))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [columns[name] for name in arrow_schema.names], schema=arrow_schema
    )


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    _distribute_package(spark.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


@lru_cache(maxsize=1)
def _distribute_package(context: SparkContext) -> None:
    """Ship this package to the executors so they can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch = Scratch(SparkSession.active())
    context.addPyFile(
        scratch.create_file(f"{package_dir.name}-{uuid4().hex}.zip", archive.getvalue())
    )
