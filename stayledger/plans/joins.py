"""Joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

JoinKey = str | Sequence[str]


def key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def lookup(
    rows: DataFrame, details: DataFrame, key: JoinKey, how: str = "left"
) -> DataFrame:
    """Perform a null-safe, many-to-one join from ``rows`` to ``details``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no downstream operator relies on the join's partitioning. Null-safe equality
    hashes differently from plain equality, so both hold even next to an aggregate on the same key.
    """
    aliases = {column: f"_details_{column}" for column in key_columns(key)}
    join_condition = [
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    ]
    return rows.join(details.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup_with_match_flag(
    rows: DataFrame, details: DataFrame, key: JoinKey, flag_col: str
) -> DataFrame:
    """Perform a left :func:`lookup` and record in ``flag_col`` whether each row matched."""
    joined = lookup(rows, details.withColumn(flag_col, lit(True)), key)
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def null_skew_lookup(rows: DataFrame, details: DataFrame, key: str) -> DataFrame:
    """Perform a left :func:`lookup` on a key that is null in most ``rows``.

    A shuffle would put all null-key rows in one partition, so the null-key row of ``details``, if
    any, is broadcast to them instead. Both inputs are read twice.
    """
    is_null = col(key).isNull()
    with_key = lookup(rows.where(~is_null), details.where(~is_null), key)
    without_key = lookup(rows.where(is_null), broadcast(details.where(is_null)), key)
    return with_key.unionByName(without_key)


def salted_join(
    rows: DataFrame, right: DataFrame, key: JoinKey, spread_by: str
) -> DataFrame:
    """Perform a salted many-to-many inner join for keys that are frequent on both sides.

    Such keys have small input but very large output, which adaptive query execution cannot detect.
    ``rows`` is salted across all shuffle partitions by a hash of ``spread_by``, and each row of
    ``right`` is replicated only to the partitions where it has a match.
    """
    columns = key_columns(key)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(4 * num_partitions))
    )
    replicated = right.join(salted.select(*columns, "_salt").distinct(), columns)
    salted_key = [*columns, "_salt"]
    return (
        salted.repartition(num_partitions, *salted_key)
        .join(
            replicated.repartition(num_partitions, *salted_key).hint("merge"),
            salted_key,
        )
        .drop("_salt")
    )
