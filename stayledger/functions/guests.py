"""Column expressions for a folio's guest and companions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    size,
    sort_array,
)


def companion_ids() -> Column:
    """Return a folio's distinct companion ids in ascending order, or an empty array if none."""
    non_null_ids = coalesce(
        array_compact("companion_ids"), array().cast("array<bigint>")
    )
    return sort_array(array_distinct(non_null_ids))


def adults() -> Column:
    """Count the guest and all companions, regardless of age."""
    return (size(companion_ids()) + 1).cast("long")


def people() -> Column:
    """Return the distinct ids of a folio's guest and companions."""
    return array_union(companion_ids(), array_compact(array("partner_id")))
