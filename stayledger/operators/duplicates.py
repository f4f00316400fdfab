"""Entity resolution for duplicate guest records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    regexp_replace,
    upper,
)

from stayledger.functions.columns import coalesce_zero
from stayledger.functions.text import normalize_name, normalize_text
from stayledger.plans.graphs import connected_components
from stayledger.plans.joins import lookup, salted_join
from stayledger.plans.lineage import checkpointed
from stayledger.plans.spelling import pairs_within_two_edits

# An ID number, email or phone shared by more partners than this is a placeholder, such as "N/A".
MAX_PARTNERS_PER_IDENTIFIER = 10


def merge_duplicate_guests(partners: DataFrame, folios: DataFrame) -> DataFrame:
    """Cluster partners linked by shared identifiers and assign each its cluster's ``master_id``."""
    identifier_keys = ["sort", "mark"]
    identifiers = partners.select(
        "partner_id", posexplode(_normalized_identifiers()).alias(*identifier_keys)
    ).where(col("mark") != "")
    shared_identifiers = (
        identifiers.groupBy(*identifier_keys)
        .agg(count("*").alias("holders"), F.min("partner_id").alias("other"))
        .where(col("holders").between(2, MAX_PARTNERS_PER_IDENTIFIER))
    )
    edges = lookup(identifiers, shared_identifiers, identifier_keys, "inner").select(
        col("partner_id").alias("node"), "other"
    )
    clusters = connected_components(edges).toDF(
        "partner_id", "master_id", "cluster_size"
    )

    partner_folio_counts = folios.groupBy("partner_id").agg(
        count("*").alias("own_folios")
    )
    cluster_folio_counts = (
        clusters.join(partner_folio_counts, "partner_id")
        .groupBy("master_id")
        .agg(F.sum("own_folios").alias("cluster_folios"))
    )
    return (
        partners.join(partner_folio_counts, "partner_id", "left")
        .join(lookup(clusters, cluster_folio_counts, "master_id"), "partner_id", "left")
        .select(
            "partner_id",
            coalesce("master_id", "partner_id").alias("master_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
            coalesce_zero(coalesce("cluster_folios", "own_folios")).alias(
                "cluster_folios"
            ),
        )
    )


def similar_guest_names(partners: DataFrame) -> DataFrame:
    """Return all partner pairs with the same birth date and names within edit distance 2.

    Names are deduplicated before comparison, so the number of partners sharing one adds no
    comparisons.
    """
    partner_names = checkpointed(
        partners.select(
            "partner_id", "birthday_date", normalize_name("name").alias("text")
        ).where(col("birthday_date").isNotNull() & (col("text") != ""))
    )
    name_keys = ["birthday_date", "text"]
    name_counts = partner_names.groupBy(*name_keys).agg(count("*").alias("holders"))
    exact_matches = name_counts.where(col("holders") > 1).select(
        *name_keys, col("text").alias("other_text"), lit(0).alias("edits")
    )
    fuzzy_matches = pairs_within_two_edits(
        name_counts.select(name_keys), ["birthday_date"]
    )
    left = checkpointed(
        partner_names.join(exact_matches.unionByName(fuzzy_matches), name_keys).drop(
            "text"
        )
    )
    right = partner_names.toDF("other_partner_id", "birthday_date", "other_text")
    id_columns = ["partner_id", "other_partner_id"]
    return (
        salted_join(left, right, ["birthday_date", "other_text"], "partner_id")
        .where((col("edits") > 0) | (col("partner_id") < col("other_partner_id")))
        .select(
            least(*id_columns).alias(id_columns[0]),
            greatest(*id_columns).alias(id_columns[1]),
            "edits",
        )
    )


def _normalized_identifiers() -> Column:
    return array(
        upper(regexp_replace("vat", "[^A-Za-z0-9]", "")),
        normalize_text("email"),
        regexp_replace("phone", "[^0-9]", ""),
    )
