"""Jobs that apply and audit front-desk changes to folios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stayledger.operators import folios
from stayledger.operators.feeds import distinct_action_targets, deduplicate_payments
from stayledger.plans.merges import apply_updates, union_all
from stayledger.sources.snapshots import publish_result, publishing
from stayledger.sources.tables import Source, Tables


def folio_action_flags(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Flag the front-desk actions allowed on each folio."""
    flags = folios.folio_action_flags(Tables(spark, source).folios)
    return publish_result(flags, target, "folio_action_flags")


def disallowed_actions(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """List the front-desk actions requested on folios whose state did not allow them."""
    tables = Tables(spark, source)
    violations = folios.disallowed_actions(tables.desk_actions, tables.folios)
    return publish_result(violations, target, "disallowed_actions")


def apply_state_requests(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply requested state transitions in timestamp order, rejecting any transition back to draft.

    Publishes the full ``folios`` table and ``refused_state_requests``.
    """
    tables = Tables(spark, source)
    validated = folios.validate_state_requests(tables.desk_actions, tables.folios)
    if target:
        with publishing(spark, target) as out:
            states = folios.final_states(validated)
            out.replace("folios", apply_updates(tables.folios, states, "folio_id"))
            out.replace("refused_state_requests", validated.where(~col("accepted")))
    return validated.drop("ts")


def apply_folio_edits(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge partial JSON edits into folios, distinguishing cleared fields from omitted ones.

    Publishes the full ``folios`` table and ``edit_quarantine``.
    """
    tables = Tables(spark, source)
    edited = folios.apply_folio_edits(tables.desk_actions, tables.folios)
    if target:
        invalid_edits = folios.find_invalid_edits(tables.desk_actions, tables.folios)
        with publishing(spark, target) as out:
            out.replace("folios", edited.drop("changed"))
            out.replace("edit_quarantine", invalid_edits)
    return edited.select("folio_id", *folios.EDITABLE_COLUMNS, "changed")


def duplicate_folios(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Copy folios for rebooking, keeping guest, notes and companions but not lines or payments.

    Publishes the ``folios`` table with the copies appended, and ``applied_actions``.
    """
    tables = Tables(spark, source)
    actions = tables.pending_actions().where(col("kind") == "duplicate")
    copies = folios.duplicate_folios(
        actions, tables.folios, tables.ids_in_use("folios")
    )
    if target:
        with publishing(spark, target) as out:
            out.replace("folios", union_all(tables.folios, copies.drop("action_id")))
            tables.record_applied(actions, out)
    return copies.select(
        "action_id",
        col("folio_id").alias("new_folio_id"),
        "copied_from",
        "partner_id",
        "warehouse_id",
        "currency",
        "date_order",
        "checkin_date",
        "checkout_date",
        "notes",
        "companion_ids",
        "state",
        "invoice_status",
        "amount_untaxed",
        "amount_tax",
    )


def rebooking_chains(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Trace each cancelled-and-copied folio back to its original booking."""
    chains = folios.rebooking_chains(Tables(spark, source).folios)
    return publish_result(chains, target, "rebooking_chains")


def restricted_deletes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Delete the requested folios and vehicles, unless payments or invoices reference them.

    Publishes ``folios`` and ``vehicles`` without the deleted rows, and ``blocked_deletes``.
    """
    tables = Tables(spark, source)
    dependents_by_type = {
        "folio": deduplicate_payments(tables.payments, "folio_id"),
        "vehicle": tables.invoices,
    }
    outcome_dfs, deleted_ids = [], {}
    for record_type, dependents in dependents_by_type.items():
        table_name = f"{record_type}s"
        key = f"{record_type}_id"
        records = getattr(tables, table_name)
        requested_ids = distinct_action_targets(
            tables.desk_actions, f"delete_{record_type}", key
        )
        validated = folios.check_delete_restrictions(
            requested_ids, records, dependents, key
        )
        deleted_ids[table_name] = validated.where("outcome = 'deleted'").select(key)
        labelled = validated.select(lit(record_type).alias("record_type"), "*")
        outcome_dfs.append(labelled.withColumnRenamed(key, "record_id"))
    outcomes = union_all(*outcome_dfs)
    if target:
        with publishing(spark, target) as out:
            for table_name, ids in deleted_ids.items():
                out.replace(
                    table_name,
                    getattr(tables, table_name).join(ids, ids.columns, "left_anti"),
                )
            tables.record_removed(out, **deleted_ids)
            out.replace("blocked_deletes", outcomes.where("outcome = 'blocked'"))
    return outcomes
