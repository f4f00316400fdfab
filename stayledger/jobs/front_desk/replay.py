"""Job that replays the full feed of front-desk actions."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators.invoices import LINKS_TABLE
from stayledger.operators.replay import REBUILT_TABLES, summarize_rebuilt_tables, replay
from stayledger.sources.folders import Folder
from stayledger.sources.schemas import TABLE_SCHEMAS
from stayledger.sources.snapshots import Snapshot, publishing
from stayledger.sources.tables import (
    APPLIED_ACTIONS_TABLE,
    Source,
    Tables,
    source_folders,
)

PROGRESS_KEY = "replay"


def replay_front_desk(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply all desk actions in timestamp order, each to the state produced by the earlier ones.

    Returns the final state of each folio, line, payment, invoice, link, vehicle and room, one row
    each, and publishes those tables in full. A late-arriving action or payment can change the
    effect of any later action, so a run always recomputes from the sources, never from its own
    previous output. It is a no-op if the sources are unchanged, and an interrupted run resumes
    with the tables it had already completed.
    """
    if not target:
        tables = Tables(spark, source)
        return summarize_rebuilt_tables(replay(tables.pending_actions(), tables))
    snapshot = Snapshot(spark, target)
    target_path = snapshot.folder.qualified()
    input_paths = [
        path
        for path in source_folders(source)
        if Folder(spark, path).qualified() != target_path
    ]
    tables = Tables(spark, input_paths)
    fingerprint = tables.fingerprint(*TABLE_SCHEMAS, LINKS_TABLE, APPLIED_ACTIONS_TABLE)
    progress = snapshot.marks.get(PROGRESS_KEY, {"edition": None, "tables": {}})
    if progress["tables"] != _get_rebuilt_table_parts(snapshot):
        raise ValueError(
            f"other jobs have changed {target}; name it as a source of a new target"
        )
    if progress["edition"] != fingerprint:
        with publishing(spark, target, attempt=fingerprint[:8]) as snapshot:
            actions = tables.pending_actions()
            rebuilt = replay(actions, tables, keep=snapshot.replace)
            tables.record_applied(actions, snapshot)
            tables.record_removed(
                snapshot,
                **{
                    name: getattr(tables, name).join(df, df.columns[0], "left_anti")
                    for name, df in rebuilt.items()
                    if name in ("folios", "folio_lines", "vehicles")
                },
            )
            snapshot.marks[PROGRESS_KEY] = {
                "edition": fingerprint,
                "tables": _get_rebuilt_table_parts(snapshot),
            }
    return summarize_rebuilt_tables(
        {name: snapshot.read(name) for name in (*REBUILT_TABLES, LINKS_TABLE)}
    )


def _get_rebuilt_table_parts(snapshot: Snapshot) -> dict:
    return {
        name: snapshot.tables[name]["parts"]
        for name in REBUILT_TABLES
        if name in snapshot
    }
