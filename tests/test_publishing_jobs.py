"""Test the tables that jobs publish on a first run, a rerun and a run over their own output."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from stayledger.jobs.back_office.integrity import broken_references
from stayledger.jobs.billing import balances, invoices, ledgers, payments
from stayledger.jobs.front_desk import documents, folios, stays
from stayledger.jobs.guests.restaurant import restaurant_order_totals
from stayledger.jobs.rooms import housekeeping, occupancy
from stayledger.plans.merges import FIRST_SURROGATE_ID
from stayledger.registry import discover_jobs
from stayledger.sources.snapshots import Snapshot
from tests.support import (
    index_by_id,
    to_money,
    day,
    collect_dicts,
    read_published_table,
    stored,
    collect_sorted_tuples,
    write_extract,
)

# Each case is (job, rewritten table, result key column, {updated table column: result column}).
REWRITE_CASES = [
    (
        balances.recompute_folio_amounts,
        "folios",
        "folio_id",
        {"amount_untaxed": "amount_untaxed", "amount_tax": "amount_tax"},
    ),
    (
        invoices.bill_invoices_to_drivers,
        "invoices",
        "invoice_id",
        {"vehicle_id": "vehicle_id", "partner_id": "partner_id"},
    ),
    (documents.print_receipts, "payments", "payment_id", {"state": "state"}),
    (documents.print_registration_cards, "folios", "folio_id", {"state": "state"}),
    (
        housekeeping.mark_rooms_dirty,
        "products",
        "room_id",
        {"status": "status", "color": "color"},
    ),
    (
        housekeeping.toggle_room_status,
        "products",
        "room_id",
        {"status": "status_after"},
    ),
]


@pytest.mark.parametrize(("job", "table", "key", "changed"), REWRITE_CASES)
def test_job_applies_only_reported_changes_and_is_idempotent(
    spark, awkward, tmp_path, job, table, key, changed
):
    expected = index_by_id(stored(awkward, table))
    for row in collect_dicts(job(spark, awkward, tmp_path)):
        expected[row[key]].update(
            {table_col: row[result_col] for table_col, result_col in changed.items()}
        )
    assert expected != index_by_id(stored(awkward, table))
    assert index_by_id(read_published_table(spark, tmp_path, table)) == expected
    job(spark, [awkward, tmp_path], tmp_path)
    assert index_by_id(read_published_table(spark, tmp_path, table)) == expected


def test_all_jobs_handle_empty_tables(spark, tmp_path):
    source = write_extract(tmp_path / "in")
    jobs = discover_jobs()

    def run_job(name):
        row_count = jobs[name](spark, source, tmp_path / name).count()
        return row_count, bool(Snapshot(spark, tmp_path / name).tables)

    with ThreadPoolExecutor(max_workers=6) as pool:
        results = dict(zip(jobs, pool.map(run_job, jobs)))
    assert results == dict.fromkeys(jobs, (0, True)) | {"broken_references": (8, True)}


def make_three_night_stay(folio_id: int, **folio_overrides) -> tuple[dict, dict, dict]:
    """Build the folio, line and room rows for a three-night stay at 100 per night without tax."""
    stay = {"folio_id": folio_id, "checkin_date": day(1), "checkout_date": day(4)}
    room = {"product_id": folio_id, "kind": "room", "name": f"0{folio_id}"}
    return (
        {
            **stay,
            "partner_id": 9,
            "warehouse_id": 1,
            "amount_untaxed": to_money(300),
            **folio_overrides,
        },
        {**stay, **room, "line_id": folio_id, "qty": 3, "price_unit": to_money(100)},
        {**room, "warehouse_id": 1, "active": True, "status": "occupied"},
    )


def write_stay_extract(source_dir, actions: list[tuple]):
    """Write an extract with the given desk actions and four folios, each with a payment of 50.

    Folio 1 is open, 2 is invoiced, 3 has no checkout date and 4 is an untouched control.
    """
    folio_rows, line_rows, room_rows = zip(
        make_three_night_stay(1),
        make_three_night_stay(2, invoice_status="invoiced"),
        make_three_night_stay(3, checkout_date=None),
        make_three_night_stay(4),
    )
    return write_extract(
        source_dir,
        folios=list(folio_rows),
        folio_lines=list(line_rows),
        products=list(room_rows),
        payments=[
            {"payment_id": n, "folio_id": n, "amount": to_money(50)}
            for n in range(1, 5)
        ],
        desk_actions=[
            dict(zip(("action_id", "kind", "folio_id", "ts"), a)) for a in actions
        ],
    )


def test_checkout_reprices_marks_rooms_dirty_and_requests_payment_idempotently(
    spark, tmp_path
):
    checkout_ts = day(2 + 1 / 24)
    source = write_stay_extract(
        tmp_path / "in", [(n, "checkout", n, checkout_ts) for n in (1, 1, 2, 3)]
    )
    target = tmp_path / "out"
    for sources in (source, source, [source, target]):
        stays.checkout_folios(spark, sources, target)
        snapshot = Snapshot(spark, target)
        columns = ("folio_id", "hotel_policy", "checkout_date", "amount_untaxed")
        assert collect_sorted_tuples(snapshot.read("folios"), *columns) == [
            (1, "picking", checkout_ts, 200),
            (2, "picking", day(4), 300),
            (3, None, None, 300),
            (4, None, day(4), 300),
        ]
        lines = collect_sorted_tuples(
            snapshot.read("folio_lines"), "line_id", "checkout_date", "qty"
        )
        assert lines == [
            (1, checkout_ts, 2),
            (2, day(4), 3),
            (3, day(4), 3),
            (4, day(4), 3),
        ]
        assert collect_sorted_tuples(
            snapshot.read("products"), "product_id", "status", "color"
        ) == [
            (1, "dirty", 7),
            (2, "dirty", 7),
            (3, "occupied", None),
            (4, "occupied", None),
        ]
        requests = collect_sorted_tuples(
            snapshot.read("payment_requests").drop("currency")
        )
        assert requests == [(1, 9, "inbound", 150), (2, 9, "inbound", 250)]


@pytest.mark.parametrize("days", [(2, 6), (6, 2), (6, 1)])
def test_incremental_checkout_matches_single_run(spark, tmp_path, days):
    actions = [
        (action_id, "checkout", 1, day(offset)) for action_id, offset in enumerate(days)
    ]
    full_source = write_stay_extract(tmp_path / "both", actions)
    target = tmp_path / "out"
    stays.checkout_folios(
        spark, write_stay_extract(tmp_path / "first", actions[:1]), target
    )
    stays.checkout_folios(spark, [full_source, target], target)
    snapshot = Snapshot(spark, target)
    nights = min(days) - 1
    folio_df = snapshot.read("folios").where("folio_id = 1")
    assert collect_sorted_tuples(folio_df, "checkout_date", "amount_untaxed") == [
        (day(min(days)), 100 * nights)
    ]
    assert collect_sorted_tuples(
        snapshot.read("folio_lines").where("line_id = 1"), "qty"
    ) == [(nights,)]
    assert (
        collect_sorted_tuples(snapshot.read("payment_requests"), "amount")
        == [(50,)] * nights
    )


def test_duplicate_folios_skips_ids_referenced_by_orphan_rows(spark, tmp_path):
    source = write_extract(
        tmp_path,
        folios=[{"folio_id": 1}],
        bookings=[{"booking_id": 1, "folio_id": 2**63 - 1}],
        payments=[{"payment_id": 1, "folio_id": FIRST_SURROGATE_ID}],
        desk_actions=[
            {"action_id": 1, "kind": "duplicate", "folio_id": 1, "ts": day(1)}
        ],
    )
    assert collect_sorted_tuples(
        folios.duplicate_folios(spark, source), "new_folio_id"
    ) == [(FIRST_SURROGATE_ID + 1,)]


def test_extend_stays_applies_each_action_exactly_once(spark, tmp_path):
    actions = [
        (1, "add_day", 1, day(2)),
        (2, "add_day", 1, day(2)),
        (3, "add_day", 3, day(2)),
    ]
    first_batch = write_stay_extract(tmp_path / "first", actions + actions)
    second_batch = write_stay_extract(
        tmp_path / "later", actions + [(4, "add_day", 1, day(3))]
    )
    target = tmp_path / "out"
    for sources, added_days in (
        (first_batch, 2),
        (first_batch, 2),
        ([first_batch, target], 2),
        ([second_batch, target], 3),
    ):
        stays.extend_stays(spark, sources, target)
        snapshot = Snapshot(spark, target)
        checkout_dates = collect_sorted_tuples(
            snapshot.read("folios"), "folio_id", "checkout_date"
        )
        assert checkout_dates == [
            (1, day(4 + added_days)),
            (2, day(4)),
            (3, None),
            (4, day(4)),
        ]
        quantities = collect_sorted_tuples(
            snapshot.read("folio_lines"), "line_id", "qty"
        )
        assert quantities == [(1, 3 + added_days), (2, 3), (3, 3), (4, 3)]


def test_each_payment_is_routed_to_ledger_or_quarantine(spark, tmp_path):
    def make_payment(payment_id, folio_id):
        return {
            "payment_id": payment_id,
            "folio_id": folio_id,
            "create_date": day(30 * payment_id),
        }

    def run_batch(batch_name, partner_id, *payment_rows):
        folio_rows = [
            {"folio_id": 1, "partner_id": 0},
            {"folio_id": 2, "partner_id": partner_id},
        ]
        source = write_extract(
            tmp_path / batch_name, folios=folio_rows, payments=list(payment_rows)
        )
        payments.register_payments(spark, source, tmp_path / "out")
        snapshot = Snapshot(spark, tmp_path / "out")
        posted_ids = [
            payment_id
            for (payment_id,) in collect_sorted_tuples(
                snapshot.read("payment_ledger"), "payment_id"
            )
        ]
        return posted_ids, collect_sorted_tuples(
            snapshot.read("payment_quarantine"), "payment_id", "error"
        )

    batch = [
        make_payment(1, 1),
        make_payment(1, 1),
        make_payment(2, 2),
        make_payment(3, 99),
    ]
    assert run_batch("a", None, *batch) == (
        [1],
        [(2, "no_guest"), (3, "unknown_folio")],
    )
    assert run_batch("b", None, *batch) == (
        [1],
        [(2, "no_guest"), (3, "unknown_folio")],
    )
    assert run_batch("c", 7, make_payment(2, 2), make_payment(4, None)) == (
        [1, 2, 4],
        [(3, "unknown_folio")],
    )
    partitions = {
        path.name for path in (tmp_path / "out").glob("*/payment_ledger/ledger_month=*")
    }
    assert partitions == {f"ledger_month=2019-0{month}-01" for month in (1, 3, 4)}


def test_invoice_links_are_not_duplicated_or_flagged_new_on_rerun(
    spark, awkward, tmp_path
):
    links = collect_sorted_tuples(
        invoices.link_payments_to_invoices(spark, awkward, tmp_path)
    )
    rerun_df = invoices.link_payments_to_invoices(spark, [awkward, tmp_path], tmp_path)
    assert collect_sorted_tuples(rerun_df) == [(*link[:2], False) for link in links]
    assert collect_sorted_tuples(
        read_published_table(spark, tmp_path, "payment_invoices")
    ) == [link[:2] for link in links]


def test_state_requests_persist_latest_accepted_state(spark, awkward, tmp_path):
    decisions = index_by_id(folios.apply_state_requests(spark, awkward, tmp_path))
    expected = index_by_id(stored(awkward, "folios"))
    actions = index_by_id(stored(awkward, "desk_actions"))
    for action_id in sorted(
        decisions, key=lambda action_id: (actions[action_id]["ts"], action_id)
    ):
        if decisions[action_id]["accepted"]:
            expected[decisions[action_id]["folio_id"]]["state"] = decisions[action_id][
                "to_state"
            ]
    assert index_by_id(read_published_table(spark, tmp_path, "folios")) == expected
    rejected = collect_sorted_tuples(
        read_published_table(spark, tmp_path, "refused_state_requests"),
        "action_id",
        "reason",
    )
    assert rejected == sorted(
        (action_id, row["reason"])
        for action_id, row in decisions.items()
        if row["reason"]
    )


def test_only_unblocked_records_are_deleted(spark, awkward, tmp_path):
    outcomes = collect_sorted_tuples(
        folios.restricted_deletes(spark, awkward, tmp_path)
    )
    for record_type in ("folio", "vehicle"):
        deleted_ids = {
            row[1] for row in outcomes if (row[0], row[3]) == (record_type, "deleted")
        }
        before = index_by_id(stored(awkward, f"{record_type}s"))
        after = index_by_id(read_published_table(spark, tmp_path, f"{record_type}s"))
        assert deleted_ids and after == {
            key: row for key, row in before.items() if key not in deleted_ids
        }
    blocked = collect_sorted_tuples(
        read_published_table(spark, tmp_path, "blocked_deletes")
    )
    assert blocked == [row for row in outcomes if row[3] == "blocked"]


def test_orders_are_split_into_priced_and_quarantined(spark, awkward, tmp_path):
    orders = collect_sorted_tuples(restaurant_order_totals(spark, awkward, tmp_path))
    snapshot = Snapshot(spark, tmp_path)
    assert collect_sorted_tuples(snapshot.read("priced_orders")) == [
        row[:-1] for row in orders if not row[-1]
    ]
    assert collect_sorted_tuples(snapshot.read("order_quarantine")) == [
        row for row in orders if row[-1]
    ]


def test_broken_reference_counts_match_published_rows(spark, awkward, tmp_path):
    reported_counts_df = broken_references(spark, awkward, tmp_path).where("broken > 0")
    published_counts_df = (
        read_published_table(spark, tmp_path, "broken_references")
        .groupBy("table", "column")
        .count()
    )
    assert collect_sorted_tuples(reported_counts_df, "reference", "broken") == sorted(
        (f"{table}.{column}", count)
        for table, column, count in collect_sorted_tuples(published_counts_df)
    )


def test_night_audit_overwrites_only_affected_months(spark, tmp_path):
    def run_audit(batch_name, *arrival_days):
        source = write_extract(
            tmp_path / batch_name,
            hotels=[{"warehouse_id": 1}],
            products=[{"product_id": 1, "warehouse_id": 1, "kind": "room"}],
            bookings=[
                {
                    "booking_id": n,
                    "room_id": 1,
                    "check_in": day(n),
                    "check_out": day(n + 1),
                }
                for n in arrival_days
            ],
        )
        occupancy.night_audit(spark, source, tmp_path / "out")
        audit_df = read_published_table(spark, tmp_path / "out", "night_audit")
        return [night for (night,) in collect_sorted_tuples(audit_df, "night")]

    assert run_audit("a", 31, 32) == [date(2019, 1, 31), date(2019, 2, 1)]
    assert run_audit("b", 40) == [date(2019, 1, 31), date(2019, 2, 9)]


def test_backdated_payment_restates_later_months(spark, tmp_path):
    charge = {
        "folio_id": 1,
        "qty": 1,
        "price_unit": to_money(90),
        "create_date": day(70),
    }
    backdated_payment = {
        "payment_id": 1,
        "folio_id": 1,
        "amount": to_money(40),
        "payment_date": date(2019, 1, 9),
    }
    for batch_name, payment_rows, expected_balances in (
        ("a", [], [90]),
        ("b", [backdated_payment], [-40, -40, 50]),
    ):
        source = write_extract(
            tmp_path / batch_name,
            folios=[{"folio_id": 1}],
            folio_lines=[charge],
            payments=payment_rows,
        )
        ledger_df = ledgers.month_end_guest_ledger(spark, source, tmp_path / "out")
        assert [
            balance
            for _, balance in collect_sorted_tuples(
                ledger_df, "month", "closing_balance"
            )
        ] == expected_balances
