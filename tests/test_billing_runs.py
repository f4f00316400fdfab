"""Tests for charging restaurant orders, invoicing folios and rendering invoices."""

from collections import defaultdict

from stayledger.jobs.billing.invoices import invoice_folios
from stayledger.jobs.front_desk import documents
from stayledger.jobs.guests.restaurant import charge_restaurant_orders
from stayledger.sources.snapshots import Snapshot
from tests import brute_force
from tests.small_hotel import TABLES
from tests.support import (
    index_by_id,
    to_money,
    read_published_table,
    stored,
    collect_sorted_tuples,
    write_extract,
)


def test_billing_run_invoices_each_unbilled_line_once(spark, extract, tmp_path):
    table_names = ("folios", "folio_lines", "invoices", "payments")
    folios, lines, invoices, payments = expected = [
        index_by_id(stored(extract, name)) for name in table_names
    ]
    unbilled_by_folio = defaultdict(list)
    payments_by_folio = defaultdict(list)
    for line in lines.values():
        is_confirmed = folios.get(line["folio_id"], {}).get("state") in ("sale", "done")
        if is_confirmed and line["invoice_id"] is None:
            unbilled_by_folio[line["folio_id"]].append(line)
    for payment in payments.values():
        payments_by_folio[payment["folio_id"]].append(payment)

    bills = index_by_id(invoice_folios(spark, extract, tmp_path))
    assert bills and set(bills) == set(unbilled_by_folio)
    for folio_id, bill in bills.items():
        folio = folios[folio_id]
        new_invoice_id = bill["new_invoice_id"]
        total = sum(
            sum(brute_force.line_amounts(line)) for line in unbilled_by_folio[folio_id]
        )
        assert (bill["lines"], bill["amount_total_signed"]) == (
            len(unbilled_by_folio[folio_id]),
            total,
        )
        is_rejected = None in (folio["partner_id"], folio["currency"])
        assert (new_invoice_id is None) == bool(bill["error"]) == is_rejected
        assert bill["payments_linked"] == (
            len(payments_by_folio[folio_id]) if new_invoice_id else 0
        )
        if new_invoice_id:
            assert new_invoice_id not in invoices
            invoice_fields = {
                name: bill.get(name) for name in next(iter(invoices.values()))
            }
            invoices[new_invoice_id] = invoice_fields | {
                "invoice_id": new_invoice_id,
                "state": "draft",
            }
            folio["invoice_status"] = "invoiced"
            for line in unbilled_by_folio[folio_id]:
                line["invoice_id"] = new_invoice_id
            for payment in payments_by_folio[folio_id]:
                payment["invoice_ids"] = [
                    *(payment["invoice_ids"] or []),
                    new_invoice_id,
                ]

    rerun_df = invoice_folios(spark, [extract, tmp_path], tmp_path)
    assert [
        index_by_id(read_published_table(spark, tmp_path, name)) for name in table_names
    ] == expected
    rejected = {folio_id: bill for folio_id, bill in bills.items() if bill["error"]}
    assert (
        index_by_id(rerun_df)
        == index_by_id(read_published_table(spark, tmp_path, "billing_quarantine"))
        == rejected
    )


def test_charging_restaurant_orders_is_idempotent(spark, tmp_path):
    source = write_extract(tmp_path / "in", **TABLES)
    target = tmp_path / "out"
    for folders in (source, source, [source, target]):
        charge_restaurant_orders(spark, folders, target)
    snapshot = Snapshot(spark, target)
    added_lines_df = snapshot.read("folio_lines").join(
        snapshot.read("charged_orders"), "line_id"
    )
    columns = ("order_id", "folio_id", "kind", "tax_rate", "name", "qty", "price_unit")
    assert collect_sorted_tuples(added_lines_df, *columns) == [
        (1, 1, "service", 0, *charge)
        for charge in [
            (" tea ", 1, 3),
            ("Restaurant tax", 1, 1),
            ("Soup", 1, 8),
            ("Tea", 2, 3),
        ]
    ]
    assert snapshot.read("folio_lines").count() == 7
    folios = index_by_id(stored(source, "folios"))
    folios[1]["amount_untaxed"] = to_money(218)
    assert index_by_id(snapshot.read("folios")) == folios
    rejected = collect_sorted_tuples(
        snapshot.read("charge_quarantine"), "order_id", "error"
    )
    assert rejected == [(2, "folio_closed"), (3, "no_folio")]


def test_documents_use_translations_from_hotel_label_files(spark, tmp_path):
    source = write_extract(tmp_path / "in", **TABLES)
    target = tmp_path / "out"
    pages = dict(
        collect_sorted_tuples(
            documents.render_invoices(spark, source, target), "invoice_id", "html"
        )
    )
    fragments = [
        "<h1>Cuenta &amp; cobro</h1>",
        "A&lt;1&gt;",
        "2019-01-01",
        "Ana",
        "<th>Total</th>",
    ]
    fragments += ["<td>Habitación: Twin</td><td>2</td><td>100.00</td>"]
    fragments += ["<td>1</td><td>Efectivo</td><td>150.00</td><td>COP</td>"]
    assert [pages[1].count(text) for text in fragments] == [1] * len(fragments)
    assert "<h1>Invoice</h1>" in pages[2] and "null" not in pages[2]
    assert {path.name for path in target.glob("*/invoice_pages/lang=*")} == {
        "lang=en",
        "lang=es",
    }

    receipt = documents.render_receipts(spark, source).first()["html"]
    card = (
        documents.render_registration_cards(spark, source)
        .where("folio_id = 1")
        .first()["html"]
    )
    assert "Quien paga" in receipt and "Visitante" in card and "Noches" in card


def test_renders_every_invoice_with_all_lines(spark, extract):
    pages = index_by_id(documents.render_invoices(spark, extract))
    line_counts = dict.fromkeys(index_by_id(stored(extract, "invoices")), 0)
    for line in stored(extract, "folio_lines"):
        if line["invoice_id"] in line_counts:
            line_counts[line["invoice_id"]] += 1
    assert {
        invoice_id: page["lines"] for invoice_id, page in pages.items()
    } == line_counts
