"""Tests comparing front desk jobs that have no SQL equivalent with brute-force references."""

import html
import re
from collections import defaultdict

from stayledger.jobs.front_desk import documents, folios, stays
from tests import brute_force
from tests.brute_force import sort_actions_by_time
from tests.support import (
    index_by_id,
    collect_dicts,
    sort_rows,
    read_published_table,
    stored,
    collect_sorted_tuples,
)


def test_utc_conversion_and_default_stay_dates(spark, extract):
    expected_times, expected_dates = [], []
    for action in sort_actions_by_time(stored(extract, "desk_actions"), "new_folio"):
        local_time = brute_force.wall_time(action["wall_time"])
        strict_utc = local_time and str(brute_force.to_utc(local_time, action["tz"]))
        expected_times.append(
            (action["action_id"], strict_utc or action["wall_time"] or None, strict_utc)
        )
        expected_dates.append((action["action_id"], *brute_force.default_dates(action)))
    assert collect_sorted_tuples(stays.local_to_utc(spark, extract)) == sort_rows(
        expected_times
    )
    assert collect_sorted_tuples(stays.default_stay_dates(spark, extract)) == sort_rows(
        expected_dates
    )


def test_applies_edits_in_order_and_quarantines_invalid_edits(spark, extract, tmp_path):
    before = index_by_id(stored(extract, "folios"))
    after = index_by_id(stored(extract, "folios"))
    rejected = []
    for action in sort_actions_by_time(stored(extract, "desk_actions"), "edit_folio"):
        edit = brute_force.parse_edit(action["new_value"])
        if edit is None:
            rejected.append((action["action_id"], "not_a_json_object"))
        elif action["folio_id"] not in after:
            rejected.append((action["action_id"], "unknown_folio"))
        else:
            after[action["folio_id"]].update(edit)

    assert collect_sorted_tuples(
        folios.apply_folio_edits(spark, extract, tmp_path)
    ) == sort_rows(
        (
            key,
            row["notes"],
            row["hotel_policy"],
            row["invoice_status"],
            row != before[key],
        )
        for key, row in after.items()
    )
    assert index_by_id(read_published_table(spark, tmp_path, "folios")) == after
    quarantine_df = read_published_table(spark, tmp_path, "edit_quarantine")
    assert collect_sorted_tuples(quarantine_df, "action_id", "error") == sort_rows(
        rejected
    )
    assert (
        folios.apply_folio_edits(spark, [extract, tmp_path]).where("changed").isEmpty()
    )


def test_duplicate_folios_assigns_unused_ids_and_is_idempotent(
    spark, extract, tmp_path
):
    originals = index_by_id(stored(extract, "folios"))
    requests = sort_actions_by_time(stored(extract, "desk_actions"), "duplicate")
    copies = index_by_id(folios.duplicate_folios(spark, extract, tmp_path))

    assert set(copies) == {
        a["action_id"] for a in requests if a["folio_id"] in originals
    }
    for action in requests:
        if original := originals.get(action["folio_id"]):
            copy = copies[action["action_id"]]
            assert copy == {name: original.get(name) for name in copy} | {
                "action_id": action["action_id"],
                "new_folio_id": copy["new_folio_id"],
                "copied_from": action["folio_id"],
                "date_order": action["ts"],
                "companion_ids": brute_force.distinct_companions(original),
                "state": "draft",
                "invoice_status": "no",
                "amount_untaxed": 0,
                "amount_tax": 0,
            }
    new_ids = {copy["new_folio_id"] for copy in copies.values()}
    referenced_ids = {
        row["folio_id"]
        for name in ("payments", "folio_lines")
        for row in stored(extract, name)
    }
    assert len(new_ids - set(originals) - referenced_ids - {None}) == len(copies)
    assert index_by_id(folios.duplicate_folios(spark, extract)) == copies

    folios.duplicate_folios(spark, [extract, tmp_path], tmp_path)
    published = index_by_id(read_published_table(spark, tmp_path, "folios"))
    assert set(published) == set(originals) | new_ids
    assert {key: published[key] for key in originals} == originals


def extract_cell_values(page: str) -> list[str]:
    """Return the text of a page's ``<td>`` cells, with amounts as their exact value and currency."""
    page = re.sub(r'<data value="([^"]*)">[-0-9.,]+([^<]*)</data>', r"\1\2", page)
    cells = re.findall(r"<td>(.*?)</td>", page, re.DOTALL)
    assert not any(re.search(r"[<>]|&(?!amp;|lt;|gt;)", cell) for cell in cells)
    return [html.unescape(cell) for cell in cells]


def shown(*values) -> list[str]:
    return ["" if value is None else str(value) for value in values]


def format_amount(amount, currency) -> str | None:
    return (
        None if amount is None else " ".join(filter(None, [f"{amount:.2f}", currency]))
    )


def test_receipts_render_two_copies_of_every_value(spark, extract):
    partners, folios_by_id, hotels = (
        index_by_id(stored(extract, t)) for t in ("partners", "folios", "hotels")
    )
    payments = stored(extract, "payments")
    paid_by_folio = defaultdict(int)
    for payment in payments:
        paid_by_folio[payment["folio_id"]] += payment["amount"]
    converted = index_by_id(documents.receipt_company_amount(spark, extract))
    pages = index_by_id(documents.render_receipts(spark, extract))

    assert len(pages) == len(payments)
    for payment in payments:
        payer = partners.get(payment["partner_id"], {})
        folio = folios_by_id.get(payment["folio_id"], {})
        untaxed, tax = folio.get("amount_untaxed"), folio.get("amount_tax")
        balance = (
            (untaxed or 0) + (tax or 0) - paid_by_folio[payment["folio_id"]]
            if folio
            else None
        )
        optional = [
            payer.get("vat"),
            payment["payment_date"],
            payment["name"],
            payment["journal"],
        ]
        expected = [
            payment["partner_type"],
            payer.get("name"),
            payer.get("street"),
            payer.get("city"),
        ]
        expected += [*filter(None, optional), folio.get("name")]
        expected += [
            format_amount(a, payment["currency"])
            for a in (untaxed, tax, payment["amount"], balance)
        ]
        hotel_currency = hotels.get(payment["warehouse_id"], {}).get("currency")
        if hotel_currency != payment["currency"]:
            expected.append(
                format_amount(
                    converted[payment["payment_id"]]["company_amount"], hotel_currency
                )
            )
        page = pages[payment["payment_id"]]
        assert extract_cell_values(page["html"]) == 2 * shown(*expected)
        assert page["lang"] == (payer.get("lang") or "en")
        assert page["is_foreign"] == (hotel_currency != payment["currency"])
        assert ("Recibo" in page["html"]) == (page["lang"] in ("es", "es_CO"))


def test_cards_render_untruncated_values_between_header_and_terms(spark, extract):
    partners = index_by_id(stored(extract, "partners"))
    hotels = index_by_id(stored(extract, "hotels"))
    lines = sorted(stored(extract, "folio_lines"), key=lambda line: -line["line_id"])
    first_rooms = {line["folio_id"]: line for line in lines if line["kind"] == "room"}
    pages = index_by_id(documents.render_registration_cards(spark, extract))

    assert len(pages) == len(stored(extract, "folios"))
    for folio in stored(extract, "folios"):
        guest = partners.get(folio["partner_id"], {})
        hotel = hotels.get(folio["warehouse_id"], {})
        room = first_rooms.get(folio["folio_id"], {})
        date_columns = ("checkin_date", "checkout_date")
        guest_columns = (
            "name",
            "country",
            "birthday_date",
            "vat",
            "street",
            "city",
            "phone",
            "email",
        )
        page = pages[folio["folio_id"]]
        assert extract_cell_values(page["html"]) == shown(
            *map(guest.get, guest_columns),
            partners.get(guest.get("company_id"), {}).get("name"),
            room.get("name"),
            format_amount(room.get("price_unit"), folio["currency"]),
            1 + len(brute_force.distinct_companions(folio)),
            *map(folio.get, date_columns),
            brute_force.nights(
                *map(folio.get, date_columns), hotel.get("additional_hours")
            ),
            folio["notes"],
        )
        text = html.unescape(re.sub("<[^>]*>", "", page["html"]))
        assert text.startswith("".join(shown(hotel.get("name"), folio["name"])))
        assert text.endswith(hotel.get("card_terms") or "")
        assert page["lang"] == (guest.get("lang") or "en")


def test_documents_are_partitioned_by_language_and_rerun_adds_no_duplicates(
    spark, awkward, tmp_path
):
    for _ in range(2):
        pages = collect_dicts(documents.render_receipts(spark, awkward, tmp_path))
    assert set(index_by_id(pages)) == set(index_by_id(stored(awkward, "payments")))
    partition_dirs = {
        path.name for path in tmp_path.glob("v00000002-*/receipt_pages/lang=*")
    }
    assert partition_dirs == {f"lang={page['lang']}" for page in pages}
