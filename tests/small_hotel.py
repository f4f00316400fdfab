"""Synthetic data for one hotel in January 2019, small enough to verify every result by hand."""

from datetime import date
from decimal import Decimal

from tests.support import to_money, day

HOTEL_KEY = {"warehouse_id": 1}
LATE_DEPARTURE = day(11 + 3 / 24)


def _make_rows(columns: str, *rows: tuple, **common_fields) -> list[dict]:
    """Build row dicts from space-separated column names, converting floats to money decimals."""
    typed_rows = [
        [to_money(value) if isinstance(value, float) else value for value in row]
        for row in rows
    ]
    return [dict(zip(columns.split(), row)) | common_fields for row in typed_rows]


def _make_move_lines(amount: float) -> list[dict]:
    return _make_rows("move_line_id debit credit", (1, amount, 0.0), (2, 0.0, amount))


def _make_order_items(*items: tuple) -> list[dict]:
    return _make_rows("name item_qty item_rate", *items)


def _make_actions(kind: str, columns: str, *rows: tuple) -> list[dict]:
    return _make_rows(
        f"action_id ts {columns}", *rows, kind=kind, user_id=7, **HOTEL_KEY
    )


_PAYMENTS = _make_rows(
    "payment_id folio_id payment_type amount currency state journal create_date move_lines"
    " invoice_ids",
    (
        1,
        1,
        "inbound",
        150.0,
        "COP",
        "posted",
        "Cash",
        day(1),
        _make_move_lines(150.0),
        [1],
    ),
    (2, 1, "inbound", 10.0, "USD", "posted", "Card", day(2), _make_move_lines(30.0)),
    (3, 1, "inbound", 2.5, "USD", "posted", "Card", day(3)),
    (4, 2, "outbound", 5.0, "COP", "draft", "Cash", day(11)),
    (5, 2, "inbound", 4.0, "EUR", "posted", "Card", day(32)),
    partner_id=3,
    **HOTEL_KEY,
)

TABLES = {
    "hotels": _make_rows(
        "name currency additional_hours", ("Mirador", "COP", 2), **HOTEL_KEY
    ),
    "partners": _make_rows(
        "partner_id name company_id country birthday_date vat lang",
        (1, "Acme"),
        (2, "Acme Travel", 1),
        (3, "Ana", 2, "CO", date(1990, 5, 1), "77", "es"),
        (4, "Bo", None, "CO", date(2010, 1, 1), " "),
    ),
    "products": _make_rows(
        "product_id kind name category list_price active isroom status",
        (10, "room", "101", "twin", 100.0, True, True, "occupied"),
        (11, "room", "102", "twin", 80.0, True, True, "dirty"),
        (12, "room", "103", "twin", 50.0, False, True),
        (20, "service", "Laundry"),
        **HOTEL_KEY,
    ),
    "folios": _make_rows(
        "folio_id partner_id state checkin_date checkout_date amount_untaxed amount_tax"
        " companion_ids invoice_status hotel_policy copied_from",
        (1, 3, "sale", day(1), day(3), 200.0, 20.0, [4, 4, 99]),
        (
            2,
            3,
            "done",
            day(10),
            LATE_DEPARTURE,
            100.0,
            None,
            None,
            "invoiced",
            "picking",
            3,
        ),
        (3, None, "cancel", day(8), None, 10.0),
        currency="COP",
        date_order=day(0),
        **HOTEL_KEY,
    ),
    "folio_lines": _make_rows(
        "line_id folio_id kind product_id name qty price_unit tax_rate create_date checkin_date"
        " checkout_date invoice_id",
        (1, 1, "room", 10, "Twin", 2, 100.0, Decimal("0.1"), day(1), day(1), day(3), 1),
        (2, 1, "service", 20, "Laundry", 1, 10.05, Decimal("0.1"), day(2)),
        (3, 2, "room", 11, "Twin", 1, 100.0, None, day(12), day(10), LATE_DEPARTURE),
    ),
    "payments": [
        payment | {"payment_date": payment["create_date"].date()}
        for payment in [*_PAYMENTS, _PAYMENTS[0]]
    ],
    "invoices": _make_rows(
        "invoice_id number partner_id amount_total_signed state date_invoice",
        (1, "A<1>", 3, 100.0, "open", date(2019, 1, 1)),
        (2, "A<2>", 4, 120.0, "paid", date(2019, 1, 2)),
        folio_id=1,
        vehicle_id=5,
        currency="COP",
    ),
    "vehicles": _make_rows("vehicle_id name driver_id", (5, "Van", 4), (6, "Bike")),
    "bookings": _make_rows(
        "booking_id room_id check_in check_out folio_id status",
        (1, 10, day(1), day(3), 1),
        (2, 10, day(2), day(4), 2),
        (3, 11, day(3), day(4)),
        (4, 10, day(6.5), day(8)),
        (5, 11, day(1), day(2), None, "cancel"),
    ),
    "restaurant_orders": _make_rows(
        "order_id folio_id o_date order_list tax",
        (
            1,
            1,
            day(2),
            _make_order_items(("Tea", 2, 3.0), (" tea ", 1, 3.0), ("Soup", 1, 8.0)),
            1.0,
        ),
        (2, 2, day(12), _make_order_items(("Soup", 1, 8.0))),
        (3, 99, day(12)),
        partner_id=3,
        is_folio=True,
        **HOTEL_KEY,
    ),
    "desk_actions": [
        *_make_actions(
            "search_rooms",
            "checkin_date checkout_date",
            (1, day(0), day(1), day(2)),
            (2, day(0), day(3), day(3.5)),
        ),
        *_make_actions("add_day", "folio_id", (3, day(2), 1), (4, day(11), 2)),
        *_make_actions("register_payment", "folio_id", (5, day(8), 3)),
        *_make_actions("add_order", "folio_id", (6, day(2), 1)),
        *_make_actions("print_receipt", "payment_id", (7, day(11), 4)),
        *_make_actions("print_card", "folio_id", (8, day(1), 1)),
        *_make_actions("set_vehicle", "invoice_id vehicle_id", (9, day(3), 1, 6)),
        *_make_actions("create_invoice", "folio_id invoice_id", (10, day(2), 1, 2)),
        *_make_actions("toggle_room", "room_id", (11, day(5), 11)),
        *_make_actions(
            "room_status",
            "room_id new_value",
            (12, day(4), 10, "dirty"),
            (13, day(4 + 1 / 24), 10, "dirty"),
            (14, day(4 + 2 / 24), 10, "available"),
            (15, day(5), 10, "occupied"),
        ),
        *_make_actions("set_state", "folio_id new_value", (16, day(8), 3, "draft")),
        *_make_actions("set_state", "folio_id new_value", (17, day(9), 3, "sale")),
        *_make_actions("delete_folio", "folio_id", (18, day(9), 1)),
        *_make_actions("delete_vehicle", "vehicle_id", (19, day(9), 6)),
        *_make_actions("checkout", "folio_id", (20, day(2), 1)),
    ],
    "import_lines": _make_rows(
        "line_id line_no raw_line",
        (1, 1, "lang,msgid,msgstr"),
        (2, 2, "es,Invoice,Cuenta & cobro"),
        (3, 3, "es,Cash,Caja"),
        (4, 4, "es,Cash,Efectivo"),
        (5, 5, "es,Guest,Visitante"),
        (6, 6, "es,Payer,Quien paga"),
        (7, 7, "es,Total,"),
        (8, 8, "too,few"),
        kind="labels",
        file_name="wording.txt",
        **HOTEL_KEY,
    ),
}
