"""Generate small random tables with a high density of edge cases that are rare in real data.

All content is synthetic, including the identity numbers, addresses and corrupted lines. Ids are
drawn from small ranges and timestamps from a coarse grid, so ties, adjacent intervals, cycles,
dangling references and hot keys are common, and nullable columns are often null.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from stayledger.sources.schemas import FILE_SCHEMAS, FLAG, ID_LIST, INTEGER, PRICE
from tests.support import write_extract

TABLE_SIZES = {
    "warehouse": 5,
    "partner": 40,
    "product": 36,
    "folio": 70,
    "invoice": 60,
    "vehicle": 25,
}
NUM_PAYMENTS = 150

ACTION_KINDS = (
    [
        "register_payment",
        "print_card",
        "add_order",
        "duplicate",
        "delete_folio",
        "print_receipt",
    ]
    + ["create_invoice", "delete_vehicle", "toggle_room"]
    + ["add_day", "checkout", "set_state", "edit_folio", "new_folio", "set_vehicle"] * 2
    + ["search_rooms"] * 3
    + ["room_status"] * 9
)
STATES = ["draft", "sent", "sale", "sale", "done", "done", "cancel", "Draft", ""]
STATUSES = ["available", "occupied", "dirty"] * 3 + ["Dirty", ""]
CURRENCIES = ["COP", "COP", "COP", "USD", "cop"]
TIME_ZONES = [
    "America/New_York",
    "Europe/Madrid",
    "Asia/Kathmandu",
    "america/bogota",
    "+05:00",
    "",
]
NAMES = [
    "Ana Ruiz",
    "ana  ruiz ",
    "Anna Ruiz",
    "Ána Ruis",
    "Ana",
    "An",
    "<b>O&Co</b>",
    "山田",
    " ",
]
DISHES = [
    "Flan",
    "FLAN ",
    " flan",
    "Café",
    "CAFÉ",
    "cafe",
    "Soup",
    "Tea",
    "Ñame",
    "Rice",
    "",
    "  ",
]
LANGS = ["es", "es_CO", "en", "fr", "ES", "est", ""]
JOURNALS = ["Cash", "cash", "Card, debit", ""]
WALL_TIMES = [
    "2019-03-10 02:30:00",
    "2019-11-03 01:30:00",
    "2019-3-31 2:5:9",
    "2019-10-27 02:30:00",
    "2019-03-09 23:59:59",
    "2019-02-29 10:00:00",
    "2019-01-01 24:00:00",
    "2019-01-01 10:00:60",
    "2019-01-01T10:00:00",
    "2019-01-01 10:00:00\n",
    " 2019-01-01 10:00:00",
    "19-01-01 10:00:00",
    "2019-01-01",
    "",
]
EDGE_CASE_EDITS = [
    '{"notes": "a", "notes": 1}',
    '{"notes": 1, "notes": "\\u00e9\\n"}',
    '{"notes": {"a": 1, "a": 2}, "hotel_policy": "kept"}',
    ' {"Notes": "a", "invoice_status": null} ',
    '{"notes": "a"} x',
    '{"notes": "a"},{"notes": "b"}',
    '{"notes": "a"}]',
    '{"notes": "a",}',
    '{"notes": "a", "x": NaN}',
    '{"notes": "a"',
    "{'notes': 'a'}",
    '[{"notes": "a"}]',
    "null",
    "",
]
FIELD_TEXTS = {
    FLAG: ["True"] * 20 + ["False"] * 10 + [""] * 10 + ["true"],
    INTEGER: ["2", "-007", ""] * 12 + ["1234567890", "٣"],
    PRICE: ["0.0", "-12.34", "9999999999999999", ""] * 12 + ["1.234", "1e3", " 1"],
    ID_LIST: ["", "a", "a,b", ",a,,a,", "A, b"],
}


def write_edge_case_tables(folder: Path, seed: int) -> Path:
    generator = _RowGenerator(seed)
    return write_extract(
        folder,
        hotels=generator.rows(generator.hotel, TABLE_SIZES["warehouse"]),
        partners=generator.rows(generator.partner, TABLE_SIZES["partner"]),
        products=generator.rows(generator.product, TABLE_SIZES["product"]),
        folios=generator.rows(generator.folio, TABLE_SIZES["folio"]),
        folio_lines=generator.rows(generator.line, 400),
        bookings=generator.rows(generator.booking, 220),
        payments=generator.rows(generator.payment, NUM_PAYMENTS, repeats=40),
        invoices=generator.rows(generator.invoice, TABLE_SIZES["invoice"]),
        vehicles=generator.rows(generator.vehicle, TABLE_SIZES["vehicle"]),
        restaurant_orders=generator.rows(generator.order, 120),
        desk_actions=generator.rows(generator.action, 1500, repeats=200),
        import_lines=generator.rows(generator.import_line, 500),
    )


def _sparse_id(index: int) -> int:
    """Map a row index to a non-contiguous id. The ids include 0 and one negative value."""
    return 7 * (index - 1)


class _RowGenerator(random.Random):
    def rows(self, row_factory, count: int, repeats: int = 0) -> list[dict]:
        rows = [row_factory(_sparse_id(index)) for index in range(count)]
        rows += self.choices(rows, k=repeats)
        self.shuffle(rows)
        return rows

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def one_of(self, values):
        return self.maybe(self.choice(values))

    def ref(self, table: str):
        index = 1 if self.random() < 0.25 else self.randrange(TABLE_SIZES[table] + 1)
        return self.maybe(_sparse_id(index))

    def some(self, item_factory):
        return self.maybe(
            [item_factory() for _ in range(self.choice([0, 1, 1, 2, 2, 4]))]
        )

    def time(self) -> datetime:
        """Return a timestamp near a month end and a DST transition, usually on an even hour."""
        jitter_us = self.choice([0] * 8 + [1, -1, 1_000_000, 1_800_000_000])
        return datetime(2019, 2, 26) + timedelta(
            hours=2 * self.randrange(160), microseconds=jitter_us
        )

    def period(self, start_col: str, end_col: str) -> dict:
        start = self.time()
        hours = self.choice([0, 0.01, 2, 4, 22, 24, 24, 26, 48, 74, 1500, -1, -24, -50])
        return {
            start_col: self.maybe(start),
            end_col: self.maybe(start + timedelta(hours=hours)),
        }

    def money(self) -> Decimal:
        return Decimal(
            self.choice(["0", "0.05", "-0.5", "10", "10", "20", "33.33", "1234567.89"])
        )

    def hotel(self, warehouse_id):
        return {
            "warehouse_id": warehouse_id,
            "name": self.one_of(["Sol & Mar", "Luna"]),
            "currency": self.one_of(CURRENCIES),
            "additional_hours": self.one_of([2, 2, 4, 0, -1, 24]),
            "tz": self.one_of(TIME_ZONES),
            "card_terms": self.one_of(["Parties > 4 & pets\npay more."]),
        }

    def partner(self, partner_id):
        return {
            "partner_id": partner_id,
            "name": self.one_of(NAMES),
            "vat": self.one_of(
                ["N/A"] * 5 + ["", " ", f"zz-{self.randrange(20)}", "ZZ 1"]
            ),
            "country": self.one_of(["CO", "ES"]),
            "birthday_date": self.one_of(
                [date(2001, 3, 1), date(2000, 2, 29), date(2019, 3, 5)]
            ),
            "street": self.one_of(["Calle <1>"]),
            "city": self.one_of(["Ñuble"]),
            "phone": self.one_of([f"+999 {self.randrange(60)}", "-"]),
            "email": self.one_of([f" G{self.randrange(60)}@inbox.test", ""]),
            "company_id": self.ref("partner") if self.random() < 0.7 else None,
            "lang": self.one_of(LANGS),
        }

    def product(self, product_id):
        return {
            "product_id": product_id,
            "warehouse_id": self.ref("warehouse"),
            "kind": self.choice(["room"] * 5 + ["menu"]),
            "external_id": self.one_of(["a", "b", "c"]),
            "name": self.choice(["021", "21", "22", "É", "😀", "～"]),
            "category": self.one_of(["Twin", "Suite"]),
            "list_price": self.maybe(self.money()),
            "active": self.one_of([True] * 5 + [False]),
            "isroom": self.one_of([True, False]),
            "available_in_pos": self.one_of([True, False]),
            "status": self.one_of(STATUSES),
            "color": self.one_of([0, 7]),
        }

    def folio(self, folio_id):
        return {
            "folio_id": folio_id,
            "name": self.maybe(f"F<{folio_id}>"),
            "partner_id": self.ref("partner"),
            "warehouse_id": self.ref("warehouse"),
            "date_order": self.time() + timedelta(days=self.choice([-30, 0, 200])),
            **self.period("checkin_date", "checkout_date"),
            "state": self.one_of(STATES),
            "invoice_status": self.one_of(["no", "to invoice", "invoiced"]),
            "hotel_policy": self.one_of(["manual", "picking"]),
            "currency": self.one_of(CURRENCIES),
            "amount_untaxed": self.maybe(self.money()),
            "amount_tax": self.maybe(self.money()),
            "notes": self.one_of(["a", "", "Tea & <toast>\n" * 900]),
            "companion_ids": self.some(lambda: self.ref("partner")),
            "copied_from": self.ref("folio") if self.random() < 0.9 else None,
        }

    def line(self, line_id):
        return {
            "line_id": line_id,
            "folio_id": self.ref("folio"),
            "kind": self.choice(["room", "service", "room", "Room"]),
            "product_id": self.ref("product"),
            "name": self.one_of([" 021 ", "Tea & cake", ""]),
            **self.period("checkin_date", "checkout_date"),
            "qty": self.one_of([1, 2, 3, 0, -1]),
            "price_unit": self.maybe(self.money()),
            "tax_rate": self.one_of(
                [Decimal("0.19"), Decimal("0.1"), Decimal("0.0125")]
            ),
            "invoice_id": self.ref("invoice"),
            "create_date": self.time() + timedelta(days=self.choice([0, 0, 0, 200])),
        }

    def booking(self, booking_id):
        return {
            "booking_id": booking_id,
            "room_id": self.ref("product"),
            "folio_id": self.ref("folio"),
            **self.period("check_in", "check_out"),
            "status": self.one_of(STATES),
        }

    def payment(self, payment_id):
        def make_move_line():
            debit = self.maybe(self.money())
            random_credit = self.maybe(self.money())
            credit = debit if self.random() < 0.6 else random_credit
            line = {
                "move_line_id": self.one_of([1, 2, 3]),
                "debit": debit,
                "credit": credit,
            }
            return self.maybe(line)

        return {
            "payment_id": payment_id,
            "name": self.one_of([f"R&{payment_id}", ""]),
            "folio_id": self.ref("folio"),
            "partner_id": self.ref("partner"),
            "partner_type": self.one_of(["customer", "supplier"]),
            "payment_type": self.choice(["inbound"] * 4 + ["outbound", "transfer"]),
            "journal": self.one_of(JOURNALS),
            "amount": self.money(),
            "currency": self.choice(CURRENCIES),
            "warehouse_id": self.ref("warehouse"),
            "payment_date": self.one_of([date(2018, 11, 30), date(2019, 3, 1)]),
            "state": self.one_of(["draft", "posted", "reconciled", "Draft"]),
            "create_uid": self.one_of([0, 1]),
            "create_date": self.time(),
            "invoice_ids": self.some(lambda: self.ref("invoice")),
            "move_lines": self.some(make_move_line),
        }

    def invoice(self, invoice_id):
        return {
            "invoice_id": invoice_id,
            "number": self.maybe(f"I{invoice_id}"),
            "folio_id": self.ref("folio"),
            "partner_id": self.ref("partner"),
            "vehicle_id": self.ref("vehicle"),
            "amount_total_signed": self.maybe(self.money()),
            "currency": self.choice(CURRENCIES),
            "date_invoice": self.maybe(self.time().date()),
            "state": self.one_of(
                ["open", "paid"] * 6 + ["draft", "none", "proforma2", "Paid"]
            ),
        }

    def vehicle(self, vehicle_id):
        return {
            "vehicle_id": vehicle_id,
            "name": self.maybe(f"V{vehicle_id}"),
            "driver_id": self.ref("partner"),
        }

    def order(self, order_id):
        def make_order_item():
            qty = self.one_of([1, 1, 2, 0, -1])
            rate = self.maybe(self.money())
            return self.maybe(
                {"name": self.one_of(DISHES), "item_qty": qty, "item_rate": rate}
            )

        return {
            "order_id": order_id,
            "warehouse_id": self.ref("warehouse"),
            "folio_id": self.ref("folio"),
            "partner_id": self.ref("partner"),
            "o_date": self.maybe(self.time()),
            "is_folio": self.one_of([True, True, False]),
            "tax": self.maybe(self.money()),
            "order_list": self.some(make_order_item),
        }

    def edit(self) -> str:
        if self.random() < 0.4:
            return self.choice(EDGE_CASE_EDITS)
        columns = self.sample(["notes", "hotel_policy", "invoice_status", "color"], k=2)
        values = ["invoiced", "null", "", None, 5, ["a"]]
        return json.dumps({column: self.choice(values) for column in columns})

    def action(self, action_id):
        kind = self.choice(ACTION_KINDS)
        value_by_kind = {"set_state": self.choice(STATES), "edit_folio": self.edit()}
        return {
            "action_id": action_id,
            "ts": self.time(),
            "kind": kind,
            "warehouse_id": self.ref("warehouse"),
            "user_id": self.one_of([0, 1, 2]),
            "folio_id": self.ref("folio"),
            "payment_id": self.maybe(_sparse_id(self.randrange(NUM_PAYMENTS + 5))),
            "room_id": self.ref("product"),
            "invoice_id": self.ref("invoice"),
            "vehicle_id": self.ref("vehicle"),
            **self.period("checkin_date", "checkout_date"),
            "new_value": self.maybe(value_by_kind.get(kind, self.choice(STATUSES))),
            "wall_time": self.one_of(WALL_TIMES[:5] * 3 + WALL_TIMES),
            "tz": self.one_of(TIME_ZONES + TIME_ZONES[:2] + ["PST", "EST"]),
        }

    def import_line(self, line_id):
        kind = self.choice(list(FILE_SCHEMAS))
        values_by_field = {
            "name": ["021", " Tea, iced ", '12" pie', "caf�\t", " ", ""],
            "res_id": ["1", "002", "34", "", "-1", "1" * 19],
            "lang": LANGS,
            "msgid": JOURNALS,
            "msgstr": ["Efectivo", 'Bon "cadeau"', ""],
        }
        fields = [
            self.choice(
                values_by_field.get(name)
                or FIELD_TEXTS.get(field_type, ["a", "b", "c", "a,b", ""])
            )
            for name, field_type in FILE_SCHEMAS[kind].items()
        ]
        line = ",".join(
            (
                '"' + f.replace('"', '""') + '"'
                if kind == "rooms" or set(f) & set('",')
                else f
            )
            for f in fields
        )
        malformed_lines = [
            line + ",",
            line.rsplit(",", 1)[0],
            line + ',"',
            '"a"b' + line,
            "",
        ]
        return {
            "line_id": line_id,
            "warehouse_id": _sparse_id(self.randrange(3)),
            "kind": kind,
            "file_name": f"{kind}_{self.randrange(2)}.csv",
            "line_no": self.randrange(1, 20),
            "raw_line": self.choice([line] * 25 + malformed_lines)
            + self.choice(["", "\r"]),
        }
