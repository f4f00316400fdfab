"""Schemas for the hotel chain's tables and the CSV files that hotels submit.

Timestamps are timezone-naive and in UTC. The first column is the primary key. ``payments`` and
``desk_actions`` are at-least-once feeds: rows may repeat, but only as exact duplicates.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    StringType,
)

TABLE_SCHEMAS = {
    "hotels": """
        warehouse_id bigint, name string, company string, currency string,
        additional_hours int, tz string, card_terms string""",
    "partners": """
        partner_id bigint, name string, vat string, country string, birthday_date date,
        street string, city string, phone string, email string, company_id bigint, lang string""",
    "products": """
        product_id bigint, warehouse_id bigint, kind string, external_id string, name string,
        category string, list_price decimal(18,2), active boolean, isroom boolean,
        rental boolean, available_in_pos boolean, status string, color int, capacity int""",
    "folios": """
        folio_id bigint, name string, partner_id bigint, warehouse_id bigint,
        date_order timestamp_ntz, checkin_date timestamp_ntz, checkout_date timestamp_ntz,
        state string, invoice_status string, hotel_policy string, currency string,
        amount_untaxed decimal(18,2), amount_tax decimal(18,2), notes string,
        companion_ids array<bigint>, copied_from bigint""",
    "folio_lines": """
        line_id bigint, folio_id bigint, kind string, product_id bigint, name string,
        checkin_date timestamp_ntz, checkout_date timestamp_ntz, qty bigint,
        price_unit decimal(18,2), tax_rate decimal(6,4), invoice_id bigint,
        create_date timestamp_ntz""",
    "bookings": """
        booking_id bigint, room_id bigint, folio_id bigint, check_in timestamp_ntz,
        check_out timestamp_ntz, status string""",
    "payments": """
        payment_id bigint, name string, folio_id bigint, partner_id bigint, partner_type string,
        payment_type string, journal string, amount decimal(18,2), currency string,
        warehouse_id bigint, payment_date date, state string, create_uid bigint,
        create_date timestamp_ntz, invoice_ids array<bigint>,
        move_lines array<struct<move_line_id:bigint, debit:decimal(18,2), credit:decimal(18,2)>>""",
    "invoices": """
        invoice_id bigint, number string, folio_id bigint, partner_id bigint, vehicle_id bigint,
        amount_total_signed decimal(18,2), currency string, date_invoice date, state string""",
    "vehicles": "vehicle_id bigint, name string, driver_id bigint",
    "restaurant_orders": """
        order_id bigint, warehouse_id bigint, folio_id bigint, partner_id bigint,
        o_date timestamp_ntz, is_folio boolean, tax decimal(18,2),
        order_list array<struct<name:string, item_qty:int, item_rate:decimal(18,2)>>""",
    "desk_actions": """
        action_id bigint, ts timestamp_ntz, kind string, warehouse_id bigint, user_id bigint,
        folio_id bigint, payment_id bigint, room_id bigint, invoice_id bigint, vehicle_id bigint,
        checkin_date timestamp_ntz, checkout_date timestamp_ntz, new_value string,
        wall_time string, tz string""",
    "import_lines": """
        line_id bigint, warehouse_id bigint, kind string, file_name string, line_no int,
        raw_line string""",
}

# Foreign keys, as (table, column) pairs, that reference each table that jobs insert into.
REFERENCING_COLUMNS = {
    "folios": [
        ("folios", "copied_from"),
        ("folio_lines", "folio_id"),
        ("bookings", "folio_id"),
        ("payments", "folio_id"),
        ("invoices", "folio_id"),
        ("restaurant_orders", "folio_id"),
        ("desk_actions", "folio_id"),
    ],
    "products": [
        ("folio_lines", "product_id"),
        ("bookings", "room_id"),
        ("desk_actions", "room_id"),
    ],
    "invoices": [
        ("folio_lines", "invoice_id"),
        ("payments", "invoice_ids"),
        ("desk_actions", "invoice_id"),
    ],
}

TEXT = StringType()
FLAG = BooleanType()
INTEGER = IntegerType()
PRICE = DecimalType(18, 2)
ID_LIST = ArrayType(StringType())

# The fields of each kind of hotel CSV file, in column order.
FILE_SCHEMAS = {
    "rooms": {
        "id": TEXT,
        "active": FLAG,
        "capacity": INTEGER,
        "public_categ_ids/id": ID_LIST,
        "pos_categ_id/id": TEXT,
        "standard_price": PRICE,
        "floor_id/id": TEXT,
        "taxes_id/id": ID_LIST,
        "isroom": FLAG,
        "isservice": FLAG,
        "iscategid": FLAG,
        "max_adult": INTEGER,
        "max_child": INTEGER,
        "name": TEXT,
        "price": PRICE,
        "lst_price": PRICE,
        "list_price": PRICE,
        "rental": FLAG,
        "sale_ok": FLAG,
        "purchase_ok": FLAG,
        "room_amenities/id": ID_LIST,
        "categ_id/id": TEXT,
        "pricelist_id/id": TEXT,
        "uom_id/id": TEXT,
    },
    "menu": {
        "id": TEXT,
        "pos_categ_id/id": TEXT,
        "available_in_pos": FLAG,
        "name": TEXT,
        "price": PRICE,
        "iscategid": FLAG,
        "categ_id/id": TEXT,
    },
    "ids": {"id": TEXT, "res_id": TEXT},
    "labels": {"lang": TEXT, "msgid": TEXT, "msgstr": TEXT},
}
