"""Validation and loading of the room, menu, id and label files delivered by hotels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from stayledger.functions.columns import first_matching_condition
from stayledger.functions.records import split_ids
from stayledger.operators.rooms import fill_room_defaults
from stayledger.plans.joins import lookup
from stayledger.plans.merges import apply_updates, union_all, assign_surrogate_ids
from stayledger.sources.hotel_files import (
    FILE,
    READABLE,
    is_unreadable,
    raw_field,
    records,
    typed_field,
    with_delivery_ids,
)
from stayledger.sources.schemas import FILE_SCHEMAS

LINE_COLUMNS = ["line_id", "warehouse_id", "file_name", "line_no", "raw_line"]

# Room record fields that are stored in the products table.
ROOM_FIELDS = ["name", "active", "capacity", "list_price", "isroom", "rental"]
MENU_FLAGS = ("available_in_pos", "iscategid")


def record_error(kind: str) -> Column:
    """Return the first validation error in a line's ``fields`` for this file kind, or null."""
    error_conditions = {"field_count": col("fields").isNull()}
    if kind == "rooms":
        missing, unparseable = _invalid_room_fields()
        error_conditions |= {
            "missing_value": missing.isNotNull(),
            "bad_value": unparseable.isNotNull(),
        }
    elif kind == "menu":
        error_conditions["no_name"] = trim(raw_field("menu", "name")) == ""
        error_conditions["bad_flag"] = greatest(
            *(is_unreadable("menu", flag) for flag in MENU_FLAGS)
        )
        error_conditions["bad_price"] = is_unreadable("menu", "price")
    elif kind == "ids":
        error_conditions["bad_value"] = ~raw_field("ids", "res_id").rlike(
            r"\A[0-9]{1,18}\z"
        )
    return first_matching_condition(error_conditions)


def load_rooms(import_lines: DataFrame) -> DataFrame:
    """Parse each room file line into a typed ``record``, or an ``error`` and ``bad_field``."""
    record = struct(
        *(typed_field("rooms", name).alias(name) for name in FILE_SCHEMAS["rooms"])
    )
    return (
        records(import_lines, "rooms")
        .withColumns(
            {
                "error": record_error("rooms"),
                "bad_field": coalesce(*_invalid_room_fields()),
            }
        )
        .withColumn("record", when(col("error").isNull(), record))
        .select(*LINE_COLUMNS, "error", "bad_field", "record")
    )


def import_rooms(room_records: DataFrame, products: DataFrame) -> DataFrame:
    """Return the latest valid record per room with its ``product_id``, which is null for new rooms.

    Files carry neither housekeeping status nor point-of-sale availability, so existing rooms keep
    their stored values for both.
    """
    room_keys = ["warehouse_id", "external_id"]
    incoming_values = struct(
        *(col("record")[name].alias(name) for name in ROOM_FIELDS),
        col("record")["room_amenities/id"].alias("amenities"),
    )
    latest_records = (
        room_records.where(col("error").isNull())
        .groupBy("warehouse_id", col("record.id").alias("external_id"))
        .agg(max_by(incoming_values, "line_id").alias("sent"))
    )
    existing_rooms = (
        products.where(col("kind") == "room")
        .groupBy(*room_keys)
        .agg(F.min(struct("product_id", "status", "available_in_pos")).alias("known"))
    )
    rooms = latest_records.join(existing_rooms, room_keys, "left").select(
        *room_keys,
        "known.product_id",
        "sent.*",
        "known.status",
        "known.available_in_pos",
    )
    return fill_room_defaults(rooms).fillna({"active": True})


def upsert_rooms(
    products: DataFrame, imported_rooms: DataFrame, existing_ids: DataFrame
) -> DataFrame:
    """Upsert ``imported_rooms`` into the products table, assigning ids to new rooms."""
    rooms = imported_rooms.drop("amenities").withColumn("kind", lit("room"))
    is_new = col("product_id").isNull()
    order_by = ["warehouse_id", "external_id"]
    inserts = assign_surrogate_ids(
        rooms.where(is_new), "product_id", order_by, existing_ids
    )
    return union_all(
        apply_updates(products, rooms.where(~is_new), "product_id"), inserts
    )


def load_menu(import_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse each menu file line into a typed ``entry`` or an ``error``."""
    entry = struct(
        trim(raw_field("menu", "name")).alias("name"),
        *(typed_field("menu", field).alias(field) for field in ("price", *MENU_FLAGS)),
        typed_field("menu", "pos_categ_id/id").alias("pos_category_ref"),
        typed_field("menu", "categ_id/id").alias("category_ref"),
    )
    return (
        records(import_lines, "menu")
        .withColumn("error", record_error("menu"))
        .select(
            *LINE_COLUMNS,
            *extra_columns,
            "error",
            when(col("error").isNull(), entry).alias("entry"),
        )
    )


def current_menus(import_lines: DataFrame) -> DataFrame:
    """Return each menu file's valid entries from its latest delivery that contains any."""
    menu_lines = with_delivery_ids(import_lines.where(col("kind") == "menu"))
    valid_entries = load_menu(menu_lines, "delivery_id").where(col("error").isNull())
    latest_deliveries = valid_entries.groupBy(FILE).agg(
        F.max("delivery_id").alias("delivery_id")
    )
    return lookup(
        valid_entries, latest_deliveries, latest_deliveries.columns, "left_semi"
    ).select(*FILE, "line_no", "entry.*")


def external_references(import_lines: DataFrame) -> DataFrame:
    """Extract the distinct external ids from each ``.../id`` field of the room and menu files."""

    def extract_references(kind: str) -> DataFrame:
        reference_fields = [
            struct(lit(name).alias("field_name"), raw_field(kind, name).alias("ids"))
            for name in FILE_SCHEMAS[kind]
            if name.endswith("/id")
        ]
        external_id = explode(array_distinct(split_ids("ids"))).alias("external_id")
        return (
            records(import_lines, kind)
            .select("line_id", "warehouse_id", inline(array(*reference_fields)))
            .select("line_id", "field_name", external_id, "warehouse_id")
        )

    return extract_references("rooms").unionByName(extract_references("menu"))


def external_id_map(import_lines: DataFrame) -> DataFrame:
    """Return the latest ``record_id`` for each hotel and external id."""
    record_id = raw_field("ids", "res_id")
    return (
        records(import_lines, "ids")
        .where(record_error("ids").isNull())
        .groupBy("warehouse_id", raw_field("ids", "id").alias("external_id"))
        .agg(max_by(record_id.try_cast("long"), "line_id").alias("record_id"))
    )


def resolve_external_ids(references: DataFrame, id_map: DataFrame) -> DataFrame:
    """Look up each reference's ``record_id`` within its own hotel and add a ``resolved`` flag."""
    joined = lookup(references, id_map, ["warehouse_id", "external_id"])
    return joined.withColumn("resolved", col("record_id").isNotNull())


def label_catalogue(import_lines: DataFrame) -> DataFrame:
    """Return the latest ``msgstr`` for each hotel, ``lang`` and ``msgid``."""
    return (
        records(import_lines, "labels")
        .where(col("fields").isNotNull())
        .groupBy(
            "warehouse_id",
            *(raw_field("labels", f).alias(f) for f in ("lang", "msgid")),
        )
        .agg(max_by(typed_field("labels", "msgstr"), "line_id").alias("msgstr"))
    )


def _invalid_room_fields() -> tuple[Column, Column]:
    """Return the names of a room record's first missing field and first unparseable field."""
    typed_fields = [
        name
        for name, field_type in FILE_SCHEMAS["rooms"].items()
        if field_type in READABLE
    ]
    return (
        first_matching_condition(
            {name: raw_field("rooms", name) == "" for name in ("id", "name")}
        ),
        first_matching_condition(
            {name: is_unreadable("rooms", name) for name in typed_fields}
        ),
    )
