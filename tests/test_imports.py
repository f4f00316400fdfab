"""Test file imports against Python's CSV reader and with real files on disk."""

import csv
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from stayledger.jobs.front_desk.documents import translate_labels
from stayledger.operators.imports import load_rooms
from stayledger.sources.schemas import FILE_SCHEMAS, FLAG, ID_LIST, INTEGER, PRICE
from stayledger.sources.tables import Tables
from tests.support import sort_rows, stored, collect_sorted_tuples

TYPE_PARSERS = {
    FLAG: ("True|False", "True".__eq__),
    INTEGER: (r"-?\d{1,9}", int),
    PRICE: (r"-?\d{1,16}(\.\d\d?)?", Decimal),
}
TEA_CSV_ROW = ",,True,Tea,2,False,\n"
ROOM_CSV_ROW = "room_7" + "," * 13 + "007" + "," * 10 + "\n"


def make_csv_header(kind: str) -> str:
    return ",".join(FILE_SCHEMAS[kind]) + "\n"


def records(source_dir, kind):
    """Yield (line, record) for each data line in load order; record is None if malformed."""
    for line in sorted(
        stored(source_dir, "import_lines"), key=lambda line: line["line_id"]
    ):
        if line["kind"] == kind and line["line_no"] > 1:
            try:
                fields = next(csv.reader([line["raw_line"]], strict=True))
                yield line, dict(zip(FILE_SCHEMAS[kind], fields, strict=True))
            except (csv.Error, ValueError):
                yield line, None


def find_unparseable_columns(kind, record) -> list[str]:
    return [
        name
        for name, field_type in FILE_SCHEMAS[kind].items()
        if field_type in TYPE_PARSERS
        and record[name]
        and not re.fullmatch(TYPE_PARSERS[field_type][0], record[name], re.ASCII)
    ]


def parse_field(kind, record, name, default=None):
    return (
        TYPE_PARSERS[FILE_SCHEMAS[kind][name]][1](record[name])
        if record[name]
        else default
    )


def expected_room_error(record) -> tuple:
    if record is None:
        return "field_count", None
    errors = [("missing_value", name) for name in ("id", "name") if not record[name]]
    errors += [
        ("bad_value", name) for name in find_unparseable_columns("rooms", record)
    ]
    return errors[0] if errors else (None, None)


def test_valid_room_lines_are_cast_to_schema_types(spark, extract):
    def expected_value(record, name):
        field_type = FILE_SCHEMAS["rooms"][name]
        if field_type == ID_LIST:
            return [item for item in record[name].split(",") if item]
        return (
            parse_field("rooms", record, name)
            if field_type in TYPE_PARSERS
            else record[name] or None
        )

    valid_df = load_rooms(Tables(spark, extract).import_lines).where("error IS NULL")
    assert collect_sorted_tuples(valid_df, "line_id", "record") == [
        (line["line_id"], {name: expected_value(record, name) for name in record})
        for line, record in records(extract, "rooms")
        if expected_room_error(record) == (None, None)
    ]


def test_translate_labels_falls_back_to_original_label(spark, extract):
    translations = {
        (line["warehouse_id"], record["lang"], record["msgid"]): record["msgstr"]
        for line, record in records(extract, "labels")
        if record
    }
    langs = {
        partner["partner_id"]: partner["lang"]
        for partner in stored(extract, "partners")
    }
    expected = []
    for payment in stored(extract, "payments"):
        lang = langs.get(payment["partner_id"])
        label = payment["journal"]
        translation = translations.get((payment["warehouse_id"], lang, label))
        expected.append(
            (
                payment["payment_id"],
                lang,
                label,
                translation or label,
                bool(translation),
            )
        )
    assert collect_sorted_tuples(translate_labels(spark, extract)) == sort_rows(
        expected
    )


@pytest.fixture
def files(data_dir, tmp_path):
    """Rebuild the source files from the supplied import lines and return their directory."""
    contents = defaultdict(str)
    for line in sorted(
        stored(data_dir / "sf0.01", "import_lines"), key=lambda row: row["line_no"]
    ):
        contents[tmp_path / "files" / line["file_name"]] += line["raw_line"] + "\n"
    for path, text in contents.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return tmp_path / "files"
