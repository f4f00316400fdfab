"""Test row-level business rules against hand-computed expected values."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from stayledger.functions import clocks
from stayledger.functions.dates import billable_nights
from stayledger.functions.money import format_money, last_journal_amount, line_tax
from stayledger.functions.states import toggled_status
from stayledger.operators.stays import line_default_dates
from tests.support import to_money, day, collect_sorted_tuples


def check(spark, schema: str, cases: list[tuple], expr):
    """Assert ``expr`` on each case: input values matching ``schema``, then the expected result."""
    rows = (
        spark.createDataFrame([case[:-1] for case in cases], schema)
        .select(expr)
        .collect()
    )
    assert [row[0] for row in rows] == [case[-1] for case in cases]


def test_billable_nights(spark):
    seconds_threshold_nights = [
        (0, 0, 0),
        (0.000001, 0, 1),
        (10_800, 2, 2),
        (86_400, 2, 1),
        (86_401, 0, 2),
        (93_599, 2, 2),
        (93_600, 2, 3),
        (93_600, -2, 2),
        (93_600, None, 2),
        (93_600, 2**31 - 1, 2),
        (-3_600, 0, 0),
        (-3_600, 2, 1),
        (-86_400, 2, -1),
        (-90_000, 0, -1),
    ]
    cases = [
        (day(1), day(1) + timedelta(seconds=s), h, n)
        for s, h, n in seconds_threshold_nights
    ]
    cases += [(None, day(1), 2, 0), (day(1), None, 2, 0)]
    check(
        spark,
        "a timestamp_ntz, b timestamp_ntz, h int",
        cases,
        billable_nights("a", "b", "h"),
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_local_to_utc_is_independent_of_session_timezone(
    spark, configure, session_zone
):
    configure({"spark.sql.session.timeZone": session_zone})
    timezone = clocks.timezone_or_utc("tz")
    cases = [
        ("2019-01-23 13:00:00", "America/Bogota", "2019-01-23 18:00:00"),
        ("2019-11-03 01:30:00", "America/New_York", "2019-11-03 05:30:00"),
        ("2019-03-10 02:30:00", "America/New_York", "2019-03-10 06:30:00"),
        ("2019-10-06 02:10:00", "Australia/Lord_Howe", "2019-10-05 15:10:00"),
        ("2019-3-10 2:30:0", "Nowhere/Harbor", "2019-03-10 02:30:00"),
        ("2019-01-23 13:00:00", "ROC", "2019-01-23 05:00:00"),
        ("0000-01-01 00:00:01", "Asia/Tokyo", "0000-01-01 00:00:01"),
        ("junk", "UTC", "junk"),
        ("", "UTC", None),
    ]
    check(spark, "text string, tz string", cases, clocks.local_to_utc("text", timezone))
    custom_format_expr = clocks.local_to_utc(
        "text", timezone, "d/M/yyyy H:mm", "HH:mm yyyy.MM.dd", False
    )
    cases = [
        ("9/3/2019 21:30", "America/Bogota", "02:30 2019.03.10"),
        ("junk", "UTC", None),
    ]
    check(spark, "text string, tz string", cases, custom_format_expr)
    cases = [("2019-03-09 21:30:00", "America/Bogota", "2019-03-09 21:30:00")]
    check(
        spark,
        "text string, tz string",
        cases,
        clocks.local_to_utc("text", timezone, dst_format=""),
    )


def test_default_checkout_ignores_overnight_dst_transition(spark):
    cases = [(datetime(2019, 3, 9, 10), "America/New_York", datetime(2019, 3, 10, 18))]
    check(
        spark,
        "now timestamp_ntz, tz string",
        cases,
        clocks.default_checkout("now", "tz"),
    )


def test_tax_rounds_half_away_from_zero(spark):
    cases = [
        (qty, to_money(0.05), to_money(0.1), to_money(tax))
        for qty, tax in [(1, 0.01), (-5, -0.03)]
    ]
    check(
        spark,
        "qty long, price_unit decimal(18,2), tax_rate decimal(6,4)",
        cases,
        line_tax(),
    )


def test_format_money_preserves_precision(spark):
    cases = [
        (to_money("9999999999999999.99"), "es_CO", "9.999.999.999.999.999,99 U.S"),
        (to_money("-1234.5"), "ES", "-1,234.50 U.S"),
        (to_money("-0.05"), "es", "-0,05 U.S"),
        (to_money(0), None, "0.00 U.S"),
        (None, "en", None),
    ]
    expr = format_money("amount", lit("U.S"), "lang")
    check(spark, "amount decimal(18,2), lang string", cases, expr)


def test_receipt_amount_uses_last_journal_line_instead_of_sum(spark):
    debit = to_money(300)
    credit = to_money(310)
    zero = to_money(0)
    cases = [
        ([(2, zero, credit), (1, debit, zero)], credit),
        ([(1, zero, credit), (1, debit, None), (None, credit, credit), None], debit),
        ([], zero),
        (None, zero),
    ]
    schema = "lines array<struct<move_line_id:long, debit:decimal(18,2), credit:decimal(18,2)>>"
    check(spark, schema, cases, last_journal_amount("lines"))


def test_parity_based_toggle_matches_sequential_toggles(spark):
    transitions = {
        "available": "occupied",
        "occupied": "available",
        "dirty": "available",
    }
    cases = []
    for initial_status in (*transitions, "Dirty", None):
        status = initial_status
        for toggle_count in range(5):
            cases.append((initial_status, toggle_count, status))
            status = transitions.get(status, status)
    check(
        spark, "status string, presses long", cases, toggled_status("status", "presses")
    )


def test_missing_line_dates_default_to_now_without_context(spark):
    schema = (
        "checkin_date timestamp_ntz, checkout_date timestamp_ntz, now timestamp_ntz"
    )
    lines_df = spark.createDataFrame([(day(1), None, day(5))], schema)
    assert collect_sorted_tuples(line_default_dates(lines_df, "now")) == [
        (day(1), day(5), day(5))
    ]
