"""Exact decimal arithmetic and formatting for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    col,
    concat_ws,
    format_number,
    lit,
    struct,
    transform,
    translate,
    when,
)

from stayledger.functions.columns import ColumnOrName, as_column, coalesce_zero
from stayledger.functions.text import is_spanish

MONEY_TYPE = "decimal(18,2)"


def money(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY_TYPE``, treating null as 0."""
    return coalesce_zero(amount).cast(MONEY_TYPE)


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a group's amounts, optionally filtered by ``where``, returning 0 if there are none."""
    return money(F.sum(amount if where is None else when(where, as_column(amount))))


def stored_total() -> Column:
    """Return a folio's total from its stored untaxed and tax amounts."""
    return money(coalesce_zero("amount_untaxed") + coalesce_zero("amount_tax"))


def line_net() -> Column:
    """Compute a folio line's amount before tax."""
    return money(col("qty") * col("price_unit"))


def line_tax() -> Column:
    """Compute a folio line's tax, rounded per line to cents with ties away from zero."""
    return money(F.round(line_net() * col("tax_rate"), 2))


def line_charge() -> Column:
    return money(line_net() + line_tax())


def array_money_sum(amounts: ColumnOrName) -> Column:
    """Sum an array of amounts, treating null elements and a null array as 0."""
    zero = lit(0).cast("decimal(38,2)")
    return money(
        aggregate(amounts, zero, lambda acc, amount: acc + coalesce_zero(amount))
    )


def last_journal_amount(move_lines: ColumnOrName) -> Column:
    """Return the credit of the journal line with the highest id, falling back to its debit.

    The debit is used when the credit is zero or null. Null ids sort lowest, and ties go to the
    later array element. Returns 0 if there are no lines.
    """

    def to_sortable_struct(line: Column, index: Column) -> Column:
        amount = when(line["credit"] != 0, line["credit"]).otherwise(line["debit"])
        return struct(
            line["move_line_id"].alias("id"),
            index.alias("index"),
            amount.alias("amount"),
        )

    return money(
        array_max(transform(array_compact(move_lines), to_sortable_struct))["amount"]
    )


def format_money(
    amount: ColumnOrName, currency: ColumnOrName, lang: ColumnOrName
) -> Column:
    """Format an amount as ``1.234,50 COP`` for Spanish locales and ``1,234.50 COP`` otherwise."""
    formatted = format_number(amount, 2)
    localized = when(is_spanish(lang), translate(formatted, ",.", ".,")).otherwise(
        formatted
    )
    return when(as_column(amount).isNotNull(), concat_ws(" ", localized, currency))
