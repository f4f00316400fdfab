"""Text normalization and HTML templating for printed documents."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    trim,
)

from stayledger.functions.columns import ColumnOrName, as_column, is_true

HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def language_or_default(lang: ColumnOrName) -> Column:
    """Return a partner's language, defaulting to English if it is null or empty."""
    return coalesce(nullif(lang, lit("")), lit("en"))


def is_spanish(lang: ColumnOrName) -> Column:
    lang = as_column(lang)
    return is_true((lang == "es") | lang.startswith("es_"))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text and trim leading and trailing spaces."""
    return lower(trim(text))


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase and trim a person's name, and collapse repeated spaces."""
    return regexp_replace(normalize_text(name), " +", " ")


def escape_html(value: ColumnOrName) -> Column:
    """Escape a value for use as HTML element content. Null becomes an empty string."""
    text = coalesce(as_column(value).cast("string"), lit(""))
    for character, entity in HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def render_template(template: str, **columns: Column) -> Column:
    """Replace each ``{name}`` placeholder with the matching column. Nulls render as empty."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field_name:
            parts.append(columns[field_name])
    return concat_ws("", *parts)
