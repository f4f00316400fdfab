"""Fill-in-the-middle (FIM): move a text's middle to the end so a causal model learns infilling.

The formats follow Bavarian et al., "Efficient Training of Language Models to Fill in the Middle".
Skip lists convert the two split points from unit indices to code point offsets. The Python workers
return only those numbers, and Spark assembles the output text. No shuffle is required.
"""

from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    greatest,
    left,
    lit,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from stayledger.llm.arrays import from_binary_array
from stayledger.llm.skip_list import SkipLists
from stayledger.llm.tasks import Columns, map_column, with_struct_fields
from stayledger.llm.words import not_blank


class FimSentinels(NamedTuple):
    """Sentinel strings that mark the start of the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


# Per unit type, a function that flags which bytes after the first start a new unit. A line includes
# its line feed and a word its trailing whitespace; leading whitespace counts as a separate word.
_UNIT_BOUNDARY_DETECTORS = {
    "line": lambda data: data[:-1] == ord("\n"),
    "word": lambda data: not_blank(data[1:]) & ~not_blank(data[:-1]),
    "character": lambda data: data[1:] & 0xC0 != 0x80,
}
_LENGTH_COLUMNS = ("prefix_chars", "middle_chars")


def apply_fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    seed: int = 0,
    percent: int = 100,
    suffix_first_percent: int = 50,
    markers: FimSentinels = FimSentinels(),
) -> DataFrame:
    """Add or replace ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Each ``text``, regardless of length, consists of ``n`` units (``line``, ``word`` or
    ``character``) and is split at two of the ``n + 1`` boundaries. Equal split points give an empty
    middle. ``percent`` of the texts are transformed: ``suffix_first_percent`` of those as ``spm``
    (suffix, prefix, middle) and the others as ``psm``. The rest stay ``plain`` with null lengths,
    as do empty texts and texts that contain a sentinel. Null text is treated as empty.

    All random choices derive from the SHA-256 of ``<seed>:<doc_id>``, with a null id treated as an
    empty string, so results are deterministic across reruns and duplicate rows. Empty input returns
    an empty DataFrame.
    """
    if unit not in _UNIT_BOUNDARY_DETECTORS:
        raise ValueError(f"unit must be one of {', '.join(_UNIT_BOUNDARY_DETECTORS)}")
    _validate_sentinels(markers)
    text = coalesce("text", lit(""))
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    random_ints = [
        conv(substring(digest, 8 * n + 1, 8), 16, 10).cast("long") for n in range(4)
    ]
    split_input = struct(
        text.alias("text"), random_ints[0].alias("one"), random_ints[1].alias("other")
    )
    schema = "n long, prefix_chars long, middle_chars long"
    split_points = map_column(
        docs, split_input, partial(_compute_split_points, unit=unit), schema
    )
    is_plain = greatest(
        text == "", random_ints[2] % 100 >= percent, *map(text.contains, markers)
    )
    is_suffix_first = random_ints[3] % 100 < suffix_first_percent
    form = when(is_plain, "plain").when(is_suffix_first, "spm").otherwise("psm")

    start, length = (col(name).cast("int") for name in _LENGTH_COLUMNS)
    prefix = lit(markers.prefix), left(text, start)
    middle = lit(markers.middle), substr(text, start + 1, length)
    suffix = lit(markers.suffix), substr(text, start + length + 1)
    output = (
        when(col("form") == "psm", concat(*prefix, *suffix, *middle))
        .when(col("form") == "spm", concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    masked_lengths = {
        name: when(col("form") != "plain", col(name)) for name in _LENGTH_COLUMNS
    }
    split_df = with_struct_fields(docs, split_points).withColumn("form", form)
    return split_df.withColumns({**masked_lengths, "output": output})


def restore_original_text(
    df: DataFrame, markers: FimSentinels = FimSentinels()
) -> DataFrame:
    """Add or replace ``restored``, the original text reconstructed from ``output`` and ``form``.

    The result is null if ``output`` is null or ``form`` is not recognized.
    """
    _validate_sentinels(markers)

    def extract(sentinel: str, next_sentinel: str | None = None) -> Column:
        remainder = substring_index("output", sentinel, -1)
        return (
            substring_index(remainder, next_sentinel, 1) if next_sentinel else remainder
        )

    prefix, suffix, middle = markers
    form = col("form")
    restored = (
        when(
            form == "psm",
            concat(extract(prefix, suffix), extract(middle), extract(suffix, middle)),
        )
        .when(
            form == "spm",
            concat(extract(prefix, middle), extract(middle), extract(suffix, prefix)),
        )
        .when(form == "plain", col("output"))
    )
    return df.withColumn("restored", restored)


def _compute_split_points(asked: pa.StructArray, unit: str) -> Columns:
    data, offsets = from_binary_array(asked.field("text"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _UNIT_BOUNDARY_DETECTORS[unit](data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    continuation_counts = np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), boundaries
    )
    unit_counts = np.diff(np.searchsorted(boundaries, offsets))
    skip_lists = SkipLists(
        np.diff(boundaries) - np.diff(continuation_counts), unit_counts
    )
    split_indices = [
        asked.field(name).to_numpy() % (unit_counts + 1) for name in ("one", "other")
    ]
    start, end = map(skip_lists.points_before, np.sort(split_indices, axis=0))
    return {"n": unit_counts, "prefix_chars": start, "middle_chars": end - start}


def _validate_sentinels(markers: FimSentinels) -> None:
    """Reject sentinels that could match in the output at a position where none was inserted."""
    for (i, sentinel), (j, other_sentinel) in product(enumerate(markers), repeat=2):
        overlaps = any(
            other_sentinel.startswith(sentinel[start:])
            for start in range(1, len(sentinel))
        )
        if overlaps or i != j and sentinel in other_sentinel:
            raise ValueError(
                "no marker may be empty, hold another, or end as any of them begins"
            )
