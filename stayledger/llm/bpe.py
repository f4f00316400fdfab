"""Byte-level BPE encoding and decoding of a corpus, matching the output of the tokenizers library.

The BPE encoding of a text is the only tokenization in which every pair of adjacent tokens is
*compatible*: their bytes alone would encode to the same two tokens. The encoder therefore never
applies merges. It tries the longest matching token and backtracks if that is incompatible with the
previous one. Each position is abandoned at most once, so time is linear even for a million-byte
word.
"""

import json
import sys
from functools import cached_property, lru_cache, partial
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from tokenizers import Regex, normalizers

from stayledger.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    from_list_array,
    ranges,
    run_offsets,
    iter_slices,
)
from stayledger.llm.segments import SegmentEncoder
from stayledger.llm.tasks import Columns, map_column, with_struct_fields

# Maximum number of token pairs in each worker's compatibility cache.
PAIR_CACHE_SIZE = 1 << 18

# Splits text into independently encoded pre-tokens. {L} and {N} are the letter and number classes.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)


def encode(docs: DataFrame, tokenizer: str, output: str = "ids") -> DataFrame:
    """Tokenize ``text`` and write the token ids to the ``output`` column, replacing it if present.

    ``tokenizer`` is the content of a tokenizers JSON file. No truncation or padding is applied and
    no special tokens are inserted, but those that appear in the text are mapped to their ids. Null
    text is treated as empty, and invalid UTF-8 as U+FFFD. Each row is encoded independently,
    regardless of its other columns. Empty input returns an empty DataFrame.
    """
    return docs.withColumn(
        output, _encode_column(docs, tokenizer, and_back=False)["ids"]
    )


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``ids`` as in :func:`encode` and the round-tripped text as ``decoded``, in one pass."""
    return with_struct_fields(docs, _encode_column(docs, tokenizer, and_back=True))


def decode(df: DataFrame, tokenizer: str, output: str = "text") -> DataFrame:
    """Decode ``ids`` and write the text to the ``output`` column, replacing it if present.

    Special tokens are included in the text, null and unknown ids are skipped, a null list is
    treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_table = df.sparkSession.sparkContext.broadcast(
        OffsetTable(BytePairCodec(tokenizer).tokens)
    )

    def decode_batch(id_lists: pa.ListArray) -> Columns:
        return {"text": broadcast_table.value.decode(id_lists)}

    return df.withColumn(
        output, map_column(df, "ids", decode_batch, "text string")["text"]
    )


def _encode_column(docs: DataFrame, tokenizer: str, and_back: bool) -> Column:
    state = docs.sparkSession.sparkContext.broadcast(
        _WorkerState(BytePairCodec(tokenizer))
    )

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = state.value.encode(texts)
        id_lists = to_list_array(ids.view(np.int32), offsets)
        return {
            "ids": id_lists,
            "decoded": state.value.table.decode(id_lists) if and_back else None,
        }

    return map_column(
        docs, "text", encode_batch, "ids array<int>" + and_back * ", decoded string"
    )


class _WorkerState:
    """Per-worker state, built lazily from a broadcast codec and reused across tasks."""

    def __init__(self, codec: "BytePairCodec"):
        self._codec = codec

    @cached_property
    def encode(self) -> SegmentEncoder:
        return self._codec.bulk_encoder()

    @cached_property
    def table(self) -> "OffsetTable":
        return OffsetTable(self._codec.tokens)


class OffsetTable:
    """The concatenated bytes of all tokens, with a start offset for each token id."""

    def __init__(self, tokens: dict[int, bytes]):
        self._unknown = max(tokens) + 1
        token_bytes = [tokens.get(token, b"") for token in range(self._unknown + 1)]
        self._pool = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._lengths = np.array([len(value) for value in token_bytes])
        self._offsets = counts_to_offsets(self._lengths)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids, offsets = from_list_array(id_lists)
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown).astype(
            np.int64
        )
        lengths = self._lengths[ids]
        data = self._pool[ranges(self._offsets[ids], lengths)].tobytes()
        return [
            data[span].decode(errors="replace")
            for span in iter_slices(counts_to_offsets(lengths)[offsets])
        ]


class BytePairCodec:
    """A tokenizer's vocabulary and merges. Search structures are built lazily on first use."""

    def __init__(self, tokenizer: str):
        config = json.loads(tokenizer)
        _check_supported(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.tokens = {token: text.encode() for text, token in self._special.items()}
        for text, token in vocabulary.items():
            if token not in self.tokens:
                self.tokens[token] = bytes(map(alphabet.get, text))
        self._bytes = [vocabulary[character] for character in alphabet]
        self._id_span = max(self.tokens) + 1
        self._compatibility: dict[int, bool] = {}
        self._pair_ranks: dict[tuple[int, int], int] = {}
        # Maps each token to the (rank, left token, right token) of the merge that produces it.
        self._splits = dict.fromkeys(self._bytes, (-1, None, None))
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[
                left + right
            ]
            # Skip unreachable merges, whose parts can never be adjacent.
            if all(part in self._splits for part in pair) and self.compatible(*pair):
                self._splits[token] = (rank, *pair)
                self._pair_ranks[pair] = rank

    def compatible(self, left: int, right: int) -> bool:
        """Return True if no merge would cross the boundary between two adjacent tokens.

        Undoes their merges in reverse order. At each step, the two parts at the boundary must not
        have a merge that would have been applied earlier. On equal rank, the leftmost goes first.
        """
        rank_limit = inf
        while self._pair_ranks.get((left, right), inf) >= rank_limit:
            left_rank, _, inner_left = self._splits[left]
            right_rank, inner_right, _ = self._splits[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, inner_left
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, inner_right
            else:
                return True
        return False

    def encode_piece(self, piece: bytes) -> list[int]:
        longest_match = [None] * len(piece)
        for last_pos, (token, length) in self._automaton.iter(piece.decode("latin-1")):
            longest_match[last_pos + 1 - length] = token
        token_bytes = self.tokens
        longest_prefix = self._shorter
        ids = []
        dead_ends = set()
        pos = 0
        token = longest_match[0]
        while True:
            if token is None:
                dead_ends.add(pos)
                previous = ids.pop()
                pos = pos - len(token_bytes[previous])
                token = longest_prefix[previous]
                continue
            end = pos + len(token_bytes[token])
            if end in dead_ends or ids and not self._may_follow(ids[-1], token):
                token = longest_prefix[token]
                continue
            ids.append(token)
            if end == len(piece):
                return ids
            pos, token = end, longest_match[end]

    def encode_text(self, text: str) -> list[int]:
        ids = []
        for i, part in enumerate(self._special_pattern.split(text)):
            if i % 2:
                ids.append(self._special[part])
            else:
                for piece in _compile_pretokenizer_pattern().findall(part):
                    ids += self.encode_piece(piece.encode())
        return ids

    def bulk_encoder(self) -> SegmentEncoder:
        return SegmentEncoder(partial(map, self.encode_text))

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, caching the result."""
        cache_key = left * self._id_span + right
        if (is_compatible := self._compatibility.get(cache_key)) is None:
            if len(self._compatibility) >= PAIR_CACHE_SIZE:
                self._compatibility.clear()
            is_compatible = self._compatibility[cache_key] = self.compatible(
                left, right
            )
        return is_compatible

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self._splits:
            token_bytes = self.tokens[token]
            automaton.add_word(token_bytes.decode("latin-1"), (token, len(token_bytes)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> dict[int, int | None]:
        """Map each token to the longest token that is a proper prefix of it."""
        ids = {self.tokens[token]: token for token in self._splits}
        return {
            token: next(
                (ids[text[:n]] for n in range(len(text))[::-1] if text[:n] in ids), None
            )
            for text, token in ids.items()
        }

    @cached_property
    def _special_pattern(self) -> regex.Pattern:
        longest_first = sorted(self._special, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )


@lru_cache(maxsize=1)
def _compile_pretokenizer_pattern() -> regex.Pattern:
    """Compile the pre-tokenizer regex with the tokenizers library's letter and number classes.

    That library's Unicode tables can be older or newer than those of the regex module.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    chunks = [
        chunk.tobytes().decode("utf-32-le") for chunk in np.array_split(code_points, 64)
    ]
    char_classes = {}
    for category in "LN":
        negated_class = rf"\P{{{category}}}+"
        tokenizers_chars = "".join(
            map(normalizers.Replace(Regex(negated_class), "").normalize_str, chunks)
        )
        regex_chars = regex.sub(negated_class, "", "".join(chunks))
        members = [
            np.frombuffer(text.encode("utf-32-le"), "<u4")
            for text in (tokenizers_chars, regex_chars)
        ]
        mismatches = np.setxor1d(*members, assume_unique=True)
        runs = (
            mismatches[run]
            for run in iter_slices(run_offsets(mismatches - np.arange(len(mismatches))))
        )
        char_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
        char_classes[category] = (
            rf"[\p{{{category}}}~~[{char_ranges}]]"
            if char_ranges
            else rf"\p{{{category}}}"
        )
    return regex.compile(_PRETOKENIZER_PATTERN.format(**char_classes), regex.V1)


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Non-printable bytes use code points from U+0100 up."""
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + n): b for n, b in enumerate(non_printable)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )
    for token in config["added_tokens"]:
        has_match_options = any(
            token.get(option) for option in ("lstrip", "rstrip", "single_word")
        )
        is_supported = (
            is_supported
            and not has_match_options
            and not regex.search(r"[\s.,]", token["content"])
        )
    if not is_supported:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
