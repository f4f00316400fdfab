"""Test the backtracking BPE encoder and offset-table decoder against the tokenizers library."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stayledger.llm import segments
from stayledger.llm.arrays import iter_slices
from stayledger.llm.bpe import BytePairCodec, decode, encode, encode_and_decode
from stayledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from stayledger.llm.segments import read_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_sorted_by_doc_id
from tests.support import stored, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *"aaeéß漢1.,.!' \n\t\x00\x1c\x85\xa0\u2003\u3000",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_str(tokenizer)


@pytest.fixture(scope="module")
def codec(tokenizer):
    return BytePairCodec(tokenizer)


@pytest.fixture(scope="module")
def encoder(codec):
    return codec.bulk_encoder()


def assert_same_token_ids(encoder, reference_tokenizer, texts):
    ids, offsets = encoder(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[span].tolist() for span in iter_slices(offsets)] == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
    )
)
def test_token_ids_match_library_for_arbitrary_text(encoder, library, texts):
    assert_same_token_ids(encoder, library, texts)


def test_token_ids_match_library_for_backtracking_and_multi_plane_unicode(
    codec, encoder, library
):
    rng = random.Random(1)
    alpha_tokens = [
        token.decode() for token in codec.tokens.values() if token.isalpha()
    ]
    texts = [
        "".join(rng.choices(alpha_tokens, k=rng.randint(2, 6))) for _ in range(3000)
    ]
    texts += [
        fragment * count
        for fragment in ("a", "ab", "-", "=", "0", "\n")
        for count in range(1, 140)
    ]
    texts += ["".join(rng.choices("abcdefg", k=100_000)), "!" * 100_000]
    texts += ["'s".join(map(chr, [*range(0, 0xD800, 7), *range(0xE000, 0x35000, 7)]))]
    assert_same_token_ids(encoder, library, texts)


def test_small_segment_cache_does_not_change_token_ids(tokenizer, library, monkeypatch):
    monkeypatch.setattr(segments, "SLOT_BITS", 3)
    monkeypatch.setattr(segments, "REMEMBERED_IDS", 500)
    rng = random.Random(2)
    small_cache_encoder = BytePairCodec(tokenizer).bulk_encoder()
    words = [
        "x" * size + suffix
        for size in (1, 20, 21, 22, 23, 30)
        for suffix in ("", "a", "b", "\x00")
    ]
    for _ in range(30):
        assert_same_token_ids(
            small_cache_encoder, library, [" ".join(rng.choices(words, k=30))]
        )


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (50, "twice"), (50, "twice")]
    docs_df = documents(spark, rows, ids="mine", decoded="mine")
    two_step_rows = collect_sorted_by_doc_id(
        decode(encode(docs_df, tokenizer), tokenizer, "decoded")
    )
    assert (
        collect_sorted_by_doc_id(encode_and_decode(docs_df, tokenizer)) == two_step_rows
    )
    for row, (_, text) in zip(two_step_rows, rows, strict=True):
        assert row["ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert row["decoded"] == (text or "")
    assert decode(encode(documents(spark, []), tokenizer), tokenizer).count() == 0


def test_decode_matches_library_for_invalid_utf8_and_unknown_ids(
    spark, tokenizer, library
):
    rng = random.Random(3)
    id_lists = [
        rng.choices([*range(400), 50_256, 50_257, 10**6], k=n) for n in range(60)
    ]
    ids_df = spark.createDataFrame(
        enumerate([*id_lists, None, [None, -1, 64]]), "n int, ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_sorted_tuples(decode(ids_df, tokenizer), "n", "text") == list(
        enumerate([*expected, "", "a"])
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(read_tokenizer(WORD_TOKENIZER))


def test_bpe_round_trip_matches_library_on_sample_data(spark, data_dir, library):
    expected = []
    for doc in stored(data_dir / "sf0.001", "documents"):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert collect_sorted_tuples(bpe_round_trip(spark, data_dir / "sf0.001")) == sorted(
        expected
    )
