"""Tests for byte-pair encoding, using round trips and tiktoken as a reference."""

import os
import struct
from hashlib import sha256
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.bpe import (
    SPLIT_PATTERN,
    ChunkConfig,
    Vocabulary,
    pre_tokenize,
    with_decoded_bytes,
    with_token_ids,
)
from spokehouse.llm.queries import RANKS_FILE, bpe_round_trip
from tests.llm.support import create_docs_df, read_export_rows, generate_text, records
from tests.support import ordered, collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))


@pytest.fixture(scope="module")
def encode(vocabulary):
    ranks = dict(zip(vocabulary.tokens.to_pylist(), vocabulary.ids.tolist()))
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@given(
    st.text("'lrevs 1\n.é😀\u088f", max_size=60), st.integers(1, 12), st.integers(0, 8)
)
@settings(max_examples=500, deadline=None)
def test_chunked_pre_tokenization_matches_single_pass(text, size, overlap):
    chunking = ChunkConfig(size, overlap)
    scans = [chunking.scan(chunk) for chunk in chunking.cut(text)]
    assert list(chain(*chunking.stitch(text, scans))) == pre_tokenize(text)


@pytest.mark.parametrize(
    "kind, member", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_unicode_character_classes_match_tiktoken(kind, member):
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    same_class = {
        character
        for character in characters
        if len(pre_tokenize(member + character)) == 1
    }
    assert same_class == set(matcher.decode(matcher.encode_ordinary(characters)))


def test_typical_text_resyncs_within_each_chunk_overlap():
    chunking = ChunkConfig(1000, 64)
    text = generate_text(1, 5000)
    scans = [chunking.scan(chunk) for chunk in chunking.cut(text)]
    assert len(list(chunking.stitch(text, scans))) <= len(scans) + 2


@given(text=st.text("aeht ", max_size=200) | st.text("ab語", min_size=40, max_size=300))
@settings(max_examples=80, deadline=None)
def test_short_and_long_pre_tokens_merge_by_rank(vocabulary, encode, text):
    pre_tokens = pa.array(regex.findall(SPLIT_PATTERN, text), pa.large_binary())
    assert vocabulary.encode(pre_tokens).flatten().to_pylist() == encode(text)


@pytest.mark.parametrize("chunking", [ChunkConfig(), ChunkConfig(101, 7)])
def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, encode, chunking
):
    mixed_text = "a\x1c\x1fb\x85\u00a0\u2028\u3000 c \t\r\n\n  d\0\ufeff I'll <|endoftext|> ٣² e\u0301"
    texts = [
        None,
        "",
        " ",
        mixed_text,
        mixed_text * 20,
        "😀" * 500,
        "a" * 3000 + " " * 999 + "b",
    ]
    texts += ["a\u088f's \U000323b0'll 1\U00011de0't" * repeats for repeats in (1, 40)]
    rows = [*enumerate(texts), *[(None, generate_text(2, 30_000))] * 2]
    docs = create_docs_df(spark, rows, "token_ids", "_scans", "digest", "decoded")
    actual = records(
        with_decoded_bytes(with_token_ids(docs, vocabulary, chunking), vocabulary)
    )
    assert ordered((row["doc_id"], row["text"]) for row in actual) == ordered(rows)
    for row in actual:
        assert row["token_ids"] == encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
        assert row["_scans"] == row["digest"] == "mine"


def test_empty_tables_null_lists_and_unknown_ids(spark, vocabulary):
    assert with_token_ids(create_docs_df(spark, []), vocabulary).isEmpty()
    assert vocabulary.decode(pa.array([None], pa.list_(pa.int32()))).to_pylist() == [
        b""
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(pa.array([[10**6]]))


def test_bpe_round_trip_matches_tiktoken_on_corpus(spark, corpus, encode):
    expected = []
    for doc in read_export_rows(corpus, "documents"):
        ids = encode(doc["text"])
        digests = sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(
            doc["text"].encode()
        )
        expected.append(
            (doc["doc_id"], len(ids), *[digest.hexdigest() for digest in digests])
        )
    assert collect_sorted_rows(bpe_round_trip(spark, corpus)) == ordered(expected)
