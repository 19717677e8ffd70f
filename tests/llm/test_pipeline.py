"""Tests for the corpus pipeline, using synthetic documents that exercise each stage."""

from hashlib import sha256

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.support import generate_text, records
from tests.support import create_df, ordered, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
ITEM = generate_text("item", 30)


def documents(spark, texts, lang="xx"):
    rows = [
        (doc_id, text, lang, None, text and len(text) or 0, "mine")
        for doc_id, text in texts
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_df(
        spark, [(1, ITEM), (2, generate_text("other", 13))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_applies_every_stage_and_keeps_clean_documents(spark, folder):
    clean_texts = [generate_text(n, 800) for n in range(5)]
    long_text = generate_text(5, 40_000)
    texts = [
        *[(1, clean_texts[0])] * 2,
        (None, clean_texts[1]),
        (2, long_text),
        *[(3, "12345 ?!"), (4, None), (5, "")],
        (6, clean_texts[0] + " more"),
        (7, f"{clean_texts[2]}<{clean_texts[0][500:1000]}>"),
        (8, f"{generate_text(6, 100)} {ITEM}"),
        (9, f"{clean_texts[3]} ({generate_text('other', 13)})"),
    ]
    documents(spark, texts).write.parquet(str(folder / "documents.parquet"))
    actual = records(run(spark, str(folder)))
    expected = [
        (1, clean_texts[0]),
        (None, clean_texts[1]),
        (2, long_text),
        (7, clean_texts[2] + "<>"),
    ]
    expected.append((9, clean_texts[3] + " ()"))
    assert ordered((row["doc_id"], row["text"]) for row in actual) == ordered(expected)
    for row in actual:
        assert (row["n_chars"], row["score"]) == (len(row["text"]), "mine")
        assert row["n_tokens"] == len(row["token_ids"]) > 0
        assert row["decoded_sha256"] == sha256(row["text"].encode()).hexdigest()


def test_language_stage_without_labels_drops_only_texts_without_letters(spark, folder):
    docs = documents(spark, [(1, "words"), (2, "42"), (3, None)], lang=None)
    assert collect_sorted_rows(
        STAGES[0][1](spark, docs, str(folder)).select("doc_id")
    ) == [(1,)]


@pytest.mark.parametrize("name, stage", STAGES)
@pytest.mark.parametrize("rows", [[], [(None,) * 6]], ids=["empty", "nulls"])
def test_stage_preserves_schema_for_empty_and_null_input(
    spark, folder, name, stage, rows
):
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    result = stage(spark, docs, str(folder))
    assert (
        result.dtypes[:6] if name == STAGES[-1][0] else result.dtypes
    ) == docs.dtypes
    assert collect_sorted_rows(result[docs.columns]) == (
        [] if name == "language_id" else rows
    )
