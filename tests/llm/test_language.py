"""Tests for language identification against a byte-level reference coder and held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from spokehouse.llm import language
from spokehouse.llm.language import fit_language_models, with_language
from spokehouse.llm.queries import language_id
from tests.llm.support import create_docs_df, read_export_rows, generate_text, records
from tests.support import create_df, collect_sorted_rows

# Two synthetic languages.
SYLLABLES = {"soft": "la le li mo mé nu", "hard": "kra tok zik la grä 語"}
EXAMPLES = [
    (name, generate_text(n, 60, syllables))
    for name, syllables in SYLLABLES.items()
    for n in range(9)
]
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def models(spark):
    edge_cases = [(None, "unlabelled"), ("mute", None), ("mute", ""), EXAMPLES[0]]
    return fit_language_models(create_df(spark, EXAMPLES + edge_cases, LABELLED_SCHEMA))


def reference_code_length(
    training_texts: list[bytes], text: bytes, order: int = 4
) -> float:
    counts_by_context = defaultdict(Counter)
    for example in training_texts:
        for end, byte in enumerate(example):
            for size in range(min(order, end) + 1):
                counts_by_context[example[end - size : end]][byte] += 1
    bits = 0.0
    for end, byte in enumerate(text):
        excluded = set()
        for size in range(min(order, end), -1, -1):
            if counts := counts_by_context[text[end - size : end]]:
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                bits += math.log2(total / (counts[byte] or len(counts)))
                if counts[byte]:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("slice_bytes", [3, 1 << 20])
def test_code_lengths_match_reference_for_any_batch_size(
    models, monkeypatch, slice_bytes
):
    monkeypatch.setattr(language, "BATCH_BYTES", slice_bytes)
    texts = [
        b"l",
        b"",
        b"la",
        b"\0\0\xff?",
        EXAMPLES[3][1].encode(),
        generate_text(50, 20).encode(),
        b"",
    ]
    lengths = models.code_lengths(pa.array(texts))
    assert list(models.trees) == ["hard", "soft"]
    for name, actual in zip(models.trees, lengths.T):
        training_texts = [text.encode() for lang, text in EXAMPLES if lang == name]
        assert actual == pytest.approx(
            [reference_code_length(training_texts, text) for text in texts]
        )


def test_handles_edge_case_and_long_texts(spark, models):
    mixed_text = generate_text(1, 300, SYLLABLES["soft"]) + generate_text(
        2, 50_000, SYLLABLES["hard"]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, mixed_text),
        *[(None, "lelimo numé")] * 2,
    ]
    result = with_language(create_docs_df(spark, rows, "score", "lang"), models)
    assert collect_sorted_rows(
        result.selectExpr("doc_id", "lang_pred", "round(score, 3)")
    ) == [
        *[(None, "soft", 1.0)] * 2,
        *[(doc_id, "und", 0.0) for doc_id in (1, 2, 3)],
        (4, "hard", 1.0),
    ]
    assert with_language(create_docs_df(spark, []), models).isEmpty()


def test_enforces_size_limits_and_breaks_ties_alphabetically(spark):
    tied_df = create_df(
        spark, [(name, text) for name in "ba" for _, text in EXAMPLES], LABELLED_SCHEMA
    )
    models = fit_language_models(tied_df, order=0, sample_bytes=1000)
    assert [tree.counts.sum() for tree in models.trees.values()] == [1000, 1000]
    assert with_language(create_docs_df(spark, [(1, "la")]), models).first()[2:4] == (
        "a",
        0.5,
    )
    with pytest.raises(ValueError, match="exceed"):
        fit_language_models(tied_df, max_grams=10)


def test_duplicates_do_not_affect_training_sample(spark):
    def fit_ngram_counts(examples):
        models = fit_language_models(
            create_df(spark, examples, LABELLED_SCHEMA), order=1, sample_bytes=2000
        )
        return {
            name: dict(zip(tree.grams, tree.counts))
            for name, tree in models.trees.items()
        }

    assert fit_ngram_counts(EXAMPLES + [EXAMPLES[0]] * 2000) == fit_ngram_counts(
        EXAMPLES
    )


def test_predicts_undetermined_without_training_labels(spark):
    models = fit_language_models(create_df(spark, [], LABELLED_SCHEMA))
    assert (
        with_language(create_docs_df(spark, [(1, "word")]), models).first().lang_pred
        == "und"
    )


def test_identifies_held_out_corpus_documents(spark, corpus):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_export_rows(corpus, "documents")
    }
    predictions = records(language_id(spark, corpus))
    held_out = {
        row["doc_id"]: row["lang_pred"] for row in predictions if row["held_out"]
    }
    assert len(predictions) == len(labels)
    assert set(held_out) == {n for n in labels if zlib.crc32(str(n).encode()) % 4 == 2}
    assert len(held_out.items() & labels.items()) >= 0.95 * len(held_out)
