"""Corpus pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
updating `text` and `n_chars` when they remove text from a document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from spokehouse.llm.columns import columns_except
from spokehouse.llm.decontamination import with_contamination
from spokehouse.llm.language import fit_language_models, has_letter, with_language
from spokehouse.llm.queries import with_round_trip
from spokehouse.llm.simhash import drop_near_duplicates
from spokehouse.llm.suffix_dedup import remove_repeated_bytes
from spokehouse.sources.exports import read_export
from spokehouse.sources.scratch import materialize

# The predicted language must be at least as likely as all other languages combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or with a language score below `MIN_LANGUAGE_SCORE`.

    The language models are trained on the documents' own labels. If there are no labels, every
    document that contains a letter is kept.
    """
    models = fit_language_models(docs)
    if not models.trees:
        return docs.where(has_letter("text"))
    identified = with_language(_pack_passthrough_columns(docs), models).where(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return _restore_passthrough_columns(identified, col("text"), docs.columns)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that occur in an earlier document, and drop documents this empties."""
    deduplicated = remove_repeated_bytes(
        _pack_passthrough_columns(docs), min_bytes=50, whole_characters=True
    )
    retained_docs = deduplicated.where(
        "length(kept_bytes) > 0 OR size(removed_spans) = 0"
    )
    return _restore_passthrough_columns(
        retained_docs, col("kept_bytes").cast("string"), docs.columns
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    flagged_docs = with_contamination(
        _pack_passthrough_columns(docs), read_export(spark, sf_dir, "benchmark")
    )
    return _restore_passthrough_columns(
        flagged_docs.where("NOT contaminated"), col("kept_text"), docs.columns
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, token count, and digests of the ids and the decoded text."""
    return with_round_trip(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("suffix_array_dedup", cut_repeated_strings),
    ("benchmark_decontamination", remove_benchmark_text),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing intermediate results to shared storage as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_export(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, packing passthrough columns in a struct to avoid name clashes."""
    return docs.select(
        "doc_id", "text", struct(*columns_except(docs, ["text"])).alias("others")
    )


def _restore_passthrough_columns(
    df: DataFrame, new_text: Column, columns: list[str]
) -> DataFrame:
    """Unpack the passthrough columns, updating `text` and `n_chars` where the text changed."""
    column_exprs = {name: col("others")[name] for name in columns} | {
        "text": col("text")
    }
    for name, new_value in (("text", new_text), ("n_chars", length(new_text))):
        if name in column_exprs:
            column_exprs[name] = when(new_text != col("text"), new_value).otherwise(
                column_exprs[name]
            )
    return df.select(*[expr.alias(name) for name, expr in column_exprs.items()])
