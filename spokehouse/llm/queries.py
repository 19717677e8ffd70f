"""Queries that apply each operator to a full exported table, with digests for comparing runs."""

import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
)

from spokehouse.llm.arrays import sizes_to_offsets
from spokehouse.llm.bpe import Vocabulary, with_encoding
from spokehouse.llm.columns import utf8_bytes
from spokehouse.llm.decontamination import with_contamination
from spokehouse.llm.language import fit_language_models, with_language
from spokehouse.llm.main_text import with_main_text
from spokehouse.llm.perspectives import rotate_perspectives
from spokehouse.llm.projection_forest import with_embedding_clusters
from spokehouse.llm.sharding import ShardTree, with_placement, with_slots
from spokehouse.llm.simhash import simhash_clusters
from spokehouse.llm.substring_dedup import remove_repeated_passages
from spokehouse.llm.suffix_dedup import remove_repeated_bytes
from spokehouse.sources.exports import read_export

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Bytes that a shard stores per document in addition to its text.
_RECORD_OVERHEAD_BYTES = 16


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on a 75% split of the labelled data."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_export(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    models = fit_language_models(docs.where("NOT held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), models).drop("text")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation, with its loss mask, from each speaker's perspective."""
    return rotate_perspectives(read_export(spark, data_dir, "conversations"))


def hash_tree_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, and report its placement after adding one shard."""
    tree = ShardTree.even(shards)
    docs = read_export(spark, data_dir, "documents").select(
        "doc_id",
        (length(utf8_bytes("text")).cast("long") + _RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(utf8_bytes("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_docs = with_slots(with_placement(docs, tree))
    current_placement = sharded_docs.select(
        "doc_id", struct(*docs.columns, "shard", "slot").alias("now")
    )
    return with_placement(current_placement, tree.grown()).select(
        "now.*", col("shard").alias("grown_shard")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded bytes."""
    docs = read_export(spark, data_dir, "documents").select("doc_id", "text")
    return with_round_trip(docs, tokenizer_dir, keep_ids=False).drop("text")


def with_round_trip(
    docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = True
) -> DataFrame:
    """Add `n_tokens`, `ids_sha256`, `decoded_sha256` and, if `keep_ids` is true, `token_ids`.

    The multilingual BPE ranks are read from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
    """

    def compute_digests(vocabulary: Vocabulary, id_lists: pa.Array):
        ids = id_lists.flatten().to_numpy().astype("<u4")
        n_tokens = id_lists.value_lengths()
        id_digests = [
            sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(sizes_to_offsets(n_tokens))
        ]
        text_digests = [
            sha256(text.as_buffer()).hexdigest() for text in vocabulary.decode(id_lists)
        ]
        return (
            [n_tokens, id_digests, text_digests, id_lists]
            if keep_ids
            else [n_tokens, id_digests, text_digests]
        )

    output_schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        output_schema += ", token_ids array<int>"
    ranks_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return with_encoding(
        docs, Vocabulary.read(ranks_path), compute_digests, output_schema
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs = read_export(spark, data_dir, "documents").select("doc_id", "text")
    return with_contamination(docs, read_export(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_export(spark, data_dir, "pages").select("page_id", "url", "html")
    return (
        with_main_text(pages)
        .drop("html")
        .withColumn("n_chars", length("text").cast("long"))
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that appear in an earlier document."""
    docs = read_export(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        length(utf8_bytes("text")).cast("long").alias("n_bytes"),
        _total_span_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster id."""
    clusters = simhash_clusters(read_export(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that appear in an earlier document."""
    docs = read_export(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        _total_span_length("removed_spans").alias("n_removed"),
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.95 and mark each cluster's lowest id as kept."""
    vectors = read_export(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return with_embedding_clusters(vectors).drop("embedding")


def _total_span_length(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda total, s: total + s.end - s.start
    )
