"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a byte-level context tree with static counts. A text is assigned to the language
whose tree would compress it best.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from spokehouse.llm.arrays import flatten_bytes, sizes_to_offsets
from spokehouse.llm.batches import (
    BATCH_BYTES,
    Batches,
    map_batches,
    broadcast_model,
    with_arrow_columns,
)
from spokehouse.llm.columns import column, utf8_bytes
from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.rows import repartition_small_scan
from spokehouse.sources.scratch import materialize

UNDETERMINED = "und"

# Code lengths are summed as integer multiples of 2^-24 bits, so results do not depend on batching.
_UNITS_PER_BIT = 1 << 24


class ContextTree:
    """The PPM model for one language, using escape method C (Moffat, 1990) with exclusion.

    An n-gram is a context plus its next byte, packed into an integer after a leading 1 bit.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.order = order
        self.grams = pd.Index(ngrams)
        self.counts = counts
        context_idx, contexts = pd.factorize(ngrams >> 8)
        self.contexts = pd.Index(contexts)
        self.symbols = np.bincount(context_idx)
        self.weights = np.bincount(context_idx, counts) + self.symbols

        # After an escape, the bytes seen in a context are excluded from the next shorter one.
        parent_counts = np.zeros(len(ngrams))
        for size in range(2, order + 2):
            mask = ngrams >> 8 * size == 1
            parent_counts[mask] = counts[
                self.grams.get_indexer(_last(ngrams[mask], size - 1))
            ]
        self.excluded = np.bincount(context_idx, parent_counts)
        self.unseen_bytes = 256 - np.count_nonzero(ngrams >> 8 == 1)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, backing off to shorter contexts."""
        probability = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        uncoded = np.ones(len(ngrams), bool)
        for size in range(self.order + 1, 0, -1):
            rows = np.flatnonzero(uncoded & (ngrams >> 8 * size > 0))
            suffixes = _last(ngrams[rows], size)
            context_idx = self.contexts.get_indexer(suffixes >> 8)
            rows, suffixes, context_idx = (
                arr[context_idx >= 0] for arr in (rows, suffixes, context_idx)
            )
            ngram_idx = self.grams.get_indexer(suffixes)
            weight = np.where(
                ngram_idx >= 0, self.counts[ngram_idx], self.symbols[context_idx]
            )
            probability[rows] *= weight / (self.weights[context_idx] - excluded[rows])
            excluded[rows], uncoded[rows] = self.excluded[context_idx], ngram_idx < 0
        probability[uncoded] /= self.unseen_bytes
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (row) under each language model (column)."""
        data, offsets = flatten_bytes(texts)
        total_costs = np.zeros((len(texts), len(self.trees)), np.int64)
        for start, ngrams in _iter_ngrams(data, offsets, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy()
            bounds = (offsets - start).clip(0, len(ngrams))
            rows = np.flatnonzero(np.diff(bounds))
            for language_idx, tree in enumerate(self.trees.values()):
                costs = np.rint(tree.bits(distinct) * _UNITS_PER_BIT).astype(np.int64)
                total_costs[rows, language_idx] += np.add.reduceat(
                    costs[indices], bounds[rows]
                )
        return total_costs / _UNITS_PER_BIT


def fit_language_models(
    labelled_df: DataFrame,
    order: int = 4,
    sample_bytes: int = 1 << 20,
    max_grams: int = 10_000_000,
    text: str = "text",
    label: str = "lang",
) -> LanguageModels:
    """Fit PPM models with contexts of up to `order` bytes on at most `sample_bytes` per language.

    Each language's distinct texts are sampled in hash order, independently of ids and
    partitioning. Rows with a null label or no text are ignored. Raises `ValueError` if the models
    exceed `max_grams` n-grams in total, since every executor must hold them in memory.
    """
    if not 0 <= order <= 6:
        raise ValueError(f"order must be from 0 to 6, not {order}")

    def count_ngrams(batches: Batches):
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for _, ngrams in _iter_ngrams(*flatten_bytes(texts), order):
                    longest_counts = pd.Series(ngrams).value_counts(sort=False)
                    for size in range(1, order + 2):
                        counts = longest_counts[longest_counts.index >= 1 << 8 * size]
                        counts = counts.groupby(
                            _last(counts.index.to_numpy(), size)
                        ).sum()
                        yield pa.repeat(language, len(counts)), counts.index, counts

    examples_df = labelled_df.select(
        column(label).cast("string"), utf8_bytes(text)
    ).toDF("language", "text")
    sample_df = _sample_per_language(
        examples_df.where("language IS NOT NULL AND length(text) > 0"), sample_bytes
    )
    counts = (
        map_batches(sample_df, count_ngrams, "language string, gram long, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
        .limit(max_grams + 1)
        .toArrow()
    )
    if len(counts) > max_grams:
        raise ValueError(
            f"The models exceed {max_grams} grams: lower sample_bytes or order"
        )
    trees = {
        language: ContextTree(
            group["gram"].to_numpy(), group["count"].to_numpy(), order
        )
        for language, group in counts.to_pandas().groupby("language")
    }
    return LanguageModels(order, trees)


def with_language(
    docs: DataFrame, models: LanguageModels, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`, computed solely from each row's full text.

    The score is the posterior probability under a uniform prior. Ties are broken by language name.
    Null texts and texts without letters get `und`, a score of 0 and null `bits_per_byte`, as do
    all texts if no language was fitted. Texts are scored in chunks, so any length is supported.
    """
    models_bc = broadcast_model(docs.sparkSession, models)

    def predict_language(texts: pa.Array):
        sizes = np.diff(flatten_bytes(texts)[1])
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        if models_bc.value.trees:
            bits = models_bc.value.code_lengths(texts)[sizes > 0]
            non_empty = sizes > 0
            min_bits = bits.min(axis=1)
            labels[non_empty] = np.array(list(models_bc.value.trees), object)[
                bits.argmin(axis=1)
            ]
            scores[non_empty] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[non_empty] = min_bits / sizes[non_empty]
        return labels, scores, pa.array(bits_per_byte, from_pandas=True)

    scorable_text = when(has_letter(text), utf8_bytes(text))
    output_schema = "lang_pred string, score double, bits_per_byte double"
    return with_arrow_columns(
        repartition_small_scan(docs), predict_language, [scorable_text], output_schema
    )


def has_letter(text: str) -> Column:
    return column(text).rlike(r"\p{L}")


def _sample_per_language(df: DataFrame, sample_bytes: int) -> DataFrame:
    """Take `sample_bytes` per language in hash order, oversampling about 3x before sorting.

    Sampling rates use deduplicated texts; otherwise many duplicates would undersample a language.
    """
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / (1 << 53)
    sizes_df = df.select(
        "language", uniform_hash.alias("draw"), length("text").alias("size")
    )
    rate = greatest(3 * sample_bytes / F.sum("size"), 32 / count("*")).alias("rate")
    rates_df = sizes_df.distinct().groupBy("language").agg(rate)
    sampled_df = skew_safe_join(df, materialize(rates_df), ["language"]).where(
        uniform_hash < col("rate")
    )
    language_window = Window.partitionBy("language").orderBy(uniform_hash, "text")
    remaining_bytes = (
        sample_bytes + length("text") - F.sum(length("text")).over(language_window)
    )
    capped_df = (
        sampled_df.drop("rate")
        .distinct()
        .withColumn("room", remaining_bytes)
        .where("room > 0")
    )
    return capped_df.selectExpr("language", "substring(text, 1, int(room)) AS text")


def _iter_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk's offset and the longest n-gram ending at each byte, within its own text."""
    if not len(data):
        return
    byte_windows = sliding_window_view(np.pad(data, (7, 0)), 8).view(">i8")[:, 0]
    chunks = np.array_split(byte_windows, max(1, len(data) // BATCH_BYTES))
    for start, chunk in zip(sizes_to_offsets([len(chunk) for chunk in chunks]), chunks):
        ngrams = _last(chunk, order + 1)
        for size in range(order, 0, -1):
            ends = offsets[:-1][np.diff(offsets) >= size] + size - 1 - start
            ends = ends[(ends >= 0) & (ends < len(ngrams))]
            ngrams[ends] = _last(ngrams[ends], size)
        yield start, ngrams


def _last(ngrams: np.ndarray, size: int) -> np.ndarray:
    """Truncate each n-gram to its last `size` bytes."""
    return ngrams & (1 << 8 * size) - 1 | 1 << 8 * size
