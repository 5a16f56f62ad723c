"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from each longer one (method C, with exclusions). Counts are not updated
during scoring. The predicted language is the one that encodes the full text in the fewest bits.

A byte and its context form an n-gram, packed into an integer with nine bits per byte and the last
byte in the lowest bits. Bytes are stored as value + 1, so the integer also encodes the length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from highstreet.llm.buffers import changes, flatten
from highstreet.llm.columns import text_or_empty, with_struct_fields
from highstreet.llm.workers import Batches, map_batches, make_text_udf

UNDETERMINED = "und"

_SYMBOL_BITS = 9
_MAX_ORDER = 6
_MAX_LANGUAGES = 10_000
_TILE_BYTES = 1 << 21
_RESULT_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class ContextTree:
    """PPM model for one language: the cost in bits of each observed n-gram and context escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def of(
        cls, ngrams: np.ndarray, counts: np.ndarray, suffix_counts: np.ndarray
    ) -> Self:
        """Build a tree from ascending n-grams, their counts, and the counts of their suffixes.

        A suffix is the n-gram without its first byte. After an escape, bytes observed in the
        context are excluded from the next shorter (backoff) context. This only rescales the
        backoff context, so the adjustment is included in the escape cost.
        """
        context_starts = np.flatnonzero(changes(ngrams >> _SYMBOL_BITS))
        contexts = ngrams[context_starts] >> _SYMBOL_BITS
        n_symbols = np.diff(context_starts, append=len(ngrams))
        totals = np.add.reduceat(counts, context_starts) + n_symbols
        backoff_indices = np.searchsorted(contexts, _drop_first_byte(contexts))
        # The empty context backs off to a uniform distribution over all 256 byte values.
        backoff_totals = np.where(contexts == 0, 256, totals[backoff_indices])
        remaining = np.maximum(
            backoff_totals - np.add.reduceat(suffix_counts, context_starts), 1
        )
        gram_bits = np.log2(np.repeat(totals, n_symbols) / counts)
        return cls(
            ngrams,
            gram_bits,
            contexts,
            np.log2(totals / n_symbols * remaining / backoff_totals),
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            ngram_found, indices = _search_sorted_keys(self.grams, ngrams)
            bits[pending[ngram_found]] += self.gram_bits[indices]
            pending = pending[~ngram_found]
            ngrams = ngrams[~ngram_found]
            context_found, indices = _search_sorted_keys(
                self.contexts, ngrams >> _SYMBOL_BITS
            )
            bits[pending[context_found]] += self.escape_bits[indices]
            ngrams = _drop_first_byte(ngrams)
            bits[pending[ngrams == 0]] += 8
            pending = pending[ngrams > 0]
            ngrams = ngrams[ngrams > 0]
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by name, with contexts of up to `order` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _iter_ngram_tiles(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            ngram_indices = encoded.indices.to_numpy().astype(np.intp)
            text_indices = np.flatnonzero(np.diff(offsets))
            for language_index, tree in enumerate(self.trees.values()):
                byte_costs = tree.code_lengths(encoded.dictionary.to_numpy()).take(
                    ngram_indices
                )
                bits[text_indices, language_index] += np.add.reduceat(
                    byte_costs, offsets[text_indices]
                )
        return bits


def train_language_model(
    labelled_df: DataFrame,
    order: int = 4,
    sample_bytes: int = 8 << 20,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train a model on n-gram counts from a sample of the rows with a label and non-empty text.

    Texts are sampled by hash, deduplicated and never truncated. `sample_bytes` is split evenly
    across languages, and each may exceed its budget by one text. This limits the model, which is
    collected and broadcast, to ``order + 1`` n-grams per sampled byte.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {_MAX_ORDER}")
    examples_df = labelled_df.select(
        F.col(label_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    ).filter("lang IS NOT NULL AND text <> ''")
    count_ngrams = partial(_count_ngrams, order=order)
    longest_ngrams_df = map_batches(
        _sample_by_language(examples_df, sample_bytes),
        count_ngrams,
        "lang string, gram long, n long",
    )
    lower_bounds = [
        F.lit(1 << _SYMBOL_BITS * size).cast("long") for size in range(order + 1)
    ]
    suffix = F.col("gram").bitwiseAND(F.expr(f"~shiftleft(-least, {_SYMBOL_BITS})"))
    ngram_counts = (
        longest_ngrams_df.withColumn("least", F.explode(F.array(*lower_bounds)))
        .filter(F.col("gram") >= F.col("least"))
        .groupBy("lang", suffix.alias("gram"))
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .sort_by("gram")
    )
    trees = {}
    for language in sorted(ngram_counts["lang"].unique().to_pylist()):
        language_counts = ngram_counts.filter(pc.field("lang") == language)
        ngrams = language_counts["gram"].to_numpy()
        counts = language_counts["n"].to_numpy()
        suffixes = _drop_first_byte(ngrams)
        suffix_counts = np.where(
            suffixes == 0, 1, counts[np.searchsorted(ngrams, suffixes)]
        )
        trees[language] = ContextTree.of(ngrams, counts, suffix_counts)
    return LanguageModel(order, trees)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace three prediction columns, using only the full text and without a shuffle.

    `lang_pred` is the language with the shortest code length; ties go to the first by name. `score`
    is its posterior probability among the trained languages. `bits_per_byte` is its code length per
    byte, which is high for text in an unknown language. If the text is null or has no letters, or
    the model is empty, the result is "und" with score 0 and a null code length. All rows are
    preserved, including duplicates.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        lambda texts, has_letter: _predict(broadcast_model.value, texts, has_letter),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(
        documents, predict_udf(text_column, text_or_empty(text_column).rlike(r"\p{L}"))
    )


def is_identified(min_score: float = 0.65, max_bits_per_byte: float = 8.0) -> Column:
    """Return whether a prediction meets the score and code length thresholds (8 = uncompressed)."""
    return (F.col("score") >= min_score) & F.coalesce(
        F.col("bits_per_byte") <= max_bits_per_byte, F.lit(False)
    )


def _sample_by_language(examples_df: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes, up to each language's byte budget."""
    hashed_df = examples_df.withColumns(
        {"draw": F.xxhash64("text") / 2.0**64 + 0.5, "bytes": F.octet_length("text")}
    )
    language_stats = (
        hashed_df.groupBy("lang")
        .agg(F.sum("bytes"), F.min("draw"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(language_stats) > _MAX_LANGUAGES:
        raise ValueError(
            f"Over {_MAX_LANGUAGES} labels: is this the column of the languages?"
        )
    if not language_stats:
        return examples_df.limit(0)
    byte_budget = sample_bytes / len(language_stats)
    # Prefilter to about twice the budget before the shuffle, keeping at least one text per language.
    fractions = [
        max(2 * byte_budget / total_bytes, min_draw)
        for _, total_bytes, min_draw in language_stats
    ]
    fraction = F.map_from_arrays(
        F.lit([row["lang"] for row in language_stats]), F.lit(fractions)
    )[F.col("lang")]
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("lang").orderBy("draw"))
    return (
        hashed_df.filter(F.col("draw") <= fraction)
        .distinct()
        .withColumn("before", cumulative_bytes - F.col("bytes"))
        .filter(F.col("before") < byte_budget)
        .select("lang", "text")
    )


def _count_ngrams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for tile, _ in _iter_ngram_tiles(texts, order):
                ngrams, counts = np.unique(tile, return_counts=True)
                labels = pa.repeat(language, len(ngrams))
                yield pa.record_batch({"lang": labels, "gram": ngrams, "n": counts})


def _predict(model: LanguageModel, texts: pa.Array, has_letter: pa.Array) -> pa.Array:
    is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(model.trees)
    language_indices = np.full(len(texts), len(model.trees))
    scores, bits_per_byte = np.zeros((2, len(texts)))
    if is_scorable.any():
        texts = texts.filter(is_scorable)
        bits = model.code_lengths(texts)
        min_bits = bits.min(axis=1)
        language_indices[is_scorable] = bits.argmin(axis=1)
        scores[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte[is_scorable] = min_bits / pc.binary_length(texts).to_numpy()
    fields = {
        "lang_pred": pa.array([*model.trees, UNDETERMINED]).take(language_indices),
        "score": scores,
        "bits_per_byte": pa.array(bits_per_byte, mask=~is_scorable),
    }
    return pa.record_batch(fields).to_struct_array()


def _iter_ngram_tiles(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each tile, yield the n-gram ending at each byte and the text offsets within the tile."""
    data, offsets = flatten(texts)
    for start in range(0, len(data), _TILE_BYTES):
        context_start = max(start - order, 0)
        symbols = data[context_start : start + _TILE_BYTES].astype(np.uint16) + 1
        text_starts = (
            offsets[
                (offsets >= context_start) & (offsets < context_start + len(symbols))
            ]
            - context_start
        )
        ngrams = symbols.astype(np.int64)
        for _ in range(order):
            np.bitwise_or(ngrams[:-1] << _SYMBOL_BITS, symbols[1:], out=ngrams[1:])
            ngrams[text_starts] = symbols[text_starts]
        ngrams = ngrams[start - context_start :]
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    """Remove the first byte of each n-gram. Zero represents the empty n-gram."""
    lower_bounds = 1 << _SYMBOL_BITS * np.arange(_MAX_ORDER + 1)
    return ngrams & (
        lower_bounds[np.searchsorted(lower_bounds, ngrams, "right") - 1] - 1
    )


def _search_sorted_keys(
    keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `targets` found in the ascending `keys`, and their indices in `keys`."""
    indices = np.searchsorted(keys, targets)
    found = keys.take(indices, mode="clip") == targets
    return found, indices[found]
