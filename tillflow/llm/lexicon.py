"""Log-odds of words in toxic versus clean text, with a Dirichlet prior from the full corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    get,
    greatest,
    length,
    lit,
    log,
    row_number,
    substring,
    when,
    zeroifnull,
)

from tillflow.llm import arrays, words
from tillflow.llm.cluster import Materializer
from tillflow.llm.segments import find_maximal_segments

NUM_FOLDS = 5

_STEM_LENGTH = 5
_STEM_MARKER = "*"
_COUNT_COLUMNS = ("clean_uses", "toxic_uses", "clean_texts", "toxic_texts")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for model training.

    Training uses at most ``max_labels`` labelled documents, sampled by id hash, and yields at most
    ``max_entries`` entries. Both classes get a prior of ``prior_words`` pseudo-counts, distributed
    by corpus frequency. A word is included if it is over ``min_lift`` times as frequent in toxic
    text, with a log-likelihood ratio of at least ``min_support``. Longer words that miss these
    thresholds are grouped by their first five letters to catch rare variants of an insult.
    """

    max_labels: int = 200_000
    max_entries: int = 50_000
    prior_words: float = 5_000
    min_lift: float = 3.0
    min_support: float = 9.0


@dataclass(frozen=True)
class Lexicon:
    """Words and stems with positive ``log_odds``, plus a negative default for all other words."""

    entries: pa.Array
    log_odds: np.ndarray
    other: float

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's word count and maximal-scoring segments with code point offsets."""
        data, offsets = arrays.byte_view(texts)
        tokens = words.split(data, offsets, words.alphanumeric_mask(data))
        entry_indices = _lookup_entries(tokens.vocabulary, self.entries)
        matches = np.flatnonzero((entry_indices >= 0)[tokens.codes])
        row_ids = tokens.offsets.searchsorted(matches, "right") - 1
        match_scores = self.log_odds[entry_indices[tokens.codes[matches]]]
        segment_bounds, segment_scores = [], []
        for begin, end in pairwise(arrays.run_offsets(row_ids)):
            unmatched_counts = (
                matches[begin:end] - matches[begin] - np.arange(end - begin)
            )
            cumsum_after = (
                np.cumsum(match_scores[begin:end]) + unmatched_counts * self.other
            )
            cumsum_before = cumsum_after - match_scores[begin:end]
            for first, last in find_maximal_segments(
                cumsum_before.tolist(), cumsum_after.tolist()
            ):
                segment_bounds.append((begin + first, begin + last))
                segment_scores.append(cumsum_after[last] - cumsum_before[first])
        first_indices, last_indices = (
            np.array(segment_bounds, np.int64).reshape(-1, 2).T
        )
        start, end = words.to_code_point_offsets(
            data,
            offsets[row_ids[first_indices]],
            tokens.starts[matches[first_indices]],
            tokens.ends[matches[last_indices]],
        )
        segments = arrays.to_struct_array(
            start=start, end=end, log_odds=np.array(segment_scores, float)
        )
        return np.diff(tokens.offsets), arrays.group_by_row(
            segments, row_ids[first_indices], len(texts)
        )


def fit_lexicons(
    examples: DataFrame,
    corpus: DataFrame,
    config: TrainingConfig,
    materialize: Materializer,
) -> list[Lexicon]:
    """Fit one lexicon per held-out ``fold``, followed by a final one on all ``examples``."""
    counts = _out_of_fold_counts(materialize(_counts_by_fold(examples)))
    totals_df = counts.groupBy("model").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    totals = sorted(totals_df.collect())
    if not totals:
        return [Lexicon(pa.array([], pa.string()), np.zeros(0), 0.0)] * (NUM_FOLDS + 1)
    candidates = _select_lexicon_entries(counts, totals, config).toArrow()
    candidates = candidates.append_column(
        "share", [_compute_corpus_frequencies(corpus, candidates["word"])]
    )
    lexicons = []
    for total in totals:
        model_entries = candidates.filter(pc.field("model") == total.model)
        prior = config.prior_words * model_entries["share"].to_numpy()
        toxic_probs, clean_probs = (
            (model_entries[count_col].to_numpy() + prior)
            / (total[count_col] + config.prior_words + 1)
            for count_col in ("toxic_uses", "clean_uses")
        )
        is_toxic = toxic_probs > clean_probs
        toxic_probs = toxic_probs[is_toxic]
        clean_probs = clean_probs[is_toxic]
        default_log_odds = math.log((1 - toxic_probs.sum()) / (1 - clean_probs.sum()))
        entries = arrays.to_contiguous_array(model_entries["word"]).filter(is_toxic)
        lexicons.append(
            Lexicon(entries, np.log(toxic_probs / clean_probs), default_log_odds)
        )
    return lexicons


def _lookup_entries(vocabulary: pa.Array, entries: pa.Array) -> np.ndarray:
    """Return each word's index in ``entries``, falling back to its stem's index and then -1."""
    lowercased = pc.utf8_lower(vocabulary).cast(pa.string())
    stems = pc.utf8_replace_slice(lowercased, _STEM_LENGTH, 2**31, _STEM_MARKER)
    has_stem = pc.greater(pc.utf8_length(lowercased), _STEM_LENGTH)
    stem_indices = pc.if_else(has_stem, pc.index_in(stems, entries), None)
    return (
        pc.coalesce(pc.index_in(lowercased, entries), stem_indices)
        .fill_null(-1)
        .to_numpy()
    )


def _counts_by_fold(examples: DataFrame) -> DataFrame:
    """Aggregate ``_COUNT_COLUMNS`` for each word as arrays indexed by fold."""

    def sum_by_fold(count_col: str) -> Column:
        label, metric = count_col.split("_")
        cells = (2 * fold + (label == "toxic") for fold in range(NUM_FOLDS))
        sums = (
            F.sum(when(col("cell") == cell, col(metric)).otherwise(0)) for cell in cells
        )
        return array(*sums).alias(count_col)

    texts = examples.select(
        "text", (2 * col("fold") + col("toxic")).cast("long").alias("cell")
    )
    counts = texts.mapInArrow(
        _count_words, "word string, cell long, uses long, texts long"
    )
    return counts.groupBy("word").agg(*map(sum_by_fold, _COUNT_COLUMNS))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's term and document frequencies by word and (fold, label) ``cell``."""
    for batch in batches:
        data, offsets = arrays.byte_view(batch["text"])
        tokens = words.split(data, offsets, words.alphanumeric_mask(data))
        lowercased = (
            pc.utf8_lower(tokens.vocabulary).cast(pa.string()).dictionary_encode()
        )
        codes = lowercased.indices.to_numpy().astype(np.int64)[tokens.codes]
        row_ids = arrays.offsets_to_segment_ids(tokens.offsets)
        packed_keys = np.sort(
            (codes * 2 * NUM_FOLDS + batch["cell"].to_numpy()[row_ids]) * len(batch)
            + row_ids
        )
        group_offsets = arrays.run_offsets(packed_keys // len(batch))
        codes, cells = np.divmod(
            packed_keys[group_offsets[:-1]] // len(batch), 2 * NUM_FOLDS
        )
        doc_counts = np.diff(
            arrays.lengths_to_offsets(arrays.run_starts(packed_keys))[group_offsets]
        )
        terms = lowercased.dictionary.take(codes)
        yield pa.record_batch(
            {
                "word": terms,
                "cell": cells,
                "uses": np.diff(group_offsets),
                "texts": doc_counts,
            }
        )


def _out_of_fold_counts(counts: DataFrame) -> DataFrame:
    """Compute the training counts for each ``model``, excluding its held-out fold, if any."""
    totals = {
        f"all_{name}": sum(col(name)[fold] for fold in range(NUM_FOLDS))
        for name in _COUNT_COLUMNS
    }
    model_counts = counts.withColumns(totals).withColumn(
        "model", explode(lit(list(range(NUM_FOLDS + 1))))
    )
    out_of_fold = {
        name: col(f"all_{name}") - zeroifnull(get(name, "model"))
        for name in _COUNT_COLUMNS
    }
    return model_counts.withColumns(out_of_fold).select(
        "word", "model", *_COUNT_COLUMNS
    )


def _select_lexicon_entries(
    counts: DataFrame, totals: list, config: TrainingConfig
) -> DataFrame:
    """Select the words and stems to include in each model's lexicon."""

    def model_total(count_col: str) -> Column:
        return lit([float(max(row[count_col], 1)) for row in totals])[col("model")]

    def log_likelihood(count: Column, total: Column) -> Column:
        return count * log(greatest(count, lit(1)) / total)

    clean_count = col("clean_texts")
    toxic_count = col("toxic_texts")
    support = (
        log_likelihood(clean_count, model_total("clean_texts"))
        + log_likelihood(toxic_count, model_total("toxic_texts"))
        - log_likelihood(
            clean_count + toxic_count,
            model_total("clean_texts") + model_total("toxic_texts"),
        )
    )
    toxic_rate, clean_rate = (
        col(name) / model_total(name) for name in ("toxic_uses", "clean_uses")
    )
    is_candidate = (toxic_rate > config.min_lift * clean_rate) & (
        support >= config.min_support
    )
    stem = concat(substring("word", 1, _STEM_LENGTH), lit(_STEM_MARKER)).alias("word")
    stems = counts.filter(~is_candidate & (length("word") > _STEM_LENGTH)).groupBy(
        stem, "model"
    )
    entries = counts.unionByName(
        stems.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    rank = row_number().over(
        Window.partitionBy("model").orderBy(desc("toxic_texts"), "word")
    )
    ranked = entries.filter(is_candidate).withColumn("rank", rank)
    return ranked.filter(col("rank") <= config.max_entries)


def _compute_corpus_frequencies(
    corpus: DataFrame, entries: pa.ChunkedArray
) -> np.ndarray:
    """Compute each entry's relative frequency in ``corpus``, with add-one smoothing."""
    encoded_entries = arrays.to_contiguous_array(entries).dictionary_encode()
    broadcast_entries = corpus.sparkSession.sparkContext.broadcast(
        encoded_entries.dictionary
    )
    num_bins = len(encoded_entries.dictionary) + 1

    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_counts = np.zeros(num_bins, np.int64)
        for batch in batches:
            data, offsets = arrays.byte_view(batch["text"])
            tokens = words.split(data, offsets, words.alphanumeric_mask(data))
            np.add.at(
                entry_counts,
                _lookup_entries(tokens.vocabulary, broadcast_entries.value),
                np.bincount(tokens.codes),
            )
        yield pa.record_batch(
            {
                "entry": np.flatnonzero(entry_counts),
                "uses": entry_counts[entry_counts > 0],
            }
        )

    counts = corpus.select("text").mapInArrow(count_entries, "entry long, uses long")
    counts = counts.groupBy("entry").agg(F.sum("uses").alias("uses")).toArrow()
    smoothed_counts = np.ones(num_bins)
    smoothed_counts[counts["entry"].to_numpy()] += counts["uses"].to_numpy()
    return (smoothed_counts / smoothed_counts.sum())[encoded_entries.indices.to_numpy()]
