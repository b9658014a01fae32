"""Toxicity scoring using maximal-scoring segments.

Each word is scored by its log-odds in toxic versus clean text. A passage is a segment whose total
cannot be improved by extending or trimming it, so one abusive paragraph is detected regardless of
document length. Long clean documents reach higher totals by chance, so an extreme value
distribution converts totals to p-values. A document's evidence is the sum of its passages'
negative log p-values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    get,
    lit,
    percentile,
    pmod,
    struct,
    xxhash64,
)

from tillflow.llm import arrays, cluster, frames, shingles
from tillflow.llm.cluster import Materializer
from tillflow.llm.lexicon import NUM_FOLDS, Lexicon, TrainingConfig, fit_lexicons
from tillflow.llm.segments import ExtremeValueDistribution, fit_isotonic_regression

_NUM_SIGNATURES = 3
_SCORES_SCHEMA = (
    "score double, evidence double, "
    "passages array<struct<start: int, end: int, log_odds: double, p_value: double>>"
)

# Weight, in pseudo-observations, of the prior decay of 1 (the theoretical value for true log-odds).
_THEORY_WEIGHT = 20
# Evidence too high to occur by chance in any corpus. Anchors the top of the calibration curve.
_CONCLUSIVE_EVIDENCE = 1000.0
# Fraction of the score used to break ties between documents on the same calibration step.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, a null distribution of segment scores, and a probability calibration curve."""

    lexicon: Lexicon
    chance: ExtremeValueDistribution
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, texts: pa.Array, significance: float) -> pa.StructArray:
        """Return the ``score``, ``evidence`` and significant ``passages`` for each text."""
        lengths, segments = self.lexicon.scan(texts)
        start, end, log_odds = segments.flatten().flatten()
        rows = segments.value_parent_indices().to_numpy()
        neg_log_p = self.chance.surprise(log_odds.to_numpy(), lengths[rows])
        evidence = np.bincount(rows, neg_log_p, len(texts)).astype(float)
        probability = np.interp(evidence, *self.curve)
        passages = arrays.to_struct_array(
            start=start, end=end, log_odds=log_odds, p_value=np.exp(-neg_log_p)
        )
        significant = np.flatnonzero(np.exp(-neg_log_p) <= significance)
        return arrays.to_struct_array(
            score=(1 - _TIE_BREAK) * probability
            + _TIE_BREAK * evidence / (1 + evidence),
            evidence=evidence,
            passages=arrays.group_by_row(
                passages.take(significant), rows[significant], len(texts)
            ),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The prior is estimated from all of ``docs``. Null labels and labels with no matching document
    are ignored, and conflicting labels resolve to toxic. Near-duplicates are removed so that rare
    words in a heavily duplicated text are not learned as toxic. Calibration uses out-of-fold
    scores. If either class has no examples, no word is treated as toxic.
    """
    cluster.prepare_session(docs.sparkSession)
    texts = docs.select(frames.row_key().alias("key"), frames.text().alias("text"))
    with cluster.scratch_tables(docs.sparkSession) as materialize:
        examples = texts.join(
            broadcast(
                materialize(_sample_examples(texts, labels, config, materialize))
            ),
            "key",
        )
        examples = materialize(examples.dropDuplicates(["key"]).drop("key"))
        *fold_lexicons, lexicon = fit_lexicons(examples, texts, config, materialize)
        scored_df = materialize(_scan_examples(examples, fold_lexicons))
        null_distribution = _fit_extreme_value_distribution(
            scored_df.filter(col("toxic") == 0)
        )
        return ToxicityModel(
            lexicon,
            null_distribution,
            _fit_calibration_curve(scored_df, null_distribution),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.05
) -> DataFrame:
    """Add toxicity ``score`` (0 to 1), ``evidence`` and ``passages`` columns to ``docs``.

    The score estimates the probability of a toxic label and depends only on the text. Passages are
    included if their p-value, relative to clean text of the same length, is at most
    ``significance``. Offsets are in code points and end-exclusive. Text with no toxic words,
    including null or empty text, gets zero evidence and the minimum score.
    """
    cluster.prepare_session(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = frames.batch_udf(
        lambda texts: model_bc.value.score(texts, significance), _SCORES_SCHEMA
    )
    return frames.with_struct_fields(docs, score_udf(frames.text()))


def _sample_examples(
    texts: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return key, label and fold for up to ``max_labels`` documents, without near-duplicates."""
    toxic_col = (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    valid_labels = labels.select(frames.doc_id(), toxic_col).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    valid_labels = materialize(
        frames.bounded_sample(valid_labels, xxhash64("doc_id"), config.max_labels)
    )
    examples = texts.join(broadcast(valid_labels), col("key.doc_id") == col("doc_id"))
    signatures_col = frames.batch_udf(_minhash_signatures, "array<long>")("text").alias(
        "signatures"
    )
    examples = materialize(
        examples.select(struct("key", "toxic", signatures_col).alias("row"))
    )
    for dedup_key in [
        col("row.key.doc_id"),
        *(get("row.signatures", n) for n in range(_NUM_SIGNATURES)),
    ]:
        examples = examples.groupBy("row.toxic", dedup_key).agg(
            F.min("row").alias("row")
        )
    fold_col = pmod(xxhash64("row.signatures"), lit(NUM_FOLDS)).alias("fold")
    return examples.select("row.key", "row.toxic", fold_col)


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute LSH signatures, each a sum of two MinHashes. Near-duplicates usually share one."""
    hashes, offsets = shingles.build_shingle_sets(texts, 5)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(texts), _NUM_SIGNATURES), np.uint64)
    for i in range(2 * _NUM_SIGNATURES):
        hashes = arrays.mix_hashes(hashes)
        signatures[nonempty_rows, i // 2] += np.minimum.reduceat(
            hashes, offsets[nonempty_rows]
        )
    return arrays.to_list_array(
        signatures.ravel().view(np.int64), np.arange(len(texts) + 1) * _NUM_SIGNATURES
    )


def _scan_examples(examples: DataFrame, fold_lexicons: list[Lexicon]) -> DataFrame:
    """Return each example's label, ``length`` in words and out-of-fold segment ``totals``."""
    lexicons_bc = examples.sparkSession.sparkContext.broadcast(fold_lexicons)

    def scan_batch(texts: pa.Array, folds: pa.Array) -> pa.Array:
        fold_results = []
        for fold, lexicon in enumerate(lexicons_bc.value):
            lengths, segments = lexicon.scan(texts.filter(folds.to_numpy() == fold))
            totals = arrays.to_list_array(
                segments.values.field("log_odds"), segments.offsets
            )
            fold_results.append(arrays.to_struct_array(length=lengths, totals=totals))
        return pa.concat_arrays(fold_results).take(
            np.argsort(np.argsort(folds, kind="stable"))
        )

    result_col = frames.batch_udf(scan_batch, "length long, totals array<double>")(
        "text", "fold"
    )
    return frames.with_struct_fields(examples, result_col).select(
        "toxic", "length", "totals"
    )


def _fit_extreme_value_distribution(clean_df: DataFrame) -> ExtremeValueDistribution:
    """Fit the null distribution to the upper half of the segment scores in clean texts.

    Uses quantiles because a single mislabelled text would dominate the mean.
    """
    totals_df = clean_df.select(explode("totals").alias("total"))
    quartiles_col = percentile(F.round("total", 2), [0.5, 0.75])
    num_segments, quartiles = totals_df.agg(count("total"), quartiles_col).first()
    median, upper_quartile = quartiles or (0.0, 0.0)
    num_words = clean_df.agg(F.sum("length")).first()[0] or 0
    excess = num_segments / 2 * (upper_quartile - median) / math.log(2)
    decay = (num_segments / 2 + _THEORY_WEIGHT) / (excess + _THEORY_WEIGHT)
    return ExtremeValueDistribution(
        decay, math.log((num_segments / 2 + 1) / (num_words + 1)) + decay * median
    )


def _fit_calibration_curve(
    scored_df: DataFrame, null_distribution: ExtremeValueDistribution
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the evidence-to-probability curve. Collects two values per example to the driver."""

    def compute_evidence(lengths: pa.Array, totals: pa.ListArray) -> pa.Array:
        rows = totals.value_parent_indices().to_numpy()
        neg_log_p = null_distribution.surprise(
            totals.flatten().to_numpy(), lengths.to_numpy()[rows]
        )
        return pa.array(np.bincount(rows, neg_log_p, len(totals)), pa.float64())

    table = scored_df.select(
        frames.batch_udf(compute_evidence, "double")("length", "totals"), "toxic"
    ).toArrow()
    return fit_isotonic_regression(
        np.append(table[0], [0, _CONCLUSIVE_EVIDENCE]), np.append(table[1], [0, 1])
    )
