import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    apply_random_edits,
    create_docs_from_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df
from tillflow.llm.lexicon import TrainingConfig
from tillflow.llm.segments import (
    ExtremeValueDistribution,
    find_maximal_segments,
    fit_isotonic_regression,
)
from tillflow.llm.toxicity import fit_toxicity, score_toxicity

# Made-up insults for the tests.
INSULTS = ["grox", "Blärg", "snurf"]
LABEL_SCHEMA = "doc_id long, toxic int"


def reference_maximal_segments(scores, offset=0):
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides."""
    spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    a, b = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[a:b]) <= 0:
        return []
    return [
        *reference_maximal_segments(scores[:a], offset),
        (offset + a, offset + b - 1),
        *reference_maximal_segments(scores[b:], offset + b),
    ]


def generate_toxic_text(rng):
    return f" {generate_text(rng, 3)} ".join(rng.choices(INSULTS, k=4))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 40)} {generate_toxic_text(rng) if n % 5 == 0 else ''} {generate_text(rng, 40)}"
        for n in range(400)
    ]
    for n in range(1, 400, 40):
        texts[n] += f" {rng.choice(INSULTS)} {generate_text(rng, 300)}"
    for n in range(0, 400, 10):
        texts[n] += f" wumpf{n}"
    duplicated_text = f"{generate_text(rng, 150)} teapot {generate_toxic_text(rng)}"
    texts += [apply_random_edits(rng, duplicated_text, 1) for _ in range(60)]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(len(texts))]
    labels += [(0, 1), (5, 0), (1, None), (None, 1), (9999, 1)]
    docs = create_docs_from_rows(
        spark, [*enumerate(texts), (0, texts[0]), (None, None)]
    )
    return fit_toxicity(
        with_extra_columns(docs, "toxic", "key"),
        with_extra_columns(create_df(spark, labels, LABEL_SCHEMA), "text"),
    )


@given(st.lists(st.integers(-4, 4), max_size=16))
def test_maximal_segments_match_reference(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[first], positive_indices[last]) for first, last in segments
    ] == reference_maximal_segments(scores)


def test_same_score_has_lower_surprisal_in_longer_text():
    distribution = ExtremeValueDistribution(decay=1.0, log_density=0.0)
    short_text, long_text, high_score = distribution.surprise(
        np.array([5.0, 5.0, 1e4]), np.array([10, 1000, 1])
    )
    assert np.exp(-short_text) == pytest.approx(1 - np.exp(-10 * np.exp(-5)))
    assert 0 <= long_text < 0.01 and high_score == pytest.approx(1e4)


def test_isotonic_regression_pools_adjacent_violators():
    knots = fit_isotonic_regression(
        np.array([0, 0, 1, 2, 3, 4]), np.array([0, 0, 1, 0, 1, 1])
    )
    assert np.interp([0, 1, 2, 2.5, 9], *knots).tolist() == [0, 0.5, 0.5, 0.75, 1]


def test_detects_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(2)
    first, second = (
        f"{generate_toxic_text(rng)} {generate_toxic_text(rng)}" for _ in range(2)
    )
    text = f"😀 “{first}” {generate_text(rng, 100_000)} {second.upper()}!"
    row = score_toxicity(create_docs_from_texts(spark, [text]), model).first()
    assert [text[span.start : span.end] for span in row.passages] == [
        first,
        second.upper(),
    ]
    assert row.score > 0.9


def test_flags_toxic_variants_but_not_isolated_insults_or_benign_words_from_duplicates(
    spark, model
):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 900)} grox",
        "teapot teapot teapot",
        "wumpfest wumpfer, wumpfing wumpfs",
    ]
    rows = (
        score_toxicity(create_docs_from_texts(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= 0.5 for row in rows] == [False, False, True]


def test_edge_case_rows_get_minimum_score(spark, model):
    docs = create_docs_from_rows(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    )
    rows = score_toxicity(with_extra_columns(docs, "score", "_record"), model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert all(
        0 <= row.score < 0.1 and (row.evidence, row.passages) == (0, []) for row in rows
    )
    assert score_toxicity(create_docs_from_texts(spark, []), model).collect() == []


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_score_is_zero_without_toxic_training_examples(spark, texts):
    labels = create_df(spark, [(n, 0) for n in range(len(texts))], LABEL_SCHEMA)
    model = fit_toxicity(
        create_docs_from_texts(spark, texts), labels, TrainingConfig(max_labels=6)
    )
    assert (
        score_toxicity(create_docs_from_texts(spark, ["grox"]), model).first().score
        == 0
    )
