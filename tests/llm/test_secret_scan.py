"""All credentials in these tests are synthetic."""

import random
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    create_docs_from_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows_equal
from tillflow.llm import crf, secret_examples
from tillflow.llm.secret_scan import (
    TAGGED,
    find_secrets,
    fit_tagger,
    redact_secrets,
    detect_secret_spans,
)

HEX = "0123456789abcdef" * 2


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 20).capitalize()}, {generate_text(rng, 9)}.\n{generate_text(rng, 7)}"
        for _ in range(300)
    ]
    return fit_tagger(
        with_extra_columns(
            create_docs_from_texts(spark, texts + EDGE_CASE_TEXTS), "draw"
        ),
        max_documents=250,
    )


def score_all_paths(emissions, transitions):
    scores = np.column_stack([np.zeros(len(emissions)), emissions])
    return {
        path: scores[range(len(path)), path].sum()
        + sum(transitions[tag_pair] for tag_pair in pairwise((0, *path, 0)))
        for path in product(range(3), repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_the_best_path_of_each_sequence(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 6, 7, 7, 12, 15])
    emissions = rng.normal(-2, 5, (15, 2))
    transitions = rng.normal(0, 1.5, (3, 3))
    tags = crf.Crf(np.zeros((0, 2)), transitions).decode(emissions, offsets)
    for start, end in pairwise(np.unique(offsets)):
        scores = score_all_paths(emissions[start:end], transitions)
        assert tuple(tags[start:end]) == max(scores, key=scores.get)


def test_log_likelihood_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(6, 2))
    transitions = rng.normal(size=(3, 3))
    tags = (0, 1, 2, 0, 1, 2)

    def log_likelihood():
        sequences = [
            (score_all_paths(emissions[span], transitions), tags[span])
            for span in (slice(4), slice(4, 6))
        ]
        return sum(
            scores[path] - np.logaddexp.reduce(list(scores.values()))
            for scores, path in sequences
        )

    gradients = crf.compute_gradients(
        emissions, np.array(tags), np.array([4, 2]), transitions
    )
    for values, gradient in zip((emissions, transitions), gradients):
        for index in np.ndindex(values.shape):
            baseline = log_likelihood()
            values[index] += 1e-7
            assert (log_likelihood() - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'é😀 TOKEN = "{HEX}"', [("assign", 12, 44), ("hex", 12, 44)]),
        ("Api_Key':12345678 passwd=1234567", [("assign", 9, 17)]),
        ("token=secret: abcdefghij", []),
        ("token=token=abcdefgh", [("assign", 6, 20)]),
        ("to\N{KELVIN SIGN}en=abcdefghij secret\t=abcdefghij", []),
        ("xAKIA0123456789AB AKIA0123456789A", [("access", 1, 17)]),
        (f"{HEX[1:]} {HEX.upper()} z{HEX}0z", [("hex", 66, 99)]),
    ],
)
def test_pattern_matches_are_always_reported(tagger, text, expected):
    (spans,) = detect_secret_spans(pa.array([text]), tagger)
    assert [span for span in spans if span[0] != TAGGED] == expected


def test_detects_held_out_credentials_and_ignores_hard_negatives(tagger):
    rng = random.Random(2)
    cases = [
        (
            f"{generate_text(rng, 30)} {prefix}",
            secret,
            f"{suffix} {generate_text(rng, 9)}",
        )
        for prefix, secret, suffix in (
            secret_examples.generate_credential(rng) for _ in range(500)
        )
    ]
    detected_spans = detect_secret_spans(pa.array(map("".join, cases)), tagger)
    exact_matches = [
        (len(prefix), len(prefix + secret)) in {span[1:] for span in spans}
        for (prefix, secret, _), spans in zip(cases, detected_spans)
    ]
    assert np.mean(exact_matches) > 0.9
    negatives = [
        f"{generate_text(rng, 30)} {secret_examples.generate_hard_negative(rng)} {generate_text(rng, 30)}."
        for _ in range(500)
    ]
    assert (
        np.mean(list(map(bool, detect_secret_spans(pa.array(negatives), tagger))))
        < 0.02
    )


def test_detects_unknown_format_at_end_of_long_text(spark, tagger):
    rng = random.Random(3)
    secret = "".join(rng.choices(string.ascii_letters + string.digits, k=70))
    text = f"{generate_text(rng, 200_000)} webhook signature {secret}"
    row = find_secrets(create_docs_from_texts(spark, [text]), tagger).first()
    assert list(map(tuple, row.secrets)) == [(TAGGED, len(text) - 70, len(text))]


def test_redaction_merges_overlaps_and_preserves_edge_case_rows(spark, tagger):
    secret_row = (
        None,
        f'é token = "{HEX}" and postgres://shop:Tr0ub4dor77@db.example.com/shop',
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), secret_row, secret_row]
    docs = with_extra_columns(create_docs_from_rows(spark, rows), "secrets")
    redacted_row = (None, 'é token = "#" and postgres://shop:#@db.example.com/shop')
    expected = [(*row, "secrets") for row in [*rows[:-2], redacted_row, redacted_row]]
    assert_rows_equal(redact_secrets(docs, tagger, "#"), expected)
    assert find_secrets(docs, tagger).filter("size(secrets) = 0").count() == len(
        EDGE_CASE_TEXTS
    )


def test_empty_table(spark):
    docs = create_docs_from_texts(spark, [])
    assert find_secrets(docs, fit_tagger(docs, made_up=50)).collect() == []
