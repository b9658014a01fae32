"""Validate the built-in reports on sample tables against SQL, brute force or held-out labels."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import test_bpe, test_minhash, test_packing, test_repeats
from tests.support import assert_matches_sql, assert_rows_equal, data_dir
from tillflow.llm import queries, queries_sql


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    """Return the document texts as a list indexed by ``doc_id``."""
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def sha256_hex(content):
    return sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.boilerplate_lines, queries_sql.WITHOUT_BOILERPLATE),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    ],
    ids=["boilerplate_lines", "nearest_vectors"],
)
def test_report_matches_sql(spark, report, sql):
    assert_matches_sql(report(spark, data_dir("sf0.01")), sql, data_dir("sf0.01"))


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    scores = queries.toxicity_scores(spark, data_dir("sf0.1")).toPandas()
    labels = pq.read_table(f"{data_dir('sf0.1')}/labels.parquet").to_pandas()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(labels)
    true_positives = (holdout.predicted & holdout.toxic).sum()
    assert (
        true_positives >= 0.9 * holdout.toxic.sum()
        and true_positives >= 0.9 * holdout.predicted.sum()
    )


def test_near_duplicate_documents(spark, folder, texts):
    expected = test_minhash.brute_force_near_duplicates(texts, 3, 0.85)
    assert_rows_equal(queries.near_duplicate_documents(spark, folder), expected)


def test_repeated_passages(spark, folder, texts):
    sizes = [len(text.encode()) for text in texts]
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256_hex(kept_bytes),
        )
        for doc_id, spans, kept_bytes in test_repeats.brute_force_repeated_spans(
            enumerate(texts), 50
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, folder), expected)


def test_packed_sequences(spark, folder, texts):
    tokens_by_doc = [
        [*test_packing.library(test_packing.BYTE_LEVEL_TOKENIZER)(text), 1]
        for text in texts
    ]
    sequence_lengths = Counter()
    for piece in queries.packed_sequences(spark, folder).collect():
        expected_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids)
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, tokens_by_doc))
    assert sequence_lengths.total() >= 0.99 * 2048 * (len(sequence_lengths) - 1)


def test_token_round_trip(spark, folder, texts):
    _, reference = test_bpe.loaded("byte_bpe_50k.tiktoken")
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256_hex(" ".join(map(str, token_ids))),
            sha256_hex(texts[doc_id]),
        )
        for doc_id, token_ids in enumerate(map(reference.encode_ordinary, texts))
    ]
    assert_rows_equal(queries.token_round_trip(spark, folder), expected)


def test_secrets_found(spark, folder, texts):
    assignment_pattern = (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    rules = {
        "assign": (assignment_pattern, 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    rows = sorted(queries.secrets_found(spark, folder).collect())
    for row, text in zip(rows, texts, strict=True):
        matches = [
            (kind, *match.span())
            for kind, (pattern, min_length) in rules.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        expected_spans = [
            "{}:{}:{}".format(*span)
            for span in sorted(matches, key=lambda span: span[1])
        ]
        counts = Counter(kind for kind, _, _ in matches)
        assert row[1:5] == (
            *(counts[kind] for kind in rules),
            sha256_hex(",".join(expected_spans)),
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert sum("tagged" in row.spans for row in rows) <= 0.01 * len(rows)


def test_secret_assignment_span_starts_at_keyword(spark, tmp_path):
    # These are fake test credentials.
    expected = {
        f'é😀 my_TOKEN = "{"0a" * 16}"': (1, 0, 1, "assign:6:47,hex:15:47"),
        "apikey:AKIA0123456789AB": (1, 1, 0, "assign:0:23,access:7:23"),
        "password = 1234567": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.secrets_found(spark, str(tmp_path)).collect())
    for row, (*counts, spans) in zip(rows, expected.values(), strict=True):
        assert row[1:5] == (*counts, sha256_hex(spans))


def test_every_embedding_is_reported(spark, folder):
    expected_ids = pq.read_table(f"{folder}/embeddings.parquet")["vec_id"].to_pylist()
    actual = queries.near_duplicate_embeddings(spark, folder).collect()
    assert sorted(row.vec_id for row in actual) == sorted(expected_ids)
