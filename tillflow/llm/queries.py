"""Predefined reports that each run one operator over a full table and summarise the result.

The data directory holds ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Large
outputs such as texts and token ids are reduced to counts and checksums for comparing runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from tillflow.llm import bpe, secret_scan
from tillflow.llm.lines import remove_boilerplate
from tillflow.llm.minhash import MinHashConfig, near_duplicates
from tillflow.llm.nn_descent import near_duplicate_vectors
from tillflow.llm.packing import PackingConfig, pack_documents
from tillflow.llm.repeats import remove_repeats
from tillflow.llm.top_k import quantize, top_k_search
from tillflow.llm.toxicity import fit_toxicity, score_toxicity

DEFAULT_PACKING_CONFIG = PackingConfig(separator=1, capacity=2048)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and find toxic passages, excluding held-out labels from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
        size("passages").alias("n_passages"),
        _format_spans(col("passages"), "start", "end").alias("passages"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 0.85 Jaccard similarity over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, MinHashConfig(shingle_words=3, threshold=0.85))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics on removing 50-byte passages found in earlier documents."""
    docs = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and report the position of each piece."""
    tokenizer_path = vocabulary_file("byte_bpe_50k.json", tokenizer_dir)
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path, DEFAULT_PACKING_CONFIG
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics on removing lines that occur in ten or more sources."""
    return remove_boilerplate(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_removed_lines",
        length("text").alias("n_kept_chars"),
        sha2("text", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label, at 0.98 cosine similarity."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth vector, by quantised inner product."""
    candidates = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k_search(candidates.filter(col("vec_id") % 50 == 0), candidates, k=5)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and checksums of its token ids and decoded text."""
    ranks_path = vocabulary_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    docs = bpe.round_trip(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks_path
    )
    decimal_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return docs.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a checksum of the pattern matches."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    pattern_spans = _format_spans(
        filter_by_kind(*secret_scan.PATTERNS), "kind", "start", "end"
    )
    return secret_scan.find_secrets(
        docs, secret_scan.fit_tagger(docs), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(pattern_spans, 256).alias("base_sha256"),
        _format_spans(col("secrets"), "kind", "start", "end").alias("spans"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's ``fields`` with colons."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[field] for field in fields))
    )
    return array_join(formatted, ",")
