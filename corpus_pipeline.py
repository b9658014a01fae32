"""From raw documents to packed training sequences, in five stages.

Toxic documents are filtered first so that their lines do not affect later counts. Boilerplate is
removed before near-duplicate detection because it makes distinct pages look similar and duplicates
look distinct. Secrets are redacted from the remaining documents just before tokenisation.

Each stage takes the Spark session, the previous stage's full output, and the input table directory.
Every stage except the last preserves the document schema.

Run it as ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, struct

from tillflow.llm import cluster
from tillflow.llm.lines import remove_boilerplate
from tillflow.llm.minhash import MinHashConfig, drop_near_duplicates
from tillflow.llm.packing import pack_documents
from tillflow.llm.queries import (
    DEFAULT_PACKING_CONFIG,
    is_held_out,
    read_table,
    vocabulary_file,
)
from tillflow.llm.secret_scan import fit_tagger, redact_secrets
from tillflow.llm.toxicity import fit_toxicity, score_toxicity
from tillflow.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels in ``sf_dir`` and drop documents scoring 0.5 or higher."""
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    scored_df = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored_df.filter(col("score") < 0.5).select("row.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many sources, and drop documents left blank as a result.

    Content duplicated across many sources is preserved in the first document that contains it.
    """
    nested_df = docs.select(struct("*").alias("row"), "doc_id", "text", "source")
    cleaned_df = remove_boilerplate(nested_df, spare_originals=True)
    cleaned_df = cleaned_df.filter(
        (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    )
    updated_df = cleaned_df.select(
        col("row").withField("text", col("text")).alias("row")
    )
    return _update_char_count(updated_df.select("row.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping each cluster's first document."""
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder."""
    return _update_char_count(redact_secrets(docs, fit_tagger(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack the pieces, with their token IDs, into 2,048-token sequences."""
    pieces_df = pack_documents(
        docs, vocabulary_file("byte_bpe_50k.json"), DEFAULT_PACKING_CONFIG
    )
    return pieces_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", drop_near_copies),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, checkpointing after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cluster.checkpoint_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))


if __name__ == "__main__":
    main()
