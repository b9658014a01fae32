"""Pipeline tests on a small corpus with one case per stage. Toxic text and credentials are fake."""

import random

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, generate_text
from tests.llm.test_packing import assert_packed
from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
LABEL_SCHEMA = "doc_id long, toxic int"


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {n: generate_text(rng, 120) for n in range(100)} | {
        100: None,
        101: "",
        102: generate_text(rng, 20_000),
    }
    toxic_texts = {
        n: f"{generate_text(rng, 50)} grox snurf grox {generate_text(rng, 50)}"
        for n in range(200, 230)
    }
    texts = (
        clean_texts
        | toxic_texts
        | {n: f"{clean_texts[n]}\nShare this page" for n in range(12)}
    )
    texts |= {
        300: "Share this page",
        301: clean_texts[50],
        302: apply_random_edits(rng, clean_texts[3], 1),
    }
    texts |= {303: f'{clean_texts[99][:90]} password = "correct-h0rse"'}
    rows = [
        (n, text, None, f"site {n}", len(text or ""), "own")
        for n, text in texts.items()
    ]
    labels = [(n, int(n in toxic_texts)) for n in texts if n != 200]
    create_df(spark, labels, LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")

    docs = input_df = create_df(spark, [*rows, rows[20]], DOCUMENT_SCHEMA)
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        assert docs.filter("n_chars != length(text) OR score != 'own'").isEmpty()
        ids_before = {row.doc_id for row in docs.collect()}
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        removed_ids.append(ids_before - {row.doc_id for row in docs.collect()})

    assert removed_ids == [set(toxic_texts), {300}, {301, 302}, set(), set()]
    assert_packed(
        docs.collect(),
        clean_texts | {303: f'{clean_texts[99][:90]} password = "<SECRET>"'},
    )


def test_keeps_one_copy_of_article_duplicated_across_sources(spark, tmp_path):
    rng = random.Random(2)
    article = "\n".join(generate_text(rng, 40) for _ in range(3))
    rows = [(n, article, None, f"site {n}", len(article), "own") for n in range(5, 35)]
    docs = create_df(spark, rows, DOCUMENT_SCHEMA)
    for stage in corpus_pipeline.strip_boilerplate, corpus_pipeline.drop_near_copies:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.collect() == rows[:1]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
