"""The corpus pipeline on a small table of made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int"


def made_up(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" + rng.choice(["", "", "", ".", "\n"]) for _ in range(words))


def write(spark, folder: str, rows: list, labels: list) -> None:
    sized = [(i, text, "en", source, len(text or "")) for i, text, source in rows]
    spark.createDataFrame(sized, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_from_documents_to_ids(spark, scratch_dir):
    # "zorgle" stands for abuse.
    rows = [(i, made_up(i) + (" zorgle" if i % 4 == 0 else ""), "ab"[i % 2]) for i in range(1, 400)]
    odd = [(1001, rows[0][1], "a"), (1002, None, "a"), (1003, "", None), (None, made_up(777), "b"), (1, rows[0][1], "b"), (1004, made_up(5000, 20_000), "b")]
    write(spark, scratch_dir, rows + odd, [(i, i % 2, int(i % 4 == 0)) for i, _, _ in rows])
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")

    clean = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, scratch_dir).collect()}
    assert {i for i in range(1, 400) if i % 4} <= clean and len([i for i in clean if i and i < 400 and i % 4 == 0]) < 5

    unique = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert unique.columns == docs.columns
    ids = [r.doc_id for r in unique.collect()]
    assert len(ids) == len(set(ids)) and {1, None, 1002, 1004} <= set(ids) and not {1001, 1003} & set(ids)

    encoded = corpus_pipeline.run(spark, scratch_dir).collect()
    assert encoded and {r.doc_id for r in encoded} <= clean
    assert all(len(r.ids) == 4 * r.n_tokens > 8 for r in encoded)


def test_empty_tables(spark, scratch_dir):
    write(spark, scratch_dir, [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


def test_without_labels_nothing_is_toxic(spark, scratch_dir):
    write(spark, scratch_dir, [(1, made_up(1), "a"), (2, None, "a")], [])
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch_dir).count() == 2


def test_columns_of_any_name_are_kept(spark, scratch_dir):
    write(spark, scratch_dir, [(1, made_up(1), "a"), (2, made_up(2), "b")], [])
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name in ("id", "of", "size", "chance", "target", "taken", "repeats_of", "removed_chunks"):
        docs = docs.withColumn(name, F.lit(name))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch_dir)
        assert out.columns == docs.columns and {r.size for r in out.collect()} == {"size"}


def test_the_session_keeps_its_settings(spark, scratch_dir):
    write(spark, scratch_dir, [(1, made_up(1), "a")], [])
    before = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    corpus_pipeline.run(spark, scratch_dir)
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == before
