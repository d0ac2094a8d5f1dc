"""The corpus pipeline: every stage's decisions take effect and clean documents stay."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_made_up_documents(spark, tmp_path):
    dice = random.Random(2)
    prose = lambda n: " ".join("".join(dice.choices("abdeiklmnorstu", k=dice.randint(2, 8))) for _ in range(n))
    leak = prose(30)
    rows = [(i, prose(120), "en", f"s{i % 4}", i) for i in range(60)]
    rows += [(100, rows[3][1], "en", "s0", 0), (101, "too short", "en", "s1", 0), (102, f"{prose(60)} {leak} {prose(20)}", "en", None, 0)]
    # A made-up address.
    rows += [(103, f"{prose(80)} write to jo.doe@mail.example.com {prose(30)}", "en", "s0", 0), (104, None, None, None, None), (None, prose(90), "en", "s3", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).withColumn("judged", F.lit(7)).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(1, 1), (2, 1), (101, 0)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    docs = start = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema == start.schema
        kept[name] = {row.doc_id for row in docs.collect()}
    everything = {row[0] for row in rows}
    assert everything - kept["quality rules"] == {101, 104}
    assert kept["quality rules"] - kept["near-duplicates"] == {100}
    assert kept["near-duplicates"] - kept["benchmark decontamination"] == {102}
    assert kept["personal data"] == kept["benchmark decontamination"]
    masked = docs.filter("doc_id = 103").first()
    assert "write to [email] " in masked.text and masked.n_chars == len(masked.text)
    assert docs.filter("judged != 7").count() == 0

    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*start.columns, "size", "source_size", "target", "taken"]
    texts = {(row.doc_id, row.text, row.lang) for row in docs.collect()}
    taken = {(row.doc_id, row.text, row.lang) for row in mixed.collect()}
    assert taken <= texts and (103, masked.text, "en") in taken
    assert mixed.filter("taken = 0").count() == 0


def test_of_equal_texts_one_stays(spark):
    text = "the same story of some words that was put here again and again"
    other = "another text altogether, which nobody else wrote down before today"
    rows = [(1, text), (1, text), (None, text), (None, text), (2, text), (2, other), (None, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted(row.text for row in kept.collect()) == sorted(["", text, other])


def test_mix_keeps_the_documents_it_takes(spark):
    # The sources' targets are below, at and above their sizes; ids are missing and repeated.
    rows = [(i if i % 7 else None, f"a{i} b c d", "en", "s0" if i < 20 else "s1", i) for i in range(400)]
    rows += [(1, "another text with this id", "de", "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")
    found = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert 0 < len(found) < len(rows)
    assert {tuple(row[:5]) for row in found} <= set(rows) and len({row.text for row in found}) == len(found)
    assert all(row.taken > 0 and row.size_ == len(row.text.split()) for row in found)
    targets = {row.source: row.target for row in found}
    assert {source: sum(row.taken for row in found if row.source == source) for source in targets} == {s: round(t) for s, t in targets.items()}
