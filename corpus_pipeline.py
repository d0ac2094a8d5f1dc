"""From raw documents to a training mix: reject, deduplicate, decontaminate, mask and mix.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables. Its result is written before the next one starts,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.llm import decontamination, personal_data, quality_rules, simhash, source_mixing
from kwlake.llm.jobs import text_job
from kwlake.llm.storage import stored, unused_name
from kwlake.sources.tables import read_table


@text_job
def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that base and learned quality rules keep."""
    rules = quality_rules.learn_rules(*quality_rules.labelled_features(docs, read_table(spark, sf_dir, "labels")))
    counts, judged = unused_name(docs, "text_counts"), unused_name(docs, "judged")
    return quality_rules.judge_texts(docs, rules, counts=counts, judged=judged).filter(F.col(judged)["kept"]).select(*docs.columns)


@text_job
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, whatever ids its copies have.

    Rows are told apart by a number of their own, so that repeated rows and
    those without an id are copies like others. Of a group, the row with the
    smallest number stays.
    """
    row = unused_name(docs, "row_number")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = simhash.near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"))
    copies = found.filter("doc_id != component_id").select(F.col("doc_id").alias(row))
    return numbered.join(stored(copies, "copies"), row, "left_anti").select(*docs.columns)


@text_job
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    hits = unused_name(docs, "benchmark_hits")
    found = decontamination.find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"), hits)
    return found.filter(F.col(hits)["n_hit"] == 0).select(*docs.columns)


@text_job
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    masked = docs.withColumn("text", personal_data.masked_text("text", personal_data.train_tagger(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@text_job
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the training mix, sources weighed 5, 2, 1, and how many words it takes of each.

    Documents of which it takes none are left out. ``taken`` is above ``size``
    for documents that the mix repeats, and below it where a source's budget ends.
    """
    sized = docs.select("doc_id", "source", source_mixing.word_count("text").alias("size"), F.struct(*docs.columns).alias("document"))
    mixed = source_mixing.mix_sources(stored(sized, "sized-documents")).filter("taken > 0")
    return mixed.select("document.*", *[F.col(name).alias(unused_name(docs, name)) for name in ("size", "source_size", "target", "taken")])


STAGES = [
    ("quality rules", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the last one's result is the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
