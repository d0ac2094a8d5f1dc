"""The text and web operators applied to a folder of tables.

Each job takes the session and the folder, works on whole tables and returns
one row per document or page.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.jobs import job
from kwlake.llm import conversation_repair, decontamination, page_text, periodic_runs, personal_data, quality_classifier, quality_rules, repeated_passages, simhash, source_mixing, token_counts, url_filter, warc
from kwlake.llm.storage import stored
from kwlake.session import fresh_folder
from kwlake.sources.tables import read_table

# Texts that a Python worker gets at a time; long texts would make larger batches heavy.
TEXTS_AT_A_TIME = "1000"
# Of the texts with this remainder, labels are never learned.
HELD_OUT_REMAINDER = 2
PREDICT_GOOD_FROM = 0.7
# Page ids stand for the seconds of a hundred years.
ID_SECONDS = 100 * 365 * 24 * 3600
# Texts with more tokens don't fit a model's window.
TOKEN_LIMIT = 512
URL_RULES = (
    url_filter.UrlRule("net", "/", "block"),
    url_filter.UrlRule("example.net", "/en/", "allow"),
    url_filter.UrlRule("example.com", "/de/", "block"),
    url_filter.UrlRule("org", "/fr/", "allow"),
)


def text_job(fn):
    """A job whose Python workers get small batches."""

    @functools.wraps(fn)
    def run(spark: SparkSession, *args) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_A_TIME)
        return job(fn)(spark, *args)

    return run


@text_job
def judge_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's counts and whether base and learned rules keep it."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(*quality_rules.labelled_features(documents, read_table(spark, base_dir, "labels")))
    counts, judged = F.col("text_counts"), F.col("judged")
    return quality_rules.judge_texts(documents, rules).select(
        "doc_id",
        *[counts[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        judged["base_failed"].alias("base_failed"),
        judged["kept"].alias("kept"),
        judged["rule"].alias("rejected_by_rule"),
    )


@text_job
def score_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality score, learned from labels outside the held-out quarter."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == HELD_OUT_REMAINDER, F.lit(False))
    documents = read_table(spark, base_dir, "documents")
    measured = stored(documents.select("doc_id", quality_classifier.text_statistics("text").alias("statistics")), "text-statistics")
    labels = read_table(spark, base_dir, "labels").filter(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.avg("quality").alias("label"))
    score = quality_classifier.fit_classifier(measured.filter(~held_out).join(labels, "doc_id"))
    return measured.select("doc_id", held_out.alias("held_out"), score("statistics").alias("score")).withColumn(
        "predicted", (F.col("score") >= PREDICT_GOOD_FROM).cast("int")
    )


@text_job
def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


@text_job
def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_text(documents, read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "benchmark_hits.*").withColumn("contaminated", F.col("n_hit") > 0)


@text_job
def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that a mix of the sources by weight 5, 2, 1 takes of each document."""
    documents = read_table(spark, base_dir, "documents")
    mixed = source_mixing.mix_sources(stored(documents.select("doc_id", "source", source_mixing.word_count("text").alias("size")), "document-sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


@text_job
def extract_page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page's main text."""
    return page_text.main_text(read_table(spark, base_dir, "pages"))


@text_job
def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the captures read back, in order of URL and time.

    Pages carry no capture time; their ids, which follow the crawl, stand for
    seconds, and begin anew after a hundred years of them.
    """
    path = fresh_folder(spark, "archives")
    warc.write_archives(read_table(spark, base_dir, "pages"), path, F.timestamp_seconds(F.pmod(F.coalesce("page_id", F.lit(0)), F.lit(ID_SECONDS))))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
    return warc.capture_history(spark, path).select(*columns)


@text_job
def judge_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or else by the character models."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    judged = F.col("judged")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", *[judged[n].alias(n) for n in ("host", "path", "rule", "verdict", "score")])


@text_job
def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document has e-mail and IP addresses, card and phone numbers."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = personal_data.personal_spans("text", personal_data.train_tagger(documents))
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found.*")


@text_job
def find_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where documents share passages of 50 words or more."""
    return repeated_passages.repeated_passages(read_table(spark, base_dir, "documents"))


@text_job
def count_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tokens each document has, and whether they are more than ``TOKEN_LIMIT``."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    tokens = token_counts.token_count("text", documents, token_counts.byte_level_tokenizer())
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Each document's periodic runs: how many, the longest, and digests of them all and of the collapsed text.

    Of equally long runs the first counts, then that of the smallest period.
    ``runs_sha256`` is of one line ``start,length,period`` for each run.
    """
    runs, collapsed = F.col("found.runs"), F.col("found.collapsed")
    longest = F.get(F.array_sort(F.transform(runs, lambda r: F.struct((-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period")))), 0)
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return documents.select("doc_id", periodic_runs.periodic_runs("text").alias("found")).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        longest["start"].alias("start"),
        (-longest["shortness"]).alias("length"),
        longest["period"].alias("period"),
        F.floor(-1000 * longest["shortness"] / longest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(collapsed, 256).alias("collapsed_sha256"),
    )


def repair_summary(turns: DataFrame) -> DataFrame:
    """Each conversation's faults, its cheapest repair, and the digest of its repaired turns."""
    repairs = stored(conversation_repair.find_repairs(turns), "conversation-repairs")
    digests = conversation_repair.conversation_digests(conversation_repair.apply_repairs(turns, repairs))
    digests = digests.select(F.col("conv_id").alias("digest_of"), F.col("sha256"))
    joined = repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("digest_of")), "left")
    return joined.select(*repairs.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
