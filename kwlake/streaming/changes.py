"""A feed of what each fact message changed in the key-value table.

Accepted messages are kept, since a late message takes its place among earlier
ones: it can make a change of a message that was none before. Each micro-batch
orders the messages of its keys anew and emits the rows of the feed that are
new or different. A later row replaces an earlier one of the same key and
version. Versions never vanish, as one more message never lowers the number of
changes, so that nothing has to be taken back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from kwlake.operators.serving import checked_messages, distinct_positions
from kwlake.schemas import FACT_SCHEMA, REQUIRED_ITEM_FIELDS
from kwlake.streaming.batches import child_names
from kwlake.streaming.kv import message_stream

ORDER = ["timestamp", "partition", "offset", "topic"]
VALUES = [name for name in REQUIRED_ITEM_FIELDS if name != "CK"]
FEED_COLUMNS = ["CK", "version", "change", "changed_at", "old_volume", "new_volume"]
# The messages of a key with more than this are ordered by several tasks.
MESSAGES_PER_KEY = 10_000
# A batch with this many messages at most has its keys sent to all tasks: about 1 MB.
SMALL_BATCH = 10_000
_MESSAGE_SCHEMA = "CK string, timestamp timestamp, partition int, offset bigint, topic string, " + ", ".join(
    f"{name} {FACT_SCHEMA[name].dataType.simpleString()}" for name in VALUES
) + ", status string"
_FEED_SCHEMA = "CK string, version int, change string, changed_at timestamp, old_volume int, new_volume int"


def _feed(changed: DataFrame, version: Column) -> DataFrame:
    """Feed rows of messages that differ from the values ``before`` them, with the ``batch`` of each message."""
    return changed.select(
        "CK",
        version.cast("int").alias("version"),
        F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change"),
        F.col("timestamp").alias("changed_at"),
        F.col("before.search_volume").alias("old_volume"),
        F.col("search_volume").alias("new_volume"),
        "batch",
    )


def item_changes(accepted: DataFrame) -> DataFrame:
    """One row per accepted message that changed its key's item, numbered within the key.

    All messages of a key are ordered in one task: if they are dealt out by key
    already, they are not shuffled again.
    """
    messages = accepted.withColumn("values", F.struct(*VALUES))
    in_key = Window.partitionBy("CK").orderBy(*ORDER)
    changed = messages.withColumn("before", F.lag("values").over(in_key)).filter(~F.col("before").eqNullSafe(F.col("values")))
    return _feed(changed, F.row_number().over(in_key))


def frequent_item_changes(accepted: DataFrame) -> DataFrame:
    """The same as ``item_changes``, for keys with very many messages.

    Messages are ordered per key and day, and the last values and the number of
    changes are carried from day to day; so no task orders all messages of a key.
    """
    day = [F.col("CK"), F.col("day")]
    messages = accepted.withColumn("day", F.to_date("timestamp")).withColumn("values", F.struct(*VALUES))
    ends = messages.groupBy(*day).agg(F.max(F.struct(*ORDER, "values")).alias("end"))
    ends = ends.withColumn("day_before", F.lag("end.values").over(Window.partitionBy("CK").orderBy("day"))).drop("end")
    in_day = Window.partitionBy(*day).orderBy(*ORDER)
    compared = messages.withColumn("before", F.lag("values").over(in_day)).join(ends, ["CK", "day"])
    compared = compared.withColumn("before", F.coalesce("before", "day_before")).filter(~F.col("before").eqNullSafe(F.col("values")))
    numbered = compared.withColumn("in_day", F.row_number().over(in_day))
    earlier = numbered.groupBy(*day).agg(F.count(F.lit(1)).alias("n"))
    days = Window.partitionBy("CK").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = earlier.withColumn("earlier", F.coalesce(F.sum("n").over(days), F.lit(0))).drop("n")
    return _feed(numbered.join(earlier, ["CK", "day"]), F.col("earlier") + F.col("in_day"))


def frequent_keys(messages: DataFrame) -> list[str]:
    """Keys with over ``MESSAGES_PER_KEY`` messages, if these are a thousandth of all or more."""
    candidates = messages.freqItems(["CK"], 0.001).first()[0]
    counted = messages.filter(F.col("CK").isin(candidates)).groupBy("CK").count()
    return [row.CK for row in counted.filter(F.col("count") > MESSAGES_PER_KEY).collect()]


def _read(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of all batches, or of those before one, with their ``batch``."""
    batches = sorted(int(name.removeprefix("batch=")) for name in child_names(spark, path) if name.startswith("batch="))
    paths = [f"{path}/batch={batch}" for batch in batches if before is None or batch < before]
    schema += ", batch bigint"
    return spark.read.schema(schema).option("basePath", path).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _newest(rows: DataFrame) -> DataFrame:
    columns = [name for name in FEED_COLUMNS if name not in ("CK", "version")]
    newest = rows.groupBy("CK", "version").agg(F.max_by(F.struct(*columns), "batch").alias("row"))
    return newest.select("CK", "version", "row.*")


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The feed as it stands after all corrections."""
    return _newest(_read(spark, f"{root}/feed", _FEED_SCHEMA))


def start_change_stream(spark: SparkSession, topic_path: str | dict, root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow the topic and emit each batch's new and corrected rows under ``<root>/feed/batch=<id>``.

    A batch that runs again replaces its own rows, so no change is emitted twice.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        # Rejected messages are left out on reading: a filter before writing would parse every value twice.
        # Copies are left out there too, as they can also come in different batches.
        checked = checked_messages(batch, distinct=False).select("CK", *ORDER, *VALUES, "status")
        checked.write.mode("overwrite").parquet(f"{root}/messages/batch={batch_id}")
        messages = _read(spark, f"{root}/messages", _MESSAGE_SCHEMA, before=batch_id + 1).filter("status = 'ok'")
        keys = messages.filter(F.col("batch") == batch_id).select("CK")
        if keys.limit(SMALL_BATCH + 1).count() <= SMALL_BATCH:
            messages = messages.join(F.broadcast(keys), "CK", "left_semi")
        frequent = frequent_keys(messages)
        is_frequent = F.col("CK").isin(frequent)
        feed = item_changes(distinct_positions(messages.filter(~is_frequent).repartition("CK"), "CK"))
        # A new message alters the feed only if it is a change itself: one like the message before it leaves all others as they are.
        feed = feed.withColumn("newest", F.max("batch").over(Window.partitionBy("CK"))).filter(F.col("newest") == batch_id).drop("newest")
        if frequent:
            feed = feed.unionByName(frequent_item_changes(distinct_positions(messages.filter(is_frequent))))
        row = F.struct(*FEED_COLUMNS[2:])
        emitted = _newest(_read(spark, f"{root}/feed", _FEED_SCHEMA, before=batch_id)).select("CK", "version", row.alias("emitted"))
        new = feed.join(emitted, ["CK", "version"], "left").filter(~row.eqNullSafe(F.col("emitted"))).select(*FEED_COLUMNS)
        new.write.mode("overwrite").parquet(f"{root}/feed/batch={batch_id}")

    writer = message_stream(spark, topic_path, max_files_per_trigger).writeStream.foreachBatch(emit)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
