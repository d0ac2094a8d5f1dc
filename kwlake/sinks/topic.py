"""The fact topic.

With Kafka options the messages go to the broker through Spark's Kafka sink
(the connector must be on the classpath). Without them the topic is a
file-backed message table with Kafka's columns, which is also what the
key-value loaders read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwlake.functions.encoding import message_key, message_value

FACT_TOPIC = "search_facts"


def fact_messages(facts: DataFrame, *more: str) -> DataFrame:
    """One message per fact: key = UTF-8 ``CK``, value = the fact as compact JSON; ``more`` columns stay."""
    return facts.select(message_key("CK").alias("key"), message_value().alias("value"), *more)


def publish(messages: DataFrame, target: str | dict, topic: str = FACT_TOPIC) -> None:
    """Write ``key``/``value`` messages to Kafka (dict of options) or a message table (path)."""
    if isinstance(target, dict):
        messages.select("key", "value").write.format("kafka").options(**target).option("topic", topic).save()
        return
    (
        messages.select("key", "value")
        .withColumn("topic", F.lit(topic))
        .withColumn("timestamp", F.current_timestamp())
        .write.mode("append")
        .parquet(target)
    )
