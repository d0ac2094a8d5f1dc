"""The lake as a star schema: facts with small keys, and the keywords, documents and locales they stand for.

Loads are numbered. A load first stores the values that no earlier load had,
with keys that go on where the last ones ended, and then its facts. Each of
these tables is complete or absent, and a load that is repeated keeps the tables
it completed. So keys never change, and nothing is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwlake.operators.joins import bounded_broadcast
from kwlake.operators.numbering import number_rows
from kwlake.schemas import FACT_COLUMNS, FACT_SCHEMA
from kwlake.streaming.batches import child_names, path_exists, remove_own_folder

LOCALE_COLUMNS = ["location_code", "language_code", "country_iso_code", "location_type", "language_name", "keywords", "serps", "location_name"]
DIMENSIONS = {"keywords": ["keyword"], "documents": ["file_name"], "locales": LOCALE_COLUMNS}
KEYS = ["main_key", "secondary_key", "document_key", "locale_key"]
_TYPES = {field.name: field.dataType.simpleString() for field in FACT_SCHEMA} | {"keyword": "string"}
_KEPT = [name for name in FACT_COLUMNS if name not in {*LOCALE_COLUMNS, "file_name", "main_keyword", "secondary_keyword"}]


class StarWarehouse:
    """The fact table and its dimensions under ``root``; ``load`` can be the target of a warehouse stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, table: str, load: int) -> str:
        return f"{self.root}/{table}/load={load}"

    def _complete(self, table: str, load: int) -> bool:
        return path_exists(self.spark, f"{self._path(table, load)}/_SUCCESS")

    def _read(self, table: str, schema: str, before: int | None = None) -> DataFrame:
        loads = [int(name.removeprefix("load=")) for name in child_names(self.spark, f"{self.root}/{table}") if name.startswith("load=")]
        paths = [self._path(table, load) for load in sorted(loads) if (before is None or load < before) and self._complete(table, load)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def dimension(self, name: str, before: int | None = None) -> DataFrame:
        """The values of a dimension and their ``key``, as they were before a load or are now."""
        return self._read(name, ", ".join(f"`{column}` {_TYPES[column]}" for column in DIMENSIONS[name]) + ", key bigint", before)

    def _add_values(self, name: str, values: DataFrame, load: int) -> None:
        """Store the values that earlier loads did not have, numbered on from the largest key."""
        if self._complete(name, load):
            return
        columns = DIMENSIONS[name]
        known = self.dimension(name, before=load)
        first = (known.agg(F.max("key").alias("last")).first().last or 0) + 1
        named = known.select(*[F.col(column).alias(f"known_{column}") for column in columns])
        new = values.distinct().join(named, [F.col(column).eqNullSafe(F.col(f"known_{column}")) for column in columns], "left_anti")
        places = f"{self.root}/_numbers/{name}-{load}"
        number_rows(new, columns, "key", places).withColumn("key", F.col("key") + first).write.mode("overwrite").parquet(self._path(name, load))
        remove_own_folder(self.spark, places)

    def _with_key(self, facts: DataFrame, dimension: str, key: str, columns: list[str]) -> DataFrame:
        """``facts`` with the dimension's key in place of ``columns``."""
        values = self.dimension(dimension).select(F.col("key").alias(key), *[F.col(c).alias(f"of_{c}") for c in DIMENSIONS[dimension]])
        if dimension == "locales":
            values = bounded_broadcast(values)
        same = [F.col(c).eqNullSafe(F.col(f"of_{d}")) if dimension != "keywords" else F.col(c) == F.col(f"of_{d}") for c, d in zip(columns, DIMENSIONS[dimension])]
        return facts.join(values, same, "left").drop(*columns, *[f"of_{d}" for d in DIMENSIONS[dimension]])

    def load(self, facts: DataFrame, load: int) -> None:
        """Store the facts of load number ``load``, unless they are already stored."""
        if self._complete("facts", load):
            return
        words = facts.select(F.explode(F.array("main_keyword", "secondary_keyword")).alias("keyword")).filter("keyword IS NOT NULL")
        self._add_values("keywords", words, load)
        self._add_values("documents", facts.select("file_name"), load)
        self._add_values("locales", facts.select(*LOCALE_COLUMNS), load)
        keyed = self._with_key(facts.select(*FACT_COLUMNS), "locales", "locale_key", LOCALE_COLUMNS)
        keyed = self._with_key(keyed, "documents", "document_key", ["file_name"])
        keyed = self._with_key(keyed, "keywords", "main_key", ["main_keyword"])
        keyed = self._with_key(keyed, "keywords", "secondary_key", ["secondary_keyword"])
        keyed.select(*_KEPT, *KEYS).write.mode("overwrite").parquet(self._path("facts", load))

    def facts(self) -> DataFrame:
        """The fact table, with keys in place of the dimension columns."""
        return self._read("facts", ", ".join([*[f"`{name}` {_TYPES[name]}" for name in _KEPT], *[f"{key} bigint" for key in KEYS]]))

    def read(self) -> DataFrame:
        """The facts as the lake has them, and their keys."""

        def named(dimension: str, key: str, *columns: str) -> DataFrame:
            values = self.dimension(dimension).withColumnRenamed("key", key)
            return values.toDF(*columns, key) if columns else values

        facts = self.facts().join(bounded_broadcast(named("locales", "locale_key")), "locale_key", "left")
        facts = facts.join(named("documents", "document_key"), "document_key", "left")
        facts = facts.join(named("keywords", "main_key", "main_keyword"), "main_key", "left")
        facts = facts.join(named("keywords", "secondary_key", "secondary_keyword"), "secondary_key", "left")
        return facts.select(*FACT_COLUMNS, *KEYS)
