"""Every version of each monthly volume, with the fetch months in which it held.

A stored version lists its fetch months, so the volume of each one is known
exactly. A batch adds volumes per fetch month; the largest one counts and
neighbours with equal volumes form a version. That doesn't depend on the order
of batches, and taking a batch again changes nothing.

The table is stored by the year of the volumes. A batch writes the years that it
has volumes for, under a folder of its own, and readers take each year from the
last complete batch; a batch that stops half-way is never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kwlake.functions.text import fetch_month_of
from kwlake.operators.lake_analysis import MONTH_KEY
from kwlake.streaming.batches import child_names, path_exists

SCHEMA = (
    "location_code int, language_code string, secondary_keyword string, year int, month int, "
    "valid_from string, valid_to string, search_volume int, n_fetches bigint, fetch_months array<string>"
)
HISTORY_COLUMNS = [*MONTH_KEY, "valid_from", "valid_to", "search_volume", "n_fetches"]
_YEAR = "volume_year"


def volume_versions(fetched: DataFrame) -> DataFrame:
    """Versions of the volumes in ``fetched``: rows of a month's volume and the ``fetch_month`` that it comes from.

    Several rows may give a volume for one fetch month; the largest counts. The
    windows hold all rows of one volume, so repeated facts are best combined before.
    """
    key = Window.partitionBy(*MONTH_KEY)
    by_volume, order = key.orderBy("fetch_month", F.desc_nulls_last("search_volume")), key.orderBy("fetch_month")
    # A struct tells the first row (no struct before it) from one after a null.
    first = ~F.lag(F.struct("fetch_month")).over(by_volume).eqNullSafe(F.struct("fetch_month"))
    volumes = fetched.withColumn("first", first).filter("first")
    changed = ~F.lag(F.struct("search_volume")).over(order).eqNullSafe(F.struct("search_volume"))
    numbered = volumes.withColumn("changed", changed.cast("int")).withColumn("number", F.sum("changed").over(order))
    numbered = numbered.withColumn("following", F.lead("fetch_month").over(order))
    versions = numbered.groupBy(*MONTH_KEY, "number").agg(
        F.min("fetch_month").alias("valid_from"),
        F.max(F.struct("fetch_month", "following"))["following"].alias("valid_to"),
        F.max("search_volume").alias("search_volume"),
        F.count(F.lit(1)).alias("n_fetches"),
        F.sort_array(F.collect_list("fetch_month")).alias("fetch_months"),
    )
    return versions.select(*HISTORY_COLUMNS, "fetch_months")


class VolumeHistory:
    """The history stored under ``root``; one process extends it at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _batches(self) -> list[int]:
        return sorted(int(name.removeprefix("batch=")) for name in child_names(self.spark, self.root) if name.startswith("batch="))

    def _years(self) -> dict[str, str]:
        """The folder that holds each stored year now."""
        folders = {}
        for batch in self._batches():
            path = f"{self.root}/batch={batch}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                folders |= {name: f"{path}/{name}" for name in child_names(self.spark, path) if name.startswith(f"{_YEAR}=")}
        return folders

    def _stored(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(*folders)

    def read(self) -> DataFrame:
        """One row per version; the newest one of a volume has no ``valid_to``."""
        return self._stored(list(self._years().values())).select(*HISTORY_COLUMNS)

    def extend(self, facts: DataFrame) -> None:
        """Take in the facts of further documents, old or new."""
        added = facts.select(*MONTH_KEY, "search_volume", fetch_month_of("file_name").alias("fetch_month"))
        years = {f"{_YEAR}={'__HIVE_DEFAULT_PARTITION__' if row.year is None else row.year}" for row in added.select("year").distinct().collect()}
        held = self._stored([folder for name, folder in self._years().items() if name in years])
        known = held.select(*MONTH_KEY, "search_volume", F.explode("fetch_months").alias("fetch_month"))
        # Stored volumes are distinct already: only the added facts are combined before all are dealt out by volume.
        combined = added.groupBy(*MONTH_KEY, "fetch_month").agg(F.max("search_volume").alias("search_volume"))
        versions = volume_versions(known.unionByName(combined))
        path = f"{self.root}/batch={max(self._batches(), default=-1) + 1}"
        versions.withColumn(_YEAR, F.col("year")).write.partitionBy(_YEAR).parquet(path)


# The history of all facts, as DuckDB SQL over the lake.
VOLUME_HISTORY_SQL = """
WITH fetched AS (
  SELECT location_code, language_code, secondary_keyword, year, month, regexp_extract(file_name, '([^/]*)/[^/]*$', 1) AS fetch_month, max(search_volume) AS search_volume
  FROM search_facts GROUP BY ALL
), marked AS (
  SELECT *, row_number() OVER w = 1 OR search_volume IS DISTINCT FROM lag(search_volume) OVER w AS starts
  FROM fetched WINDOW w AS (PARTITION BY location_code, language_code, secondary_keyword, year, month ORDER BY fetch_month)
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY location_code, language_code, secondary_keyword, year, month ORDER BY fetch_month) AS number FROM marked
), versions AS (
  SELECT location_code, language_code, secondary_keyword, year, month, number, min(fetch_month) AS valid_from, max(search_volume) AS search_volume, count(*) AS n_fetches
  FROM numbered GROUP BY ALL
)
SELECT location_code, language_code, secondary_keyword, year, month, valid_from,
       lead(valid_from) OVER (PARTITION BY location_code, language_code, secondary_keyword, year, month ORDER BY number) AS valid_to, search_volume, n_fetches
FROM versions
"""
