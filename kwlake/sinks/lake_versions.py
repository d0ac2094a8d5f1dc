"""A fact lake that is rewritten in versions, each of which readers see whole or not at all.

Readers query one view. A new version's files are written beside those of the
old one, and the view is then replaced in one step, so a reader gets the old or
the new rows, and a run that fails leaves the old ones. Countries that a
version doesn't change stay where they are: the view takes them from the
version before. Files of old versions remain for readers that still scan them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwlake.schemas import FACT_COLUMNS
from kwlake.sinks.lake import PARTITION_COLUMN, append_to_lake, register_lake
from kwlake.streaming.batches import child_names


def _sql_text(value: str) -> str:
    """``value`` as a SQL literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


class VersionedLake:
    """The lake behind the view ``name``; new files go under ``root``."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")

    def register(self, lake_path: str) -> None:
        """Make an existing lake folder the first version."""
        register_lake(self.spark, f"{self.name}_files_0", lake_path)
        self._switch(0, f"SELECT {self._columns()} FROM {self.name}_files_0")

    def version(self) -> int:
        """The number of the version that readers see."""
        return int(self.spark.catalog.getTable(self.name).description)

    def read(self) -> DataFrame:
        """The facts of the current version."""
        return self.spark.table(self.name)

    def replace(self, facts: DataFrame, countries: list[str | None] | None = None) -> None:
        """Put ``facts`` in place of all rows of ``countries`` (None: of the whole lake).

        ``facts`` may be computed from the current version and may have rows of
        other countries, which are added there.
        """
        current = self.version()
        new = current + 1
        path = f"{self.root}/version={new}-{self._attempts(new)}"
        append_to_lake(facts, path)
        register_lake(self.spark, f"{self.name}_files_{new}", path)
        query = f"SELECT {self._columns()} FROM {self.name}_files_{new}"
        if countries is not None:
            named = ", ".join(_sql_text(country) for country in countries if country is not None)
            gone = f"coalesce({PARTITION_COLUMN} IN ({named}), false)" if named else "false"
            if None in countries:
                gone += f" OR {PARTITION_COLUMN} IS NULL"
            query += f" UNION ALL SELECT {self._columns()} FROM {self.name}_version_{current} WHERE NOT ({gone})"
        self._switch(new, query)

    @staticmethod
    def _columns() -> str:
        return ", ".join(f"`{column}`" for column in FACT_COLUMNS)

    def _attempts(self, version: int) -> int:
        """How many folders earlier runs left for this version: those of runs that failed are not used again."""
        return sum(name.startswith(f"version={version}-") for name in child_names(self.spark, self.root))

    def _switch(self, version: int, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}_version_{version} AS {query}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} COMMENT '{version}' AS SELECT * FROM {self.name}_version_{version}")
