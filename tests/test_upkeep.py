"""Lake versions, compaction, locale updates, reconciliation and item repairs."""

import uuid
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kwlake.functions.text import fetch_month_of
from kwlake.jobs import ingest, upkeep
from kwlake.schemas import FACT_SCHEMA
from kwlake.session import fresh_folder
from kwlake.sinks import lake as lake_sink
from kwlake.sinks.lake import append_to_lake, read_lake
from kwlake.sinks.lake_versions import VersionedLake
from kwlake.sources.tables import read_table
from tests.oracle import assert_matches, normalized

JOBS = [
    (upkeep.compact_fact_lake, upkeep.COMPACT_FACT_LAKE_SQL),
    (upkeep.refresh_lake_locales, upkeep.REFRESH_LAKE_LOCALES_SQL),
    (upkeep.repair_key_value_items, upkeep.REPAIR_KEY_VALUE_ITEMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("run", "sql"), JOBS, ids=[run.__name__ for run, _ in JOBS])
def test_jobs_match_sql(spark, data_root, run, sql, folder):
    assert_matches(run(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def fact(country, place, keyword="shoes", **other):
    values = dict.fromkeys(FACT_SCHEMA.names) | {"location_code": place, "language_code": "en", "secondary_keyword": keyword, "location_name": country}
    return tuple((values | other).values())


@pytest.fixture
def lake(spark):
    """A lake of several appends, with repeats, an unknown country and names that need quoting."""
    root = fresh_folder(spark, "test-lake")
    rows = [fact("Norway", 1), fact("Norway", 1), fact("Norway", 1, "Shoes"), fact("Côte d'Ivoire", 2), fact(None, 3), fact(None, 3), fact("back\\slash", 4)]
    for part in (rows[:4], rows[4:], rows[:1]):
        append_to_lake(spark.createDataFrame(part, FACT_SCHEMA), f"{root}/lake")
    lake = VersionedLake(spark, f"lake_{uuid.uuid4().hex[:8]}", f"{root}/versions")
    lake.register(f"{root}/lake")
    return lake


def dimension(spark, *rows):
    names = "location_code int, location_name string, country_iso_code string, location_type string, language_name string, language_code string, keywords int, serps int"
    return spark.createDataFrame([(code, name, "XX", "Country", "English", "en", keywords, 1) for code, name, keywords in rows], names)


def test_compaction_removes_repeats_only(spark, lake):
    reader = lake.read()
    before = reader.collect()
    report = upkeep.compact_lake(lake, fresh_folder(spark, "report"))
    assert {row.location_name: row.n_removed for row in report.collect()} == {"Norway": 2, None: 1, "Côte d'Ivoire": 0, "back\\slash": 0}
    after = lake.read().collect()
    assert len(after) == 5 and set(after) == set(before)
    # Who began to read before still gets the old rows.
    assert normalized(reader.collect()) == normalized(before)
    files = [row.f for row in spark.table(f"{lake.name}_files_1").select(F.col("_metadata.file_path").alias("f")).distinct().collect()]
    assert len(files) == 4
    upkeep.compact_lake(lake, fresh_folder(spark, "report"))
    assert normalized(lake.read().collect()) == normalized(after)


@pytest.mark.parametrize("open_countries", [64, 2])
def test_countries_are_written_without_sorting_all_rows(spark, monkeypatch, open_countries):
    monkeypatch.setattr(lake_sink, "OPEN_COUNTRIES", open_countries)
    setting = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    facts = spark.createDataFrame([fact(country, i) for i in range(3) for country in ("Norway", "Sweden", "", None, "a/b", "Østmark")], FACT_SCHEMA)
    path = fresh_folder(spark, "test-lake")
    append_to_lake(facts, path)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    written = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "WriteFiles" in written and "Sort" not in written
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == setting
    # A folder can't be named by an empty text: such rows are read as null.
    expected = facts.withColumn("location_name", F.expr("nullif(location_name, '')"))
    assert normalized(read_lake(spark, path).collect()) == normalized(expected.collect())


def test_a_failed_rewrite_leaves_the_old_version(spark, lake):
    before = normalized(lake.read().collect())
    broken = lake.read().withColumn("year", F.when(F.col("location_code") == 4, F.raise_error(F.lit("stopped")).cast("int")))
    with pytest.raises(PySparkException):
        lake.replace(broken)
    assert lake.version() == 0 and normalized(lake.read().collect()) == before
    lake.replace(lake.read())
    assert lake.version() == 1 and normalized(lake.read().collect()) == before


def test_only_countries_with_changed_facts_are_written(spark, lake):
    dim = dimension(spark, (1, "Norway", 5), (1, "Norge", 9), (2, "Ivory Coast", 5), (4, "back\\slash", 5))
    old = lake.read().collect()
    # Facts of Norway lack attributes; those of the third place match nothing.
    upkeep.refresh_locales(lake, dim, fresh_folder(spark, "report"))
    rows = lake.read().collect()
    assert sorted((r.location_code, r.location_name or "", r.keywords or 0) for r in rows) == [(1, "Norge", 9)] * 4 + [(2, "Ivory Coast", 5), (3, "", 0), (3, "", 0), (4, "back\\slash", 5)]
    assert len(rows) == len(old)
    # The next change touches one country: the others stay where they are.
    report = upkeep.refresh_locales(lake, dimension(spark, (1, "Norge", 9), (2, "Ivory Coast", 6)), fresh_folder(spark, "report"))
    assert [tuple(row) for row in report.collect()] == [(2, "en", 1)]
    assert spark.table(f"{lake.name}_files_2").count() == 1 and lake.read().count() == len(old)
    assert upkeep.refresh_locales(lake, dimension(spark, (2, "Ivory Coast", 6)), fresh_folder(spark, "report")).count() == 0
    assert lake.version() == 2


def test_documents_are_compared_by_their_keys(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = f"{data_root}/{folder}"
        expected, stored = defaultdict(set), defaultdict(set)
        landed = {"/".join(row) if None not in row else None for row in read_table(spark, base, "responses").select("fetch_month", "object_name").collect()}
        for row in ingest.ingest_responses(spark, base).select("file_name", "CK").distinct().collect():
            expected[row.file_name].add(row.CK)
        facts = read_table(spark, base, "search_facts")
        for row in facts.select(fetch_month_of("file_name").alias("month"), "file_name", "CK").distinct().collect():
            name = None if row.file_name is None else "/".join(row.file_name.split("/")[-2:])
            stored[name] |= {row.CK} - {None}
        found = {row.document: tuple(row)[1:] for row in upkeep.reconcile_lake_with_documents(spark, base).collect()}
        assert found.keys() == landed | stored.keys()
        for name, counts in found.items():
            have, want = stored[name], expected[name]
            assert counts == (name in landed, len(want), len(have), len(want - have), len(have - want))
