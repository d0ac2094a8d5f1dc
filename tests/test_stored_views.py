"""Volume history, star schema and change feed: whatever the batches, stops and repeats, the stored result is the same."""

import datetime as dt
import json
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from kwlake.schemas import FACT_COLUMNS
from kwlake.session import fresh_folder
from kwlake.sinks import star, volume_history
from kwlake.sinks.star import DIMENSIONS, StarWarehouse
from kwlake.sinks.volume_history import VOLUME_HISTORY_SQL, VolumeHistory
from kwlake.sources.tables import read_table
from kwlake.streaming import changes
from kwlake.streaming.kv import MESSAGE_TABLE_SCHEMA
from tests.oracle import assert_matches, normalized


def parts(table, n, *columns):
    number = F.pmod(F.xxhash64(*columns), F.lit(n))
    return [table.filter(number == i) for i in range(n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_does_not_depend_on_batches(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    history = VolumeHistory(spark, fresh_folder(spark, "history"))
    batches = parts(read_table(spark, base, "search_facts"), 3, *FACT_COLUMNS)
    for batch in [*batches, batches[1]]:
        history.extend(batch)
    assert_matches(history.read(), VOLUME_HISTORY_SQL, base)


def test_late_fetches_split_and_join_versions(spark):
    def fetched(**volumes):
        rows = [(1, "en", "k", 2025, 1, volume, f"x/{month.replace('_', '-')[1:]}/d.json") for month, volume in volumes.items()]
        return spark.createDataFrame(rows, "location_code int, language_code string, secondary_keyword string, year int, month int, search_volume int, file_name string")

    history = VolumeHistory(spark, fresh_folder(spark, "history"))
    shown = lambda: [(r.valid_from, r.valid_to, r.search_volume, r.n_fetches) for r in history.read().orderBy("valid_from").collect()]
    history.extend(fetched(m2025_02=10, m2025_04=10))
    assert shown() == [("2025-02", None, 10, 2)]
    history.extend(fetched(m2025_03=None))
    assert shown() == [("2025-02", "2025-03", 10, 1), ("2025-03", "2025-04", None, 1), ("2025-04", None, 10, 1)]
    history.extend(fetched(m2025_03=10))
    assert shown() == [("2025-02", None, 10, 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_keeps_rows_and_keys(spark, data_root, folder, monkeypatch):
    facts = read_table(spark, f"{data_root}/{folder}", "search_facts").select(*FACT_COLUMNS)
    warehouse = StarWarehouse(spark, fresh_folder(spark, "star"))
    first, second = parts(facts, 2, "CK", "file_name")
    warehouse.load(first, 0)
    keys = {name: normalized(warehouse.dimension(name).collect()) for name in DIMENSIONS}

    # The second load stops after its keywords, and is then repeated twice.
    def stop(*args):
        raise RuntimeError("stopped")

    add = StarWarehouse._add_values
    monkeypatch.setattr(star.StarWarehouse, "_add_values", lambda self, name, *args: add(self, name, *args) if name == "keywords" else stop())
    with pytest.raises(RuntimeError):
        warehouse.load(second, 1)
    monkeypatch.undo()
    for _ in range(2):
        warehouse.load(second, 1)

    rows = warehouse.read()
    assert normalized(rows.select(*FACT_COLUMNS).collect()) == normalized(facts.collect())
    assert rows.filter("(main_key <=> secondary_key) != (main_keyword <=> secondary_keyword) OR document_key IS NULL OR locale_key IS NULL").count() == 0
    assert rows.filter("(main_key IS NULL) != (main_keyword IS NULL)").count() == 0
    for name, columns in DIMENSIONS.items():
        table = warehouse.dimension(name)
        assert not keys[name] - normalized(table.collect())
        assert table.count() == table.select("key").distinct().count() == table.select(*columns).distinct().count()


def test_the_largest_volume_of_a_fetch_month_counts_across_batches(spark):
    history = VolumeHistory(spark, fresh_folder(spark, "history"))
    columns = "location_code int, language_code string, secondary_keyword string, year int, month int, search_volume int, file_name string"
    # Fetch month and volume, for a keyword and for facts without one.
    batches = [[("2026-02", 5), ("2026-02", None), ("2026-04", 5)], [("2026-01", None), ("2026-02", 7), ("2026-03", 5)], [("2026-02", 6), ("2026-03", None), ("2026-01", None)]]
    for batch in batches:
        history.extend(spark.createDataFrame([(1, None, keyword, 2025, 1, volume, f"in/{month}/a.json") for month, volume in batch for keyword in ("shoes", None)], columns))
    versions = [("2026-01", "2026-02", None, 1), ("2026-02", "2026-03", 7, 1), ("2026-03", None, 5, 2)]
    expected = [(1, None, keyword, 2025, 1, *version) for version in versions for keyword in ("shoes", None)]
    assert normalized(history.read().collect()) == normalized(expected)


def test_stored_volumes_are_shuffled_once(spark, sf):
    facts = read_table(spark, sf, "search_facts").withColumn("fetch_month", F.lit("2026-01"))
    plan = volume_history.volume_versions(facts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def expected_changes(accepted):
    """Each key's changes, message by message."""
    rows = sorted({tuple(row) for row in accepted.select("CK", *changes.ORDER, "search_volume", *[c for c in changes.VALUES if c != "search_volume"]).collect()})
    feed = []
    for key, messages in groupby(rows, key=lambda row: row[0]):
        before, version = None, 0
        for message in messages:
            if before is None or message[5:] != before[5:]:
                version += 1
                feed.append((key, version, "update" if before else "insert", message[1], before and before[5], message[5]))
            before = message
    return feed


def made_up_messages(*rows):
    """Made-up messages: offset, key, second of arrival and volume."""
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    values = dict.fromkeys(changes.VALUES, "x") | {"location_code": 1, "year": 2026, "month": 1, "hashed_key": 1}
    facts = [(offset, start + dt.timedelta(seconds=second), json.dumps(values | {"CK": key, "search_volume": volume})) for offset, key, second, volume in rows]
    return [(None, text.encode(), "topic", 0, offset, time, 0) for offset, time, text in facts]


def test_change_feed_of_rejected_and_redelivered_messages(spark):
    root = fresh_folder(spark, "changes")
    first, second = made_up_messages((1, "a", 0, 5), (2, "a", 9, 5))
    late, rejected = made_up_messages((3, "a", 5, 7), (4, None, 6, 1))
    for batch in ([rejected], [first, second, first], [late, first]):
        spark.createDataFrame(batch, MESSAGE_TABLE_SCHEMA).write.mode("append").parquet(f"{root}/topic")
        changes.start_change_stream(spark, f"{root}/topic", f"{root}/out", f"{root}/checkpoint").awaitTermination()
    feed = changes.read_changes(spark, f"{root}/out").orderBy("version").collect()
    assert [(row.version, row.change, row.old_volume, row.new_volume) for row in feed] == [(1, "insert", None, 5), (2, "update", 5, 7), (3, "update", 7, 5)]
