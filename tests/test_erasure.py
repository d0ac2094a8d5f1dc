"""Erasing users from stored tables. All names and messages are made up."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kwlake.jobs import intake
from kwlake.operators.intake import last_searched
from kwlake.plans import erasure
from kwlake.session import fresh_folder
from kwlake.sources.tables import read_table
from tests.oracle import assert_matches, normalized

MESSAGES = {
    "ann logged in, ann_b too": "erased logged in, ann_b too",
    "ann-lee and ann": "erased and erased",
    "joann anna éann ann2 (ann)": "joann anna éann ann2 (erased)",
    # The longest name is taken first, wherever it stands.
    "lee.x ann-lee.x leeyx": "erased erased.x leeyx",
    "ann ann\nann": "erased erased\nerased",
    "Ann": "Ann",
    None: None,
}


def test_names_are_replaced_as_whole_words_longest_first(spark):
    rows = spark.createDataFrame([(text,) for text in MESSAGES], "message string")
    cleaned = rows.select("message", erasure.without_names(rows.message, ["ann", "lee.x", "ann-lee"]).alias("cleaned")).collect()
    assert {row.message: row.cleaned for row in cleaned} == MESSAGES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    erased = intake.erase_users(spark, base)
    assert_matches(erased, intake.ERASE_USERS_SQL, base)
    assert normalized(last_searched(erased).collect()) == normalized(last_searched(read_table(spark, base, "keyword_ledger")).collect())


def test_no_file_keeps_the_names_and_a_stopped_run_starts_again(spark, sf, monkeypatch):
    root = fresh_folder(spark, "erasure")
    stores = {name: erasure.StoredTable(spark, f"{root}/{name}") for name in erasure.STORES}
    tables = {name: read_table(spark, sf, name) for name in stores}
    # A made-up message that names the user, whatever the given log holds.
    tables["log_events"] = tables["log_events"].unionByName(tables["log_events"].limit(1).withColumn("message", F.lit("refresh_bot asked for shoes")))
    for name, store in stores.items():
        store.write(tables[name])
    before = {name: store.read().count() for name, store in stores.items()}
    assert [counts[1:] for counts in erasure.erase_users(stores, ["nobody of this name", ""])[0]] == [(0, 0)] * 3

    def stop(rows):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(stores["log_events"], "write", stop)
        with pytest.raises(RuntimeError):
            erasure.erase_users(stores, ["refresh_bot"])
    erasure.erase_users(stores, ["refresh_bot"])
    report, left = erasure.erase_users(stores, ["refresh_bot"])
    assert not left and [counts[1:] for counts in report] == [(0, 0)] * 3
    assert stores["search_requests"].read().count() < before["search_requests"]
    assert all(stores[name].read().count() == before[name] for name in ("keyword_ledger", "log_events"))
    files = glob.glob(f"{root.removeprefix('file:')}/*/*/*.parquet")
    assert files
    for path in files:
        table = pq.read_table(path)
        for column in {"username", "message"} & set(table.column_names):
            assert not any("refresh_bot" in (value or "") for value in table[column].to_pylist())
