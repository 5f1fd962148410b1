"""Taking over made-up output of the earlier load."""

import os

import pytest
from pyspark.sql import functions as F

from eventlake.plans import migrate
from eventlake.plans.migrate import OLD_SCHEMA, migrate_old_output
from tests.landing import HEADER, event_line, write_file
from tests.test_load import Site


def test_old_folders_are_published_once(spark, scratch, monkeypatch):
    site, old = Site(spark, scratch), os.path.join(scratch, "old")
    rows = spark.createDataFrame(
        [(None, "view", 7, 2, None, "x", "1,5", 8, "s", None), (None, "cart", None, 2, "a.b", "", "12.50", 8, "s", "2024/01/02")],
        OLD_SCHEMA + ", date_partition string").withColumn("timestamp_kst", F.timestamp_seconds(F.lit(0)))
    for folder in ("a +b", "2024", "no marker"):
        rows.write.partitionBy("date_partition").parquet(f"{old}/{folder}")
    for name in ("a +b.csv", "2024.01.csv", "2024.02.csv", "header only.csv"):
        open(f"{old}/{name}_SUCCESS", "w").close()
    before = sorted((d, *n) for d, _, n in os.walk(old))

    def stop(*args):
        raise RuntimeError("stopped")

    arguments = (spark, old, site.root, site.ledger, site.db, site.table)
    with monkeypatch.context() as patched:
        patched.setattr(migrate, "record_completed", stop)
        with pytest.raises(RuntimeError):
            migrate_old_output(*arguments)
    taken = [("a +b.csv", "a +b"), ("header only.csv", "header only")]
    assert sorted(map(tuple, migrate_old_output(*arguments).collect())) == taken == site.ledger_rows()
    got = {(r.event_time, r.kst_time, r.product_id, r.price, r.user_id, r.batch, r.date_partition) for r in site.rows().collect()}
    time = "1970-01-01 00:00:00"
    assert got == {(None, time, "7", None, "8", "a +b", None), (None, time, None, 12.5, "8", "a +b", "2024/01/02")}
    assert migrate_old_output(*arguments).count() == 0 and site.rows().count() == 2
    assert sorted((d, *n) for d, _, n in os.walk(old)) == before
    # Files of the shared folder are still to be loaded.
    for name in ("a +b.csv", "2024.01.csv"):
        write_file(site.land, name, HEADER, [event_line("2024-01-01 00:00:00")])
    assert site.run() == {"2024.01.csv": 1}


def test_old_rows_are_not_shuffled(spark, scratch):
    """A folder's rows stay in the tasks that read them, however large it is."""
    spark.createDataFrame([], OLD_SCHEMA).write.parquet(f"{scratch}/old/a")
    files = spark.createDataFrame([("a", "a")], "folder string, batch string")
    plan = migrate._old_rows(spark, f"{scratch}/old", files, ["a"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
