"""Compaction and erasure on small made-up landing files, also when a run stops on its way."""

import os
import re
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from eventlake.catalog import table_name
from eventlake.operators.ledger import read_ledger
from eventlake.plans import rewrite
from eventlake.plans.ingest import LoadSettings
from eventlake.plans.rewrite import compact_table, erase_users, find_user_rows
from eventlake.sinks.parquet import read_output
from tests.landing import HEADER, event_line, write_file
from tests.test_load import Site


@pytest.fixture()
def site(spark, scratch):
    """Two batches with several small files a day; user 7 is alone on one day, and some rows have no user or no time."""
    site = Site(spark, scratch)
    days = [f"2024-01-0{d} 0{h}:00:00" for d in (1, 2) for h in range(8)]
    for name in ("a [1]", "b,c"):
        lines = [event_line(t, user=u) for t in days for u in ("7", "07", "8", "")] + [event_line("2024-01-05 00:00:00", user="7")]
        write_file(site.land, f"{name}.csv", HEADER, lines + [event_line("junk", user=u) for u in ("7", "8", "8")])
    site.run(settings=LoadSettings(max_records_per_file=5))
    return site


def rows(site):
    return Counter(tuple(r) for r in site.rows().collect())


def directories(site):
    """Rows of each data file, by folder."""
    found = {}
    for f in site.data_files():
        found.setdefault(os.path.dirname(f), []).append(pq.ParquetFile(f).metadata.num_rows)
    return found


def state(site):
    return [(f, os.path.getmtime(f)) for f in site.data_files()], site.partitions(), read_ledger(site.spark, site.ledger).collect()


def test_compaction_keeps_rows_and_leaves_the_fewest_files(spark, site):
    before, (_, partitions, ledger) = rows(site), state(site)
    assert compact_table(spark, site.root, site.db, site.table, max_rows=10) == 4
    assert rows(site) == before and state(site)[1:] == (partitions, ledger)
    for counts in directories(site).values():
        assert len(counts) == -(-sum(counts) // 10) and max(counts) <= 10
    compact = state(site)
    assert compact_table(spark, site.root, site.db, site.table, max_rows=10) == 0
    assert state(site) == compact
    # A smaller cap splits files again, a larger one joins them.
    compact_table(spark, site.root, site.db, site.table, max_rows=2)
    assert {max(c) for c in directories(site).values()} == {1, 2}
    compact_table(spark, site.root, site.db, site.table)
    assert {len(c) for c in directories(site).values()} == {1} and rows(site) == before
    assert pq.ParquetFile(site.data_files()[0]).metadata.row_group(0).column(0).compression == "SNAPPY"


def test_erasure_touches_only_partitions_with_the_user(spark, site):
    before = rows(site)
    user = {r for r in before if r[8] == "7"}
    found = find_user_rows(spark, site.db, site.table, ["7", "7", "none"])
    assert found.count() == sum(before[r] for r in user)
    untouched, _, ledger = state(site)
    assert erase_users(spark, site.root, site.db, site.table, ["none"]) == 0
    assert state(site)[0] == untouched
    assert erase_users(spark, site.root, site.db, site.table, ["7", "7"]) == 8
    assert rows(site) == Counter({r: n for r, n in before.items() if r not in user})
    assert not any("2024%2F01%2F05" in f for f in os.listdir(os.path.join(site.root, "batch=b,c")))
    assert ("b,c", "2024/01/05") not in site.partitions() and state(site)[2] == ledger
    for path in (site.root, site.root + "_rewrite"):
        assert spark.read.parquet(path).where("user_id = '7'").count() == 0
    assert site.run() == {}


@pytest.mark.parametrize("job", [lambda *a: compact_table(*a, max_rows=10), lambda *a: erase_users(*a, ["7"])], ids=["compact", "erase"])
def test_a_stopped_rewrite_loses_and_doubles_nothing(spark, site, monkeypatch, job):
    arguments = (spark, site.root, site.db, site.table)
    want = rows(site)
    if job(spark, site.root, site.db, site.table) == 8:
        want = Counter({r: n for r, n in want.items() if r[8] != "7"})
    assert rows(site) == want

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    def half_replaced(*args, **kwargs):
        # As when a writer stops between removing old files and moving in new ones.
        shutil.rmtree(next(d for d in directories(site) if "2024%2F01%2F02" in d))
        stop()

    def second_note(*args, done=[]):
        done.append(args[2])
        stop() if len(done) > 1 else note(*args)

    note = rewrite._note
    for name, step in [("_note", stop), ("_note", second_note), ("write_partitioned", stop), ("write_partitioned", half_replaced),
                       ("clear_partitions", stop)]:
        site.run(reload_all=True, settings=LoadSettings(max_records_per_file=5))
        with monkeypatch.context() as patched:
            patched.setattr(rewrite, name, step)
            try:
                job(*arguments)
            except RuntimeError:
                pass
        job(*arguments)
        assert rows(site) == want, (name, step)


def test_a_load_finishes_a_stopped_rewrite_first(spark, site, monkeypatch):
    before = rows(site)

    def half_replaced(*args, **kwargs):
        shutil.rmtree(next(iter(directories(site))))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(rewrite, "write_partitioned", half_replaced)
        with pytest.raises(RuntimeError):
            compact_table(spark, site.root, site.db, site.table)
    write_file(site.land, "new.csv", HEADER, [event_line("2024-01-01 00:00:00")])
    assert site.run() == {"new.csv": 1}
    assert Counter({r: n for r, n in rows(site).items() if r[10] != "new"}) == before


def test_lookup_skips_row_groups(spark, scratch):
    site = Site(spark, scratch)
    for day in range(1, 9):
        users = [f"{u:09}" for u in range(day, 4000, 8)]
        write_file(site.land, f"{day}.csv", HEADER, [event_line(f"2024-01-0{day} 00:00:00", user=u) for u in users])
    site.run()
    found = find_user_rows(spark, site.db, site.table, ["000000012"])
    assert [r.batch for r in found.collect()] == ["4"]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 500
    assert spark.table(table_name(site.db, site.table)).count() == 8 * 500 - 1


def test_emptied_partitions_leave_the_catalog_together(spark, site, monkeypatch):
    """User 7 is alone on one day of both batches; the two days go from the catalog in one statement."""
    statements, sql = [], type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda session, text, *args, **kw: statements.append(text) or sql(session, text, *args, **kw))
    erase_users(spark, site.root, site.db, site.table, ["7"])
    assert len([s for s in statements if " DROP " in s]) == 1
    assert not [p for p in site.partitions() if "2024/01/05" in str(p)]


def test_a_rewrite_opens_only_its_partitions(spark, site):
    """Partitions are chosen among files that were listed once, names with special characters and the null day included."""
    output = read_output(spark, site.root)
    for wanted in ([("a [1]", "2024/01/01"), ("b,c", None)], [("b,c", "2024/01/05")]):
        chosen = output.where(rewrite._of_partitions(wanted))
        assert {tuple(r) for r in chosen.select("batch", "date_partition").distinct().collect()} == set(wanted)
        plan = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        assert re.search(r"PartitionFilters: \[\(?concat_ws", chosen._jdf.queryExecution().explainString(plan))


def test_days_with_few_users_get_small_files(spark, scratch):
    site = Site(spark, scratch)
    write_file(site.land, "few.csv", HEADER, [event_line("2024-01-01 00:00:00", user=str(u)) for u in range(100)])
    site.run()
    [file] = site.data_files()
    assert os.path.getsize(file) < 10_000
