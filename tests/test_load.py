"""Load scenarios on small made-up landing directories."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlake.catalog import registered_partitions
from eventlake.operators.curate import published_view
from eventlake.operators.ledger import read_ledger
from eventlake.plans import ingest as ingest_module
from eventlake.plans.ingest import LoadSettings, ingest
from eventlake.sinks.parquet import UnsupportedCodecError
from eventlake.sources.events import MissingColumnsError
from tests.landing import DIRTY_LINES, HEADER, event_line, reorder, write_file


class Site:
    """A landing folder, an output root, a ledger and a table name inside one scratch folder."""

    counter = 0

    def __init__(self, spark, scratch):
        Site.counter += 1
        self.spark = spark
        self.land = os.path.join(scratch, "landing")
        self.root = os.path.join(scratch, "out")
        self.ledger = os.path.join(scratch, "ledger")
        self.db = f"load_test_{os.path.basename(scratch).replace('-', '_')}_{Site.counter}"
        self.table = "events"
        os.makedirs(self.land, exist_ok=True)

    def run(self, **kw):
        return {r.file_name: r.n_rows for r in ingest(self.spark, self.land, self.root, self.ledger, self.db,
                                                       self.table, **kw).collect()}

    def rows(self):
        return published_view(self.spark.table(f"`{self.db}`.`{self.table}`"))

    def partitions(self):
        return sorted(
            ((r.batch, r.date_partition) for r in registered_partitions(self.spark, self.db, self.table).collect()),
            key=lambda p: (p[0], p[1] is None, p[1] or ""),
        )

    def ledger_rows(self):
        return sorted((r.file_name, r.batch) for r in read_ledger(self.spark, self.ledger).collect())

    def data_files(self):
        found = []
        for folder, _, names in os.walk(self.root):
            found += [os.path.join(folder, n) for n in names if n.endswith(".parquet")]
        return sorted(found)


def test_dirty_file_keeps_every_row(spark, scratch):
    site = Site(spark, scratch)
    write_file(site.land, "2024-Jan.csv", HEADER, DIRTY_LINES)
    assert site.run() == {"2024-Jan.csv": 7}
    rows = site.rows().collect()
    days = {}
    for r in rows:
        days[r.date_partition] = days.get(r.date_partition, 0) + 1
    assert days == {"2024/01/31": 3, "2024/02/01": 3, None: 1}
    assert sum(1 for r in rows if r.product_id == "007") == 2
    prices = {r.product_id: r.price for r in rows}
    assert prices["1005"] is None and prices["1006"] is None and prices["1001"] == 19.99
    brands = {r.product_id: r.brand for r in rows}
    assert brands["1003"] == "상표, Inc" and brands["007"] is None
    short = [r for r in rows if r.product_id == "1006"][0]
    assert short.user_id is None and short.kst_time == "2024-01-31 20:00:00"


def test_header_order_and_extra_columns_do_not_matter(spark, scratch):
    site = Site(spark, scratch)
    simple = [line for line in DIRTY_LINES if '"' not in line]
    names = HEADER.split(",")
    shuffled_header, shuffled = reorder(HEADER, simple, names[::-1] + ["ingest_host"])
    write_file(site.land, "a.csv", HEADER, simple)
    write_file(site.land, "b.csv", shuffled_header, shuffled)
    site.run()
    cols = [c for c in site.rows().columns if c != "batch"]
    a = sorted(tuple(r) for r in site.rows().where("batch = 'a'").select(*cols).collect())
    b = sorted(tuple(r) for r in site.rows().where("batch = 'b'").select(*cols).collect())
    assert a == b and len(a) == len(simple)


def test_missing_column_fails_whole_run(spark, scratch):
    site = Site(spark, scratch)
    write_file(site.land, "good.csv", HEADER, [event_line("2024-01-01 00:00:00")])
    write_file(site.land, "bad.csv", HEADER.rsplit(",", 1)[0], ["2024-01-01 00:00:00,view,1,2,c,b,1.0,7"])
    for _ in range(2):
        with pytest.raises(MissingColumnsError):
            site.run()
    assert site.data_files() == []
    assert site.ledger_rows() == []
    assert not spark.catalog.databaseExists(site.db)


def test_empty_directory_writes_nothing(spark, scratch):
    site = Site(spark, scratch)
    write_file(site.land, "notes.txt", None, ["not data"])
    assert site.run() == {}
    assert not os.path.exists(site.root)
    assert not spark.catalog.databaseExists(site.db)


def test_names_header_only_and_decoys(spark, scratch):
    site = Site(spark, scratch)
    write_file(site.land, "2024.01.csv", HEADER, [event_line("2024-01-01 00:00:00")])
    write_file(site.land, "2024.02.csv", HEADER, [event_line("2024-02-01 00:00:00")])
    write_file(site.land, "a b+c [1].csv", HEADER, [event_line("2024-03-01 00:00:00")])
    write_file(site.land, "header-only.csv", HEADER, [])
    write_file(site.land, "empty.csv", None, [])
    for decoy in ["x.CSV", "_x.csv", ".x.csv", "notes.txt"]:
        write_file(site.land, decoy, HEADER, [event_line("2024-04-01 00:00:00")])
    write_file(os.path.join(site.land, "sub"), "x.csv", HEADER, [event_line("2024-04-01 00:00:00")])
    report = site.run()
    assert report == {"2024.01.csv": 1, "2024.02.csv": 1, "a b+c [1].csv": 1, "header-only.csv": 0}
    assert site.ledger_rows() == [
        ("2024.01.csv", "2024.01"), ("2024.02.csv", "2024.02"), ("a b+c [1].csv", "a b+c [1]"),
        ("header-only.csv", "header-only"),
    ]
    assert site.partitions() == [
        ("2024.01", "2024/01/01"), ("2024.02", "2024/02/01"), ("a b+c [1]", "2024/03/01"),
    ]


def test_rerun_edit_and_new_file(spark, scratch):
    site = Site(spark, scratch)
    a = write_file(site.land, "a.csv", HEADER, [event_line("2024-01-16 14:00:00"), event_line("2024-01-15 00:00:00")])
    assert site.run() == {"a.csv": 2}
    files_before = site.data_files()
    assert site.run() == {}
    assert site.data_files() == files_before
    # An edited finished file stays skipped; a new file is loaded alone.
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-20 00:00:00")])
    os.utime(a)
    write_file(site.land, "b.csv", HEADER, [event_line("2024-01-15 16:00:00")])
    assert site.run() == {"b.csv": 1}
    shared = site.rows().where("date_partition = '2024/01/16'").groupBy("batch").count().collect()
    assert sorted((r.batch, r["count"]) for r in shared) == [("a", 1), ("b", 1)]
    assert site.ledger_rows() == [("a.csv", "a"), ("b.csv", "b")]


def test_reload_with_fewer_days_replaces_batch(spark, scratch):
    site = Site(spark, scratch)
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-01 00:00:00"), event_line("2024-01-02 00:00:00")])
    write_file(site.land, "b.csv", HEADER, [event_line("2024-01-02 00:00:00")])
    site.run()
    b_files = [f for f in site.data_files() if "batch=b" in f]
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-02 05:00:00"), event_line("2024-01-02 06:00:00")])
    assert site.run(reload=["a.csv", "missing.csv"]) == {"a.csv": 2}
    assert site.partitions() == [("a", "2024/01/02"), ("b", "2024/01/02")]
    assert not any("date_partition=2024%2F01%2F01" in f for f in site.data_files())
    assert [f for f in site.data_files() if "batch=b" in f] == b_files
    assert site.ledger_rows() == [("a.csv", "a"), ("a.csv", "a"), ("b.csv", "b")]


def test_crash_before_ledger_gives_no_duplicates(spark, scratch, monkeypatch):
    site = Site(spark, scratch)
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-01 00:00:00")] * 3)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before recording")

    monkeypatch.setattr(ingest_module, "record_completed", stop)
    with pytest.raises(RuntimeError):
        site.run()
    monkeypatch.undo()
    assert site.ledger_rows() == []
    assert site.run() == {"a.csv": 3}
    assert site.rows().count() == 3
    assert site.ledger_rows() == [("a.csv", "a")]


def test_catalog_failure_records_nothing(spark, scratch, monkeypatch):
    site = Site(spark, scratch)
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-01 00:00:00")])

    def broken(*args, **kwargs):
        raise RuntimeError("catalog unavailable")

    monkeypatch.setattr(ingest_module, "sync_partitions", broken)
    with pytest.raises(RuntimeError):
        site.run()
    assert site.ledger_rows() == []


def test_drop_table_keeps_files(spark, scratch):
    site = Site(spark, scratch)
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-01 00:00:00")])
    site.run()
    files = site.data_files()
    spark.sql(f"DROP TABLE `{site.db}`.`{site.table}`")
    assert site.data_files() == files and files


def test_row_cap_and_codec(spark, scratch):
    from eventlake.sinks.parquet import write_partitioned

    rows = spark.range(250_001).select(
        F.lit("2024-01-01 00:00:00").alias("event_time"),
        F.lit(None).cast("timestamp").alias("timestamp_kst"),
        *[F.lit("x").alias(c) for c in ["event_type", "product_id", "category_id", "category_code", "brand"]],
        F.lit(1.0).alias("price"),
        F.col("id").cast("string").alias("user_id"),
        F.lit("s").alias("user_session"),
        F.lit("big").alias("batch"),
        F.lit("2024/01/01").alias("date_partition"),
    ).coalesce(1)
    root = os.path.join(scratch, "capped")
    write_partitioned(rows, root)
    sizes = sorted(pq.ParquetFile(os.path.join(d, n)).metadata.num_rows
                   for d, _, names in os.walk(root) for n in names if n.endswith(".parquet"))
    assert sizes == [50_001, 100_000, 100_000]
    for d, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                meta = pq.ParquetFile(os.path.join(d, n)).metadata
                assert meta.row_group(0).column(0).compression == "SNAPPY"
    small = os.path.join(scratch, "small-groups")
    write_partitioned(rows, small, codec="zstd", row_group_bytes=1 << 16)
    groups = [pq.ParquetFile(os.path.join(d, n)).metadata
              for d, _, names in os.walk(small) for n in names if n.endswith(".parquet")]
    assert sum(m.num_rows for m in groups) == 250_001
    assert max(m.num_row_groups for m in groups) > 1
    assert groups[0].row_group(0).column(0).compression == "ZSTD"
    with pytest.raises(UnsupportedCodecError):
        write_partitioned(rows, os.path.join(scratch, "bad"), codec="brotli")


def test_settings_zone_and_format(spark, scratch):
    site = Site(spark, scratch)
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-16 03:00:00")])
    site.run(settings=LoadSettings(zone="America/New_York", fmt="yyyy-MM-dd"))
    assert site.partitions() == [("a", "2024-01-15")]


def test_reload_names_with_quotes_and_braces(spark, scratch):
    site = Site(spark, scratch)
    name = "it's {odd} [1] 웹.csv"
    write_file(site.land, name, HEADER, [event_line("2024-01-01 00:00:00"), event_line("2024-01-02 00:00:00")])
    assert site.run() == {name: 2}
    write_file(site.land, name, HEADER, [event_line("2024-01-02 00:00:00")])
    assert site.run(reload=[name]) == {name: 1}
    assert site.partitions() == [(name[:-4], "2024/01/02")]


def test_load_is_independent_of_session_zone(spark, scratch):
    results = []
    for zone in ["UTC", "Asia/Seoul", "America/New_York"]:
        site = Site(spark, os.path.join(scratch, zone.replace("/", "_")))
        write_file(site.land, "a.csv", HEADER, DIRTY_LINES + [event_line("1988-07-01 14:30:00"),
                                                              event_line("2024-03-10 02:30:00")])
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            site.run()
            results.append(sorted(tuple(r) for r in site.rows().drop("batch").collect()))
        finally:
            spark.conf.unset("spark.sql.session.timeZone")
    assert results[0] == results[1] == results[2]
    days = {r[-1] for r in results[0]}
    assert {"1988/07/02", "2024/03/10", "2024/01/31", "2024/02/01", None} <= days


def test_registering_only_written_partitions(spark, scratch):
    site = Site(spark, scratch)
    written = LoadSettings(partition_sync="written")
    write_file(site.land, "header-only.csv", HEADER, [])
    assert site.run(settings=written) == {"header-only.csv": 0}
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-01 00:00:00"), event_line("2024-01-02 00:00:00"),
                                            "junk,view,1,2,c,b,1.0,7,s"])
    write_file(site.land, "b.csv", HEADER, [event_line("2024-01-02 00:00:00")])
    assert site.run(settings=written) == {"a.csv": 3, "b.csv": 1}
    assert site.partitions() == [("a", "2024/01/01"), ("a", "2024/01/02"), ("a", None), ("b", "2024/01/02")]
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-02 05:00:00")])
    assert site.run(reload=["a.csv"], settings=written) == {"a.csv": 1}
    assert site.partitions() == [("a", "2024/01/02"), ("b", "2024/01/02")]
    assert site.rows().count() == 2
    with pytest.raises(ValueError):
        site.run(reload=["a.csv"], settings=LoadSettings(partition_sync="sometimes"))


def test_inferred_read_types(spark, scratch):
    from eventlake.sources.events import read_inferred

    path = write_file(os.path.join(scratch, "land"), "a.csv", HEADER, DIRTY_LINES)
    df = read_inferred(spark, ["file:" + path])
    types = dict(df.dtypes)
    assert types["event_time"] == "string" and types["price"] == "string"
    assert types["product_id"] == "int" and types["user_id"] == "int" and types["category_id"] == "bigint"
    assert df.count() == len(DIRTY_LINES)
    assert 7 in [r.product_id for r in df.collect()]  # '007' loses its zeros under inference


def test_types_that_inference_would_choose(spark, scratch):
    from eventlake.sources.events import inferred_types

    land = os.path.join(scratch, "land")
    lines = ["007,1,1.5,2024-01-01 10:00:00 UTC,,x", "12,3000000000,2e3, 2024-01-02,,5", ",-4,7,10:00:00,,"]
    one = "file:" + write_file(land, "a.csv", "a,b,c,d,e,f.g", lines)
    none = "file:" + write_file(land, "b.csv", "a", [])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in inferred_types(spark, {one: "a,b,c,d,e,f.g", none: "a"}).collect()}
    assert got == {
        (one, "a"): ("int", 2, 1), (one, "b"): ("bigint", 3, 0), (one, "c"): ("double", 3, 0),
        (one, "d"): ("timestamp", 3, 0), (one, "e"): ("string", 0, 0), (one, "f.g"): ("string", 2, 0),
        (none, "a"): ("string", 0, 0),
    }


def test_command_line(spark, scratch, capsys):
    from eventlake.cli import main

    site = Site(spark, scratch)
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-01 00:00:00")])
    args = ["--input", site.land, "--root", site.root, "--ledger", site.ledger, "--database", site.db,
            "--table", site.table, "--fmt", "yyyy-MM-dd"]
    assert main(args, spark) == 0
    assert capsys.readouterr().out.strip() == "a.csv\ta\t1"
    assert main(args + ["--reload", "a.csv"], spark) == 0
    assert capsys.readouterr().out.strip() == "a.csv\ta\t1"
    assert site.partitions() == [("a", "2024-01-01")]


def test_reload_after_unregistered_write(spark, scratch, monkeypatch):
    site = Site(spark, scratch)
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-01 00:00:00"), event_line("2024-01-02 00:00:00")])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the partition sync")

    monkeypatch.setattr(ingest_module, "sync_partitions", stop)
    with pytest.raises(RuntimeError):
        site.run()
    monkeypatch.undo()
    # The file is edited to lose a day, then named for reload.
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-02 05:00:00")])
    assert site.run(reload=["a.csv"]) == {"a.csv": 1}
    assert site.partitions() == [("a", "2024/01/02")]
    assert not any("2024%2F01%2F01" in f for f in site.data_files())


def test_pending_file_edited_after_interrupted_run(spark, scratch, monkeypatch):
    site = Site(spark, scratch)
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-01 00:00:00"), event_line("2024-01-02 00:00:00")])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before recording")

    monkeypatch.setattr(ingest_module, "record_completed", stop)
    with pytest.raises(RuntimeError):
        site.run()
    monkeypatch.undo()
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-02 05:00:00")])
    assert site.run() == {"a.csv": 1}
    assert site.partitions() == [("a", "2024/01/02")]


def test_command_line_stream(spark, scratch):
    from eventlake.cli import main

    site = Site(spark, scratch)
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-01 00:00:00")] * 2)
    args = ["--input", site.land, "--root", site.root, "--ledger", site.ledger, "--database", site.db,
            "--table", site.table, "--stream", "--checkpoint", os.path.join(scratch, "checkpoint")]
    assert main(args, spark) == 0
    write_file(site.land, "b.csv", HEADER, [event_line("2024-01-02 00:00:00")])
    assert main(args, spark) == 0
    assert site.rows().count() == 3
    assert site.ledger_rows() == [("a.csv", "a"), ("b.csv", "b")]
    with pytest.raises(SystemExit):
        main(args[:-2], spark)


def test_ledger_gains_one_file_per_run(spark, scratch):
    site = Site(spark, scratch)
    for name in ["a.csv", "b.csv", "c.csv"]:
        write_file(site.land, name, HEADER, [event_line("2024-01-01 00:00:00")])
    site.run()
    write_file(site.land, "d.csv", HEADER, [event_line("2024-01-01 00:00:00")])
    site.run()
    parts = [n for n in os.listdir(site.ledger) if n.endswith(".parquet")]
    assert len(parts) == 2
    assert len(site.ledger_rows()) == 4


def test_stopped_reload_is_repaired_by_a_plain_run(spark, scratch, monkeypatch):
    site = Site(spark, scratch)
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-01 00:00:00"), event_line("2024-01-02 00:00:00")])
    site.run()
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-02 05:00:00")])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    for step in ("write_partitioned", "held_partitions", "clear_partitions", "sync_partitions"):
        with monkeypatch.context() as patched:
            patched.setattr(ingest_module, step, stop)
            with pytest.raises(RuntimeError):
                site.run(reload=["a.csv"])
        assert site.run() == {"a.csv": 1}, step
        assert site.partitions() == [("a", "2024/01/02")]
        assert site.run() == {}


def test_reload_in_a_session_with_dynamic_overwrite(spark, scratch):
    site = Site(spark, scratch)
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-01 00:00:00"), event_line("junk")])
    site.run()
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-02 05:00:00")])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        assert site.run(reload=["a.csv"]) == {"a.csv": 1}
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert site.partitions() == [("a", "2024/01/02")]


def test_output_root_elsewhere_than_the_table(spark, scratch):
    from eventlake.catalog import TableLocationError

    site = Site(spark, scratch)
    write_file(site.land, "a.csv", HEADER, [event_line("2024-01-01 00:00:00")])
    site.run()
    write_file(site.land, "b.csv", HEADER, [event_line("2024-01-01 00:00:00")])
    right, site.root = site.root, site.root + "-elsewhere"
    with pytest.raises(TableLocationError):
        site.run()
    site.root = right
    assert site.run() == {"b.csv": 1}


def test_file_of_an_export_tool(spark, scratch):
    site = Site(spark, scratch)
    names = HEADER.split(",")
    values = event_line("2024-01-01 00:00:00").split(",")
    quote = lambda fields: ",".join(f'"{x}"' if x else "" for x in fields)
    text = "\ufeff" + quote([*names, "host, ingest"]) + "\r\n" + quote([*values, "n1"]) + "\r\n"
    with open(f"{site.land.removeprefix('file:')}/a.csv", "w", encoding="utf-8", newline="") as file:
        file.write(text)
    write_file(site.land, "b.csv", HEADER, [event_line("2024-01-01 00:00:00")])
    assert site.run() == {"a.csv": 1, "b.csv": 1}
    rows = [tuple(r) for r in spark.table(f"`{site.db}`.`{site.table}`").drop("batch").collect()]
    assert rows[0] == rows[1]
