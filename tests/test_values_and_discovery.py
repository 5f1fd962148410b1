"""Price typing, batch keys, landing-entry rules and header checks."""

import pytest

from eventlake.functions.values import batch_key, parse_price
from eventlake.operators.discovery import discover_files, header_validation, skipped_entries


@pytest.mark.parametrize(
    "text,value",
    [
        ("19.99", 19.99), ("0.00", 0.0), ("-1.00", -1.0), ("+2", 2.0), ("1e3", 1000.0), ("2.5E-1", 0.25),
        (".5", 0.5), ("5.", 5.0), ("12.3456789", 12.3456789),
        ("oops", None), ("N/A", None), ("1,299.00", None), ("", None), (" 1.0", None), ("1.0 ", None),
        ("NaN", None), ("Infinity", None), ("1d", None), ("0x10", None), (None, None),
    ],
)
def test_parse_price(spark, text, value):
    got = spark.createDataFrame([(text,)], "p string").select(parse_price("p")).first()[0]
    assert got == value


@pytest.mark.parametrize(
    "name,key",
    [
        ("2024-Jan.csv", "2024-Jan"),
        ("2024.01.csv", "2024.01"),
        ("2024.01.11.n000.csv", "2024.01.11.n000"),
        ("a b+c.csv", "a b+c"),
        ("web (1).csv", "web (1)"),
        ("x.csv.csv", "x.csv"),
        ("웹로그.csv", "웹로그"),
    ],
)
def test_batch_key(spark, name, key):
    assert spark.createDataFrame([(name,)], "n string").select(batch_key("n")).first()[0] == key


# A made-up landing listing with every kind of entry a load must pick or skip.
LISTING = [
    ("2024-Jan.csv", 10, None),
    ("2024.01.csv", 10, None),
    ("2024.02.csv", 10, None),
    ("a b+c.csv", 10, None),
    ("header-only.csv", 5, None),
    ("empty.csv", 0, "empty"),
    ("x.CSV", 10, "extension"),
    ("x.csv.gz", 10, "extension"),
    ("notes.txt", 10, "extension"),
    ("sub/x.csv", 10, "subdirectory"),
    ("_x.csv", 10, "hidden"),
    (".x.csv", 10, "hidden"),
    ("sub/.y.txt", 0, "subdirectory"),
]


def _listing(spark):
    rows = [(f"/in/{rel}", "/in", rel, rel.split("/")[-1], n) for rel, n, _ in LISTING]
    return spark.createDataFrame(rows, "path string, dir string, rel_path string, file_name string, length bigint")


def test_every_entry_is_picked_or_skipped_once(spark):
    listing = _listing(spark)
    picked = {r.path: r.batch for r in discover_files(listing).collect()}
    skipped = {r.path: r.reason for r in skipped_entries(listing).collect()}
    assert not set(picked) & set(skipped)
    for rel, _, reason in LISTING:
        path = f"/in/{rel}"
        if reason is None:
            assert path in picked
        else:
            assert skipped[path] == reason, rel
    assert picked["/in/2024.01.csv"] != picked["/in/2024.02.csv"]
    assert picked["/in/a b+c.csv"] == "a b+c"


def test_header_checks(spark):
    required = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
    shuffled = "brand,category_id,event_time,user_session,category_code,event_type,user_id,product_id,price"
    extra = "event_time,event_type,product_id,category_id,category_code,ingest_host,brand,price,user_id,user_session"
    lacking = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id"
    rows = [("std", required), ("shuffled", shuffled), ("extra", extra), ("lacking", lacking),
            ("case", required.replace("brand", "Brand")), ("none", None)]
    files = spark.createDataFrame(rows, "path string, header string")
    got = {r.path: (r.missing, r.extra, r.reordered, r.loadable) for r in header_validation(files).collect()}
    assert got["std"] == ([], [], False, True)
    assert got["shuffled"] == ([], [], True, True)
    assert got["extra"] == ([], ["ingest_host"], False, True)
    assert got["lacking"] == (["user_session"], [], False, False)
    assert got["case"] == (["brand"], ["Brand"], False, False)
    assert got["none"][3] is False and len(got["none"][0]) == 9


def test_header_reading_and_fallback(spark, scratch):
    import os

    from eventlake.sources.landing import collect_headers, read_headers, spark_first_lines
    from tests.landing import HEADER, event_line, write_file

    path = write_file(os.path.join(scratch, "h"), "a [1].csv", HEADER, [event_line("2024-01-01 00:00:00")])
    crlf = os.path.join(scratch, "h", "crlf.csv")
    with open(crlf, "wb") as out:
        out.write(b"event_time,brand\r\n2024-01-01 00:00:00,x\r\n")
    files = spark.createDataFrame([("file:" + path,), ("file:" + crlf,), ("file:/no/such/file.csv",)], "path string")
    got = {r.path: (r.header, r.header_error) for r in read_headers(files).collect()}
    assert got["file:" + path] == (HEADER, None)
    assert got["file:" + crlf] == ("event_time,brand", None)
    assert got["file:/no/such/file.csv"][0] is None and got["file:/no/such/file.csv"][1]
    assert spark_first_lines(spark, ["file:" + path]) == {"file:" + path: HEADER}
    ok = spark.createDataFrame([("file:" + path,)], "path string")
    assert collect_headers(spark, ok) == [{"path": "file:" + path, "header": HEADER}]


def test_listing_modes(spark, scratch):
    import os

    from eventlake.operators.discovery import discover_directory
    from eventlake.sources.landing import list_landing
    from tests.landing import HEADER, write_file

    land = os.path.join(scratch, "web")
    for name in ["a.csv", "_h.csv", ".h.csv", "x.CSV", "notes.txt"]:
        write_file(land, name, HEADER, ["1"])
    write_file(os.path.join(land, "archive"), "old.csv", HEADER, ["1"])
    write_file(os.path.join(land, "odd.csv"), "inner.csv", HEADER, ["1"])
    write_file(land, "empty.csv", None, [])
    every = {r.rel_path for r in list_landing(spark, land).collect()}
    assert every == {"a.csv", "x.CSV", "notes.txt", "archive/old.csv", "odd.csv/inner.csv"}
    children = {r.rel_path for r in list_landing(spark, land, csv_children_only=True).collect()}
    assert children == {"a.csv", "odd.csv/inner.csv"}
    assert [r.file_name for r in discover_directory(spark, land).collect()] == ["a.csv"]


@pytest.mark.parametrize("folder, path, expected", [
    ("s3a://bucket/", "s3a://bucket/a.csv", "a.csv"),
    ("s3a://landing/landing", "s3a://landing/landing/a.csv", "a.csv"),
    ("hdfs:///landing//web", "hdfs://name:8020/landing/web/old/a.csv", "old/a.csv"),
    ("/landing/web", "file:/landing/web/a.csv", "a.csv"),
])
def test_path_below_the_landing_folder(spark, folder, path, expected):
    from eventlake.sources.landing import listing_from_files

    files = spark.createDataFrame([(path, 1)], "path string, length long").selectExpr("*", "timestamp_seconds(0) AS modificationTime")
    assert listing_from_files(files, folder).first().rel_path == expected
