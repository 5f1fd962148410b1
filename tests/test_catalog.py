"""Publishing: idempotent creation, quoting, and exact partition values."""

import os

from pyspark.sql import functions as F

from eventlake.catalog import ensure_database, ensure_table, registered_partitions, sync_partitions
from eventlake.sinks.parquet import write_partitioned


def _rows(spark, pairs):
    return spark.createDataFrame(pairs, "batch string, date_partition string").select(
        F.lit("2024-01-01 00:00:00").alias("event_time"),
        F.lit(None).cast("timestamp").alias("timestamp_kst"),
        *[F.lit("x").alias(c) for c in ["event_type", "product_id", "category_id", "category_code", "brand"]],
        F.lit(1.0).alias("price"),
        F.lit("u").alias("user_id"),
        F.lit("s").alias("user_session"),
        "batch",
        "date_partition",
    )


def test_create_twice_and_odd_names(spark, scratch):
    root = os.path.join(scratch, "it's a `root`")
    # Spark allows only letters, digits and '_' in names; a reserved word still needs quoting.
    db, table = "cat_" + os.path.basename(scratch).replace("-", "_"), "select"
    pairs = [("a b+c", "2024/01/16"), ("100%=ok", "2024/01/17"), ("웹로그 [1]", None), ("x.y.z", "2024-01-18")]
    write_partitioned(_rows(spark, pairs), root)
    for _ in range(2):
        ensure_database(spark, db)
        ensure_table(spark, db, table, root)
    ensure_table(spark, db, table, os.path.join(scratch, "elsewhere"))
    location = spark.sql(f"DESCRIBE TABLE EXTENDED `{db.replace('`', '``')}`.`{table.replace('`', '``')}`")
    loc = [r.data_type for r in location.collect() if r.col_name == "Location"][0]
    assert loc.endswith("it's a `root`")
    sync_partitions(spark, db, table)
    got = sorted(((r.batch, r.date_partition) for r in registered_partitions(spark, db, table).collect()), key=repr)
    assert got == sorted(pairs, key=repr)
    back = spark.table(f"`{db.replace('`', '``')}`.`{table.replace('`', '``')}`")
    assert sorted(((r.batch, r.date_partition) for r in back.select("batch", "date_partition").collect()),
                  key=repr) == sorted(pairs, key=repr)
