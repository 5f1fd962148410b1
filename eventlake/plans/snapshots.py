"""Jobs over stored snapshots of the landing listing, the raw lines, the ledger and reload requests.

A snapshot folder holds Parquet tables:

* ``landing_files``: one row per entry below a landing directory (path, dir,
  rel_path, file_name, length, modified_at, header);
* ``activity_log``: one row per CSV data line (path and the raw field texts);
* ``load_ledger``: completion records (file_name, batch, finished_at);
* ``upload_windows``: the time window that each upload covers (path, window_start);
* ``reload_requests``: operator requests to load a named file again.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Beside
each job is the DuckDB SQL that states the same result over the same tables;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.times import (
    EVENT_TIME_PATTERN,
    day_key,
    day_of_seconds,
    epoch_seconds,
    local_seconds,
    utc_wall_time,
    wall_time_text,
)
from eventlake.functions.values import NUMBER_PATTERN
from eventlake.operators import discovery, ledger, reports
from eventlake.operators.curate import convert_event_times, curate_events, curated_view

WEB_DIR = "/landing/web"

# Parameter sets of local_day_with_parameters: (time zone, day-key pattern).
LOCAL_DAY_PARAMETERS = (
    ("Asia/Seoul", "yyyy/MM/dd"),
    ("Asia/Seoul", "yyyy-MM-dd"),
    ("America/New_York", "yyyy/MM/dd"),
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines table."""
    return read_table(spark, tables_dir, "activity_log")


def selected_files(spark: SparkSession, tables_dir: str, landing_dir: str | None = WEB_DIR) -> DataFrame:
    """Files a load reads, from the stored listing; restricted to one landing directory unless None."""
    listing = read_table(spark, tables_dir, "landing_files")
    if landing_dir is not None:
        listing = listing.where(F.col("dir") == landing_dir)
    return discovery.discover_files(listing)


# ---------------------------------------------------------------- time conversion

def event_time_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct non-null event-time text with epoch_seconds, utc_time, kst_time, kst_date and date_partition."""
    texts = read_lines(spark, tables_dir).select("event_time").where(
        F.col("event_time").isNotNull()
    ).distinct()
    converted = convert_event_times(texts, "event_time")
    return converted.select(
        "event_time",
        "epoch_seconds",
        "utc_time",
        F.col("local_time").alias("kst_time"),
        F.col("local_date").alias("kst_date"),
        "date_partition",
    )


def local_day_with_parameters(spark: SparkSession, tables_dir: str,
                              parameters: tuple[tuple[str, str], ...] = LOCAL_DAY_PARAMETERS) -> DataFrame:
    """Event-time conversion per (zone, fmt): local_time and date_partition of each distinct non-null text.

    The distinct texts are parsed once and each zone's local seconds computed
    once; ``explode`` then makes one row per parameter set carrying only small
    literals, and the texts are rendered from the matching local seconds.
    """
    texts = read_lines(spark, tables_dir).select("event_time").where(F.col("event_time").isNotNull()).distinct()
    zones = sorted({zone for zone, _ in parameters})
    local = texts.withColumn("_epoch", epoch_seconds("event_time")).select(
        "event_time", *[local_seconds("_epoch", zone).alias(f"_local{i}") for i, zone in enumerate(zones)]
    )
    choices = F.array(
        *[
            F.struct(F.lit(k).alias("k"), F.lit(zones.index(zone)).alias("z"), F.lit(zone).alias("zone"),
                     F.lit(fmt).alias("fmt"))
            for k, (zone, fmt) in enumerate(parameters)
        ]
    )
    rows = local.select("*", F.explode(choices).alias("p"))
    seconds = F.col(f"_local{len(zones) - 1}")
    for i in range(len(zones) - 1):
        seconds = F.when(F.col("p.z") == i, F.col(f"_local{i}")).otherwise(seconds)
    with_day = rows.select(
        "p", "event_time", seconds.alias("_seconds"), day_of_seconds(seconds).cast("string").alias("_day")
    )
    date_partition = F.lit(None).cast("string")
    for k, (_, fmt) in enumerate(parameters):
        date_partition = F.when(F.col("p.k") == k, day_key("_day", fmt)).otherwise(date_partition)
    return with_day.select(
        F.col("p.zone").alias("zone"),
        F.col("p.fmt").alias("fmt"),
        "event_time",
        wall_time_text(utc_wall_time("_seconds")).alias("local_time"),
        date_partition.alias("date_partition"),
    )


# ---------------------------------------------------------------- curation

def curate_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line curated to the published row shape, with its path and kst_time text."""
    return curated_view(curate_events(read_lines(spark, tables_dir)))


# ---------------------------------------------------------------- discovery

def discover_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of either landing directory that a load reads, with their batch keys."""
    return selected_files(spark, tables_dir, None).select("path", "dir", "file_name", "batch")


def skipped_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of either landing directory that a load skips, with the reason."""
    return discovery.skipped_entries(read_table(spark, tables_dir, "landing_files"))


def validate_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header check of every selected file of either directory: missing, extra, reordered, loadable."""
    return discovery.header_validation(selected_files(spark, tables_dir, None))


# ---------------------------------------------------------------- ledger

def pending_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected web files that the ledger does not name."""
    return ledger.pending_files(selected_files(spark, tables_dir), read_table(spark, tables_dir, "load_ledger"))


def audit_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recorded name: n_records, last_finished_at, in_landing, edited_after_finish."""
    return ledger.ledger_audit(
        read_table(spark, tables_dir, "load_ledger"), read_table(spark, tables_dir, "landing_files"), WEB_DIR
    )


def resolve_reload_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reload request: target_path, action ('reload', 'load' or 'none') and first_request."""
    return reports.reload_request_resolution(
        read_table(spark, tables_dir, "reload_requests"),
        selected_files(spark, tables_dir),
        read_table(spark, tables_dir, "load_ledger"),
    )


# ---------------------------------------------------------------- reports on selected files

def _curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate_events(read_lines(spark, tables_dir))


def batch_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per selected web file: batch, n_rows, n_untimed, first_day, last_day, n_days."""
    return reports.batch_load_report(_curated(spark, tables_dir), selected_files(spark, tables_dir))


def shared_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that hold rows of two or more batches of the selected web files."""
    return reports.shared_days(_curated(spark, tables_dir), selected_files(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of selected web files that came later than the day their upload starts with, per batch and day."""
    windows = read_table(spark, tables_dir, "upload_windows")
    return reports.late_lines(_curated(spark, tables_dir), selected_files(spark, tables_dir), windows)


def unparsed_time_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of selected web files whose event time cannot be read, per (path, event_time)."""
    return reports.unparsed_time_rows(read_lines(spark, tables_dir), selected_files(spark, tables_dir))


def rejected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per selected web file and column: values present in the text but null when typed."""
    return reports.rejected_values(read_lines(spark, tables_dir), selected_files(spark, tables_dir))


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per local day over the rows of the selected web files."""
    return reports.approx_daily_users(_curated(spark, tables_dir), selected_files(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per selected web file: lines, distinct lines and repeated lines."""
    return reports.duplicate_lines(read_lines(spark, tables_dir), selected_files(spark, tables_dir))


def reupload_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partial re-upload among the selected web files: its lines that repeat the original file."""
    return reports.reupload_overlap(read_lines(spark, tables_dir), selected_files(spark, tables_dir))


def split_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions whose lines arrive in two or more selected web files."""
    return reports.split_sessions(read_lines(spark, tables_dir), selected_files(spark, tables_dir))


# ---------------------------------------------------------------- the same results stated in DuckDB SQL

_P = EVENT_TIME_PATTERN
_N = NUMBER_PATTERN


def duck_time_ctes(source: str, zone: str = "Asia/Seoul") -> str:
    """DuckDB CTEs ``tp``..``tk`` parsing ``source``'s event_time: columns utc (naive UTC) and loc (local wall time)."""
    return f"""
tp AS (
  SELECT *, regexp_full_match(event_time, '{_P}') AS t_ok,
         regexp_extract(event_time, '{_P}', 1) || ' ' || regexp_extract(event_time, '{_P}', 2) AS t_wall,
         regexp_extract(event_time, '{_P}', 3) AS t_zone
  FROM {source}),
tq AS (
  SELECT *, CASE WHEN t_ok THEN try_strptime(t_wall, '%Y-%m-%d %H:%M:%S') END AS t_w,
         CASE WHEN t_zone IN ('', ' UTC', 'Z') THEN 0
              WHEN TRY_CAST(substr(t_zone, 5, 2) AS INT) < 60
                   AND TRY_CAST(substr(t_zone, 2, 2) AS INT) * 60 + TRY_CAST(substr(t_zone, 5, 2) AS INT) <= 18 * 60
              THEN (CASE WHEN substr(t_zone, 1, 1) = '-' THEN -1 ELSE 1 END)
                   * (TRY_CAST(substr(t_zone, 2, 2) AS INT) * 3600 + TRY_CAST(substr(t_zone, 5, 2) AS INT) * 60)
         END AS t_off
  FROM tp),
tu AS (SELECT *, t_w - to_seconds(t_off) AS utc FROM tq),
tk AS (SELECT *, timezone('{zone}', timezone('UTC', utc)) AS loc FROM tu)"""


def duck_price(expr: str) -> str:
    """DuckDB expression typing a price text as curate_events does."""
    return f"CASE WHEN regexp_full_match(nullif({expr}, ''), '{_N}') THEN TRY_CAST({expr} AS DOUBLE) END"


def duck_batch(path_expr: str) -> str:
    return f"regexp_replace(string_split({path_expr}, '/')[-1], '\\.csv$', '')"


DUCK_SELECTED_FILES = f"""
SELECT path, dir, file_name, {duck_batch('path')} AS batch, header FROM landing_files
WHERE NOT contains(rel_path, '/') AND ends_with(file_name, '.csv')
  AND NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND length > 0"""

DUCK_WEB_FILES = f"SELECT * FROM ({DUCK_SELECTED_FILES}) WHERE dir = '{WEB_DIR}'"

EVENT_TIME_CONVERSION_SQL = f"""
WITH src AS (SELECT DISTINCT event_time FROM activity_log WHERE event_time IS NOT NULL),
{duck_time_ctes('src')}
SELECT event_time, CAST(epoch(utc) AS BIGINT) AS epoch_seconds,
       strftime(utc, '%Y-%m-%d %H:%M:%S') AS utc_time,
       strftime(loc, '%Y-%m-%d %H:%M:%S') AS kst_time,
       CAST(loc AS DATE) AS kst_date,
       strftime(loc, '%Y/%m/%d') AS date_partition
FROM tk"""


def _duck_fmt(fmt: str) -> str:
    return fmt.replace("%", "%%").replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d")


LOCAL_DAY_WITH_PARAMETERS_SQL = "\nUNION ALL\n".join(
    f"""(WITH src AS (SELECT DISTINCT event_time FROM activity_log WHERE event_time IS NOT NULL),
{duck_time_ctes('src', zone)}
SELECT '{zone}' AS zone, '{fmt}' AS fmt, event_time,
       strftime(loc, '%Y-%m-%d %H:%M:%S') AS local_time,
       strftime(loc, '{_duck_fmt(fmt)}') AS date_partition
FROM tk)"""
    for zone, fmt in LOCAL_DAY_PARAMETERS
)

DUCK_CURATED = f"""
WITH src AS (SELECT * FROM activity_log),
{duck_time_ctes('src')}
SELECT path, nullif(event_time, '') AS event_time,
       strftime(loc, '%Y-%m-%d %H:%M:%S') AS kst_time,
       nullif(event_type, '') AS event_type, nullif(product_id, '') AS product_id,
       nullif(category_id, '') AS category_id, nullif(category_code, '') AS category_code,
       nullif(brand, '') AS brand, {duck_price('price')} AS price,
       nullif(user_id, '') AS user_id, nullif(user_session, '') AS user_session,
       {duck_batch('path')} AS batch,
       strftime(loc, '%Y/%m/%d') AS date_partition
FROM tk"""

CURATED_ACTIVITY_SQL = DUCK_CURATED

DISCOVERED_FILES_SQL = f"SELECT path, dir, file_name, batch FROM ({DUCK_SELECTED_FILES})"

SKIPPED_ENTRIES_SQL = """
SELECT path, dir, file_name,
       CASE WHEN contains(rel_path, '/') THEN 'subdirectory'
            WHEN NOT ends_with(file_name, '.csv') THEN 'extension'
            WHEN starts_with(file_name, '_') OR starts_with(file_name, '.') THEN 'hidden'
            WHEN NOT length > 0 THEN 'empty' END AS reason
FROM landing_files
WHERE contains(rel_path, '/') OR NOT ends_with(file_name, '.csv')
   OR starts_with(file_name, '_') OR starts_with(file_name, '.') OR NOT length > 0"""

_REQUIRED_LIST = "['event_time', 'event_type', 'product_id', 'category_id', 'category_code', 'brand', 'price', 'user_id', 'user_session']"

HEADER_VALIDATION_SQL = f"""
WITH f AS (SELECT path, coalesce(string_split(header, ','), []) AS names FROM ({DUCK_SELECTED_FILES})),
c AS (SELECT path, names,
             list_filter({_REQUIRED_LIST}, lambda x: NOT list_contains(names, x)) AS missing,
             list_filter(names, lambda x: NOT list_contains({_REQUIRED_LIST}, x)) AS extra,
             list_filter(names, lambda x: list_contains({_REQUIRED_LIST}, x)) AS present
      FROM f)
SELECT path, missing, extra,
       len(missing) = 0 AND present <> {_REQUIRED_LIST} AS reordered,
       len(missing) = 0 AS loadable
FROM c"""

PENDING_FILES_SQL = f"""
SELECT path, file_name, batch FROM ({DUCK_WEB_FILES}) w
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_name = w.file_name)"""

LEDGER_AUDIT_SQL = f"""
WITH r AS (SELECT file_name, count(*) AS n_records, max(finished_at) AS last_finished_at
           FROM load_ledger GROUP BY file_name),
p AS (SELECT rel_path AS file_name, modified_at FROM landing_files WHERE dir = '{WEB_DIR}' AND length > 0)
SELECT r.file_name, r.n_records, r.last_finished_at,
       p.modified_at IS NOT NULL AS in_landing,
       coalesce(p.modified_at > r.last_finished_at, false) AS edited_after_finish
FROM r LEFT JOIN p USING (file_name)"""

RELOAD_REQUEST_RESOLUTION_SQL = f"""
SELECT q.request_id, q.file_name, w.path AS target_path,
       CASE WHEN w.path IS NULL THEN 'none'
            WHEN q.file_name IN (SELECT file_name FROM load_ledger) THEN 'reload'
            ELSE 'load' END AS action,
       row_number() OVER (PARTITION BY q.file_name ORDER BY q.requested_at, q.request_id) = 1 AS first_request
FROM reload_requests q LEFT JOIN ({DUCK_WEB_FILES}) w ON w.file_name = q.file_name"""

BATCH_LOAD_REPORT_SQL = f"""
WITH c AS ({DUCK_CURATED}),
w AS ({DUCK_WEB_FILES})
SELECT w.batch, count(c.path) AS n_rows,
       count(c.path) FILTER (WHERE c.date_partition IS NULL) AS n_untimed,
       min(c.date_partition) AS first_day, max(c.date_partition) AS last_day,
       count(DISTINCT c.date_partition) AS n_days
FROM w LEFT JOIN c ON c.path = w.path
GROUP BY w.path, w.batch"""

SHARED_DAYS_SQL = f"""
WITH c AS ({DUCK_CURATED})
SELECT date_partition, count(DISTINCT batch) AS n_batches, count(*) AS n_rows
FROM c WHERE path IN (SELECT path FROM ({DUCK_WEB_FILES})) AND date_partition IS NOT NULL
GROUP BY date_partition HAVING count(DISTINCT batch) >= 2"""

LATE_LINES_SQL = f"""
WITH c AS ({DUCK_CURATED}), w AS (
  SELECT path, CAST(window_start + INTERVAL 9 HOUR AS DATE) AS first_day FROM upload_windows WHERE window_start IS NOT NULL)
SELECT batch, date_partition,
       CAST(date_diff('day', CAST(strptime(date_partition, '%Y/%m/%d') AS DATE), first_day) AS INTEGER) AS delay_days,
       count(*) AS n_lines
FROM c JOIN w USING (path)
WHERE path IN (SELECT path FROM ({DUCK_WEB_FILES})) AND CAST(strptime(date_partition, '%Y/%m/%d') AS DATE) < first_day
GROUP BY ALL"""

UNPARSED_TIME_ROWS_SQL = f"""
WITH src AS (SELECT path, event_time FROM activity_log
             WHERE path IN (SELECT path FROM ({DUCK_WEB_FILES}))),
{duck_time_ctes('src')}
SELECT path, event_time, count(*) AS n_lines FROM tk WHERE utc IS NULL GROUP BY path, event_time"""

REJECTED_VALUES_SQL = f"""
WITH src AS (SELECT path, event_time, price FROM activity_log
             WHERE path IN (SELECT path FROM ({DUCK_WEB_FILES}))),
{duck_time_ctes('src')},
r AS (SELECT path, 'event_time' AS column_name FROM tk WHERE nullif(event_time, '') IS NOT NULL AND utc IS NULL
      UNION ALL
      SELECT path, 'price' FROM tk WHERE nullif(price, '') IS NOT NULL AND ({duck_price('price')}) IS NULL)
SELECT path, column_name, count(*) AS n_rejected FROM r GROUP BY path, column_name"""

_LINE_FIELDS = """nullif(event_time, '') AS event_time, nullif(event_type, '') AS event_type,
       nullif(product_id, '') AS product_id, nullif(category_id, '') AS category_id,
       nullif(category_code, '') AS category_code, nullif(brand, '') AS brand, nullif(price, '') AS price,
       nullif(user_id, '') AS user_id, nullif(user_session, '') AS user_session,
       nullif(ingest_host, '') AS ingest_host"""

DUPLICATE_LINES_SQL = f"""
WITH w AS ({DUCK_WEB_FILES}),
l AS (SELECT path, {_LINE_FIELDS} FROM activity_log WHERE path IN (SELECT path FROM w)),
g AS (SELECT path, event_time, event_type, product_id, category_id, category_code, brand, price,
             user_id, user_session, ingest_host, count(*) AS n
      FROM l GROUP BY ALL)
SELECT w.file_name, w.batch, coalesce(sum(g.n), 0) AS n_lines, count(g.path) AS n_distinct_lines,
       coalesce(sum(g.n), 0) - count(g.path) AS n_repeated_lines
FROM w LEFT JOIN g ON g.path = w.path GROUP BY w.path, w.file_name, w.batch"""

REUPLOAD_OVERLAP_SQL = f"""
WITH w AS ({DUCK_WEB_FILES}),
r AS (SELECT path, file_name, regexp_extract(file_name, '^(.*) \\(\\d+\\)\\.csv$', 1) || '.csv' AS original_name
      FROM w WHERE regexp_matches(file_name, '^(.*) \\(\\d+\\)\\.csv$')),
o AS (SELECT path AS original_path, file_name AS original_name FROM w
      WHERE file_name IN (SELECT original_name FROM r)),
l AS (SELECT path, {_LINE_FIELDS} FROM activity_log),
rl AS (SELECT r.file_name, r.original_name, l.* EXCLUDE (path) FROM l JOIN r ON l.path = r.path),
ol AS (SELECT DISTINCT o.original_name, l.* EXCLUDE (path) FROM l JOIN o ON l.path = o.original_path),
m AS (SELECT rl.file_name,
             count(*) AS n_lines,
             count(*) FILTER (WHERE EXISTS (
                 SELECT 1 FROM ol WHERE ol.original_name = rl.original_name
                   AND ol.event_time IS NOT DISTINCT FROM rl.event_time AND ol.event_type IS NOT DISTINCT FROM rl.event_type
                   AND ol.product_id IS NOT DISTINCT FROM rl.product_id AND ol.category_id IS NOT DISTINCT FROM rl.category_id
                   AND ol.category_code IS NOT DISTINCT FROM rl.category_code AND ol.brand IS NOT DISTINCT FROM rl.brand
                   AND ol.price IS NOT DISTINCT FROM rl.price AND ol.user_id IS NOT DISTINCT FROM rl.user_id
                   AND ol.user_session IS NOT DISTINCT FROM rl.user_session
                   AND ol.ingest_host IS NOT DISTINCT FROM rl.ingest_host)) AS n_in_original
      FROM rl GROUP BY rl.file_name)
SELECT r.file_name, r.original_name, r.original_name IN (SELECT original_name FROM o) AS original_present,
       coalesce(m.n_lines, 0) AS n_lines, coalesce(m.n_in_original, 0) AS n_in_original
FROM r LEFT JOIN m USING (file_name)"""

SPLIT_SESSIONS_SQL = f"""
WITH w AS ({DUCK_WEB_FILES}),
l AS (SELECT nullif(a.user_session, '') AS user_session, w.batch
      FROM activity_log a JOIN w ON a.path = w.path)
SELECT user_session, count(DISTINCT batch) AS n_batches, count(*) AS n_lines,
       min(batch) AS first_batch, max(batch) AS last_batch
FROM l WHERE user_session IS NOT NULL
GROUP BY user_session HAVING count(DISTINCT batch) >= 2"""
