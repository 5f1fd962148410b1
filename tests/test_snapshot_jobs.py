"""Each snapshot job equals its DuckDB statement of the same result, at two scales and on the odd tables."""

import pytest

from eventlake.plans import snapshots as s
from tests.compare import assert_same

CASES = [
    (s.event_time_conversion, s.EVENT_TIME_CONVERSION_SQL),
    (s.local_day_with_parameters, s.LOCAL_DAY_WITH_PARAMETERS_SQL),
    (s.curate_activity, s.CURATED_ACTIVITY_SQL),
    (s.discover_landing, s.DISCOVERED_FILES_SQL),
    (s.skipped_landing, s.SKIPPED_ENTRIES_SQL),
    (s.validate_headers, s.HEADER_VALIDATION_SQL),
    (s.pending_landing, s.PENDING_FILES_SQL),
    (s.audit_ledger, s.LEDGER_AUDIT_SQL),
    (s.resolve_reload_requests, s.RELOAD_REQUEST_RESOLUTION_SQL),
    (s.batch_load_report, s.BATCH_LOAD_REPORT_SQL),
    (s.shared_days, s.SHARED_DAYS_SQL),
    (s.late_lines, s.LATE_LINES_SQL),
    (s.unparsed_time_rows, s.UNPARSED_TIME_ROWS_SQL),
    (s.rejected_values, s.REJECTED_VALUES_SQL),
    (s.duplicate_lines, s.DUPLICATE_LINES_SQL),
    (s.reupload_overlap, s.REUPLOAD_OVERLAP_SQL),
    (s.split_sessions, s.SPLIT_SESSIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    tables = data_root / scale
    assert_same(job(spark, str(tables)), sql, tables)
