"""Physical-plan properties that matter at scale."""

import os

from eventlake.operators.curate import curate_events
from eventlake.plans.ingest import ingest
from eventlake.sources.events import read_raw_events
from tests.landing import HEADER, event_line, write_file


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_stays_in_codegen_without_shuffle_or_python(spark, scratch):
    land = os.path.join(scratch, "land")
    path = write_file(land, "a.csv", HEADER, [event_line("2024-01-01 00:00:00")])
    curated = curate_events(read_raw_events(spark, {"file:" + path: HEADER}))
    plan = plan_text(curated)
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
