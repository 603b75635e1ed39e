"""Jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

import os

import duckdb
import pandas as pd
import pytest

from eventlake.plans import capture, policy, reports

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "eventlake", "plans", "sql")
TABLES = ["listener_events", "app_runs", "conf_entries", "log_file_lines", "storage_listing"]

JOBS = {
    "dedupe_events": capture.dedupe_events,
    "filter_event_types": capture.filter_event_types,
    "close_at_application_end": capture.close_at_application_end,
    "effective_conf": policy.effective_conf,
    "event_kind_counts": reports.event_kind_counts,
    "seq_gap_report": reports.seq_gap_report,
    "duplicate_delivery_report": reports.duplicate_delivery_report,
    "late_arrival_report": reports.late_arrival_report,
    "payload_size_histogram": reports.payload_size_histogram,
    "hourly_active_runs": reports.hourly_active_runs,
    "open_log_report": reports.open_log_report,
    "user_submission_sessions": reports.user_submission_sessions,
    "config_drift_by_app_name": reports.config_drift_by_app_name,
    "bad_event_summary": reports.bad_event_summary,
    "stage_durations": reports.stage_durations,
}


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(df[c]):
            df[c] = df[c].round(6)
    df = df.astype(object).where(df.notna(), None)
    return df.sort_values(list(df.columns), key=_sort_key).reset_index(drop=True)


def _sort_key(column: pd.Series) -> pd.Series:
    return column.map(lambda v: (v is None, str(v)))


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(sf_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return c


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, sf_dir, con, name):
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        sql = f.read()
    got = JOBS[name](spark, sf_dir).toPandas()
    expected = con.sql(sql).df()[list(got.columns)]
    pd.testing.assert_frame_equal(normalized(got), normalized(expected), check_dtype=False)
