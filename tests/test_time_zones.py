"""Results are the same whatever the session time zone: dates and hours are UTC by construction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbook.plans import flight_jobs, log_jobs
from tests.conftest import data_root

JOBS = [
    log_jobs.hourly_traffic,
    log_jobs.daily_client_traffic,
    log_jobs.client_sessions,
    log_jobs.browser_share_by_day,
    flight_jobs.airport_busiest_day,
]


def _as_instants(df):
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_answer_in_another_session_time_zone(spark, job):
    d = f"{data_root()}/sf0.01"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _as_instants(job(spark, d))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        elsewhere = _as_instants(job(spark, d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == elsewhere
