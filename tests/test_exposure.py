"""Open views and exposure, compared with a count of every single second."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from adpulse.operators.intervals import most_open, open_time
from adpulse.plans import exposure
from adpulse.plans import oracle_sql as osql
from tables import assert_same_rows, duck

DDL = "campaign_id int, start_timestamp timestamp, end_timestamp timestamp"
NOON = dt.datetime(2026, 3, 2, 12)


def _random_views(n, seed):
    """Made-up views around a change of hour: some touch, some have no or negative length, one campaign has most."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        start = rng.randrange(-5000, 5000) + rng.choice([0, 0.9])
        length = rng.choice([0, -5, 1, 30, 59, 60, 61, 1800, rng.randrange(1, 4000)])
        rows.append((rng.choice([1, 1, 1, 2, 3]), NOON + dt.timedelta(seconds=start), NOON + dt.timedelta(seconds=start + length)))
    return [*rows, (4, NOON, NOON)]


def _seconds(rows):
    cut = [(c, *[int(t.replace(tzinfo=dt.timezone.utc).timestamp()) for t in (a, b)]) for c, a, b in rows]
    return [(c, second) for c, a, b in cut for second in range(a, b)]


def test_most_open_equals_a_count_of_seconds(spark):
    rows = _random_views(400, 5)
    open_at = Counter(_seconds(rows))
    want = {}
    for (campaign, second), n in sorted(open_at.items()):
        if n > want.get(campaign, (0, 0))[0]:
            want[campaign] = (n, second)
    got = {r["campaign_id"]: (r["peak"], r["peak_second"]) for r in most_open(spark.createDataFrame(rows, DDL), "campaign_id").collect()}
    assert got == want


def test_open_time_equals_a_count_of_seconds(spark):
    rows = _random_views(400, 6)
    want = Counter((campaign, second // 60 * 60) for campaign, second in _seconds(rows))
    got = open_time(spark.createDataFrame(rows, DDL), ["campaign_id"]).withColumn("at", F.unix_seconds("window_start")).collect()
    assert {(r["campaign_id"], r["at"]): r["exposure_s"] for r in got} == want
    assert all(r["open_views"] <= r["exposure_s"] <= 60 * r["open_views"] for r in got)


def test_views_that_do_not_count_are_stored_apart(spark, tmp_path):
    lengths = [-1, 0, 1, 1800, 1801]
    rows = [(n, NOON, NOON + dt.timedelta(seconds=n)) for n in lengths]
    exposure.write_exposure_views(spark.createDataFrame(rows, DDL), str(tmp_path / "views"))
    kept = {r["view_duration"]: r["counted"] == "true" for r in spark.read.parquet(str(tmp_path / "views")).collect()}
    assert kept == {-1: False, 0: False, 1: True, 1800: True, 1801: False}


def test_no_views_give_no_rows(spark):
    none = spark.createDataFrame([], DDL)
    assert most_open(none, "campaign_id").count() == 0
    assert open_time(none, ["campaign_id"]).count() == 0


def test_jobs_equal_their_sql(spark, small):
    con = duck(small)
    assert_same_rows(exposure.peak_concurrent_views(spark, small).toPandas(), con.sql(osql.MOST_OPEN_VIEWS).df())
    assert_same_rows(exposure.campaign_exposure_minutes(spark, small).toPandas(), con.sql(osql.EXPOSURE_MINUTES).df())
