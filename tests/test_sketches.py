"""Approximate aggregates, heavy hitters and samples against exact answers."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from adpulse.operators.sketches import approx_distinct, frequent_items
from adpulse.plans import traffic
from adpulse.plans.views import decoded_records


def test_distinct_banner_estimates(spark, medium):
    exact = {r["campaign_id"]: r["banners"] for r in traffic.distinct_banners_per_campaign(spark, medium).collect()}
    for r in traffic.approx_distinct_banners_per_campaign(spark, medium).collect():
        e = exact[r["campaign_id"]]
        assert abs(r["banners_estimate"] - e) <= (2 if e < 40 else 0.05 * e)


def test_duration_quantile_ranks(spark, medium):
    from adpulse.functions.timecols import duration_seconds
    from adpulse.plans.views import complete, unique_views

    views = complete(unique_views(spark, medium), "start_timestamp", "end_timestamp", "campaign_id")
    durations = views.select("campaign_id", duration_seconds("start_timestamp", "end_timestamp").alias("d")).toPandas()
    for r in traffic.approx_duration_quantiles(spark, medium).collect():
        values = sorted(durations[durations.campaign_id == r["campaign_id"]]["d"])
        n = len(values)
        assert n == r["n"]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_frequent_items_among_many(spark):
    """Item 0 has 4 % of the rows, item 1 has 2 %, item 2 has 0.9 %, and each of 60,000 others one or two."""
    n = 100_000
    item = F.when(F.col("id") < 4000, 0).when(F.col("id") < 6000, 1).when(F.col("id") < 6900, 2).otherwise(F.col("id") % 60_000 + 3)
    rows = spark.range(n, numPartitions=7).select(F.lit("g").alias("g"), item.alias("item"))
    rows = rows.union(spark.createDataFrame([("g", None)] * 3, "g string, item int"))
    got = {r["item"]: r["count"] for r in frequent_items(rows, ["g"], "item", 0.015).collect()}
    assert set(got) == {0, 1}
    assert 4000 <= got[0] <= 4000 + 0.01 * n and 2000 <= got[1] <= 2000 + 0.01 * n


def test_heavy_hitters(spark, medium):
    from adpulse.functions.timecols import bucket_start

    rows = decoded_records(spark, medium).where(F.col("campaign_id").isNotNull())
    counts = rows.groupBy(bucket_start("kafka_time", 3600).alias("hour_start"), "campaign_id").count()
    counts = counts.withColumn("total", F.sum("count").over(Window.partitionBy("hour_start")))
    got = {(r["hour_start"], r["campaign_id"]): r["estimated_records"] for r in traffic.heavy_hitter_campaigns_per_hour(spark, medium).collect()}
    for r in counts.collect():
        key = (r["hour_start"], r["campaign_id"])
        if r["count"] >= 0.02 * r["total"]:
            assert key in got
        if r["count"] < 0.01 * r["total"]:
            assert key not in got
        if key in got:
            assert r["count"] <= got[key] <= r["count"] + 0.01 * r["total"]


def test_review_sample_laws(spark, small):
    sample = traffic.payload_review_sample(spark, small)
    sizes = {r["campaign_id"]: r["count"] for r in sample.groupBy("campaign_id").count().collect()}
    groups = {r["campaign_id"]: r["count"] for r in decoded_records(spark, small).groupBy("campaign_id").count().collect()}
    assert sizes == {k: min(20, n) for k, n in groups.items()}
    again = traffic.payload_review_sample(spark, small)
    assert sample.exceptAll(again).count() == 0
    assert sample.select("kafka_partition", "kafka_offset").distinct().count() == sample.count()


def test_exact_median_matches_brute_force(spark, medium):
    profile = {r["minute_start"]: r["median_delay"] for r in traffic.arrival_delay_profile(spark, medium).collect()}
    delays = traffic._arrival_delays(spark, medium).select("kafka_time", "delay").toPandas()
    delays["minute"] = delays["kafka_time"].dt.floor("min")
    assert len(profile) == delays["minute"].nunique()
    for minute, group in delays.groupby("minute"):
        values = sorted(group["delay"])
        want = values[math.ceil(len(values) / 2) - 1]
        assert profile[minute.to_pydatetime()] == want


def test_small_groups_are_counted_exactly(spark):
    """A group's sketch starts as a list of its items, so many small groups need little memory."""
    item = F.when(F.col("id") >= 500, F.col("id").cast("string")).otherwise("")
    rows = spark.range(100_000).select((F.col("id") % 500).alias("g"), item.alias("item"))
    counts = rows.groupBy("g").agg(approx_distinct("item").alias("n")).groupBy("n").count().collect()
    assert [tuple(r) for r in counts] == [(200, 500)]
