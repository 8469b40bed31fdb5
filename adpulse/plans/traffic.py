"""Traffic analyses over unique views and raw broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.payload import readable_text
from adpulse.functions.timecols import bucket_start, duration_seconds, epoch_seconds, seconds_between
from adpulse.operators.enrich import attach_dimension
from adpulse.operators.quantiles import kth_smallest
from adpulse.operators.ranking import sample_per_group, top_k
from adpulse.operators.sketches import approx_distinct, approx_quantiles, frequent_items
from adpulse.plans.views import campaigns, complete, decoded_records, unique_views
from adpulse.sources.broker import read_broker_records
from adpulse.session import use_utc

HOUR = 3600
MINUTE = 60


def top_campaigns_per_network_hour(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k most viewed campaigns of each network in each hour (ties: smaller id)."""
    views = complete(unique_views(spark, folder), "end_timestamp", "view_id")
    pairs = campaigns(spark, folder).where(F.col("network_id").isNotNull()).select("network_id", "campaign_id").distinct()
    per_campaign = views.groupBy("campaign_id", bucket_start("end_timestamp", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("views")
    )
    joined = attach_dimension(per_campaign, pairs, "campaign_id")
    ranked = top_k(joined, ["network_id", "hour_start"], [F.col("views").desc(), F.col("campaign_id").asc()], k, "view_rank")
    return ranked.select("network_id", "hour_start", F.col("view_rank").cast("int"), "campaign_id", "views")


def banner_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views and distinct campaigns per banner and hour."""
    views = complete(unique_views(spark, folder), "banner_id", "end_timestamp", "view_id")
    return views.groupBy("banner_id", bucket_start("end_timestamp", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("campaign_id").alias("campaigns")
    )


def _campaign_views(spark: SparkSession, folder: str) -> DataFrame:
    return complete(unique_views(spark, folder), "view_id", "campaign_id")


def distinct_banners_per_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Exact views and distinct banners per campaign over the whole topic."""
    return _campaign_views(spark, folder).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("views"), F.countDistinct("banner_id").alias("banners")
    )


def approx_distinct_banners_per_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Exact views and a distinct-banner sketch estimate per campaign."""
    return _campaign_views(spark, folder).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("views"), approx_distinct("banner_id").alias("banners_estimate")
    )


def campaign_cumulative_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per campaign and minute with the running total, for pacing."""
    views = complete(unique_views(spark, folder), "end_timestamp", "view_id", "campaign_id")
    per_minute = views.groupBy("campaign_id", bucket_start("end_timestamp", MINUTE).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("views")
    )
    w = Window.partitionBy("campaign_id").orderBy("minute_start").rowsBetween(Window.unboundedPreceding, 0)
    return per_minute.withColumn("cumulative_views", F.sum("views").over(w))


def traffic_spike_minutes(
    spark: SparkSession, folder: str, lookback: int = 30, min_views: int = 10, sigmas: float = 3.0
) -> DataFrame:
    """Minutes where a campaign's views exceed its previous half hour's mean by 3 SD."""
    views = complete(unique_views(spark, folder), "end_timestamp", "view_id", "campaign_id")
    per_minute = views.groupBy("campaign_id", bucket_start("end_timestamp", MINUTE).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("views")
    )
    # Minutes without views add nothing to the sums, so they need no rows.
    w = Window.partitionBy("campaign_id").orderBy(F.unix_seconds("minute_start"))
    back = w.rangeBetween(-lookback * MINUTE, -MINUTE)
    total = F.coalesce(F.sum("views").over(back), F.lit(0))
    squares = F.coalesce(F.sum(F.col("views") * F.col("views")).over(back), F.lit(0))
    spikes = (
        per_minute.withColumn("_first", F.min("minute_start").over(Window.partitionBy("campaign_id")))
        .withColumn("baseline_mean", total / lookback)
        .withColumn("baseline_sd", F.sqrt(lookback * squares - total * total) / lookback)
        .where(F.unix_seconds("minute_start") - F.unix_seconds("_first") >= lookback * MINUTE)
        .where((F.col("views") >= min_views) & (F.col("views") > F.col("baseline_mean") + sigmas * F.col("baseline_sd")))
    )
    return spikes.select("campaign_id", "minute_start", "views", "baseline_mean", "baseline_sd")


# Duration buckets of the histogram: label and lower bound in seconds, ascending.
DURATION_BUCKETS = [("0-9", 0), ("10-59", 10), ("60-299", 60), ("300-899", 300), ("900-1799", 900), ("1800+", 1800)]


def duration_bucket(duration: str = "view_duration"):
    d = F.col(duration)
    expr = F.when(d < 0, F.lit("negative"))
    for (name, lo), (_, hi) in zip(DURATION_BUCKETS, DURATION_BUCKETS[1:]):
        expr = expr.when(d < hi, F.lit(name))
    return expr.otherwise(F.lit(DURATION_BUCKETS[-1][0]))


def _timed_campaign_views(spark: SparkSession, folder: str) -> DataFrame:
    views = complete(unique_views(spark, folder), "start_timestamp", "end_timestamp", "campaign_id")
    return views.withColumn("view_duration", duration_seconds("start_timestamp", "end_timestamp"))


def view_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Views per campaign in fixed duration buckets, negatives included."""
    views = _timed_campaign_views(spark, folder)
    return views.groupBy("campaign_id", duration_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("views"))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p90 and p99 view duration per campaign."""
    views = _timed_campaign_views(spark, folder)
    agg = views.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n"), approx_quantiles("view_duration", [0.5, 0.9, 0.99]).alias("q")
    )
    return agg.select("campaign_id", "n", *[F.col("q")[i].cast("long").alias(f"p{p}") for i, p in enumerate((50, 90, 99))])


def _arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    rows = decoded_records(spark, folder).where(F.col("end_timestamp").isNotNull())
    return rows.withColumn("delay", seconds_between("kafka_time", "end_timestamp"))


def approx_arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p95/p99 of arrival delay per hour of arrival."""
    rows = _arrival_delays(spark, folder)
    agg = rows.groupBy(bucket_start("kafka_time", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), approx_quantiles("delay", [0.5, 0.95, 0.99]).alias("q")
    )
    return agg.select("hour_start", "n", *[F.col("q")[i].alias(f"p{p}") for i, p in enumerate((50, 95, 99))])


def arrival_delay_profile(spark: SparkSession, folder: str, close_after_s: float = 70.0) -> DataFrame:
    """Per minute of arrival: delay count, min, max, mean, lower median, and delays over 70 s."""
    rows = _arrival_delays(spark, folder).withColumn("minute_start", bucket_start("kafka_time", MINUTE))
    stats = rows.groupBy("minute_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.avg("delay").alias("mean_delay"),
        F.count(F.when(F.col("delay") > close_after_s, True)).alias("over_70s"),
    )
    # Lower median: the smallest delay with at least half of the delays <= it.
    median = kth_smallest(rows, ["minute_start"], "delay", F.ceil(F.col("n") / 2), out="median_delay")
    return stats.join(median, "minute_start").select(
        "minute_start", "n", "min_delay", "max_delay", "mean_delay", "median_delay", "over_70s"
    )


def approx_distinct_views_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign and minute: exact record count and a unique-view sketch estimate."""
    rows = complete(decoded_records(spark, folder), "campaign_id", "end_timestamp")
    return rows.groupBy("campaign_id", bucket_start("end_timestamp", MINUTE).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"), approx_distinct("view_id").alias("views_estimate")
    )


def heavy_hitter_campaigns_per_hour(spark: SparkSession, folder: str, share: float = 0.015) -> DataFrame:
    """Campaigns holding about ``share`` of an hour's records or more, from a sketch of bounded size for each hour."""
    rows = decoded_records(spark, folder).select(bucket_start("kafka_time", HOUR).alias("hour_start"), "campaign_id")
    return frequent_items(rows, ["hour_start"], "campaign_id", share, "estimated_records")


def payload_review_sample(spark: SparkSession, folder: str, k: int = 20, seed: int = 7) -> DataFrame:
    """Uniform sample of up to k raw payloads per decoded campaign (null is a group)."""
    rows = decoded_records(spark, folder, extra=("msg_value",))
    picked = sample_per_group(rows, ["campaign_id"], ["topic", "kafka_partition", "kafka_offset"], k, seed)
    return picked.select("kafka_partition", "kafka_offset", "campaign_id", readable_text("msg_value").alias("payload"))


def topic_throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records, payload bytes and empty payloads per broker partition and minute."""
    use_utc(spark)
    rec = read_broker_records(spark, folder)
    size = F.octet_length("msg_value")
    return rec.groupBy("kafka_partition", bucket_start("kafka_time", MINUTE).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("payload_bytes"),
        F.count(F.when(F.col("msg_value").isNull() | (size == 0), True)).alias("empty_payloads"),
    )


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, offset range, offsets missing inside it, time range."""
    use_utc(spark)
    rec = read_broker_records(spark, folder)
    agg = rec.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.min("kafka_time").alias("first_time"),
        F.max("kafka_time").alias("last_time"),
    )
    return agg.select(
        "topic",
        "kafka_partition",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        "first_time",
        "last_time",
    )


def future_end_views(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose view ends after the broker received it (clock skew)."""
    rows = decoded_records(spark, folder).where(F.col("end_timestamp") > F.col("kafka_time"))
    return rows.select(
        "kafka_partition",
        "kafka_offset",
        "view_id",
        "campaign_id",
        "end_timestamp",
        "kafka_time",
        (epoch_seconds("end_timestamp") - epoch_seconds("kafka_time")).alias("skew_s"),
    )
