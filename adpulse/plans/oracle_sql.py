"""DuckDB statements that state independently what the jobs return.

Each statement runs over DuckDB views named like the input tables and is used
by the test suite to check the Spark jobs.  ``DECODED`` and ``UNIQUE_VIEWS``
restate the payload rules in DuckDB's JSON functions; they are prefixed to
the statements that need them.
"""

# Decoded broker records: the five view fields under the permissive rules.
DECODED = r"""
WITH rec AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_time,
         try(decode(msg_value)) AS s
  FROM view_messages),
valid AS (
  SELECT *, CASE WHEN s IS NOT NULL AND NOT starts_with(s, chr(65279)) AND json_valid(s) THEN s END AS j
  FROM rec),
obj AS (
  SELECT * EXCLUDE (s), coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS s
  FROM valid),
typed AS (
  SELECT *,
    json_type(s, '$.view_id') AS t_vid,
    json_type(s, '$.start_timestamp') AS t_start,
    json_type(s, '$.end_timestamp') AS t_end,
    json_type(s, '$.banner_id') AS t_banner,
    json_type(s, '$.campaign_id') AS t_campaign
  FROM obj),
decoded AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_time,
    CASE WHEN t_vid IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract_string(s, '$.view_id') END AS view_id,
    CASE WHEN t_start = 'VARCHAR' THEN try_cast(json_extract_string(s, '$.start_timestamp') AS TIMESTAMPTZ)
         WHEN t_start IN ('UBIGINT', 'BIGINT') THEN to_timestamp(try_cast(json_extract_string(s, '$.start_timestamp') AS BIGINT))
    END AS start_timestamp,
    CASE WHEN t_end = 'VARCHAR' THEN try_cast(json_extract_string(s, '$.end_timestamp') AS TIMESTAMPTZ)
         WHEN t_end IN ('UBIGINT', 'BIGINT') THEN to_timestamp(try_cast(json_extract_string(s, '$.end_timestamp') AS BIGINT))
    END AS end_timestamp,
    CASE WHEN t_banner IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(s, '$.banner_id') AS INTEGER) END AS banner_id,
    CASE WHEN t_campaign IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(s, '$.campaign_id') AS INTEGER) END AS campaign_id
  FROM typed)
"""

# First delivery of each view id; null ids form one group.
UNIQUE_VIEWS = DECODED + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY kafka_time, kafka_partition, kafka_offset) AS rn
  FROM decoded),
views AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
"""

# Mean of whole-second durations rounded half away from zero to 2 decimals.
_ROUNDED_MEAN = (
    "CASE WHEN count(dur) = 0 THEN NULL ELSE "
    "sign(sum(dur)) * ((200 * abs(CAST(sum(dur) AS HUGEINT)) + count(dur)) // (2 * count(dur))) / 100.0 END"
)

_DURATION = "(epoch(date_trunc('second', end_timestamp))::BIGINT - epoch(date_trunc('second', start_timestamp))::BIGINT)"


def _report(seconds: int) -> str:
    return UNIQUE_VIEWS + f""",
per_window AS (
  SELECT campaign_id,
         time_bucket(INTERVAL {seconds} SECOND, end_timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w,
         {_ROUNDED_MEAN} AS avg_duration,
         count(view_id) AS total_count
  FROM (SELECT *, {_DURATION} AS dur FROM views WHERE end_timestamp IS NOT NULL)
  GROUP BY ALL)
SELECT campaign_id, network_id, strftime(w, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp,
       CAST(avg_duration AS DOUBLE) AS avg_duration, total_count
FROM per_window JOIN campaigns USING (campaign_id)
"""


# Per campaign and epoch-aligned minute: mean duration and views, with network.
CAMPAIGN_MINUTE_REPORT = _report(60)

# The same report over epoch-aligned hours.
CAMPAIGN_HOUR_REPORT = _report(3600)

_BUCKET_MINUTE = "time_bucket(INTERVAL 60 SECOND, {c}, TIMESTAMPTZ '1970-01-01 00:00:00+00')"
_BUCKET_HOUR = "time_bucket(INTERVAL 3600 SECOND, {c}, TIMESTAMPTZ '1970-01-01 00:00:00+00')"

# First delivery per view id, with its coordinates and decoded fields.
UNIQUE_VIEW_ROWS = UNIQUE_VIEWS + """
SELECT view_id, kafka_partition, kafka_offset, start_timestamp, end_timestamp, banner_id, campaign_id FROM views
"""

# Whole-second duration of every record.
RECORD_DURATIONS = DECODED + f"""
SELECT topic, kafka_partition, kafka_offset, view_id, {_DURATION} AS view_duration FROM decoded
"""

# Epoch-aligned minute of each record's end time, with the report label.
RECORD_MINUTES = DECODED + f"""
SELECT topic, kafka_partition, kafka_offset,
       {_BUCKET_MINUTE.format(c='end_timestamp')} AS window_start,
       {_BUCKET_MINUTE.format(c='end_timestamp')} + INTERVAL 60 SECOND AS window_end,
       strftime({_BUCKET_MINUTE.format(c='end_timestamp')}, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp
FROM decoded WHERE end_timestamp IS NOT NULL
"""

# Per campaign and minute metrics before the dimension join.
CAMPAIGN_MINUTE_METRICS = UNIQUE_VIEWS + f"""
SELECT campaign_id, {_BUCKET_MINUTE.format(c='end_timestamp')} AS window_start,
       CAST({_ROUNDED_MEAN} AS DOUBLE) AS avg_duration, count(view_id) AS total_count
FROM (SELECT *, {_DURATION} AS dur FROM views WHERE end_timestamp IS NOT NULL)
GROUP BY ALL
"""

# Unique views joined to every matching dimension row.
ENRICHED_VIEWS = UNIQUE_VIEWS + """
SELECT v.view_id, v.campaign_id, v.end_timestamp, c.network_id, c.campaign_name
FROM views v JOIN campaigns c ON v.campaign_id = c.campaign_id
"""

# Per network and minute over joined views.
NETWORK_MINUTES = UNIQUE_VIEWS + f"""
SELECT c.network_id, strftime({_BUCKET_MINUTE.format(c='v.end_timestamp')}, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp,
       count(DISTINCT v.campaign_id) AS campaigns,
       CAST({_ROUNDED_MEAN} AS DOUBLE) AS avg_duration, count(v.view_id) AS total_count
FROM (SELECT *, {_DURATION} AS dur FROM views WHERE end_timestamp IS NOT NULL) v
JOIN campaigns c ON v.campaign_id = c.campaign_id
GROUP BY ALL
"""

# Exact distinct banners per campaign.
CAMPAIGN_BANNERS = UNIQUE_VIEWS + """
SELECT campaign_id, count(*) AS views, count(DISTINCT banner_id) AS banners
FROM views WHERE view_id IS NOT NULL AND campaign_id IS NOT NULL GROUP BY ALL
"""

# Views and campaigns per banner and hour.
BANNER_HOURS = UNIQUE_VIEWS + f"""
SELECT banner_id, {_BUCKET_HOUR.format(c='end_timestamp')} AS hour_start,
       count(*) AS views, count(DISTINCT campaign_id) AS campaigns
FROM views WHERE banner_id IS NOT NULL AND end_timestamp IS NOT NULL AND view_id IS NOT NULL GROUP BY ALL
"""

# Running views per campaign by minute.
CUMULATIVE_VIEWS = UNIQUE_VIEWS + f""",
per_minute AS (
  SELECT campaign_id, {_BUCKET_MINUTE.format(c='end_timestamp')} AS minute_start, count(*) AS views
  FROM views WHERE end_timestamp IS NOT NULL AND view_id IS NOT NULL AND campaign_id IS NOT NULL GROUP BY ALL)
SELECT campaign_id, minute_start, views,
       sum(views) OVER (PARTITION BY campaign_id ORDER BY minute_start) AS cumulative_views
FROM per_minute
"""

# Duration histogram per campaign.
DURATION_BUCKETS = UNIQUE_VIEWS + f"""
SELECT campaign_id,
  CASE WHEN dur < 0 THEN 'negative' WHEN dur < 10 THEN '0-9' WHEN dur < 60 THEN '10-59'
       WHEN dur < 300 THEN '60-299' WHEN dur < 900 THEN '300-899' WHEN dur < 1800 THEN '900-1799'
       ELSE '1800+' END AS bucket,
  count(*) AS views
FROM (SELECT *, {_DURATION} AS dur FROM views
      WHERE start_timestamp IS NOT NULL AND end_timestamp IS NOT NULL AND campaign_id IS NOT NULL)
GROUP BY ALL
"""

# Unique views ending before they start.
NEGATIVE_DURATIONS = UNIQUE_VIEWS + f"""
SELECT view_id, campaign_id, start_timestamp, end_timestamp, {_DURATION} AS view_duration
FROM views WHERE start_timestamp IS NOT NULL AND end_timestamp IS NOT NULL AND {_DURATION} < 0
"""

# Campaigns named by views but missing from the dimension.
UNKNOWN_CAMPAIGNS = UNIQUE_VIEWS + """
SELECT campaign_id, count(view_id) AS views, min(end_timestamp) AS first_end, max(end_timestamp) AS last_end
FROM views WHERE campaign_id IS NOT NULL
  AND campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
GROUP BY ALL
"""

# Dimension rows with no view at all.
SILENT_CAMPAIGNS = UNIQUE_VIEWS + """
SELECT network_id, campaign_id, campaign_name FROM campaigns c
WHERE campaign_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM views v WHERE v.campaign_id = c.campaign_id)
"""

# Repeated or missing campaign ids in the dimension.
CAMPAIGN_KEY_CONFLICTS = """
SELECT campaign_id, count(*) AS listings, count(DISTINCT network_id) AS networks,
       count(DISTINCT campaign_name) AS names,
       count(*) - count(DISTINCT (network_id, campaign_id, campaign_name)) AS exact_repeats
FROM campaigns GROUP BY campaign_id
HAVING count(*) > 1 OR campaign_id IS NULL
"""

# Offset range and gaps per topic partition.
OFFSET_GAPS = """
SELECT topic, kafka_partition, count(*) AS records, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing,
       min(kafka_time) AS first_time, max(kafka_time) AS last_time
FROM view_messages GROUP BY ALL
"""

# Records, payload bytes and empty payloads per partition and minute.
PARTITION_MINUTE_LOAD = f"""
SELECT kafka_partition, {_BUCKET_MINUTE.format(c='kafka_time')} AS minute_start, count(*) AS records,
       coalesce(sum(octet_length(msg_value)), 0) AS payload_bytes,
       count(*) FILTER (WHERE msg_value IS NULL OR octet_length(msg_value) = 0) AS empty_payloads
FROM view_messages GROUP BY ALL
"""

# Records whose view ends after the broker received them.
FUTURE_ENDS = DECODED + """
SELECT kafka_partition, kafka_offset, view_id, campaign_id, end_timestamp, kafka_time,
       epoch(date_trunc('second', end_timestamp))::BIGINT - epoch(date_trunc('second', kafka_time))::BIGINT AS skew_s
FROM decoded WHERE end_timestamp > kafka_time
"""

# Three most viewed campaigns per network and hour.
TOP_CAMPAIGNS = UNIQUE_VIEWS + f""",
pairs AS (SELECT DISTINCT network_id, campaign_id FROM campaigns WHERE network_id IS NOT NULL),
per AS (
  SELECT p.network_id, {_BUCKET_HOUR.format(c='v.end_timestamp')} AS hour_start, v.campaign_id, count(*) AS views
  FROM views v JOIN pairs p ON v.campaign_id = p.campaign_id
  WHERE v.end_timestamp IS NOT NULL AND v.view_id IS NOT NULL GROUP BY ALL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY network_id, hour_start ORDER BY views DESC, campaign_id) AS view_rank
  FROM per)
SELECT network_id, hour_start, CAST(view_rank AS INTEGER) AS view_rank, campaign_id, views FROM ordered WHERE view_rank <= 3
"""

# What the continuous report has written once the replayed topic is done:
# one micro-batch per arrival minute holding records, first arrival per id,
# rows without end time or campaign ignored, a row late when its window ends
# at or before the max kept end time two batches back minus 10 s, and the
# windows ending at or before the final max minus 10 s written.
STREAMED_MINUTE_REPORT = UNIQUE_VIEWS + f""",
batches AS (
  SELECT b, row_number() OVER (ORDER BY b) - 1 AS batch_id
  FROM (SELECT DISTINCT {_BUCKET_MINUTE.format(c='kafka_time')} AS b FROM decoded)),
kept AS (
  SELECT v.*, bt.batch_id FROM views v
  JOIN batches bt ON {_BUCKET_MINUTE.format(c='v.kafka_time')} = bt.b
  WHERE v.end_timestamp IS NOT NULL AND v.campaign_id IS NOT NULL),
per_batch AS (
  SELECT bt.batch_id, max(k.end_timestamp) AS bmax
  FROM batches bt LEFT JOIN kept k ON k.batch_id = bt.batch_id GROUP BY bt.batch_id),
running AS (
  SELECT batch_id, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM per_batch),
marks AS (SELECT batch_id, lag(m, 2) OVER (ORDER BY batch_id) AS m2 FROM running),
accepted AS (
  SELECT k.*, {_BUCKET_MINUTE.format(c='k.end_timestamp')} AS w, {_DURATION} AS dur
  FROM kept k JOIN marks mk ON mk.batch_id = k.batch_id
  WHERE mk.m2 IS NULL OR {_BUCKET_MINUTE.format(c='k.end_timestamp')} + INTERVAL 60 SECOND > mk.m2 - INTERVAL 10 SECOND),
per_window AS (
  SELECT campaign_id, w, {_ROUNDED_MEAN} AS avg_duration, count(view_id) AS total_count
  FROM accepted
  WHERE w + INTERVAL 60 SECOND <= (SELECT max(end_timestamp) FROM kept) - INTERVAL 10 SECOND
  GROUP BY ALL)
SELECT campaign_id, network_id, strftime(w, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp,
       CAST(avg_duration AS DOUBLE) AS avg_duration, total_count
FROM per_window JOIN campaigns USING (campaign_id)
"""

# Every broker record with its five decoded fields.
DECODED_RECORDS = DECODED + """
SELECT topic, kafka_partition, kafka_offset, view_id, start_timestamp, end_timestamp, banner_id, campaign_id
FROM decoded
"""

# Records that cannot feed the report, each with the first reason that applies.
QUARANTINED_RECORDS = DECODED + """
, shaped AS (
  SELECT v.topic, v.kafka_partition, v.kafka_offset, v.msg_value, d.view_id, d.end_timestamp, d.campaign_id,
         (v.s IS NOT NULL AND NOT starts_with(v.s, chr(65279)) AND json_valid(v.s)) AS parses
  FROM (SELECT *, try(decode(msg_value)) AS s FROM view_messages) v
  JOIN decoded d USING (topic, kafka_partition, kafka_offset)),
reasons AS (
  SELECT *, CASE
    WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'no_payload'
    WHEN NOT parses OR json_type(CASE WHEN parses THEN try(decode(msg_value)) END) <> 'OBJECT' THEN 'not_object'
    WHEN view_id IS NULL THEN 'no_view_id'
    WHEN end_timestamp IS NULL THEN 'no_end'
    WHEN campaign_id IS NULL THEN 'no_campaign' END AS reason
  FROM shaped)
SELECT topic, kafka_partition, kafka_offset, reason, try(decode(msg_value)) AS payload FROM reasons WHERE reason IS NOT NULL
"""

_OBJECTS = DECODED + """,
objs AS (
  SELECT d.*, v.msg_value,
         CASE WHEN v.s IS NOT NULL AND NOT starts_with(v.s, chr(65279)) AND json_valid(v.s)
              THEN CASE WHEN json_type(CASE WHEN json_valid(v.s) THEN v.s END) = 'OBJECT' THEN v.s END END AS o
  FROM (SELECT *, try(decode(msg_value)) AS s FROM view_messages) v
  JOIN decoded d USING (topic, kafka_partition, kafka_offset))
"""

_ABSENT = "(coalesce(json_type(o, '$.{f}'), 'NULL') = 'NULL')"
_FIELDS = ("view_id", "start_timestamp", "end_timestamp", "banner_id", "campaign_id")
_ANY_ABSENT = " OR ".join(_ABSENT.format(f=f) for f in _FIELDS)
_ANY_BAD = " OR ".join(f"(NOT {_ABSENT.format(f=f)} AND {f} IS NULL)" for f in _FIELDS)

# Hourly payload health: missing, unreadable, incomplete, bad-valued, clean.
PAYLOAD_HEALTH = _OBJECTS + f"""
SELECT {_BUCKET_HOUR.format(c='kafka_time')} AS hour_start, count(*) AS records,
  count(*) FILTER (WHERE msg_value IS NULL OR octet_length(msg_value) = 0) AS no_payload,
  count(*) FILTER (WHERE NOT (msg_value IS NULL OR octet_length(msg_value) = 0) AND o IS NULL) AS not_object,
  count(*) FILTER (WHERE o IS NOT NULL AND ({_ANY_ABSENT})) AS missing_fields,
  count(*) FILTER (WHERE o IS NOT NULL AND ({_ANY_BAD})) AS bad_values,
  count(*) FILTER (WHERE o IS NOT NULL AND NOT ({_ANY_ABSENT}) AND NOT ({_ANY_BAD})) AS clean
FROM objs GROUP BY ALL
"""

_CANONICAL = "'[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}'"

# Object payloads whose view id is not a canonical lower-case v4 UUID.
VIEW_ID_DEFECTS = _OBJECTS + f""",
ids AS (
  SELECT topic, kafka_partition, kafka_offset, json_type(o, '$.view_id') AS t,
         json_extract_string(o, '$.view_id') AS txt, CAST(json_extract(o, '$.view_id') AS VARCHAR) AS raw
  FROM objs WHERE o IS NOT NULL),
classified AS (
  SELECT *, CASE
    WHEN t IS NULL OR t = 'NULL' THEN 'missing'
    WHEN t <> 'VARCHAR' THEN 'not_text'
    WHEN regexp_full_match(txt, {_CANONICAL}) THEN NULL
    WHEN txt = '' THEN 'empty'
    WHEN regexp_full_match(regexp_replace(txt, '^\\s+|\\s+$', '', 'g'), {_CANONICAL}) THEN 'padded'
    WHEN regexp_full_match(lower(txt), {_CANONICAL}) THEN 'upper_case'
    ELSE 'not_uuid' END AS reason
  FROM ids)
SELECT topic, kafka_partition, kafka_offset, reason,
       CASE WHEN reason = 'missing' THEN NULL WHEN t = 'VARCHAR' THEN txt ELSE raw END AS view_id
FROM classified WHERE reason IS NOT NULL
"""

# Per decoded campaign: records, distinct ids, byte-identical resends, reused ids.
DELIVERY_REPEATS = _OBJECTS + """,
ordered AS (
  SELECT *,
    CASE WHEN msg_value IS NOT NULL THEN row_number() OVER (
      PARTITION BY msg_value ORDER BY kafka_time, kafka_partition, kafka_offset) END AS byte_rank,
    CASE WHEN view_id IS NOT NULL THEN row_number() OVER (
      PARTITION BY view_id ORDER BY kafka_time, kafka_partition, kafka_offset) END AS id_rank
  FROM objs)
SELECT campaign_id, count(*) AS records, count(DISTINCT view_id) AS distinct_views,
       count(*) FILTER (WHERE byte_rank > 1) AS byte_repeats,
       count(*) FILTER (WHERE id_rank > 1) AS id_repeats
FROM ordered GROUP BY campaign_id
"""

# View ids whose deliveries decode to two or more different views.
CONFLICTING_COPIES = DECODED + """,
ordered AS (
  SELECT *,
    first_value(campaign_id) OVER (PARTITION BY view_id ORDER BY kafka_time, kafka_partition, kafka_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_c,
    last_value(campaign_id) OVER (PARTITION BY view_id ORDER BY kafka_time, kafka_partition, kafka_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_c
  FROM decoded WHERE view_id IS NOT NULL)
SELECT view_id, count(*) AS copies,
       count(DISTINCT (start_timestamp, end_timestamp, banner_id, campaign_id)) AS variants,
       any_value(first_c) AS first_campaign_id, any_value(last_c) AS last_campaign_id,
       max(epoch(date_trunc('second', end_timestamp))::BIGINT) - min(epoch(date_trunc('second', end_timestamp))::BIGINT) AS end_spread_s
FROM ordered GROUP BY view_id
HAVING count(DISTINCT (start_timestamp, end_timestamp, banner_id, campaign_id)) >= 2
"""

_KEPT_WITH_SLACK = UNIQUE_VIEWS + f""",
batches AS (
  SELECT b, row_number() OVER (ORDER BY b) - 1 AS batch_id
  FROM (SELECT DISTINCT {_BUCKET_MINUTE.format(c='kafka_time')} AS b FROM decoded)),
kept AS (
  SELECT v.*, bt.batch_id FROM views v
  JOIN batches bt ON {_BUCKET_MINUTE.format(c='v.kafka_time')} = bt.b
  WHERE v.end_timestamp IS NOT NULL AND v.campaign_id IS NOT NULL),
per_batch AS (
  SELECT bt.batch_id, max(k.end_timestamp) AS bmax
  FROM batches bt LEFT JOIN kept k ON k.batch_id = bt.batch_id GROUP BY bt.batch_id),
running AS (
  SELECT batch_id, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM per_batch),
marks AS (SELECT batch_id, lag(m, 2) OVER (ORDER BY batch_id) AS m2 FROM running),
slack AS (
  SELECT k.*, {_BUCKET_MINUTE.format(c='k.end_timestamp')} + INTERVAL 60 SECOND AS w_end, mk.m2
  FROM kept k JOIN marks mk ON mk.batch_id = k.batch_id)
"""

# Kept, late, emitted and open rows of the report stream for several delays.
LATE_LOSS = _KEPT_WITH_SLACK + """,
delays AS (SELECT unnest([10, 60, 300, 1800, 7200]) AS d),
marked AS (
  SELECT d, (m2 IS NOT NULL AND w_end <= m2 - to_seconds(d)) AS late,
         w_end <= (SELECT max(end_timestamp) FROM kept) - to_seconds(d) AS closed
  FROM slack, delays)
SELECT CAST(d AS INTEGER) AS delay_s, count(*) AS kept_rows,
       count(*) FILTER (WHERE late) AS late_rows,
       count(*) FILTER (WHERE NOT late AND closed) AS emitted_rows,
       count(*) FILTER (WHERE NOT late AND NOT closed) AS open_rows,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM marked GROUP BY d
"""

# Per micro-batch: records, new dedup keys, repeats and keys held.
KEY_GROWTH = DECODED + f""",
ranked AS (
  SELECT *, {_BUCKET_MINUTE.format(c='kafka_time')} AS batch_start,
         row_number() OVER (PARTITION BY view_id ORDER BY kafka_time, kafka_partition, kafka_offset) AS rn
  FROM decoded),
per AS (
  SELECT batch_start, count(*) AS records, count(*) FILTER (WHERE rn = 1) AS new_keys FROM ranked GROUP BY ALL)
SELECT batch_start, records, new_keys, records - new_keys AS repeats,
       sum(new_keys) OVER (ORDER BY batch_start) AS keys_held
FROM per
"""

# Arrival delay per minute of arrival, with the lower median.
ARRIVAL_DELAYS = DECODED + f""",
delays AS (
  SELECT {_BUCKET_MINUTE.format(c='kafka_time')} AS minute_start,
         (epoch_us(kafka_time) - epoch_us(end_timestamp)) / 1e6 AS delay
  FROM decoded WHERE end_timestamp IS NOT NULL)
SELECT minute_start, count(*) AS n, min(delay) AS min_delay, max(delay) AS max_delay, avg(delay) AS mean_delay,
       quantile_disc(delay, 0.5) AS median_delay, count(*) FILTER (WHERE delay > 70) AS over_70s
FROM delays GROUP BY ALL
"""

# Kept rows the report stream drops as late, with their batch and watermark.
LATE_ROWS = _KEPT_WITH_SLACK + """
SELECT s.kafka_partition, s.kafka_offset, s.view_id, s.campaign_id, s.end_timestamp,
       s.w_end - INTERVAL 60 SECOND AS window_start, bt.b AS batch_start, s.m2 - INTERVAL 10 SECOND AS watermark
FROM slack s JOIN batches bt ON bt.batch_id = s.batch_id
WHERE s.m2 IS NOT NULL AND s.w_end <= s.m2 - INTERVAL 10 SECOND
"""

# Per campaign one-minute windows the metrics stream writes by the end.
STREAMED_MINUTE_METRICS = _KEPT_WITH_SLACK + f""",
accepted AS (
  SELECT *, {_DURATION} AS dur FROM slack
  WHERE (m2 IS NULL OR w_end > m2 - INTERVAL 10 SECOND)
    AND w_end <= (SELECT max(end_timestamp) FROM kept) - INTERVAL 10 SECOND)
SELECT campaign_id, w_end - INTERVAL 60 SECOND AS window_start, w_end AS window_end,
       CAST({_ROUNDED_MEAN} AS DOUBLE) AS avg_duration, count(view_id) AS total_count
FROM accepted GROUP BY ALL
"""

# One network's minute report rows for 09:00-09:59, the network being the
# smallest one listing campaign 70.
NETWORK_HOUR_SLICE = CAMPAIGN_MINUTE_REPORT.replace(
    "FROM per_window JOIN campaigns USING (campaign_id)\n",
    "FROM per_window JOIN campaigns USING (campaign_id)\n"
    "WHERE network_id = (SELECT min(network_id) FROM campaigns WHERE campaign_id = 70)\n"
    "  AND strftime(w, '%Y-%m-%d_%H-%M-%S') BETWEEN '2026-03-02_09-00-00' AND '2026-03-02_09-59-00'\n",
)


def _file_ctes() -> str:
    """The decode chain over landed lines (one row per path and line number)."""
    text = DECODED.replace(
        """WITH rec AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_time,
         try(decode(msg_value)) AS s
  FROM view_messages),""",
        r"""f_rec AS (
  SELECT file_path, line_number, min(min(file_time)) OVER (PARTITION BY file_path) AS file_time,
         regexp_replace(any_value(line), '\r$', '') AS s
  FROM payload_lines GROUP BY file_path, line_number),""",
    )
    for name in ("valid", "obj", "typed"):
        text = text.replace(f"\n{name} AS (", f"\nf_{name} AS (")
    text = text.replace("  FROM rec),", "  FROM f_rec),").replace("  FROM valid),", "  FROM f_valid),")
    text = text.replace("  FROM obj),", "  FROM f_obj),").replace("  FROM typed)\n", "  FROM f_typed)\n")
    text = text.replace("\ndecoded AS (\n  SELECT topic, kafka_partition, kafka_offset, kafka_time,", "\nf_decoded AS (\n  SELECT file_path, line_number, file_time, is_obj,")
    return text


_FILE_CTES = _file_ctes()

# Decodable lines of the landed files (a path listed twice read once).
FILE_VIEWS = "WITH " + _FILE_CTES.lstrip() + """
SELECT file_path, line_number, view_id, start_timestamp, end_timestamp, banner_id, campaign_id
FROM f_decoded WHERE is_obj
"""

# The minute report over views from both sources, each view counted once.
COMBINED_MINUTE_REPORT = DECODED + "," + _FILE_CTES + f""",
arrivals AS (
  SELECT view_id, start_timestamp, end_timestamp, banner_id, campaign_id, kafka_time AS arrival, 0 AS src,
         kafka_partition, kafka_offset, NULL::VARCHAR AS file_path, NULL::BIGINT AS line_number
  FROM decoded
  UNION ALL
  SELECT view_id, start_timestamp, end_timestamp, banner_id, campaign_id, file_time, 1,
         NULL, NULL, file_path, line_number
  FROM f_decoded WHERE is_obj),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY view_id
      ORDER BY arrival, src, kafka_partition, kafka_offset, file_path, line_number) AS rn FROM arrivals)
  WHERE rn = 1),
per_window AS (
  SELECT campaign_id, {_BUCKET_MINUTE.format(c='end_timestamp')} AS w,
         {_ROUNDED_MEAN} AS avg_duration, count(view_id) AS total_count
  FROM (SELECT *, {_DURATION} AS dur FROM firsts WHERE end_timestamp IS NOT NULL)
  GROUP BY ALL)
SELECT campaign_id, network_id, strftime(w, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp,
       CAST(avg_duration AS DOUBLE) AS avg_duration, total_count
FROM per_window JOIN campaigns USING (campaign_id)
"""

# What the file-fed report stream writes: one micro-batch per landed file
# in (file_time, file_path) order, then the report stream's rules.
FILE_STREAMED_REPORT = "WITH " + _FILE_CTES.lstrip() + f""",
files AS (
  SELECT file_path, row_number() OVER (ORDER BY min(file_time), file_path) - 1 AS batch_id
  FROM f_decoded GROUP BY file_path),
views AS (
  SELECT * FROM (
    SELECT d.*, fl.batch_id, row_number() OVER (PARTITION BY view_id
      ORDER BY d.file_time, d.file_path, d.line_number) AS rn
    FROM f_decoded d JOIN files fl USING (file_path) WHERE d.is_obj)
  WHERE rn = 1),
kept AS (SELECT * FROM views WHERE end_timestamp IS NOT NULL AND campaign_id IS NOT NULL),
per_batch AS (
  SELECT fl.batch_id, max(k.end_timestamp) AS bmax
  FROM files fl LEFT JOIN kept k ON k.batch_id = fl.batch_id GROUP BY fl.batch_id),
running AS (
  SELECT batch_id, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM per_batch),
marks AS (SELECT batch_id, lag(m, 2) OVER (ORDER BY batch_id) AS m2 FROM running),
accepted AS (
  SELECT k.*, {_BUCKET_MINUTE.format(c='k.end_timestamp')} AS w, {_DURATION} AS dur
  FROM kept k JOIN marks mk ON mk.batch_id = k.batch_id
  WHERE mk.m2 IS NULL OR {_BUCKET_MINUTE.format(c='k.end_timestamp')} + INTERVAL 60 SECOND > mk.m2 - INTERVAL 10 SECOND),
per_window AS (
  SELECT campaign_id, w, {_ROUNDED_MEAN} AS avg_duration, count(view_id) AS total_count
  FROM accepted
  WHERE w + INTERVAL 60 SECOND <= (SELECT max(end_timestamp) FROM kept) - INTERVAL 10 SECOND
  GROUP BY ALL)
SELECT campaign_id, network_id, strftime(w, '%Y-%m-%d_%H-%M-%S') AS minute_timestamp,
       CAST(avg_duration AS DOUBLE) AS avg_duration, total_count
FROM per_window JOIN campaigns USING (campaign_id)
"""

# Every broker record as a typed row with its coordinates and broker time.
TYPED_RECORDS = DECODED + """
SELECT topic, kafka_partition, kafka_offset, kafka_time, view_id, start_timestamp, end_timestamp, banner_id, campaign_id
FROM decoded
"""

# The campaign dimension as stored.
CAMPAIGN_ROWS = "SELECT network_id, campaign_id, campaign_name FROM campaigns"

_HOUR = "minute_timestamp BETWEEN '2026-03-02_09-00-00' AND '2026-03-02_09-59-00'"

# The streamed report outside 09:00-09:59 plus the batch report inside it.
BACKFILLED_REPORT = (
    f"SELECT * FROM ({STREAMED_MINUTE_REPORT}) WHERE NOT ({_HOUR})\n"
    f"UNION ALL\nSELECT * FROM ({CAMPAIGN_MINUTE_REPORT}) WHERE {_HOUR}\n"
)

# Batch against streamed report, window by window.
STREAM_BATCH_GAPS = f"""
WITH b AS (SELECT DISTINCT * FROM ({CAMPAIGN_MINUTE_REPORT})),
s AS (SELECT DISTINCT * FROM ({STREAMED_MINUTE_REPORT}))
SELECT b.campaign_id, b.network_id, b.minute_timestamp, b.total_count AS batch_count,
       coalesce(s.total_count, 0) AS stream_count,
       greatest(b.total_count - coalesce(s.total_count, 0), 0) AS lost,
       b.avg_duration AS batch_avg, s.avg_duration AS stream_avg
FROM b LEFT JOIN s ON b.campaign_id = s.campaign_id AND b.network_id IS NOT DISTINCT FROM s.network_id
                   AND b.minute_timestamp = s.minute_timestamp
"""

# Streamed report windows written more often than the dimension lists them.
OVERWRITTEN_WINDOWS = f"""
WITH w AS (
  SELECT campaign_id, network_id, minute_timestamp, count(*) AS rows_written
  FROM ({STREAMED_MINUTE_REPORT}) GROUP BY ALL),
e AS (SELECT campaign_id, network_id, count(*) AS rows_expected FROM campaigns GROUP BY ALL)
SELECT w.campaign_id, w.network_id, w.minute_timestamp, w.rows_written, coalesce(e.rows_expected, 0) AS rows_expected
FROM w LEFT JOIN e ON w.campaign_id IS NOT DISTINCT FROM e.campaign_id AND w.network_id IS NOT DISTINCT FROM e.network_id
WHERE w.rows_written > coalesce(e.rows_expected, 0)
"""

# Campaign report over five-minute windows sliding every minute.
SLIDING_REPORT = UNIQUE_VIEWS + f""",
placed AS (
  SELECT v.*, {_BUCKET_MINUTE.format(c='v.end_timestamp')} - to_minutes(k) AS window_start, {_DURATION} AS dur
  FROM views v, range(5) r(k) WHERE v.end_timestamp IS NOT NULL),
per_window AS (
  SELECT campaign_id, window_start, {_ROUNDED_MEAN} AS avg_duration, count(view_id) AS total_count
  FROM placed GROUP BY ALL)
SELECT campaign_id, network_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       CAST(avg_duration AS DOUBLE) AS avg_duration, total_count
FROM per_window JOIN campaigns USING (campaign_id)
"""

# Hourly views and mean duration per campaign, per network and overall.
HOURLY_ROLLUP = UNIQUE_VIEWS + f""",
joined AS (
  SELECT v.*, c.network_id, {_BUCKET_HOUR.format(c='v.end_timestamp')} AS hour_start, {_DURATION} AS dur
  FROM views v JOIN campaigns c ON v.campaign_id = c.campaign_id WHERE v.end_timestamp IS NOT NULL)
SELECT hour_start,
       CASE WHEN grouping(campaign_id) = 0 THEN 'campaign' WHEN grouping(network_id) = 0 THEN 'network' ELSE 'all' END AS rollup_level,
       network_id, campaign_id, CAST({_ROUNDED_MEAN} AS DOUBLE) AS avg_duration, count(view_id) AS total_count
FROM joined
GROUP BY GROUPING SETS ((hour_start, network_id, campaign_id), (hour_start, network_id), (hour_start))
"""

# Each load request with defaults filled, its rejection reason and rounds.
REQUEST_CHECKS = """
WITH runs AS (
  SELECT run_id, n_views,
         coalesce(thread_count, 5) AS thread_count, coalesce(batch_size, 30) AS batch_size,
         coalesce(interval_ms, 1000) AS interval_ms, coalesce(max_age_s, 1800) AS max_age_s,
         coalesce(banner_max, 100000) AS banner_max,
         coalesce(campaign_ids, [10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 110, 120, 130, 140]) AS ids
  FROM producer_runs),
checked AS (
  SELECT *, CASE
    WHEN n_views IS NULL OR n_views < 1 THEN 'no_views'
    WHEN thread_count < 1 THEN 'bad_threads'
    WHEN batch_size < 1 THEN 'bad_batch'
    WHEN max_age_s < 1 THEN 'bad_max_age'
    WHEN banner_max < 1 THEN 'bad_banner_max'
    WHEN len(ids) < 1 THEN 'no_campaigns' END AS reason
  FROM runs),
unknown AS (
  SELECT run_id, count(*) AS n FROM (SELECT run_id, unnest(ids) AS cid FROM runs)
  WHERE cid IS NULL OR cid NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
  GROUP BY run_id)
SELECT c.run_id, c.reason IS NULL AS valid, c.reason, CAST(c.thread_count AS INTEGER) AS thread_count,
       CAST(c.batch_size AS INTEGER) AS batch_size, CAST(c.interval_ms AS INTEGER) AS interval_ms,
       CAST(c.max_age_s AS INTEGER) AS max_age_s, CAST(c.banner_max AS INTEGER) AS banner_max,
       CASE WHEN c.reason IS NULL THEN (c.n_views + c.thread_count * c.batch_size - 1) // (c.thread_count * c.batch_size) END AS rounds,
       coalesce(u.n, 0) AS unknown_campaigns
FROM checked c LEFT JOIN unknown u USING (run_id)
"""

# Per micro-batch of the report stream: rows in and kept, event-time max,
# watermark, late rows and windows closed.
BATCH_PROGRESS = _KEPT_WITH_SLACK + f""",
rows_in AS (
  SELECT bt.batch_id, count(*) AS rows_in FROM decoded d
  JOIN batches bt ON {_BUCKET_MINUTE.format(c='d.kafka_time')} = bt.b GROUP BY bt.batch_id),
per AS (
  SELECT batch_id, count(*) AS rows_kept,
         count(*) FILTER (WHERE m2 IS NOT NULL AND w_end <= m2 - INTERVAL 10 SECOND) AS rows_late
  FROM slack GROUP BY batch_id),
wm AS (
  SELECT r.batch_id, r.m, lag(r.m) OVER (ORDER BY r.batch_id) - INTERVAL 10 SECOND AS watermark
  FROM running r),
wm2 AS (SELECT *, lag(watermark) OVER (ORDER BY batch_id) AS prev_watermark FROM wm),
groups AS (
  SELECT DISTINCT campaign_id, w_end FROM slack WHERE NOT (m2 IS NOT NULL AND w_end <= m2 - INTERVAL 10 SECOND)),
closed AS (
  SELECT w.batch_id, count(*) AS windows_closed FROM wm2 w JOIN groups g
    ON w.watermark IS NOT NULL AND g.w_end <= w.watermark AND (w.prev_watermark IS NULL OR g.w_end > w.prev_watermark)
  GROUP BY w.batch_id)
SELECT bt.b AS batch_start, coalesce(i.rows_in, 0) AS rows_in, coalesce(p.rows_kept, 0) AS rows_kept,
       w.m AS max_end, w.watermark, coalesce(p.rows_late, 0) AS rows_late, coalesce(c.windows_closed, 0) AS windows_closed
FROM batches bt JOIN wm2 w USING (batch_id)
LEFT JOIN rows_in i USING (batch_id) LEFT JOIN per p USING (batch_id) LEFT JOIN closed c USING (batch_id)
"""

# Minutes where a campaign's views exceed its previous half hour's mean by 3 SD.
SPIKE_MINUTES = UNIQUE_VIEWS + f""",
counts AS (
  SELECT campaign_id, {_BUCKET_MINUTE.format(c='end_timestamp')} AS m, count(*) AS views
  FROM views WHERE end_timestamp IS NOT NULL AND view_id IS NOT NULL AND campaign_id IS NOT NULL GROUP BY ALL),
spans AS (SELECT campaign_id, min(m) AS lo, max(m) AS hi FROM counts GROUP BY ALL),
grid AS (SELECT campaign_id, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS m FROM spans),
dense AS (
  SELECT g.campaign_id, g.m, coalesce(c.views, 0) AS views
  FROM grid g LEFT JOIN counts c ON c.campaign_id = g.campaign_id AND c.m = g.m),
scored AS (
  SELECT *,
    row_number() OVER (PARTITION BY campaign_id ORDER BY m) AS pos,
    avg(views) OVER (PARTITION BY campaign_id ORDER BY m ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS baseline_mean,
    stddev_pop(views) OVER (PARTITION BY campaign_id ORDER BY m ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS baseline_sd
  FROM dense)
SELECT campaign_id, m AS minute_start, views, baseline_mean, baseline_sd
FROM scored WHERE pos > 30 AND views >= 10 AND views > baseline_mean + 3 * baseline_sd
"""

_OPEN_VIEWS = UNIQUE_VIEWS + """,
open_views AS (
  SELECT campaign_id, epoch(date_trunc('second', start_timestamp))::BIGINT AS first,
         epoch(date_trunc('second', end_timestamp))::BIGINT AS past
  FROM views WHERE view_id IS NOT NULL AND campaign_id IS NOT NULL)
"""

# Most views of a campaign open in one second: looked for at each second in which one starts.
MOST_OPEN_VIEWS = _OPEN_VIEWS + """,
at_starts AS (
  SELECT s.campaign_id, s.first,
         (SELECT count(*) FROM open_views v WHERE v.campaign_id = s.campaign_id AND v.first <= s.first AND v.past > s.first) AS n
  FROM (SELECT DISTINCT campaign_id, first FROM open_views WHERE past > first) s)
SELECT campaign_id, max(n) AS peak_views, to_timestamp(arg_min(first, (-n, first))) AS peak_start
FROM at_starts GROUP BY ALL
"""

# Seconds of each minute during which views of 1 to 1800 seconds were open.
EXPOSURE_MINUTES = _OPEN_VIEWS + """,
minutes AS (
  SELECT *, unnest(range(first // 60, (past - 1) // 60 + 1)) * 60 AS m
  FROM open_views WHERE past - first BETWEEN 1 AND 1800)
SELECT campaign_id, to_timestamp(m) AS minute_start, count(*) AS open_views,
       CAST(sum(least(past, m + 60) - greatest(first, m)) AS BIGINT) AS exposure_s
FROM minutes GROUP BY ALL
"""

# Landed views that no broker record names, each with its earliest file and line.
UNDELIVERED_VIEWS = DECODED + "," + _FILE_CTES + """
SELECT view_id, file_path, line_number FROM f_decoded
WHERE is_obj AND view_id IS NOT NULL AND end_timestamp IS NOT NULL AND campaign_id IS NOT NULL
  AND view_id NOT IN (SELECT view_id FROM decoded WHERE view_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY file_time, file_path, line_number) = 1
"""

# Ids that a deduplicating stream remembers before 10:00 and at its end: each id from its first delivery on.
REMEMBERED_IDS = UNIQUE_VIEWS + """
SELECT view_id, kafka_time < TIMESTAMPTZ '2026-03-02 10:00:00+00' AS at_stop, true AS at_end FROM views
"""

# Folders of the hour's report slice.
NETWORK_HOUR_FOLDERS = f"""
SELECT DISTINCT 'network_id=' || network_id || '/minute_timestamp=' || minute_timestamp AS folder FROM ({NETWORK_HOUR_SLICE})
"""
