"""Permissive decoding of view payloads.

All payloads below are made up for the test, including the damaged ones.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from adpulse.functions.payload import decode_view, is_json_object, raw_text
from adpulse.plans.report import encode_view

UTC = dt.timezone.utc


def _decode(spark, payloads):
    df = spark.createDataFrame([(p,) for p in payloads], "s string")
    rows = df.select(decode_view("s").alias("v")).select("v.*").collect()
    return [r.asDict() for r in rows]


def ts(*args):
    return dt.datetime(*args)


def test_valid_and_partially_valid_payloads(spark):
    rows = _decode(
        spark,
        [
            '{"view_id": "a", "start_timestamp": "2026-03-02T10:00:00", "end_timestamp": "2026-03-02 10:00:05.25",'
            ' "banner_id": 5, "campaign_id": 70, "sdk": "ios"}',
            '{"view_id": 123, "start_timestamp": 1772445600, "end_timestamp": "2026-03-02T11:00:05+01:00",'
            ' "banner_id": "5", "campaign_id": 70.0}',
            '{"view_id": "  PAD  ", "start_timestamp": "N/A", "end_timestamp": "2026-03-02T10:00:05Z",'
            ' "banner_id": 3000000000, "campaign_id": null}',
        ],
    )
    assert rows[0] == {
        "view_id": "a",
        "start_timestamp": ts(2026, 3, 2, 10, 0, 0),
        "end_timestamp": ts(2026, 3, 2, 10, 0, 5, 250000),
        "banner_id": 5,
        "campaign_id": 70,
    }
    assert rows[1] == {
        "view_id": "123",
        "start_timestamp": ts(2026, 3, 2, 10, 0, 0),
        "end_timestamp": ts(2026, 3, 2, 10, 0, 5),
        "banner_id": None,
        "campaign_id": None,
    }
    assert rows[2] == {
        "view_id": "  PAD  ",
        "start_timestamp": None,
        "end_timestamp": ts(2026, 3, 2, 10, 0, 5),
        "banner_id": None,
        "campaign_id": None,
    }


def test_broken_payloads_give_all_nulls(spark):
    broken = [
        '﻿{"view_id": "bom", "campaign_id": 70}',
        '[{"view_id": "arr"}]',
        '{"view_id": "cut", "campaign_id": 70, "end_ti',
        '{"view_id" "no colon"}',
        "plain text",
        "",
        None,
        "{}",
        '{"viewId": "camel", "campaignId": 70}',
    ]
    for row in _decode(spark, broken):
        assert set(row.values()) == {None}


def _with(field, value):
    """A payload whose other fields are sound, with ``value`` as JSON text for ``field``."""
    fields = {
        "view_id": '"a"',
        "start_timestamp": "1772445600",
        "end_timestamp": "1772445600",
        "banner_id": "5",
        "campaign_id": "70",
    } | {field: value}
    return "{" + ", ".join(f'"{k}": {v}' for k, v in fields.items()) + "}"


@pytest.mark.parametrize("field, forms", [
    ("view_id", {
        '"x y"': "x y", '"q\\"q"': 'q"q', '""': "", "12": "12", "12345678901234567890": "12345678901234567890",
        "1.50": "1.50", "1e3": "1e3", "-0": "-0", "1E+400": "1E+400",
        "1234567890123456789012345678901234567890121": "1234567890123456789012345678901234567890121",
        "1234567890123456789012345678901234567890122": "1234567890123456789012345678901234567890122",
        "true": None, '{"a": 1}': None, "[1, 2]": None, "null": None,
    }),
    ("end_timestamp", {
        '"2026-03-02T10:00:00"': ts(2026, 3, 2, 10),
        '"2026-03-02 10:00:00.5"': ts(2026, 3, 2, 10, 0, 0, 500000),
        '"2026-03-02T10:00:00Z"': ts(2026, 3, 2, 10),
        '"2026-03-02T10:00:00.250-05:30"': ts(2026, 3, 2, 15, 30, 0, 250000),
        "1772445600": ts(2026, 3, 2, 10),
        '"2026"': None, '"2026-03-02"': None, '"12:30:00"': None, '"2026-03-02T10:00:00 Europe/Paris"': None,
        '"2026-13-02T10:00:00"': None, '"1772445600"': None, "1772445600.5": None, "9000000000000000000": None,
        "true": None, "[1772445600]": None, "null": None,
    }),
    ("campaign_id", {
        "0": 0, "-7": -7, "2147483647": 2147483647, "2147483648": None, '"70"': None, "70.0": None, "7e1": None,
        "true": None, "[70]": None, "null": None,
    }),
])
def test_forms_of_a_field(spark, field, forms):
    rows = _decode(spark, [_with(field, value) for value in forms])
    assert {value: row[field] for value, row in zip(forms, rows)} == forms
    other = "banner_id" if field != "banner_id" else "campaign_id"
    assert {row[other] for row in rows} == {5}


def test_a_numeric_id_is_taken_from_its_own_member(spark):
    payloads = [
        '{"note": "\\"view_id\\": 7.0", "view_id" :\n1.50}',
        '{"view_id": 1.50, "debug": {"view_id": 2.50}}',
        '{"view_id": 3.50, "view_id": 4.50}',
        '{"view_id": 5.50, "view_id": "b"}',
    ]
    assert [r["view_id"] for r in _decode(spark, payloads)] == ["1.50", "1.50", "4.50", "b"]


def test_only_a_single_object_counts(spark):
    sound = _with("view_id", '"a"')
    alone = [sound, f" {sound}\n", sound.replace("}", ', "tags": ["]", "}"]}'), "{}", '{"view_id": "b", "view_id": "a"}']
    broken = [f"{sound}{tail}" for tail in (" junk", sound, f", {sound}", "] junk", "} junk", ', "b": 1} junk', ", 0] junk")]
    broken += [f"[{sound}]", f"\ufeff{sound}", sound.replace('"', "'"), sound.replace("70", "070"), sound[:-1], "5", "null", " ", ""]
    df = spark.createDataFrame([(t,) for t in alone + broken], "s string")
    assert [r[0] for r in df.select(is_json_object("s")).collect()] == [True] * len(alone) + [False] * len(broken)
    rows = _decode(spark, alone + broken)
    assert [r["view_id"] for r in rows] == ["a", "a", "a", None, "a"] + [None] * len(broken)
    assert all(set(r.values()) == {None} for r in rows[len(alone):])


def test_encode_then_decode_round_trip(spark):
    rows = [("v1", ts(2026, 3, 2, 9, 0, 0, 900000), ts(2026, 3, 2, 9, 1, 1, 100000), 7, 70), ("v2", None, None, None, 10)]
    df = spark.createDataFrame(rows, "view_id string, start_timestamp timestamp, end_timestamp timestamp, banner_id int, campaign_id int")
    encoded = df.select("*", encode_view().alias("payload"))
    texts = [r["payload"] for r in encoded.collect()]
    first = json.loads(texts[0])
    assert list(first) == ["view_id", "start_timestamp", "end_timestamp", "banner_id", "campaign_id"]
    assert first["start_timestamp"] == "2026-03-02T09:00:00"
    assert list(json.loads(texts[1])) == ["view_id", "campaign_id"]
    back = encoded.select(decode_view(raw_text(F.col("payload").cast("binary"))).alias("v")).select("v.*")
    expected = df.select(
        "view_id",
        F.date_trunc("second", "start_timestamp").alias("start_timestamp"),
        F.date_trunc("second", "end_timestamp").alias("end_timestamp"),
        "banner_id",
        "campaign_id",
    )
    assert sorted(back.collect()) == sorted(expected.collect())
