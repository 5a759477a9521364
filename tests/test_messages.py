"""Message jobs: publishing round-trips exactly, the quarantine loses nothing,
and the lateness report follows a plain scan in offset order."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmetrics.plans import messages as M
from tripmetrics.sources.landed import Lake
from tripmetrics.sources.schemas import GREEN_RAW

FILE = "green_tripdata_2019-10.csv.gz"


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_full_records_round_trip(spark, sf_odd):
    green = Lake(spark, sf_odd).green()
    payloads = M.publish_full_records(green, FILE)
    decoded = payloads.select(F.from_json("payload", GREEN_RAW).alias("r")).select("r.*")
    expected = green.filter(F.col("filename") == FILE).select(*GREEN_RAW.fieldNames())
    assert _multiset(decoded) == _multiset(expected)
    assert payloads.filter(~F.col("payload").contains('"ehail_fee":null')).count() == \
        expected.filter(F.col("ehail_fee").isNotNull()).count()


def test_seven_field_messages_round_trip(spark, sf_odd):
    green = Lake(spark, sf_odd).green()
    fields = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
              "passenger_count", "trip_distance", "tip_amount"]
    schema = ("lpep_pickup_datetime string, lpep_dropoff_datetime string, PULocationID int, "
              "DOLocationID int, passenger_count int, trip_distance double, tip_amount double")
    decoded = M.publish_trip_events(green, FILE).select(
        F.from_json("payload", schema).alias("r")).select(*[f"r.{f}" for f in fields])
    expected = green.filter(F.col("filename") == FILE).select(
        "lpep_pickup_datetime", "lpep_dropoff_datetime", "pulocationid", "dolocationid",
        "passenger_count", "trip_distance", "tip_amount")
    assert _multiset(decoded) == _multiset(expected)


def test_quarantine_plus_decoded_is_every_trip_message(spark, sf_odd):
    msgs = Lake(spark, sf_odd).messages()
    good, bad = M.decode_with_quarantine(msgs)
    offsets = sorted([r[0] for r in good.select("msg_offset").collect()]
                     + [r[0] for r in bad.select("msg_offset").collect()])
    expected = sorted(r[0] for r in msgs.filter(F.col("topic") == "trip-events")
                      .select("msg_offset").collect())
    assert offsets == expected
    assert {r.reason for r in bad.collect()} <= {"malformed", "bad_event_time"}


def test_late_report_follows_offset_order(spark, sf_odd):
    msgs = M.with_event_time(Lake(spark, sf_odd).messages())
    rows = sorted(msgs.select("topic", "topic_partition", "msg_offset", "bound_s",
                              F.col("obj").isNull().alias("bad"),
                              F.unix_micros("event_time").alias("t")).collect(),
                  key=lambda r: r.msg_offset)
    expected, best = {}, {}
    for r in rows:
        key = (r.topic, r.topic_partition)
        e = expected.setdefault(key, [0, 0, 0, 0, None])
        e[0] += 1
        if r.bad:
            e[1] += 1
        elif r.t is None:
            e[2] += 1
        else:
            prior = best.get(key)
            if prior is not None and (prior - r.t) / 1e6 > r.bound_s:
                e[3] += 1
                e[4] = max(e[4] or 0, (prior - r.t) / 1e6)
            best[key] = r.t if prior is None else max(prior, r.t)
    got = {(r.topic, r.topic_partition): [r.messages, r.malformed, r.no_event_time, r.late,
                                          r.max_lateness_seconds]
           for r in M.late_message_report(Lake(spark, sf_odd).messages()).collect()}
    assert got == expected
