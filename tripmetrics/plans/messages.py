"""Batch jobs over the archived topic messages.

The streaming jobs (``tripmetrics.streaming``) process messages as they
arrive.  These batch jobs recompute the same results over the whole history:
validation with a quarantine, the late-message report, and backfills of the
session and tumbling-window tables with or without the streams' lateness cut.

Lateness follows the broker order: a message is late when its event time is
more than the bound before the largest event time of the earlier messages
(lower offset) of its topic partition.  That running maximum is computed in
offset chunks (``operators.ordered``), never one task per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmetrics.functions.columns import parse_trip_time
from tripmetrics.functions.messages import (
    TEST_EVENTS, TRIP_EVENTS, TRIP_RECORDS, decode_test_event, decode_trip_event,
    decode_trip_record, encode_json, field, json_object, text_to_epoch_millis_ts,
)
from tripmetrics.operators.ordered import prior_max
from tripmetrics.operators.sessions import sessionize
from tripmetrics.sources.landed import Lake
from tripmetrics.sources.sinks import write_and_read, write_parquet
from tripmetrics.sources.workspace import run_dir

# Event-time field and lateness bound (seconds) of each topic's stream job.
TOPIC_EVENT_TIME = {
    TRIP_EVENTS: ("lpep_dropoff_datetime", 5),
    TRIP_RECORDS: ("lpep_pickup_datetime", 15),
    TEST_EVENTS: ("event_timestamp", 5),
}

SESSION_GAP_SECONDS = 300
TUMBLING_WINDOW = "1 minute"


def event_time(obj, topic: str):
    """The event time of a decoded message of ``topic``."""
    name, _ = TOPIC_EVENT_TIME[topic]
    if topic == TEST_EVENTS:
        return text_to_epoch_millis_ts(field(obj, name))
    return parse_trip_time(field(obj, name))


def with_event_time(messages: DataFrame) -> DataFrame:
    """Messages with ``obj`` (the decoded object, NULL when malformed), the
    topic's ``event_time`` and its lateness ``bound_s``."""
    obj = json_object("payload")
    et, bound = None, None
    for topic, (_, b) in TOPIC_EVENT_TIME.items():
        cond = F.col("topic") == topic
        et = F.when(cond, event_time(F.col("obj"), topic)) if et is None \
            else et.when(cond, event_time(F.col("obj"), topic))
        bound = F.when(cond, F.lit(b)) if bound is None else bound.when(cond, F.lit(b))
    return messages.withColumn("obj", obj).withColumn("event_time", et) \
        .withColumn("bound_s", bound)


def mark_late(messages: DataFrame, chunk: int = 1 << 20, seen: DataFrame | None = None) -> DataFrame:
    """Add ``prior_max`` (largest earlier event time in the topic partition),
    ``lateness_s`` and ``late`` to messages with an ``event_time``.

    ``seen`` (``topic``, ``topic_partition``, ``seen``) holds the largest event
    time of each topic partition before these messages, where others came first.
    """
    rows = prior_max(messages, ["topic", "topic_partition"], "msg_offset",
                     F.unix_micros("event_time"), "__tm_prior", chunk)
    if seen is not None:
        first = seen.select(F.col("topic").alias("__tm_topic"), F.col("topic_partition").alias("__tm_part"),
                            F.unix_micros("seen").alias("__tm_seen"))
        rows = rows.join(first, F.col("topic").eqNullSafe(F.col("__tm_topic"))
                         & F.col("topic_partition").eqNullSafe(F.col("__tm_part")), "left") \
            .withColumn("__tm_prior", F.greatest("__tm_prior", "__tm_seen")) \
            .drop("__tm_topic", "__tm_part", "__tm_seen")
    lateness = (F.col("__tm_prior") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (rows.withColumn("prior_max", F.timestamp_micros("__tm_prior"))
            .withColumn("lateness_s", lateness)
            .withColumn("late", F.coalesce(F.col("lateness_s") > F.col("bound_s"), F.lit(False)))
            .drop("__tm_prior"))


def late_message_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, malformed, without event time, late, and
    the largest lateness among late messages."""
    rows = mark_late(with_event_time(messages))
    ok = F.col("obj").isNotNull()
    has_time = ok & F.col("event_time").isNotNull()
    late = has_time & F.col("late")
    return rows.groupBy("topic", "topic_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~ok).cast("long").alias("malformed"),
        F.count_if(ok & F.col("event_time").isNull()).cast("long").alias("no_event_time"),
        F.count_if(late).cast("long").alias("late"),
        F.max(F.when(late, F.col("lateness_s"))).alias("max_lateness_seconds"),
    )


def trip_events(messages: DataFrame) -> DataFrame:
    """Decoded ``trip-events`` messages (malformed ones dropped) with their
    dropoff time as ``event_time``."""
    rows = with_event_time(messages.filter(F.col("topic") == TRIP_EVENTS))
    return rows.filter(F.col("obj").isNotNull()).select(
        "msg_offset", "topic", "topic_partition", "event_time", "bound_s",
        *decode_trip_event(F.col("obj")))


def test_events(messages: DataFrame) -> DataFrame:
    """Decoded ``test-events`` messages (malformed ones dropped)."""
    rows = with_event_time(messages.filter(F.col("topic") == TEST_EVENTS))
    return rows.filter(F.col("obj").isNotNull()).select(
        "msg_offset", "topic", "topic_partition", "event_time", "bound_s",
        *decode_test_event(F.col("obj")))


def trip_records(messages: DataFrame) -> DataFrame:
    """Decoded ``trip-records`` messages (malformed ones dropped) with their pickup time as
    ``event_time`` and a ``digest`` that messages of equal text share."""
    rows = with_event_time(messages.filter(F.col("topic") == TRIP_RECORDS))
    return rows.filter(F.col("obj").isNotNull()).select(
        "msg_offset", "topic", "topic_partition", "event_time", "bound_s",
        F.unhex(F.sha2("payload", 256)).alias("digest"), *decode_trip_record(F.col("obj")))


def on_time(events: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Events with an event time that are not late by their topic's bound, after
    the messages that ``seen`` sums up (see ``mark_late``)."""
    return mark_late(events.filter(F.col("event_time").isNotNull()), seen=seen).filter(~F.col("late"))


def trip_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per pickup and dropoff pair on event (dropoff) time."""
    out = sessionize(
        events, ["pu_location_id", "do_location_id"], "event_time", gap_seconds,
        aggs=[F.count(F.lit(1)).alias("trip_count"),
              F.sum("trip_distance").alias("total_distance"),
              F.sum("passenger_count").alias("total_passengers")])
    return out.select("session_start", "session_end", "pu_location_id", "do_location_id",
                      "session_duration", "trip_count", "total_distance", "total_passengers")


def hourly_revenue(records: DataFrame) -> DataFrame:
    """Trips and their total amount per pickup hour and location."""
    return records.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"),
                           F.col("pulocationid").alias("pu_location_id")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))


def tumbling_hits(events: DataFrame, size: str = TUMBLING_WINDOW) -> DataFrame:
    """Events per one-minute window (start on whole minutes) and test value."""
    return (events.filter(F.col("event_timestamp").isNotNull())
            .groupBy(F.window("event_timestamp", size).start.alias("event_hour"), "test_data")
            .agg(F.count(F.lit(1)).alias("num_hits")))


def longest_streak(sessions: DataFrame) -> DataFrame:
    """The session(s) ranked first by duration, then trip count."""
    top = sessions.agg(F.max(F.struct("session_duration", "trip_count")).alias("__tm_top"))
    return (sessions.join(F.broadcast(top),
                          (F.col("session_duration") == F.col("__tm_top.session_duration"))
                          & (F.col("trip_count") == F.col("__tm_top.trip_count")))
            .select("pu_location_id", "do_location_id", "session_start", "session_end",
                    "session_duration", "trip_count"))


def decode_with_quarantine(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``trip-events`` messages into decoded rows (typed, keyed by
    offset) and a quarantine of unreadable ones with a reason."""
    rows = with_event_time(messages.filter(F.col("topic") == TRIP_EVENTS))
    good = rows.filter(F.col("obj").isNotNull() & F.col("event_time").isNotNull()).select(
        "msg_offset",
        parse_trip_time(field(F.col("obj"), "lpep_pickup_datetime")).alias("pickup_datetime"),
        F.col("event_time").alias("dropoff_datetime"),
        *[c for c in decode_trip_event(F.col("obj"))[2:]])
    bad = rows.filter(F.col("obj").isNull() | F.col("event_time").isNull()).select(
        "msg_offset", "payload",
        F.when(F.col("obj").isNull(), F.lit("malformed")).otherwise(F.lit("bad_event_time"))
        .alias("reason"))
    return good, bad


def publish_trip_events(green: DataFrame, filename: str) -> DataFrame:
    """One JSON message of the seven trip-event fields per row of a file."""
    rows = green.filter(F.col("filename") == filename)
    return encode_json(rows, [
        ("lpep_pickup_datetime", F.col("lpep_pickup_datetime")),
        ("lpep_dropoff_datetime", F.col("lpep_dropoff_datetime")),
        ("PULocationID", F.col("pulocationid").cast("int")),
        ("DOLocationID", F.col("dolocationid").cast("int")),
        ("passenger_count", F.col("passenger_count")),
        ("trip_distance", F.col("trip_distance")),
        ("tip_amount", F.col("tip_amount")),
    ])


def publish_full_records(green: DataFrame, filename: str) -> DataFrame:
    """One JSON message per row of a file with every raw column but ``filename``."""
    rows = green.filter(F.col("filename") == filename)
    return encode_json(rows, [(c, F.col(c)) for c in rows.columns if c != "filename"])


def publish_topic(payloads: DataFrame, topic: str, time_field: str, path: str, partitions: int = 4) -> None:
    """Append messages (``payload``) to an archived topic that ``streaming.source`` reads.

    They are dealt over the topic's partitions.  Offsets are unique and grow with the text
    of ``time_field``, in each partition too; numbers in between may be missing.
    """
    ordered = payloads.orderBy(F.get_json_object("payload", f"$.{time_field}"), "payload")
    (ordered.select(F.monotonically_increasing_id().alias("msg_offset"), F.lit(topic).alias("topic"),
                    F.pmod(F.xxhash64("payload"), F.lit(partitions)).cast("int").alias("topic_partition"),
                    "payload", F.current_timestamp().alias("published_at"))
     .write.mode("append").parquet(path))


def write_messages(payloads: DataFrame, topic_dir: str) -> DataFrame:
    """Write messages to a topic folder (one Parquet ``payload`` column) and
    return them read back; the write is complete when this returns."""
    return write_and_read(payloads, topic_dir)


# ---------------------------------------------------------------------------
# Runnable jobs over a lake folder.
# ---------------------------------------------------------------------------

def decode_trip_messages_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write decoded trip messages and the quarantine; return the decoded rows."""
    good, bad = decode_with_quarantine(Lake(spark, lake_dir).messages())
    out = run_dir(spark, "messages")
    write_parquet(bad, f"{out}/trip_events_quarantine")
    return write_and_read(good, f"{out}/trip_events_decoded")


def late_message_report_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    return late_message_report(Lake(spark, lake_dir).messages())


def trip_sessions_batch_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Sessions over the whole history, no lateness cut."""
    return trip_sessions(trip_events(Lake(spark, lake_dir).messages())
                         .filter(F.col("event_time").isNotNull()))


def tumbling_hits_batch_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per-minute test-event counts over the whole history, no lateness cut."""
    return tumbling_hits(test_events(Lake(spark, lake_dir).messages()))


def longest_trip_streak_job(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The longest session among the sessions the stream keeps (lateness cut
    applied, as the stream does)."""
    events = on_time(trip_events(Lake(spark, lake_dir).messages()))
    return longest_streak(trip_sessions(events))


def stream_publish_trips_job(spark: SparkSession, lake_dir: str,
                             filename: str = "green_tripdata_2019-10.csv.gz") -> DataFrame:
    """Publish one month of green trips as seven-field messages to a topic folder."""
    payloads = publish_trip_events(Lake(spark, lake_dir).green(), filename)
    return write_messages(payloads, f"{run_dir(spark, 'topics')}/green-trips")


def stream_publish_full_records_job(spark: SparkSession, lake_dir: str,
                                    filename: str = "green_tripdata_2019-10.csv.gz") -> DataFrame:
    """Publish one month of green trips as full-record messages to a topic folder."""
    payloads = publish_full_records(Lake(spark, lake_dir).green(), filename)
    return write_messages(payloads, f"{run_dir(spark, 'topics')}/green-data")
