"""Column expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import random
import string

import pytest
from pyspark.sql import functions as F

from tripmetrics.functions.base_id import base_id, base_id_py
from tripmetrics.functions.columns import (
    decode_payment_type, growth_pct, parse_trip_time, seconds_between, shortest_decimal,
    surrogate_key,
)


def test_base_id_examples(spark):
    rows = [("B02884",), ("B00009",), ("B00010",), ("B05000",), (None,), ("b00123",),
            (" B00021 ",), ("B0012A",), ("B",), ("B00000",), ("B99999999",)]
    got = [r[0] for r in spark.createDataFrame(rows, "b string")
           .select(base_id("b")).collect()]
    assert got[:5] == ["s/b44", "a/009", "e/00a", "e/1388", None]
    assert got == [base_id_py(r[0]) for r in rows]


def test_base_id_matches_python_on_random_bases(spark):
    rnd = random.Random(7)
    alphabet = string.digits + " Ab-"
    rows = [("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))),) for _ in range(2000)]
    rows += [(f"B{rnd.randint(0, 10**7):05d}",) for _ in range(2000)]
    got = [r[0] for r in spark.createDataFrame(rows, "b string").select(base_id("b")).collect()]
    assert got == [base_id_py(r[0]) for r in rows]


def test_payment_type_decoding(spark):
    df = spark.createDataFrame([(None,), (9,), (1,), (2,), (6,), (0,)], "p int")
    got = [r[0] for r in df.select(decode_payment_type(F.coalesce("p", F.lit(0)))).collect()]
    assert got == ["EMPTY", "EMPTY", "Credit card", "Cash", "Voided trip", "EMPTY"]


def test_surrogate_key_is_deterministic_and_separates_values(spark):
    df = spark.createDataFrame([(1, "2019-01-01 00:00:00"), (1, "2019-01-01 00:00:00"),
                                (2, "2019-01-01 00:00:00"), (1, None)], "v int, t string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("v"), F.col("t"))).collect()]
    assert keys[0] == keys[1] and len(set(keys)) == 3
    assert all(len(k) == 32 and all(c in "0123456789abcdef" for c in k) for k in keys)


def test_trip_time_parsing_rejects_junk(spark):
    texts = ["2019-10-15 08:12:00", "", None, "2019-02-30 25:61:00", "10/15/2019 08:12 PM",
             "0000-00-00 00:00:00"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_trip_time("t")).collect()]
    assert got[0] is not None and all(v is None for v in got[1:])


def test_growth_and_its_shortest_text(spark):
    df = spark.createDataFrame(
        [("225", "200"), ("97", "100"), ("100", "100"), ("5", None), ("5", "0"), ("-56.5", "100")],
        "cur string, prev string").select(
        F.col("cur").cast("decimal(38,9)").alias("cur"), F.col("prev").cast("decimal(38,9)").alias("prev"))
    rows = df.select(growth_pct("cur", "prev").alias("g")).select(
        "g", shortest_decimal("g").alias("s")).collect()
    assert [r.s for r in rows] == ["12.5", "-3", "0", None, None, "-156.5"]


def test_seconds_between_truncates_toward_zero(spark):
    df = spark.createDataFrame([("2020-01-01 00:00:00.9", "2020-01-01 00:00:01.1")], "a string, b string")
    df = df.select(F.to_timestamp("a").alias("a"), F.to_timestamp("b").alias("b"))
    assert df.select(seconds_between("a", "b"), seconds_between("b", "a")).first() == (0, 0)
