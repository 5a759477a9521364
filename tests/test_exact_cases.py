"""Cases worked out by hand: exact growth, strict JSON, and inputs that must raise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripmetrics.functions.columns import growth_pct
from tripmetrics.plans.reports import distance_bands


@pytest.mark.parametrize("current, previous, expected", [
    ("12494443.43", "12345678.01", "1.20"), ("90", "100", "-10.00"), ("1", "0", None), ("100.005", "100", "0.01")])
def test_growth_is_rounded_once(spark, current, previous, expected):
    row = spark.range(1).select(growth_pct(F.lit(current).cast("decimal(20,3)"), F.lit(previous).cast("decimal(20,3)")).alias("g")).first()
    assert (None if row.g is None else str(row.g)) == expected


def test_bands_need_a_label_each(spark):
    with pytest.raises(ValueError):
        distance_bands(spark.createDataFrame([], "trip_distance double"), edges=[1.0, 2.0])
