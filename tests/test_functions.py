"""Column helpers on odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlens.functions import labels, time


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int32_codes(spark):
    values = ["98", " -1 ", "+5", "2147483647", "-2147483648", "2147483648", "1.5", "1e2", "", "Texas", "\t7\n", None]
    got = _eval(spark, values, labels.converts_to_int32)
    assert got == [True, True, True, True, True, False, False, False, False, False, True, False]


def test_damage_levels(spark):
    values = ["DAMAGED 7 HIGHEST", "DAMAGED 10", "damaged 5", "DAMAGED  5", "DAMAGED 5 ", "NO DAMAGE", "UNKNOWN", None]
    assert _eval(spark, values, labels.damage_level) == [7, 10, None, None, 5, None, None, None]


def test_label_normal_form(spark):
    # Made-up label variants.
    values = ["  ford\t motor  ", "FORD MOTOR", "SPËED", "a\nb", None]
    assert _eval(spark, values, labels.normalize_label) == ["FORD MOTOR", "FORD MOTOR", "SPËED", "A B", None]


def test_narrative_terms(spark):
    # Made-up narrative text.
    df = spark.createDataFrame([("Driver fled; U-TURN at 5th St., café",), ("",), (None,)], "NARRATIVE string")
    got = [r[0] for r in df.select(labels.terms("NARRATIVE")).collect()]
    assert got[0] == ["DRIVER", "FLED", "U", "TURN", "AT", "5TH", "ST", "CAFÉ"]
    assert got[1] == [] and got[2] is None


@pytest.mark.parametrize("tz", ["UTC", "America/Chicago", "Asia/Kolkata"])
def test_utc_parts_ignore_session_time_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        ts = [dt.datetime(2023, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc), dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)]
        df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
        rows = df.select(
            time.utc_date("t"), time.utc_hour("t"), time.utc_year("t"), time.utc_month_start("t"),
            time.utc_years_between("t", 2024, 2024),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [tuple(r) for r in rows] == [
        (dt.date(2023, 12, 31), 23, 2023, dt.date(2023, 12, 1), False),
        (dt.date(2024, 1, 1), 0, 2024, dt.date(2024, 1, 1), True),
    ]
