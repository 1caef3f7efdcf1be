"""Purchase totals and weather summaries on hand-made rows."""

from __future__ import annotations

from helpers import rows
from quarry.plans import weather as W
from quarry.sources.sinks import read_current

PURCHASES = "customer_id bigint, product_id bigint, amount double"
READINGS = ("station_id string, obs_date int, measure string, obs_value int, m_flag string, "
            "q_flag string, s_flag string, obs_time string, loaded_at timestamp")


def readings(spark):
    from datetime import datetime

    t = datetime(2020, 1, 3)
    data = [("A", 18000101, "TMIN", -148), ("A", 18000102, "TMIN", -100),
            ("A", 18000101, "TMAX", 250), ("B", 18000101, "TMIN", 0), ("B", 18000101, "PRCP", 999),
            ("B", 18000102, "TMAX", -9999), ("C", 18000101, "tmin", -500),
            ("C", 18000102, "TMIN ", -400), ("C", 18000103, "TMAX", None)]
    return spark.createDataFrame([(s, d, m, v, None, None, "E", None, t) for s, d, m, v in data],
                                 READINGS)


def test_station_extremes(spark):
    df = readings(spark)
    assert rows(W.station_extreme(df, "min")) == [("A", 5.36, "5.36 F"), ("B", 32.0, "32.00 F")]
    assert rows(W.station_extreme(df, "max")) == [("A", 77.0, "77.00 F")]


def test_temperature_range(spark):
    got = sorted(rows(W.station_temperature_range(readings(spark))))
    assert got == [("A", 5.36, 77.0, 77.0 - 5.36), ("B", 32.0, None, None)]


def test_recode_counts_every_code(spark):
    got = {r[0]: (r[1], r[2]) for r in rows(W.recode_with_default(readings(spark)))}
    assert got["TMIN"] == ("minimum temperature", 3)
    assert got["tmin"] == ("Unknown", 1) and got["TMIN "] == ("Unknown", 1)
    assert got["PRCP"] == ("precipitation", 1)


def test_ingest_readings_normalises_and_keeps_latest(spark, scratch_dir):
    from datetime import datetime

    data = [("S", 20200101, " tmax", 10, None, datetime(2020, 1, 2)),
            ("S", 20200101, "TMAX", 12, "X", datetime(2020, 1, 5)),
            ("S", 20200101, "TMAX", 12, "X", datetime(2020, 1, 5)),
            ("S", 20200102, "TMIN", -9999, None, datetime(2020, 1, 3)),
            ("S", 20200103, "TMIN", None, None, datetime(2020, 1, 3))]
    df = spark.createDataFrame(
        [(s, d, m, v, None, q, "E", None, t) for s, d, m, v, q, t in data], READINGS)
    got = rows(W.ingest_readings(spark, df, f"{scratch_dir}/r"))
    assert len(got) == 1
    station, day, measure, value, flag, loaded = got[0]
    assert (station, str(day), measure, value, flag) == ("S", "2020-01-01", "TMAX", 12, "X")
    assert read_current(spark, f"{scratch_dir}/r_rejects").count() == 2


def test_quantiles_are_members_within_rank_error(spark):
    import math

    values = list(range(1, 1001)) + [5] * 200
    df = spark.createDataFrame([("Z", 20200101, "TMAX", v, None, None, "E", None, None)
                                for v in values], READINGS)
    (_, n, p50, p90), = rows(W.approx_temperature_quantiles(df))
    assert n == len(values)
    ordered = sorted(values)
    for q, v in ((0.5, p50), (0.9, p90)):
        r = math.ceil(q * n)
        below = sum(1 for x in ordered if x < v)
        at_or_below = sum(1 for x in ordered if x <= v)
        assert v in values and below <= r - 1 + 0.01 * n and at_or_below >= r - 0.01 * n
