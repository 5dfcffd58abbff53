"""Display texts and request counts for hand-written rows."""

from __future__ import annotations

from starflux.operators import reports


def test_search_cards(spark):
    rows = spark.createDataFrame([
        (1, 1, "K1.01", "Kepler-1 b", "CONFIRMED", 2.4706, 14230.9),
        (1, 2, "K2.01", "", "FALSE POSITIVE X", 0.0, None),
        (2, 1, "K3.01", None, None, None, 0.0),
        (2, 2, "K4.01", None, "", 10.0, 0.4),
    ], "request_id long, rank int, kepoi_name string, kepler_name string, koi_disposition string, "
       "koi_period double, koi_depth double")
    assert sorted(map(tuple, reports.search_cards(rows).collect())) == [
        (1, 1, "Kepler-1 b", "K1.01", "CONFIRMED", "confirmed", "2.47 days", "14231 ppm"),
        (1, 2, "K2.01", "K2.01", "FALSE POSITIVE X", "false-positive x", "Unknown", "Unknown"),
        (2, 1, "K3.01", "K3.01", "Unknown", None, "Unknown", "Unknown"),
        (2, 2, "K4.01", "K4.01", "Unknown", "", "10.00 days", "0 ppm"),
    ]


def test_profile_sheet(spark):
    rows = spark.createDataFrame([
        (1, 290.5, -44.25, 11.346, 500, 1.0, 27.126, 3, 0, 2, 1.0, 0.99, 1.01, 0.0012345),
        (2, None, 0.0, None, 0, 0.0, 5.0, None, None, 0, None, 0.0, None, 0.0),
    ], "star_id long, ra double, dec double, magnitude double, data_points long, time_start double, time_end double, "
       "total long, confirmed long, candidates long, mean double, min double, max double, std double")
    assert sorted(map(tuple, reports.profile_sheet(rows).collect())) == [
        (1, "290.500000°", "-44.250000°", "11.35", "500", "1.00 - 27.13", "3", "0", "2",
         "1.000000", "0.990000", "1.010000", "0.001235"),
        (2, "—", "—", "—", "—", "—", "0", "0", "0", "—", "—", "—", "—"),
    ]


def test_request_outcomes(spark):
    requests = spark.createDataFrame([(1, "search"), (2, "search"), (3, "star"), (4, "kepler"), (5, "kepler")],
                                     "request_id long, kind string")
    answered = spark.createDataFrame([(2,), (4,), (5,), (9,)], "request_id long")
    assert sorted(map(tuple, reports.request_outcomes(requests, answered).collect())) == [
        ("kepler", 2, 2, 0), ("search", 2, 1, 1), ("star", 1, 0, 1)]
