"""Column functions and small-table operators on rows built in the test."""

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from carepulse.functions.dates import next_period, stay_days
from carepulse.functions.kpi import clamp, patient_identity, review_value, score_message
from carepulse.functions.text import money_text_to_decimal, sentinel_to_null, to_decimal, to_whole
from carepulse.operators.cleaning import tariff_catalog
from carepulse.operators.features import one_hot, standard_scale
from carepulse.operators.kpis import minmax_scaled
from carepulse.operators.profiling import adjusted_skewness, moments, outlier_report, winsorize
from carepulse.operators.quantiles import exact_quantiles


def test_sentinel_only_whole_value(spark):
    df = spark.createDataFrame([("-",), ("Analgon-D",), ("-150000",), (None,)], "v string")
    got = [r[0] for r in df.select(sentinel_to_null("v")).collect()]
    assert got == [None, "Analgon-D", "-150000", None]


def test_number_rules(spark):
    values = ["45000", " 3", "2.0", "2.5", "x", "1 strip", "", "NaN", "1,234", "$45,000.00", "-1", "+7", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    ints = [r[0] for r in df.select(to_whole("v")).collect()]
    assert ints == [45000, 3, 2, None, None, None, None, None, None, None, -1, 7, None]
    money = [r[0] for r in df.select(to_decimal("v")).collect()]
    assert money[0] == decimal.Decimal("45000.00") and money[3] == decimal.Decimal("2.50")
    assert money[7] is None and money[9] is None


def test_money_text(spark):
    df = spark.createDataFrame([("$300,000.00",), ("-$1,000.50",), ("Rp300.000,00",), (None,)], "v string")
    got = [r[0] for r in df.select(money_text_to_decimal("v")).collect()]
    assert got == [decimal.Decimal("300000.00"), decimal.Decimal("-1000.50"), decimal.Decimal("0.00"),
                   decimal.Decimal("0.00")]


def test_tariff_catalog_repairs_label_and_zero_fills(spark, small_dir):
    from carepulse.sources.tables import read_lookups

    rows = tariff_catalog(read_lookups(spark, small_dir)).collect()
    labels = {(r.table_name, r.label) for r in rows}
    assert ("surgery_tariffs", "Khusus") in labels and ("surgery_tariffs", "Kusus") not in labels
    food = [r.price for r in rows if r.price_name == "food_price" and r.label == "Isolasi"]
    assert food == [decimal.Decimal("0.00")]


def test_stay_days_and_next_period(spark):
    df = spark.createDataFrame([(datetime.date(2023, 12, 30), datetime.date(2024, 1, 2), 12, 2023),
                                (datetime.date(2023, 1, 5), datetime.date(2023, 1, 3), 1, 2024)],
                               "a date, b date, m int, y int")
    name, year = next_period("m", "y")
    got = df.select(stay_days("a", "b"), name, year).collect()
    assert [tuple(r) for r in got] == [(4, "January", 2024), (-1, "February", 2024)]


def test_review_identity_clamp_message(spark):
    df = spark.createDataFrame([("Puas", "P1", "F", 30, 1.2), ("Netral", "P1", None, None, -0.1),
                                ("Cukup Puas", "P2", "M", None, 0.125)],
                               "r string, n string, g string, a int, s double")
    got = df.select(review_value("r"), patient_identity("n", "g", "a"), clamp("s"),
                    score_message(F.lit("RSKB"), F.lit("January"), F.lit(2024), clamp("s"))).collect()
    assert got[0][0] == 4.0 and got[1][0] is None and got[2][0] == 3.0
    assert got[0][1] == "P1_F_30" and got[1][1] is None and got[2][1] == "P2_M_nan"
    assert [r[2] for r in got] == [1.0, 0.0, 0.125]
    assert got[0][3] == "Performance score for RSKB in January 2024 is: 100.00"
    assert got[2][3].endswith("is: 12.50")


def test_quantiles_skew_and_bounds_small_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    q = exact_quantiles(df, ["x"], [0.25, 0.75])["x"]
    assert q[0.25] == pytest.approx(1.75) and q[0.75] == pytest.approx(4.75)
    assert adjusted_skewness(moments(df, ["x"])["x"]) == pytest.approx(1.763633, abs=1e-6)
    capped = sorted(r[0] for r in winsorize(df, ["x"]).collect() if r[0] is not None)
    assert capped == [1.0, 2.0, 3.0, 9.25]
    report = outlier_report(df, ["x"]).first()
    assert report.method == "iqr" and report.lower == pytest.approx(-2.75) and report.outliers == 1
    assert report.outlier_pct == pytest.approx(20.0)


def test_quantiles_with_heavy_ties_and_many_values(spark):
    rows = [(float(i % 7),) for i in range(50_000)] + [(1e9,)]
    df = spark.createDataFrame(rows, "x double")
    got = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75], buckets=16, collect_limit=100)["x"]
    values = sorted(r[0] for r in rows)
    import numpy as np

    for p, v in got.items():
        assert v == pytest.approx(float(np.quantile(values, p)))


def test_standard_scale_and_constant_minmax(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, None)], "a double, b double")
    got = standard_scale(df, ["a", "b"]).select("z_a", "z_b").collect()
    assert [r.z_a for r in got[:3]] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r.z_b for r in got[:3]] == [0.0, 0.0, 0.0] and got[3].z_a is None
    scaled = df.select(minmax_scaled("b", (5.0, 5.0)).alias("m")).collect()
    assert [r.m for r in scaled] == [0.0, 0.0, 0.0, None]


def test_one_hot_sorted_categories_and_unseen(spark):
    df = spark.createDataFrame([("a",), ("c",), ("z",)], "b string")
    got = [r[0] for r in df.select(one_hot("b", ["a", "b", "c"])).collect()]
    assert got == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]
