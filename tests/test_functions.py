from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basinframe import functions as fn
from tests.support import INF, NAN, collect_rows, table


def evaluate(spark, function, data_type, cases):
    """Apply a column function to each input in ``cases`` and return an input-to-result dict."""
    df = table(spark, f"x {data_type}", [(value,) for value in cases])
    return dict(
        zip(cases, [row[0] for row in collect_rows(df.select(function(F.col("x"))))])
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {"1.5": 1.5, " -2\t": -2.0, "+.5": 0.5, "5.": 5.0, "1E-2\n": 0.01}
    invalid_inputs = [
        "1,25",
        "1d",
        "2f",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        "1e",
        ".",
        "1 2",
        "٣",
        "",
        None,
    ]
    cases |= dict.fromkeys(invalid_inputs)
    assert evaluate(spark, fn.parse_number, "string", cases) == cases


def test_parse_measurement_handles_inequality_signs_and_decimal_commas(spark):
    cases = {"<1,5": 1.5, ">2.0": 2.0, " 3 ": 3.0, "< 0.5\u00a0": 0.5, "1e3": 1000.0}
    cases |= dict.fromkeys(["1,234.5", "<=5", "1d", "nan", "N.D.", "", None])
    assert evaluate(spark, fn.parse_measurement, "string", cases) == cases


def test_parse_time_accepts_only_valid_iso_dates_and_local_timestamps(spark):
    cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-01-02T03:04:05": datetime(2024, 1, 2, 3, 4, 5),
        # This timestamp falls in a daylight saving time gap in the session time zone.
        "2022-09-11T00:30:00.250": datetime(2022, 9, 11, 0, 30, 0, 250_000),
    }
    cases |= dict.fromkeys(
        [
            "2023-02-29",
            "2024",
            "2024-1-2",
            "02/01/2024",
            "2024-01-02 03:04:05",
            "2024-01-02\n",
        ]
        + ["2024-01-02T24:00:00", "2024-01-02T03:04:05Z", "0000-01-01", "", None]
    )
    assert evaluate(spark, fn.parse_time, "string", cases) == cases


def test_has_valid_month_checks_the_last_two_digits(spark):
    cases = {"201501": True, "201512": True, "7": True}
    cases |= dict.fromkeys(["201513", "201500", "-201501", "bad", None], False)
    assert evaluate(spark, fn.has_valid_month, "string", cases) == cases


def test_is_year_month_requires_yyyymm_format(spark):
    cases = {201501.0: True} | dict.fromkeys(
        [7.0, 201501.5, 1201501.0, NAN, INF, None], False
    )
    assert evaluate(spark, fn.is_year_month, "double", cases) == cases


def test_year_month_to_date(spark):
    cases = {201502: date(2015, 2, 1), None: None}
    assert evaluate(spark, fn.year_month_to_date, "long", cases) == cases
    lenient_results = evaluate(
        spark, lambda x: fn.year_month_to_date(x, strict=False), "long", [201513, 2**62]
    )
    assert list(lenient_results.values()) == [None, None]
    with pytest.raises(PySparkException, match="Not a YYYYMM period: 201513"):
        evaluate(spark, fn.year_month_to_date, "long", [201513])


def test_date_from_parts(spark):
    cases = {2: date(2024, 2, 29), 13: None, None: None}
    month_end = evaluate(
        spark,
        lambda m: fn.date_from_parts(F.lit(2024), m, month_end=True),
        "int",
        cases,
    )
    assert month_end == cases


def test_period_keys(spark):
    expected = {
        "day": date(2024, 2, 10),
        "month": date(2024, 2, 1),
        "month_end": date(2024, 2, 29),
        "month_of_year": 2,
        "year": 2024,
    }
    df = table(spark, "t timestamp_ntz", [(datetime(2024, 2, 10, 23, 59),)])
    keys_df = df.select(*[fn.period_key(F.col("t"), grain) for grain in expected])
    assert collect_rows(keys_df) == [tuple(expected.values())]
    with pytest.raises(ValueError, match="grain"):
        fn.period_key(F.col("t"), "fortnight")


def test_fold_name_strips_acute_accents_but_keeps_tilde_and_diaeresis(spark):
    cases = {"Bogotá, ñü": "BOGOTA, ÑÜ", " río ": " RIO ", None: None}
    assert evaluate(spark, fn.fold_name, "string", cases) == cases


def test_fold_name_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert evaluate(spark, fn.fold_name, "string", ["rio sopó"]) == {
            "rio sopó": "RIO SOPO"
        }
    finally:
        locale_class.setDefault(original_locale)


def test_strip_space_trims_unicode_whitespace(spark):
    cases = {"\t\u00a0a  b\u2003\n": "a  b", " ": "", None: None}
    assert evaluate(spark, fn.strip_space, "string", cases) == cases


def test_mean_of_equal_values_is_exact(spark):
    assert spark.range(100_000).agg(fn.mean(F.lit(0.1))).first()[0] == 0.1


def test_column_names_support_special_characters(spark):
    name = "N.T.K. (mg/L), `total`"
    assert collect_rows(spark.range(1).toDF(name).select(fn.column(name))) == [(0,)]
