"""Column helpers and the name-similarity function."""

import datetime as dt

from pyspark.sql import functions as F

from rulescore.functions.dates import completed_years, iso_z_date, survey_date, years_crossed
from rulescore.functions.text import collapse_whitespace, domain, tristate


def test_dates(spark):
    df = spark.createDataFrame(
        [("2000-02-29", "2001-02-28"), ("2000-02-29", "2001-03-01"), ("2005-12-31", "2006-01-01"),
         ("2027-06-01", "2026-01-01")],
        "b string, d string",
    ).select(F.col("b").cast("date").alias("b"), F.col("d").cast("date").alias("d"))
    got = [(r[0], r[1]) for r in df.select(completed_years("b", "d"), years_crossed("b", "d")).collect()]
    assert got == [(0, 1), (1, 1), (0, 1), (-1, -1)]


def test_iso_z_date(spark):
    df = spark.createDataFrame(
        [("2019-03-11T00:00:00.000Z",), ("2019-03-11T00:00:00.1234Z",), ("2019-03-11 00:00:00.000Z",), ("",)],
        "t string",
    )
    got = [r[0] for r in df.select(iso_z_date("t")).collect()]
    assert got == [dt.date(2019, 3, 11), dt.date(2019, 3, 11), None, None]


def test_text(spark):
    df = spark.createDataFrame([(" a \t b\n",), ("YES ",), ("no",), ("unknown",)], "t string")
    got = df.select(collapse_whitespace("t"), tristate("t")).collect()
    assert got[0][0] == "a b"
    assert [r[1] for r in got] == [None, True, False, None]


def test_each_answer_is_lower_cased_once(spark):
    df = spark.createDataFrame([(" Yes ",), ("NO",), ("unknown",), ("",), (None,)], "a string")
    for cleaned, want in ((tristate("a"), [True, False, None, None, None]), (domain("a", ("yes", "no")), ["yes", "no", None, None, None])):
        found = df.select(cleaned.alias("x"))
        assert [r.x for r in found.collect()] == want
        assert found._jdf.queryExecution().optimizedPlan().toString().count("lower(") == 1


def test_survey_dates_are_whole_and_real(spark):
    days = [" 29-02-2024 ", "29-02-2023", "1-2-2024", "01-02-2024\n", "01-02-2024x", "2024-02-01", "", None]
    found = spark.createDataFrame([(d,) for d in days], "d string").select(survey_date("d").alias("x")).collect()
    assert [str(r.x) for r in found] == ["2024-02-29"] + ["None"] * 7
