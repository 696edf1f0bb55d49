"""Applications judged by the rules that were in force on their day.

Rule versions are stored with their first day.  A household belongs to the last
version that began on or before its survey day, so neither the day of the run
nor a later version changes decisions on earlier applications.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.operators import households as hh
from rulescore.operators.rules import load_catalogs
from rulescore.operators.scoring import score
from rulescore.plans.households import MEMBER_INPUT, SUBJECT_KEYS, latest
from rulescore.session import run_dir
from rulescore.sources.sinks import write_table

OUTCOME = "household_id string, slot int, rule_name string, survey_day date, rules_from date, eligible boolean, score double"


def in_force(subjects: DataFrame, first_days: list) -> DataFrame:
    """``subjects`` with ``rules_from``, the last of ``first_days`` on or before
    their survey_day.  Those surveyed before all of them are left out."""
    days = F.array(*[F.lit(day) for day in first_days]).cast("array<date>")
    latest_day = F.array_max(F.filter(days, lambda day: day <= F.col("survey_day")))
    return subjects.withColumn("rules_from", latest_day).filter("rules_from IS NOT NULL")


def screening_by_version(subjects: DataFrame, versions: DataFrame, path: str) -> DataFrame:
    """Score household subjects (with survey_day) by the rules in force on that day.

    ``versions`` is a rule table with ``rules_from``, the first day of each
    version.  Subjects are written by version, so that each is read and
    scored once, by its own rules.
    """
    spark = subjects.sparkSession
    stored = write_table(versions, f"{path}/rule_versions")
    first_days = sorted(r.rules_from for r in stored.select("rules_from").distinct().collect() if r.rules_from is not None)
    dated = write_table(in_force(subjects, first_days), f"{path}/subjects", partition_by=["rules_from"]) if first_days else None
    parts = [spark.createDataFrame([], OUTCOME)]
    for day in first_days:
        rules = load_catalogs(stored.filter(F.col("rules_from") == F.lit(day)))["household"]
        if rules:
            people = dated.filter(F.col("rules_from") == F.lit(day)).withColumn("rules_from", F.lit(day))
            parts.append(score(people, rules, [*SUBJECT_KEYS, "survey_day", "rules_from"]).select(*parts[0].columns))
    return reduce(DataFrame.union, parts)


def rules_in_force_screening(spark: SparkSession, base_dir: str, versions: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Each household's latest submission, scored by the rules of its survey day.

    Ages count on that day too.
    """
    out = out_dir or run_dir(spark, "rules_in_force_screening", base_dir)
    rows = latest(spark, base_dir, MEMBER_INPUT).withColumn("survey_day", F.to_date("surveyed_at"))
    subjects = hh.subject_rows(rows, F.col("survey_day"), keep=("household_id", "survey_day"))
    return screening_by_version(subjects, versions, out)
