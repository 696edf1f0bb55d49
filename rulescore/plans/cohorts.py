"""People who meet some criteria but not others, found without scoring anybody again.

Subjects are numbered, and for each criterion two bitmaps say who passes it and
for whom it is unknown.  A bitmap covers one bucket of 32,768 subjects.  Any
question about criteria is then answered by combining a few bitmaps per bucket.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.operators.rules import Rule
from rulescore.operators.scoring import with_flags
from rulescore.plans.households import DEFAULT_AS_OF, SUBJECT_KEYS, household_rules, household_subjects
from rulescore.session import run_dir
from rulescore.sources.sinks import write_table

# A criterion by its rule's name and its position in the rule.
CriterionKey = tuple[str, int]

WOMEN = ("Women workers bicycle aid", 1)
BUILDERS = ("Builder toolkit grant", 1)
CARD_HOLDERS = ("Women workers bicycle aid", 3)


def store_criteria(subjects: DataFrame, rules: Sequence[Rule], keys: Sequence[str], path: str) -> None:
    """Evaluate every criterion once and store who passes it and for whom it is unknown.

    Writes the tables ``subjects`` (keys, bucket, bit) and ``criteria``
    (rule_name, criterion_ord, bucket, passes, unknown).
    """
    staged, flags = with_flags(subjects, rules, keys)
    # Rules share many criteria, and one bitmap serves all that are alike.
    columns, stored = {"never": F.lit(False)}, []
    names: dict[tuple[str | None, ...], str] = {}
    for rule, c in [(rule, c) for rule in rules for c in rule.criteria]:
        flags.scoped(rule)
        test = (rule.name if rule.features else None, c.predicate)
        passes, unknown = names.setdefault(test, f"p{len(names)}"), "never"
        columns[passes] = flags.passes(c)
        if c.probe is not None:
            unknown = names.setdefault((*test, c.probe), f"u{len(names)}")
            columns[unknown] = flags.unknown(c)
        stored.append((rule, c, passes, unknown))
    # Rows of one task get consecutive numbers, which fill its buckets.
    number = F.monotonically_increasing_id()
    flagged = write_table(staged.select(*keys, number.alias("number"), *[v.alias(k) for k, v in columns.items()]), f"{path}/flags")
    place = [F.bitmap_bucket_number("number").alias("bucket"), F.bitmap_bit_position("number").alias("bit")]
    write_table(flagged.select(*keys, *place), f"{path}/subjects")
    bitmaps = flagged.select(*place, *columns).groupBy("bucket").agg(*[F.bitmap_construct_agg(F.when(F.col(c), F.col("bit"))).alias(c) for c in columns])
    entries = [
        F.struct(F.lit(r.name).alias("rule_name"), F.lit(c.ord).alias("criterion_ord"), F.col(passes).alias("passes"), F.col(unknown).alias("unknown"))
        for r, c, passes, unknown in stored
    ]
    write_table(bitmaps.select("bucket", F.inline(F.array(*entries))), f"{path}/criteria")


def has_bit(bitmap: Column, bit: Column) -> Column:
    """Whether a bit is set; false for a NULL bitmap."""
    byte = F.conv(F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def cohort(spark: SparkSession, path: str, meets: Iterable[CriterionKey], lacks: Iterable[CriterionKey]) -> DataFrame:
    """Subjects who pass every criterion in ``meets`` and none in ``lacks``.

    Returns the keys and ``confirmed``, false where a criterion in ``lacks`` is
    unknown.  Empty lists ask for nothing.  Nobody passes a criterion that
    the store doesn't have.
    """
    meets, lacks = set(meets), set(lacks)
    subjects, criteria = (spark.read.parquet(f"{path}/{name}") for name in ("subjects", "criteria"))

    def among(keys: set[CriterionKey]) -> Column:
        return F.struct("rule_name", "criterion_ord").isin([F.struct(F.lit(name), F.lit(number)) for name, number in sorted(keys)]) if keys else F.lit(False)

    asked = criteria.filter(among(meets | lacks))
    combined = asked.groupBy("bucket").agg(
        F.count_if(among(meets)).alias("n_met"),
        F.bitmap_and_agg(F.when(among(meets), F.col("passes"))).alias("met"),
        F.bitmap_or_agg(F.when(among(lacks), F.col("passes"))).alias("lacked"),
        F.bitmap_or_agg(F.when(among(lacks), F.col("unknown"))).alias("open"),
    )
    joined = subjects.join(combined, "bucket", "left")
    bit = F.col("bit")
    if meets:
        joined = joined.filter((F.col("n_met") == len(meets)) & has_bit(F.col("met"), bit))
    found = joined.filter(~has_bit(F.col("lacked"), bit))
    return found.select(*[c for c in subjects.columns if c not in ("bucket", "bit")], (~has_bit(F.col("open"), bit)).alias("confirmed"))


def criteria_cohort(
    spark: SparkSession,
    base_dir: str,
    as_of: str | _dt.date | None = DEFAULT_AS_OF,
    meets: Sequence[CriterionKey] = (WOMEN, BUILDERS),
    lacks: Sequence[CriterionKey] = (CARD_HOLDERS,),
    out_dir: str | None = None,
) -> DataFrame:
    """Store the household criteria's bitmaps and find a cohort: by default,
    women builders without an unorganised-worker card."""
    out = out_dir or run_dir(spark, "criteria_cohort", base_dir)
    store_criteria(household_subjects(spark, base_dir, as_of), household_rules(spark, base_dir), SUBJECT_KEYS, out)
    return cohort(spark, out, meets, lacks)


def _cohort_sql() -> str:
    from rulescore.plans.households import CRITERION_STATUS_SQL

    is_one = lambda c: f"(rule_name = '{c[0]}' AND criterion_ord = {c[1]})"
    return f"""
SELECT household_id, slot, NOT bool_or({is_one(CARD_HOLDERS)} AND status = 'unknown') AS confirmed
FROM ({CRITERION_STATUS_SQL}) GROUP BY household_id, slot
HAVING bool_or({is_one(WOMEN)} AND status = 'pass') AND bool_or({is_one(BUILDERS)} AND status = 'pass')
  AND NOT bool_or({is_one(CARD_HOLDERS)} AND status = 'pass')
"""


# Expected-result SQL (DuckDB, tables as views).
CRITERIA_COHORT_SQL = _cohort_sql()
