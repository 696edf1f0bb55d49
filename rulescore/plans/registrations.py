"""People who seem to be registered in more than one household."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.functions.similarity import similarity
from rulescore.operators import households as hh
from rulescore.operators.arrays import once
from rulescore.plans.households import MEMBER_INPUT, latest


def letters(name: Column) -> Column:
    """The characters of a name as numbers, each with the number of equal ones
    before it, so that common numbers of two names are common characters."""
    characters = F.array_sort(F.transform(F.split(name, ""), lambda c: F.ascii(c).cast("long")))
    # The number of equal ones is in the lower bits.
    return once(characters, lambda found: F.transform(found, lambda c, i: c * F.lit(1 << 32) + i + 1 - F.array_position(found, c)))


def similar_members(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs of ``members`` (household_id, slot, name, dob, pincode) of different
    households with equal dob and pincode and a name similarity of ``threshold``.

    Names that similar are few edits apart and have most of their letters in
    common.  Both are checked in the join, the cheaper one first, and lose no
    pair; the similarity itself is only found for the pairs that are left.
    """
    a, b = (members.select("dob", "pincode", *[F.col(c).alias(f"{c}_{side}") for c in ("household_id", "slot", "name")]) for side in "ab")
    both = F.length("name_a") + F.length("name_b")
    # -1 stands for more edits than the third argument.
    edits = F.call_function("levenshtein", F.col("name_a"), F.col("name_b"), F.floor((1 - threshold) * both + 1e-9).cast("int"))
    shared = 2 * F.size(F.array_intersect(letters(F.col("name_a")), letters(F.col("name_b"))))
    # Spark takes the rows for far fewer and smaller than they are, and would
    # send one side whole to every task.
    pairs = a.hint("merge").join(b, ["dob", "pincode"]).filter(
        (F.col("household_id_a") < F.col("household_id_b")) & (edits >= 0) & (shared >= threshold * both - 1e-9)
    )
    found = pairs.select("household_id_a", "slot_a", "household_id_b", "slot_b", similarity("name_a", "name_b").alias("similarity"))
    return found.filter(F.col("similarity") >= threshold)


def double_registrations(spark: SparkSession, base_dir: str, threshold: float = 0.85) -> DataFrame:
    """Pairs of household members who seem to be one person, misspelt names included."""
    rows = latest(spark, base_dir, (*MEMBER_INPUT, "location")).withColumn("pincode", hh.pincode_text(F.col("location")))
    people = hh.explode_people(hh.with_people(rows.filter("pincode IS NOT NULL")), ["household_id", "pincode"])
    members = people.filter("dob IS NOT NULL").select("household_id", "slot", F.lower("name").alias("name"), "dob", "pincode")
    return similar_members(members, threshold)
