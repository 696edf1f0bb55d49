"""Sectioned requests: a household plus three differently shaped member lists.

The lists (``bocw``, ``pmmvy``, ``rte``) are conformed to one struct with the
union of their fields and concatenated, so a request row carries all of its
members next to its household: joining members to their household needs no
shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescore.functions.dates import as_of_column, iso_z_date, years_crossed
from rulescore.functions.text import blank_to_null, domain, sorted_reasons, tristate
from rulescore.operators.arrays import explode_structs
from rulescore.operators.latest import latest_per_key

SECTIONS = ("bocw", "pmmvy", "rte")
GENDERS = ("male", "female", "transgender", "other")

# Union of the member fields of the three lists, in output order.
UNION_FIELDS = [
    "id",
    "family_id",
    "name",
    "dob",
    "gender",
    "class",
    "occupation",
    "labour_card_status",
    "renewal_date",
    "marital_status",
    "wife_or_cw_pregnant",
    "pregnancy_status",
    "have_children",
    "children_school",
    "children_college",
    "last_child_270_days",
]
LIST_FIELDS = ["dsw", "received_benefits"]

SECTION_FIELDS = {
    "bocw": {
        "id", "family_id", "name", "dob", "occupation", "labour_card_status",
        "renewal_date", "marital_status", "wife_or_cw_pregnant", "pregnancy_status",
        "have_children", "children_school", "children_college", "received_benefits",
    },
    "pmmvy": {
        "id", "family_id", "name", "dob", "gender", "pregnancy_status",
        "last_child_270_days", "dsw", "received_benefits",
    },
    "rte": {"id", "family_id", "name", "dob", "gender", "class", "dsw"},
}

TEXT_FIELDS = (
    "occupation",
    "labour_card_status",
    "marital_status",
    "pregnancy_status",
    "class",
    "children_school",
    "children_college",
)


def _conform(section: str, m: Column, i: Column) -> Column:
    present = SECTION_FIELDS[section]
    empty = F.array().cast("array<string>")
    fields = [F.lit(section).alias("section"), (i + 1).alias("position")]
    for f in UNION_FIELDS:
        fields.append((m[f] if f in present else F.lit(None).cast("string")).alias(f))
    for f in LIST_FIELDS:
        fields.append((F.coalesce(m[f], empty) if f in present else empty).alias(f))
    return F.struct(*fields)


def _conformer(section: str):
    return lambda m, i: _conform(section, m, i)


def union_members(requests: DataFrame) -> Column:
    """All members of a request's three lists as one array of conformed structs."""
    return F.concat(
        *[F.transform(F.coalesce(F.col(s), F.array()), _conformer(s)) for s in SECTIONS]
    )


def union_member_rows(requests: DataFrame) -> DataFrame:
    """sectioned_union_members: one row per list entry of every request."""
    rows = explode_structs(requests, ["request_id"], union_members(requests), "section")
    return rows.select(
        "request_id",
        "section",
        "position",
        F.col("id").alias("member_id"),
        "family_id",
        "name",
        "dob",
        "gender",
        "class",
        "dsw",
        "received_benefits",
        F.size("dsw").alias("n_dsw"),
    )


def latest_requests(requests: DataFrame) -> DataFrame:
    """Per household id, the request with greatest received_at, then request_id."""
    return latest_per_key(
        requests, F.col("household.id"), ["received_at", "request_id"], key_name="_household_id"
    )


def subject_rows(latest: DataFrame, as_of: str | _dt.date | None = None, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """sectioned_subjects: members whose family_id is their request's household,
    with the ``keep`` columns of their request."""
    members = F.filter(union_members(latest), lambda m: m["family_id"] == F.col("household.id"))
    staged = latest.select(*keep, "household", members.alias("_m"))
    return typed_subjects(explode_structs(staged, [*keep, "household"], "_m", "section"), as_of, keep)


def typed_subjects(members: DataFrame, as_of: str | _dt.date | None = None, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Subjects of the sectioned catalog from conformed member rows that carry their ``household``."""
    household = F.col("household")
    dob = iso_z_date("dob")
    return members.select(
        *keep,
        household["id"].alias("household_id"),
        "section",
        "position",
        F.col("id").alias("member_id"),
        "name",
        dob.alias("dob"),
        domain("gender", GENDERS).alias("gender"),
        *[blank_to_null(c).alias(c) for c in TEXT_FIELDS],
        tristate("wife_or_cw_pregnant").alias("wife_or_cw_pregnant"),
        tristate("have_children").alias("have_children"),
        "dsw",
        "received_benefits",
        blank_to_null(household["place_of_residence"]).alias("por"),
        household["annual_income"].alias("annual_income"),
        years_crossed(dob, as_of_column(as_of)).alias("age_years"),
        as_of_column(as_of).alias("as_of"),
    )


def key_rejects(requests: DataFrame) -> DataFrame:
    """Members whose id repeats in the request or whose family_id is not the household."""
    staged = requests.select(
        "request_id",
        F.col("household.id").alias("_hid"),
        union_members(requests).alias("_m"),
    )
    ids = F.transform(F.col("_m"), lambda m: m["id"])

    def check(m: Column) -> Column:
        return F.struct(
            m["section"].alias("section"),
            m["position"].alias("position"),
            m["id"].alias("member_id"),
            sorted_reasons(
                (F.size(F.filter(ids, lambda x: x == m["id"])) > 1, "duplicate_id"),
                (
                    ~m["family_id"].eqNullSafe(F.col("_hid")) | m["family_id"].isNull(),
                    "no_family",
                ),
            ).alias("reasons"),
        )

    flagged = explode_structs(staged, ["request_id"], F.transform(F.col("_m"), check), "section")
    return flagged.filter(F.size("reasons") > 0)
