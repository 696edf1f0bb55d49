"""Household documents: latest submission, cleaned members and household features.

A household arrives as one row whose ``members`` list holds every person in
survey slot order.  All household-level features (the respondent's role, a
spouse's role, a parent's builder status, sibling rank) only look at members
of the same document, so they are computed with array functions on that list
before it is exploded.  That needs no window and no shuffle beyond the one
that picks each household's latest submission, and the same code scores a
stream, where ranking windows are not allowed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescore.functions.dates import as_of_column, survey_date, years_crossed
from rulescore.functions.text import (
    collapse_whitespace,
    domain,
    lower_text,
    number,
    tristate,
    whole_number,
    blank_to_null,
)
from rulescore.operators.latest import latest_per_key
from rulescore.operators.arrays import explode_structs, once

GENDERS = ("male", "female", "other")
ROLES = ("grandparent", "father", "mother", "child", "in-law", "other")
CHILD_RELATIONSHIPS = ("child", "brother", "sister", "sibling")
PARENT_RELATIONSHIPS = ("father", "mother")
LOCATION_TYPES = ("rural", "urban")
FAMILY_TRISTATES = (
    "pr_of_cg",
    "has_phone",
    "has_residence_certificate",
    "ptgo_or_pvtg",
    "are_forest_dwellers",
)

MEMBER_COLUMNS = [
    "name",
    "gender",
    "dob",
    "relationship",
    "pregnancy",
    "job_type",
    "in_educational_institute",
    "tenth_percentage_marks",
    "twelfth_percentage_marks",
    "has_bocw_card",
    "bocw_card_issue_date",
    "has_uow_card",
    "uow_card_issue_date",
]

# Day of birth, in days since 1970, of members who don't tell it: before any other.
UNKNOWN_BIRTH = -(2**31)

FEATURE_COLUMNS = [
    "family_role",
    "parent_builder",
    "parent_unorganised",
    "sibling_label",
    "child_label",
]


def latest_households(households: DataFrame) -> DataFrame:
    """Each household's latest submission: greatest received_at, then surveyed_at."""
    return latest_per_key(households, "household_id", ["received_at", "surveyed_at"])


def household_answers(m: Column, slot: Column) -> Column:
    """The cleaned answers of one raw member that household features read, with its slot."""
    return F.struct(
        slot.alias("slot"),
        collapse_whitespace(m["name"]).alias("name"),
        domain(m["gender"], GENDERS).alias("gender"),
        survey_date(m["dob"]).alias("dob"),
        m["relationship_with_respondent"].alias("relationship"),
        lower_text(m["job_type"]).alias("job_type"),
        tristate(m["has_bocw_card"]).alias("has_bocw_card"),
        tristate(m["has_uow_card"]).alias("has_uow_card"),
        m["family_role"].alias("supplied_role"),
    )


def own_answers(m: Column) -> dict[str, Column]:
    """The other answers of one raw member, cleaned: they only matter to itself."""
    return {
        "pregnancy": tristate(m["pregnancy"]),
        "in_educational_institute": tristate(m["in_educational_institute"]),
        "tenth_percentage_marks": number(m["tenth_percentage_marks"]),
        "twelfth_percentage_marks": number(m["twelfth_percentage_marks"]),
        "bocw_card_issue_date": survey_date(m["bocw_card_issue_date"]),
        "uow_card_issue_date": survey_date(m["uow_card_issue_date"]),
        "job": m["job"],
    }


def kept_members(members: Column) -> Column:
    """``household_answers`` of the entries that have a usable name (not blank, not 'unknown')."""
    cleaned = F.transform(F.coalesce(members, F.array()), lambda m, i: household_answers(m, i + 1))
    return F.filter(cleaned, lambda x: (x["name"] != "") & (F.lower(x["name"]) != "unknown"))


def _role(x: Column, resp_slot: Column, resp_gender: Column, parent_listed: Column,
          wife_slot: Column, husband_slot: Column) -> Column:
    r = x["relationship"]
    supplied = F.lower(F.trim(x["supplied_role"]))
    respondent_role = (
        F.when(parent_listed, F.lit("child"))
        .when(resp_gender == "male", F.lit("father"))
        .when(resp_gender == "female", F.lit("mother"))
    )
    no_parent = ~parent_listed
    return (
        F.when(x["slot"] == resp_slot, respondent_role)
        .when(r.isNull(), F.when(supplied.isin(*ROLES), supplied))
        .when(r.isin(*PARENT_RELATIONSHIPS), r)
        .when(r.isin(*CHILD_RELATIONSHIPS), F.lit("child"))
        .when(F.lower(F.replace(r, F.lit("-"), F.lit(""))).contains("inlaw"), F.lit("in-law"))
        .when(r.isin("", "other"), F.lit("other"))
        .when(no_parent & (resp_gender == "male") & (x["slot"] == wife_slot), F.lit("mother"))
        .when(no_parent & (resp_gender == "female") & (x["slot"] == husband_slot), F.lit("father"))
    )


def _status_code(card: Column, job_type: Column, job_value: str) -> Column:
    """Three-way status encoded so that max() prefers true, then unknown, then false."""
    return (
        F.when(card | (job_type == job_value), F.lit(2))
        .when(card.isNull() | job_type.isNull(), F.lit(1))
        .otherwise(F.lit(0))
    )


def _decode_status(code: Column) -> Column:
    return F.array(F.lit(False), F.lit(None), F.lit(True))[code]


def _best_parent_status(
    people: Column, card: str, job_value: str, roles: tuple[str, ...] = PARENT_RELATIONSHIPS
) -> Column:
    parents = F.filter(people, lambda y: y["family_role"].isin(*roles))
    codes = F.transform(parents, lambda y: _status_code(y[card], y["job_type"], job_value))
    return _decode_status(F.array_max(codes))


def _best_card(people: Column, role: str) -> Column:
    cards = F.transform(
        F.filter(people, lambda y: y["family_role"] == role),
        lambda y: F.when(y["has_bocw_card"], 2)
        .when(y["has_bocw_card"].isNull(), 1)
        .otherwise(0),
    )
    return _decode_status(F.array_max(cards))


def _rank(people: Column, x: Column) -> Column:
    """1 + members of x's (role, gender) group born later; an unknown birth ranks last."""
    later = F.filter(
        people,
        lambda y: (y["born"] > x["born"]) & y["family_role"].eqNullSafe(x["family_role"]) & y["gender"].eqNullSafe(x["gender"]),
    )
    return F.size(later) + 1


def _letter(x: Column, gendered: bool) -> Column:
    role = x["family_role"]
    child = (
        F.when(x["gender"] == "female", F.lit("g"))
        .when(x["gender"] == "male", F.lit("b"))
        .otherwise(F.lit("o"))
        if gendered
        else F.lit("c")
    )
    return (
        F.when(role == "mother", F.lit("m"))
        .when(role == "father", F.lit("f"))
        .when(role == "child", child)
        .otherwise(F.lit("o"))
    )


def with_people(df: DataFrame, members: str = "members") -> DataFrame:
    """Add ``people``: kept members with role, parent status and sibling rank.

    Every feature reads only the same row's members list, so the result of a
    household never depends on any other household.
    """
    kept = kept_members(F.col(members))
    staged = df.withColumn("_kept", kept)
    k = F.col("_kept")
    respondent = F.try_element_at(
        F.filter(k, lambda x: F.lower(F.trim(x["relationship"])) == "self"), F.lit(1)
    )

    def last_slot(relationship: str) -> Column:
        return F.array_max(F.transform(F.filter(k, lambda x: x["relationship"] == relationship), lambda x: x["slot"]))

    home = F.struct(
        respondent.alias("respondent"),
        # exists() is three-valued: a NULL relationship would make it
        # NULL rather than false, so the test itself is made two-valued.
        F.exists(k, lambda x: F.coalesce(x["relationship"].isin(*PARENT_RELATIONSHIPS), F.lit(False))).alias("parent_listed"),
        last_slot("wife").alias("wife_slot"),
        last_slot("husband").alias("husband_slot"),
    )
    # Every step copies its entries, so what is found out about members is kept
    # beside them, in narrow entries of the same order, and added once at the end.
    roles = once(
        home,
        lambda h: F.transform(
            k,
            lambda x: F.struct(
                _role(
                    x, h["respondent"]["slot"], h["respondent"]["gender"], h["parent_listed"], h["wife_slot"], h["husband_slot"]
                ).alias("family_role"),
                F.coalesce(F.unix_date(x["dob"]), F.lit(UNKNOWN_BIRTH)).alias("born"),
                *[x[c].alias(c) for c in ("gender", "has_bocw_card", "has_uow_card", "job_type")],
            ),
        ),
    )
    staged = staged.withColumn("_roles", roles)
    p = F.col("_roles")
    parents = once(
        F.filter(p, lambda y: y["family_role"].isin(*PARENT_RELATIONSHIPS)),
        lambda of: F.struct(
            _best_parent_status(of, "has_bocw_card", "bocw").alias("parent_builder"),
            _best_parent_status(of, "has_uow_card", "uow").alias("parent_unorganised"),
            _best_parent_status(of, "has_bocw_card", "bocw", ("father",)).alias("father_builder"),
            _best_card(of, "father").alias("father_card"),
            _best_card(of, "mother").alias("mother_card"),
        ),
    )
    ranked = F.transform(p, lambda x: F.struct(x["family_role"].alias("family_role"), _rank(p, x).alias("sibling_rank")))

    def person(x: Column, r: Column, of: Column) -> Column:
        return F.struct(
            *[x[c].alias(c) for c in ("slot", "name", "gender", "dob", "relationship", "job_type", "has_bocw_card", "has_uow_card")],
            *[r[c].alias(c) for c in ("family_role", "sibling_rank")],
            *[of[c].alias(c) for c in ("parent_builder", "parent_unorganised", "father_builder", "father_card", "mother_card")],
        )

    people = once(parents, lambda of: F.zip_with(k, ranked, lambda x, r: person(x, r, of)))
    return staged.withColumn("people", people).drop("_kept", "_roles")


def explode_people(df: DataFrame, keep: list[str], members: str = "members") -> DataFrame:
    """One row per person of ``people`` with the ``keep`` columns of its row.

    What no other member depends on, the person's own answers and the sibling
    labels, is found here: Spark compiles that code for rows, but not for the
    entries of a list, and leaves out what a job doesn't read.
    """
    rows = explode_structs(df, [*keep, F.col(members).alias("_members")], "people", "slot")
    rank = F.col("sibling_rank").cast("string")
    row = F.struct(F.col("family_role").alias("family_role"), F.col("gender").alias("gender"))
    labels = {"sibling_label": F.concat(_letter(row, True), rank), "child_label": F.concat(_letter(row, False), rank)}
    return rows.withColumns(own_answers(F.get("_members", F.col("slot") - 1)) | labels).drop("_members", "sibling_rank")


def member_rows(latest: DataFrame) -> DataFrame:
    """household_members_clean: typed member rows of the given household rows."""
    people = with_people(latest)
    return explode_people(people, ["household_id"]).select(
        "household_id", "slot", *MEMBER_COLUMNS
    )


def subject_rows(
    households: DataFrame,
    as_of: str | _dt.date | None = None,
    keep: tuple[str, ...] = ("household_id",),
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Subjects of the household catalog: members, features, age and as_of.

    ``extra`` adds more per-person features (father_card, mother_card,
    father_builder) for catalogs that use them.
    """
    rows = explode_people(with_people(households), list(keep))
    return rows.select(
        *keep,
        "slot",
        *MEMBER_COLUMNS,
        *FEATURE_COLUMNS,
        *extra,
        years_crossed("dob", as_of_column(as_of)).alias("age_years"),
        as_of_column(as_of).alias("as_of"),
    )


def family_rows(latest: DataFrame) -> DataFrame:
    """household_families_clean: one typed family and location row per household."""
    loc = F.col("location")
    area = F.lower(F.trim(loc["area_type"]))
    return latest.select(
        "household_id",
        blank_to_null("caste").alias("caste"),
        blank_to_null("caste_category").alias("caste_category"),
        blank_to_null("ration_card_type").alias("ration_card_type"),
        *[tristate(c).alias(c) for c in FAMILY_TRISTATES],
        F.coalesce(F.trim("neighbourhood_phone") != "", F.lit(False)).alias("has_neighbourhood_phone"),
        F.when(area.isin(*LOCATION_TYPES), area).alias("location_type"),
        whole_number(loc["pincode"], default=0).alias("pincode"),
        whole_number(loc["ward_number"], default=0).alias("ward_number"),
        blank_to_null(loc["village"]).alias("village"),
    )


def pincode_text(location: Column) -> Column:
    """location.pincode trimmed, with blank and NULL as one NULL group."""
    return blank_to_null(location["pincode"])


def household_join(members: DataFrame, families: DataFrame) -> DataFrame:
    """Members with their family's columns; families without members drop out.

    For member and family tables stored apart (as written by the tables
    export).  Both sides are keyed by household_id; tables bucketed on it
    join without a shuffle.
    """
    return members.join(families, "household_id", "inner")


def flat_features(members: DataFrame) -> DataFrame:
    """Household features of a flat member table (one row per member), by window.

    Needs household_id, slot, family_role, gender, dob, has_bocw_card,
    has_uow_card and job_type.  Adds parent_builder, parent_unorganised,
    father_builder, father_card, mother_card, sibling_label and child_label,
    with the same meaning as in ``with_people``.  Every window is partitioned
    by household_id, so one shuffle (none if the table is already
    partitioned by it) serves them all.
    """
    from pyspark.sql import Window

    hh_window = Window.partitionBy("household_id")
    role = F.col("family_role")
    parent = role.isin(*PARENT_RELATIONSHIPS)

    def best(code: Column, who: Column) -> Column:
        return _decode_status(F.max(F.when(who, code)).over(hh_window))

    builder = _status_code(F.col("has_bocw_card"), F.col("job_type"), "bocw")
    unorganised = _status_code(F.col("has_uow_card"), F.col("job_type"), "uow")
    card = F.when(F.col("has_bocw_card"), 2).when(F.col("has_bocw_card").isNull(), 1).otherwise(0)
    group = Window.partitionBy("household_id", "family_role", "gender").orderBy(F.col("dob").desc_nulls_last())
    rank = F.rank().over(group).cast("string")
    row = F.struct(role.alias("family_role"), F.col("gender").alias("gender"))
    return members.withColumns(
        {
            "parent_builder": best(builder, parent),
            "parent_unorganised": best(unorganised, parent),
            "father_builder": best(builder, role == "father"),
            "father_card": best(card, role == "father"),
            "mother_card": best(card, role == "mother"),
            "sibling_label": F.concat(_letter(row, True), rank),
            "child_label": F.concat(_letter(row, False), rank),
        }
    )
