"""Explicit schemas of the intake tables.

Every reader passes one of these, so a file with a drifted or missing column
fails or reads NULL instead of silently changing types.  Survey answers stay
text here; cleaning turns them into typed columns.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _strings(names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names.split()]


LOCATION = StructType(
    _strings(
        "area_type area_locality pincode ward_name ward_number village "
        "survey_village_town_city"
    )
)

MEMBER = StructType(
    _strings(
        "name dob gender relationship_with_respondent actual_relationship "
        "family_role pregnancy job job_other job_type disadvantaged "
        "in_educational_institute education_level prev_year_tenth "
        "prev_year_twelfth tenth_top_ten twelfth_top_ten tenth_percentage_marks "
        "twelfth_percentage_marks has_bocw_card bocw_card_issue_date has_uow_card "
        "uow_card_issue_date"
    )
)

HOUSEHOLDS = StructType(
    [
        StructField("household_id", StringType()),
        StructField("surveyed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
    ]
    + _strings(
        "caste caste_category pr_of_cg has_phone ration_card_type "
        "has_residence_certificate neighbourhood_phone ptgo_or_pvtg "
        "are_forest_dwellers"
    )
    + [
        StructField("location", LOCATION),
        StructField("members", ArrayType(MEMBER)),
        StructField("pregnant_names", ArrayType(StringType())),
    ]
)

WORKERS = StructType(
    [
        StructField("worker_id", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("age", DoubleType()),
    ]
    + _strings(
        "gender occupation marital_status pregnancy_status "
        "bocw_card_registration_date health_status"
    )
    + [StructField("number_of_children", DoubleType())]
    + _strings(
        "children_school_or_college children_married spouse_alive "
        "occupation_of_surviving_spouse receiving_pension "
        "receiving_government_aid home_ownership_status"
    )
)

SECTION_HOUSEHOLD = StructType(
    [
        StructField("id", StringType()),
        StructField("annual_income", DoubleType()),
        StructField("place_of_residence", StringType()),
    ]
)

BOCW_MEMBER = StructType(
    _strings(
        "id family_id name dob occupation labour_card_status renewal_date "
        "marital_status wife_or_cw_pregnant pregnancy_status have_children "
        "children_school children_college"
    )
    + [StructField("received_benefits", ArrayType(StringType()))]
)

PMMVY_MEMBER = StructType(
    _strings("id family_id name dob gender pregnancy_status last_child_270_days")
    + [
        StructField("dsw", ArrayType(StringType())),
        StructField("received_benefits", ArrayType(StringType())),
    ]
)

RTE_MEMBER = StructType(
    _strings("id family_id name dob gender class")
    + [StructField("dsw", ArrayType(StringType()))]
)

SECTIONED_HOUSEHOLDS = StructType(
    [
        StructField("request_id", StringType()),
        StructField("received_at", TimestampNTZType()),
        StructField("household", SECTION_HOUSEHOLD),
        StructField("bocw", ArrayType(BOCW_MEMBER)),
        StructField("pmmvy", ArrayType(PMMVY_MEMBER)),
        StructField("rte", ArrayType(RTE_MEMBER)),
    ]
)

SURVEY_SLOTS = 6
SURVEY_MEMBER_ATTRS = (
    "name dob gender relationship job_type in_education has_bocw_card tenth_marks"
).split()

SURVEY_WIDE = StructType(
    _strings(
        "record_id submitted_at resp_caste resp_category resp_has_phone "
        "resp_ration_card loc_area_type loc_pincode loc_ward_number loc_village "
        "resp_name resp_gender resp_dob resp_job_type resp_has_uow_card"
    )
    + [
        StructField(f"member{s}_{a}", StringType())
        for s in range(1, SURVEY_SLOTS + 1)
        for a in SURVEY_MEMBER_ATTRS
    ]
    + _strings("pregnant1_name pregnant2_name")
)

RULE_CRITERIA = StructType(
    [
        StructField("rule_name", StringType()),
        StructField("rule_id", StringType()),
        StructField("catalog", StringType()),
        StructField("rule_ord", IntegerType()),
        StructField("criterion_ord", IntegerType()),
    ]
    + _strings("predicate probe exclusion department description")
)

RULE_HELPERS = StructType(_strings("rule_name helper_name meaning"))

COLUMN_MAP = StructType(_strings("src section dest data_type"))

TABLES = {
    "households": HOUSEHOLDS,
    "workers": WORKERS,
    "sectioned_households": SECTIONED_HOUSEHOLDS,
    "survey_wide": SURVEY_WIDE,
    "rule_criteria": RULE_CRITERIA,
    "rule_criteria_draft": RULE_CRITERIA,
    "rule_helpers": RULE_HELPERS,
    "column_map": COLUMN_MAP,
}
