"""Worker records: one flat record per person, resubmitted over time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulescore.functions.dates import as_of_column, iso_z_date
from rulescore.functions.text import domain, known_text, sorted_reasons, tristate
from rulescore.operators.latest import latest_per_key

GENDERS = ("male", "female", "other")
TEXT_FIELDS = (
    "occupation",
    "marital_status",
    "pregnancy_status",
    "health_status",
    "children_school_or_college",
    "children_married",
    "occupation_of_surviving_spouse",
    "home_ownership_status",
)
TRISTATE_FIELDS = ("spouse_alive", "receiving_pension", "receiving_government_aid")

# Field domains of worker intake; 'unknown' is always allowed as well.
DOMAINS = {
    "gender": ("male", "female", "other"),
    "marital_status": ("Married", "Single", "Divorced", "Separated", "Widowed", "Unmarried"),
    "pregnancy_status": (
        "Pregnant",
        "Delivered first child",
        "Delivered second child",
        "Twins",
        "Miscarriage/ Still born",
        "No pregnancy",
    ),
    "health_status": (
        "Deceased",
        "Hospitalised for more than 5 days",
        "In plaster at residence",
        "Permanent disability as per disability certificate",
        "None",
    ),
    "home_ownership_status": ("Home Owner", "Tenant", "Going to Purchase"),
}

SUBJECT_COLUMNS = [
    "worker_id",
    "age",
    "number_of_children",
    "gender",
    *TEXT_FIELDS,
    "bocw_card_registration_date",
    *TRISTATE_FIELDS,
    "as_of",
]


def latest_workers(workers: DataFrame) -> DataFrame:
    """Each worker's record with the greatest received_at."""
    return latest_per_key(workers, "worker_id", ["received_at"])


def clean_workers(workers: DataFrame, as_of: str | _dt.date | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed subject rows of worker records, one per input row."""
    return workers.select(
        "worker_id",
        *keep,
        "age",
        "number_of_children",
        domain("gender", GENDERS).alias("gender"),
        *[known_text(c).alias(c) for c in TEXT_FIELDS],
        iso_z_date("bocw_card_registration_date").alias("bocw_card_registration_date"),
        *[tristate(c).alias(c) for c in TRISTATE_FIELDS],
        as_of_column(as_of).alias("as_of"),
    )


def worker_subjects(workers: DataFrame, as_of: str | _dt.date | None = None) -> DataFrame:
    """worker_subjects: each worker's latest record, cleaned."""
    return clean_workers(latest_workers(workers), as_of)


def worker_rejects(latest: DataFrame) -> DataFrame:
    """worker_id and sorted reasons for records with malformed or out-of-domain values."""
    reg = F.trim("bocw_card_registration_date")
    checks = [
        ((reg != "") & iso_z_date("bocw_card_registration_date").isNull(), "bad_registration_date"),
        ((F.col("age") < 0) | (F.col("age") > 120), "bad_age"),
        (
            (F.col("number_of_children") < 0)
            | (F.col("number_of_children") != F.floor("number_of_children")),
            "bad_children",
        ),
    ]
    for column, allowed in DOMAINS.items():
        t = F.trim(column)
        checks.append(((t != "") & ~t.isin(*allowed, "unknown"), f"bad_{column}"))
    return (
        latest.select("worker_id", sorted_reasons(*checks).alias("reasons"))
        .filter(F.size("reasons") > 0)
    )
