"""The three built-in rule catalogs: household, worker and sectioned benefits.

Each criterion is Spark SQL over the catalog's cleaned subject columns with
``as_of`` bound; ``probe`` names the column whose missing value makes an unmet
criterion unknown (None: the criterion is neutral when unmet).  Ages are
calendar years crossed (``age_years``), tenure is ``year(as_of) -
year(bocw_card_registration_date)``.

Literals follow the programs' published rules, with these corrections: the
maternity card-date gap counts days from the card's issue to as_of, and
four sectioned literals that lie outside their field's domain use the domain
value ('To be Applied', 'Married', 'Delivered 1st Child' /
'Delivered 2nd Child', 'transgender').  Every worker rule carries the
never-true exclusion '1=0', as published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulescore.operators.rules import Rule, rules_from_rows
from rulescore.sources.schemas import RULE_CRITERIA

BUILDER = "has_bocw_card = true OR job_type = 'bocw'"
TENURE = "year(as_of) - year(bocw_card_registration_date) >= {k}"
WORKER_ADULT = "(gender = 'male' AND age >= 21) OR (gender = 'female' AND age >= 18)"
CONSTRUCTION = "occupation IN ('Construction worker')"
MONTHS_OLD = "12 * (year(as_of) - year(dob)) + month(as_of) - month(dob) BETWEEN 223 AND 660"
ENTRY_CLASS = "class IN ('Nursery', 'KG', 'Class 1')"
RESIDENT = "por IN ('Delhi', 'UP')"

# (rule name, rule id, department, [(predicate, probe), ...]) in catalog order.
HOUSEHOLD = [
    ("Mini Mata Mahtari Jatan Yojna", None, "BoCW", [
        ("gender IN ('female', 'other')", "gender"),
        ("pregnancy = true", "pregnancy"),
        (BUILDER, "has_bocw_card"),
        ("datediff(as_of, bocw_card_issue_date) > 90", "bocw_card_issue_date"),
    ]),
    ("Chief Minister Shramik Tool Assistance Scheme", None, "BoCW", [
        (BUILDER, "has_bocw_card"),
        ("age_years BETWEEN 18 AND 50", "dob"),
    ]),
    ("Chief Minister Unorganized Workers Cycle Assistance Scheme", None, "UoW", [
        ("gender IN ('female')", "gender"),
        ("age_years BETWEEN 18 AND 40", "dob"),
        ("has_uow_card = true", "has_uow_card"),
    ]),
    ("Naunihal Scholarship Scheme", None, "BoCW", [
        ("family_role = 'child'", "family_role"),
        ("father_card = true OR mother_card = true", None),
        ("in_educational_institute = true", "in_educational_institute"),
    ]),
    ("Meritorious Student / Student Education Promotion Scheme", None, "BoCW", [
        ("family_role = 'child'", "family_role"),
        ("parent_builder = true", None),
        ("tenth_percentage_marks >= 75 OR twelfth_percentage_marks >= 75", "tenth_percentage_marks"),
    ]),
    ("Noni Sashaktikaran Scheme", None, "BoCW", [
        ("parent_builder = true", None),
        ("sibling_label IN ('g1', 'g2')", None),
        ("age_years BETWEEN 18 AND 21", "dob"),
    ]),
    ("Chief Minister Cycle Assistance Scheme", None, "BoCW", [
        ("(gender = 'female' AND age_years BETWEEN 18 AND 35) OR (gender = 'male' AND age_years BETWEEN 18 AND 50)", "gender"),
        (BUILDER, "has_bocw_card"),
    ]),
    ("Chief Minister Sewing Machine Assistance Scheme", None, "BoCW", [
        ("gender = 'female'", "gender"),
        ("age_years BETWEEN 18 AND 50", "dob"),
        (BUILDER, "has_bocw_card"),
    ]),
    ("Pradhan Mantri Ujjwala Yojana", None, "BoCW", [
        ("gender = 'female' AND family_role = 'mother'", "gender"),
        ("has_bocw_card = true OR job_type = 'bocw' OR father_builder = true", "has_bocw_card"),
    ]),
    ("BoCW E-Rickshaw Scheme", None, "BoCW", [
        ("gender = 'female'", "gender"),
        (BUILDER, "has_bocw_card"),
        ("age_years BETWEEN 18 AND 50", "dob"),
    ]),
    ("Scholarship Scheme for domestic workers", None, "UoW", [
        ("family_role = 'child'", "family_role"),
        ("parent_unorganised = true", None),
        ("in_educational_institute = true", "in_educational_institute"),
    ]),
    ("Scholarship scheme for children of unorganized workers", None, "UoW", [
        ("parent_unorganised = true", None),
        ("child_label IN ('c1', 'c2')", None),
        ("in_educational_institute = true", "in_educational_institute"),
    ]),
]

WORKER = [
    ("Maternity Benefit", "eb0b97e7-b472-4d7b-9bf7-ef276340524c", "BoCW", [
        (WORKER_ADULT, "gender"),
        (CONSTRUCTION, "occupation"),
        ("marital_status IN ('Married')", "marital_status"),
        ("pregnancy_status IN ('Delivered first child', 'Delivered second child')", "pregnancy_status"),
        ("number_of_children BETWEEN 1 AND 2", "number_of_children"),
        (TENURE.format(k=0), "bocw_card_registration_date"),
    ]),
    ("Compensation in case of miscarriage", "9bad2d52-ea55-41c9-a325-325d9f1e2ac3", "BoCW", [
        ("age > (CASE WHEN gender = 'male' THEN 21 ELSE 18 END)", "age"),
        (CONSTRUCTION, "occupation"),
        ("marital_status IN ('Married')", "marital_status"),
        ("pregnancy_status IN ('Miscarriage/ Still born')", "pregnancy_status"),
        (TENURE.format(k=0), "bocw_card_registration_date"),
    ]),
    ("Medical Assistance", "cfbee840-69e0-4593-bcf3-eb97c730aa40", "BoCW", [
        (CONSTRUCTION, "occupation"),
        ("health_status IN ('Hospitalised for more than 5 days', 'In plaster at residence')", "health_status"),
        (TENURE.format(k=0), "bocw_card_registration_date"),
    ]),
    ("Education Assistance(School)", "a65a22f3-0329-4820-9810-8b47d37bf066", "BoCW", [
        (CONSTRUCTION, "occupation"),
        ("number_of_children >= 1", "number_of_children"),
        ("children_school_or_college IN ('School')", "children_school_or_college"),
        (TENURE.format(k=0), "bocw_card_registration_date"),
    ]),
    ("Education Assistance(College)", "c6a896ca-ecd7-4085-9cb8-1fbb01caa2f4", "BoCW", [
        (CONSTRUCTION, "occupation"),
        ("number_of_children >= 1", "number_of_children"),
        ("children_school_or_college IN ('College')", "children_school_or_college"),
        (TENURE.format(k=0), "bocw_card_registration_date"),
    ]),
    ("Old Age Pension Benefit", "c1242c0d-1608-4f55-9267-904eb114bdc4", "BoCW", [
        ("age > 60", "age"),
        (CONSTRUCTION, "occupation"),
        ("health_status NOT IN ('Deceased')", "health_status"),
        (TENURE.format(k=3), "bocw_card_registration_date"),
    ]),
    ("Disability Pension", "cbafe8db-a6fe-4fb0-b3c1-10535f6a5ba1", "BoCW", [
        (CONSTRUCTION, "occupation"),
        ("health_status IN ('Permanent disability as per disability certificate')", "health_status"),
        (TENURE.format(k=0), "bocw_card_registration_date"),
    ]),
    ("Compensation for Disability", "f09512ee-789a-4fb4-a183-3d86e624ed35", "BoCW", [
        (CONSTRUCTION, "occupation"),
        ("health_status IN ('Permanent disability as per disability certificate')", "health_status"),
        (TENURE.format(k=0), "bocw_card_registration_date"),
    ]),
    ("Family Pension", "0800d47e-7f21-48b5-8042-bfa121d07bbb", "BoCW", [
        (CONSTRUCTION, "occupation"),
        ("health_status IN ('Deceased')", "health_status"),
        ("marital_status IN ('Married')", "marital_status"),
        ("spouse_alive = true", "spouse_alive"),
        ("occupation_of_surviving_spouse IN ('Pensioner')", "occupation_of_surviving_spouse"),
        (TENURE.format(k=1), "bocw_card_registration_date"),
    ]),
    ("Funeral Assistance", "2372ca00-5a62-4284-8877-72ee3fab0d7c", "BoCW", [
        (CONSTRUCTION, "occupation"),
        ("health_status IN ('Deceased')", "health_status"),
        (TENURE.format(k=0), "bocw_card_registration_date"),
    ]),
    ("Compensation in case of Death (Accident/Natural Death)", "4c40c537-4808-40d6-9b26-8009918251bc", "BoCW", [
        (CONSTRUCTION, "occupation"),
        ("health_status IN ('Deceased')", "health_status"),
        (TENURE.format(k=0), "bocw_card_registration_date"),
    ]),
    ("Loan for purchase of work tools", "7f59b8cd-d6e6-4ff9-9246-fd74e21e8b94", "BoCW", [
        ("age < 55", "age"),
        (CONSTRUCTION, "occupation"),
        (TENURE.format(k=3), "bocw_card_registration_date"),
    ]),
    ("Grant for purchase of work-related tools", "91409d63-ae9e-4f89-b85a-ac5a4e277250", "BoCW", [
        ("age < 55", "age"),
        (CONSTRUCTION, "occupation"),
        (TENURE.format(k=3), "bocw_card_registration_date"),
    ]),
    ("Advance for purchase or construction of the house", "65ab072c-7686-486e-a0ce-832795271df2", "BoCW", [
        ("age < 50", "age"),
        (CONSTRUCTION, "occupation"),
        ("home_ownership_status IN ('Home Owner', 'Going to Purchase')", "home_ownership_status"),
        (TENURE.format(k=5), "bocw_card_registration_date"),
    ]),
    ("Marriage Assistance", "08b5e935-e578-4e10-9dc0-8707f42273d5", "BoCW", [
        (WORKER_ADULT, "gender"),
        ("marital_status IN ('Married') OR children_married IN ('Married')", "marital_status"),
        (TENURE.format(k=3), "bocw_card_registration_date"),
    ]),
]

SECTIONED = [
    ("Labour Board Identification", None, "Labour Department", [
        ("age_years BETWEEN 18 AND 60", "dob"),
        (RESIDENT, "por"),
        ("labour_card_status = 'To be Applied'", "labour_card_status"),
    ]),
    ("Maternity Benefit", None, "Labour Department", [
        ("(gender = 'female' AND age_years > 18) OR (gender = 'male' AND age_years > 21)", "gender"),
        (RESIDENT, "por"),
        ("wife_or_cw_pregnant = true", "wife_or_cw_pregnant"),
        ("pregnancy_status IN ('Delivered 1st Child', 'Delivered 2nd Child')", "pregnancy_status"),
        ("marital_status = 'Married'", "marital_status"),
        ("have_children = true", "have_children"),
        ("occupation = 'Construction worker'", "occupation"),
        ("labour_card_status = 'Available'", "labour_card_status"),
    ]),
    ("Education Assistance(School)", None, "Labour Department", [
        ("occupation = 'Construction worker'", "occupation"),
        (RESIDENT, "por"),
        ("have_children = true", "have_children"),
        ("children_school IN ('Class <1', 'Class 1 to 5', 'Class 6 to 8', 'Class 9 to 10', 'Class 11 to 12')", "children_school"),
        ("labour_card_status = 'Available'", "labour_card_status"),
    ]),
    ("Education Assistance(College)", None, "Labour Department", [
        ("occupation = 'Construction worker'", "occupation"),
        (RESIDENT, "por"),
        ("have_children = true", "have_children"),
        ("children_college IN ('Graduation level', 'ITI Course', '5 Years LLB. Course', 'L.LB 3 years Course', "
         "'Polytechnic Diploma', 'Technical Courses such as Engineering, Medical, MBA', "
         "'Distance education/open learning school/college/private study with certificate from recognized "
         "school/college/institute')", "children_college"),
        ("labour_card_status = 'Available'", "labour_card_status"),
    ]),
    ("1st Installment", None, "Department of Women and Child Development", [
        ("gender = 'female'", "gender"),
        (MONTHS_OLD, "dob"),
        ("pregnancy_status = '6 months (180 days) or more'", "pregnancy_status"),
    ]),
    ("2nd Installment", None, "Department of Women and Child Development", [
        ("gender = 'female'", "gender"),
        (MONTHS_OLD, "dob"),
        ("pregnancy_status = 'Delivered 1st Child'", "pregnancy_status"),
    ]),
    ("Installment for 2nd Girl Child", None, "Department of Women and Child Development", [
        ("gender = 'female'", "gender"),
        (MONTHS_OLD, "dob"),
        ("pregnancy_status = 'Delivered 2nd Child (Female Child)'", "pregnancy_status"),
    ]),
    ("Education Assistance (EWS)", None, "Department of Education", [
        ("age_years BETWEEN 3 AND 7", "dob"),
        (RESIDENT, "por"),
        ("array_contains(dsw, 'ews')", "dsw"),
        ("annual_income < 500000", "annual_income"),
        (ENTRY_CLASS, "class"),
    ]),
    ("Education Assistance (Caste)", None, "Department of Education", [
        ("age_years BETWEEN 3 AND 7", "dob"),
        (RESIDENT, "por"),
        ("array_contains(dsw, 'Caste - SC/ST/OBC Non-creamy layter')", "dsw"),
        (ENTRY_CLASS, "class"),
    ]),
    ("Education Assistance (Transgender)", None, "Department of Education", [
        ("age_years BETWEEN 3 AND 7", "dob"),
        ("por IN ('Delhi')", "por"),
        ("gender = 'transgender'", "gender"),
        (ENTRY_CLASS, "class"),
    ]),
    ("Education Assistance (HIV)", None, "Department of Education", [
        ("age_years BETWEEN 3 AND 7", "dob"),
        ("por IN ('Delhi')", "por"),
        ("array_contains(dsw, 'hiv')", "dsw"),
        (ENTRY_CLASS, "class"),
    ]),
    ("Education Assistance (Disabilities)", None, "Department of Education", [
        ("age_years BETWEEN 3 AND 7", "dob"),
        (RESIDENT, "por"),
        ("array_contains(dsw, 'disability')", "dsw"),
        (ENTRY_CLASS, "class"),
    ]),
    ("Education Assistance (Orphan)", None, "Department of Education", [
        ("age_years BETWEEN 3 AND 7", "dob"),
        (RESIDENT, "por"),
        ("array_contains(dsw, 'orphan')", "dsw"),
        (ENTRY_CLASS, "class"),
    ]),
]

CATALOGS = {"household": HOUSEHOLD, "worker": WORKER, "sectioned": SECTIONED}
EXCLUSIONS = {"worker": "1=0"}


def criterion_rows(catalog: str) -> list[dict]:
    """The catalog as rule_criteria rows (one per criterion, 1-based positions)."""
    rows = []
    for rule_ord, (name, rule_id, department, criteria) in enumerate(CATALOGS[catalog], start=1):
        for criterion_ord, (predicate, probe) in enumerate(criteria, start=1):
            rows.append(
                {
                    "rule_name": name,
                    "rule_id": rule_id,
                    "catalog": catalog,
                    "rule_ord": rule_ord,
                    "criterion_ord": criterion_ord,
                    "predicate": predicate,
                    "probe": probe,
                    "exclusion": EXCLUSIONS.get(catalog) if criterion_ord == 1 else None,
                    "department": department,
                    "description": name,
                }
            )
    return rows


def rules(catalog: str) -> list[Rule]:
    """The built-in catalog as validated rules."""
    return rules_from_rows(criterion_rows(catalog))


def as_table(spark: SparkSession, catalog: str) -> DataFrame:
    """The built-in catalog as a rule_criteria DataFrame."""
    fields = [f.name for f in RULE_CRITERIA.fields]
    data = [tuple(r[f] for f in fields) for r in criterion_rows(catalog)]
    return spark.createDataFrame(data, RULE_CRITERIA)
