"""Household features on invented documents (names and ids are made up)."""

import datetime as dt
import tempfile

from rulescore.operators import households as hh
from rulescore.plans.reports import followup_question_list
from rulescore.sources.schemas import HOUSEHOLDS, MEMBER, TABLES


def member(name, rel=None, gender=None, dob=None, role=None, card=None, job_type=None, **kw):
    base = {f.name: None for f in MEMBER.fields}
    base.update(
        name=name, relationship_with_respondent=rel, gender=gender, dob=dob,
        family_role=role, has_bocw_card=card, job_type=job_type,
    )
    base.update(kw)
    return base


def doc(hid, members, received="2025-01-02 00:00:00", surveyed="2025-01-01 00:00:00"):
    return {
        "household_id": hid,
        "surveyed_at": dt.datetime.fromisoformat(surveyed),
        "received_at": dt.datetime.fromisoformat(received),
        "members": members,
        "location": {"pincode": " 490001 ", "ward_number": "12A"},
    }


def frame(spark, docs):
    full = []
    for d in docs:
        row = {f.name: None for f in HOUSEHOLDS.fields}
        row.update(d)
        full.append(row)
    return spark.createDataFrame(full, HOUSEHOLDS)


def people(spark, docs):
    df = hh.explode_people(hh.with_people(frame(spark, docs)), ["household_id"])
    return {(r["household_id"], r["slot"]): r for r in df.collect()}


def test_roles_with_parent_listed(spark):
    out = people(spark, [doc("h1", [
        member("Asha Devi", rel="Self", gender="Female"),
        member("Ramu", rel="father", gender="male", card="yes"),
        member("Sita", rel="sister", gender="female"),
        member("  unknown ", rel="brother"),
        member("Kiran", rel="Sister-In-Law"),
        member("Mohan", rel=None, role=" Grandparent "),
        member("Leela", rel=""),
    ])])
    assert out[("h1", 1)]["family_role"] == "child"
    assert out[("h1", 2)]["family_role"] == "father"
    assert out[("h1", 3)]["family_role"] == "child"
    assert ("h1", 4) not in out  # 'unknown' names are dropped
    assert out[("h1", 5)]["family_role"] == "in-law"
    assert out[("h1", 6)]["family_role"] == "grandparent"
    assert out[("h1", 7)]["family_role"] == "other"
    assert all(r["parent_builder"] is True for r in out.values())


def test_spouse_gets_parent_role_when_no_parent(spark):
    out = people(spark, [doc("h2", [
        member("Ravi", rel="self", gender="male"),
        member("Uma", rel="wife", gender="female", card="no", job_type="na"),
        member("Gita", rel="wife", gender="female", card=None),
    ])])
    assert out[("h2", 1)]["family_role"] == "father"
    assert out[("h2", 2)]["family_role"] is None
    assert out[("h2", 3)]["family_role"] == "mother"  # the last-listed wife
    # father false, mother unknown: unknown beats false
    assert out[("h2", 1)]["parent_builder"] is None


def test_sibling_rank_youngest_first_and_nulls_last(spark):
    out = people(spark, [doc("h3", [
        member("Self", rel="self", gender="female"),
        member("Older", rel="child", gender="female", dob="01-01-2005"),
        member("Younger", rel="child", gender="female", dob="01-01-2010"),
        member("Twin", rel="child", gender="female", dob="01-01-2010"),
        member("Undated", rel="child", gender="female", dob="31-02-2001"),
        member("Son", rel="child", gender="male", dob="01-01-2000"),
    ])])
    labels = {k[1]: (r["sibling_label"], r["child_label"]) for k, r in out.items()}
    assert labels[3] == ("g1", "c1") and labels[4] == ("g1", "c1")
    assert labels[2] == ("g3", "c3")
    assert labels[5] == ("g4", "c4")
    assert labels[6] == ("b1", "c1")


def test_latest_submission_wins(spark):
    df = frame(spark, [
        doc("h4", [member("Old")], received="2025-01-01 00:00:00"),
        doc("h4", [member("New"), member("Second")], received="2025-02-01 00:00:00"),
    ])
    rows = hh.member_rows(hh.latest_households(df)).collect()
    assert sorted(r["name"] for r in rows) == ["New", "Second"]


def test_member_cleaning(spark):
    rows = hh.member_rows(frame(spark, [doc("h5", [
        member(" Meera\t\tBai ", gender=" FEMALE ", dob="05-06-1990",
               tenth_percentage_marks=" 77 ", twelfth_percentage_marks="abc", pregnancy="Yes",
               in_educational_institute="yes (हाँ)"),
    ])])).collect()
    (r,) = rows
    assert r["name"] == "Meera Bai" and r["gender"] == "female"
    assert r["dob"] == dt.date(1990, 6, 5)
    assert r["tenth_percentage_marks"] == 77.0 and r["twelfth_percentage_marks"] is None
    assert r["pregnancy"] is True and r["in_educational_institute"] is None


def test_family_defaults(spark):
    (r,) = hh.family_rows(frame(spark, [doc("h6", [])])).collect()
    assert r["pincode"] == 490001 and r["ward_number"] == 0
    assert r["has_neighbourhood_phone"] is False


def test_null_relationship_does_not_block_spouse_role(spark):
    # A member whose relationship key is absent must not make "a parent is
    # listed" unknown.
    out = people(spark, [doc("h7", [
        member("Resp", rel="self", gender="male"),
        member("Absent", rel=None, gender="male"),
        member("Spouse", rel="wife", gender="female"),
    ])])
    assert out[("h7", 1)]["family_role"] == "father"
    assert out[("h7", 3)]["family_role"] == "mother"


def test_facts_about_a_household_are_not_computed_for_every_member(spark):
    df = hh.with_people(frame(spark, [doc("h", [member("Asha", "self")])])).select("people")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # Each name is cleaned in one place, and so is each parent's card looked up.
    assert plan.count("regexp_replace(") == 1
    assert plan.count("= father)") == 2


def test_answers_that_a_job_does_not_read_are_not_cleaned(spark):
    df = hh.explode_people(hh.with_people(frame(spark, [doc("h", [member("Asha", "self")])])), ["household_id"])
    plan = df.select("slot", "family_role")._jdf.queryExecution().optimizedPlan().toString()
    assert "relationship" in plan and "pregnancy" not in plan


def test_own_answers_come_from_the_same_member_when_others_are_dropped(spark):
    # Invented answers.
    out = people(spark, [doc("h8", [
        member("unknown", pregnancy="no", job="A", tenth_percentage_marks="50"),
        member("Rita", gender="female", pregnancy="yes", job="B", tenth_percentage_marks="81.5", uow_card_issue_date="03-02-2024"),
    ])])
    assert list(out) == [("h8", 2)]
    rita = out[("h8", 2)]
    assert (rita["pregnancy"], rita["job"], rita["tenth_percentage_marks"]) == (True, "B", 81.5)
    assert rita["uow_card_issue_date"] == dt.date(2024, 2, 3)


def test_follow_up_scores_each_member_once(spark, capsys):
    base = tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    docs = [
        doc("h1", [member("Asha", gender="female"), member("Ravi", gender="male"), member(" "), member(None), member("Mina")]),
        doc("h2", None), doc("h3", []), doc("h4", [member("Uma")], received="2025-01-01 00:00:00"), doc("h4", [member("Uma", gender="male")]),
    ]
    frame(spark, docs + docs[:1]).write.parquet(f"{base}/households.parquet")
    blank = dict.fromkeys(f.name for f in TABLES["rule_criteria"].fields)
    criteria = [("gender = 'female'", "gender"), ("has_uow_card", "has_uow_card")]
    rules = [blank | {"catalog": "household", "rule_name": "grant", "rule_ord": 1, "criterion_ord": i, "predicate": p, "probe": c} for i, (p, c) in enumerate(criteria, 1)]
    spark.createDataFrame(rules, TABLES["rule_criteria"]).write.parquet(f"{base}/rule_criteria.parquet")
    found = followup_question_list(spark, base, threshold=0.0005)
    assert sorted((r.household_id, r.slot, r.n_rules, r.best_score, r.questions) for r in found.collect()) == [
        ("h1", 1, 1, 0.5005, ["has_uow_card"]), ("h1", 5, 1, 0.001, ["gender", "has_uow_card"]),
    ]
    found.explain()
    plan = capsys.readouterr().out
    assert "inline" in plan and not any("named_struct(rule_name" in line for line in plan.splitlines() if "Filter" in line)
