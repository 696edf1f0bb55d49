"""Readers and the stored-tables path."""

import os
import tempfile

from rulescore.operators import households as hh
from rulescore.plans import households as hp
from rulescore.plans import reports
from rulescore.sources.sinks import write_table, write_wide_csv
from rulescore.sources.tables import (
    read_json_documents,
    read_multi_header_csv,
    read_rule_csv,
    read_survey_csv,
    read_table,
)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_json_documents_read_like_parquet(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="json-", dir="/tmp")
    rows = read_table(spark, base, "households")
    rows.write.mode("overwrite").json(f"{out}/households")
    docs = read_json_documents(spark, f"{out}/households", "households")
    a = hh.subject_rows(hh.latest_households(docs), "2026-01-01")
    b = hh.subject_rows(hh.latest_households(rows), "2026-01-01")
    assert _sorted(a) == _sorted(b)


def test_survey_csv_reader(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # Made-up export: a byte-order mark, padded header names, a quoted cell
    # spanning two lines and a doubled quote.
    text = '﻿ record_id , resp_name \n"r1","Asha\nDevi"\n"r2","Ravi ""R"" Kumar"\n'
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    df = read_survey_csv(spark, folder)
    assert df.columns == ["record_id", "resp_name"]
    got = {r["record_id"]: r["resp_name"] for r in df.collect()}
    assert got == {"r1": "Asha\nDevi", "r2": 'Ravi "R" Kumar'}


def test_multi_header_csv(spark):
    folder = tempfile.mkdtemp(prefix="mh-", dir="/tmp")
    # Made-up export with two header rows; the second file repeats them.
    for name, body in (("a.csv", "member1,member1,\nname,dob,record\nAsha,01-01-1990,r1\n"),
                       ("b.csv", "member1,member1,\nname,dob,record\nRavi,02-02-1985,r2\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    joined = read_multi_header_csv(spark, folder, 2, use_last=False)
    assert joined.columns == ["member1 name", "member1 dob", "record"]
    assert sorted(r[2] for r in joined.collect()) == ["r1", "r2"]
    last = read_multi_header_csv(spark, folder, 2, use_last=True)
    assert last.columns == ["name", "dob", "record"]


def test_data_rows_that_equal_a_header_row_stay(spark):
    folder = tempfile.mkdtemp(prefix="mh-", dir="/tmp")
    # Made-up export: a survey of headers, whose answers repeat both header rows.
    for name, rest in (("a.csv", "name,dob\nmember1,member1\nAsha,1990\n"), ("b.csv", ""), ("c.csv", "name,dob\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("member1,member1\nname,dob\n" + rest)
    found = read_multi_header_csv(spark, folder, 2, use_last=False)
    assert _sorted(found) == [("Asha", "1990"), ("member1", "member1"), ("name", "dob"), ("name", "dob")]


def test_wide_csv_reads_back_unchanged(spark):
    folder = tempfile.mkdtemp(prefix="wide-", dir="/tmp")
    # Made-up cells with everything that CSV treats specially.
    rows = [(1, ' padded "quoted" ', "two\nlines, one comma", ["a", None]), (2, "", None, []), (3, '"', "\\", None), (4, "\t", " ", ["ü", ' "x"'])]
    write_wide_csv(spark.createDataFrame(rows, "id int, a string, b string, c array<string>"), f"{folder}/csv")
    found = {r["id"]: (r["a"], r["b"], r["c"]) for r in read_survey_csv(spark, f"{folder}/csv").collect()}
    assert found == {
        "1": (' padded "quoted" ', "two\nlines, one comma", '["a",null]'), "2": (None, None, "[]"), "3": ('"', "\\", None), "4": ("\t", " ", '["ü"," \\"x\\""]'),
    }


def test_stored_tables_screening_equals_documents(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    stored = reports.stored_tables_screening(spark, base, out_dir=tempfile.mkdtemp(prefix="tables-", dir="/tmp"))
    direct = hp.household_scores(spark, base)
    assert stored.count() == direct.count()
    assert stored.exceptAll(direct).count() == 0


def test_family_rows_are_found_once_for_both_their_tables(spark, data_dir, monkeypatch):
    plans = []

    def write(df, path):
        plans.append(df._jdf.queryExecution().withCachedData().toString())
        return write_table(df, path)

    monkeypatch.setattr(reports, "write_table", write)
    reports.household_tables_export(spark, os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="tables-", dir="/tmp"))
    assert ["InMemoryRelation" in plan for plan in plans] == [True, True, False]


def test_rule_csv_reader_and_load(spark):
    from rulescore.operators.rules import load_rules

    folder = tempfile.mkdtemp(prefix="rules-", dir="/tmp")
    # Made-up catalog without a rule_id column; one description spans lines.
    text = (
        "rule_name,catalog,rule_ord,criterion_ord,predicate,probe,department,description\n"
        'Grant,c,1,2,"age >= 18",age,Dept,"line one\nline two"\n'
        "Grant,c,1,1,\"gender = 'female'\",gender,Dept,short\n"
    )
    with open(os.path.join(folder, "rules.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    table = read_rule_csv(spark, folder)
    (rule,) = load_rules(table, "c")
    assert [c.predicate for c in rule.criteria] == ["gender = 'female'", "age >= 18"]
    assert rule.key == "Grant"
    assert "line two" in table.filter("criterion_ord = 2").first()["description"]
