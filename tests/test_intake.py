"""JSON requests and typed survey cells.  All rows are made up for the tests."""

import datetime
import json
import tempfile
from rulescore.plans.requests import request_documents, request_screening
from rulescore.sources.tables import read_json_requests

RULES = "rule_name string, rule_id string, catalog string, rule_ord int, criterion_ord int, predicate string, probe string, exclusion string, department string, description string"


def test_requests_are_scored_and_broken_ones_kept(spark):
    folder = tempfile.mkdtemp(prefix="requests-", dir="/tmp")
    old = {"worker_id": "w1", "received_at": "2025-01-01T00:00:00.000001", "age": 70}
    new = {"unknown_key": [1], "age": 30, "spouse_alive": True, "received_at": "2025-01-01T00:00:00.000002", "worker_id": "w1"}
    lines = [json.dumps({"beneficiaries": [new, {"worker_id": "w2", "received_at": "2025-01-01T00:00:00"}]}), '{"beneficiaries": [{"worker', json.dumps({"beneficiaries": [old]}), "{}", ""]
    with open(f"{folder}/requests.json", "w") as file:
        file.write("\n".join(lines))
    rules = spark.createDataFrame(
        [("elder", None, "worker", 1, 1, "age > 60", "age", None, None, ""), ("pair", None, "worker", 2, 1, "spouse_alive", "spouse_alive", None, None, "")], RULES
    )
    out = tempfile.mkdtemp(prefix="screened-", dir="/tmp")
    found = request_screening(spark, {"worker": folder}, rules, out)
    assert sorted(map(tuple, found.collect())) == [
        ("worker", "w1", "elder", False, 0.0), ("worker", "w1", "pair", True, 1.0),
        ("worker", "w2", "elder", False, 0.001), ("worker", "w2", "pair", False, 0.001),
    ]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/rejects").collect()] == [("worker", lines[1])]
    assert read_json_requests(spark, folder, "workers").count() == 4


def test_documents_of_odd_requests_are_parsed_once(spark, capsys):
    folder = tempfile.mkdtemp(prefix="requests-", dir="/tmp")
    lists = [[], None, [None, {"worker_id": "w1"}], [{}], [{"worker_id": "w1"}]]
    with open(f"{folder}/requests.json", "w") as file:
        file.write("\n".join([*(json.dumps({"beneficiaries": x}) for x in lists), '{"beneficiaries": 1}', "{"]))
    documents = request_documents(read_json_requests(spark, folder, "workers"))
    assert sorted(str(r.worker_id) for r in documents.collect()) == ["None", "w1", "w1"]
    documents.explain()
    assert capsys.readouterr().out.count("from_json(") == 1
