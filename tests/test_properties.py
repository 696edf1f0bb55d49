"""Queries without a closed-form expected result, checked by brute force or by
their properties."""

import os

import pytest
from pyspark.sql import functions as F

from rulescore.plans import catalogs, households, reports
from rulescore.sources.tables import read_table


def test_approx_households_per_pincode_within_tolerance(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    est = {r["pincode"]: (r["n_households_est"], r["n_rows"]) for r in reports.approx_households_per_pincode(spark, base).collect()}
    rows = read_table(spark, base, "households").select(
        F.when(F.trim("location.pincode") != "", F.trim("location.pincode")).alias("pincode"), "household_id"
    )
    exact = {
        r["pincode"]: (r["n"], r["rows"])
        for r in rows.groupBy("pincode").agg(F.countDistinct("household_id").alias("n"), F.count("*").alias("rows")).collect()
    }
    assert set(est) == set(exact)
    close = sum(abs(est[p][0] - exact[p][0]) <= 0.05 * exact[p][0] for p in exact)
    assert close >= 0.95 * len(exact)
    assert all(est[p][1] == exact[p][1] for p in exact)


def test_approx_quantiles_are_actual_scores_near_their_rank(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    scores = households.household_scores(spark, base)
    by_rule = {}
    for r in scores.select("rule_name", "score").collect():
        by_rule.setdefault(r["rule_name"], []).append(r["score"])
    for r in reports.approx_score_quantiles(spark, base).collect():
        values = sorted(by_rule[r["rule_name"]])
        n = len(values)
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert est in values
            target = q * n
            ranks = [i for i, v in enumerate(values, start=1) if v == est]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_member_ids_stable_and_distinct(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    a = households.member_surrogate_keys(spark, base)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = households.member_surrogate_keys(spark, base)
        assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.select("member_id").distinct().count() == a.count()
    assert a.filter(F.col("member_id").isNull()).count() == 0


@pytest.mark.parametrize("name", ["catalog_household", "catalog_worker", "catalog_sectioned"])
def test_catalog_scores_are_well_formed(spark, data_dir, name):
    base = os.path.join(data_dir, "odd")
    out = getattr(catalogs, name)(spark, base)
    n_rules = out.select("rule_name").distinct().count()
    keys = [c for c in out.columns if c not in (
        "rule_name", "rule_id", "rule_ord", "eligible", "n_pass", "n_unknown", "n_fail", "score")]
    assert out.count() == out.select(*keys).distinct().count() * n_rules
    bad = out.filter(
        (F.col("score") < 0) | (F.col("score") > 1) | ((F.col("score") == 1) != F.col("eligible"))
    )
    assert bad.count() == 0
