"""Filter audit against filters that really run one after the other.  All texts are made up."""

import random
import re
from fractions import Fraction
from itertools import permutations
from math import factorial

from rulescore.llm import filter_audit

random.seed(11)


def fails(rows):
    """The filters that each (id, text) fails, by their plain meaning."""
    found = []
    for i, text in rows:
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        failed = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        failed += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        found.append(failed + "E" * any(i is not None and j is not None and j < i and (t or "") == text for j, t in rows))
    return found


def test_counts_equal_those_of_filters_run_in_every_order(spark, odd):
    words = ["alpha", "beta", "Gamma", "DELTA", "x|y", "\n", "50%", *(f"w{i}" for i in range(60))]
    texts = [" ".join(random.choices(words[random.choice([0, 6, 7]) :], k=random.choice([3, 49, 50, 80]))) for _ in range(40)]
    rows = [(i, random.choice(texts), random.choice(["a", "b", None])) for i in range(150)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumnRenamed("source", "part")
    table = table.unionByName(odd.select("doc_id", "text").selectExpr("doc_id + 1000 AS doc_id", "text", "'odd' AS part"))
    rows = [(r.doc_id, r.text, r.part or "") for r in table.collect()]
    labels = {i: (i % 3 == 0, i % 4 == 0) for i, _, _ in rows if i is not None and i % 5}
    label_table = spark.createDataFrame([(i, int(g), int(t)) for i, (g, t) in labels.items()] * 2, "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.failures(table, part_col="part"), label_table).collect()
    failed = fails([r[:2] for r in rows])
    want = set()
    for part in {r[2] for r in rows}:
        mine = [(f, *labels.get(r[0], (False, False))) for f, r in zip(failed, rows) if r[2] == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, stay = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                removed_by[f] += len(gone)
                redundant = sum(f in d[0] for d in mine) - len(gone)
                steps.append((part, "".join(order), step, len(stay), len(gone), redundant, sum(d[0] == f for d in mine), sum(d[1] for d in gone), sum(d[2] for d in gone)))
                left = stay
        want |= {(*s, removed_by[s[1][s[2] - 1]]) for s in steps}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_shapley_values_equal_the_mean_over_all_orders():
    removed = [0] + [random.randint(0, 1000) for _ in range(15)]
    want = [Fraction(0)] * 4
    for order in permutations(range(4)):
        before = 0
        for i in order:
            want[i] += Fraction(removed[before | 1 << i] - removed[before], factorial(4))
            before |= 1 << i
    assert filter_audit.shapley(removed) == want


def test_an_empty_table_has_no_parts(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failures(odd.limit(0), part_col="kept"), labels).count() == 0
    assert filter_audit.audit(filter_audit.failures(odd, part_col="kept"), labels).count() == 600
