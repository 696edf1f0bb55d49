"""Learned scores on held-out rows.  All texts and labels are made up."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from rulescore.llm import language, quality, toxicity

random.seed(3)
SYLLABLES = {"aa": ["the", "ing", "wh", "er", "on"], "bb": ["ñas", "ció", "lla", "ez", "os"]}


def sentence(lang, words):
    return " ".join("".join(random.choices(SYLLABLES[lang], k=random.randint(1, 3))) for _ in range(words))


def test_languages_of_unseen_texts(documents, odd):
    rows = [(i, ("aa", "bb")[i % 2], sentence(("aa", "bb")[i % 2], 30)) for i in range(300)]
    table = documents([(i, t) for i, _, t in rows]).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    weights, languages = language.fit(table.filter("doc_id < 200"), "text", "lang", "doc_id")
    found = table.filter("doc_id >= 200").select("lang", language.language_column(F.col("text"), weights, languages).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in found) >= 98
    for r in odd.select("text", language.language_column(F.col("text"), weights, languages).alias("p")).collect():
        assert (r.p.lang == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.p.score <= 1
    assert language.fit(table.limit(0), "text", "lang", "doc_id")[1] == []
    assert odd.select(language.language_column(F.col("text"), {}, []).alias("p")).filter("p.lang = 'und'").count() == odd.count()


def test_toxic_words_are_found_anywhere(documents, odd, spark):
    rows = []
    for i in range(500):
        words = sentence("aa", random.randint(5, 300)).split()
        if i % 2:
            for _ in range(1 + len(words) // 30):
                words.insert(random.randint(0, len(words)), "grumble" + random.choice(["", "er", "ing", "on"]))
        rows.append((i, " ".join(words)))
    table, labels = documents(rows), spark.range(400).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    weights = toxicity.fit(table, labels)
    unseen = rows[400:] + [(1, sentence("aa", 5000) + " grumbler grumbling grumble " + sentence("aa", 5000))]
    scores = toxicity.text_scores(weights, pa.array([t for _, t in unseen]))
    assert np.mean((scores >= 0.5) == [i % 2 for i, _ in unseen]) >= 0.95 and scores[-1] >= 0.5
    found = odd.select("text", toxicity.toxicity_column(F.col("text"), weights).alias("p")).collect()
    assert all(0 <= r.p <= 1 for r in found) and all(r.p == 0 for r in found if not (r.text or "").strip())
    assert toxicity.fit(table, labels.limit(0)) == {}


def test_gradients_match_finite_differences():
    words = toxicity.Words(np.frombuffer(b"aab bbc ddeabc aab", np.uint8), np.array([0, 7, 18]))
    rng = np.random.default_rng(0)
    shapes = {"grams": (8, 1 << toxicity.GRAM_BITS), "words": (8, 2), "input": (48, 16), "input_bias": (48,), "recurrent": (2, 24, 8), "attention": (16,), "out": (16,), "bias": (1,)}
    weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
    weights |= {"vocabulary": np.sort(np.append(0, words.hashes[:1])).astype(np.uint32), "common_grams": np.ones(1 << toxicity.GRAM_BITS, np.float32)}
    starts, ends, _ = words.windows()
    keep = {}
    toxicity.window_scores(weights, words, starts, ends, keep)
    grads = toxicity.gradients(weights, words, keep, np.ones(2, np.float32))
    for name in shapes:
        flat = int(np.abs(grads[name]).argmax())
        at = np.unravel_index(flat, shapes[name])
        sides = []
        for step in (1e-2, -1e-2):
            weights[name][at] += step
            sides.append(toxicity.window_scores(weights, words, starts, ends).sum())
            weights[name][at] -= step
        assert np.isclose((sides[0] - sides[1]) / 2e-2, grads[name][at], rtol=0.03, atol=2e-3), name


def test_quality_of_unseen_texts(documents, odd, spark):
    rows = [(i, sentence("aa", 80) if i % 2 else random.choice([sentence("aa", 80).upper() + "!!", (sentence("aa", 4) + " | ") * 20])) for i in range(400)]
    stats = documents(rows).select("doc_id", quality.statistics_column(F.col("text")).alias("stats"), (F.col("doc_id") % 2).alias("label"))
    model = quality.fit(stats.filter("doc_id < 300"), F.col("doc_id") % 3 == 0)
    found = stats.filter("doc_id >= 300").select("label", model.column(F.col("stats")).alias("p")).collect()
    assert sum((r.p >= 0.5) == r.label for r in found) >= 97
    scored = odd.select(quality.statistics_column(F.col("text")).alias("stats")).select(model.column(F.col("stats")).alias("p")).collect()
    assert len(scored) == odd.count() and all(0 <= r.p <= 1 for r in scored)
    assert quality.fit(stats.limit(0), F.col("doc_id") % 3 == 0).weights.tolist() == [0] * (quality.FEATURES + 1)


def test_isotonic_pools_violators():
    assert quality.isotonic(np.array([3, 1, 2]), np.array([0.9, 0.4, 0.2]), np.array([1, 1, 3])).tolist() == [0.25, 0.25, 0.9]


def test_common_inputs_are_counted_text_by_text():
    texts = np.repeat(np.arange(900), 12)
    stretches = [sentence("aa", random.randint(0, 40)).encode() for _ in texts]
    data, bounds = np.frombuffer(b" ".join(stretches), np.uint8), np.cumsum([0, *(len(s) + 1 for s in stretches)]).clip(max=sum(map(len, stretches)) + len(texts) - 1)
    tracemalloc.start()
    vocabulary, grams = toxicity.common_inputs(data, bounds, texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    seen = Counter(word for i in range(900) for word in set(b" ".join(stretches[12 * i : 12 * i + 12]).split()))
    common = [word for word, count in seen.items() if count >= 15]
    hashes = [int(toxicity.Words(np.frombuffer(word, np.uint8), np.array([0, len(word)])).hashes[0]) for word in common]
    assert set(vocabulary.tolist()) == {0, *hashes} and 0 < grams.sum() < len(grams)
    # The vocabulary and the table of 4-grams, not a pair for every word and text.
    assert peak < 4 << 20


def test_long_texts_lose_no_window_between_blocks(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 3000)
    text = " ".join(f"{'long' * random.randint(1, 20)}{i}" for i in range(900)).encode()
    data, bounds = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    whole = toxicity.Words(data, bounds).hashes.tolist()
    runs = [words.hashes.tolist() for _, words in toxicity.blocks(data, bounds)]
    places = {value: i for i, value in enumerate(whole)}
    covered = set()
    for run in runs:
        # A word that the end of a block cuts is whole in the next one.
        known = [places[value] for value in run if value in places]
        covered |= {known[k] for k in range(len(known) - toxicity.WINDOW + 1)}
    assert covered == set(range(len(whole) - toxicity.WINDOW + 1))
