"""Nearest neighbours, resampling and phrase mining against brute force over small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuespark.llm import neighbours, phrases, resampling

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def nearest(rows, k):
    """Per even id the ``k`` nearest other ids by cosine, comparing all pairs."""
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    return {i: sorted((-round(float(unit[i] @ unit[j]), 9), j) for j in unit if j != i)[:k] for i in unit if i % 2 == 0}


def search(spark, rows, k=5, **settings):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("own"))
    found = defaultdict(list)
    for r in sorted(neighbours.nearest_vectors(vectors, F.col("id") % 2 == 0, k, **settings).collect()):
        found[r.query_id].append((-round(r.score, 9), r.id))
        assert r["rank"] == len(found[r.query_id])
    return dict(found)


def test_all_neighbours_are_found_when_all_leaves_are_visited(spark):
    rng = np.random.default_rng(5)
    # Small integers, so that equal cosines and copies are frequent.
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(60)]
    rows += [(2000, None), (2002, []), (2004, [0.0] * 6), (2006, [1.0, None, 0.0, 0.0, 0.0, 0.0]),
             (2008, [math.nan] * 6), (2010, [math.inf] * 6), (2012, [1.0, 2.0]), rows[3]]
    found, expected = search(spark, rows, recall=1.0, leaf_rows=40), nearest([r for r in rows if r[0] != 2012], 5)
    assert found.keys() == expected.keys()
    for i, best in expected.items():
        assert [s for s, _ in found[i]] == pytest.approx([s for s, _ in best], abs=1e-6)
    copies = [i for i, v in rows if v == rows[7][1]]
    assert [i for _, i in found[1004]] == sorted(set(copies) - {1004})[:5]


def test_calibrated_search_reaches_its_recall(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.6 * rng.normal(size=16)).tolist()) for i in range(3000)]
    found, expected = search(spark, rows, recall=0.95, leaf_rows=50), nearest(rows, 5)
    hits = sum(len({i for _, i in found[q]} & {i for _, i in best}) for q, best in expected.items())
    assert hits >= 0.9 * 5 * len(expected)


def test_searches_visit_the_nearest_leaf_first_and_every_leaf_once():
    x = np.random.default_rng(1).normal(size=(2000, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    tree = neighbours.fit_tree(x, 2000, branches=4, leaf_rows=50)
    filed = neighbours.leaf_of(tree, x)
    for row in range(0, 2000, 100):
        order = list(neighbours.leaves_in_order(tree, tree.centres @ x[row]))
        assert order[0] == filed[row]
        assert sorted(order) == list(range(tree.leaf.max() + 1))


def test_few_or_no_vectors(spark):
    assert search(spark, []) == {}
    assert search(spark, [(2, None)]) == {}
    assert search(spark, [(2, [1.0, 0.0])]) == {}
    assert search(spark, [(2, [1.0, 0.0]), (3, [0.0, 1.0]), (5, [1.0, 1.0])]) == {2: [(-round(0.5 ** 0.5, 9), 5), (0.0, 3)]}


TEXTS = [None, "", " ,;", "One", "one two ONE", "é ü the The", "x" * 3000, "the cat " * 400] + [
    " ".join(random.Random(i).choices("the cat sat on a mat and dog ran far Away é".split(), k=i % 90)) for i in range(150)]


def test_long_texts_are_hashed_in_steps(monkeypatch):
    text = " ".join(TEXTS[100:140]).encode()
    whole = list(resampling.feature_hashes(text, 3))
    monkeypatch.setattr(resampling, "STEP_BYTES", 50)
    steps = list(resampling.feature_hashes(text, 3))
    assert len(whole) == 3 and len(steps) > 30
    assert [sum(steps[n::3], []) for n in range(3)] == whole


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(spark, longest):
    target = ["the dog ran", None, "a dog ran far"]
    words = lambda t: re.findall(WORD, (t or "").translate(LOWER))
    features = lambda t: [zlib.crc32(" ".join(w[i:i + n]).encode()) % 64 for w in [words(t)]
                          for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
    s, t = (Counter(f for text in texts for f in features(text)) for texts in (TEXTS, target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s.values()) + 64) / ((s[b] + 1) * (sum(t.values()) + 64)))) for b in range(64)]
    expected = {}
    for i, text in enumerate(TEXTS):
        found = features(text)
        weight = sum(gain[f] for f in found) // len(found) if found else 0
        draw = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))))
    long_enough = sorted((i for i, text in enumerate(TEXTS) if len(words(text)) >= 20), key=lambda i: (-expected[i][2], i))
    ranks = {i: n + 1 for n, i in enumerate(long_enough[:len(long_enough) * 25 // 100])}
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(TEXTS)], "doc_id long, text string, score int").repartition(3)
    other = spark.createDataFrame([(x,) for x in target], "text string")
    got = resampling.resample(docs, other, percent=25, longest=longest, buckets=64).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == {i: (*e, ranks.get(i)) for i, e in expected.items()}
    assert resampling.resample(docs.limit(0), other).count() == 0
    assert resampling.resample(docs, other.limit(0)).count() == len(TEXTS)


def test_resampling_takes_repeated_rows_and_null_ids_as_documents(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.resample(docs, docs, percent=100, min_words=2).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert len(got) == 4 and len({r.score for r in got if r.doc_id == 1}) == 1


def brute_force_phrases(rows, least, longest, covered):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            w = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(w)
            count[lang or "und"].update(tuple(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
    found = set()
    for lang, f in count.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= covered * often[p[i:j]]}
        for p in often.keys() - hidden:
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.add((lang, " ".join(p), f[p], f[p[:k]], f[p[k:]], total[lang], score))
    return found


@pytest.mark.parametrize("longest", [2, 4])
def test_phrases(spark, longest):
    rng = random.Random(4)
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ;; "]
    text = lambda: "".join(rng.choice("new york City is é the THE big apple".split()) + rng.choice(marks) for _ in range(rng.randint(0, 80)))
    rows = [(rng.choice(["en", "fr", None]), text()) for _ in range(200)] + [("en", None), ("fr", ""), (None, "."), ("en", "of the " * 2000)]
    rows += [("de", "guten tag auch")] * 12
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, n int").repartition(3)
    found = phrases.mine_phrases(docs, min_count=10, longest=longest).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == brute_force_phrases(rows, 10, longest, 80)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_occurrences_are_stored_in_rows_that_end_with_a_gap(monkeypatch):
    monkeypatch.setattr(phrases, "ROW_WORDS", 5)
    runs = np.array([1, 2, 0, 3, 4, 5, 6, 7, 8, 9, 0, 1, 2, 3, 0, 1, 2, 0], np.uint64)
    rows = phrases._run_rows(runs).column(0)
    assert [r for row in rows.to_pylist() for r in row] == runs.tolist()
    assert len(rows) == 2 and all(row[-1] == 0 for row in rows.to_pylist())
    assert len(phrases._run_rows(runs[:0])) == 0


def test_best_phrases_of_each_language(spark):
    rows = [("en", "b", 5, 9), ("en", "a", 5, 9), ("en", "é", 6, 9), ("en", "z", 1, 10), ("fr", "b", 1, 1)]
    best = phrases.top_phrases(spark.createDataFrame(rows, "lang string, phrase string, a long, score long"), 3).collect()
    assert sorted((r.lang, r["rank"], r.phrase) for r in best) == [("en", 1, "z"), ("en", 2, "é"), ("en", 3, "a"), ("fr", 1, "b")]
