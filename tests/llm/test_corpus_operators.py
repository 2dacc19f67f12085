"""Packing, near duplicates, repeated passages, archives, toxicity and likelihood against brute force and round trips."""

from __future__ import annotations

import gzip
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from venuespark.llm import jaccard_join, likelihood, packing, suffix_dedup, toxicity, warc

SCHEMA = "doc_id long, text string, offset string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    out = [None, "", " ", "one", "one two", "é ü  x", "long " * 3000, "a" * 900]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(20, 200))]
        out.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            base[rng.randrange(len(base))] = word()
            out.append(" ".join(base))
    return out + out[10:14]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_plans_fill_sequences_without_gaps():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 64): rng.randint(1, 50) for _ in range(rng.randint(1, 30))}
        filled, ranks = defaultdict(list), defaultdict(list)
        for length, rank, n, first, offset in packing.plan_slots(counts, 64):
            ranks[length] += range(rank, rank + n)
            for i in range(n):
                filled[first + i].append((offset, length))
        assert {k: sorted(v) for k, v in ranks.items()} == {k: list(range(n)) for k, n in counts.items()}
        for pieces in filled.values():
            ends = np.cumsum([n for _, n in sorted(pieces)])
            assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_quick_token_ids_are_those_of_the_tokenizer_file(texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encode, rng = Tokenizer.from_file(path), packing.encoder(path), random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFZ0123456789''.,!?;:-_()<>|/  \t\n\r\u00a0\u2003\u3000éüßñçжд中文한국🙂\u0301\x00\x7f"
    odd = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(4000)]
    odd += ["it's we'll THEY'RE  don't", "end<|endoftext|>of text", "a" * 100_000, " " * 100_000, "\n" * 50_000 + "x", "  \n  "]
    for text in [t or "" for t in texts] + odd:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:60]


def test_packed_tokens(docs, no_docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, places = Tokenizer.from_file(path), defaultdict(list)
    packed = packing.pack(packing.token_pieces(docs, path, capacity=100), 100).collect()
    for r in packed:
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
        assert r.length == 100 or r.piece == 0
        places[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in packed) >= len(texts)
    for x in places.values():
        assert [o for o, _ in sorted(x)] == [0, *np.cumsum([n for _, n in sorted(x)])[:-1]]
    assert packing.pack(packing.token_pieces(no_docs, path)).count() == 0


def near_groups(texts, width, percent):
    """For each text, its number of shingles and the first text of its group, by comparing all pairs."""
    sets = [{tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
            for w in (re.findall("[^\x20\x09-\x0D]+", t or "") for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_near_duplicate_groups(docs, no_docs, texts, width, percent):
    got = jaccard_join.mark_groups(docs, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == near_groups(texts, width, percent)
    assert jaccard_join.mark_groups(no_docs).count() == 0


@pytest.mark.parametrize("width, percent, shingles", [(4, 85, 6), (5, 80, 4)])
def test_near_duplicates_with_one_shingle_more(spark, width, percent, shingles):
    texts = []
    for n in range(1, shingles + 3):
        for k in range(4):
            words = [f"w{n}x{k}x{i}" for i in range(n + width)]
            texts += [" ".join(words), " ".join(words[1:] if k % 2 else words[:-1])]
    expected = near_groups(texts, width, percent)
    assert (shingles, 8 * shingles - 8) in expected.values()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = jaccard_join.mark_groups(docs, width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_only_sets_of_possible_pairs_are_stored(spark, monkeypatch):
    written, store = [], jaccard_join.stored
    monkeypatch.setattr(jaccard_join, "stored", lambda df: written.append(store(df)) or written[-1])
    start = "each of these few texts begins with the same dozen words "
    texts = [start + " ".join(f"w{k}x{i}" for i in range(40)) for k in range(15)]
    texts += [texts[0] + " more", texts[1] + " more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = jaccard_join.mark_groups(docs, width=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == near_groups(texts, 4, 85)
    assert sum(df.count() for df in written if "shingles" in df.columns) == 4


def test_near_duplicates_measure_a_text_once_a_job(docs, monkeypatch):
    plans, store = [], jaccard_join.stored
    monkeypatch.setattr(jaccard_join, "stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df))
    marked = jaccard_join.mark_groups(docs)
    plans.append(marked.where("n_shingles > 0")._jdf.queryExecution().executedPlan().toString())
    assert [plan.count("ArrowEvalPython") for plan in plans if "measure" in plan] == [1, 1]


def test_repeated_windows_with_disk_queues(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "QUEUE_BYTES", 200)
    rng = random.Random(1)
    for _ in range(60):
        parts = [bytes(rng.choice(b"ab\0\xff") for _ in range(rng.randint(10, 60))) for _ in range(rng.randint(1, 6))]
        seen = Counter(p[i:i + 10] for p in parts for i in range(len(p) - 9))
        for p, found in zip(parts, suffix_dedup.repeated_windows(parts, 10)):
            assert found.tolist() == [seen[p[i:i + 10]] > 1 for i in range(len(p) - 9)]


def test_repeated_passages(docs, no_docs, texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 60] for t in raw for i in range(len(t) - 59))
    for r in suffix_dedup.remove_repeats(docs, length=60).collect():
        gone = np.zeros(len(raw[r.doc_id]), bool)
        for i in range(len(gone) - 59):
            if seen[raw[r.doc_id][i:i + 60]] > 1:
                gone[i:i + 60] = True
        assert bytes(r.kept_bytes) == np.frombuffer(raw[r.doc_id], np.uint8)[~gone].tobytes()
        assert r.n_bytes == len(gone) and sum(b - a for a, b in r.removed) == gone.sum()
    assert suffix_dedup.remove_repeats(no_docs).count() == 0


def test_many_spans_are_not_sent_to_every_task(docs, monkeypatch, capsys):
    results = []
    for most in (1_000_000, 10):
        monkeypatch.setattr(suffix_dedup, "BROADCAST_ROWS", most)
        found = suffix_dedup.remove_repeats(docs, length=60)
        found.explain(extended=True)
        results.append(("strategy=broadcast" in capsys.readouterr().out, sorted((r.doc_id, bytes(r.kept_bytes)) for r in found.collect())))
    assert [sent for sent, _ in results] == [True, False] and results[0][1] == results[1][1]


def test_passage_of_many_texts_is_spread(spark, monkeypatch):
    rng = random.Random(6)
    some = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage, dealt, spread = some(75), [], suffix_dedup.spread
    texts = [some(90) + passage[k % 3:] + some(90) for k in range(300)] + ["ab" * 60, "ab" * 70]
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 4000)
    monkeypatch.setattr(suffix_dedup, "spread", lambda *a: dealt.append(spread(*a)) or dealt[-1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    seen = Counter(t[i:i + 60] for t in texts for i in range(len(t) - 59))
    for r in suffix_dedup.remove_repeats(docs, length=60).collect():
        text = texts[r.doc_id]
        gone = {j for i in range(len(text) - 59) if seen[text[i:i + 60]] > 1 for j in range(i, i + 60)}
        assert bytes(r.kept_bytes).decode() == "".join(c for j, c in enumerate(text) if j not in gone)
    sizes = Counter()
    for shard, raw in {(r.shard, bytes(r.bytes)) for r in dealt[0].collect()}:
        sizes[shard] += len(raw)
    assert max(sizes.values()) <= 4000


def test_archives_round_trip(spark, tmp_path):
    body = "<p>page \r\n\r\n WARC/1.1 é</p>" * 9
    pages = [(3, "http://a.example", body), (1, None, body), (2, "u", None), (4, "u", "small"), (5, "u\r\nX: y", "small")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "raw"))
    index = warc.normalise(spark, str(tmp_path / "raw"), str(tmp_path / "warc"))
    rows = {r.record_id: r for r in warc.read_records(index, str(tmp_path / "warc")).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        f"<urn:page:{i}>": ("revisit", "<urn:page:1>", len(body.encode())) if i == 3 else ("response", None, len((h or "").encode()))
        for i, _, h in pages}
    assert bytes(rows["<urn:page:1>"].payload).decode() == body
    plain = lambda folder: sorted(gzip.decompress(p.read_bytes()) for p in (tmp_path / folder).glob("*.gz"))
    assert plain("raw") == plain("warc")


def test_toxicity_on_held_out_texts(spark, no_docs):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioulmnrst") for _ in range(6))
    # Made-up insults: they share a beginning, and each one is new.
    rows = [(i, " ".join([word() for _ in range(40)] + [f"zqxv{word()}" for _ in range(3 * (i % 4 == 0))]), int(i % 4 == 0))
            for i in range(400)] + [(400, None, 0), (401, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "label"))
    got = toxicity.score(docs, model).where("doc_id >= 300").collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.label) for r in got]) > 0.95
    empty = toxicity.train(no_docs, docs.limit(0).select("doc_id", "label"))
    assert toxicity.score(no_docs, empty).count() == 0


def test_likelihood_prefers_familiar_text(spark, no_docs):
    rng = random.Random(2)
    line = "the cat sat on the mat and the dog lay by the door".split()
    shuffled = lambda: " ".join(rng.sample(line, len(line)))
    docs = spark.createDataFrame([(i, " ".join(line * 5)) for i in range(600)] + [(-1, shuffled()), (-2, None), (-3, " ")],
                                 "doc_id long, text string").coalesce(1)
    scored = {r.doc_id: (r.n_words, r.log_likelihood) for r in likelihood.score(docs, *likelihood.train(docs)).collect()}
    assert scored[-2] == scored[-3] == (0, 0.0)
    assert scored[5][1] / scored[5][0] > scored[-1][1] / scored[-1][0]
    assert likelihood.score(no_docs, *likelihood.train(no_docs)).count() == 0


def test_likelihood_tells_rare_words_apart(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choices(words[:1000], k=300) + words[:1000]) for _ in range(20)]
    texts += [" ".join(words[1000:])] + [" ".join(words[1000:1100])] * 9
    model = likelihood.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    # Each text is one word, so all words of a class have the same surroundings; the last words are made up.
    single = words[1000:1200] + [f"unseen{i}" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(single)), "doc_id long, text string")
    got = {r.doc_id: r.log_likelihood for r in likelihood.score(docs, *model).collect()}
    often, once, never = ([got[i] for i in range(a, a + 100)] for a in (0, 100, 200))
    assert np.mean(often) > np.mean(once) + 1.5 and np.mean(once) > np.mean(never) + 1.5


def test_archives_with_many_members_are_inflated_once():
    # Made-up records, from empty to longer than one step.
    members = [gzip.compress(bytes([65 + i % 26]) * (i * 7 % 900)) for i in range(3000)] + [gzip.compress(os.urandom(300_000)), gzip.compress(b"")]
    whole = b"".join(warc._inflated(b"".join(members)))
    assert whole == b"".join(map(gzip.decompress, members))
    with pytest.raises(ValueError):
        list(warc._inflated(members[-2][:-9]))
