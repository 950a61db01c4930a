"""Source audits, conversation tries and the text classifier against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm.classifier import classify, draw_labelled, train_classifier
from quarry.llm.conversations import hash_ends, prefix_trie
from quarry.llm.divergence import _counted, audit_sources, merged

# --- sources


def _audited(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c < "\x80" else c for c in t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= least}
        groups = {s: {t: c[t] for t in kept} for (own, s), c in counts.items() if own == lang}
        groups[None] = {t: sum(g[t] for g in groups.values()) for t in kept}
        shares = {s: {t: 1 + 10**9 * (g[t] + 2) // (sum(g.values()) + 2 * len(kept)) for t in kept} for s, g in groups.items()}

        def apart(a: str | None, b: str | None, t: str) -> int:
            p, q = shares[a][t], shares[b][t]
            return (p - q) ** 2 // (p + q)

        for s in groups.keys() - {None}:
            pairs = sorted((-sum(apart(s, o, t) for t in kept), o.encode()) for o in groups if o not in (s, None))
            own = sorted((-apart(s, None, t), t.encode()) for t in kept if groups[s][t] and shares[s][t] > shares[None][t])[:top]
            out |= {(lang, s, part, i.decode(), -v, n) for part, found in (("pair", pairs), ("term", own)) for n, (v, i) in enumerate(found, 1)}
    return out


def test_sources_differ_as_a_plain_count_says(spark):
    draw = random.Random(4)
    words = [f"{a}{b}" for a in "abcdé" for b in ("x", "Y", "漢", "zz")] + ["it's", "a-b", "9", "É"]
    rows = [(" ".join(draw.choice(words[i % 5 :]) for _ in range(draw.randrange(40))), draw.choice(["en", "fr", None]), f"s{i % 5}") for i in range(150)]
    rows += [(None, None, None), ("", "en", "none"), ("ax " * 50_000, "en", "long"), ("only here", "de", "a"), ("and there", "de", "b"), *rows[:5]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int").repartition(4)
    for block in (1 << 13, 3):
        found = audit_sources(docs, least=3, top=4, block=block).collect()
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == _audited(rows, 3, 4)
    assert audit_sources(docs.limit(0)).count() == 0


def test_terms_of_a_large_batch_are_counted_in_bounded_memory():
    text = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(1000))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 4000, "source": ["web"] * 4000, "text": [text] * 4000})
    tracemalloc.start()
    try:
        found = sum(sum(part.column("count").to_pylist()) for part in _counted(iter([batch])))
        assert tracemalloc.get_traced_memory()[1] < 12 * batch.nbytes
    finally:
        tracemalloc.stop()
    assert found == 4_000_000


def test_shares_stay_exact_for_very_large_counts():
    ids, counts, others = np.array([1, 4]), np.array([7 * 10**12, 5]), np.array([10**13])
    total, other = int(counts.sum()), int(others.sum())
    share = [[1 + 10**9 * (c + 2) // (t + 8) for c in own] for own, t in (((7 * 10**12, 5, 0), total), ((0, 0, 10**13), other))]
    want = sum((p - q) ** 2 // (p + q) for p, q in zip(*share, strict=True))
    assert merged(ids, counts, np.array([2]), others, 4, total, other) == (want, 3)


# --- conversations


def _trie(rows: list[tuple], silent: list[int]) -> dict[tuple, tuple]:
    turns = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()} | {c: [] for c in silent}
    nodes = defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            nodes[tuple(talks[c][:d])].append(c)
    children = Counter(n[:-1] for n in nodes if n)
    found = {}
    for node, own in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in own if len(talks[c]) == len(node))
        parent = nodes[node[:-1]][0] if node else None
        found[own[0], len(node)] = (
            parent, len(own), children[node], sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest() if ends else None
        )
    return found


@pytest.mark.parametrize("small", [1, 5, 1 << 12])
def test_trie_equals_a_plain_one(spark, small):
    draw = random.Random(small)
    rows = []  # made-up chats: few different turns, so that many begin alike
    for c in range(60):
        rows += [(c, turn, draw.choice(["user", None]), draw.choice(["hi", "é", None])) for turn in range(draw.randrange(6))]
    rows += [(70, t, "user", "on") for t in range(40)] + [(71, t, "user", "on") for t in range(35)]  # a long path
    rows += [(72, 1, "user", "b"), (72, 1, "user", "a"), (72, None, "user", "z"), (72, 1, "user", "b"), (None, 1, "user", "hi"), (73, 0, "user", "x" * 100_000)]
    talks = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, depth int").repartition(5)
    silent = spark.createDataFrame([(c,) for c in [*range(60), 90, 91]], "id long")
    nodes, ends = prefix_trie(talks, silent, small)
    found = nodes.join(hash_ends(ends), "node", "left").drop("node").collect()
    want = _trie(rows, [c for c in [*range(60), 90, 91] if c not in {r[0] for r in rows}])
    assert len(found) == len(want) and {(r[0], r[1]): tuple(r[2:]) for r in found} == want


def test_no_conversations_give_no_nodes(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert nodes.count() == ends.count() == 0


# --- the classifier


def test_classifier_tells_unseen_texts_apart(spark):
    draw = random.Random(9)
    good, bad = [["".join(draw.choice(letters) for _ in range(4)) for _ in range(200)] for letters in ("abcdefg", "uvwxyz#")]
    rows = [(i, " ".join(draw.choice((bad, good)[i % 2]) for _ in range(draw.randrange(5, 60))), i % 2) for i in range(400)]
    table = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, quality int, score string").repartition(3)
    known = draw_labelled(table.where("doc_id < 300"), sample=200)
    assert known.count() == 200
    model = train_classifier(table.join(known.withColumnRenamed("id", "doc_id"), "doc_id"))
    again = train_classifier(table.repartition(7).join(known.withColumnRenamed("id", "doc_id"), "doc_id"))
    assert np.array_equal(model.weights, again.weights)
    unseen = classify(table.where("doc_id >= 300"), model, positive=1)
    assert unseen.columns == ["doc_id", "text", "quality", "score"]
    right = unseen.where((F.col("score") >= 0.5).cast("int") == F.col("quality")).count()
    assert right >= 97
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("one",), (f"{good[0]} " * 100_000,)], "text string")
    scores = [r["score"] for r in classify(odd, model, positive=1).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2] and scores[4] > 0.9
    assert classify(odd.limit(0), model, positive=1).count() == 0


def test_classifier_without_labels(spark):
    texts = spark.createDataFrame([("a b", None), (None, None)], "text string, label int")
    assert {r["score"] for r in classify(texts, train_classifier(texts), positive=1).collect()} == {0.5}
    one = train_classifier(texts.withColumn("label", F.lit(1)))
    assert {r["score"] for r in classify(texts, one, positive=1).collect()} == {1.0}
    assert {r["score"] for r in classify(texts, one, positive=0).collect()} == {0.0}
