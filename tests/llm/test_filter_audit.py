"""The audit of filter orders against running every order; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from ledgerlens.llm import filter_audit

DOCS = "doc_id long, text string, lang string, fails string, hash int"
LABELS = "doc_id long, quality int, toxic int"


def brute(docs, labels):
    texts = {i: t or "" for i, t, *_ in docs}
    first = {}
    for i in sorted(texts):
        first.setdefault(texts[i], i)

    def fails(i, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < i}
    found, marks = set(), {i: (q == 1, t == 1) for i, q, t in labels}
    for part in {d[2] or "" for d in docs}:
        own = {i: fails(i, t or "") for i, t, lang, *_ in docs if (lang or "") == part}
        removed, rows = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if own[i][name]}
                earlier = [i for i in own if own[i][name] and i not in left]
                left -= gone
                removed[name] += len(gone)
                rows.append((name, part, "".join(order), step, len(left), len(gone), len(earlier), sum(f[name] and sum(f.values()) == 1 for f in own.values()),
                             sum(marks.get(i, (0, 0))[0] for i in gone), sum(marks.get(i, (0, 0))[1] for i in gone)))
        found |= {(*row[1:], removed[row[0]]) for row in rows}
    return found


def test_every_order_equals_running_it(spark, monkeypatch):
    rng = random.Random(9)
    texts = [None, "", "", "one two", "ONE", "a|b"]
    for n in range(300):
        words = [f"w{rng.randrange(rng.choice([20, 900]))}" for _ in range(rng.choice([150, 199, 200, 260]))]
        texts.append("\n ".join(words).replace("w1", rng.choice(["w1", "W1", "BIG", "#", " "])))
    texts += [rng.choice(texts) for _ in range(150)] + ["same words " * 300] * 100
    docs = [(i, t, rng.choice(["en", "de", "", None]), "own", 1) for i, t in enumerate(texts)]
    rng.shuffle(docs)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(docs), 2)]
    for together in (1 << 23, 100):
        monkeypatch.setattr(filter_audit, "TOGETHER", together)
        faults = filter_audit.document_faults(spark.createDataFrame(docs, DOCS).repartition(3))
        found = filter_audit.filter_orders(faults, spark.createDataFrame(labels, LABELS)).collect()
        assert len(found) == 3 * 600 and set(map(tuple, found)) == brute(docs, labels)


def test_repeated_ids_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "x", "en", "", 1), (1, "x", "en", "", 1), (2, "x", "en", "", 1), (2, "y", "en", "", 1), (None, "x", "en", "", 1)], DOCS)
    assert sorted(r.fails for r in filter_audit.document_faults(docs).collect()) == ["A", "A", "A", "A", "AE"]
    assert filter_audit.filter_orders(filter_audit.document_faults(docs.limit(0)), spark.createDataFrame([], LABELS)).count() == 0


def test_the_sketch_clears_most_unique_texts(spark):
    rows = spark.range(20_000).selectExpr("id doc_id", "xxhash64(id div 2 * if(id < 1000, 1, 0) + id * if(id < 1000, 0, 1)) hash").checkpoint()
    found = {r.doc_id for r in filter_audit.possible_repeats(rows).collect()}
    assert found >= set(range(1000)) and len(found) < 3500
