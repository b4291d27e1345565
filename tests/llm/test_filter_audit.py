"""Filter interactions against removing documents step by step, on made-up documents."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

from tarmac.llm import filter_audit

DOCS = "doc_id bigint, text string, lang string, failed int, part string"


def fails(doc, docs):
    text, words = doc[1] or "", (doc[1] or "").encode().split()
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in text for c in "#$%&*|"),
            "E": any(None not in (d[0], doc[0]) and d[0] < doc[0] and (d[1] or "") == text for d in docs)}


def step_by_step(docs, labels):
    failed = [fails(d, docs) for d in docs]
    good, toxic = ({i for i, *marks in labels if marks[k] == 1 and i is not None} for k in (0, 1))
    rows, shapley = {}, defaultdict(int)
    for part in {d[2] or "" for d in docs}:
        for order in permutations("ABCDE"):
            left = [k for k, d in enumerate(docs) if (d[2] or "") == part]
            gone = []
            for step, f in enumerate(order, 1):
                now = [k for k in left if failed[k][f]]
                left = [k for k in left if not failed[k][f]]
                alone = [k for k in (*left, *now, *gone) if [x for x in "ABCDE" if failed[k][x]] == [f]]
                rows[part, "".join(order), step] = [len(left), len(now), sum(failed[k][f] for k in gone), len(alone),
                                                    sum(docs[k][0] in good for k in now),
                                                    sum(docs[k][0] in toxic for k in now)]
                shapley[part, f] += len(now)
                gone += now
    return sorted((*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items())


def made_up(count):
    draw = random.Random(3)
    texts = [None, "", "é" * 9 + "A", "É A b", "\x1c".join("abc")]
    for _ in range(count):
        size = draw.choice([40, 99, 100, 101, 300])
        words = [f"w{draw.randrange(draw.choice([30, 5000]))}" for _ in range(size)]
        texts.append(" ".join(w.upper() * 3 if draw.random() < 0.1 else w for w in words) + draw.choice(["", "", " | "]))
    texts += draw.choices(texts, k=count)
    return [(i, t, draw.choice(["en", "de", None, ""]), 1, "x") for i, t in enumerate(texts)]


def test_audit_matches_filtering_step_by_step(spark):
    docs = made_up(60)
    docs += [docs[0], docs[7], (None, docs[8][1], "en", 1, "x"), (None, "alone", "en", 1, "x")]
    labels = [(d[0], i % 3 == 0, i % 4 == 0) for i, d in enumerate(docs)] + [(3, None, 1), (3, 1, None), (9999, 1, 1)]
    labels = [(i, *(None if m is None else int(m) for m in marks)) for i, *marks in labels]
    found = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS).repartition(4),
                                       spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    assert sorted(map(tuple, found.collect())) == step_by_step(docs, labels)


def test_no_documents_give_no_rows(spark):
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), labels).isEmpty()


def test_fields_hold_large_counts():
    mask, count = 0b10010, 10 ** 15
    assert (filter_audit.unpacked(count * filter_audit.OUTCOMES[mask]).sum(1) == count).all()
    assert not filter_audit.unpacked(filter_audit.OUTCOMES[0]).any()
