"""The filter audit against filters that are really run, one after another, in every order.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from velostar.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, cell int"
LABELS = "doc_id long, quality int, toxic int, good string"


def made(n: int, seed: int = 2) -> tuple[list, list]:
    rng = random.Random(seed)
    texts = [None, "", " \n", "é" * 300, "LOUD " * 250]
    for _ in range(12):
        words = [f"w{rng.randrange(rng.choice([50, 4000]))}" for _ in range(rng.choice([30, 199, 200, 260]))]
        texts.append("\t".join(w.upper() if rng.random() < 0.05 else w for w in words) + rng.choice(["", "", "|", "\x1c"]))
    docs = [(i, rng.choice(texts), rng.choice(["en", "fr", None, ""]), None, i) for i in rng.sample(range(10 * n), n)]
    labels = [(d[0], rng.choice([0, 1, None]), rng.choice([0, 1, None]), "x") for d in docs if rng.random() < 0.6]
    return docs, labels + [(None, 1, 1, "x")]


def failures(docs: list) -> dict[int, set[str]]:
    space = str.maketrans({c: " " for c in "\t\n\r\x0b\x0c"})
    first: dict[str, int] = {}
    for i, text, *_ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    found = {}
    for i, text, *_ in docs:
        text = text or ""
        words = [w for w in text.translate(space).split(" ") if w]
        capitals = sum("A" <= c <= "Z" for c in text)
        tests = len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text), any(c in "#$%&*|" for c in text), first[text] < i
        found[i] = {f for f, failed in zip("ABCDE", tests) if failed}
    return found


def test_every_order_matches_running_the_filters(spark):
    docs, labels = made(300)
    got = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS)).collect()
    failed, good = failures(docs), {i for i, q, _, _ in labels if q == 1}
    toxic, want, shapley = {i for i, _, t, _ in labels if t == 1}, {}, Counter()
    for part in ("en", "fr", ""):
        all_ids = [d[0] for d in docs if (d[2] or "") == part]
        for order in permutations("ABCDE"):
            left = all_ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                left = [i for i in left if f not in failed[i]]
                failing = sum(f in failed[i] for i in all_ids)
                alone = sum(failed[i] == {f} for i in all_ids)
                want[part, "".join(order), step] = len(left), len(gone), failing - len(gone), alone, len(good & set(gone)), len(toxic & set(gone))
                shapley[part, f] += len(gone)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in got} == want and len(got) == len(want)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in got)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = [(None, "a", "en", None, 0), (5, "a", "en", None, 0), (5, "a", "en", None, 0), (7, "a", "fr", None, 0)]
    frame, labels = spark.createDataFrame(docs, DOCS), spark.createDataFrame([(5, 1, 0, "x"), (5, 1, 0, "x")], LABELS)
    first = {r.part: r for r in filter_audit.audit_filters(frame, labels).filter("filter_order = 'EABCD' AND step = 1").collect()}
    assert (first["en"].kept, first["en"].removed, first["en"].good_lost, first["fr"].removed) == (1, 2, 1, 1)
    assert filter_audit.audit_filters(frame.limit(0), labels.limit(0)).count() == 0
