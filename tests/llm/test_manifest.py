"""The Merkle manifest against a tree built in plain Python. All documents are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from velostar.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, received string, leaf int, tree string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(values) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over `nodes` and for each of them its siblings, from the bottom up."""
    places, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = at // 3 * 3
            beside[i] += [n for j, n in enumerate(nodes[run : run + 3], run) if j != at]
            places[i] = at // 3
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


@pytest.mark.parametrize("levels, sources", [(2, [1, 2, 3, 4, 9, 10, 27, 28, 29, 60, 81, 82, 7]), (8, [40]), (1, [1]), (3, [5, 30])])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels, sources):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rng, docs = random.Random(levels), {}
    names = [None, "", "a", "B", "é", "z", "aa", "c", "d", "e", "f", "g", "h"]
    ids = iter(rng.sample(range(10_000), sum(sources)))
    for name, n in zip(names, sources):
        docs[name] = [(next(ids), name, rng.choice(["en", None]), rng.choice([5, None]), rng.choice([None, "", "é\nb", "a\nb", "x"])) for _ in range(n)]
    changed = lambda d: d[4] and d[4].replace("\n", "")
    rows = [(*d, changed(d), 1, "x") for of in docs.values() for d in of]
    rng.shuffle(rows)
    got = {r.doc_id: r for r in manifest.verify_received(spark.createDataFrame(rows, DOCS).repartition(3), {"text": "received"}).collect()}
    order = sorted(docs, key=lambda s: (s is not None, (s or "").encode()))
    sorted_docs = {s: sorted(docs[s]) for s in order}
    trees = {s: tree([leaf_of(d) for d in sorted_docs[s]]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    assert len(got) == len(rows)
    for s, higher in zip(order, above):
        subroot, beside = trees[s]
        for d, own in zip(sorted_docs[s], beside):
            r = got[d[0]]
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf_of(d), subroot, root, h(*own, *higher))
            assert r.verified == (changed(d) == d[4]) == (r.folded_root == root)


def test_repeated_rows_and_empty_tables(spark):
    frame = spark.createDataFrame([(None, None, None, None, None), (1, "a", "en", 1, "x"), (1, "a", "en", 1, "x")], DOCS.rsplit(", ", 3)[0])
    rows = manifest.build_manifest(frame).collect()
    assert len(rows) == 3 and len({r.root for r in rows}) == 1
    folded = manifest.build_manifest(frame).select(manifest.fold(F.col("leaf"), F.col("proof")).alias("to"), "root").collect()
    assert all(r.to == r.root for r in folded)
    assert manifest.build_manifest(frame.limit(0)).count() == 0
