"""Similar vectors, hard negatives and the filter audit against brute force, with odd rows."""

import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives, queries, similar_vectors
from ledgerlens.llm.filter_audit import audit_filters

VECTORS = "vec_id bigint, label int, embedding array<float>, id string, links int"


@pytest.fixture(scope="module")
def vectors():
    """Groups around a few directions, exact copies, and vectors without a direction or label."""
    rng = np.random.default_rng(7)
    rows = []
    for label in range(3):
        for centre in rng.standard_normal((6, 12)):
            spread = rng.choice([0.05, 0.15, 0.3])
            rows += [(label, (centre + spread * rng.standard_normal(12)).astype(np.float32).tolist()) for _ in range(25)]
    rows += [rows[0]] * 30 + [(1, [2 * x for x in rows[160][1]])]
    rows += [(0, None), (0, []), (0, [0.0] * 12), (0, [None] * 12), (1, [float("nan")] * 12), (1, [float("inf")] * 12), (None, rows[0][1]), (0, [1.0, 2.0]), (0, [1.0, 2.1])]
    random.Random(3).shuffle(rows)
    return [(i, label, vector, "own", 1) for i, (label, vector) in enumerate(rows)]


def _has_direction(vector):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector) and any(vector)


@pytest.mark.parametrize("cell_rows", [1 << 16, 7])
def test_similar_vectors_match_brute_force(spark, vectors, monkeypatch, cell_rows):
    monkeypatch.setattr(similar_vectors, "CELL_ROWS", cell_rows)
    groups = defaultdict(list)
    for vec_id, label, vector, *_ in vectors:
        if label is not None and _has_direction(vector):
            groups[label, len(vector)].append((vec_id, np.array(vector, dtype=np.float64)))
    expected = {v[0]: (0, v[0]) for v in vectors}
    for own in groups.values():
        ids, unit = np.array([i for i, _ in own]), np.stack([v / np.linalg.norm(v) for _, v in own])
        linked = unit @ unit.T >= 0.93
        root = ids
        while True:
            lower = np.where(linked, root, 1 << 40).min(axis=1)
            if (lower == root).all():
                break
            root = lower
        expected |= {int(i): (int(n) - 1, int(r)) for i, n, r in zip(ids, linked.sum(axis=1), root)}
    frame = spark.createDataFrame(vectors, VECTORS).repartition(3)
    found = similar_vectors.similar_vector_groups(frame, threshold=0.93).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected and len(found) == len(vectors)
    assert similar_vectors.similar_vector_groups(frame.limit(0)).count() == 0


def test_hard_negatives_match_brute_force(spark, vectors):
    usable = [(i, label, np.floor(256 * np.array(v, dtype=np.float64))) for i, label, v, *_ in vectors if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    expected = set()
    for anchor, label, own in usable:
        if anchor % 9:
            continue
        scored = sorted((-int(v @ own), i, other) for i, other, v in usable if len(v) == len(own) and i != anchor)
        for best, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -best <= 100 * -s[0] <= 90 * -best]
            expected |= {(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(fits[:10], 1)}
    frame = spark.createDataFrame(vectors, VECTORS).repartition(3)
    found = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 9 == 0).collect()
    assert expected and set(map(tuple, found)) == expected and len(found) == len(expected)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_filter_audit_matches_all_orders(spark, tmp_path):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["ab", "Cd", "é", "$5", "x|y", *map(str, range(90))], k=rng.randint(1, 90))) for _ in range(50)]
    texts += [None, "", "", "AAA" * 20_000, texts[3], texts[3], texts[4]]
    rows = [(i, t, rng.choice(["a", "b", None]), True) for i, t in enumerate(texts)]
    labels = {i: (i % 2, i % 5 == 0) for i in range(0, len(texts), 3)}
    spark.createDataFrame(rows, "doc_id bigint, text string, source string, good boolean").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, q, int(t)) for i, (q, t) in labels.items()]
    spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    first, parts = {}, defaultdict(list)
    for i, text, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": first.setdefault(text, i) < i,
        }
        parts[source or ""].append((fails, *labels.get(i, (0, False))))
    expected = []
    for part, docs in parts.items():
        steps, share = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left, gone = docs, []
            for step, own in enumerate(order, 1):
                here, left = [d for d in left if d[0][own]], [d for d in left if not d[0][own]]
                share[own] += len(here)
                alone = sum(d[0][own] and sum(d[0].values()) == 1 for d in docs)
                lost = sum(d[1] == 1 for d in here), sum(d[2] for d in here)
                steps.append((part, "".join(order), step, len(left), len(here), sum(d[0][own] for d in gone), alone, *lost))
                gone = gone + here
        expected += [(*s, share[s[1][s[2] - 1]]) for s in steps]
    assert sorted(map(tuple, queries.filter_interactions(spark, str(tmp_path)).collect())) == sorted(expected)
    docs, labels = (spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("documents", "labels"))
    assert audit_filters(docs.limit(0), labels).count() == 0
