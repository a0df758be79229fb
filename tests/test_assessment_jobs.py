"""Comparable sales and owner spellings against SQL and brute force."""

import datetime
import os
import random

import pytest
from ledgerlens.operators import spelling
from ledgerlens.sources import SCHEMAS


def _changes(a, b):
    """Edit distance of two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("crowd", [2, 200])
def test_close_texts_are_all_found(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling, "CROWD", crowd)
    rng = random.Random(4)
    texts = {"a", "b", "ab", "é", "abc", "wörld street 1"}
    for _ in range(25):
        text = "".join(rng.choices("abé 1", k=rng.randint(3, 24)))
        for _ in range(4):
            at, kind = rng.randrange(len(text) + 1), rng.randrange(3)
            text = text[:at] + ("x" if kind else "") + text[at + (kind != 1) :]
            texts.add(text or "a")
    texts = sorted(texts)
    found = spelling.close_texts(spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")).collect()
    expected = {(i, j) for j in range(len(texts)) for i in range(j) if _changes(texts[i], texts[j]) <= 2}
    assert {(r.a, r.b) for r in found} == expected and len(found) == len(expected)


def test_owner_groups_carry_on(spark):
    names = ["SMITH, ANNA", "smith anna", "smyth anna", "smyth  hanna-b", "Jones, Bo", None, "", "..."]
    address = ["1 Oak St, Town"] * 5 + ["1 Oak St"] * 3
    rows = [{"sale_id": i + 10, "owner_name": n, "mailing_address": a} for i, (n, a) in enumerate(zip(names, address))]
    table = spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS["assessed_sales"]) for r in rows], SCHEMAS["assessed_sales"])
    groups = {r.sale_id: (r.owner_group, r.group_records) for r in spelling.owner_spelling_groups(table).collect()}
    # The fourth name is three changes from the third.
    assert groups == {10: (10, 3), 11: (10, 3), 12: (10, 3), 13: (13, 1), 14: (14, 1), 15: (15, 1), 16: (16, 1), 17: (17, 1)}


def test_long_chains_form_one_group(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (600, 501)]
    random.Random(1).shuffle(links)
    roots = {r.id: r.root for r in spelling.groups_of(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert roots == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500, 600: 500}
