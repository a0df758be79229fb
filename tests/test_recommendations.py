"""Product recommendations: what may be recommended, and hits on held-out ratings."""

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import models
from ledgerlens.operators import recommendations
from ledgerlens.operators.best_scores import best_in_strips
from ledgerlens.sources import SCHEMAS, read_table


def _ratings(spark, rows):
    start = datetime.datetime(2024, 1, 1)
    timed = [(i, c, p, s, None if d is None else start + datetime.timedelta(days=d)) for i, c, p, s, d in rows]
    return spark.createDataFrame(timed, SCHEMAS["product_ratings"])


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_customers_get_ten_products_that_they_have_not_rated(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = models.customer_product_recommendations(spark, data_dir).toPandas()
    table = read_table(spark, data_dir, "product_ratings").toPandas().drop_duplicates("rating_id")
    table = table.sort_values(["rated_at", "rating_id"])
    rated, products = {}, set()
    for customer, own in table.groupby("customer_number"):
        codes = list(own.product_code)
        rated[customer] = set(codes[:-1] if len(codes) >= 5 else codes)
        products |= rated[customer]
    assert set(got.customer_number) == {c for c, own in rated.items() if own != products}
    for customer, own in got.sort_values("recommendation_rank").groupby("customer_number"):
        assert list(own.recommendation_rank) == list(range(1, min(10, len(products - rated[customer])) + 1))
        assert own.product_code.is_unique and set(own.product_code) <= products - rated[customer]
        assert own.score.is_monotonic_decreasing


def test_recommendations_hit_far_more_than_the_most_rated_products(spark, data_root):
    row = models.recommendation_hits(spark, os.path.join(data_root, "sf0.1")).first()
    assert row.test_cases >= 1000
    assert row.hits >= 3 * row.most_rated_hits > 0


def test_newest_rating_is_held_out_and_copies_count_once(spark):
    # made-up ratings: customer 1 has five, one of them sent twice; customer 2 has four and a copy
    rows = [(i, 1, f"P{i}", 4, i) for i in range(4)] + [(9, 1, "P9", 5, 3), (9, 1, "P9", 5, 3)]
    rows += [(20 + i, 2, "P1", 3, i) for i in range(4)] + [(20, 2, "P1", 3, 0), (30, 3, None, 4, 1), (31, None, "P1", 4, 1)]
    learned, held_out = recommendations.split_ratings(_ratings(spark, rows))
    assert [r.rating_id for r in held_out.collect()] == [9]
    assert sorted(r.rating_id for r in learned.collect()) == [0, 1, 2, 3, 20, 21, 22, 23]


def test_hits_of_the_most_rated_products_match_a_plain_count(spark, data_root):
    ratings = read_table(spark, os.path.join(data_root, "sf0.01"), "product_ratings")
    learned, held_out = recommendations.split_ratings(ratings)
    rated = recommendations.rated_products(learned)
    none = rated.limit(0).select("customer_number", "product_code")
    row = recommendations.recommendation_hits(none, rated, held_out, top=10).first()
    table = learned.toPandas()
    counts = table.product_code.value_counts()
    ranking = sorted(counts.index, key=lambda code: (-counts[code], code))
    own = table.groupby("customer_number").product_code.agg(set).to_dict()
    cases = [r for r in held_out.filter("stars >= 4").collect() if r.product_code not in own[r.customer_number]]
    hits = sum(r.product_code in [p for p in ranking if p not in own[r.customer_number]][:10] for r in cases)
    assert (row.test_cases, row.hits, row.most_rated_hits) == (len(cases), 0, hits)


def test_numbering_follows_the_order_over_all_tasks(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(5)
    got = recommendations.numbered(rows, [F.desc("v")], "place").collect()
    assert len(got) == 1000 and all(r.place == 999 - r.v for r in got)


def test_no_ratings_give_no_recommendations(spark):
    learned, held_out = recommendations.split_ratings(_ratings(spark, []))
    rated = recommendations.rated_products(learned)
    recommended = recommendations.recommend_products(rated)
    assert recommended.count() == 0
    assert recommendations.recommendation_hits(recommended, rated, held_out).first().test_cases == 0


def test_best_products_are_those_of_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_BLOCK", 50)
    rng = np.random.default_rng(1)
    # made-up factors; customer 0 has no taste, so every product scores 0
    tastes = rng.normal(size=(60, 4)).astype("float32") * (np.arange(60) > 0)[:, None]
    products = (rng.normal(size=(400, 4)) * rng.pareto(2, size=(400, 1))).astype("float32")
    wanted = [300 if i == 7 else 12 for i in range(60)]
    customers = [(i, row.tolist(), n) for i, (row, n) in enumerate(zip(tastes, wanted))]
    found = recommendations.best_products(
        spark.createDataFrame(customers, "customer int, features array<float>, wanted int"),
        spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(products)], "place int, features array<float>"),
    ).toPandas()
    assert not found.duplicated(["customer", "place"]).any()
    for customer, own in found.groupby("customer"):
        best = np.sort(products @ tastes[customer])[::-1][: wanted[customer]]
        assert np.allclose(own.rating.sort_values(ascending=False)[: wanted[customer]], best, atol=1e-5)
    assert found.customer.nunique() == 60


def test_products_that_cannot_be_among_the_best_are_not_scored():
    products = np.full((5000, 2), np.nan, dtype="float32")  # a score with one of the short ones would be NaN
    products[:600] = [[3, k / 600] for k in range(600)]
    lengths = np.where(np.arange(5000) < 1024, 3.2, 0.1)
    products[600:1024] = 0
    tastes = np.array([[1, 1], [2, 0]], dtype="float32")
    scores, places = best_in_strips(tastes, np.full(2, -np.inf, dtype="float32"), 10, products, lengths)
    assert sorted(places[0]) == list(range(590, 600)) and (scores[1] == 6).all()
