"""Products recommended to each customer, learned from ratings by matrix factorisation."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.best_scores import ROUNDING, best_of_block
from ledgerlens.sources.storage import ensure_checkpoint_dir, new_run_dir, read_snapshot, write_snapshot

CUSTOMER, PRODUCT = "customer_number", "product_code"
RATINGS_PER_BLOCK = 2_000_000
PRODUCTS_PER_BLOCK, CUSTOMERS_PER_GROUP = 65_536, 16_384


def split_ratings(ratings: DataFrame, min_ratings: int = 5) -> tuple[DataFrame, DataFrame]:
    """Ratings to learn from, and the newest rating of each customer with ``min_ratings`` or more.

    Rows of one rating id count once; rows without customer, product or stars don't count.
    """
    once = ratings.dropna(subset=[CUSTOMER, PRODUCT, "stars"]).dropDuplicates(["rating_id"])
    newest = once.groupBy(CUSTOMER).agg(F.max(F.struct("rated_at", "rating_id")).alias("newest"), F.count("*").alias("n"))
    newest = newest.filter(F.col("n") >= min_ratings).select(CUSTOMER, F.col("newest.rating_id").alias("rating_id"))
    return once.join(newest, [CUSTOMER, "rating_id"], "left_anti"), once.join(newest, [CUSTOMER, "rating_id"], "left_semi")


def numbered(rows: DataFrame, order: list[Column], into: str) -> DataFrame:
    """``rows``, stored, with their position from 0 in ``order``: each task numbers its own range of the order."""
    spark = rows.sparkSession
    path = new_run_dir(spark, "numbered")
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    write_snapshot(ranges.withColumn("__at", F.monotonically_increasing_id()), path)
    placed = read_snapshot(spark, path).withColumn("__range", F.shiftright("__at", 33))
    # One row per task of the sort, so the running sum over all of them is small.
    sizes = placed.groupBy("__range").count()
    starts = sizes.select(
        "__range", (F.sum("count").over(Window.orderBy("__range")) - F.col("count")).alias("__start")
    )
    position = (F.col("__start") + F.col("__at").bitwiseAND((1 << 33) - 1)).cast("int")
    return placed.join(starts, "__range").select(*rows.columns, position.alias(into))


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    path = new_run_dir(rows.sparkSession, purpose)
    write_snapshot(rows, path)
    return read_snapshot(rows.sparkSession, path)


def rated_products(learned: DataFrame) -> DataFrame:
    """One stored row per customer and product with the stars of the latest rating, the customer's
    ``customer`` number and the product's ``place`` among the most rated ones, both from 0."""
    products = numbered(learned.groupBy(PRODUCT).count(), [F.desc("count"), F.asc(PRODUCT)], "place").drop("count")
    customers = numbered(learned.select(CUSTOMER).distinct(), [F.asc(CUSTOMER)], "customer")
    latest = learned.groupBy(CUSTOMER, PRODUCT).agg(F.max(F.struct("rated_at", "rating_id", "stars")).alias("latest"))
    latest = latest.select(CUSTOMER, PRODUCT, F.col("latest.stars").alias("stars"))
    return _stored(latest.join(products, PRODUCT).join(customers, CUSTOMER), "rated-products")


def _search(customers: DataFrame, products: DataFrame, group: int) -> DataFrame:
    """Search for each row of ``customers`` the ``block`` of products that it names, ``group`` customers at a time."""
    slices = customers.groupBy("block").agg(F.ceil(F.count("*") / group).cast("int").alias("slices"))
    key = ["block", "slice"]
    customers = customers.join(slices, "block").withColumn("slice", F.pmod("customer", "slices")).drop("slices")
    copies = slices.select("block", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    products = products.join(copies, "block")
    found = customers.groupBy(*key).cogroup(products.groupBy(*key)).applyInArrow(
        best_of_block, "customer int, places array<int>, ratings array<float>, least float"
    )
    return _stored(found, "best-products")


def best_products(customers: DataFrame, products: DataFrame) -> DataFrame:
    """``customer``, ``place`` and ``rating`` of at least the ``wanted`` products with the highest scores per customer.

    Both sides have their factors in ``features``. Everybody is scored against the block of products
    with the longest factors; further blocks only with the customers for whom they may hold a better
    product than those found. So the result is exact, and most pairs are never scored.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    products = numbered(products.withColumn("length", length), [F.desc("length"), F.asc("place")], "at")
    products = products.withColumn("block", F.floor(F.col("at") / PRODUCTS_PER_BLOCK).cast("int"))
    group = min(CUSTOMERS_PER_GROUP, customers.count() // customers.sparkSession.sparkContext.defaultParallelism + 1)
    start = customers.withColumns({"block": F.lit(0), "least": F.lit(float("-inf")).cast("float")})
    first = _search(start, products, group)
    # One row per block of products.
    others = products.filter("block > 0").groupBy("block").agg(F.max("length").alias("longest"))
    more = customers.join(first.select("customer", "least"), "customer").join(
        others, length * F.col("longest") * ROUNDING > F.col("least")
    )
    found = first.union(_search(_stored(more.drop("longest"), "further-blocks"), products, group))
    found = found.select("customer", F.explode(F.arrays_zip("places", "ratings")).alias("r"))
    return found.select("customer", F.col("r.places").alias("place"), F.col("r.ratings").alias("rating"))


def recommend_products(rated: DataFrame, top: int = 10, *, factors: int = 16, seed: int = 7) -> DataFrame:
    """The ``top`` products per customer that they haven't rated, by a factorisation of ``rated``.

    Three stars and more speak for a product, fewer against it, the more so the farther from 2.5.
    One who rated n products gets at least ``top`` + n candidates, the best of all products, so ``top``
    are left after taking out the rated ones.
    """
    spark = rated.sparkSession
    if rated.isEmpty():
        return spark.createDataFrame([], f"{CUSTOMER} bigint, recommendation_rank int, {PRODUCT} string, score double")
    ensure_checkpoint_dir(spark)
    blocks = max(8, rated.count() // RATINGS_PER_BLOCK)
    als = ALS(
        userCol="customer", itemCol="place", ratingCol="liking", implicitPrefs=True, rank=factors, regParam=1.0,
        alpha=2.0, maxIter=10, seed=seed, numUserBlocks=blocks, numItemBlocks=blocks,
    )
    model = als.fit(rated.select("customer", "place", (F.col("stars") - 2.5).cast("float").alias("liking")))

    # Rounded up to a power of two, so that customers who want equally many are scored together.
    wanted = (top + F.pow(2, F.ceil(F.log2(F.count("*"))))).cast("int").alias("wanted")
    customers = model.userFactors.withColumnRenamed("id", "customer").join(rated.groupBy("customer").agg(wanted), "customer")
    candidates = best_products(_stored(customers, "tastes"), model.itemFactors.withColumnRenamed("id", "place"))
    new = candidates.join(rated.select("customer", "place"), ["customer", "place"], "left_anti")
    best = Window.partitionBy("customer").orderBy(F.desc("rating"), "place")
    new = new.withColumn("recommendation_rank", F.row_number().over(best)).filter(F.col("recommendation_rank") <= top)
    return (
        new.join(rated.select("customer", CUSTOMER).distinct(), "customer")
        .join(rated.select("place", PRODUCT).distinct(), "place")
        .select(CUSTOMER, "recommendation_rank", PRODUCT, F.col("rating").cast("double").alias("score"))
    )


def recommendation_hits(recommended: DataFrame, rated: DataFrame, held_out: DataFrame, top: int = 10) -> DataFrame:
    """One row: ``test_cases``, how many of them are among the recommended products (``hits``), and how many
    are among the ``top`` most rated products that the customer hadn't rated (``most_rated_hits``).

    A test case is a held-out rating of 4 or 5 stars for a product that its customer hadn't rated otherwise.
    """
    cases = held_out.filter("stars >= 4").select(CUSTOMER, PRODUCT)
    cases = cases.join(rated, [CUSTOMER, PRODUCT], "left_anti")
    cases = cases.join(recommended.select(CUSTOMER, PRODUCT, F.lit(1).alias("hit")), [CUSTOMER, PRODUCT], "left")
    cases = cases.join(rated.select(PRODUCT, "place").distinct(), PRODUCT, "left")
    # A product's place among the unrated ones is its place among all, less the rated ones before it.
    own = rated.select(CUSTOMER, F.col("place").alias("rated_place"))
    before = F.count(F.when(F.col("rated_place") < F.col("place"), 1))
    cases = cases.join(own, CUSTOMER).groupBy(CUSTOMER, "place", "hit").agg(before.alias("before"))
    return cases.agg(
        F.count("*").alias("test_cases"),
        F.count("hit").alias("hits"),
        F.count(F.when(F.col("place") - F.col("before") < top, 1)).alias("most_rated_hits"),
    )
