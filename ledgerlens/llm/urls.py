"""Allow or block urls: listed hosts and paths first, and a classifier for all others."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` for a host with all its subdomains, where the url's path starts with ``path``."""

    verdict: str
    host: str
    path: str


#: The library's example list.
RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``; both empty for a null url or one without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url), _PARTS, k), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), CAPITALS, SMALL), "path": part(2)})


def longest_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path`` as a struct of ``rule`` and ``verdict``, or null."""
    fitting = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.array_max(F.array(*fitting))


def _grams(mark: str, part: str, size: int) -> Column:
    body = F.concat(F.lit("^"), F.col(part), F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(body) - size + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(body, i, F.lit(size))))


def character_grams(host: str = "host", path: str = "path", sizes: tuple[int, ...] = (2, 3, 4)) -> Column:
    """All runs of 2 to 4 characters of host and path, each marked with its part; ``^`` and ``$`` are the ends."""
    return F.concat(*[_grams(mark, part, n) for mark, part in (("h", host), ("p", path)) for n in sizes])


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    *,
    url: str = "url",
    rules: list[Rule] | None = None,
    rows_each: int = 2000,
    features: int = 1 << 12,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (columns of these names are replaced).

    The longest fitting rule decides. Where none fits, a logistic regression on hashed character
    n-grams does, trained on at most ``rows_each`` urls of each ``verdict`` in ``labelled``, drawn by a
    hash of the url. Without urls of both verdicts it gives the only one there is, or ``allow``.
    """
    known = with_host_and_path(labelled.select(F.col(url).alias("url"), "verdict").distinct())
    draw = lambda v: known.filter(F.col("verdict") == v).orderBy(F.xxhash64("url"), "url").limit(rows_each)
    table = draw("allow").union(draw("block"))
    hashed = HashingTF(inputCol="__grams", outputCol="__features", numFeatures=features)
    train = hashed.transform(
        table.select(character_grams().alias("__grams"), (F.col("verdict") == "block").cast("double").alias("__label"))
    ).cache()
    labels = sorted(r[0] for r in train.groupBy("__label").count().collect())
    judged = with_host_and_path(pages, url)
    listed = longest_rule(rules if rules is not None else RULES)
    if len(labels) == 2:
        model = LogisticRegression(
            featuresCol="__features", labelCol="__label", predictionCol="__blocked", probabilityCol="", rawPredictionCol="",
            regParam=1e-3, maxIter=50,
        ).fit(train)
        judged = model.transform(hashed.transform(judged.withColumn("__grams", character_grams())))
    else:
        judged = judged.withColumn("__blocked", F.lit(labels[0] if labels else 0.0))
    train.unpersist()
    judged = judged.withColumn("__rule", listed)
    names = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    learnt = F.when(F.col("__blocked") == 1.0, "block").otherwise("allow")
    return judged.select(
        *names, "host", "path", F.col("__rule.rule").alias("rule"), F.coalesce(F.col("__rule.verdict"), learnt).alias("verdict")
    )
