"""Replace personal data by stand-ins that are consistent over the whole corpus."""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import with_text_result
from ledgerlens.llm.entities import find_entities, replace_entities, surrogate
from ledgerlens.llm.tables import stored

_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("value", pa.string())]))


def choose_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value`` and ``stand_in`` for distinct entities (``kind``, ``value``).

    No two values of a kind share a stand-in, and none is itself a value found in the corpus:
    whatever collides tries again with the next attempt, until nothing is left.
    """
    def propose(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("kind", "value", "attempt")))
            made = [surrogate(key, kind, value, attempt) for kind, value, attempt in rows]
            yield pa.record_batch([*batch.columns, pa.array(made, pa.string())], names=[*batch.schema.names, "stand_in"])

    fields = "kind string, value string, attempt int, stand_in string"
    settled, attempt = [], 0
    left = entities.select("kind", "value")
    while True:
        tried = left.withColumn("attempt", F.lit(attempt)).mapInArrow(propose, fields)
        tried = tried.join(entities.select("kind", F.col("value").alias("stand_in"), F.lit(True).alias("real")), ["kind", "stand_in"], "left")
        if settled:
            used = functools.reduce(DataFrame.union, settled).select("kind", "stand_in", F.lit(True).alias("used"))
            tried = tried.join(used, ["kind", "stand_in"], "left")
        else:
            tried = tried.withColumn("used", F.lit(None).cast("boolean"))
        tried = stored(tried.select("kind", "value", "stand_in", F.coalesce("real", "used", F.lit(False)).alias("taken")), "surrogates")
        first = tried.filter("not taken").groupBy("kind", "stand_in").agg(F.min("value").alias("value"))
        good = stored(first.select("kind", "value", "stand_in"), "surrogates")
        settled.append(good)
        left = stored(tried.join(good, ["kind", "value"], "left_anti").select("kind", "value"), "surrogates")
        if left.isEmpty():
            return functools.reduce(DataFrame.union, settled)
        attempt += 1


def with_surrogates(docs: DataFrame, key: bytes, *, text: str = "text", into: str = "n_replaced") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the number of replaced places in ``into``.

    The same value gets the same stand-in in every document. Texts without personal data, null
    and empty ones pass straight through; only the others are written to the shared folder (as
    they are, so it must be as safe as the input) and joined with their stand-ins.
    """

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": e.kind, "value": e.value} for e in find_entities(t or "")] for t in texts.to_pylist()], _FOUND)

    names = [c for c in docs.columns if c != into]
    tagged = with_text_result(docs.select(names), text, "__found", "array<struct<kind: string, value: string>>", lambda: find)
    some = stored(tagged.filter(F.size("__found") > 0).withColumn("__row", F.monotonically_increasing_id()), "personal-texts")
    pairs = some.select("__row", F.explode(F.array_distinct("__found")).alias("e")).select("__row", "e.kind", "e.value")
    chosen = choose_surrogates(stored(pairs.select("kind", "value").distinct(), "entities"), key)
    own = pairs.join(chosen, ["kind", "value"]).groupBy("__row").agg(
        F.collect_list(F.struct("kind", "value", "stand_in")).alias("__stand_ins")
    )

    def replace(batches):
        for batch in batches:
            texts = [
                replace_entities(t, {(s["kind"], s["value"]): s["stand_in"] for s in known})
                for t, known in zip(batch.column(text).to_pylist(), batch.column("__stand_ins").to_pylist())
            ]
            columns = [pa.array(texts, pa.string()) if c == text else batch.column(c) for c in [*names, into]]
            yield pa.record_batch(columns, names=[*names, into])

    clean = tagged.filter(F.size("__found") == 0).select(*names, F.lit(0).alias(into))
    joined = some.withColumn(into, F.size("__found")).join(own, "__row")
    return clean.union(joined.select(*names, into, "__stand_ins").mapInArrow(replace, clean.schema))
