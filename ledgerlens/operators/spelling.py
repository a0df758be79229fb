"""Records that name the same owner in different spellings.

Two texts that at most two changes turn into each other still agree in most places. If the shorter
one is cut into segments, two changes can spoil two of them at most; all others stand in the longer
text too, moved by no more than the characters added before them. So texts are joined on the
segments that are left when any two are missing, and only what meets there is compared. Where very
many texts share such a key, they are cut into more segments, so that the keys cover more of them.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.storage import new_run_dir, write_snapshot

CHANGES = 2
#: Texts that may share a key before they are cut into more segments.
CROWD = 200


def plain_text(text: Column) -> Column:
    """Lower case, with one space for every run of characters that are neither letters nor digits."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _start(segment: int, length: Column, segments: int) -> Column:
    return F.floor(length * segment / segments).cast("int")


def _keys(segments: int, asking: bool) -> Column:
    """Keys of ``text`` for every pair of missing segments.

    A text that is ``asking`` looks for texts up to two characters shorter: between the missing
    segments its own are moved by ``between`` characters, and behind them by all that it has more.
    """
    if not asking:
        moves = [(0, 0)]
    else:
        moves = [(more, between) for more in range(CHANGES + 1) for between in range(-CHANGES, CHANGES + 1) if abs(between) + abs(more - between) <= CHANGES]
    keys = []
    for more, between in moves:
        length = F.length("text") - more
        for number, (first, second) in enumerate(combinations(range(segments), 2)):
            # The segments that are left are at most three stretches of the text.
            stretches = (0, first, 0), (first + 1, second, between), (second + 1, segments, more)
            parts = [
                F.substring("text", _start(a, length, segments) + 1 + move, _start(b, length, segments) - _start(a, length, segments))
                for a, b, move in stretches
                if a < b
            ]
            keys.append(F.when(length > 0, F.xxhash64(F.lit(number), length, *parts)))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, purpose)
    write_snapshot(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def close_texts(texts: DataFrame, segments: tuple[int, ...] = (4, 8)) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose texts differ by one or two inserted, deleted or replaced characters.

    ``texts`` has distinct, non-empty texts (``id``, ``text``). All pairs are found.
    """
    found = []
    for more in (*segments[1:], None):
        kept = texts.select("id", "text", F.explode(_keys(segments[0], False)).alias("key"))
        asks = texts.select("id", "text", F.explode(_keys(segments[0], True)).alias("key"))
        if more:
            crowds = _stored(kept.groupBy("key").count().filter(F.col("count") > CROWD).select("key"), "crowded-keys")
            if crowds.isEmpty():
                more = None
        if more:
            crowded = kept.join(crowds, "key", "left_semi").select("id").union(asks.join(crowds, "key", "left_semi").select("id"))
            texts = _stored(texts.join(crowded.distinct(), "id", "left_semi"), "crowded-texts")
            kept = kept.join(crowds, "key", "left_anti")
        met = kept.alias("a").join(asks.alias("b"), "key").filter("a.id != b.id").select("a.id", "a.text", "b.id", "b.text")
        met = met.toDF("a", "text_a", "b", "text_b").filter(F.levenshtein("text_a", "text_b", CHANGES) >= 0)
        found.append(met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
        if not more:
            break
        segments = segments[1:]
    return reduce(DataFrame.union, found).distinct()


def groups_of(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that it is linked to over any number of links (``a``, ``b``).

    Each round takes the smallest root among the neighbours, then the root's own root, so that the
    distance to it halves. Every round starts from files in the shared folder.
    """
    links = _stored(links.union(links.select("b", "a")), "text-links")
    roots = links.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
    before = None
    while True:
        roots = _stored(roots, "text-groups")
        state = roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if state == before:
            return roots
        before = state
        near = links.join(roots, links["b"] == roots["id"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots["id"] == near["a"]).select("id", F.least("root", "near").alias("root"))
        above = lower.select(F.col("id").alias("root"), F.col("root").alias("above"))
        roots = lower.join(above, "root").select("id", F.least("root", "above").alias("root"))


def owner_spelling_groups(sales: DataFrame) -> DataFrame:
    """Per sale the smallest ``sale_id`` of its owner's records (``owner_group``) and their number (``group_records``).

    An owner is a name with a mailing address. Two records match if at most two changed characters
    turn one into the other, whatever the case and punctuation; matches carry on from record to
    record. Records without a name or address match nothing.
    """
    name, address = plain_text(F.col("owner_name")), plain_text(F.col("mailing_address"))
    known = (name != "") & (address != "")
    rows = sales.select("sale_id", F.when(known, F.concat_ws(" ", name, address)).alias("text"))
    texts = _stored(
        rows.filter("text IS NOT NULL").groupBy("text").agg(F.min("sale_id").alias("id"), F.count("*").alias("records")), "owner-texts"
    )
    linked = texts.join(groups_of(close_texts(texts.select("id", "text"))), "id", "left").withColumn("root", F.coalesce("root", "id"))
    sizes = linked.groupBy("root").agg(F.sum("records").alias("group_records"))
    groups = linked.join(sizes, "root").select("text", "root", "group_records")
    return rows.join(groups, "text", "left").select(
        "sale_id", F.coalesce("root", "sale_id").alias("owner_group"), F.coalesce("group_records", F.lit(1)).cast("bigint").alias("group_records")
    )
