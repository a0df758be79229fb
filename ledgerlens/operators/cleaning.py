"""Cleaning of property transfer records, and analyses of the cleaned sales.

Column names are parameters with the property-transfer names as defaults, so the operators
work on any table with the same shape of problem. Every operator returns a new DataFrame; rows
pass through with all their columns, including ones the operator does not know.

Scale notes.
* Address filling reduces the donors to one row per parcel with a partial aggregate and joins
  only the blank rows to them; non-blank rows never leave their scan partition.
* De-duplication keeps the lowest id per group with a ``min`` over a struct led by the id: a
  partial aggregate, so a group holding a third of all rows costs one row per task.
* Numbering duplicates needs every row's rank in its group. Rows are split into id buckets of
  bounded width; each (group, bucket) is numbered by its own window task and offset by the sizes
  of the group's earlier buckets, so even a giant group is numbered in parallel.
* Medians are exact, found by selection over a coarse and then a fine value histogram, so no
  task orders all of one group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ledgerlens.functions import (
    after_first,
    before_first,
    field_repeat_last,
    is_not_blank,
    parse_month_name,
    whole_dollars,
)
from ledgerlens.operators.selection import select_ranks
from ledgerlens.sources.storage import ensure_checkpoint_dir

SALE_KEYS = ("parcel_id", "property_address", "sale_date", "sale_price", "legal_reference")
#: What makes a sale one sale, however often it is recorded.
SALE_FIELDS = ("parcel_id", "sale_date", "sale_price", "legal_reference")
UNUSED_COLUMNS = ("land_use", "owner_address", "tax_district")


def standardize_date(df: DataFrame, col: str = "sale_date") -> DataFrame:
    """Turn ``Month d, yyyy`` text into a date in place; other text becomes NULL.

    A column that is already a date passes through, so rerunning changes nothing.
    """
    if isinstance(df.schema[col].dataType, DateType):
        return df
    return df.withColumn(col, parse_month_name(col))


def fill_candidates(
    df: DataFrame, key: str = "parcel_id", id_col: str = "unique_id", col: str = "property_address"
) -> DataFrame:
    """Every (blank record, other record of the same parcel) pair and the address it would take.

    The output is one row per pair by definition, so it grows with (blank records x parcel
    size); only blank records are put on the probe side. A parcel with many records is spread
    over tasks by adaptive execution's skew-join split.
    """
    a = df.filter(F.col(col) == F.lit("")).select(
        F.col(id_col).alias(id_col), F.col(key).alias(key), F.col(col).alias(col)
    )
    b = df.select(
        F.col(id_col).alias("donor_unique_id"),
        F.col(key).alias("donor_parcel_id"),
        F.col(col).alias("donor_address"),
    )
    pairs = a.join(b, (a[key] == b["donor_parcel_id"]) & (a[id_col] != b["donor_unique_id"]))
    return pairs.select(
        id_col, key, col, "donor_unique_id", "donor_parcel_id", "donor_address",
        F.col("donor_address").alias("filled_address"),
    )


def fill_preview(
    df: DataFrame, key: str = "parcel_id", id_col: str = "unique_id", col: str = "property_address"
) -> DataFrame:
    """Per record with a blank ``col``: how many other records share its key, how many of them
    could donate a value, and the value and id of the donor it would take.

    A linear-size preview of the fill: parcels are reduced to one row (record count, donor
    count, lowest-id donor) by a partial aggregate and joined to the blank records only.
    """
    donor = is_not_blank(col)
    per_key = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.count_if(donor).alias("__donors"),
            F.min(F.when(donor, F.struct(F.col(id_col), F.col(col)))).alias("__donor"),
        )
    )
    blanks = df.filter(F.col(col) == F.lit("")).select(id_col, key, col)
    joined = blanks.join(per_key, key, "left")
    return joined.select(
        id_col,
        key,
        col,
        (F.coalesce("__rows", F.lit(1)) - 1).cast("bigint").alias("peer_count"),
        F.coalesce("__donors", F.lit(0)).cast("bigint").alias("donor_count"),
        F.col(f"__donor.{id_col}").alias("donor_unique_id"),
        F.coalesce(F.col(f"__donor.{col}"), F.lit("")).alias("filled_address"),
    )


def fill_from_peers(
    df: DataFrame, key: str = "parcel_id", id_col: str = "unique_id", col: str = "property_address"
) -> DataFrame:
    """Fill ``''`` in ``col`` from the lowest-id record of the same key whose value is neither
    NULL nor blank; without such a record the value stays ``''``. Row count is unchanged and a
    rerun on the output changes nothing."""
    donors = (
        df.filter(is_not_blank(col) & F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(F.col(id_col), F.col(col))).alias("__donor"))
        .select(key, F.col(f"__donor.{col}").alias("__fill"))
    )
    blank = F.col(col) == F.lit("")
    filled = (
        df.filter(blank)
        .join(donors, key, "left")
        .withColumn(col, F.coalesce(F.col("__fill"), F.col(col)))
        .select(*df.columns)
    )
    return df.filter(~F.coalesce(blank, F.lit(False))).unionByName(filled)


def split_first_delimiter(
    df: DataFrame, col: str, into: tuple[str, str], delim: str = ",", trim: bool = False
) -> DataFrame:
    """Text before and after the first delimiter; without one, ``''`` and the whole text."""
    first, rest = before_first(col, delim), after_first(col, delim)
    if trim:
        first, rest = F.trim(first), F.trim(rest)
    return df.withColumns({into[0]: first, into[1]: rest})


def split_fields(df: DataFrame, col: str, into: Sequence[str], delim: str = ",", trim: bool = False) -> DataFrame:
    """The 1st, 2nd, ... delimited fields; a missing field repeats the last one present."""
    cols = {}
    for n, name in enumerate(into, start=1):
        field = field_repeat_last(col, n, delim)
        cols[name] = F.trim(field) if trim else field
    return df.withColumns(cols)


def split_property_address(df: DataFrame, col: str = "property_address") -> DataFrame:
    return split_first_delimiter(df, col, ("property_street", "property_city"))


def split_owner_address(df: DataFrame, col: str = "owner_address") -> DataFrame:
    return split_fields(df, col, ("owner_street", "owner_city", "owner_state"))


def value_counts(df: DataFrame, col: str = "sold_as_vacant") -> DataFrame:
    """How often each stored value occurs, most first; the NULL group counts 0."""
    return df.groupBy(col).agg(F.count(col).alias("value_count")).orderBy(F.col("value_count").desc())


def recode_values(df: DataFrame, col: str, mapping: dict[str, str], ignore_case: bool = True) -> DataFrame:
    """Replace values found in ``mapping`` (case ignored by default); others stay as they are."""
    probe = F.lower(F.col(col)) if ignore_case else F.col(col)
    expr: Column | None = None
    for src, dst in mapping.items():
        cond = probe == F.lit(src.lower() if ignore_case else src)
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    return df.withColumn(col, expr.otherwise(F.col(col)) if expr is not None else F.col(col))


def recode_vacant(df: DataFrame, col: str = "sold_as_vacant") -> DataFrame:
    """Y becomes Yes and N becomes No, ignoring case; other values are unchanged."""
    return recode_values(df, col, {"Y": "Yes", "N": "No"})


def _null_safe_keys(keys: Sequence[str]) -> tuple[list[Column], list[str]]:
    """Non-NULL stand-ins for grouping keys: (is NULL, value as text) per key."""
    cols, names = [], []
    for i, k in enumerate(keys):
        cols += [
            F.col(k).isNull().alias(f"__kn{i}"),
            F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"__kv{i}"),
        ]
        names += [f"__kn{i}", f"__kv{i}"]
    return cols, names


def find_duplicates(
    df: DataFrame, keys: Sequence[str] = SALE_KEYS, id_col: str = "unique_id", bucket_bits: int = 16
) -> DataFrame:
    """Rows after the lowest id of their group of equal ``keys`` (NULL equal to NULL), with
    ``row_num``, their 1-based rank by id in the group.

    Ids are split into buckets of ``2 ** bucket_bits`` consecutive values (an exact integer
    shift), so one (group, bucket) window holds at most that many rows.
    """
    key_cols, gk = _null_safe_keys(keys)
    base = df.select("*", *key_cols, F.shiftright(F.col(id_col).cast("bigint"), bucket_bits).alias("__bucket"))
    sizes = base.groupBy(*gk, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*gk).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*gk, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy(*gk, "__bucket").orderBy(F.col(id_col))
    numbered = base.withColumn("__rank", F.row_number().over(within))
    ranked = numbered.join(offsets, [*gk, "__bucket"]).withColumn(
        "row_num", (F.col("__offset") + F.col("__rank")).cast("int")
    )
    return ranked.filter(F.col("row_num") > 1).select(*df.columns, "row_num")


def remove_duplicates(df: DataFrame, keys: Sequence[str] = SALE_KEYS, id_col: str = "unique_id") -> DataFrame:
    """Keep the lowest-id row of each group of equal ``keys`` (NULL equal to NULL)."""
    rest = [c for c in df.columns if c not in keys and c != id_col]
    kept = df.groupBy(*keys).agg(F.min(F.struct(F.col(id_col), *[F.col(c) for c in rest])).alias("__kept"))
    return kept.select(*keys, "__kept.*").select(*df.columns)


def drop_unused(df: DataFrame, columns: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    return df.drop(*columns)


def clean_property_transfers(df: DataFrame) -> DataFrame:
    """Parse dates, fill addresses, split addresses, recode the flag, remove duplicate sales and
    drop unused columns, in that order (the filled address feeds the split and the duplicate key)."""
    return (
        df.transform(standardize_date)
        .transform(fill_from_peers)
        .transform(split_property_address)
        .transform(split_owner_address)
        .transform(recode_vacant)
        .transform(remove_duplicates)
        .transform(drop_unused)
    )


# --- analyses of sales ---------------------------------------------------------------------------------

def parcel_cities(df: DataFrame, key: str = "parcel_id", id_col: str = "unique_id", col: str = "property_address") -> DataFrame:
    """Per parcel, the trimmed text after the first comma of its lowest-id address with a comma."""
    first = (
        df.filter(F.locate(",", F.col(col)) > 0)
        .groupBy(key)
        .agg(F.min(F.struct(F.col(id_col), F.col(col))).alias("__first"))
    )
    return first.select(key, F.trim(after_first(F.col(f"__first.{col}"))).alias("city"))


def distinct_sales(df: DataFrame) -> DataFrame:
    """A sale is a distinct (parcel, date, price, legal reference): copied records count once."""
    return df.select(*SALE_FIELDS).distinct()


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str, bucket_bits: int = 10) -> DataFrame:
    """Exact median of an integer ``value`` per group (mean of the two middle values for an even
    count), found by selection over a value histogram rather than a sort of the whole group."""
    return _median_of_counts(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c")), keys, value, name, bucket_bits)


def _median_of_counts(hist: DataFrame, keys: Sequence[str], value: str, name: str, bucket_bits: int = 10) -> DataFrame:
    middle = select_ranks(
        hist.filter(F.col(value).isNotNull()),
        keys,
        value,
        "__c",
        {"lo": F.floor((F.col("__tot") + 1) / 2), "hi": F.floor(F.col("__tot") / 2) + 1},
        bucket_bits,
    )
    return middle.select(*keys, ((F.col("lo").cast("double") + F.col("hi").cast("double")) / F.lit(2.0)).alias(name))


def property_sales_by_city_year(df: DataFrame) -> DataFrame:
    """Sales, total and exact median price per city and year of sale, copies counted once.

    All three come from one count per (city, year, price), checkpointed so that the table is read
    only twice: for the sales and for the parcels' cities.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = ["city", "year"]
    hist = (
        distinct_sales(df)
        .join(parcel_cities(df), "parcel_id")
        .groupBy("city", F.year(parse_month_name("sale_date")).alias("year"), whole_dollars("sale_price").alias("price"))
        .agg(F.count(F.lit(1)).alias("__c"))
        .filter(F.col("year").isNotNull())
        .checkpoint()
    )
    totals = hist.groupBy(*keys).agg(
        F.sum("__c").alias("sales"), F.sum(F.col("price") * F.col("__c")).alias("total_price")
    )
    return totals.join(_median_of_counts(hist, keys, "price", "median_price"), keys, "left").select(
        *keys, "sales", "total_price", "median_price"
    )


def parcel_sale_history(df: DataFrame) -> DataFrame:
    """Per parcel: number of sales, first and last sale dates, lowest and highest prices."""
    sales = distinct_sales(df).select(
        "parcel_id",
        parse_month_name("sale_date").alias("d"),
        whole_dollars("sale_price").alias("price"),
    )
    return sales.groupBy("parcel_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.min("d").alias("first_sale_date"),
        F.max("d").alias("last_sale_date"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def owner_state_distribution(df: DataFrame, col: str = "owner_address") -> DataFrame:
    """Records, distinct parcels and mean assessed value per owner state (third address field)."""
    parts = F.split(F.col(col), ",")
    kept = df.filter(F.size(parts) >= 3).select(
        F.trim(F.element_at(parts, 3)).alias("owner_state"), "parcel_id", "total_value"
    )
    return kept.groupBy("owner_state").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("parcel_id").alias("parcel_count"),
        F.avg("total_value").alias("avg_total_value"),
    )
