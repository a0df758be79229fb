"""Property transfer jobs: the cleaning steps one by one, and analyses of the recorded sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import cleaning as cln
from ledgerlens.operators import sale_studies
from ledgerlens.operators.rows import add_column
from ledgerlens.sources import read_table


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_transfers")


# SQL building blocks (DuckDB dialect).
def _month_name(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[A-Za-z]+ \\d{{1,2}}, \\d{{4}}') "
        f"THEN CAST(try_strptime({x}, '%B %d, %Y') AS DATE) END)"
    )


def _dollars(x: str) -> str:
    return f"TRY_CAST(replace(replace({x}, '$', ''), ',', '') AS BIGINT)"


_PARCEL_CITY = """
parcel_city AS (
  SELECT parcel_id,
         trim(substr(arg_min(property_address, unique_id), strpos(arg_min(property_address, unique_id), ',') + 1))
           AS city
  FROM property_transfers WHERE strpos(property_address, ',') > 0
  GROUP BY parcel_id
)"""


def standardize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn ``Month d, yyyy`` text into a date in place; other text becomes NULL."""
    return cln.standardize_date(_transfers(spark, data_dir))


STANDARDIZE_DATE_SQL = f"""
SELECT * REPLACE ({_month_name('sale_date')} AS sale_date) FROM property_transfers
"""


def fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (blank record, other record of the same parcel) pair and the address it would take."""
    return cln.fill_candidates(_transfers(spark, data_dir))


FILL_CANDIDATES_SQL = """
SELECT a.unique_id, a.parcel_id, a.property_address,
       b.unique_id AS donor_unique_id, b.parcel_id AS donor_parcel_id, b.property_address AS donor_address,
       b.property_address AS filled_address
FROM property_transfers a
JOIN property_transfers b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address = ''
"""


def fill_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill blank property addresses from the lowest-id record of the same parcel that has an
    address; without one the address stays blank. Row count is unchanged."""
    return cln.fill_from_peers(_transfers(spark, data_dir))


_DONORS = """
donors AS (
  SELECT parcel_id, arg_min(property_address, unique_id) AS donor
  FROM property_transfers WHERE property_address <> '' AND parcel_id IS NOT NULL
  GROUP BY parcel_id
)"""

FILL_FROM_PEERS_SQL = f"""
WITH {_DONORS.strip()}
SELECT p.* REPLACE (CASE WHEN p.property_address = '' THEN COALESCE(d.donor, '') ELSE p.property_address END
                    AS property_address)
FROM property_transfers p LEFT JOIN donors d ON p.parcel_id = d.parcel_id
"""


def split_property_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add property_street and property_city: the address before and after its first comma."""
    return cln.split_property_address(_transfers(spark, data_dir))


def _split_property_sql(source: str) -> str:
    return f"""
SELECT *,
  CASE WHEN property_address IS NULL THEN NULL
       WHEN strpos(property_address, ',') > 0 THEN substr(property_address, 1, strpos(property_address, ',') - 1)
       ELSE '' END AS property_street,
  CASE WHEN property_address IS NULL THEN NULL
       WHEN strpos(property_address, ',') > 0 THEN substr(property_address, strpos(property_address, ',') + 1)
       ELSE property_address END AS property_city
FROM {source}"""


SPLIT_PROPERTY_ADDRESS_SQL = _split_property_sql("property_transfers")


def split_owner_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add owner_street, owner_city and owner_state: comma fields 1 to 3, the last repeated."""
    return cln.split_owner_address(_transfers(spark, data_dir))


def _split_owner_sql(source: str) -> str:
    parts = "string_split(owner_address, ',')"
    return f"""
SELECT *,
  {parts}[1] AS owner_street,
  {parts}[least(2, len({parts}))] AS owner_city,
  {parts}[least(3, len({parts}))] AS owner_state
FROM {source}"""


SPLIT_OWNER_ADDRESS_SQL = _split_owner_sql("property_transfers")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each stored value occurs, most first; the NULL group counts 0."""
    return cln.value_counts(_transfers(spark, data_dir))


VALUE_COUNTS_SQL = """
SELECT sold_as_vacant, COUNT(sold_as_vacant) AS value_count
FROM property_transfers GROUP BY sold_as_vacant ORDER BY value_count DESC
"""


def recode_vacant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Y becomes Yes and N becomes No, ignoring case; other values are unchanged."""
    return cln.recode_vacant(_transfers(spark, data_dir))


_RECODE = """CASE WHEN lower(sold_as_vacant) = 'y' THEN 'Yes' WHEN lower(sold_as_vacant) = 'n' THEN 'No'
                  ELSE sold_as_vacant END"""

RECODE_VACANT_SQL = f"SELECT * REPLACE ({_RECODE} AS sold_as_vacant) FROM property_transfers"


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale records after the lowest id among those equal in parcel, address, date, price and
    legal reference (NULL equal to NULL), with ``row_num``, their rank by id."""
    return cln.find_duplicates(_transfers(spark, data_dir))


_NUMBERED = """
SELECT *, CAST(ROW_NUMBER() OVER (
         PARTITION BY parcel_id, property_address, sale_date, sale_price, legal_reference
         ORDER BY unique_id) AS INTEGER) AS row_num
FROM {source}"""

FIND_DUPLICATES_SQL = f"SELECT * FROM ({_NUMBERED.format(source='property_transfers')}) WHERE row_num > 1"


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the lowest-id record of each group equal in parcel, address, date, price and legal
    reference (NULL equal to NULL)."""
    return cln.remove_duplicates(_transfers(spark, data_dir))


REMOVE_DUPLICATES_SQL = (
    f"SELECT * EXCLUDE (row_num) FROM ({_NUMBERED.format(source='property_transfers')}) WHERE row_num = 1"
)


def drop_unused(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property transfers without land use, owner address and tax district."""
    return cln.drop_unused(_transfers(spark, data_dir))


DROP_UNUSED_SQL = "SELECT * EXCLUDE (land_use, owner_address, tax_district) FROM property_transfers"


CLEAN_PROPERTY_TRANSFERS_SQL = f"""
WITH {_DONORS.strip()},
dated AS (
  SELECT p.* REPLACE ({_month_name('p.sale_date')} AS sale_date,
                      CASE WHEN p.property_address = '' THEN COALESCE(d.donor, '') ELSE p.property_address END
                        AS property_address)
  FROM property_transfers p LEFT JOIN donors d ON p.parcel_id = d.parcel_id
), split_p AS ({_split_property_sql('dated')}),
split_o AS ({_split_owner_sql('split_p')}),
recoded AS (SELECT * REPLACE ({_RECODE} AS sold_as_vacant) FROM split_o),
numbered AS ({_NUMBERED.format(source='recoded')})
SELECT * EXCLUDE (row_num, land_use, owner_address, tax_district) FROM numbered WHERE row_num = 1
"""


def property_sales_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, total and exact median price per city and year of sale, copies counted once."""
    return cln.property_sales_by_city_year(_transfers(spark, data_dir))


PROPERTY_SALES_BY_CITY_YEAR_SQL = f"""
WITH {_PARCEL_CITY.strip()},
sales AS (SELECT DISTINCT parcel_id, sale_date, sale_price, legal_reference FROM property_transfers),
typed AS (
  SELECT c.city, year({_month_name('s.sale_date')}) AS year, {_dollars('s.sale_price')} AS price
  FROM sales s JOIN parcel_city c ON s.parcel_id = c.parcel_id
)
SELECT city, CAST(year AS INTEGER) AS year, COUNT(*) AS sales, CAST(SUM(price) AS BIGINT) AS total_price,
       CAST(MEDIAN(price) AS DOUBLE) AS median_price
FROM typed WHERE year IS NOT NULL
GROUP BY city, year
"""


def parcel_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parcel: number of sales, first and last sale dates, lowest and highest prices."""
    return cln.parcel_sale_history(_transfers(spark, data_dir))


PARCEL_SALE_HISTORY_SQL = f"""
WITH sales AS (SELECT DISTINCT parcel_id, sale_date, sale_price, legal_reference FROM property_transfers)
SELECT parcel_id, COUNT(*) AS sale_count,
       MIN({_month_name('sale_date')}) AS first_sale_date, MAX({_month_name('sale_date')}) AS last_sale_date,
       MIN({_dollars('sale_price')}) AS min_price, MAX({_dollars('sale_price')}) AS max_price
FROM sales GROUP BY parcel_id
"""


def owner_state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, distinct parcels and mean assessed value per owner state (third address field)."""
    return cln.owner_state_distribution(_transfers(spark, data_dir))


OWNER_STATE_DISTRIBUTION_SQL = """
SELECT trim(string_split(owner_address, ',')[3]) AS owner_state, COUNT(*) AS record_count,
       COUNT(DISTINCT parcel_id) AS parcel_count, AVG(total_value) AS avg_total_value
FROM property_transfers
WHERE len(string_split(owner_address, ',')) >= 3
GROUP BY 1
"""


def fill_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blank-address record: its peers in the parcel, possible donors, and the address and
    donor it would take."""
    return cln.fill_preview(_transfers(spark, data_dir))


FILL_PREVIEW_SQL = """
WITH per_parcel AS (
  SELECT parcel_id, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE property_address <> '') AS d,
         arg_min(property_address, unique_id) FILTER (WHERE property_address <> '') AS addr,
         MIN(unique_id) FILTER (WHERE property_address <> '') AS did
  FROM property_transfers WHERE parcel_id IS NOT NULL
  GROUP BY parcel_id
)
SELECT t.unique_id, t.parcel_id, t.property_address,
       COALESCE(p.n, 1) - 1 AS peer_count, COALESCE(p.d, 0) AS donor_count,
       p.did AS donor_unique_id, COALESCE(p.addr, '') AS filled_address
FROM property_transfers t LEFT JOIN per_parcel p ON t.parcel_id = p.parcel_id
WHERE t.property_address = ''
"""


def add_address_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen the transfers by five empty text columns that later take the split addresses."""
    transfers = _transfers(spark, data_dir)
    for name in ("property_street", "property_city", "owner_street", "owner_city", "owner_state"):
        transfers = add_column(transfers, name, "string")
    return transfers


def repeat_sales_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly house price index from parcels sold more than once."""
    return sale_studies.repeat_sales_price_index(read_table(spark, data_dir, "property_transfers"))


def assessment_ratio_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely and evenly assessed values follow sale prices in each tax district."""
    return sale_studies.assessment_ratio_study(read_table(spark, data_dir, "property_transfers"))


ASSESSMENT_RATIO_STUDY_SQL = """
WITH sales AS (
  SELECT arg_min((tax_district, total_value), unique_id) AS first, TRY_CAST(regexp_replace(sale_price, '[$,]', '', 'g') AS BIGINT) AS price
  FROM property_transfers GROUP BY parcel_id, sale_date, sale_price, legal_reference
), ratios AS (
  SELECT first[1] AS tax_district, first[2] AS value, price, first[2] / price AS ratio
  FROM sales WHERE first[1] IS NOT NULL AND first[2] > 0 AND price > 0
), medians AS (
  SELECT *, MEDIAN(ratio) OVER (PARTITION BY tax_district) AS middle FROM ratios
)
SELECT tax_district, COUNT(*) AS sale_count, ANY_VALUE(middle) AS median_ratio,
       AVG(ABS(ratio - middle)) / ANY_VALUE(middle) * 100 AS dispersion_pct,
       AVG(ratio) / (SUM(value) / SUM(price)) AS price_related_differential
FROM medians GROUP BY tax_district
"""
