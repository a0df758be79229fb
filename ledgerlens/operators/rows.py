"""Changes to a table's columns, as new DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def add_column(df: DataFrame, name: str, dtype: DataType | str) -> DataFrame:
    """Append a typed column filled with NULL; a name the table has in any letter case is an error."""
    if name.lower() in (c.lower() for c in df.columns):
        raise ValueError(f"column {name} already exists")
    return df.withColumn(name, F.lit(None).cast(dtype))
