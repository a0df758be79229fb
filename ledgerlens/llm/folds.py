"""Fixed parts of a corpus by document id, so that learning and testing never share a row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id", parts: int = 3, part: int = 1) -> Column:
    """Whether a document belongs to the part kept from training: CRC32 of the id's digits modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))
