"""How many tokens a text will make, where no exact counts are at hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_TOKEN = 4


def estimated_tokens(text: Column) -> Column:
    """One token for every four UTF-8 bytes begun, the usual ratio of subword vocabularies."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0)).cast("long")
