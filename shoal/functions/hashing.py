"""The 32-bit string hash used to place keyed messages in topic partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def string_hash(col: Column) -> Column:
    """32-bit signed string hash: h = 31*h + u over the UTF-16 code units u, wrapping.

    The text is encoded as UTF-16BE and cut into 4-hex-digit code units; the fold keeps h in
    [0, 2^32) and the result is re-signed to INT. '' gives 0, 'a😀' gives 1866116 and
    'polygenelubricants' gives -2147483648.
    """
    units = F.regexp_extract_all(F.hex(F.encode(col, "UTF-16BE")), F.lit("[0-9A-F]{4}"), 0)
    unsigned = F.aggregate(
        units, F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_TWO_32)))
    # One reference to the fold: it must not be evaluated again for the sign or for nulls.
    return (F.pmod(unsigned + _TWO_31, F.lit(_TWO_32)) - _TWO_31).cast("int")


def hash_partition(hash_col: Column, partitions: int) -> Column:
    """Partition of a hash among `partitions`: |h mod n| with a remainder that keeps h's sign.

    This differs from pmod for negative hashes (-2147483648 goes to 2 of 3, pmod gives 1).
    """
    return F.abs(hash_col.cast("bigint") % F.lit(partitions)).cast("int")
