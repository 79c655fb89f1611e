"""Byte/text conversions, record formatting and time stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoal.functions.numbers import long_to_string


def utf8_text(col: Column) -> Column:
    """Decode UTF-8 bytes to text; invalid sequences become U+FFFD and null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def utf8_bytes(col: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return F.encode(col, "UTF-8")


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units: a character outside the BMP (an emoji) counts 2."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / F.lit(2)).cast("bigint")


def epoch_millis(ts: Column | None = None) -> Column:
    """Epoch milliseconds of a timestamp, or of the current time when none is given."""
    return F.unix_millis(ts if ts is not None else F.current_timestamp())


def format_record(name: Column, count: Column, timestamp: Column) -> Column:
    """A fish state record line: `name: <name>, count: <count>, timestamp: <timestamp>`."""
    return F.concat(F.lit("name: "), name, F.lit(", count: "), long_to_string(count),
                    F.lit(", timestamp: "), long_to_string(timestamp))
