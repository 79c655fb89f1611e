"""Scalar Column expressions used by the operators. All run inside the JVM."""

from shoal.functions.text import (
    JAVA_WHITESPACE, lower_case, split_fields, word_tokens, join_values)
from shoal.functions.numbers import parse_long, truncating_div, long_to_string
from shoal.functions.hashing import string_hash, hash_partition
from shoal.functions.encoding import (
    utf8_text, utf8_bytes, utf16_length, epoch_millis, format_record)

__all__ = [
    "JAVA_WHITESPACE", "lower_case", "split_fields", "word_tokens", "join_values",
    "parse_long", "truncating_div", "long_to_string", "string_hash", "hash_partition",
    "utf8_text", "utf8_bytes", "utf16_length", "epoch_millis", "format_record",
]
