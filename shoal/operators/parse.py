"""Parsing raw feed lines into typed fields, with a reason for every rejected line."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.numbers import parse_long
from shoal.functions.text import JAVA_WHITESPACE

# Reasons a line is set aside.
NULL_VALUE = "null_value"
TOO_FEW_FIELDS = "fields"
BAD_NUMBER = "number"


def _unified(col: Column, separator: str) -> tuple[Column, str]:
    """The line with every separator character mapped to one plain character."""
    if separator == JAVA_WHITESPACE:
        return F.translate(col, "\t\n\x0b\f\r", "     "), " "
    if len(separator) == 1:
        return col, separator
    raise ValueError("separator must be JAVA_WHITESPACE or a single character")


def parse_fields(df: DataFrame, col: str, separator: str,
                 fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Split `col` at each separator character and type the leading fields.

    `separator` is JAVA_WHITESPACE or one literal character. `fields` lists (name, kind) with
    kind `string` (taken as is) or `long` (see `parse_long`). Each separator is one boundary,
    trailing empty fields are dropped before counting and extra fields are ignored (the rule
    of `split_fields`). Adds the field columns (all null when the line is rejected),
    `accepted` and `reason`: `null_value` for a null line, `fields` for too few fields,
    `number` for a bad integer.

    Fields are cut with `substring_index` and counted by their separators, so no array is
    built per row.
    """
    unified, sep = _unified(F.col(col), separator)
    # Each step is its own column, computed once per row and referred to by the next steps.
    df = df.withColumn("_stripped", F.rtrim(unified, F.lit(sep)))
    stripped = F.col("_stripped")
    separators = F.length(stripped) - F.length(F.replace(stripped, F.lit(sep), F.lit("")))
    # "" is one empty field; a line made only of separators has none.
    df = df.withColumn("_count", F.when(F.col(col) == "", F.lit(1))
                       .when(stripped == "", F.lit(0)).otherwise(separators + 1))
    helpers = ["_stripped", "_count"]
    values: dict[str, Column] = {}
    numbers: list[Column] = []
    for i, (name, kind) in enumerate(fields):
        df = df.withColumn(f"_f{i}", F.substring_index(F.substring_index(stripped, sep, i + 1),
                                                       sep, -1))
        helpers.append(f"_f{i}")
        if kind == "long":
            df = df.withColumn(f"_v{i}", parse_long(F.col(f"_f{i}")))
            helpers.append(f"_v{i}")
            values[name] = F.col(f"_v{i}")
            numbers.append(F.col(f"_v{i}").isNotNull())
        elif kind == "string":
            values[name] = F.col(f"_f{i}")
        else:
            raise ValueError(f"unknown field kind {kind!r}")
    number_ok = F.lit(True)
    for ok in numbers:
        number_ok = number_ok & ok
    df = df.withColumn("_reason", F.when(F.col(col).isNull(), F.lit(NULL_VALUE))
                       .when(F.col("_count") < len(fields), F.lit(TOO_FEW_FIELDS))
                       .when(~number_ok, F.lit(BAD_NUMBER)))
    helpers.append("_reason")
    accepted = F.col("_reason").isNull()
    result = F.struct(*[F.when(accepted, v).alias(n) for n, v in values.items()],
                      accepted.alias("accepted"), F.col("_reason").alias("reason"))
    # The result is produced by a one-row generator so that filters on `accepted` or the
    # fields stay above it instead of being pushed below and evaluating the parse again.
    keep = [c for c in df.columns if c not in values and c not in helpers
            and c not in ("accepted", "reason")]
    return df.select(*keep, F.inline(F.array(result)))


def parse_triple(df: DataFrame, col: str = "line") -> DataFrame:
    """`name a b` split at single whitespace characters: name as is, a and b 64-bit integers."""
    return parse_fields(df, col, JAVA_WHITESPACE, [("name", "string"), ("a", "long"), ("b", "long")])


def parse_pair(df: DataFrame, col: str = "line") -> DataFrame:
    """`key,value` split at commas into two 64-bit integers."""
    return parse_fields(df, col, ",", [("key", "long"), ("value", "long")])


def parse_single(df: DataFrame, col: str = "line", out: str = "value") -> DataFrame:
    """The whole line as one 64-bit integer; `accepted` tells whether it parsed."""
    return (df.withColumn(out, parse_long(F.col(col)))
            .withColumn("accepted", F.col(out).isNotNull()))
