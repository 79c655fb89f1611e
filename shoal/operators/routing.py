"""Stateless row operators: filtering, projecting, naming, nesting, merging and routing.

Each works the same on a table and on a stream.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.encoding import utf16_length
from shoal.functions.hashing import hash_partition, string_hash

# Route tags of the fish job, indexed by the name's UTF-16 length mod 3.
FISH_ROUTES = ("first", "second", "third")


def exclude_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Drop rows whose `col` equals one of `values` exactly (case-sensitive); nulls stay."""
    vals = list(values)
    return df.filter(~F.col(col).isin(vals) | F.col(col).isNull())


def project(df: DataFrame, *cols: str) -> DataFrame:
    """Keep and reorder columns, e.g. project(df, "a", "name")."""
    return df.select(*cols)


def to_record(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns to a record's field names: {old: new}; other columns are dropped."""
    return df.select(*[F.col(old).alias(new) for old, new in names.items()])


def nest_record(df: DataFrame, out: str, fields: Mapping[str, Column]) -> DataFrame:
    """Add a nested struct column `out` built from {field: expression}."""
    return df.withColumn(out, F.struct(*[expr.alias(name) for name, expr in fields.items()]))


def fish_state(name: Column, count: Column, timestamp: Column) -> Column:
    """The fish state record: STRUCT<name STRING, count BIGINT, timestamp BIGINT>."""
    return F.struct(name.alias("name"), count.cast("bigint").alias("count"),
                    timestamp.cast("bigint").alias("timestamp"))


def tag_routes(df: DataFrame, predicates: Mapping[str, Column], out: str = "routes") -> DataFrame:
    """Add `out`, the array of tags whose predicate holds for the row (possibly several)."""
    tags = [F.when(pred, F.lit(tag)) for tag, pred in predicates.items()]
    return df.withColumn(out, F.array_compact(F.array(*tags)))


def select_routes(df: DataFrame, *tags: str, col: str = "routes") -> DataFrame:
    """Rows carrying any of `tags` in the routes array."""
    return df.filter(F.arrays_overlap(F.col(col), F.array(*[F.lit(t) for t in tags])))


def fish_route(name: Column) -> Column:
    """The fish job's route: first, second or third for UTF-16 length mod 3 = 0, 1, 2."""
    return F.element_at(F.array(*[F.lit(r) for r in FISH_ROUTES]),
                        (utf16_length(name) % 3 + 1).cast("int"))


def fish_route_predicates(name: Column) -> dict[str, Column]:
    """The fish job's routing as tag predicates, for `tag_routes`."""
    n = utf16_length(name) % 3
    return {tag: n == i for i, tag in enumerate(FISH_ROUTES)}


def assign_partition(df: DataFrame, key: str, partitions: int, out: str = "partition") -> DataFrame:
    """Place each row in one of `partitions` by the 32-bit string hash of `key`.

    Integer keys use |k mod n| directly; string keys use the string hash.
    """
    dtype = dict(df.dtypes)[key]
    if dtype in ("int", "bigint", "smallint", "tinyint"):
        return df.withColumn(out, hash_partition(F.col(key), partitions))
    return df.withColumn(out, hash_partition(string_hash(F.col(key)), partitions))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge same-shaped tables or streams by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def key_by(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Bring equal keys together without changing any row (a hash repartition on `keys`)."""
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
