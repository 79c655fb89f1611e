"""Word counts: the batch job over text lines (lower-cased word tokens without `test`) and
the stream job that splits lines at single whitespace characters into (word, 1) pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions.text import split_fields, word_tokens
from shoal.operators.windows import window_count
from shoal.sources.files import read_text
from shoal.tables import read_table

EXCLUDED_WORD = "test"
STREAM_WINDOW = "30 seconds"


def word_counts_of(df: DataFrame, text: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Count lower-cased word tokens of `text` (without `test`) per `by` columns and word.

    The hot words (`the` is about a tenth) are combined map-side before the shuffle.
    """
    tokens = df.select(*by, F.explode(word_tokens(F.col(text))).alias("word"))
    tokens = tokens.filter(F.col("word") != EXCLUDED_WORD)
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def whitespace_pairs_of(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",)
                        ) -> DataFrame:
    """Split each line at single whitespace characters into (word, 1) pairs with positions.

    Case, punctuation and empty tokens between adjacent separators are kept.
    """
    return df.select(*keep, F.posexplode(split_fields(F.col(line))).alias("pos", "word"),
                     F.lit(1).alias("count"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count over every text line."""
    return word_counts_of(read_table(spark, base_dir, "text_lines"), "line")


def document_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same word count over the shared document corpus."""
    return word_counts_of(read_table(spark, base_dir, "documents"), "text")


def word_count_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count per source file."""
    return word_counts_of(read_table(spark, base_dir, "text_lines"), "line", by=("file",))


def file_keywords(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The `k` words that tell each file apart: frequent in the file, rare across files.

    A word scores its count times ln(all files / files with the word), rounded to 6 decimals. Words of
    every file tell nothing and are left out. Equal scores rank by word.
    """
    counts = word_count_per_file(spark, base_dir)
    files = counts.agg(F.count_distinct("file")).first()[0]
    spread = counts.groupBy("word").agg(F.count("*").alias("files")).filter(F.col("files") < files)
    scored = counts.join(spread, "word").withColumn(
        "score", F.round(F.col("count") * F.log(F.lit(files) / F.col("files")), 6))
    best = Window.partitionBy("file").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("file", "rank", "word", "count", "files", "score")


def stream_word_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """(word, 1) pairs of every text line, with line id and position."""
    return whitespace_pairs_of(read_table(spark, base_dir, "text_lines"))


def stream_word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time count of each whitespace-split word (the empty token counts as '')."""
    pairs = whitespace_pairs_of(read_table(spark, base_dir, "text_lines"), keep=())
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_window_counts_of(lines: DataFrame) -> DataFrame:
    """Whitespace-split word counts per 30 s window of the line time."""
    pairs = whitespace_pairs_of(lines, keep=("ts",))
    return window_count(pairs, ["word"], "ts", STREAM_WINDOW).select(
        "window_start", "window_end", "word", "count")


def stream_word_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_window_counts_of(read_table(spark, base_dir, "text_lines"))


def word_count_table_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows the windowed word counts append to a (word, count) table: the window is not
    stored, so equal rows repeat."""
    return stream_word_window_counts(spark, base_dir).select("word", "count")


def run_word_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Batch job: read text files as lines and write `word count` lines, space-separated and
    LF-terminated, to a text folder."""
    counts = word_counts_of(read_text(spark, input_path), "value")
    line = F.concat_ws(" ", F.col("word"), F.col("count").cast("string"))
    counts.select(line.alias("value")).write.mode("overwrite").text(output_path)


def pair_line(word: Column) -> Column:
    """How the stream job prints a pair: `(word,1)`."""
    return F.concat(F.lit("("), word, F.lit(",1)"))


# ---- reference SQL over the input tables (DuckDB dialect), used by the tests --------------

WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM text_lines)
WHERE word <> '' AND word <> 'test'
GROUP BY word
"""

DOCUMENT_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(lower(text), '[^a-z0-9_]+')) AS word FROM documents)
WHERE word <> '' AND word <> 'test'
GROUP BY word
"""

WORD_COUNT_PER_FILE_SQL = """
SELECT file, word, count(*)::BIGINT AS count
FROM (SELECT file, unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word
      FROM text_lines)
WHERE word <> '' AND word <> 'test'
GROUP BY file, word
"""

# Whitespace tokens: split at each of space, tab, LF, VT, FF, CR; trailing empties dropped.
_WHITESPACE_TOKENS = """
WITH t AS (SELECT line_id, ts, line,
                  regexp_replace(line, '[ \\t\\n\\v\\f\\r]+$', '') AS s FROM text_lines),
tokens AS (
  SELECT line_id, ts, unnest(CASE WHEN line = '' THEN ['']
                                  WHEN s = '' THEN []::VARCHAR[]
                                  ELSE string_split_regex(s, '[ \\t\\n\\v\\f\\r]') END) AS word
  FROM t)
"""

STREAM_WORD_TOTALS_SQL = _WHITESPACE_TOKENS + """
SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word
"""

STREAM_WORD_WINDOW_COUNTS_SQL = _WHITESPACE_TOKENS + """
SELECT to_timestamp(floor(epoch_us(ts) / 30000000) * 30) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 30000000) * 30 + 30) AS window_end,
       word, count(*)::BIGINT AS count
FROM tokens GROUP BY ALL
"""

WORD_COUNT_TABLE_SINK_SQL = _WHITESPACE_TOKENS + """
SELECT word, count(*)::BIGINT AS count
FROM tokens GROUP BY floor(epoch_us(ts) / 30000000), word
"""

FILE_KEYWORDS_SQL = f"""
WITH counts AS ({WORD_COUNT_PER_FILE_SQL}),
scored AS (
  SELECT file, word, count, count(*) OVER (PARTITION BY word) AS files,
         (SELECT count(DISTINCT file) FROM counts) AS total
  FROM counts),
ranked AS (
  SELECT *, round(count * ln(total / files), 6) AS score FROM scored WHERE files < total)
SELECT file, CAST(row_number() OVER (PARTITION BY file ORDER BY score DESC, word) AS INT) AS rank,
       word, count, files, score
FROM ranked QUALIFY rank <= 10
"""
