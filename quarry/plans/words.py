"""Word statistics over lines of books: ``book_lines(book_id, line_no, line)``.

Lines are tokenised where they lie (a generator per row, inside whole-stage code) and words
are counted with partial aggregates, so a book holding a sixth of all lines and a word such
as "the" are combined in every task before anything is shuffled.

Two tokenisers exist. The raw one cuts at every single space and keeps case and punctuation.
The normalised one cuts at runs of characters other than ASCII letters, digits and
underscore, then lower-cases. Both drop trailing empty tokens and keep leading and inner ones,
so an empty line yields one empty word and a line of only separators yields none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import tables
from quarry.functions.text import last_number_after_space, normalized_words, raw_words
from quarry.operators.counting import top_k_per_group, value_counts
from quarry.session import output_dir
from quarry.sources.sinks import store_and_reload

TOP_WORDS_PER_BOOK = 10
APPROX_TOP_WORDS = 100
# Counters kept by the frequent-items sketch; its estimates are within 3.5 / (4/3 * 10000)
# of the total word count, comfortably below 0.001 of it.
APPROX_TRACKED = 10_000
# Hash buckets whose sketches are merged in parallel.
APPROX_BUCKETS = 64


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, tables.BOOK_LINES)


def words(lines: DataFrame, normalized: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence, in column ``word``."""
    split = normalized_words("line") if normalized else raw_words("line")
    # The token array is projected before it is exploded, so it is computed once per line.
    return (lines.select(*keep, split.alias("tokens"))
            .select(*keep, F.explode("tokens").alias("word")))


def book_word_index(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Per word and book, its occurrences and the lines it is on, stored in word order.

    Occurrences are counted per line first, so a frequent word brings one row per line.
    """
    per_line = (words(lines, keep=("book_id", "line_no")).where("word != ''")
                .groupBy("word", "book_id", "line_no").agg(F.count(F.lit(1)).alias("n")))
    index = per_line.groupBy("word", "book_id").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))
    return store_and_reload(spark, index.repartitionByRange("word", "book_id")
                            .sortWithinPartitions("word", "book_id"), target)


def word_count_raw(lines: DataFrame) -> DataFrame:
    return value_counts(words(lines, normalized=False), "word")


def word_count_normalized(lines: DataFrame) -> DataFrame:
    return value_counts(words(lines), "word")


def word_count_sorted(lines: DataFrame) -> DataFrame:
    """Normalised counts, most frequent first, then by word."""
    return word_count_normalized(lines).orderBy(F.col("n").desc(), F.col("word"))


def word_count_nonempty(lines: DataFrame) -> DataFrame:
    """Normalised counts without the empty word, most frequent first."""
    counts = value_counts(words(lines).where(F.col("word") != ""), "word")
    return counts.orderBy(F.col("n").desc(), F.col("word"))


def top_words_by_book(lines: DataFrame, k: int = TOP_WORDS_PER_BOOK) -> DataFrame:
    """The ``k`` most frequent non-empty normalised words of every book."""
    per_book = value_counts(words(lines, keep=("book_id",)).where(F.col("word") != ""),
                            ["book_id", "word"])
    ranked = top_k_per_group(per_book, ["book_id"], [F.col("n").desc(), F.col("word")], k)
    return ranked.select("book_id", F.col("rank_no").cast("int"), "word", "n")


def extract_number(lines: DataFrame) -> DataFrame:
    """The digits after the last space-then-digit of every line, as a bigint (or NULL)."""
    return lines.select("book_id", "line_no", last_number_after_space("line").alias("extracted"))


def approx_top_words(lines: DataFrame, k: int = APPROX_TOP_WORDS,
                     tracked: int = APPROX_TRACKED, buckets: int = APPROX_BUCKETS) -> DataFrame:
    """Approximate top-``k`` non-empty words with estimated counts, in bounded memory.

    Words are spread over ``buckets`` by a hash, and each bucket keeps a frequent-items sketch
    of ``tracked`` counters, built in every task and merged per bucket, so neither memory nor
    the merge is gathered in one place. A word among the true top ``k`` is also among its
    bucket's top ``k`` (otherwise ``k`` words of that bucket would count more), so the top
    ``k`` of the buckets' top ``k`` lists keeps the sketch's error bounds.
    """
    nonempty = words(lines).where(F.col("word") != "")
    bucket = F.pmod(F.xxhash64("word"), F.lit(buckets)).alias("bucket")
    per_bucket = (nonempty.groupBy(bucket)
                  .agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top")))
    candidates = (per_bucket.select(F.explode("top").alias("t"))
                  .select(F.col("t.item").alias("word"),
                          F.col("t.count").cast("bigint").alias("n_est")))
    return candidates.orderBy(F.col("n_est").desc(), F.col("word")).limit(k)


# ---------------------------------------------------------------- jobs over a data folder


def book_word_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_word_index(spark, _lines(spark, data_dir), f"{output_dir(spark)}/book_word_index")


def word_count_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_raw(_lines(spark, data_dir))


def word_count_normalized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_normalized(_lines(spark, data_dir))


def word_count_sorted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_sorted(_lines(spark, data_dir))


def word_count_nonempty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_nonempty(_lines(spark, data_dir))


def top_words_by_book_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words_by_book(_lines(spark, data_dir))


def extract_number_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_number(_lines(spark, data_dir))


def approx_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_words(_lines(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Trailing separators are stripped first, as in the tokenisers above.
_NORMALIZED_TOKENS = """
CASE WHEN line = '' THEN ['']
     WHEN REGEXP_REPLACE(line, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
     ELSE REGEXP_SPLIT_TO_ARRAY(REGEXP_REPLACE(line, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+')
END
"""

_RAW_TOKENS = """
CASE WHEN line = '' THEN ['']
     WHEN REGEXP_REPLACE(line, ' +$', '') = '' THEN []::VARCHAR[]
     ELSE STRING_SPLIT(REGEXP_REPLACE(line, ' +$', ''), ' ')
END
"""

_NORMALIZED_WORDS = (f"SELECT book_id, LOWER(UNNEST({_NORMALIZED_TOKENS})) AS word "
                     "FROM book_lines")

WORD_COUNT_RAW_SQL = f"""
WITH w AS (SELECT UNNEST({_RAW_TOKENS}) AS word FROM book_lines)
SELECT word, COUNT(*) AS n FROM w GROUP BY word
"""

WORD_COUNT_NORMALIZED_SQL = f"""
WITH w AS ({_NORMALIZED_WORDS}) SELECT word, COUNT(*) AS n FROM w GROUP BY word
"""

WORD_COUNT_SORTED_SQL = WORD_COUNT_NORMALIZED_SQL

WORD_COUNT_NONEMPTY_SQL = f"""
WITH w AS ({_NORMALIZED_WORDS}) SELECT word, COUNT(*) AS n FROM w WHERE word <> '' GROUP BY word
"""

STREAM_WORD_COUNT_SQL = WORD_COUNT_NONEMPTY_SQL

TOP_WORDS_BY_BOOK_SQL = f"""
WITH w AS ({_NORMALIZED_WORDS}),
     c AS (SELECT book_id, word, COUNT(*) AS n FROM w WHERE word <> '' GROUP BY book_id, word),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS rank_no
           FROM c)
SELECT book_id, CAST(rank_no AS INTEGER) AS rank_no, word, n FROM r WHERE rank_no <= 10
"""

EXTRACT_NUMBER_SQL = """
SELECT book_id, line_no,
       TRY_CAST(NULLIF(REGEXP_EXTRACT(line, '^.* ([0-9]+)', 1), '') AS BIGINT) AS extracted
FROM book_lines
"""
