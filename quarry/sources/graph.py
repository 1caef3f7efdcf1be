"""Parsing adjacency lists and vertex-name lines into tables.

Adjacency lines look like ``"5 2 3 6"``: the first token is a vertex and the rest are the
vertices it appeared with. A vertex may start several lines. Name lines look like
``123 "NAME/ALIAS"`` and are stored as raw ISO-8859-1 bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.arrays import tail
from quarry.functions.text import latin1, tokens


def parse_adjacency(lines: DataFrame, line_col: str = "line", id_col: str = "hero_id",
                    keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """One row per line: the vertex and its neighbours in line order.

    Tokens are maximal runs of non-white-space characters, so trailing and doubled spaces add
    nothing. Repeated neighbours and self-references are kept; a line with only an id gives an
    empty neighbour list.
    """
    toks = F.transform(tokens(line_col), lambda t: t.cast("bigint"))
    return lines.select(
        *[F.col(c) for c in keep],
        F.get(toks, 0).alias(id_col),
        tail(toks).alias("neighbors"),
    )


def edge_listings(adjacency: DataFrame, id_col: str = "hero_id") -> DataFrame:
    """Every listed neighbour as a directed edge ``(src, dst)``; repeats kept."""
    return adjacency.select(F.col(id_col).alias("src"), F.explode("neighbors").alias("dst"))


def distinct_edges(adjacency: DataFrame, id_col: str = "hero_id") -> DataFrame:
    """Distinct directed edges ``(src, dst)``, self-loops kept."""
    return edge_listings(adjacency, id_col).distinct()


def counted_edges(adjacency: DataFrame, id_col: str = "hero_id") -> DataFrame:
    """Distinct directed edges and how often each is listed: ``(src, dst, n)``."""
    return edge_listings(adjacency, id_col).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n"))


def vertices(adjacency: DataFrame, id_col: str = "hero_id") -> DataFrame:
    """Every id that starts a line or is listed as a neighbour, once."""
    heads = adjacency.select(F.col(id_col).alias("id"))
    listed = adjacency.select(F.explode("neighbors").alias("id"))
    return heads.union(listed).distinct()


# An optionally signed decimal integer, surrounded by white space, before the first quote.
_ID_BEFORE_QUOTE = r'^\s*([+-]?[0-9]+)\s*"'
# The text after the first double quote, up to the next one or the end of the line.
_QUOTED_NAME = r'^[^"]*"([^"]*)'


def parse_quoted_names(lines: DataFrame, line_col: str = "line", id_col: str = "hero_id") -> DataFrame:
    """Id and name from lines such as ``123 "NAME"``; lines without a usable name are dropped.

    A line is kept when it has a double quote, the text before the first quote is a decimal
    integer once trimmed, and the name between the first and second quote (or the end of the
    line) is not empty. The name is kept exactly as written.
    """
    line = F.col(line_col)
    raw_id = F.regexp_extract(line, _ID_BEFORE_QUOTE, 1)
    name = F.regexp_extract(line, _QUOTED_NAME, 1)
    parsed = lines.select(
        F.when(raw_id != "", raw_id).try_cast("bigint").alias(id_col),
        F.when(line.contains('"'), name).alias("name"),
    )
    return parsed.where(F.col(id_col).isNotNull() & (F.col("name") != ""))


def decode_name_lines(raw: DataFrame, bytes_col: str = "line_bytes") -> DataFrame:
    """Name lines stored as bytes, decoded as ISO-8859-1 into ``line``."""
    return raw.select(latin1(bytes_col).alias("line"))


def name_lookup(names: DataFrame, id_col: str = "hero_id") -> DataFrame:
    """One name per id: the greatest in code-point order when an id has several."""
    return names.groupBy(id_col).agg(F.max("name").alias("name"))
