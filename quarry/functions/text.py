"""Tokenising, decoding and pattern extraction on string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters that are not ASCII word characters (letters, digits, underscore).
NON_WORD_RUN = r"[^A-Za-z0-9_]+"
WORD_CHAR = r"[A-Za-z0-9_]"
SINGLE_SPACE = " "
WHITESPACE_RUN = r"\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(text: Column | str, pattern: str) -> Column:
    """Split on a regular expression the way ``java.lang.String.split`` does.

    Leading and inner empty tokens are kept and trailing empty tokens are removed, so an empty
    string gives one empty token and a non-empty string made only of separators gives none.
    SQL ``split`` keeps trailing empties, so they are stripped first.
    """
    text = _col(text)
    stripped = F.regexp_replace(text, f"(?:{pattern})+$", "")
    return (
        F.when(stripped != "", F.split(stripped, pattern, -1))
        .when(text == "", F.array(F.lit("")))
        .otherwise(F.array().cast("array<string>"))
    )


def split_keeping_all(text: Column | str, separator: str = SINGLE_SPACE) -> Column:
    """Cut at every separator and keep every piece, empty ones included."""
    return F.split(_col(text), separator, -1)


def split_runs_dropping_trailing(text: Column | str, run_pattern: str, token_char: str
                                 ) -> Column:
    """``split_dropping_trailing`` for a pattern that matches maximal runs of separators.

    Splitting at maximal runs can leave an empty token only first (a leading run) or last (a
    trailing run). So the result is the split with its empty tokens removed, preceded by one
    empty token when the text is empty or starts with a run followed by a token character
    (``token_char`` matches one non-separator). Each part is computed once.
    """
    text = _col(text)
    lead = F.when((text == "") | text.rlike(f"^(?:{run_pattern}){token_char}"),
                  F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    return F.concat(lead, F.array_remove(F.split(text, run_pattern, -1), ""))


def normalized_words(text: Column | str) -> Column:
    """Lower-cased tokens split on runs of non-ASCII-word characters (trailing empties dropped).

    Tokens hold only ASCII letters, digits and underscore, so ``lower`` on each token only
    changes ASCII letters. (Lower-casing the whole line first would not be the same: some
    non-ASCII capitals lower-case to ASCII letters.)
    """
    return F.transform(split_runs_dropping_trailing(text, NON_WORD_RUN, WORD_CHAR), F.lower)


def raw_words(text: Column | str) -> Column:
    """Tokens split on single spaces, case and punctuation kept (trailing empties dropped)."""
    return split_dropping_trailing(text, SINGLE_SPACE)


def tokens(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters."""
    text = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(text, WHITESPACE_RUN, -1))


def last_number_after_space(text: Column | str) -> Column:
    """The run of ASCII digits that starts at the last place a space is followed by a digit.

    NULL when there is no such place or the run does not fit a bigint.
    """
    digits = F.regexp_extract(_col(text), r"(?s)^.* ([0-9]+)", 1)
    return F.when(digits == "", F.lit(None).cast("bigint")).otherwise(digits.try_cast("bigint"))


def latin1(binary: Column | str) -> Column:
    """Decode bytes as ISO-8859-1: every byte becomes the character with the same code point."""
    return F.decode(_col(binary), "ISO-8859-1")


# Well-formed UTF-8 sequences of two to four bytes, written over the ISO-8859-1 reading of
# the bytes (one character per byte), as listed in the Unicode standard, table 3-7.
_UTF8_MULTIBYTE = (
    r"[\x{C2}-\x{DF}][\x{80}-\x{BF}]"
    r"|\x{E0}[\x{A0}-\x{BF}][\x{80}-\x{BF}]"
    r"|[\x{E1}-\x{EC}\x{EE}\x{EF}][\x{80}-\x{BF}]{2}"
    r"|\x{ED}[\x{80}-\x{9F}][\x{80}-\x{BF}]"
    r"|\x{F0}[\x{90}-\x{BF}][\x{80}-\x{BF}]{2}"
    r"|[\x{F1}-\x{F3}][\x{80}-\x{BF}]{3}"
    r"|\x{F4}[\x{80}-\x{8F}][\x{80}-\x{BF}]{2}"
)
# Marker characters above U+00FF never occur in an ISO-8859-1 reading, so they can tag bytes.
_OPEN, _MID, _CLOSE = "ā", "Ă", "ă"
# The three bytes of U+FFFD, each written as the ISO-8859-1 character of that byte.
_REPLACEMENT_BYTES = "ï¿½"


def utf8_lenient(binary: Column | str) -> Column:
    """Decode bytes as UTF-8, turning every byte outside a well-formed sequence into U+FFFD.

    One replacement character per bad byte, unlike decoders that replace a whole broken
    sequence at once. Runs as three regular-expression passes over the ISO-8859-1 reading of
    the bytes: well-formed multi-byte sequences and stray high bytes are tagged differently,
    stray bytes become the bytes of U+FFFD, and the now well-formed bytes are decoded.
    """
    text = latin1(binary)
    tagged = F.regexp_replace(
        text, f"({_UTF8_MULTIBYTE})|([\\x{{80}}-\\x{{FF}}])", f"{_OPEN}$1{_MID}$2{_CLOSE}")
    fixed = F.regexp_replace(tagged, f"{_OPEN}{_MID}[\\x{{80}}-\\x{{FF}}]{_CLOSE}", _REPLACEMENT_BYTES)
    clean = F.regexp_replace(fixed, f"[{_OPEN}{_MID}{_CLOSE}]", "")
    return F.decode(F.encode(clean, "ISO-8859-1"), "UTF-8")
