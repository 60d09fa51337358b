"""Column expressions for lines, raw tokens and cleaned words.

The rules follow the JDK's ``String.split(" ")`` on one line of text:

* a line is split at every single space; leading and inner empty pieces stay,
  trailing empty pieces are dropped;
* so the empty line gives one empty piece and a line of only spaces gives none;
* tabs and other characters do not separate pieces.

A *cleaned* word is a piece with every character that is not an ASCII letter
removed, then lower-cased. The empty word is a word like any other.

All of these are native Spark expressions, so they run inside whole-stage code
generation on the executors; no Python is evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

NOT_ASCII_LETTER = "[^a-zA-Z]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: Column | str) -> Column:
    """The line without one trailing carriage return (a CRLF file's line end)."""
    c = _col(c)
    return F.when(c.endswith("\r"), F.substr(c, F.lit(1), F.char_length(c) - 1)).otherwise(c)


def raw_tokens(c: Column | str) -> Column:
    """Pieces of a line split at single spaces, trailing empty pieces dropped.

    ``""`` gives ``[""]``, ``"   "`` gives ``[]``, ``" a  b  "`` gives
    ``["", "a", "", "b"]``; a null line gives null, which explodes to no rows.
    """
    c = _col(c)
    trimmed = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def letters_only(c: Column | str) -> Column:
    """Delete every character that is not an ASCII letter."""
    return F.regexp_replace(_col(c), NOT_ASCII_LETTER, "")


def clean_word(c: Column | str) -> Column:
    """A raw token reduced to its ASCII letters, lower-cased; may be ``""``."""
    return F.lower(letters_only(c))


def line_tokens(value: Column | str) -> Column:
    """Raw tokens of a stored line, after dropping one trailing ``\\r``."""
    return raw_tokens(strip_cr(value))


def line_words(value: Column | str) -> Column:
    """Cleaned words of a stored line, in order, empty words included.

    The line is cleaned as a whole, which leaves its spaces where they are, and then split.
    """
    line = strip_cr(value)
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.lower(F.regexp_replace(trimmed, "[^a-zA-Z ]", "")), " "))
    )


def char_length(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(c))


def lines_of(text: Column | str) -> Column:
    """Split a multi-line text into its lines at ``\\r\\n``, ``\\r`` or ``\\n``."""
    return F.split(_col(text), "\\r\\n|\\r|\\n")
