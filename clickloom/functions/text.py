"""Text functions: tokens, code-point slices, greetings and a 32-bit string hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.functions.parsing import col_

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def space_tokens(text: Column | str) -> Column:
    """Tokens of a text split at single spaces, in the style of Java's ``split(" ")``.

    An empty text gives one empty token, a text of only spaces gives none;
    otherwise trailing spaces are removed and every single space splits, so
    leading or doubled spaces give empty tokens.  NULL gives NULL.
    """
    t = col_(text)
    trimmed = F.rtrim(t)
    return (F.when(t == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def code_point_slice(text: Column | str, begin: int, end: int) -> Column:
    """Zero-based, end-exclusive slice in code points, both bounds clamped to the text."""
    t = col_(text)
    n = F.length(t)
    b = F.least(F.greatest(F.lit(begin), F.lit(0)), n)
    e = F.least(F.greatest(F.lit(end), F.lit(0)), n)
    return F.when(t.isNull(), F.lit(None).cast("string")).when(b >= e, F.lit("")).otherwise(
        F.substring(t, b + 1, e - b))


def prefixed(text: Column | str, prefix: str = "Name: ") -> Column:
    """``prefix`` followed by the text, or by ``null`` when the text is NULL."""
    return F.concat(F.lit(prefix), F.coalesce(col_(text), F.lit("null")))


def _signed32(x: Column) -> Column:
    """A value in [0, 2^32) read as a signed 32-bit integer."""
    return F.when(x >= F.lit(_TWO_31), x - F.lit(_TWO_32)).otherwise(x).cast("int")


def utf16_hash(text: Column | str) -> Column:
    """Polynomial hash ``sum(u_i * 31^(n-1-i))`` over UTF-16 code units, wrapped to signed 32 bits.

    This equals the JVM's ``String.hashCode``; code units come from the
    UTF-16BE encoding, four hex digits each.
    """
    t = col_(text)
    hexed = F.hex(F.encode(t, "UTF-16BE"))
    n_units = (F.length(hexed) / 4).cast("int")
    units = F.transform(
        F.sequence(F.lit(0), F.greatest(n_units - 1, F.lit(0))),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("bigint"))
    folded = F.aggregate(
        F.when(n_units > 0, units).otherwise(F.array().cast("array<bigint>")),
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + u, F.lit(_TWO_32)))
    return F.when(t.isNotNull(), _signed32(folded))


def scaled_hash(text: Column | str, factor: int = 12) -> Column:
    """``utf16_hash(text) * factor`` wrapped to signed 32 bits; NULL text gives NULL."""
    h = utf16_hash(text).cast("bigint")
    return _signed32(F.pmod(h * F.lit(factor), F.lit(_TWO_32)))


def register_sql_functions(spark) -> None:
    """Register the scalar text functions for use from SQL (session-scoped SQL functions).

    ``prefix_name(s)`` and ``substring_range(s, begin, end)`` behave like
    ``prefixed`` and ``code_point_slice``.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION prefix_name(s STRING) RETURNS STRING "
              "RETURN concat('Name: ', coalesce(s, 'null'))")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION substring_range(s STRING, b INT, e INT) RETURNS STRING "
              "RETURN CASE WHEN s IS NULL THEN NULL "
              "WHEN least(greatest(b, 0), char_length(s)) >= least(greatest(e, 0), char_length(s)) THEN '' "
              "ELSE substring(s, least(greatest(b, 0), char_length(s)) + 1, "
              "least(greatest(e, 0), char_length(s)) - least(greatest(b, 0), char_length(s))) END")
