"""Parsers for the raw text formats the jobs receive.

Values that do not parse become NULL (or an ``is_valid`` flag of false) instead
of raising, so bad input can be counted, quarantined or skipped per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^-?[0-9]+$"
ACTION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
LOG_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
ACTION_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_bigint(text: Column | str) -> Column:
    """Whole-number text (optional minus sign, digits only) as bigint; anything else NULL."""
    t = col_(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(T.LongType()))


def is_null_sentinel(text: Column | str) -> Column:
    """True for NULL and for the literal text ``null`` that stands for "no value"."""
    t = col_(text)
    return t.isNull() | (t == F.lit("null"))


def id_list_entries(text: Column | str) -> Column:
    """Comma-separated ids as an array of trimmed entry texts, empty entries dropped.

    NULL and the text ``null`` give NULL.
    """
    t = col_(text)
    entries = F.filter(F.transform(F.split(t, ",", -1), lambda e: F.trim(e)), lambda e: e != F.lit(""))
    return F.when(~is_null_sentinel(t), entries)


def id_list(text: Column | str) -> Column:
    """Comma-separated ids as array<bigint>: trimmed, empty or non-integer entries skipped.

    NULL and the text ``null`` give NULL.
    """
    return F.filter(F.transform(id_list_entries(text), to_bigint), lambda x: x.isNotNull())


def id_list_has_bad_entry(text: Column | str) -> Column:
    """True when a non-empty entry of the list is not an integer."""
    return F.coalesce(F.exists(id_list_entries(text), lambda e: to_bigint(e).isNull()), F.lit(False))


def no_id(value: Column | str) -> Column:
    """True for an id that means "none": NULL or the sentinel -1."""
    v = col_(value)
    return v.isNull() | (v == F.lit(-1))


def parse_action_time(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp (session time zone), NULL if malformed."""
    t = col_(text)
    return F.when(t.rlike(ACTION_TIME_SHAPE), F.try_to_timestamp(t, F.lit(ACTION_TIME_FORMAT)))


def ad_message(value: Column | str) -> Column:
    """Parse ``<epoch ms> <area> <city> <user id> <ad id>`` into a struct.

    The message is valid only if it splits at single spaces into exactly five
    fields and the three numeric fields are integers; ``is_valid`` says so.
    """
    parts = F.split(col_(value), " ", -1)
    event_ms = to_bigint(F.get(parts, 0))
    user_id = to_bigint(F.get(parts, 3))
    ad_id = to_bigint(F.get(parts, 4))
    valid = F.coalesce(
        (F.size(parts) == 5) & event_ms.isNotNull() & user_id.isNotNull() & ad_id.isNotNull(), F.lit(False))
    return F.struct(
        valid.alias("is_valid"),
        event_ms.alias("event_ms"),
        F.get(parts, 1).alias("area"),
        F.get(parts, 2).alias("city"),
        user_id.alias("user_id"),
        ad_id.alias("ad_id"),
    )


def log_fields(line: Column | str) -> Column:
    """Access-log line split at every single space; doubled spaces give empty fields."""
    return F.split(col_(line), " ", -1)


def parse_log_time(text: Column | str) -> Column:
    """``dd/MM/yyyy:HH:mm:ss`` as a timestamp read as UTC wall time; NULL unless it matches exactly."""
    t = col_(text)
    return F.when(t.rlike(LOG_TIME_SHAPE), F.try_to_timestamp(t, F.lit(LOG_TIME_FORMAT)))


def money(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Money text as a decimal; NULL, empty or non-numeric text gives NULL."""
    return F.trim(col_(text)).try_cast(T.DecimalType(precision, scale))


def flatten_mixed(text: Column | str) -> Column:
    """Values that are either one integer or a JSON list of integers, as one array (one level flattened).

    ``3`` gives [3], ``[1,2]`` gives [1, 2]; anything else gives an empty array.
    """
    t = col_(text)
    as_list = F.from_json(t, "array<bigint>")
    as_one = F.when(to_bigint(F.trim(t)).isNotNull(), F.array(to_bigint(F.trim(t))))
    return F.coalesce(as_list, as_one, F.array().cast("array<bigint>"))
