"""Joins: size-checked broadcast, hinted strategies and salted joins for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def within_rows(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows, counted where the rows are."""
    return df.count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking it has at most ``max_rows`` rows.

    A larger table is returned unmarked and joined by shuffle, where adaptive
    execution may still switch to a broadcast once it has measured the data.
    """
    return F.broadcast(dim) if within_rows(dim, max_rows) else dim


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when it is proven small."""
    return fact.join(bounded_broadcast(dim, max_rows), on, how)


def hinted_join(left: DataFrame, right: DataFrame, on, how: str = "inner",
                strategy: str = "merge") -> DataFrame:
    """The same equi-join under a chosen strategy hint.

    ``strategy`` is one of ``broadcast``, ``merge``, ``shuffle_hash`` or
    ``shuffle_replicate_nl``; the result does not depend on it.
    """
    return left.join(right.hint(strategy), on, how)


def salt_for_hot_keys(df: DataFrame, key: str, hot_keys: Sequence, fanout: int,
                      salt_col: str = "_salt") -> DataFrame:
    """Add a salt in ``[0, fanout)`` for rows of hot keys, 0 for all others.

    The salt is a hash of the whole row rather than a random draw, so a retried
    task assigns every row the same salt again.
    """
    content = F.xxhash64(*[F.col(c) for c in df.columns])
    salt = F.when(F.col(key).isin(list(hot_keys)), F.pmod(content, F.lit(fanout))).otherwise(F.lit(0))
    return df.withColumn(salt_col, salt.cast("int"))


def replicate_hot_keys(dim: DataFrame, key: str, hot_keys: Sequence, fanout: int,
                       salt_col: str = "_salt") -> DataFrame:
    """Copy each dimension row of a hot key ``fanout`` times, once per salt; others get salt 0."""
    salts = F.when(F.col(key).isin(list(hot_keys)), F.sequence(F.lit(0), F.lit(fanout - 1))) \
        .otherwise(F.array(F.lit(0)))
    return dim.withColumn(salt_col, F.explode(salts))


def salted_join(fact: DataFrame, dim: DataFrame, keys: Sequence[str], hot_keys: Sequence,
                fanout: int = 36, how: str = "left", strategy: str | None = "shuffle_hash") -> DataFrame:
    """Equi-join where rows of the hot values of ``keys[0]`` are spread over ``fanout`` tasks.

    Fact rows of a hot key get a salt from their content, dimension rows of that
    key are copied once per salt, and the join runs on the keys plus the salt.
    Each fact row still meets exactly the dimension rows of its key, so inner
    and left results equal the plain join.  The join is a shuffle join by
    default (``strategy``), since salting is for dimensions too large to
    broadcast; pass ``None`` to let the planner choose.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join preserves the fact side only: use inner or left")
    salted_fact = salt_for_hot_keys(fact, keys[0], hot_keys, fanout)
    salted_dim = replicate_hot_keys(dim, keys[0], hot_keys, fanout)
    if strategy:
        salted_dim = salted_dim.hint(strategy)
    return salted_fact.join(salted_dim, [*keys, "_salt"], how).drop("_salt")


def small_preserving_left_join(small: DataFrame, big: DataFrame, keys: Sequence[str],
                               small_condition: Column | None = None,
                               max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small LEFT JOIN big ON keys [AND small_condition]`` without shuffling ``big`` by its keys.

    A left join that preserves a small table cannot broadcast it, and adaptive
    execution cannot split a skewed key on the other side.  Written instead as
    the matches (``big`` inner-joined to the broadcast ``small``) plus the
    ``small`` rows without a match, found against the distinct keys of ``big``,
    the result is the same and a hot key of ``big`` never lands in one task.
    ``small_condition`` may only use ``small``'s columns.  A ``small`` table
    over ``max_rows`` rows is not broadcast; its inner join can still be split
    where a key of ``big`` is hot.
    """
    out_cols = [*small.columns, *[c for c in big.columns if c not in keys]]
    eligible = small if small_condition is None else small.where(small_condition)
    matched = big.join(bounded_broadcast(eligible, max_rows), list(keys), "inner")
    big_keys = big.select(*keys).distinct()
    unmatched = eligible.join(big_keys, list(keys), "left_anti")
    if small_condition is not None:
        unmatched = unmatched.unionByName(small.where(~F.coalesce(small_condition, F.lit(False))))
    missing = [F.lit(None).cast(big.schema[c].dataType).alias(c) for c in big.columns if c not in keys]
    return matched.unionByName(unmatched.select(*small.columns, *missing)).select(*out_cols)
