"""Joins that leave most rows where they are: with groups that hold very many rows, and with keys that few rows have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str = "n", most: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row per key and its number of members.

    Groups with more than one in ``most`` of all members are large. There are fewer than ``most``
    of them, so they are sent to every task and their rows stay where they are. Only rows of the
    other groups are shuffled, none of which can fill a task. Both tables are read twice: pass
    stored ones.
    """
    members = groups.agg(F.sum(size)).first()[0] or 0
    large = F.coalesce(F.col(size) * most > members, F.lit(False))
    few = F.broadcast(groups.where(large))
    others = rows.join(few.select(keys), keys, "left_anti").join(groups.where(~large), keys)
    return rows.join(few, keys).unionByName(others)


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str, bits: int = 1 << 26) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``column`` may be among ``keys``, and those where it surely is not.

    Only the first part needs a join with tables of these keys, so wide rows of the second are not
    shuffled for it. Every key sets one of ``bits`` bits, and their 64-bit words are sent to every task.
    That table stays small however many keys there are; with very many, fewer rows are told apart.
    """
    code = F.pmod(F.xxhash64(column), F.lit(bits))
    word, bit = F.shiftright(code, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (code % 64).cast("int"))
    marks = F.broadcast(keys.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_marks")))
    marked = rows.join(marks, word == F.col("_word"), "left")
    known = F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(known).select(*rows.columns), marked.where(~known).select(*rows.columns)
