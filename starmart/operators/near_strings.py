"""Pairs of strings within two edits of each other, without comparing all pairs.

Two strings within two edits become equal if at most two characters are deleted
from each, so short strings are looked up by all forms that such deletions leave.
Long strings have too many of these.  They are cut into three pieces instead: two
edits leave one piece whole, at most two places further left or right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

EDITS = 2
# Strings up to this length are looked up by deletions (at most 821 forms), longer ones by pieces.
LONGEST_BY_DELETION = 40


def _range(first: Column | int, last: Column | int) -> Column:
    """The whole numbers from ``first`` to ``last``, none if that is smaller."""
    first, last = (F.lit(x) if isinstance(x, int) else x for x in (first, last))
    return F.when(first <= last, F.sequence(first.cast("int"), last.cast("int"))).otherwise(F.array().cast("array<int>"))


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def _deletions(text: Column) -> Column:
    """Hashes of the text itself and of what one or two deleted characters leave."""
    def at(place: Column) -> Column:
        once = _without(text, place)
        return F.concat(F.array(once), F.transform(_range(place, F.length(text) - 1), lambda second: _without(once, second)))

    forms = F.concat(F.array(text), F.flatten(F.transform(_range(1, F.length(text)), at)))
    return F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form)))


def _piece(text: Column, length: Column, number: Column, shift: Column | int) -> Column:
    """Hash of one of three pieces as cut from a text of ``length``, read ``shift`` places off."""
    start = F.floor(length * number / 3)
    piece = F.substring(text, (start + 1 + shift).cast("int"), (F.floor(length * (number + 1) / 3) - start).cast("int"))
    return F.xxhash64(length.cast("int"), number.cast("int"), piece)


def _own_pieces(text: Column) -> Column:
    return F.transform(_range(0, 2), lambda number: _piece(text, F.length(text), number, 0))


def _pieces_sought(text: Column) -> Column:
    """The pieces that texts as long or up to two characters longer may share with this one."""
    def of_length(more: Column) -> Column:
        return F.flatten(F.transform(_range(0, 2), lambda number: F.transform(
            _range(-EDITS, EDITS), lambda shift: _piece(text, F.length(text) + more, number, shift)
        )))

    return F.array_distinct(F.flatten(F.transform(_range(0, EDITS), of_length)))


def near_pairs(strings: DataFrame, group: str, text: str) -> DataFrame:
    """Pairs (``text_a``, ``text_b``, ``distance``) of different strings of one group, 1 or 2 edits apart.

    ``strings`` has different, non-null texts in each group.  Each pair is returned
    once, the smaller text first.  An edit inserts, deletes or replaces a character.
    """
    rows = strings.select(F.col(group).alias("group"), F.col(text).alias("text"))
    length = F.length("text")

    def keyed(side: str, keys: Column, chosen: Column) -> DataFrame:
        return rows.where(chosen).select("group", F.col("text").alias(side), F.explode(keys).alias("key"))

    short, long = length <= LONGEST_BY_DELETION, length > LONGEST_BY_DELETION - EDITS
    by_deletion = keyed("a", _deletions(F.col("text")), short).join(keyed("b", _deletions(F.col("text")), short), ["group", "key"])
    by_piece = keyed("a", _pieces_sought(F.col("text")), long).join(keyed("b", _own_pieces(F.col("text")), long), ["group", "key"])
    # A piece is sought by the shorter text, which need not be the smaller one.
    found = by_deletion.where("a < b").unionByName(by_piece.where("a <> b"))
    near = found.select("group", F.least("a", "b").alias("text_a"), F.greatest("a", "b").alias("text_b"))
    distance = F.levenshtein("text_a", "text_b", EDITS)
    return near.withColumn("distance", distance).where("distance >= 0").distinct().withColumnRenamed("group", group)
