"""Accounts that probably belong to one person: equal birth dates and nearly the same name and address.

Two texts are alike if a few edits turn one into the other.  A text cut into one
part more than there are edits keeps at least one part unchanged, shifted by no more
places than there are edits before it, nor than there are edits after it (Li et al.,
2011).  So each text is looked up by its parts among the stretches of texts of similar
length, and only accounts that share a part are compared.  Many accounts with one birth
date are thus told apart by their texts and never compared all with all.

The texts travel with their parts and are compared where they meet, so what is shuffled
grows with the accounts, not with the pairs that share a birth date and a common street.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def account_texts(profiles: DataFrame) -> DataFrame:
    """``account, birth_date, text`` of the profiles that have a birth date, a name and an address.

    ``account`` is the user id as text; ``text`` is name and address in lower case, with single spaces.
    """
    text = F.trim(F.regexp_replace(F.lower(F.concat_ws(" ", "first_name", "address")), " +", " "))
    return (profiles.where("birth_date IS NOT NULL AND trim(first_name) != '' AND trim(address) != ''")
            .select(F.col("user_id").cast("string").alias("account"), "birth_date", text.alias("text")))


def _start(part: Column, length: Column, parts: int) -> Column:
    """Where a part of a text of that length begins, from 0."""
    return F.floor(part * length / parts).cast("int")


def similar_accounts(accounts: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of ``accounts`` with the same ``birth_date`` whose ``text`` differs by at most ``edits`` characters.

    Columns: ``account_a, account_b, edits``, the first account before the other as text.  An edit inserts,
    deletes or replaces one character.  Accounts are unique; those without a birth date or text match nothing.
    """
    parts = edits + 1
    accounts = accounts.where("birth_date IS NOT NULL AND text IS NOT NULL").withColumn("size", F.length("text"))
    begin, end = (_start(F.col("part") + i, F.col("length"), parts) for i in (0, 1))
    part = F.explode(F.sequence(F.lit(0), F.lit(edits)))

    def keyed(rows: DataFrame, name: str, at: Column) -> DataFrame:
        stretch = F.substring("text", at + 1, end - begin)
        return rows.select(F.xxhash64("birth_date", "length", "part", stretch).alias("key"), "birth_date",
                           F.col("account").alias(name), F.col("text").alias(f"{name}_text"))

    # Some unchanged part has as many edits before it as there are parts before it, and the other edits after it.
    before, after, longer_by = F.col("part"), edits - F.col("part"), F.col("size") - F.col("length")
    shifts = F.sequence(F.greatest(-before, longer_by - after), F.least(before, longer_by + after))
    cut = keyed(accounts.select("*", F.col("size").alias("length"), part.alias("part")), "shorter", begin)
    nearby = (accounts.select("*", F.explode(F.sequence(F.greatest(F.col("size") - edits, F.lit(0)), "size")).alias("length"))
              .select("*", part.alias("part"))
              .select("*", F.explode(shifts).alias("shift"))
              .where((begin + F.col("shift") >= 0) & (end + F.col("shift") <= F.col("size"))))
    once = (F.length("shorter_text") < F.length("longer_text")) | (F.col("shorter") < F.col("longer"))
    return (cut.join(keyed(nearby, "longer", begin + F.col("shift")), ["key", "birth_date"])
            .where(once & (F.col("shorter") != F.col("longer")))
            .select(F.least("shorter", "longer").alias("account_a"), F.greatest("shorter", "longer").alias("account_b"),
                    F.levenshtein("shorter_text", "longer_text", edits).alias("edits"))
            .where("edits >= 0").distinct())
