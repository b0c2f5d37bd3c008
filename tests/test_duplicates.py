"""Similar accounts compared with edit distances between all made-up accounts."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from friendgraph.operators import duplicates
from tests.conftest import rows_of_spark


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_every_pair_within_two_edits_is_found(spark):
    rng = random.Random(4)
    texts = ["", "a", "ab", "abc", "abcd", "é long street " * 200]
    while len(texts) < 130:
        text = list(rng.choice(texts)) if rng.random() < 0.8 else [rng.choice("abé ") for _ in range(rng.randrange(25))]
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.randrange(2)] = rng.choice(["", "x", "é"])
        texts.append("".join(text))
    days = [dt.date(2000, 2, 29)] * 9 + [dt.date(1990, 1, 1), None]
    rows = [(f"{i}", rng.choice(days), text) for i, text in enumerate(texts)] + [("none", days[0], None)]
    found = duplicates.similar_accounts(spark.createDataFrame(rows, "account string, birth_date date, text string"))
    expected = [(*sorted((a, b)), distance(s, t)) for i, (a, born, s) in enumerate(rows) for b, other, t in rows[:i]
                if born and born == other and s is not None and t is not None and abs(len(s) - len(t)) <= 2
                and distance(s, t) <= 2]
    assert len(expected) > 100 and rows_of_spark(found) == sorted(expected, key=repr)


def test_texts_of_accounts(spark):
    people = spark.createDataFrame([(7, "  Ada", "1  Ash ST ", "2000-01-01"), (8, " ", "x", "2000-01-01"),
                                    (9, "Bo", None, "2000-01-01"), (10, "Cy", "x", None)],
                                   "user_id long, first_name string, address string, birth_date string")
    found = duplicates.account_texts(people.withColumn("birth_date", F.to_date("birth_date"))).collect()
    assert [(r.account, r.text) for r in found] == [("7", "ada 1 ash st")]


def test_only_accounts_are_shuffled_and_not_the_pairs_to_compare(spark):
    plain = spark.newSession()
    plain.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plain.conf.set("spark.sql.adaptive.enabled", "false")
    day = dt.date(1990, 1, 1)
    accounts = plain.createDataFrame([(f"{i}", day, f"{i * 7919} long common street") for i in range(40)],
                                     "account string, birth_date date, text string")
    found = duplicates.similar_accounts(accounts)
    assert 0 < found.count() < 780
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3  # both sides of the join, and the pairs that match
