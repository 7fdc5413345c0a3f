"""Column expressions against Python's own string rules on generated text."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyspark.functions.text import name_tokens, split_fields, split_list, strip
from tallyspark.functions.values import parse_date, parse_price, parse_quantity
from tallyspark.operators.reports import name_equals
from tests.brute_force import date, price, quantity

ALPHABET = ["a", "B", "é", "é", ";", "\t", " ", "\r", "\n", " ", "　", " ", "\x1c", "x y"]


def _texts(n=400, seed=7):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 12))) for _ in range(n)]


def test_strip_split_and_tokens_match_python(spark):
    texts = _texts()
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(
        "s", strip(F.col("s")).alias("st"), split_list(F.col("s")).alias("l"),
        name_tokens(F.col("s")).alias("tok"), split_fields(F.col("s")).alias("f"),
    ).collect()
    for r in got:
        assert r.st == r.s.strip()
        assert list(r.l) == [e.strip() for e in r.s.split(";")]
        assert list(r.tok) == r.s.split()
        assert list(r.f) == r.s.strip().split("\t")


def test_value_parsers_match_rules(spark):
    values = [
        "3.5", "abc", "", "n/a", "1,50", "+3", "-1", "2.0", "x", "1_000", "0", "007",
        "1e5", "3.", ".5", "-1.23455", "12.34567", "20230230", "2023115", "2021-03-04",
        "20221301", "20240229", "00000101", "99991231", "１２", "+", "-",
    ]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(
        "s", parse_price(F.col("s")).alias("p"), parse_quantity(F.col("s")).alias("q"),
        parse_date(F.col("s")).alias("d"),
    ).collect()
    for r in got:
        assert r.p == price(r.s), r.s
        assert r.q == quantity(r.s), r.s
        assert r.d == date(r.s), r.s


def test_name_predicate_equals_concatenation(spark):
    # Made-up names with inner, outer and repeated spaces and an apostrophe.
    people = [("Ana", "Silva"), ("Ana", "de Souza"), ("Ana de", "Souza"), ("Cy", "O'Neil"),
              ("", "Solo"), ("Bo", ""), ("Bo", " van"), ("Bo ", "van")]
    df = spark.createDataFrame(people, "firstname string, lastname string")
    for name in ["Ana Silva", "Ana de Souza", "Cy O'Neil", " Solo", "Bo ", "Bo  van", "Nobody", "Ana"]:
        want = sorted(tuple(r) for r in df.filter(F.concat("firstname", F.lit(" "), "lastname") == name).collect())
        got = sorted(tuple(r) for r in df.filter(name_equals(name)).collect())
        assert got == want, name
