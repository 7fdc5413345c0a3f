"""Random dirty exports built by Spark and by the plain-Python model agree.

All names, places and values are made up for the test; the generator mixes in
the kinds of dirt an export carries.
"""

from __future__ import annotations

import random

import pytest

from tests.brute_force import Model
from tests.oracle import assert_same_rows
from tallyspark.operators import normalize, quarantine
from tallyspark.sources.export import EXPORT_SCHEMA, HEADER

NAMES = ["Ana Silva", "ana silva", "Bo  van Dyk", " Cy O'Neil ", "Di", "Émi Ruiz", "Emé Ruiz",
         "Flo Berg", "Gus Lind Jr", ""]
COUNTRIES = ["Norway", "Spain", "Italy", "", "Atlantis"]
REGIONS = ["North", "South", "", "north"]
PRODUCTS = ["Tea", "Jam", "Oil", "", "tea", "Kelp Snack"]
CATEGORIES = ["Drinks", "Pantry", "", "Sea"]
DESCRIPTIONS = ["Hot", "Jars", "", "Wet and salty"]
PRICES = ["2.50", "4.25", "18.50", "abc", "", "n/a", "1,50", " 3.5 ", "-2.00", "3.", ".5", "1.23456", "7"]
QUANTITIES = ["1", "2", "5", "2.0", "x", "", "+3", "1_000", "0", "-1", "12"]
DATES = ["20220110", "20220301", "20231231", "20230230", "2023115", "2021-03-04", "20221301", "", "20240229"]


def _list(rnd, values, n):
    return ";".join(rnd.choice(values) for _ in range(n))


def _line(rnd):
    n = rnd.randint(1, 4)
    fields = [
        rnd.choice(NAMES), f"{rnd.randint(1, 99)} Elm St", "Town", rnd.choice(COUNTRIES), rnd.choice(REGIONS),
        _list(rnd, PRODUCTS, n + rnd.choice([0, 0, 1, -1])),
        _list(rnd, CATEGORIES, n + rnd.choice([0, 0, 1])),
        _list(rnd, DESCRIPTIONS, n + rnd.choice([0, -1])),
        _list(rnd, PRICES, n),
        _list(rnd, QUANTITIES, n + rnd.choice([0, 0, -1])),
        _list(rnd, DATES, n),
    ]
    fields = fields[: rnd.choice([3, 4, 5, 8, 9, 10, 11, 11, 11, 11])]
    line = "\t".join(fields)
    roll = rnd.random()
    if roll > 0.93:
        # A customer whose country never has a region, buying a product whose
        # price is never valid: both stay unknown.
        return "Zed Void\t1 Nowhere Rd\tTown\tNowhere\t\tGhost;Tea\tDrinks;Drinks\tHot;Hot\tabc;2.50\t1;1\t20220110;20220111"
    if roll > 0.88:
        return "Ana Silva\t1 Oak St\tTown\tNorway\tNorth\tGhost;Tea\tDrinks;Drinks\tHot;Hot\tn/a;2.50\t1;2\t20220110;20220111"
    if roll < 0.05:
        return "   "
    if roll < 0.1:
        return "\t" + line
    if roll < 0.15:
        return line + "\r"
    if roll < 0.2:
        return line + "\t"
    return line


def _export(seed, files=2, lines=40):
    rnd = random.Random(seed)
    rows = []
    for f in range(files):
        name = f"exp_{f:02d}.tsv"
        rows.append((name, 0, HEADER))
        for no in range(1, lines + 1):
            text = _line(rnd)
            rows.append((name, no, text))
            if rnd.random() < 0.08:
                rows.append((name, no, text))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_export_matches_model(spark, seed):
    rows = _export(seed)
    model = Model(rows)
    lines = spark.createDataFrame(rows, EXPORT_SCHEMA).repartition(3)
    built = normalize.normalize_export(lines)

    def got(df):
        return [tuple(r) for r in df.collect()]

    assert_same_rows(got(built.region), [(i, r) for r, i in model.region.items()])
    assert_same_rows(got(built.country), model.country)
    assert_same_rows(got(built.customer), model.customer)
    assert_same_rows(got(built.category), model.category)
    assert_same_rows(got(built.product), model.product)
    assert_same_rows(got(built.order_detail), model.order_detail)
    assert_same_rows(got(normalize.key_map(built)), model.key_map())
    assert_same_rows(got(quarantine.quarantine_lines(built.items)), model.qlines)
    assert_same_rows(got(quarantine.quarantine_items(built.items)), model.qitems)
