"""A six-customer export whose expected tables and reports are worked out by hand.

All names, addresses and amounts are made up for the test.  Prices are exact
in binary, and the rows separate the rounding and tie rules: rank before
rounding, rank on rounded totals, rounding each line before summing, and the
earliest of equal gaps.
"""

from __future__ import annotations

import datetime

import pytest

from tallyspark.operators import reports
from tallyspark.operators.normalize import normalize_export
from tallyspark.plans.load import conform_built
from tallyspark.sources.export import EXPORT_SCHEMA, HEADER

D = datetime.date

GOLDEN = [
    "Bo van Dyk\t2 Elm St\tDelft\tNetherlands\tNorth\tJam;Tea\tPantry;Drinks\tJars;Hot\t4.25;2.50\t4;1\t20220215;20230105",
    "Ana Silva\t1 Oak St\tLisbon\tPortugal\tSouth\tTea;Jam;Tea\tDrinks;Pantry;Drinks\tHot;Jars;Hot\t2.50;4.25;2.50\t1;2;3\t20220110;20220120;20220130",
    "Cy O'Neil\t3 Ash St\tCork\tIreland\tNorth\tTea;Tea;Jam\tDrinks;Drinks;Pantry\tHot;Hot;Jars\t2.50;2.50;4.25\t2;1;3\t20220301;20220301;20220301",
    "Di Ruiz\t4 Fir St\tVigo\tSpain\tSouth\tOil\tPantry\tJars\t18.50\t1\t20220331",
    "Ed Conti\t5 Yew St\tPisa\tItaly\tSouth\tTea;Jam\tDrinks;Pantry\tHot;Jars\t2.50;4.25\t5;1\t20220201;20220203",
    "Flo Berg\t6 Bay St\tOslo\tNorway\tNorth\tTea\tDrinks\tHot\t2.50\t1\t20220315",
]


def export(spark, extra=()):
    body = [HEADER, *GOLDEN, *extra]
    return spark.createDataFrame(
        [("golden.tsv", i, line) for i, line in enumerate(body)], EXPORT_SCHEMA
    )


@pytest.fixture(scope="module")
def golden(spark):
    built = normalize_export(export(spark))
    return built, conform_built(built)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimension_ids(golden):
    built, _ = golden
    assert sorted(rows(built.region)) == [(1, "North"), (2, "South")]
    assert sorted((r[1], r[0]) for r in rows(built.country)) == [
        ("Ireland", 1), ("Italy", 2), ("Netherlands", 3), ("Norway", 4), ("Portugal", 5), ("Spain", 6)
    ]
    customers = sorted(rows(built.customer))
    assert [(r[0], r[1], r[2]) for r in customers] == [
        (1, "Ana", "Silva"), (2, "Bo", "van Dyk"), (3, "Cy", "O'Neil"),
        (4, "Di", "Ruiz"), (5, "Ed", "Conti"), (6, "Flo", "Berg"),
    ]
    assert sorted((r[0], r[1]) for r in rows(built.category)) == [(1, "Drinks"), (2, "Pantry")]
    assert sorted((r[0], r[1]) for r in rows(built.product)) == [(1, "Jam"), (2, "Oil"), (3, "Tea")]


def test_order_ids_follow_file_order(golden):
    built, _ = golden
    owner = {r[0]: r[1] for r in rows(built.order_detail)}
    assert owner == {1: 2, 2: 2, 3: 1, 4: 1, 5: 1, 6: 3, 7: 3, 8: 3, 9: 4, 10: 5, 11: 5, 12: 6}


def test_name_reports(golden):
    _, t = golden
    history = rows(reports.customer_order_history(t, "Cy O'Neil"))
    assert sorted(r[5] for r in history) == [2.5, 5.0, 12.75]
    assert rows(reports.customer_total(t, "Ana Silva")) == [("Ana Silva", 18.5)]
    assert rows(reports.customer_total(t, "No One")) == []
    assert rows(reports.customer_totals(t)) == [
        ("Cy O'Neil", 20.25), ("Bo van Dyk", 19.5), ("Ana Silva", 18.5),
        ("Di Ruiz", 18.5), ("Ed Conti", 16.75), ("Flo Berg", 2.5),
    ]


def test_geography_reports(golden):
    _, t = golden
    assert rows(reports.region_totals(t)) == [("South", 53.75), ("North", 42.25)]
    assert rows(reports.country_totals(t)) == [
        ("Ireland", 20.0), ("Netherlands", 20.0), ("Portugal", 19.0),
        ("Spain", 19.0), ("Italy", 17.0), ("Norway", 3.0),
    ]
    assert rows(reports.country_rank_in_region(t)) == [
        ("North", "Ireland", 20.0, 1), ("North", "Netherlands", 20.0, 2), ("North", "Norway", 3.0, 3),
        ("South", "Portugal", 19.0, 1), ("South", "Spain", 19.0, 1), ("South", "Italy", 17.0, 3),
    ]
    assert [r[1] for r in rows(reports.top_country_per_region(t))] == ["Ireland", "Portugal", "Spain"]


def test_time_reports(golden):
    _, t = golden
    assert rows(reports.customer_quarterly_totals(t)) == [
        ("Q1", 2022, 1, 19.0), ("Q1", 2022, 2, 17.0), ("Q1", 2022, 3, 20.0),
        ("Q1", 2022, 4, 19.0), ("Q1", 2022, 5, 17.0), ("Q1", 2022, 6, 3.0), ("Q1", 2023, 2, 3.0),
    ]
    ranked = [(r[1], r[2], r[4]) for r in rows(reports.top_customers_per_quarter(t))]
    assert ranked == [
        (2022, 3, 1), (2022, 1, 2), (2022, 4, 2), (2022, 2, 4), (2022, 5, 4), (2023, 2, 1)
    ]
    assert sorted(rows(reports.monthly_sales_rank(t)), key=lambda r: r[2]) == [
        ("March", 43.0, 1), ("February", 34.0, 2), ("January", 23.0, 3)
    ]


def test_max_days_without_order(golden):
    _, t = golden
    got = [(r[0], r[4], r[5], r[6]) for r in rows(reports.max_days_without_order(t))]
    assert got == [
        (2, D(2023, 1, 5), D(2022, 2, 15), 324),
        (1, D(2022, 1, 20), D(2022, 1, 10), 10),
        (5, D(2022, 2, 3), D(2022, 2, 1), 2),
        (3, D(2022, 3, 1), D(2022, 3, 1), 0),
        (3, D(2022, 3, 1), D(2022, 3, 1), 0),
    ]


def test_quarter_boundaries(spark):
    # Made-up single-customer export with dates on both sides of each quarter edge.
    line = (
        "Gus Lind\t7 Elm St\tBergen\tNorway\tNorth\tTea;Tea;Tea;Tea;Tea\tDrinks;Drinks;Drinks;Drinks;Drinks"
        "\tHot;Hot;Hot;Hot;Hot\t1.00;1.00;1.00;1.00;1.00\t1;2;3;4;5\t20220331;20220401;20220630;20221001;20221231"
    )
    t = conform_built(normalize_export(spark.createDataFrame(
        [("q.tsv", 0, HEADER), ("q.tsv", 1, line)], EXPORT_SCHEMA
    )))
    assert rows(reports.customer_quarterly_totals(t)) == [
        ("Q1", 2022, 1, 1.0), ("Q2", 2022, 1, 5.0), ("Q4", 2022, 1, 9.0)
    ]


# Made-up dirty lines, each appended alone to the golden export.
DIRTY = {
    "blank": "   ",
    "three_fields": "Hal Moss\t8 Elm St\tBergen",
    "no_orders": "Ivy Nash\t9 Elm St\tCork\tIreland",
    "one_token": "Jo\t1 Elm St\tCork\tIreland\tNorth\tKelp\tSea\tWet\t1.00\t1\t20220101",
    "second_ana": "Ana Silva\t1 Oak St\tLisbon\tPortugal\tSouth\tTea\tDrinks\tHot\t2.50\t1\t20220105",
    "tea_dearer": "Kim Ode\t2 Elm St\tCork\tIreland\tNorth\tTea\tDrinks\tHot\t3.00\t1\t20220105",
    "tea_junk_price": "Kim Ode\t2 Elm St\tCork\tIreland\tNorth\tTea\tDrinks\tHot\tabc\t1\t20220105",
    "bad_quantity": "Kim Ode\t2 Elm St\tCork\tIreland\tNorth\tTea;Jam\tDrinks;Pantry\tHot;Jars\t2.50;4.25\t2.0;1\t20220105;20220106",
    "bad_date": "Kim Ode\t2 Elm St\tCork\tIreland\tNorth\tTea;Jam\tDrinks;Pantry\tHot;Jars\t2.50;4.25\t1;1\t20230230;2023115",
    "short_lists": "Kim Ode\t2 Elm St\tCork\tIreland\tNorth\tTea;Jam;Oil\tDrinks;Pantry;Pantry\tHot;Jars;Jars\t2.50;4.25;18.50\t1;1\t20220105;20220106",
    "empty_last_field": "Kim Ode\t2 Elm St\tCork\tIreland\tNorth\tTea\tDrinks\tHot\t2.50\t1\t",
    "spaces_in_name": "  Lu   van   Eck \t3 Elm St\tCork\tIreland\tNorth\tTea\tDrinks\tHot\t2.50\t1\t20220105",
    "nonpositive": "Kim Ode\t2 Elm St\tCork\tIreland\tNorth\tTea;Jam\tDrinks;Pantry\tHot;Jars\t2.50;4.25\t0;-1\t20220105;20220106",
    "spain_north": "Mo Ruiz\t4 Fir St\tVigo\tSpain\tNorth\tOil\tPantry\tJars\t18.50\t1\t20220331",
}


def dirty(spark, case):
    built = normalize_export(export(spark, [DIRTY[case]]))
    return built, conform_built(built)


def test_lines_without_orders(spark):
    for case in ("blank", "three_fields"):
        built, _ = dirty(spark, case)
        assert built.customer.count() == 6 and built.order_detail.count() == 12
    built, t = dirty(spark, "no_orders")
    assert built.customer.count() == 7 and built.order_detail.count() == 12
    assert "Ivy Nash" not in [r[0] for r in rows(reports.customer_totals(t))]
    built, _ = dirty(spark, "one_token")
    assert built.customer.count() == 6 and built.order_detail.count() == 12
    assert "Kelp" in [r[1] for r in rows(built.product)]


def test_namesakes_map_to_highest_id(spark):
    built, _ = dirty(spark, "second_ana")
    anas = sorted(r[0] for r in rows(built.customer) if r[1] == "Ana")
    assert anas == [1, 2]
    owners = {r[1] for r in rows(built.order_detail.filter("CustomerID in (1, 2)"))}
    assert owners == {2}
    assert built.order_detail.filter("CustomerID = 2").count() == 4


def test_last_valid_price_wins(spark):
    built, _ = dirty(spark, "tea_dearer")
    assert {r[1]: float(r[2]) for r in rows(built.product)}["Tea"] == 3.0
    built, _ = dirty(spark, "tea_junk_price")
    assert {r[1]: float(r[2]) for r in rows(built.product)}["Tea"] == 2.5
    assert built.order_detail.count() == 13


def test_bad_items_are_dropped_alone(spark):
    built, _ = dirty(spark, "bad_quantity")
    assert built.order_detail.count() == 13
    built, _ = dirty(spark, "bad_date")
    assert built.order_detail.count() == 12
    built, _ = dirty(spark, "short_lists")
    assert built.order_detail.count() == 14
    built, _ = dirty(spark, "empty_last_field")
    assert built.customer.count() == 7 and built.order_detail.count() == 12
    built, _ = dirty(spark, "nonpositive")
    assert sorted(r[4] for r in rows(built.order_detail))[:2] == [-1, 0]


def test_name_whitespace_collapses(spark):
    built, _ = dirty(spark, "spaces_in_name")
    assert ("Lu", "van Eck") in [(r[1], r[2]) for r in rows(built.customer)]


def test_country_under_two_regions(spark):
    built, _ = dirty(spark, "spain_north")
    spain = sorted(r[0] for r in rows(built.country) if r[1] == "Spain")
    assert len(spain) == 2
    di = [r for r in rows(built.customer) if r[1] == "Di"][0]
    assert di[5] == max(spain)
