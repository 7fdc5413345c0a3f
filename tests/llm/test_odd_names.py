"""Argument names and extra columns that clash with what the operators use."""

from __future__ import annotations

import json

from tallyspark.llm.benchmark_overlap import remove_benchmark_passages
from tallyspark.llm.repeated_passages import remove_earlier_passages
from tallyspark.llm.tool_calls import link_tool_calls


def test_argument_names_with_quotes(spark):
    # A made-up call; only the type of "a.b" is wrong.
    arguments = json.dumps({"it's": 1, 'the "x"': "y", "a.b": True, "n": None})
    turns = [(1, 0, "assistant", json.dumps([{"id": "c", "name": "t", "arguments": arguments, "after": []}]))]
    schemas = [("t", "it's", "BIGINT", True), ("t", 'the "x"', "STRING", True), ("t", "a.b", "STRING", True), ("t", "n", "VOID", False)]
    found = link_tool_calls(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
        spark.createDataFrame(schemas, "tool string, parameter string, type string, required boolean"),
    ).collect()
    assert [r.problems for r in found] == [["type of a.b"]]


def test_extra_columns_stay(spark):
    # Made-up texts: the second repeats the first, which holds a benchmark item.
    item = "one two three four five six seven eight nine ten"
    columns = ["_id", "_kept", "_spans", "kept", "spans", "d", "f", "a.b"]
    rows = [(k, f"{k} start. {item} and then it ends here for good.", *columns) for k in (1, 2)] + [(3, None, *columns)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *columns])
    benchmark = spark.createDataFrame([("i", item)], "item_id string, text string")
    for cleaned in (remove_earlier_passages(docs), remove_benchmark_passages(docs, benchmark)):
        assert cleaned.columns == docs.columns
        found = {r[0]: tuple(r) for r in cleaned.collect()}
        assert all(found[k][2:] == tuple(columns) for k in (1, 2, 3))
        assert item not in found[2][1] and found[3][1] is None
