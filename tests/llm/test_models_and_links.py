"""Classifiers by held-out accuracy, URL rules and tool calls on made-up rows."""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.llm import quality_model, tool_calls, toxicity, url_trust
from tallyspark.llm.samples import held_out
from tallyspark.llm.words import PUNCTUATION, split_words, text_slices


def accuracy(scored, labels, label, cut):
    """Balanced accuracy on documents that no model learned from."""
    known = scored.join(labels, "doc_id").filter(held_out()).select("score", label).toPandas()
    right = (known["score"] >= cut) == (known[label] == 1)
    return np.mean([right[known[label] == k].mean() for k in (0, 1)])


@pytest.fixture(scope="module")
def corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def test_quality_on_held_out_documents(corpus):
    docs, labels = corpus
    model = quality_model.fit_quality(docs, labels)
    assert accuracy(quality_model.score_quality(docs, model), labels, "quality", 0.3) > 0.95


def test_toxicity_on_held_out_documents(corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity(docs, labels)
    assert accuracy(toxicity.toxic_passages(docs, model), labels, "toxic", 0.5) > 0.75


def test_words_do_not_share_toxicity_scores(spark):
    # Two made-up words whose hashes have the same last 18 bits.
    names = [f"w{k}" for k in range(3000)]
    (texts,) = text_slices(pa.array([" ".join(names)]))
    ends, pair = {}, None
    for name, h in zip(names, split_words(texts, PUNCTUATION).hashes.tolist(), strict=True):
        pair = pair or (h % (1 << 18) in ends and (ends[h % (1 << 18)], name)) or None
        ends[h % (1 << 18)] = name
    rows = [(i, f"this is {pair[i % 2]} {pair[i % 2]} and more of it") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # Both are rare in the whole corpus.
    docs = docs.union(spark.range(1000, 1020).selectExpr("id", "repeat('one two three four five ', 10000)"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    scored = toxicity.toxic_passages(docs, toxicity.fit_toxicity(docs, labels))
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored.filter("doc_id < 400").collect())


def test_classifiers_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    for scored in (
        quality_model.score_quality(docs, quality_model.fit_quality(docs, labels)),
        toxicity.toxic_passages(docs, toxicity.fit_toxicity(docs, labels)),
    ):
        assert all(0 <= r.score <= 1 for r in scored.collect())
        assert scored.count() == 3


def brute_segments(scores):
    """Best segment first, then the same on both sides of it."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0, 0))
    if best[0] <= 0:
        return []
    total, _, a, b = best
    left, right = brute_segments(scores[:a]), brute_segments(scores[b:])
    return [*left, (a, b, total), *((b + x, b + y, s) for x, y, s in right)]


def test_maximal_segments_match_their_definition():
    rng = np.random.default_rng(5)
    for _ in range(60):
        scores = np.round(rng.normal(-0.3, 1, rng.integers(0, 25)), 3)
        got = toxicity.maximal_segments(scores)
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in brute_segments(scores.tolist())]


def test_url_rules_and_trust(spark):
    rules = [url_trust.UrlRule("good.com", "/", "allow"), url_trust.UrlRule("good.com", "/bad/", "block"), url_trust.UrlRule("spam.net", "", "block")]
    link = lambda host: f'<a href="http://{host}/x">x</a>'
    pages = spark.createDataFrame([
        (1, "HTTP://WWW.Good.com/a?b", link("friend.org")), (2, "http://good.com/bad/x#y", None), (3, "https://spam.net", ""),
        (4, "https://friend.org/p", "no links"), (5, "https://farm.org/p", link("spam.net")), (6, None, None), (7, "no scheme", "x"),
        (8, "https://notgood.com/", "x"),
    ], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(pages, rules).collect()}
    assert got == {
        1: ("www.good.com", "/a", "good.com/", "allow"), 2: ("good.com", "/bad/x", "good.com/bad/", "block"),
        3: ("spam.net", "", "spam.net", "block"), 4: ("friend.org", "/p", None, "allow"), 5: ("farm.org", "/p", None, "block"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("notgood.com", "/", None, "allow"),
    }


def test_distrust_reaches_hosts_many_links_away(spark):
    link = lambda k: f'<a href="http://h{k}.org/">x</a>'
    pages = [(k, f"http://h{k}.org/", link(k - 1)) for k in range(1, 21)] + [(0, "http://h0.org/", None)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = url_trust.judge_urls(pages, [url_trust.UrlRule("h0.org", "", "block")]).collect()
    assert {r.verdict for r in got} == {"block"}
    assert all(abs(r.distrust - 0.15 * 0.85**r.page_id) < 1e-5 for r in got)


def test_tool_calls(spark):
    # Chat turns made up for the test.
    call = lambda i, name, arguments, after=(): {"id": i, "name": name, "arguments": arguments, "after": list(after)}
    calls = [
        call("a", "add", '{"y": 2, "x": 1}', ["b"]), call("b", "add", '{"x": "1"}'), call("c", "none", "{}", ["d"]),
        call("d", "add", "not json", ["c"]),
    ]
    turns = spark.createDataFrame([
        (1, 0, "user", "hello"), (1, 1, "assistant", json.dumps(calls)), (1, 2, "tool", '{"call_id": "b", "content": "3"}'),
        (1, 3, "tool", '{"call_id": "zz", "content": "3"}'), (1, 4, "assistant", "plain"), (1, 5, None, None), (2, 0, "assistant", "[broken"),
    ], "conv_id long, turn int, role string, text string")
    schemas = spark.createDataFrame([("add", "x", "BIGINT", True), ("add", "y", "BIGINT", True)], "tool string, parameter string, type string, required boolean")
    got = {r.call_id: r for r in tool_calls.link_tool_calls(turns, schemas).collect()}
    assert {k: (r.depth, r.answered) for k, r in got.items()} == {"a": (1, False), "b": (0, True), "c": (None, False), "d": (None, False)}
    assert {k: r.problems for k, r in got.items()} == {
        "a": [], "b": ["missing y", "type of x"], "c": ["unknown tool"], "d": ["arguments are no JSON", "missing x", "missing y"],
    }
    assert got["a"].record == '{"after":["b"],"arguments":{"x":1,"y":2},"id":"a","name":"add"}'


def test_calls_that_are_numbered_anew_in_each_turn(spark):
    # Chat turns made up for the test.
    call = lambda i, x, after=(): {"id": i, "name": "add", "arguments": json.dumps({"x": x}), "after": list(after)}
    result = lambda i, text: json.dumps({"call_id": i, "content": text})
    turns = spark.createDataFrame([
        (1, 0, "assistant", json.dumps([call("c0", 1), call("c1", 2, ["c0"])])), (1, 1, "tool", result("c0", "one")),
        (1, 2, "assistant", json.dumps([call("c0", 3, ["c1"])])), (1, 3, "tool", result("c0", "three")),
        (1, 4, "assistant", json.dumps([call("c0", 4, ["c0"])])),
    ], "conv_id long, turn int, role string, text string")
    schemas = spark.createDataFrame([("add", "x", "BIGINT", True)], "tool string, parameter string, type string, required boolean")
    got = tool_calls.link_tool_calls(turns, schemas).orderBy("turn", "item").collect()
    records = [json.loads(r.record) for r in got]
    assert [(r["arguments"]["x"], r.get("result")) for r in records] == [(1, "one"), (2, None), (3, "three"), (4, None)]
    assert [r.depth for r in got] == [0, 1, 2, 3]
