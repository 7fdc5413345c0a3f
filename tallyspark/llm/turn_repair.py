"""Repair of conversations whose turns are missing, repeated, empty or out of turn.

A repaired conversation has an optional system turn and then user and assistant
in turns.  The cheapest edits follow from the costs to finish from each state of
that pattern, computed from the last turn back to the first (Viterbi).

Conversations are cut into chunks that run side by side.  A chunk doesn't know
the costs behind it, so it starts from a guess; then it runs again from every
other vector that costs can take, until that run differs from the first by a
constant only, which takes few turns as a rule.  Afterwards the chunks of a
conversation are stitched by lookups: costs from the last chunk to the first,
states from the first to the last.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.sources.staging import stage

# States: nothing yet, after the system turn, after a user, after an assistant.
STATES = range(4)
START, SYSTEM, USER, ASSISTANT = STATES
# The state after the one turn that may be added or changed to in each state.
WANTED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# An edit is K(eep), D(elete), R(erole) or I(nsert), the last two with the new role's initial.
# These complete a conversation that stops in each state.
CLOSING = ("", "IuIa", "Ia", "")

INSERT = REROLE = TRUNCATED = 3
DELETE = 4

# A turn's code is its role's kind (system, user, assistant, other) times four and its fault.
FAULTS = ("", "truncated", "blank", "duplicate")
KINDS = "sua "
# Turns of one chunk: two to this power at most.
CHUNK_BITS = 16


class Costs(NamedTuple):
    """All vectors of relative costs, and what a turn in front of one changes.

    ``before[v][code]`` is the vector in front of the turn, and
    ``edits[v][code][state]`` the edits from there with the next state.
    """

    vectors: list[tuple[int, ...]]
    before: list[list[int]]
    edits: list[list[list[tuple[str, int]]]]


def _keeps(state: int, kind: str) -> int | None:
    """The state after keeping a turn of this kind, or None where it doesn't fit."""
    if state == START and kind == "s":
        return SYSTEM
    return WANTED[state] if kind == ROLES[WANTED[state]][0] else None


def _front(code: int, after: tuple[int, ...]) -> tuple[list[int], list[tuple[str, int]]]:
    """Costs in front of a turn, and the least of the cheapest edits that use it up, for each state."""
    kind, fault = KINDS[code // 4], FAULTS[code % 4]
    if fault in ("blank", "duplicate"):
        return [DELETE + after[s] for s in STATES], [("D", s) for s in STATES]
    extra = TRUNCATED if fault else 0
    role = lambda s: ROLES[WANTED[s]][0]
    uses = []
    for s in STATES:
        ways = [(DELETE + after[s], "D", s), (REROLE + extra + after[WANTED[s]], "R" + role(s), WANTED[s])]
        if (kept := _keeps(s, kind)) is not None:
            ways.append((extra + after[kept], "K", kept))
        uses.append(min(ways))
    # Up to two turns may be added first; a third leads back to the state after one.
    ways = []
    for s in STATES:
        once, twice = WANTED[s], WANTED[WANTED[s]]
        ways.append(min(
            uses[s],
            (INSERT + uses[once][0], "I" + role(s) + uses[once][1], uses[once][2]),
            (2 * INSERT + uses[twice][0], "I" + role(s) + "I" + role(once) + uses[twice][1], uses[twice][2]),
        ))
    return [way[0] for way in ways], [way[1:] for way in ways]


@functools.cache
def cost_tables() -> Costs:
    """Every vector that costs can take, from the end of a conversation on; its number 0."""
    end = tuple(INSERT * edits.count("I") for edits in CLOSING)
    vectors, before, edits = [end], [], []
    numbers = {end: 0}
    for vector in vectors:
        row, steps = [], []
        for code in range(len(KINDS) * len(FAULTS)):
            costs, chosen = _front(code, vector)
            relative = tuple(c - min(costs) for c in costs)
            if relative not in numbers:
                numbers[relative] = len(vectors)
                vectors.append(relative)
            row.append(numbers[relative])
            steps.append(chosen)
        before.append(row)
        edits.append(steps)
    return Costs(vectors, before, edits)


def vectors_in_front(codes: list[int]) -> list[int]:
    """The vector in front of a chunk for each vector that may follow it."""
    before = cost_tables().before
    guess = [0]
    for code in reversed(codes):
        guess.append(before[guess[-1]][code])
    found = [guess[-1]]
    for vector in range(1, len(before)):
        for k, code in enumerate(reversed(codes), 1):
            vector = before[vector][code]
            if vector == guess[k]:  # from here on both differ by a constant only
                vector = guess[-1]
                break
        found.append(vector)
    return found


def trace(codes: list[int], after: int, state: int) -> tuple[list[str], int]:
    """The edits that use up each turn of a chunk, and the state behind it."""
    tables = cost_tables()
    behind = [after]
    for code in reversed(codes):
        behind.append(tables.before[behind[-1]][code])
    edits = []
    for code, vector in zip(codes, reversed(behind[:-1]), strict=True):
        step, state = tables.edits[vector][code][state]
        edits.append(step)
    return edits, state


def _coded_turns(placed: DataFrame) -> DataFrame:
    """``(conv_id, place, code)``: the kind and first fault of every turn."""
    visible, initial = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.substring("role", 1, 1)
    facts = placed.select(
        "conv_id", "place", "role",
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("kind"),
        F.when(visible == "", 2).when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), 1).otherwise(0).alias("fault"),
        F.sha2("text", 256).alias("text_hash"),
    )
    # Places are unique, so the copies of one turn don't meet in one task.
    first = facts.groupBy("conv_id", "role", "text_hash").agg(F.min("place").alias("place"))
    coded = facts.join(first.select("place", F.lit(True).alias("first")), "place", "left")
    fault = F.when((F.col("fault") != 2) & F.col("first").isNull(), 3).otherwise(F.col("fault"))
    return coded.select("conv_id", "place", (F.col("kind") * 4 + fault).alias("code"))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _vectors_in_front(codes: pd.Series) -> pd.Series:
    return codes.map(lambda c: vectors_in_front(c.tolist()))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _states_behind(codes: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([[trace(c.tolist(), v, s)[1] for s in STATES] for c, v in zip(codes, after, strict=True)])


@F.pandas_udf(T.ArrayType(T.StringType()))
def _edits(codes: pd.Series, after: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([trace(c.tolist(), v, s)[0] for c, v, s in zip(codes, after, state, strict=True)])


def _stitch(chunks: DataFrame, leads_to: Column, name: str, backwards: bool = False) -> DataFrame:
    """``(conv_id, chunk, name)``: the number that reaches each chunk of a conversation.

    The first chunk, or the last one if ``backwards``, gets 0; a chunk that gets
    ``k`` passes on ``leads_to[k]``.  What the final chunk passes on has a null ``chunk``.
    """
    steps = F.sort_array(F.collect_list(F.struct("chunk", leads_to.alias("to"))), asc=not backwards)
    reached = F.reduce(
        "steps", F.array(F.lit(0)),
        lambda found, step: F.concat(found, F.array(F.get(step["to"], F.element_at(found, -1)))),
    )
    one_each = chunks.groupBy("conv_id").agg(steps.alias("steps")).select(
        "conv_id", F.explode(F.arrays_zip(F.col("steps.chunk").alias("chunk"), reached.alias("at"))).alias("found")
    )
    return one_each.select("conv_id", "found.chunk", F.col("found.at").alias(name))


class Repair(NamedTuple):
    """``turns`` has a row for each edit, ``conversations`` one for each conversation."""

    turns: DataFrame
    conversations: DataFrame


def _count(found: Column) -> Column:
    return F.sum(F.size(found)).cast("long")


def repair_conversations(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> Repair:
    """The cheapest repair of each conversation in ``turns``: ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are taken by number, those without one first, and then by role and
    text.  A null role or text counts as one space, so such a turn is blank or of
    no known role.  Turns without a ``conv_id`` are left out.

    ``turns`` of the result holds ``(conv_id, place, step, edit, role, text)``:
    in the order of ``place`` and ``step``, what is kept (K), given another role
    (R), added without text (I) or deleted (D).  ``conversations`` holds
    ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``, where
    ``audit`` are the edits in order; among equally cheap ones, the first in the
    alphabet.
    """
    space = F.lit(" ")
    order = ["conv_id", "turn", "role", "text", "copy"]
    placed = stage(
        turns.filter(F.col("conv_id").isNotNull()).select(
            "conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
            # Lets a turn with very many copies lie in several partitions.
            F.monotonically_increasing_id().alias("copy"),
        ).repartitionByRange(*order).sortWithinPartitions(*order).drop("copy")
        .withColumn("place", F.monotonically_increasing_id()),
        "turns",
    )
    # At most 2 ** chunk_bits turns each, as places are numbered without gaps in a partition.
    chunks = stage(
        _coded_turns(placed).groupBy("conv_id", F.shiftright("place", chunk_bits).alias("chunk"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "code"))).alias("turns"))
        .select("conv_id", "chunk", F.col("turns.place").alias("places"), F.col("turns.code").alias("codes")),
        "chunks",
    )
    costs = _stitch(chunks, _vectors_in_front("codes"), "after", backwards=True)
    known = stage(chunks.join(costs, ["conv_id", "chunk"]), "chunk-costs")
    states = stage(_stitch(known, _states_behind("codes", "after"), "state"), "chunk-states")
    closing = F.get(F.array(*map(F.lit, CLOSING)), F.col("state"))
    last = F.lit(2**63 - 1)
    edited = stage(
        known.join(states, ["conv_id", "chunk"]).withColumn("edits", _edits("codes", "after", "state")).unionByName(
            states.filter("chunk IS NULL").select(
                "conv_id", last.alias("chunk"), F.array(last).alias("places"), F.array(closing).alias("edits")
            ), allowMissingColumns=True,
        ),
        "edits",
    )
    return Repair(_repaired_turns(placed, edited), _conversation_counts(placed, edited))


def _repaired_turns(placed: DataFrame, edited: DataFrame) -> DataFrame:
    """One row for each edit, with its turn's text."""
    by_turn = edited.select("conv_id", F.explode(F.arrays_zip("places", "edits")).alias("t"))
    steps = by_turn.select(
        "conv_id", F.col("t.places").alias("place"),
        F.posexplode(F.regexp_extract_all("t.edits", F.lit("([A-Z][a-z]?)"))).alias("step", "edit"),
    )
    role = F.when(F.col("edit").endswith("u"), ROLES[USER]).when(F.col("edit").endswith("a"), ROLES[ASSISTANT])
    return steps.join(placed.select("place", "role", "text"), "place", "left").select(
        "conv_id", "place", "step", F.left("edit", F.lit(1)).alias("edit"),
        F.coalesce(role, "role").alias("role"), F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias("text"),
    )


def _conversation_counts(placed: DataFrame, edited: DataFrame) -> DataFrame:
    """Gaps, faults, cost and audit of each conversation."""
    kinds = F.transform("codes", lambda code: F.floor(code / 4).cast("int"))
    # One row for each chunk; a chunk's first turn follows the last one of the chunk before.
    previous = F.lag(F.element_at("kinds", -1)).over(Window.partitionBy("conv_id").orderBy("chunk"))
    pairs = edited.withColumn("kinds", kinds).withColumn("previous", previous).withColumn("pairs", F.zip_with(
        F.concat(F.array("previous"), F.slice("kinds", 1, F.size("kinds") - 1)), "kinds", lambda a, b: 4 * a + b
    ))
    legal = [4 * KINDS.index(a) + KINDS.index(b) for a, b in ("su", "ua", "au")]
    fault = lambda k: _count(F.filter("codes", lambda code: code % 4 == k))
    letters = F.regexp_replace(F.array_join("edits", ""), "[a-z]", "")
    stays = F.filter(F.arrays_zip("codes", "edits"), lambda t: (t["codes"] % 4 == 1) & ~t["edits"].endswith("D"))
    number = lambda letter: F.length(letters) - F.length(F.replace(letters, F.lit(letter), F.lit("")))
    cost = DELETE * number("D") + INSERT * number("I") + REROLE * number("R") + TRUNCATED * F.coalesce(F.size(stays), F.lit(0))
    counted = pairs.groupBy("conv_id").agg(
        fault(2).alias("blank"), fault(3).alias("duplicate"), fault(1).alias("truncated"),
        _count(F.filter("pairs", lambda p: p.isNotNull() & ~p.isin(legal))).alias("illegal"),
        F.sum(cost).cast("long").alias("cost"),
        F.array_join(F.sort_array(F.collect_list(F.struct("chunk", letters.alias("letters"))))["letters"], "").alias("audit"),
    )
    gaps = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    return gaps.join(counted, "conv_id")


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of what is left of each conversation, as lines of ``role:text``.

    A hash needs its text in order, so one task reads a whole conversation, but
    only a batch of turns is in memory at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conv_id != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    left = turns.filter("edit <> 'D'").repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    lines = left.select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    return lines.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
