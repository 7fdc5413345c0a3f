"""Quality rules on repetition inside a document, by suffix arrays.

The word suffixes of each text are sorted; the common prefix of neighbours
gives every maximal repeated run of words.  The runs' spans are merged, and a
document fails if they cover too much of it or if one run is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.suffixes import common_prefixes, rank_levels, suffix_array
from tallyspark.llm.words import WHITE_SPACE, Texts, Words, split_words, text_slices

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_long_repeat_words", "longest_repeat"]


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags))[bounds])


def repeat_lengths(words: Words) -> np.ndarray:
    """For each word, the longest run from it on that its text holds twice."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    if not len(text):
        return np.zeros(0, np.int64)
    _, symbol = np.unique(words.hashes, return_inverse=True)
    # Texts have symbols of their own, so no run goes beyond its text.
    levels = rank_levels(text * len(text) + symbol)
    order = suffix_array(levels)
    shared = np.concatenate([[0], common_prefixes(levels, order[:-1], order[1:]), [0]])
    longest = np.empty(len(order), np.int64)
    longest[order] = np.maximum(shared[:-1], shared[1:])
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Whether each word lies in a repeated run of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + longest[starts], 1)
    return np.cumsum(change[:-1]) > 0


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Per text, its lines with a word that equal an earlier line."""
    lines = split_words(texts, np.arange(256) == 10, lower=False)
    blank = np.append(0, np.cumsum(~WHITE_SPACE[texts.data]))
    worded = blank[lines.ends] > blank[lines.starts]
    text = np.repeat(np.arange(len(texts)), np.diff(lines.bounds))[worded]
    hashes = lines.hashes[worded]
    order = np.lexsort((hashes, text))
    again = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order][1:][again], minlength=len(texts))


def repetition_measures(docs: DataFrame, long_run: int = 10) -> DataFrame:
    """Word, symbol, line and repetition counts of each whole text.

    ``n_repeat_words`` are the words in runs of three or more that occur twice
    in the text, ``n_long_repeat_words`` those in runs of ``long_run`` or more,
    ``longest_repeat`` is the longest such run.  All are 0 for null texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = split_words(texts, WHITE_SPACE, lower=False)
                longest = repeat_lengths(words)
                top = np.append(longest, 0)
                tops = np.maximum.reduceat(top, words.bounds[:-1]) * (np.diff(words.bounds) > 0)
                heads = (texts.data & 0xC0) != 0x80
                columns = [
                    np.diff(words.bounds),
                    _per_text(heads & ~WHITE_SPACE[texts.data], texts.bounds),
                    _per_text(SYMBOLS[texts.data], texts.bounds),
                    _repeated_lines(texts),
                    _per_text(covered(longest, 3), words.bounds),
                    _per_text(covered(longest, long_run), words.bounds),
                    tops,
                ]
                ids = batch.column(0).slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(x.astype(np.int64)) for x in columns)], ["doc_id", *MEASURES]
                )

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in MEASURES)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def repetition_rules(docs: DataFrame, max_covered: int = 20, max_repeat: int = 40) -> DataFrame:
    """The measures of each document and whether it passes.

    ``base_failed``: fewer than 50 words, or over half of them repeated.
    ``kept``: not so, no more than ``max_covered`` per cent of the words in long
    repeated runs, and no repeated run of more than ``max_repeat`` words.  Null
    and empty texts fail.  Repeated rows are judged alike, each on its own.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    passes = (100 * F.col("n_long_repeat_words") <= max_covered * F.col("n_words")) & (
        F.col("longest_repeat") <= max_repeat
    )
    return repetition_measures(docs).withColumns({"base_failed": failed, "kept": ~failed & passes})
