"""Token ids of whole texts with a byte-level BPE tokenizer file.

The tokenizer merges bytes inside pieces of a text (a word with the space
before it, a run of digits, signs or white space), never across them.  Pieces
recur far more often than texts, so the texts of a slice are cut with numpy
and each distinct piece goes through the tokenizer once per task.  Texts with
characters beyond Latin script go through the tokenizer whole, and so do those
that contain one of its added tokens, such as an end-of-text mark.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from tallyspark.llm.words import Texts, span_hashes

DEFAULT_FILE = "byte_bpe_50k.json"
KNOWN_PIECES = 1_000_000
# Pieces given to the tokenizer at a time: its results take far more room than their ids.
LEARNED_AT_ONCE = 1 << 12
_LETTER, _NUMBER, _SPACE, _SIGN, _OTHER_SCRIPT = range(5)


def tokenizer_file(name: str = DEFAULT_FILE) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _kind(code: int) -> int:
    if chr(code).isspace() and not 0x1C <= code <= 0x1F:
        return _SPACE
    return {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(code))[0], _SIGN)


_KINDS = np.full(0x110000, _OTHER_SCRIPT, np.uint8)
_KINDS[:0x250] = [_kind(c) for c in range(0x250)]


def piece_starts(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the tokenizer's pieces start in texts given as code points."""
    kinds = _KINDS[codes]
    n = len(codes)
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    start = edge[:n].copy()
    start[1:] |= kinds[1:] != kinds[:-1]
    # The last white space before other text stands alone, or joins it if it is a space.
    last = np.flatnonzero((kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~edge[1:n])
    start[last] = True
    start[last[codes[last] == 32] + 1] = False
    # English contractions: an apostrophe that starts a piece takes these letters along.
    mark = np.flatnonzero(start & (codes == 39))
    mark = mark[mark + 1 < n]
    mark = mark[~edge[mark + 1]]
    after = np.append(codes, [0, 0])
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        at = mark[after[mark + 1] == ord(ending[0])]
        if len(ending) == 2:
            at = at[(after[at + 2] == ord(ending[1]))]
            at = at[~edge[at + 2]]
        start[at + 1] = False
        rest = at + 1 + len(ending)
        rest = rest[rest < n]
        start[rest[kinds[rest] == _LETTER]] = True
    return np.flatnonzero(start)


class Encoder:
    """Encodes slices of texts and remembers the pieces it has met."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        # Hashes of known pieces in order, and their slots: a tenth of a dict's memory.
        self.known = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 18, np.int64)

    def _has_added(self, data: bytes) -> bool:
        return any(x in data for x in self.added)

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces, in order of their hashes; slot k holds ``ids[ends[k]:ends[k + 1]]``."""
        k = len(self.slots)
        while len(self.ends) <= k + len(pieces):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        for first in range(0, len(pieces), LEARNED_AT_ONCE):
            some = pieces[first : first + LEARNED_AT_ONCE]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))
            at = int(self.ends[k + first])
            while len(self.ids) < at + len(flat):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[at : at + len(flat)] = flat
            self.ends[k + first + 1 : k + first + 1 + len(found)] = at + np.cumsum(sizes)
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.slots = np.insert(self.slots, place, np.arange(k, k + len(pieces)))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row; text i owns ``ids[bounds[i]:bounds[i + 1]]``."""
        if not len(texts.data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        raw = texts.data.tobytes()
        codes = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        heads = np.flatnonzero((texts.data & 0xC0) != 0x80)
        bounds = np.searchsorted(heads, texts.bounds)
        if self._has_added(raw) or codes.max() >= 0x250 and (_KINDS[codes] == _OTHER_SCRIPT).any():
            return self._encode_mixed(texts, codes, bounds)
        starts = piece_starts(codes, bounds)
        spans = np.append(heads[starts], len(raw))
        hashes = span_hashes(texts.data, spans[:-1], spans[1:])
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.slots) + len(distinct) > KNOWN_PIECES:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            pieces = [raw[a:b].decode() for a, b in zip(spans[first[new]].tolist(), spans[first[new] + 1].tolist(), strict=True)]
            self._learn(distinct[new], pieces)
        slots = self.slots[np.searchsorted(self.known, distinct)]
        begin, sizes = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        sizes = sizes[which]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(begin[which] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(starts, bounds)]

    def _encode_mixed(self, texts: Texts, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts of other scripts or with added tokens whole, the rest by their pieces."""
        parts = []
        foreign = np.append(0, np.cumsum(_KINDS[codes] == _OTHER_SCRIPT))
        for i in range(len(texts)):
            data = texts.data[texts.bounds[i] : texts.bounds[i + 1]]
            raw = data.tobytes()
            if foreign[bounds[i + 1]] > foreign[bounds[i]] or self._has_added(raw):
                found = self.tokenizer.encode(raw.decode(), add_special_tokens=False)
                parts.append(np.array(found.ids, np.uint32))
            else:
                parts.append(self.encode(Texts(0, data, np.array([0, len(data)])))[0])
        return np.concatenate(parts), np.append(0, np.cumsum([len(x) for x in parts]))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This Python worker's encoder for a tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts, each followed by ``end_id``."""
    return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))
