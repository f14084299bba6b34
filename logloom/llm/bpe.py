"""Byte-pair encoding by a tokenization automaton, and its inverse.

The merges of a vocabulary are compiled, in order, into a deterministic automaton whose
arcs are labelled with tokens and whose paths are exactly the token sequences that
byte-pair encoding produces.  A word is encoded by the one path that spells it, so merges
are never replayed; a token sequence is decoded by joining the labels of its arcs.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm.pieces import small_batches

CACHED_WORDS = 200_000
NEVER = 1 << 30
HEAD = 3  # labels are looked up by the lengths that occur after their first characters
SHORT = tuple(range(HEAD - 1, 0, -1))


class TokenAutomaton:
    """Deterministic automaton over tokens, built from merges.

    All arcs with one label lead to one state, so a state is named by the label that enters
    it.  Merging (u, v) into w applies one gadget: the state behind u loses its arc v, every
    state that still has an arc u gets an arc w, and the state behind w starts as a copy of
    the state behind v.  Gadgets are stored as they are applied (`_cut`, `_parts`); the
    arcs they leave are worked out on first use and kept in the transition table."""

    def __init__(self, symbols: Iterable[str], merges: Iterable[tuple[str, str]], word_end: str):
        self.word_end = word_end
        self._made = dict.fromkeys(symbols, 0)  # label -> number of the gadget that made it
        self._parts: dict[str, tuple[str, str]] = {}
        self._cut: dict[tuple[str, str], int] = {}
        self._arcs: dict[tuple[str, str], bool] = {}
        for number, (left, right) in enumerate(merges, 1):
            self._cut.setdefault((left, right), number)
            if left + right not in self._made:
                self._made[left + right] = number
                self._parts[left + right] = (left, right)
        lengths: dict[str, set[int]] = {}
        for label in self._made:
            if len(label) >= HEAD:
                lengths.setdefault(label[:HEAD], set(range(1, HEAD))).add(len(label))
        self._lengths = {head: sorted(found, reverse=True) for head, found in lengths.items()}

    def _lost(self, state: str, label: str, after: int, until: int) -> bool:
        """Whether a gadget after `after`, up to `until`, took `label` from `state`."""
        while True:
            if after < self._cut.get((state, label), NEVER) <= until:
                return True
            if state not in self._parts:
                return False
            until = min(until, self._made[state] - 1)  # before that, the state it was copied from
            state = self._parts[state][1]

    def _has_arc(self, state: str, label: str, until: int) -> bool:
        """Whether `state` has an arc `label` once the first `until` gadgets are applied."""
        while True:
            made = self._made[label]
            if self._lost(state, label, made, until):
                return False
            if not made:
                return True
            while self._made[state] > made:  # the arc came with the copied state
                state = self._parts[state][1]
            label, until = self._parts[label][0], made

    def arc(self, state: str, label: str) -> bool:
        """Whether the state behind `state` has an arc `label`."""
        known = self._arcs.get((state, label))
        if known is None:
            if len(self._arcs) >= CACHED_WORDS:
                self._arcs.clear()
            known = self._arcs[state, label] = self._has_arc(state, label, NEVER - 1)
        return known

    def path(self, word: str) -> list[str]:
        """Labels of the path that spells `word`, which ends with the word-end mark."""
        made, arcs, lengths, end = self._made, self._arcs, self._lengths, len(word)
        last = end - len(self.word_end)  # the last symbol carries the mark
        path: list[str] = []
        start, longest, dead = 0, end, set()
        while start < end:
            state = path[-1] if path else None
            for length in lengths.get(word[start : start + HEAD], SHORT):
                stop = start + length
                if length > longest or stop > end or last <= stop < end or stop in dead:
                    continue
                label = word[start:stop]
                if label in made and (state is None or (arcs.get((state, label)) or self.arc(state, label))):
                    path.append(label)
                    start, longest = stop, end
                    break
            else:
                if not path:
                    raise ValueError(f"no path spells {word!r}")
                dead.add(start)  # a prefix has one path only, so no other way leads through here
                longest = len(path[-1]) - 1
                start -= len(path.pop())
        return path


class BpeCodec:
    """Encoder and decoder for a `tokenizer.json` with a word-end mark and byte-level words.

    The file's normaliser and word splitter are used as they are.  Special tokens that occur
    in a text are recognised; truncation, padding and added tokens are not applied."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        self._ids: dict[str, int] = model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ", 1)) for m in model["merges"]]
        parts = {left + right for left, right in merges}
        symbols = [t for t in self._ids if t not in parts]
        self._automaton = TokenAutomaton(symbols, merges, model["end_of_word_suffix"])
        self._special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._cut_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        splitter = Tokenizer.from_str(definition)
        self._normalize = splitter.normalizer.normalize_str
        self._split = splitter.pre_tokenizer.pre_tokenize_str
        labels = self._ids | self._special
        self.labels = np.empty(max(labels.values(), default=-1) + 1, dtype=object)
        for label, id_ in labels.items():
            self.labels[id_] = label
        self._known: dict[bytes, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _encode_piece(self, text: str) -> bytes:
        ids = []
        for word, _ in self._split(self._normalize(text)):
            found = self._words.get(word)
            if found is None:
                if len(self._words) >= CACHED_WORDS:
                    self._words.clear()
                path = self._automaton.path(word + self._automaton.word_end)
                found = self._words[word] = array("i", [self._ids[label] for label in path]).tobytes()
            ids.append(found)
        return b"".join(ids)

    def _encode_new(self, piece: bytes) -> bytes:
        text = piece.decode()
        if not self._cut_special or "<" not in text:
            return self._encode_piece(text)
        parts = self._cut_special.split(text)
        return b"".join(array("i", [self._special[p]]).tobytes() if p in self._special else self._encode_piece(p) for p in parts)

    def encode(self, text: bytes) -> bytes:
        """Token ids of a UTF-8 text, as packed 32-bit integers.

        No word reaches across ASCII white space, so pieces between it are encoded alone and
        frequent ones once."""
        known, out = self._known, []
        for piece in text.split():
            ids = known.get(piece)
            if ids is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = self._encode_new(piece)
                if len(piece) < 64:
                    known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """Labels of the tokens, joined by spaces."""
        return " ".join(self.labels[ids].tolist())



class _Shared:
    """A tokenizer definition (a few MB) on its way to the workers."""

    def __init__(self, spark: SparkSession, definition: str):
        self.text = spark.sparkContext.broadcast(definition)
        self.key = hash(definition)


_codecs: dict[int, BpeCodec] = {}


def _codec(shared: _Shared) -> BpeCodec:
    """The codec of a shared definition, compiled once in each worker process."""
    if shared.key not in _codecs:
        _codecs.clear()
        _codecs[shared.key] = BpeCodec(shared.text.value)
    return _codecs[shared.key]


def read_definition(path: str) -> str:
    """Text of a tokenizer file that lies beside the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, definition: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """`docs` with the token ids of each whole text in `out` (array<int>).

    Null and empty texts have no tokens.  A column called `out` is replaced.  `definition`
    is the content of a tokenizer file (see `BpeCodec`)."""
    shared = _Shared(docs.sparkSession, definition)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared)
        for texts in small_batches(batches):
            coded = [codec.encode(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts]
            ends = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(coded), dtype=np.int32)))

    return docs.withColumn(out, F.arrow_udf(run, "array<int>")(F.col(text).cast("binary")))


def decode(docs: DataFrame, definition: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """`docs` with the text that the token ids stand for in `out`; null ids give an empty text."""
    shared = _Shared(docs.sparkSession, definition)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared)
        for lists in small_batches(batches):
            flat, lengths = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().fill_null(0)
            ends = np.cumsum([0, *lengths.to_pylist()])
            yield pa.array([codec.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())

    return docs.withColumn(out, F.arrow_udf(run, "string")(F.col(ids)))


def joined_ids(ids: Column) -> Column:
    """Decimal token ids joined by one space."""
    return F.concat_ws(" ", ids.cast("array<string>"))
