"""Secrets in text, by fixed patterns and a linear-chain conditional random field.

The patterns find assignments to telling names, access keys and long hexadecimal strings.
The field tags every token as the beginning, the inside or the outside of a secret from
its shape, its neighbours and its file, decoded by the Viterbi algorithm.  It learns from
what the patterns find in a bounded sample, seeing mostly the shape of the values, and so
recognises similar values that no pattern covers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.pieces import PieceTable, text_slices
from logloom.llm.sampling import among_first

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
_NAME = re.compile(rb"password|passwd|secret|token|api_?key|akia")
_DIGIT = re.compile(rb"[0-9]")
_HINT = re.compile(rb"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{24}")

# Where a pattern matches, for expressions of Spark.
_MATCH = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
)
PASSAGE_CHARS = 4000

OUT, BEGIN, INSIDE = range(3)
SHAPES, WORDS, FILES = 1 << 11, 1 << 11, 8
WINDOW = 24

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of the fixed patterns, by start and then kind."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


_CLASSES = bytes(
    ord("a") if 97 <= c <= 122 or c >= 128 else ord("A") if 65 <= c <= 90 else ord("0") if 48 <= c <= 57 else ord("-") for c in range(256)
)
_CLASSES_BY_LINE = _CLASSES[:10] + b"\n" + _CLASSES[11:]
_RUNS = re.compile(rb"(.)\1*", re.S)


def _shape_features(shape: bytes) -> tuple[int, int, int]:
    """Shape with run lengths left out, size with the number of class changes, and share of
    digits with size."""
    runs = _RUNS.findall(shape)
    size, digits = min(len(shape) // 4, 15), shape.count(b"0")
    return (
        zlib.crc32(b"".join(runs[:6])) % SHAPES,
        SHAPES + size * 16 + min(len(runs), 15),
        SHAPES + 256 + size * 16 + 15 * digits // max(len(shape), 1),
    )


def _word_feature(lowered: bytes) -> int:
    """The word itself, for its neighbours."""
    return zlib.crc32(lowered.strip(b".,;:!?\"'()*#$%&")) % WORDS


def _features(piece: bytes) -> tuple[int, int, int, int]:
    return *_shape_features(piece.translate(_CLASSES)), _word_feature(piece.lower())


OWN = SHAPES + 512


@dataclass
class SecretTagger:
    """Weights of the field: a token's own features, its neighbours' words, the kind of
    file, and label transitions."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    file: np.ndarray
    moves: np.ndarray

    def describe(self, pieces: list[bytes]) -> np.ndarray:
        """For each token: its own scores, its parts of the next and the previous token's
        scores, whether it holds a digit, and whether a pattern may match.

        Tokens hold no line ends, so all are translated as lines of one text.  Few shapes cover
        most tokens, and each shape is scored once."""
        out = np.zeros((len(pieces), 11), np.float32)
        if pieces:
            text = b"\n".join(pieces)
            lowered = text.lower()
            shapes = text.translate(_CLASSES_BY_LINE).split(b"\n")
            numbers = {shape: i for i, shape in enumerate(set(shapes))}
            shape = np.fromiter(map(numbers.__getitem__, shapes), np.int64, len(shapes))
            word = np.fromiter(map(_word_feature, lowered.split(b"\n")), np.int64, len(shapes))
            out[:, :3] = self.own[np.array([_shape_features(s) for s in numbers])].sum(1)[shape]
            out[:, 3:6], out[:, 6:9] = self.before[word], self.after[word]
            out[:, 9] = np.array([b"0" in s for s in numbers])[shape]
            sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
            named = np.searchsorted(np.cumsum(sizes + 1), [m.start() for m in _NAME.finditer(lowered)], side="right")
            for i in {*named.tolist(), *np.flatnonzero(sizes >= 24).tolist()}:
                out[i, 10] = _HINT.search(pieces[i]) is not None
        return out

    def tag(self, rows: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
        """(first, last) token of every secret among described tokens; texts begin at `starts`.

        A token whose lead for `OUT` exceeds what transitions can make up is outside on the
        best path, so paths are searched only between such tokens."""
        if not len(rows):
            return []
        scores = rows[:, :3].copy()
        inner = np.ones(len(rows), bool)
        inner[starts[starts < len(rows)]] = False
        scores[inner] += rows[np.flatnonzero(inner) - 1, 3:6]
        scores[np.flatnonzero(inner) - 1] += rows[inner, 6:9]
        text = np.cumsum(~inner) - 1
        scores += self.file[file_kinds(rows[:, 9], text)[text]]
        at = np.flatnonzero(scores[:, OUT] - np.maximum(scores[:, BEGIN], scores[:, INSIDE]) <= 2 * np.ptp(self.moves))
        if not len(at):
            return []
        first = np.append(True, (np.diff(at) > 1) | ~inner[at[1:]])
        labels = self._best(scores[at], np.flatnonzero(first))
        goes_on = ~first & (labels == INSIDE) & (np.roll(labels, 1) != OUT)
        tagged = np.flatnonzero(labels != OUT)
        begins = np.flatnonzero(~goes_on[tagged])
        ends = np.append(begins[1:], len(tagged)) - 1
        return list(zip(at[tagged[begins]].tolist(), at[tagged[ends]].tolist(), strict=True)) if len(tagged) else []

    def _best(self, scores: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Labels on the best path of every run of tokens; runs begin at `starts`.

        All runs take each step together, longest first, so those that have ended are last."""
        sizes = np.diff(starts, append=len(scores))
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        going = np.searchsorted(-sizes, -np.arange(sizes[0]))  # runs with a token at each step
        total, back = self.moves[OUT] + scores[starts], []
        for step, n in enumerate(going[1:], 1):
            ways = total[:n, :, None] + self.moves
            back.append(ways.argmax(1))
            total[:n] = ways.max(1) + scores[starts[:n] + step]
        label = (total + self.moves[:, OUT]).argmax(1)
        labels = np.empty(len(scores), np.int64)
        labels[starts + sizes - 1] = label
        for step in range(len(back), 0, -1):
            n = going[step]
            label[:n] = back[step - 1][np.arange(n), label[:n]]
            labels[starts[:n] + step - 1] = label[:n]
        return labels


def file_kinds(digits: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Kind of each text by its share of tokens with digits and by its length."""
    size = np.bincount(text)
    share = np.bincount(text, digits) / np.maximum(size, 1)
    return np.searchsorted([0.01, 0.05, 0.25], share) + 4 * (size > 100)


def _posteriors(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities (windows x tokens x 3) and expected transition counts."""
    windows, size, _ = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, size):
        ahead[:, t] = scores[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1)
    for t in range(size - 2, -1, -1):
        behind[:, t] = np.logaddexp.reduce(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)
    pairs = ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :]
    return np.exp(ahead + behind - total[:, None, None]), np.exp(pairs - total[:, None, None, None]).sum((0, 1))


def _windows(texts: list[str], rng: np.random.Generator) -> Iterator[tuple[list[bytes], list[int], int]]:
    """Token windows around every pattern match and one at random from every text."""
    for text in texts:
        tokens = list(TOKEN.finditer(text))
        if not tokens:
            continue
        ends, labels = np.array([t.end() for t in tokens]), np.zeros(len(tokens), int)
        pieces = [t[0].encode() for t in tokens]
        centres = [int(rng.integers(len(tokens)))]
        for _, start, end in pattern_spans(text):
            first, last = np.searchsorted(ends, [start + 1, end])
            if not labels[first]:
                labels[first : last + 1] = INSIDE
                labels[first] = BEGIN
                centres.append(int(first))
        digits = np.array([_DIGIT.search(p) is not None for p in pieces], float)
        kind = int(file_kinds(digits, np.zeros(len(tokens), int))[0])
        for centre in centres:
            at = max(0, centre - WINDOW // 2)
            some, marks = pieces[at : at + WINDOW], labels[at : at + WINDOW].tolist()
            yield some + [b""] * (WINDOW - len(some)), marks + [OUT] * (WINDOW - len(marks)), kind


def train(texts: list[str], steps: int = 120, seed: int = 0) -> SecretTagger:
    """Fit the field to what the patterns find in `texts`; neighbouring words are hidden half
    of the time, so that shape alone can decide."""
    rng = np.random.default_rng(seed)
    model = SecretTagger(*(np.zeros((n, 3)) for n in (OWN, WORDS, WORDS, FILES, 3)))
    model.own[:, OUT] = 0.5
    windows = list(_windows(texts, rng))
    if not windows:
        return model
    ids = np.array([[_features(p) for p in w[0]] for w in windows])
    truth, kinds = np.eye(3)[[w[1] for w in windows]], np.array([w[2] for w in windows])
    seen = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    weights = [model.own, model.before, model.after, model.file, model.moves]
    squares = [np.full_like(w, 1e-8) for w in weights]
    for _ in range(steps):
        shown = rng.random(len(windows)) < 0.5
        scores = model.own[ids[:, :, :3]].sum(2) + model.file[kinds][:, None]
        scores[shown, 1:] += model.before[ids[shown, :-1, 3]]
        scores[shown, :-1] += model.after[ids[shown, 1:, 3]]
        chances, moved = _posteriors(scores, model.moves)
        wrong = chances - truth
        grads = [np.zeros_like(w) for w in weights]
        for f in range(3):
            np.add.at(grads[0], ids[:, :, f], wrong)
        np.add.at(grads[1], ids[shown, :-1, 3], wrong[shown, 1:])
        np.add.at(grads[2], ids[shown, 1:, 3], wrong[shown, :-1])
        np.add.at(grads[3], kinds, wrong.sum(1))
        grads[4] = moved - seen
        for w, g, s in zip(weights, grads, squares, strict=True):
            g += 0.05 * w
            s += g**2
            w -= 0.3 * g / np.sqrt(s)
    return model


def sample_texts(docs: DataFrame, anywhere: int = 4000, matching: int = 1000) -> list[str]:
    """Passages to learn from: about so many that begin anywhere in a text, and so many around a
    pattern match, however rare texts with a match are.

    Texts are drawn by a hash of their id and content, and passages have a bounded length, so
    the sample is small whatever the texts are."""
    draw = F.xxhash64("doc_id", "text", F.lit(6))
    match = F.regexp_instr("text", F.lit(_MATCH))
    texts = docs.where(F.col("text").isNotNull()).select("text", draw.alias("draw"), match.alias("match"))
    count = texts.agg(F.count(F.lit(1)).alias("all"), F.count_if(F.col("match") > 0).alias("matching")).first()
    random_start = F.pmod("draw", F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1).cast("int") + 1
    found = F.greatest(F.col("match") - PASSAGE_CHARS // 2, F.lit(1))
    kinds = [(F.lit(True), anywhere / max(count["all"], 1), random_start), (F.col("match") > 0, matching / max(count["matching"], 1), found)]
    passages: list[str] = []
    for wanted, share, start in kinds:
        # The draw comes first: patterns are then matched in few texts only.
        drawn = texts.where(among_first(F.col("draw"), min(1.0, share)) & wanted)
        passages += [r[0] for r in drawn.select(F.substring(F.col("text"), start, F.lit(PASSAGE_CHARS))).collect()]
    return sorted(passages)


def _tagged(text: str, tokens: list[tuple[int, int]], fixed: list[Span]) -> list[Span]:
    """Spans of tagged tokens that no pattern span touches, without punctuation around them."""
    matches = list(islice(TOKEN.finditer(text), tokens[-1][1] + 1))
    spans = []
    for first, last in tokens:
        start, end = matches[first].start(), matches[last].end()
        value = text[start:end]
        start += len(value) - len(value.lstrip("\"'(*#$%&"))
        end -= len(value) - len(value.rstrip(".,;:!?\"')*#$%&"))
        if start < end and all(end <= a or b <= start for _, a, b in fixed):
            spans.append(("tagged", start, end))
    return spans


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_SPANS_TYPE = "array<struct<kind:string,start:long,end:long>>"


def _found(texts: list[bytes], table: PieceTable, model: SecretTagger) -> Iterator[list[Span]]:
    """Secrets of each text, by start and then kind."""
    numbers, ends = table.look_up(texts)
    rows = table.rows[numbers]
    starts = np.concatenate([[0], ends[:-1]])
    tagged: dict[int, list[tuple[int, int]]] = {}
    for first, last in model.tag(rows, starts):
        owner = int(np.searchsorted(ends, first, side="right"))
        tagged.setdefault(owner, []).append((first - int(starts[owner]), last - int(starts[owner])))
    hinted = set(np.searchsorted(ends, np.flatnonzero(rows[:, 10]), side="right").tolist())
    for i, raw in enumerate(texts):
        spans: list[Span] = []
        if i in hinted or i in tagged:
            text = raw.decode()
            spans = pattern_spans(text) if i in hinted else []
            spans += _tagged(text, tagged[i], spans) if i in tagged else []
            spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
        yield spans


def _as_rows(found: list[list[Span]]) -> pa.Array:
    return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found], _SPANS)


def secret_spans(text: Column, model: SecretTagger) -> Column:
    """Secrets of a whole text: array of (kind, start, end) in code points, end exclusive, by
    start and then kind.  Null and empty texts have none."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PieceTable(model.describe)
        for texts in batches:
            yield _as_rows([spans for some in text_slices(texts) for spans in _found(some, table, model)])

    return F.arrow_udf(run, _SPANS_TYPE)(text.cast("binary"))


def _redacted(text: str, spans: list[tuple[int, int]], mark: str) -> str:
    parts, at = [], 0
    for start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _spans_and_redacted(text: Column, model: SecretTagger, mark: str) -> Column:
    """Struct of `secrets` (see `secret_spans`) and `text` (see `redacted`)."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PieceTable(model.describe)
        for texts in batches:
            found: list[list[Span]] = []
            clean: list[bytes | None] = []
            for some in text_slices(texts):
                for raw, spans in zip(some, _found(some, table, model), strict=True):
                    found.append(spans)
                    clean.append(_redacted(raw.decode(), [s[1:] for s in spans], mark).encode() if spans else raw)
            clean = [t if known else None for t, known in zip(clean, texts.is_valid().to_pylist(), strict=True)]
            yield pa.StructArray.from_arrays([_as_rows(found), pa.array(clean, pa.string())], ["secrets", "text"])

    return F.arrow_udf(run, f"struct<secrets:{_SPANS_TYPE},text:string>")(text.cast("binary"))


def find_secrets(docs: DataFrame, model: SecretTagger, mark: str | None = None) -> DataFrame:
    """`docs` with the secrets of each text in `secrets` (see `secret_spans`); a column of
    that name is replaced.

    With a `mark`, `text` is also `redacted`.  One Python worker does both, where a second
    function over the result would hold the texts in another."""
    if mark is None:
        return docs.withColumn("secrets", secret_spans(F.col("text"), model))
    found = docs.withColumn("_found", _spans_and_redacted(F.col("text"), model, mark))
    return found.withColumns({"secrets": F.col("_found.secrets"), "text": F.col("_found.text")}).drop("_found")


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by `mark`; overlapping ones give one mark."""

    def run(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array([_redacted(t, [(s["start"], s["end"]) for s in found], mark) if t is not None and found else t for t, found in rows], pa.string())

    return F.arrow_udf(run, "string")(text, secrets)


def spans_text(secrets: Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
