"""Language identification with a small bidirectional recurrent network over bytes.

A gated recurrent network reads every word of a text byte by byte in both directions and
gives each position a distribution over languages; a document's distribution pools those of
all its positions.  The network is trained in numpy by backpropagation through time on a
bounded sample of labelled documents.  Words are read one by one, so a distinct word is
read once however often it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.pieces import PieceTable, text_slices
from logloom.llm.sampling import among_first

HIDDEN = 12
LONGEST = 24  # bytes read in one go; longer words are read in parts of this length
SNIPPET_CHARS = 600
UNKNOWN = "und"

Params = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _start(languages: int, rng: np.random.Generator) -> Params:
    params: Params = {"out_bias": np.zeros(languages)}
    for way in ("right", "left"):
        params[f"{way}_in"] = rng.normal(0, 0.3, (256, 3 * HIDDEN))
        params[f"{way}_state"] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN))
        params[f"{way}_out"] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, languages))
    return {k: v.astype(np.float32) for k, v in params.items()}


def _read(params: Params, way: str, words: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """States after each byte in one direction, with what backpropagation needs of them."""
    state = np.zeros((len(words), HIDDEN), np.float32)
    steps = []
    for t in range(words.shape[1]) if way == "right" else reversed(range(words.shape[1])):
        given, held = params[f"{way}_in"][words[:, t]], state @ params[f"{way}_state"]
        gates = _sigmoid(given[:, : 2 * HIDDEN] + held[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(given[:, 2 * HIDDEN :] + reset * held[:, 2 * HIDDEN :])
        before, state = state, fresh + keep * (state - fresh)
        steps.append((state, before, keep, reset, fresh, held[:, 2 * HIDDEN :]))
    return steps if way == "right" else steps[::-1]


def _log_probabilities(params: Params, right: list, left: list) -> np.ndarray:
    """Positions x words x languages."""
    scores = np.stack([r[0] @ params["right_out"] + s[0] @ params["left_out"] for r, s in zip(right, left, strict=True)])
    scores += params["out_bias"]
    scores -= scores.max(-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(-1, keepdims=True))


def _gradients(params: Params, words: np.ndarray, labels: np.ndarray) -> Params:
    """Gradient of the mean cross-entropy over all positions of words of one length."""
    passes = {way: _read(params, way, words) for way in ("right", "left")}
    wrong = np.exp(_log_probabilities(params, passes["right"], passes["left"]))
    wrong[:, np.arange(len(words)), labels] -= 1
    wrong /= words.size
    grads = {k: np.zeros_like(v) for k, v in params.items()}
    grads["out_bias"] = wrong.sum((0, 1))
    for way, steps in passes.items():
        back = np.zeros((len(words), HIDDEN), np.float32)
        for t in reversed(range(len(steps))) if way == "right" else range(len(steps)):
            state, before, keep, reset, fresh, held = steps[t]
            grads[f"{way}_out"] += state.T @ wrong[t]
            back = back + wrong[t] @ params[f"{way}_out"].T
            d_fresh = back * (1 - keep) * (1 - fresh**2)
            d_keep = back * (before - fresh) * keep * (1 - keep)
            d_reset = d_fresh * held * reset * (1 - reset)
            np.add.at(grads[f"{way}_in"], words[:, t], np.hstack([d_keep, d_reset, d_fresh]))
            d_held = np.hstack([d_keep, d_reset, d_fresh * reset])
            grads[f"{way}_state"] += before.T @ d_held
            back = back * keep + d_held @ params[f"{way}_state"].T
    return grads


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, byte matrix) of the words of each length."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        where = np.flatnonzero(lengths == length)
        joined = b"".join(words[i] for i in where)
        yield where, np.frombuffer(joined, np.uint8).reshape(len(where), length)


def _parts(piece: bytes) -> list[bytes]:
    return [piece[i : i + LONGEST] for i in range(0, len(piece), LONGEST)]


@dataclass
class LanguageModel:
    """Trained network and the languages it knows."""

    languages: list[str]
    params: Params

    def word_scores(self, pieces: list[bytes]) -> np.ndarray:
        """For each piece: summed log-probabilities by language, then its byte count."""
        if not self.languages:
            return np.zeros((len(pieces), 1), np.float32)
        parts = [part for piece in pieces for part in _parts(piece)]
        owner = np.repeat(np.arange(len(pieces)), [len(_parts(p)) for p in pieces])
        out = np.zeros((len(pieces), len(self.languages) + 1), np.float32)
        for where, words in _by_length(parts):
            for i in range(0, len(where), 4096):
                some = words[i : i + 4096]
                right, left = _read(self.params, "right", some), _read(self.params, "left", some)
                sums = _log_probabilities(self.params, right, left).sum(0)
                sized = np.hstack([sums, np.full((len(some), 1), some.shape[1])])
                np.add.at(out, owner[where[i : i + 4096]], sized)
        return out


def train(samples: list[tuple[str, str]], steps: int = 2500, batch: int = 256, seed: int = 0) -> LanguageModel:
    """Fit the network to (language, text) samples.

    Each step takes words of one length, lengths in proportion to their share of the
    samples and languages evenly.  Without samples the model knows no language."""
    languages = sorted({lang for lang, _ in samples})
    rng = np.random.default_rng(seed)
    params = _start(len(languages), rng)
    if len(languages) < 2:
        return LanguageModel(languages, params)
    words = [(part, languages.index(lang)) for lang, text in samples for w in text.encode().split() for part in _parts(w)]
    labels = np.array([label for _, label in words])
    groups = [(matrix, labels[where]) for where, matrix in _by_length([w for w, _ in words])]
    share = np.array([len(g[1]) for g in groups]) / len(words)
    weight = 1 / np.maximum(np.bincount(labels, minlength=len(languages)), 1)
    chances = [weight[g[1]] / weight[g[1]].sum() for g in groups]
    mean, spread = ({k: np.zeros_like(v) for k, v in params.items()} for _ in range(2))
    for step, g in enumerate(rng.choice(len(groups), steps, p=share), 1):
        pick = rng.choice(len(groups[g][1]), batch, p=chances[g])
        rate = 0.02 * (1 - step / (steps + 1))
        for k, grad in _gradients(params, groups[g][0][pick], groups[g][1][pick]).items():
            mean[k] += 0.1 * (grad - mean[k])
            spread[k] += 0.01 * (grad**2 - spread[k])
            params[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-7)
    return LanguageModel(languages, params)


def sample_labelled(docs: DataFrame, per_language: int = 400) -> list[tuple[str, str]]:
    """Text snippets for training, from at most `per_language` documents of each language.

    Documents are drawn by a hash of their id; a snippet starts at a random place.  Their numbers
    are counted first (one for each language the model will know), so that only about as many
    as are wanted are compared with each other, however many speak one language."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    draw = F.xxhash64(F.col("doc_id"), F.lit(9))
    start = F.pmod(draw, F.greatest(F.length("text") - SNIPPET_CHARS, F.lit(0)) + 1).cast("int") + 1
    drawn = known.select("lang", F.substring(F.col("text"), start, F.lit(SNIPPET_CHARS)).alias("snippet"), draw.alias("draw"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return []
    # Eight standard deviations more than wanted, so that there are never too few.
    enough = per_language + 8 * per_language**0.5 + 64
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, enough / n))])
    drawn = drawn.where(among_first(F.col("draw"), shares[F.col("lang")]))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "snippet"))
    rows = drawn.withColumn("rank", first).where(F.col("rank") <= per_language).collect()
    return sorted((r["lang"], r["snippet"]) for r in rows)


def _has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode()))


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score) of a text: the most likely language and its pooled probability.

    The whole text is read.  Null texts and texts without a letter are `und` with score 0,
    and so is everything if the model knows no language."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PieceTable(model.word_scores)
        for texts in batches:
            langs: list[str] = []
            scores: list[float] = []
            for some in text_slices(texts):
                rows, ends = table.look_up(some)
                sums = np.zeros((len(some), len(model.languages) + 1))
                np.add.at(sums, np.repeat(np.arange(len(some)), np.diff(ends, prepend=0)), table.rows[rows])
                mean = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
                pooled = np.exp(mean) / np.exp(mean).sum(1, keepdims=True)
                for text, chances in zip(some, pooled, strict=True):
                    known = len(chances) > 0 and _has_letter(text)
                    langs.append(model.languages[int(chances.argmax())] if known else UNKNOWN)
                    scores.append(float(chances.max()) if known else 0.0)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Spark repeats a deterministic function below a filter on its result: every text would be
    # read twice, by two workers.
    return F.arrow_udf(run, "struct<lang:string,score:double>").asNondeterministic()(text.cast("binary"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with `lang_pred` and `score` (see `language_of`); columns of these names are
    replaced, all others stay as they are."""
    found = docs.withColumn("_found", language_of(F.col("text"), model))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")
