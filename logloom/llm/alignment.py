"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers run over whole texts.  Where both have a token that begins with a space, the
ends before it are shared anchors: checked byte by byte, they cut a document into windows of
about a word.  How the tokens of a window line up depends on its token ids alone, so it is
worked out once for each pair of id tuples and looked up from then on.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logloom.functions.storage import SharedTables
from logloom.llm.pieces import sending_small_batches, small_batches

KNOWN_WINDOWS = 400_000  # windows remembered by a worker before it starts afresh
COMMON_LINKS = 1 << 16  # links that are looked up in a table sent to all workers
ID_BITS = 16
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""  # the byte-level tokenizer's words


def _byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones stand for
    themselves, the others for code points from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Tokens:
    """Lengths of a vocabulary's tokens in bytes, and which of them begin with a space."""

    def __init__(self, texts: list[bytes]):
        if len(texts) > 1 << ID_BITS:
            raise ValueError(f"vocabularies may hold {1 << ID_BITS} tokens")
        self.texts = texts
        self.lengths = np.array([len(t) for t in texts])
        self.marked = np.array([t.startswith(b" ") for t in texts])

    def spell(self, ids: list[int], text: bytes) -> bool:
        """Whether the tokens joined are `text`."""
        return b"".join(map(self.texts.__getitem__, ids)) == text


class TokenAligner:
    """Aligns the tokens of a byte-level BPE vocabulary (`definition`, the text of its JSON file)
    with those of a piece model (`model`, the file's bytes), which begins texts with a space."""

    def __init__(self, definition: str, model: bytes):
        alphabet, vocabulary = _byte_alphabet(), json.loads(definition)["model"]
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in vocabulary["merges"]]
        if any(vocabulary["vocab"][token] != len(alphabet) + i for i, token in enumerate(merged)):
            raise ValueError("token ids must follow the order of merges")
        ranks = {bytes(alphabet[c] for c in token): i for token, i in vocabulary["vocab"].items()}
        self._a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_proto=model)
        self._a_tokens = _Tokens(sorted(ranks, key=ranks.__getitem__))
        self._b_tokens = _Tokens([self._piece(i) for i in range(self._b.get_piece_size())])
        self._a_length, self._b_length = self._a_tokens.lengths.tolist(), self._b_tokens.lengths.tolist()
        self._name = [str(i) for i in range(max(len(self._a_length), len(self._b_length)))]
        self._windows: dict[bytes, tuple[str, bytes]] = {}

    def _piece(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self._b.is_byte(i) else piece.replace("\u2581", " ").encode()

    def _align_window(self, a: list[int], b: list[int]) -> tuple[str, bytes]:
        """Groups of a window as text, and its links.

        A group ends where tokens of both sides end; all its tokens are linked."""
        a_length, b_length, name = self._a_length, self._b_length, self._name
        groups, links = [], []
        i = j = i1 = j1 = a_end = b_end = 0
        while i < len(a):
            a_end += a_length[a[i]]
            i += 1
            while b_end < a_end:
                b_end += b_length[b[j]]
                j += 1
            if a_end == b_end:
                if i - i1 == j - j1 == 1:
                    groups.append(f"{name[a[i1]]}|{name[b[j1]]}")
                    links.append(a[i1] << ID_BITS | b[j1])
                else:
                    left, right = a[i1:i], b[j1:j]
                    groups.append(",".join([name[x] for x in left]) + "|" + ",".join([name[y] for y in right]))
                    links += [x << ID_BITS | y for x in left for y in right]
                i1, j1 = i, j
        return ";".join(groups), array("I", links).tobytes()

    def align(self, text: str) -> tuple[int, int, int, str, np.ndarray]:
        """Numbers of tokens on both sides and of groups, the groups, and a code for each link."""
        nothing = 0, 0, 0, "", np.empty(0, np.uint32)
        if not text:
            return nothing
        spaced = " " + text
        whole = spaced.encode()
        a_ids, b_ids = self._a.encode_ordinary(spaced), self._b.encode(text, num_threads=1)
        if not self._b_tokens.spell(b_ids, whole):  # byte-level tokens always do
            return nothing
        a, b = np.array(a_ids, np.uint16), np.array(b_ids, np.uint16)
        a_ends, b_ends = np.cumsum(self._a_tokens.lengths[a]), np.cumsum(self._b_tokens.lengths[b])
        in_a, in_both = np.zeros(len(whole) + 1, bool), np.zeros(len(whole) + 1, bool)
        in_a[a_ends] = True
        shared = b_ends[in_a[b_ends]]
        in_both[shared] = True
        # A window ends at a shared end if the next tokens of both sides begin with a space.
        a_cut, b_cut = self._cuts(self._a_tokens, a, a_ends, in_both), self._cuts(self._b_tokens, b, b_ends, in_both)
        windows = self._look_up(a_ids, b_ids, a, b, a_cut, b_cut)
        texts, links = zip(*windows, strict=True)
        return len(a), len(b), len(shared), ";".join(texts), np.frombuffer(b"".join(links), np.uint32)

    @staticmethod
    def _cuts(tokens: _Tokens, ids: np.ndarray, ends: np.ndarray, in_both: np.ndarray) -> np.ndarray:
        """Numbers of tokens up to each shared end before a token that begins with a space, and up
        to the text's end.  Both sides cut alike, as the byte after a shared end is the same."""
        return np.append(np.flatnonzero(in_both[ends[:-1]] & tokens.marked[ids[1:]]) + 1, len(ids))

    def _look_up(self, a_ids: list[int], b_ids: list[int], a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> list[tuple[str, bytes]]:
        """The alignments of all windows, which end at the cuts."""
        known = self._windows
        if len(known) > KNOWN_WINDOWS:
            known.clear()
        # Every window's ids in one row: its length on the first side, then both sides' tokens.
        count = np.arange(len(a_cut))
        a_size, b_size = np.diff(a_cut, prepend=0), np.diff(b_cut, prepend=0)
        row = np.empty(len(a) + len(b) + len(count), np.uint32)
        ends = a_cut + b_cut + count + 1
        row[ends - a_size - b_size - 1] = a_size
        row[np.arange(len(a)) + np.repeat(b_cut - b_size + count + 1, a_size)] = a
        row[np.arange(len(b)) + np.repeat(a_cut + count + 1, b_size)] = b
        cuts = (ends * row.itemsize).tolist()
        ids = list(map(row.tobytes().__getitem__, map(slice, [0, *cuts], cuts)))
        found = list(map(known.get, ids))
        if None in found:
            a_cuts, b_cuts = [0, *a_cut.tolist()], [0, *b_cut.tolist()]
            for i, window in enumerate(found):
                if window is None:
                    known[ids[i]] = found[i] = self._align_window(a_ids[a_cuts[i] : a_cuts[i + 1]], b_ids[b_cuts[i] : b_cuts[i + 1]])
        return found


_aligners: dict[int, TokenAligner] = {}


def align_tokens(docs: DataFrame, definition: str, model: bytes, text: str = "text", out: str = "alignment") -> DataFrame:
    """`docs` with the alignment of each whole text in `out` (see `TokenAligner`): `n_a`, `n_b`,
    `n_groups`, `n_links`, `groups` and `links`.

    `groups` lists the ids of both sides, as in `a1,a2|b1;a3|b2,b3`.  `links` holds each distinct
    pair of linked ids once, as `(a << 16) + b` in 32 bits, with the number of its occurrences.
    Special tokens inside texts are plain text.  Null and empty texts, and texts that the tokens
    of one side do not spell, have no tokens: zeros, an empty text and no links.  A column called
    `out` is replaced."""
    shared, key = docs.sparkSession.sparkContext.broadcast((definition, model)), hash((definition, model))
    link = pa.struct([("link", pa.int32()), ("times", pa.int32())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if key not in _aligners:
            _aligners.clear()
            _aligners[key] = TokenAligner(*shared.value)
        for texts in small_batches(batches):
            found = [_aligners[key].align(t) for t in texts.to_pylist()]
            counted = [np.unique(f[4], return_counts=True) for f in found]
            ends = np.cumsum([0, *(len(c) for c, _ in counted)], dtype=np.int32)
            codes = np.concatenate([np.empty(0, np.uint32), *(c for c, _ in counted)]).view(np.int32)
            times = np.concatenate([np.empty(0, np.int32), *(n for _, n in counted)]).astype(np.int32)
            links = pa.StructArray.from_arrays([pa.array(codes), pa.array(times)], fields=list(link))
            numbers = [pa.array(column, pa.int64()) for column in [*([f[i] for f in found] for i in range(3)), [len(f[4]) for f in found]]]
            columns = [*numbers, pa.array([f[3] for f in found], pa.string()), pa.ListArray.from_arrays(pa.array(ends), links)]
            yield pa.StructArray.from_arrays(columns, names=["n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    returns = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<link:int,times:int>>"
    return docs.withColumn(out, F.arrow_udf(run, f"struct<{returns}>")(F.col(text)))


def weigh_links(aligned: DataFrame, links: str = "links") -> DataFrame:
    """`aligned` with its column of links replaced by sums over them: `n_best` and `count_sum`.

    A link counts as often as there are rows that hold it; it is best if no other link of its
    first id counts more.  The commonest links, a fixed number of them, are looked up in a table
    sent to all workers; only the others are shuffled, so none piles up in one task."""
    tables = SharedTables(aligned.sparkSession, "aligned")
    others = [c for c in aligned.columns if c not in (links, "n_best", "count_sum")]
    row = F.struct(*[F.col(f"`{c}`") for c in others]).alias("row")
    with sending_small_batches(aligned.sparkSession):
        stored = tables.save(aligned.select(F.monotonically_increasing_id().alias("key"), row, F.col(links).alias("links")))
    used = stored.select("key", F.inline("links"))
    counts = used.groupBy("link").agg(F.count(F.lit(1)).alias("rows"))
    first_id = F.shiftrightunsigned("link", ID_BITS)
    most = counts.groupBy(first_id.alias("a")).agg(F.max("rows").alias("most"))
    weighed = counts.join(most, first_id == F.col("a")).select("link", "rows", (F.col("rows") == F.col("most")).cast("int").alias("best"))
    weighed = tables.save(weighed)
    common = weighed.orderBy(F.desc("rows"), "link").limit(COMMON_LINKS).toPandas().sort_values("link")
    summed = tables.save(_sum_common(stored, *(common[c].to_numpy() for c in ("link", "rows", "best"))))
    others = summed.select("key", F.inline("links")).join(weighed, "link")
    rest = others.groupBy("key").agg(F.sum(F.col("times") * F.col("best")).alias("_best"), F.sum(F.col("times") * F.col("rows")).alias("_count"))
    total = {n: (F.col(n) + F.coalesce(part, F.lit(0))).alias(n) for n, part in (("n_best", F.col("_best")), ("count_sum", F.col("_count")))}
    return summed.select("key", "row", "n_best", "count_sum").join(rest, "key", "left").select("row.*", *total.values())


def _sum_common(stored: DataFrame, common: np.ndarray, rows: np.ndarray, best: np.ndarray) -> DataFrame:
    """`stored` with `n_best` and `count_sum` over its `common` links (sorted); the others stay."""
    link = pa.struct([("link", pa.int32()), ("times", pa.int32())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            codes, times = (lists.flatten().field(i).to_numpy().astype(np.int64) for i in range(2))
            of = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
            at = np.minimum(np.searchsorted(common, codes), max(len(common) - 1, 0))
            is_common = common[at] == codes if len(common) else np.zeros(len(codes), bool)
            sums = [np.zeros(len(lists), np.int64) for _ in range(2)]
            for total, weight in zip(sums, (best, rows), strict=True):
                np.add.at(total, of[is_common], times[is_common] * weight[at[is_common]])
            left = ~is_common
            ends = np.concatenate([[0], np.cumsum(np.bincount(of[left], minlength=len(lists)))]).astype(np.int32)
            columns = [pa.array(codes[left].astype(np.int32)), pa.array(times[left].astype(np.int32))]
            rare = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, fields=list(link)))
            yield pa.StructArray.from_arrays([*map(pa.array, sums), rare], names=["n_best", "count_sum", "links"])

    returns = "struct<n_best:long,count_sum:long,links:array<struct<link:int,times:int>>>"
    return stored.withColumn("_sums", F.arrow_udf(run, returns)("links")).select("key", "row", "_sums.*")
