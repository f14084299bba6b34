"""Chat formatting: conversations as training text with a loss mask, and back.

Rows are shuffled by conversation and sorted by turn; tasks then stream through them, so
neither a long conversation nor a long text is ever held whole beyond one turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.templates import Piece, compile_template

START, END = "<|im_start|>", "<|im_end|>\n"
PART_CHARS = 1 << 16

CHAT_TEMPLATE = (
    "{% for turn in turns %}"
    "{{ '<|im_start|>' + turn.role | line | guard }}\n"
    "{% if turn.role == 'assistant' %}"
    "{% generation %}{{ turn.text | guard }}{% endgeneration %}"
    "{% else %}{{ turn.text | guard }}{% endif %}"
    "<|im_end|>\n"
    "{% endfor %}"
)


def guard(text: str) -> str:
    """Text without control strings: `<|` becomes `<\\|`, `<\\|` becomes `<\\\\|`, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "<" in text else text


def unguard(text: str) -> str:
    """Inverse of `guard`."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "<" in text else text


def one_line(text: str) -> str:
    """Text without line ends: a backslash is doubled and a line end becomes `\\n`."""
    return text.replace("\\", "\\\\").replace("\n", "\\n")


def many_lines(text: str) -> str:
    """Inverse of `one_line`."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


def _sorted_turns(conversations: DataFrame) -> DataFrame:
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, dict[str, str]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            for row in batch.slice(start, 256).to_pylist():
                yield row["conv_id"], row


def _parts(pieces: Iterable[Piece]) -> Iterator[tuple[str, list[dict[str, int]]]]:
    """Pieces joined into texts of moderate length, with the spans a model should learn."""
    texts: list[str] = []
    spans: list[dict[str, int]] = []
    size = 0
    for text, learned in pieces:
        if learned:
            spans.append({"start": size, "end": size + len(text)})
        texts.append(text)
        size += len(text)
        if size >= PART_CHARS:
            yield "".join(texts), spans
            texts, spans, size = [], [], 0
    if texts:
        yield "".join(texts), spans


PARTS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int64()),
        ("text", pa.string()),
        ("learned", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ]
)


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """Formatted text of every conversation: conv_id, `part` (0-based), `text`, and
    `learned`, the spans of the part under a generation marker.

    A conversation's parts, joined in order, are its text; most have one, and a span never
    reaches across parts.  Turns come in order of `turn` (null last), then role and text;
    repeated rows are repeated turns.  Null roles and texts count as empty, rows without
    conv_id form one conversation, and other columns are ignored.  Parts of one
    conversation lie next to each other, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"guard": guard, "line": one_line})
        rows: list[dict] = []
        size = 0
        for conv_id, turns in groupby(_turns(batches), key=lambda x: x[0]):
            for part, (text, spans) in enumerate(_parts(render(turns=(row for _, row in turns)))):
                rows.append({"conv_id": conv_id, "part": part, "text": text, "learned": spans})
                size += len(text)
                if size >= 16 * PART_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, PARTS)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, PARTS)

    schema = "conv_id long, part long, text string, learned array<struct<start:long,end:long>>"
    return _sorted_turns(conversations).mapInArrow(run, schema)


def read_turns(parts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn in a formatted conversation given part by part."""
    held: list[str] = []
    for part in parts:
        *done, rest = part.split(END) if not held else _split_held(held, part)
        for turn in done:
            role, text = turn.removeprefix(START).split("\n", 1)
            yield many_lines(unguard(role)), unguard(text)
        held = [rest] if rest else []


def _split_held(held: list[str], part: str) -> list[str]:
    return ("".join(held) + part).split(END)


SUMMARY = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def summarize_formatted(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations, one row for each.

    `n_turns` and `turns_sha256` cover the turns (role, line end, text, line end each),
    `loss_chars` and `loss_sha256` the unescaped text under the loss mask, and
    `formatted_chars` the whole output.  Takes the result of `format_conversations` as it
    is, with the parts of a conversation together and in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        for conv_id, parts in groupby(rows, key=lambda r: r["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}

            def texts(parts=parts, loss=loss, counts=counts) -> Iterator[str]:
                for part in parts:
                    counts["formatted_chars"] += len(part["text"])
                    for span in part["learned"]:
                        learned = unguard(part["text"][span["start"] : span["end"]])
                        counts["loss_chars"] += len(learned)
                        loss.update(learned.encode())
                    yield part["text"]

            for role, text in read_turns(texts()):
                counts["n_turns"] += 1
                turns.update(f"{role}\n{text}\n".encode())
            out.append({"conv_id": conv_id, "turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest(), **counts})
        yield pa.RecordBatch.from_pylist(out, SUMMARY)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(run, schema)
