"""Reading folders of text log files into tagged, numbered lines.

Files lie under `<root>/<host>/<path on the host>`.  Spark cuts large files into blocks that
different tasks read, and gives no line numbers.  A line's number is its place in the block
it starts in plus the lines of the file's earlier blocks, so no file is held by one task, and
only one small row for each block is sorted.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LogInput:
    """Files of one kind, by their path on every host.

    In `path` and `exclude` (names to leave out), `*` stands for any characters but a slash; case
    matters.  A `*` in `tag` stands for the file's path with dots for slashes."""

    path: str
    tag: str
    exclude: Sequence[str] = ()
    max_line_bytes: int | None = None


# What the platform's nodes write: container logs but for the agents' own, and host logs.
NODE_INPUTS = (
    LogInput("/var/log/containers/*.log", "application.*", ("cloudwatch-agent*", "fluent-bit*", "aws-node*", "kube-proxy*")),
    LogInput("/var/log/messages", "host.messages", max_line_bytes=32_768),
    LogInput("/var/log/secure", "host.secure", max_line_bytes=32_768),
)


def _matches(text: Column, glob: str) -> Column:
    return text.rlike("^" + "[^/]*".join(re.escape(part) for part in glob.split("*")) + r"\z")


def _location(spark: SparkSession, root: str) -> tuple[Column, Column]:
    """Host and path of the file whose location is in `_file`."""
    base = spark._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/")
    in_store = F.regexp_replace("_file", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    # File names come as part of a URI, in which a plus sign stands for itself.
    below = F.substr(F.url_decode(F.replace(in_store, F.lit("+"), F.lit("%2B"))), F.lit(len(base) + 2))
    return F.substring_index(below, "/", 1), F.regexp_replace(below, "^[^/]*", "")


def _existing(spark: SparkSession, globs: Sequence[str]) -> list[str]:
    """Those of `globs` that name any file."""
    paths = [spark._jvm.org.apache.hadoop.fs.Path(g) for g in globs]
    found = [p.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(p) for p in paths]
    return [g for g, files in zip(globs, found, strict=True) if files]


def read_log_files(spark: SparkSession, root: str, inputs: Sequence[LogInput] = NODE_INPUTS) -> DataFrame:
    """Lines of the files below `root` that one of `inputs` names: `host`, `path`, `line_no`
    (from 1), `tag` and `line`.  Other files are not read.

    Only a newline ends a line; carriage returns, spaces and empty lines stay, and text after the
    last newline is a line too.  Lines longer than an input allows are left out but counted.
    A file that several inputs name belongs to the first."""
    paths = _existing(spark, [f"{root}/*{i.path}" for i in inputs])
    if not paths:
        return spark.createDataFrame([], "host string, path string, line_no long, tag string, line string")
    # A task reads a block in order, so its lines get consecutive numbers.
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("_file", "_block").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    host, path = _location(spark, root)
    blocks = blocks.select("_file", "_block", (before - F.col("_first") + 1).alias("_offset"), host.alias("host"), path.alias("path"))
    tagged = blocks.withColumn("_kind", _kind(inputs)).where("_kind is not null")
    kept = F.col("_kind.limit").isNull() | (F.octet_length("line") <= F.col("_kind.limit"))
    numbered = lines.join(tagged, ["_file", "_block"]).where(kept)
    return numbered.select("host", "path", (F.col("_at") + F.col("_offset")).alias("line_no"), F.col("_kind.tag").alias("tag"), "line")


def _kind(inputs: Sequence[LogInput]) -> Column:
    """Tag and length limit that the first fitting input gives a file (NULL when none does)."""
    name = F.substring_index("path", "/", -1)
    dotted = F.translate(F.substr("path", F.lit(2)), "/", ".")
    kinds = []
    for i in inputs:
        fits = _matches(F.col("path"), i.path)
        for pattern in i.exclude:
            fits = fits & ~_matches(name, pattern)
        before, star, after = i.tag.partition("*")
        tag = F.concat(F.lit(before), dotted, F.lit(after)) if star else F.lit(i.tag)
        kinds.append(F.when(fits, F.struct(tag.alias("tag"), F.lit(i.max_line_bytes).cast("long").alias("limit"))))
    return F.coalesce(*kinds)
