"""Host logs: systemd journal entries and syslog lines read from node files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.columns import captured, json_object, map_last_wins
from logloom.operators.containers import distinct_lines

JOURNAL_TAG = "dataplane.systemd.journal"
SYSLOG_TAG = "host.messages"
# Journal units of the container runtime and the node agent.
RUNTIME_UNITS = ("docker.service", "containerd.service", "kubelet.service")
# Journal keys renamed on read, and the names a kept key must contain.
JOURNAL_RENAMES = {"_HOSTNAME": "hostname", "_SYSTEMD_UNIT": "systemd_unit", "MESSAGE": "message"}
JOURNAL_KEEP = ("hostname", "systemd_unit", "message")

# "<Mon> <day> <HH:MM:SS> <host> <ident>[<pid>]: <message>"; the day may be space-padded.
SYSLOG_LINE = r"(?s)^([A-Z][a-z]{2}) +(\d{1,2}) +(\d{2}:\d{2}:\d{2}) (\S+) ([^\s\[\]:]+)(?:\[(\d+)\])?: (.*)\z"


def read_journal(raw: DataFrame, units: Sequence[str] = RUNTIME_UNITS) -> DataFrame:
    """Journal entries of the given units with renamed keys, pruned to the kept names."""
    rows = distinct_lines(raw.where(F.col("tag") == JOURNAL_TAG))
    parsed = rows.select("source_id", "seq", json_object("line", "map<string,string>").alias("m")).where(
        F.col("m").isNotNull()
    )
    unit = F.try_element_at("m", F.lit("_SYSTEMD_UNIT"))
    kept = parsed.where(unit.isin(list(units)))

    def renamed_key(k):
        return F.coalesce(*[F.when(k == F.lit(old), F.lit(new)) for old, new in JOURNAL_RENAMES.items()], k)

    entries = F.transform(F.map_entries("m"), lambda e: F.struct(renamed_key(e["key"]).alias("key"), e["value"].alias("value")))
    wanted = F.filter(entries, lambda e: F.exists(F.array(*[F.lit(n) for n in JOURNAL_KEEP]), lambda n: F.instr(e["key"], n) > 0))
    fields = map_last_wins(wanted)
    ts = F.timestamp_micros(F.try_element_at("m", F.lit("__REALTIME_TIMESTAMP")).try_cast("long"))
    return kept.select("source_id", "seq", ts.alias("ts"), fields.alias("fields")).select(
        "source_id",
        "seq",
        "ts",
        *[F.try_element_at("fields", F.lit(n)).alias(n) for n in JOURNAL_KEEP],
        "fields",
    )


def parse_syslog(raw: DataFrame, year: int = 2026) -> DataFrame:
    """Syslog lines to time (in `year`, read as UTC), host, program, pid and message.
    Lines that do not match keep their row with NULL fields."""
    rows = distinct_lines(raw.where(F.col("tag") == SYSLOG_TAG))
    # No group but the message holds a double quote followed by a space.
    found = rows.select("source_id", "seq", captured("line", SYSLOG_LINE, range(1, 8), '" ').alias("_f"))
    month, day, time, host, ident, pid, message = [F.get("_f", F.lit(i)) for i in range(7)]
    stamp = F.concat(F.lit(f"{year} "), month, F.lit(" "), day, F.lit(" "), time, F.lit(" +0000"))
    return found.select(
        "source_id",
        "seq",
        F.try_to_timestamp(stamp, F.lit("yyyy MMM d HH:mm:ss Z")).alias("ts"),
        host.alias("host"),
        ident.alias("ident"),
        F.nullif(pid, F.lit("")).try_cast("long").alias("pid"),
        message.alias("message"),
    )
