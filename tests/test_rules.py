"""Parsing rules as data: order, gates, and actions that find nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from logloom.operators.rules import LogRule, apply_rules, capture, copy_field, json_body


def test_rules_run_in_order_and_keep_every_record(spark):
    logs = spark.createDataFrame(
        [
            (1, "GO user=ann id=7", {"user": "old", "kept": "1"}, {"team": "b"}),
            (2, "user=ann id=7", None, None),
            (3, '{"a": 1, "n": null, "user": "json"}', None, {"team": None}),
            (4, '{"a": 1} x', None, {}),
        ],
        "record_id long, body string, attributes map<string,string>, resource map<string,string>",
    )
    rules = [
        LogRule(30, copy_field("user", "copy", source="attributes")),
        LogRule(10, capture(r"user=(\w+)(?: id=(\d+))?(x)?", ("user", "id", "none")), gate="^GO "),
        LogRule(5, F.create_map(F.lit("user"), F.lit("first"))),
        LogRule(20, copy_field("team", "team")),
        LogRule(25, json_body(prefix="app.")),
        LogRule(40, F.create_map(F.lit("off"), F.lit("1")), enabled=False),
    ]
    got = {r.record_id: r.attributes for r in apply_rules(logs, rules).collect()}
    assert got == {
        1: {"user": "ann", "kept": "1", "id": "7", "team": "b", "copy": "ann"},
        2: {"user": "first", "copy": "first"},
        3: {"user": "first", "app.a": "1", "app.user": "json", "copy": "first"},
        4: {"user": "first", "copy": "first"},
    }
    assert [r.attributes for r in apply_rules(logs.where("record_id = 2"), []).collect()] == [{}]
