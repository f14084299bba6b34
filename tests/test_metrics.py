"""Counter rates, gauge aggregation and trailing rates against brute-force Python on
small hand-built series."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from logloom.operators import metrics as M

SAMPLES = "seq long, ts timestamp, metric_name string, labels map<string,string>, value double, temporality string"
T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_counter_rate_resets_resends_and_nan(spark):
    a = {"pod": "a", "z": "1"}
    a_reordered = {"z": "1", "pod": "a"}
    rows = [
        (1, at(0), "c", a, 10.0, None),
        (2, at(30), "c", a_reordered, 40.0, "cumulative"),
        (3, at(30), "c", a, 40.0, "cumulative"),  # re-sent copy
        (4, at(50), "c", a, float("nan"), None),
        (5, at(70), "c", a, 5.0, None),  # reset
        (6, at(10), "c", {"pod": "d"}, 6.0, "delta"),
        (7, at(20), "c", {"pod": "d"}, 6.0, "delta"),
        (8, at(0), "c", {"pod": "solo"}, 1.0, None),
    ]
    df = spark.createDataFrame(rows, SAMPLES)
    out = {(r.labels["pod"], r.bucket): r.rate for r in M.counter_rate(df, "c", 60).collect()}
    assert out[("a", at(0))] == pytest.approx(30.0 / 30.0)
    assert out[("a", at(60))] == pytest.approx(5.0 / 40.0)
    assert out[("d", at(0))] == pytest.approx(12.0 / 60.0)
    assert ("solo", at(0)) not in out
    assert all(v >= 0 for v in out.values())


def test_gauge_time_then_space(spark):
    rows = [
        (1, at(0), "g", {"w": "1", "s": "a"}, 2.0, None),
        (2, at(10), "g", {"w": "1", "s": "a"}, 4.0, None),
        (3, at(20), "g", {"w": "1", "s": "a"}, 6.0, None),
        (4, at(5), "g", {"w": "1", "s": "b"}, 10.0, None),
        (5, at(5), "g", {"s": "c"}, 1.0, None),
    ]
    df = spark.createDataFrame(rows, SAMPLES)
    summed = {r.group_value: r.value for r in M.gauge_space_aggregate(df, "g", 60, "w", "sum").collect()}
    assert summed == {"1": pytest.approx(4.0 + 10.0), None: pytest.approx(1.0)}
    averaged = {r.group_value: r.value for r in M.gauge_space_aggregate(df, "g", 60, "w", "avg").collect()}
    assert averaged["1"] == pytest.approx(7.0)


def brute_trailing(series, range_s, step_s):
    """Brute force: for every step t, per series, pairs with both samples in [t-range, t)."""
    all_ts = [ts for pts in series.values() for ts, _ in pts]
    lo = (min(all_ts) // step_s + 1) * step_s
    hi = (max(all_ts) // step_s + 1) * step_s
    out = {}
    for t in range(lo, hi + step_s, step_s):
        per_cat = {}
        for (cat, _), pts in series.items():
            pts = sorted(pts)
            d = e = 0.0
            for (t0, v0), (t1, v1) in zip(pts, pts[1:]):
                if t0 >= t - range_s and t1 < t:
                    d += v1 if v1 < v0 else v1 - v0
                    e += t1 - t0
            if e > 0:
                per_cat[cat] = per_cat.get(cat, 0.0) + d / e
        for cat, v in per_cat.items():
            out[(t, cat)] = v
        if None not in per_cat:
            out[(t, None)] = 0.0
    return out


def test_trailing_rate_matches_brute_force(spark):
    series = {
        ("db", 1): [(0, 1.0), (61, 5.0), (122, 6.0), (185, 2.0), (250, 9.0)],
        ("db", 2): [(30, 0.0), (90, 3.0), (400, 4.0)],
        (None, 3): [(10, 1.0), (75, 2.0)],
    }
    rows, seq = [], 0
    for (cat, sid), pts in series.items():
        for ts, v in pts:
            labels = {"id": str(sid)} | ({"error_category": cat} if cat else {})
            rows.append((seq, at(ts), "f", labels, v, None))
            seq += 1
    df = spark.createDataFrame(rows, SAMPLES)
    got = {(int((r.t - T0).total_seconds()), r.error_category): r.value for r in M.trailing_rate(df, "f", 300, 60).collect()}
    want = brute_trailing(series, 300, 60)
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12), k


def test_trailing_rate_of_delta_samples_is_their_sum(spark):
    labels = {"error_category": "db"}
    rows = [
        (1, at(10), "f", labels, 30.0, "delta"), (2, at(10), "f", labels, 30.0, "delta"), (3, at(120), "f", labels, 60.0, "delta"),
        (4, at(0), "f", labels, 0.0, None), (5, at(60), "f", labels, 6.0, None), (6, at(200), "f", {}, 3.0, "delta"),
    ]
    got = {(int((r.t - T0).total_seconds()), r.error_category): r.value for r in M.trailing_rate(spark.createDataFrame(rows, SAMPLES), "f", 300, 60).collect()}
    # the counter's only pair lies in the ranges of 120 to 300 s; the first sample is sent twice
    want = {60: 0.1, 120: 0.1 + 0.1, 180: 0.3 + 0.1, 240: 0.3 + 0.1}
    assert {t: pytest.approx(v) for t, v in want.items()} == {t: v for (t, c), v in got.items() if c == "db"}
    assert {t: v for (t, c), v in got.items() if c is None} == {60: 0.0, 120: 0.0, 180: 0.0, 240: pytest.approx(0.01)}


def test_or_default_adds_missing_zero_rows(spark):
    from logloom.operators.series import or_default

    def us(seconds):
        return int((at(seconds) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)

    rows = [(at(60), "db", 1.0), (at(120), None, 2.0)]
    df = spark.createDataFrame(rows, "t timestamp, error_category string, value double")
    out = {(r.t, r.error_category): r.value for r in or_default(df, "t", "error_category", us(60), us(180), 60).collect()}
    assert out == {(at(60), "db"): 1.0, (at(60), None): 0.0, (at(120), None): 2.0, (at(180), None): 0.0}


def test_label_values_cascade(spark):
    rows = [(1, at(0), "m", {"c": "p", "n": "a", "ns": "x"}, 1.0, None), (2, at(0), "m", {"c": "p", "n": "b", "ns": "y"}, 1.0, None),
            (3, at(0), "m", {"c": "q", "n": "a", "ns": "z"}, 1.0, None)]
    df = spark.createDataFrame(rows, SAMPLES)
    got = [r.value for r in M.label_values(df, "ns", "c", "p", {"n": "a"}).collect()]
    assert got == ["x"]


@pytest.mark.parametrize("chunk_s", [1, 45, 600, 100_000])
def test_previous_sample_independent_of_chunking(spark, chunk_s):
    from logloom.functions.ordered import with_previous

    rng = __import__("random").Random(5)
    rows = []
    for s in range(4):
        t = 0
        for i in range(60 if s else 400):
            t += rng.choice([1, 2, 30, 61, 900])
            rows.append((f"s{s}", at(t), i, float(rng.randrange(100))))
    df = spark.createDataFrame(rows, "series string, ts timestamp, seq long, value double")
    got = {(r.series, r.seq): (r.prev_ts, r.prev_value) for r in with_previous(df, ["series"], "ts", "seq", ["value"], chunk_s * 1_000_000).collect()}
    want = {}
    for s in {r[0] for r in rows}:
        pts = sorted((r for r in rows if r[0] == s), key=lambda r: (r[1], r[2]))
        prev = None
        for r in pts:
            want[(s, r[2])] = (prev[1], prev[3]) if prev else (None, None)
            prev = r
    assert got == want
