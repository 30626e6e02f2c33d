"""Bucketed running aggregates, the as-of lookup and request routing,
each checked against a brute-force or sequential version on small rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from feedrelay.operators.asof import asof_join
from feedrelay.operators.prefix import Running, running
from feedrelay.operators.routing import decide

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _ts(seconds: int) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    # One hot key holds most rows; times repeat so ties are exercised.
    return [(rnd.choice(["hot"] * 6 + ["a", "b", None]), _ts(rnd.randrange(0, 20000)), i, rnd.choice([1, 2, None]))
            for i in range(n)]


def test_running_matches_brute_force(spark):
    rows = _rows(1, 300)
    df = spark.createDataFrame(rows, "k string, ts timestamp, id long, v long")
    out = running(
        df, ["k"], [F.col("ts"), F.col("id")], F.floor(F.unix_seconds("ts") / 900),
        [Running("n", "sum", F.lit(1)), Running("s", "sum", F.col("v")), Running("mx", "max", F.col("v")),
         Running("prev", "max", F.struct(F.col("ts"), F.col("id")))],
    ).collect()
    got = {r["id"]: (r["n"], r["s"], r["mx"], None if r["prev"] is None else r["prev"]["id"]) for r in out}
    for k, ts, i, v in rows:
        before = [r for r in rows if r[0] == k and (r[1], r[2]) < (ts, i)] if k is not None else \
            [r for r in rows if r[0] is None and (r[1], r[2]) < (ts, i)]
        vals = [r[3] for r in before if r[3] is not None]
        prev = max(before, key=lambda r: (r[1], r[2]))[2] if before else None
        assert got[i] == (len(before), sum(vals), max(vals) if vals else None, prev)


def test_running_inclusive_frame(spark):
    df = spark.createDataFrame([("k", _ts(s), s) for s in [0, 10, 5000, 9000]], "k string, ts timestamp, id long")
    out = running(df, ["k"], [F.col("ts")], F.floor(F.unix_seconds("ts") / 1000),
                  [Running("n", "sum", F.lit(1))], include_current=True)
    assert sorted(r["n"] for r in out.collect()) == [1, 2, 3, 4]


def test_asof_matches_brute_force(spark):
    rnd = random.Random(7)
    versions = [(rnd.choice([1, 1, 1, 2, 3]), _ts(rnd.randrange(0, 30000)), rnd.randrange(0, 5), f"t{rnd.randrange(3)}")
                for _ in range(200)]
    versions = list(set(versions))
    lookups = [(j, rnd.choice([1, 2, 3, 4]), _ts(rnd.randrange(0, 32000))) for j in range(150)]
    lookups += [(1000 + j, versions[j][0], versions[j][1]) for j in range(10)]  # exactly at a fetch time
    v = spark.createDataFrame(versions, "item_id long, fetched_ts timestamp, score long, title string")
    lk = spark.createDataFrame(lookups, "lid long, item_id long, t timestamp")
    out = asof_join(lk, "t", v, "fetched_ts", "item_id", ["fetched_ts", "score", "title"], [], bucket_seconds=600)
    def naive(v):
        return (v[0].replace(tzinfo=None),) + tuple(v[1:])

    got = {r["lid"]: None if r["version"] is None else naive(tuple(r["version"])) for r in out.collect()}
    assert len(got) == len(lookups)
    for lid, item, t in lookups:
        cands = [(f, s, ti) for i, f, s, ti in versions if i == item and f <= t]
        assert got[lid] == (naive(max(cands)) if cands else None)


def _sequential(requests, ledger_urls):
    """The check-then-post loop, one request at a time."""
    posted_urls = []
    out = {}
    for rid, ts, skip, url, found in sorted(requests, key=lambda r: (r[1], r[0])):
        if not found:
            out[rid] = ("error", None, None)
            continue
        ledger_n = ledger_urls.count(url)
        earlier = posted_urls.count(url)
        if skip or (ledger_n == 0 and earlier == 0):
            posted_urls.append(url)
            out[rid] = ("posted", ledger_n, earlier)
        else:
            out[rid] = ("duplicate", ledger_n, earlier)
    return out


def _decide(spark, requests, ledger_urls, bucket_seconds=600):
    req = spark.createDataFrame(requests, "request_id string, ts timestamp, skip_dupes boolean, url string, found boolean")
    ledger = spark.createDataFrame([(u,) for u in ledger_urls] or [(None,)], "url string")
    rows = decide(req, ledger, bucket_seconds).collect()
    return {r["request_id"]: (r["outcome"], r["ledger_matches"], r["earlier_posts"]) for r in rows}


def test_routing_matches_sequential_loop(spark):
    rnd = random.Random(3)
    for trial in range(3):
        ledger = [rnd.choice(["a", "b", "c", "d"]) for _ in range(4)]
        requests = []
        for i in range(120):
            url = rnd.choice(["a", "hot", "hot", "hot", "e", "f", "b"])
            found = rnd.random() > 0.1
            requests.append((f"r{i:03d}", _ts(rnd.randrange(0, 20000)), rnd.random() < 0.2,
                             url if found else None, found))
        assert _decide(spark, requests, ledger) == _sequential(requests, ledger)


def test_routing_cases(spark):
    def run(ledger, reqs):
        rows = [(f"r{i}", _ts(i), skip, url, True) for i, (url, skip) in enumerate(reqs)]
        got = _decide(spark, rows, ledger)
        return [(got[f"r{i}"][0], got[f"r{i}"][1] + got[f"r{i}"][2]) for i in range(len(reqs))]

    assert run([], [("a", False), ("a", False)]) == [("posted", 0), ("duplicate", 1)]
    assert run(["a", "a"], [("a", False)]) == [("duplicate", 2)]
    assert [o for o, _ in run(["a"], [("a", True), ("a", True)])] == ["posted", "posted"]
    assert run([], [("a", True), ("a", False)]) == [("posted", 0), ("duplicate", 1)]
    assert run([], [("a", False), ("a", True), ("a", False)]) == [("posted", 0), ("posted", 1), ("duplicate", 2)]


def test_running_joins_nothing(spark):
    # Earlier buckets arrive as head rows of a union, so the data rows take one
    # shuffle for the window and no join at all.
    df = spark.createDataFrame([("k", _ts(s), s) for s in [0, 10, 5000]], "k string, ts timestamp, id long")
    out = running(df, ["k"], [F.col("ts"), F.col("id")], F.floor(F.unix_seconds("ts") / 1000),
                  [Running("n", "sum", F.lit(1))])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert sorted(r["n"] for r in out.collect()) == [0, 1, 2]
