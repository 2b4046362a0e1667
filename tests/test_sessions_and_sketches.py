"""Sessions, transitions and approximate aggregates against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from encore.operators.sessions import sessionize, transitions
from encore.plans import chart_trends, listen_trends
from encore.plans.listens import decoded_messages, listen_events

T0 = dt.datetime(2024, 3, 1)


def events(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        user = "bot" if i % 2 == 0 else f"u{rng.randrange(5)}"  # one hot user with half the events
        ts = T0 + dt.timedelta(minutes=rng.choice([rng.randrange(0, 3000), rng.randrange(0, 3000) // 29 * 29]))
        rows.append((user, f"e{i:04d}", ts, rng.choice(["t1", "t2", "t3", None])))
    rows.append(("u9", "e9000", T0, "t1"))
    rows.append(("u9", "e9001", T0 + dt.timedelta(minutes=30), "t2"))  # exactly 30 minutes: same session
    rows.append(("u9", "e9002", T0 + dt.timedelta(minutes=60, seconds=1), "t2"))
    return rows, spark.createDataFrame(rows, "user_id string, event_id string, event_ts timestamp, track_id string")


def brute_sessions(rows):
    by_user = defaultdict(list)
    for u, e, ts, t in rows:
        by_user[u].append((ts, e, t))
    out = set()
    for u, evs in by_user.items():
        evs.sort()
        cur = [evs[0]]
        for prev, ev in zip(evs, evs[1:]):
            if ev[0] - prev[0] > dt.timedelta(minutes=30):
                out.add((u, cur[0][0], cur[-1][0], len(cur), len({x[2] for x in cur if x[2]})))
                cur = []
            cur.append(ev)
        out.add((u, cur[0][0], cur[-1][0], len(cur), len({x[2] for x in cur if x[2]})))
    return out


def test_sessions_match_brute_force_across_slices(spark):
    rows, df = events(spark)
    got = {tuple(r) for r in sessionize(df.select("user_id", "event_ts", "track_id"), bucket_seconds=3600).collect()}
    assert got == brute_sessions(rows)


def test_transitions_match_brute_force_across_slices(spark):
    rows, df = events(spark)
    kept = [r for r in rows if r[3] is not None]
    by_user = defaultdict(list)
    for u, e, ts, t in kept:
        by_user[u].append((ts, e, t))
    counts, users = Counter(), defaultdict(set)
    for u, evs in by_user.items():
        evs.sort()
        for a, b in zip(evs, evs[1:]):
            if b[0] - a[0] <= dt.timedelta(minutes=30):
                counts[(a[2], b[2])] += 1
                users[(a[2], b[2])].add(u)
    expected = {(a, b, n, len(users[(a, b)])) for (a, b), n in counts.items()}
    got = {tuple(r) for r in transitions(df.where(F.col("track_id").isNotNull()), bucket_seconds=3600).collect()}
    assert got == expected


def test_approx_listeners_within_bounds(spark, sf001):
    d = decoded_messages(spark, sf001, ["track_id", "user_id"]).where("track_id IS NOT NULL AND user_id IS NOT NULL")
    exact = {r[0]: r[1] for r in d.groupBy("track_id").agg(F.count_distinct("user_id")).collect()}
    est = {r[0]: r[1] for r in listen_trends.approx_listeners_per_track(spark, sf001).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[t] - exact[t]) / exact[t] for t in exact]
    assert all(abs(est[t] - exact[t]) <= max(1, 0.1 * exact[t]) for t in exact)
    assert sum(errors) / len(errors) <= 0.03


def test_heavy_hitters_bounds(spark, sf001):
    d = decoded_messages(spark, sf001, ["track_id"]).where("track_id IS NOT NULL")
    counts = {r[0]: r[1] for r in d.groupBy("track_id").count().collect()}
    n = sum(counts.values())
    got = {r[0]: r[1] for r in listen_trends.heavy_hitter_tracks(spark, sf001).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.005 * n and counts[t] <= c <= counts[t] + 0.001 * n for t, c in got.items())


def test_feature_quantiles_within_rank_bounds(spark, sf001):
    from encore.operators.chart_rankings import audio_profile_job
    from encore.plans.charts import chart_rows

    kept = chart_rows(spark, sf001).where(audio_profile_job().keep()).select(
        "country", F.col("danceability").cast("double").alias("d"), F.col("energy").cast("double").alias("e"))
    values = defaultdict(lambda: ([], []))
    for r in kept.collect():
        values[r["country"]][0].append(r["d"])
        values[r["country"]][1].append(r["e"])
    for r in chart_trends.approx_feature_quantiles(spark, sf001).collect():
        for q, name, series in [(0.5, "p50_danceability", 0), (0.9, "p90_danceability", 0),
                                (0.5, "p50_energy", 1), (0.9, "p90_energy", 1)]:
            vals = values[r["country"]][series]
            n = len(vals)
            v = r[name]
            assert v in vals
            at_most = sum(1 for x in vals if x <= v)
            assert abs(at_most - q * n) <= max(1, 0.01 * n) + 1


def test_hashtags_match_python_literal_reading(spark, sf001):
    import ast

    e = listen_events(spark, sf001, ["tweet_text_entities"]).select("event_id", "tweet_text_entities").collect()
    events_n, mentions = Counter(), Counter()
    for r in e:
        try:
            d = ast.literal_eval(r["tweet_text_entities"]) if r["tweet_text_entities"] else None
        except (ValueError, SyntaxError):
            d = None
        if not isinstance(d, dict) or not isinstance(d.get("hashtags"), list):
            continue
        tags = [h["text"].lower() for h in d["hashtags"] if isinstance(h, dict) and isinstance(h.get("text"), str)]
        for t in set(tags):
            events_n[t] += 1
        for t in tags:
            mentions[t] += 1
    got = {r["hashtag"]: (r["events"], r["mentions"]) for r in listen_trends.hashtag_counts(spark, sf001).collect()}
    assert got == {t: (events_n[t], mentions[t]) for t in events_n}
