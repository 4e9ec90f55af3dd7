"""Plain Python versions of the jobs, straight from their definitions, for small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1)


def tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def naive(ts):
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts


def window_start(ts, seconds: int):
    us = (naive(ts) - EPOCH) // dt.timedelta(microseconds=1)
    size = seconds * 1_000_000
    return EPOCH + dt.timedelta(microseconds=us - us % size)


def records(base: str, topics=("feed.main",)):
    """Distinct records with a value, decoded with replacement: (topic, partition, offset, ts, line)."""
    seen = {}
    for r in pq.read_table(f"{base}/topic_records.parquet").to_pylist():
        if topics is not None and r["topic"] not in topics:
            continue
        key = (r["topic"], r["partition"], r["offset"])
        seen.setdefault(key, r)
    out = []
    for (t, p, o), r in seen.items():
        if r["value"] is None:
            continue
        out.append((t, p, o, naive(r["timestamp"]), r["value"].decode("utf-8", errors="replace")))
    return out


def topic_tokens(base: str, topics=("feed.main",)):
    return [(t, p, o, ts, i, w) for t, p, o, ts, line in records(base, topics) for i, w in enumerate(tokens(line))]


def window_counts(base: str, seconds: int):
    c = Counter()
    for t, p, o, ts, i, w in topic_tokens(base):
        c[(window_start(ts, seconds), w)] += 1
    return {(s, s + dt.timedelta(seconds=seconds), w): n for (s, w), n in c.items()}


def latest(base: str, seconds: int):
    best = {}
    for (s, e, w), n in window_counts(base, seconds).items():
        if w not in best or e > best[w][1]:
            best[w] = (n, e)
    return best


def alerts(counts: dict, threshold=10, times=2):
    by_word = defaultdict(list)
    for (s, e, w), n in counts.items():
        by_word[w].append((e, n))
    out = []
    for w, items in by_word.items():
        pending = []
        for e, n in sorted(items):
            if n > threshold:
                pending.append(n)
                if len(pending) > times:
                    out.append((w, e, f"{w} 超过指定阀值:{threshold},{times}次", tuple(pending)))
                    pending = []
    return out


def pending(counts: dict, threshold=10, times=2):
    by_word = defaultdict(list)
    for (s, e, w), n in counts.items():
        by_word[w].append((e, n))
    out = []
    for w, items in by_word.items():
        p = 0
        for e, n in sorted(items):
            if n > threshold:
                p += 1
                out.append((w, e, n, p))
                if p > times:
                    p = 0
            else:
                out.append((w, e, n, p))
    return out
