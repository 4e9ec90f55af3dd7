"""Jobs over bus records compared with plain Python versions of their definitions."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.helpers import assert_same_bag, spark_rows
from wordtally.plans import streams, topic

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_decode_records(spark, base):
    want = [(t, p, o, ts, line) for t, p, o, ts, line in brute.records(base)]
    got = spark_rows(topic.decode_records(spark, base), ["topic", "partition", "offset", "timestamp", "line"])
    assert_same_bag(got, want)


def test_decode_records_as_stream(spark, base):
    want = brute.records(base)
    got = spark_rows(streams.decode_topic_records(spark, base), ["topic", "partition", "offset", "timestamp", "line"])
    assert_same_bag(got, want)


def test_tokenize_lines(spark, base):
    want = [(t, p, o, i, w) for t, p, o, ts, i, w in brute.topic_tokens(base)]
    got = spark_rows(topic.tokenize_lines(spark, base), ["topic", "partition", "offset", "pos", "word"])
    assert_same_bag(got, want)


def test_topic_word_totals(spark, base):
    want = Counter((t, w) for t, p, o, ts, i, w in brute.topic_tokens(base, None))
    got = spark_rows(topic.topic_word_totals(spark, base), ["topic", "word", "cnt"])
    assert_same_bag(got, [(t, w, n) for (t, w), n in want.items()])


def test_running_count(spark, base):
    toks = sorted(brute.topic_tokens(base), key=lambda r: (r[3], r[1], r[2], r[4]))
    seen = Counter()
    want = []
    for t, p, o, ts, i, w in toks:
        seen[w] += 1
        want.append((p, o, i, w, seen[w]))
    got = spark_rows(topic.running_count(spark, base), ["partition", "offset", "pos", "word", "cnt"])
    assert_same_bag(got, want)


def test_self_union_count(spark, base):
    c = Counter(w for *_, w in brute.topic_tokens(base))
    c = Counter({w: 2 * n for w, n in c.items()})
    for r in pq.read_table(f"{base}/socket_lines.parquet").to_pylist():
        if r["line"] is not None:
            c.update(brute.tokens(r["line"]))
    got = spark_rows(topic.self_union_count(spark, base), ["word", "cnt"])
    assert_same_bag(got, list(c.items()))


@pytest.mark.parametrize("seconds", [5, 8, 30])
def test_window_count(spark, base, seconds):
    want = [(s, e, w, n) for (s, e, w), n in brute.window_counts(base, seconds).items()]
    got = spark_rows(topic.window_count(spark, base, f"{seconds} seconds"), ["window_start", "window_end", "word", "cnt"])
    assert_same_bag(got, want)


def test_window_count_stream(spark, base):
    want = [(s, e, w, n) for (s, e, w), n in brute.window_counts(base, 30).items()]
    got = spark_rows(streams.window_count_stream(spark, base), ["window_start", "window_end", "word", "cnt"])
    assert_same_bag(got, want)


def test_latest_per_key(spark, base):
    want = [(w, n, e) for w, (n, e) in brute.latest(base, 8).items()]
    got = spark_rows(topic.latest_per_key(spark, base), ["word", "cnt", "window_end"])
    assert_same_bag(got, want)


def test_stamp_update_time(spark, base):
    want = [(None, w, n, e) for w, (n, e) in brute.latest(base, 8).items() if w != ""]
    got = spark_rows(topic.stamp_update_time(spark, base), ["id", "name", "cnt", "update_time"])
    assert_same_bag(got, want)


def test_threshold_breaches_and_pending(spark, base):
    counts = brute.window_counts(base, 30)
    want = [(w, e, n) for (s, e, w), n in counts.items() if n > 10]
    got = spark_rows(topic.threshold_breaches(spark, base), ["word", "window_end", "cnt"])
    assert_same_bag(got, want)
    got = spark_rows(topic.pending_breaches(spark, base), ["word", "window_end", "cnt", "pending"])
    assert_same_bag(got, brute.pending(counts))


def test_busy_word_alerts_batch_and_stream(spark, base):
    want = brute.alerts(brute.window_counts(base, 30))
    cols = ["word", "fired_at", "message", "breaches"]
    assert_same_bag(spark_rows(topic.busy_word_alerts(spark, base), cols), want)
    assert_same_bag(spark_rows(streams.busy_word_alerts(spark, base), cols), want)


def test_stream_word_totals(spark, base):
    want = Counter(w for *_, w in brute.topic_tokens(base))
    got = spark_rows(streams.stream_word_totals(spark, base), ["word", "cnt"])
    assert_same_bag(got, list(want.items()))


def test_window_count_to_topic(spark, base):
    want = [
        (w.encode(), f" name:{w} value:{n}".encode(), e) for (s, e, w), n in brute.window_counts(base, 8).items()
    ]
    got = spark_rows(streams.window_count_to_topic(spark, base), ["key", "value", "window_end"])
    assert_same_bag(got, want)


def test_watched_words(spark, base):
    watch = {r["word"] for r in pq.read_table(f"{base}/watch_words.parquet").to_pylist() if r["word"] is not None}
    toks = [(t, p, o, i, w) for t, p, o, ts, i, w in brute.topic_tokens(base) if w in watch]
    got = spark_rows(topic.watch_word_filter(spark, base), ["topic", "partition", "offset", "pos", "word"])
    assert_same_bag(got, toks)
    c = Counter()
    for t, p, o, ts, i, w in brute.topic_tokens(base):
        if w in watch:
            s = brute.window_start(ts, 5)
            c[(s, s + dt.timedelta(seconds=5), w)] += 1
    got = spark_rows(topic.watched_word_window_counts(spark, base), ["window_start", "window_end", "word", "cnt"])
    assert_same_bag(got, [(*k, n) for k, n in c.items()])


def test_routed_window_counts(spark, base):
    c = Counter()
    for t, p, o, ts, i, w in brute.topic_tokens(base):
        s = brute.window_start(ts, 5)
        c[("kafka" if w.startswith("kafka_") else "local", s, s + dt.timedelta(seconds=5), w)] += 1
    got = spark_rows(topic.routed_window_counts(spark, base), ["route", "window_start", "window_end", "word", "cnt"])
    assert_same_bag(got, [(*k, n) for k, n in c.items()])


def test_approx_distinct_within_five_percent(spark, base):
    exact = {}
    for t, p, o, ts, i, w in brute.topic_tokens(base):
        exact.setdefault(brute.window_start(ts, 300), set()).add(w)
    got = {r["window_start"]: r["distinct_words"] for r in topic.approx_distinct_words(spark, base).collect()}
    assert set(got) == set(exact)
    for s, words in exact.items():
        assert abs(got[s] - len(words)) <= 0.05 * len(words)


def test_heavy_hitters_bounds(spark, base):
    counts, totals = Counter(), Counter()
    for t, p, o, ts, i, w in brute.topic_tokens(base):
        s = brute.window_start(ts, 600)
        counts[(s, w)] += 1
        totals[s] += 1
    got = {(r["window_start"], r["word"]) for r in topic.heavy_hitter_words(spark, base).collect()}
    must = {k for k, n in counts.items() if n >= 0.01 * totals[k[0]]}
    never = {k for k, n in counts.items() if n < 0.005 * totals[k[0]]}
    assert must <= got
    assert not (got & never)


def test_alert_sources(spark, base):
    producers = {(r["topic"], r["partition"], r["offset"]): r["key"] for r in pq.read_table(f"{base}/topic_records.parquet").to_pylist()}
    sent = defaultdict(lambda: defaultdict(Counter))
    for t, p, o, ts, i, w in brute.topic_tokens(base):
        sent[w][brute.window_start(ts, 30)][producers[t, p, o]] += 1
    want = []
    for word, windows in sent.items():
        breaches = sorted(start for start, by_key in windows.items() if by_key.total() > 10)
        for i in range(0, len(breaches) - 2, 3):
            by_key = sum((windows[start] for start in breaches[i : i + 3]), Counter())
            fired = breaches[i + 2] + dt.timedelta(seconds=30)
            want += [(word, fired, key, n, n / by_key.total()) for key, n in by_key.items()]
    assert want
    assert_same_bag(spark_rows(topic.alert_sources(spark, base), ["word", "fired_at", "producer", "cnt", "share"]), want)


def test_alert_sources_shuffles_records_once(spark, base):
    sources = topic.alert_sources(spark, base)
    sources.collect()
    assert "ReusedExchange" in sources._jdf.queryExecution().executedPlan().toString()


def test_trending_words(spark, base):
    counts = brute.window_counts(base, 300)
    starts = {s for s, *_ in counts}
    want = []
    for start in starts:
        before = start - dt.timedelta(minutes=5)
        if before not in starts:
            continue
        rises = [(counts.get((before, start, w), 0) - n, w.encode(), n) for (s, e, w), n in counts.items() if s == start]
        best = sorted(r for r in rises if r[0] < 0)[:10]
        want += [(start, start + dt.timedelta(minutes=5), place, w.decode(), n, -r) for place, (r, w, n) in enumerate(best, 1)]
    got = spark_rows(topic.trending_words(spark, base), ["window_start", "window_end", "place", "word", "cnt", "rise"])
    assert_same_bag(got, want)


def test_store_drift_audit(spark, base):
    stored = {"hash": {}, "table": {}}
    for r in pq.read_table(f"{base}/kv_entries.parquet").to_pylist():
        if r["key"] == "wordcount":
            stored["hash"].setdefault(r["field"], set()).add(r["value"])
    for r in pq.read_table(f"{base}/word_store.parquet").to_pylist():
        stored["table"].setdefault(r["name"], set()).add(str(r["cnt"]))
    want = [(store, w, n, v) for w, (n, _) in brute.latest(base, 8).items() if w for store, held in stored.items()
            for v in held.get(w, {None}) if v != str(n)]
    assert_same_bag(spark_rows(topic.store_drift_audit(spark, base), ["store", "word", "expected", "stored"]), want)
