"""Operators on small hand-made inputs, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import assert_same_bag
from wordtally.functions import formats
from wordtally.functions.text import file_lines, tokens
from wordtally.operators import alerts, counts, scan, tokens as tok, upserts

T0 = dt.datetime(2024, 1, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


LINES = ["Spark Hadoop Spark", "Storm  spark", " kafka_a kafkaXb", "Hadoop,  ", "", "   ", "a\tb 数据", None]


def test_tokenize_keeps_inner_and_leading_empty_tokens(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(LINES)], "id int, line string")
    got = {r["id"]: r["t"] for r in df.select("id", tokens(F.col("line")).alias("t")).collect()}
    assert got[0] == ["Spark", "Hadoop", "Spark"]
    assert got[1] == ["Storm", "", "spark"]
    assert got[2] == ["", "kafka_a", "kafkaXb"]
    assert got[3] == ["Hadoop,"]
    assert got[4] == [""]
    assert got[5] == []
    assert got[6] == ["a\tb", "数据"]
    assert got[7] is None
    totals = counts.word_totals(tok.tokenize(df, position=False))
    assert {r["word"]: r["cnt"] for r in totals.collect()}[""] == 3
    assert totals.agg(F.sum("cnt")).first()[0] == 13


def test_tokenize_matches_python_split(spark):
    # Made-up strings over a tiny alphabet with spaces, tabs and ideographic spaces.
    import itertools

    alphabet = ["a", " ", "\t", "　"]
    lines = ["".join(p) for n in range(5) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = {r["line"]: r["t"] for r in df.select("line", tokens(F.col("line")).alias("t")).collect()}
    for s in lines:
        want = [""] if s == "" else s.split(" ")
        while s != "" and want and want[-1] == "":
            want.pop()
        assert got[s] == want, s


def test_allow_list_and_routing(spark):
    df = tok.tokenize(spark.createDataFrame([(s,) for s in LINES], "line string"), position=False)
    allowed = counts.word_totals(tok.keep_words(df, ["Spark", "Hadoop", "Storm"]))
    assert {r["word"]: r["cnt"] for r in allowed.collect()} == {"Spark": 2, "Hadoop": 1, "Storm": 1}
    routed = tok.route_by_prefix(df, "kafka_")
    sizes = {r["route"]: r["count"] for r in routed.groupBy("route").count().collect()}
    assert sizes == {"kafka": 1, "local": 12}
    assert tok.select_route(routed, "kafka").first()["word"] == "kafka_a"


def test_file_lines(spark):
    contents = ["a\r\nb\rc\n", "x", "", "\n", "p\n\nq", "﻿bom\r"]
    df = spark.createDataFrame([(c,) for c in contents], "content string")
    got = [r["l"] for r in df.select(file_lines(F.col("content")).alias("l")).collect()]
    assert got == [["a", "b\rc"], ["x"], [], [""], ["p", "", "q"], ["﻿bom"]]


def test_window_counts_and_latest(spark):
    rows = [(at(0), "a b a"), (at(4.999), "a"), (at(5), "a"), (at(8), "b"), (at(15), "a"), (at(30), "b")]
    df = tok.tokenize(spark.createDataFrame(rows, "ts timestamp, line string"), ["ts"], position=False)
    want = {
        5: {(0, "a"): 3, (0, "b"): 1, (5, "a"): 1, (5, "b"): 1, (15, "a"): 1, (30, "b"): 1},
        8: {(0, "a"): 4, (0, "b"): 1, (8, "a"): 1, (8, "b"): 1, (24, "b"): 1},
        15: {(0, "a"): 4, (0, "b"): 2, (15, "a"): 1, (30, "b"): 1},
        30: {(0, "a"): 5, (0, "b"): 2, (30, "b"): 1},
    }
    for size, expected in want.items():
        w = counts.window_counts(df, "ts", f"{size} seconds")
        got = {((r["window_start"] - T0).total_seconds(), r["word"]): r["cnt"] for r in w.collect()}
        assert got == expected
    latest = counts.latest_per_key(counts.window_counts(df, "ts", "8 seconds"))
    assert {r["word"]: r["cnt"] for r in latest.collect()} == {"a": 1, "b": 1}


def test_running_count_on_hot_key(spark):
    # One key holds most rows; the scan must still number every row 1..n.
    rows = [("hot", i) for i in range(30000)] + [(f"w{i % 97}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "word string, o long")
    got = scan.running_count(df, ["word"], ["o"], partitions=6)
    per = {r["word"]: (r["n"], r["mx"], r["s"]) for r in got.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), F.max("cnt").alias("mx"), F.sum("cnt").alias("s")).collect()}
    for w, (n, mx, s) in per.items():
        assert mx == n and s == n * (n + 1) // 2
    ordered = got.where("word = 'hot'").where("cnt != o + 1").count()
    assert ordered == 0


def test_a_hot_key_is_numbered_in_many_blocks(spark, capsys):
    rows = spark.range(20000).select(
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("w"), F.col("id").cast("string"))).alias("word"),
        F.when(F.col("id") > 10, F.col("id")).alias("o"), "id")
    per_block = scan._in_blocks(rows, ["word"], ["o"], 8).where("word = 'hot'").groupBy(scan._BLOCK).count().collect()
    assert len(per_block) > 20 and max(r["count"] for r in per_block) < 1000
    counted = scan.running_count(rows, ["word"], ["o", "id"], partitions=8)
    counted.explain()
    assert "Python" not in capsys.readouterr().out
    got = counted.where("word = 'hot'").orderBy("id").collect()
    assert [r["cnt"] for r in got] == list(range(1, 10001))


def test_prior_max_across_partitions(spark):
    rows = [("k", i, (i * 7919) % 1000) for i in range(5000)] + [("j", i, 5) for i in range(10)]
    df = spark.createDataFrame(rows, "key string, o long, v long")
    got = {(r["key"], r["o"]): r["p"] for r in scan.prior_max(df, ["key"], ["o"], "v", "p", partitions=5).collect()}
    best = {}
    for key, o, v in sorted(rows):
        assert got[(key, o)] == best.get(key)
        best[key] = max(best.get(key, v), v)


def test_alerts_and_pending(spark):
    cnts = [11, 10, 12, 3, 13, 2, 14, 15, 16, 17]
    rows = [("a", at(30 * (i + 1)), c) for i, c in enumerate(cnts)] + [("b", at(30), 50), ("b", at(60), 60)]
    df = spark.createDataFrame(rows, "word string, window_end timestamp, cnt long")
    fired = alerts.threshold_alerts(df, 10, 2).collect()
    got = sorted((r["word"], (r["fired_at"] - T0).total_seconds(), r["breaches"], r["message"]) for r in fired)
    assert got == [
        ("a", 150, [11, 12, 13], "a 超过指定阀值:10,2次"),
        ("a", 270, [14, 15, 16], "a 超过指定阀值:10,2次"),
    ]
    pend = alerts.pending_breaches(df, 10, 2).where("word = 'a'").orderBy("window_end")
    assert [r["pending"] for r in pend.collect()] == [1, 1, 2, 2, 3, 0, 1, 2, 3, 1]


def test_formats(spark):
    df = spark.createDataFrame([("a", 3)], "word string, cnt long")
    r = df.select(
        formats.pair_text(F.col("word"), F.col("cnt")).alias("f1"),
        formats.key_count_text(F.col("word"), F.col("cnt")).alias("f2"),
        formats.kafka_key(F.col("word")).alias("k"),
        formats.kafka_value(F.col("word"), F.col("cnt")).alias("v"),
        formats.result_record_text(F.lit(None).cast("long"), F.col("word"), F.col("cnt"), F.lit(None).cast("timestamp")).alias("f4"),
        formats.alert_message(F.col("word"), 10, 2).alias("f5"),
    ).first()
    assert r["f1"] == "(a,3)"
    assert r["f2"] == " key:a cnt:3"
    assert bytes(r["k"]) == b"a" and bytes(r["v"]) == b" name:a value:3"
    assert r["f4"] == "WordCntResultDo{id=null, name='a', cnt=3, update_time=null}"
    assert r["f5"] == "a 超过指定阀值:10,2次"


ENTRIES = [("msg", None, "hello", at(60)), ("cnt:a", None, "4", None), ("old", None, "x", at(10)),
           ("words", "a", "4", None), ("words", "b", "1", None)]
SCHEMA = "key string, field string, value string, expires_at timestamp"
REQ_SCHEMA = "request_id long, op string, key string, field string, seconds long"


def test_store_upsert_replay_and_order(spark):
    store = spark.createDataFrame(
        [(1, "a", 9, at(0)), (2, "a", 9, at(0)), (3, "A ", 1, at(0))], "id long, name string, cnt long, update_time timestamp")
    batch1 = spark.createDataFrame([("a", 3, at(8)), ("b", 1, at(8))], "word string, cnt long, window_end timestamp")
    s1 = upserts.store_upsert(store, batch1)
    s1 = spark.createDataFrame(s1.collect(), s1.schema)
    batch2 = spark.createDataFrame([("a", 2, at(24)), ("b", 7, at(4))], "word string, cnt long, window_end timestamp")
    s2 = upserts.store_upsert(s1, batch2)
    s2 = spark.createDataFrame(s2.collect(), s2.schema)
    again = upserts.store_upsert(s2, batch2)
    rows = sorted((r["id"], r["name"], r["cnt"]) for r in again.collect())
    assert rows[:3] == [(1, "a", 2), (2, "a", 2), (3, "A ", 1)]
    assert [(n, c) for i, n, c in rows[3:]] == [("b", 1)] and rows[3][0] > 3
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in s2.collect())


def test_hash_and_key_upserts(spark):
    entries = spark.createDataFrame(ENTRIES + [("wordcount", "a", "1", at(99))], SCHEMA)
    totals = spark.createDataFrame([("a", 5), ("z", 2)], "word string, cnt long")
    got = {(r["key"], r["field"]): (r["value"], r["expires_at"]) for r in upserts.hash_upsert(entries, totals, "wordcount").collect()}
    assert got[("wordcount", "a")] == ("5", at(99)) and got[("wordcount", "z")] == ("2", at(99))
    latest = spark.createDataFrame([("a", 7, at(16))], "word string, cnt long, window_end timestamp")
    got = {(r["key"], r["field"]): (r["value"], r["expires_at"]) for r in upserts.key_upsert(entries, latest, "cnt:", 3600).collect()}
    assert got[("cnt:a", None)] == ("7", at(3616)) and len(got) == len(ENTRIES) + 1
