"""Operators on small rows built here, checked against sequential models."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from streamtables.functions.text import entity_tokens, like_no_escape, remove_stop_words, translate_offline
from streamtables.functions.times import format_instant, parse_instant, parse_sql_seconds
from streamtables.operators.changelog import reduce_with_deletes, running_count_reset
from streamtables.operators.joins import band_join
from streamtables.operators.ordering import Running, range_counts, running, sequence_number
from streamtables.operators.ranking import running_top_distinct, top_distinct
from streamtables.operators.routing import branch, edit_headers, filter_not
from streamtables.operators.windows import sessions
from streamtables.sources.codecs import SCORE_SCHEMA, decode_json
from streamtables.sources.tables import latest_by_key, split_keyed_lines


def test_stop_words_defaults_and_custom(spark):
    rows = [("The fox over the fox",), (" b  a c  ",), ("the, end",), (None,), ("",), ("   ",)]
    df = spark.createDataFrame(rows, "source string")
    got = [r[0] for r in df.select(remove_stop_words(F.col("source"))).collect()]
    assert got == ["fox fox", " b  c", "the, end", None, "", ""]
    custom = spark.createDataFrame([("The Fox",)], "source string")
    assert custom.select(remove_stop_words(F.col("source"), ["Fox"])).first()[0] == "the fox"
    assert custom.select(remove_stop_words(F.col("source"), [])).first()[0] == "the fox"


def test_entities_keep_punctuation_and_inner_empties(spark):
    df = spark.createDataFrame([("Bitcoin  #ethereum bitcoin, ",)], "t string")
    assert df.select(entity_tokens(F.col("t"))).first()[0] == ["bitcoin", "", "ethereum", "bitcoin,"]


def test_translate_only_known_other_languages(spark):
    df = spark.createDataFrame([("hola", "es"), ("hi", "en"), ("x", None), ("HI", "EN")], "t string, l string")
    got = [r[0] for r in df.select(translate_offline(F.col("t"), F.col("l"))).collect()]
    assert got == ["Translated: hola", "hi", "x", "Translated: HI"]


def test_time_parsing_and_formatting(spark):
    df = spark.createDataFrame(
        [("2020-11-23T09:02:00.000Z",), ("2020-11-23T09:03:06.5Z",), ("2020-11-23 09:02:00.000",), (None,), ("garbage",)], "t string"
    )
    got = [r[0] for r in df.select(format_instant(parse_instant(F.col("t")))).collect()]
    assert got == ["2020-11-23T09:02:00Z", "2020-11-23T09:03:06.500Z", None, None, None]
    sql = spark.createDataFrame([("2021-02-24 10:59:00",), ("2021-02-24T10:59:00",), ("2021-02-30 10:00:00",)], "t string")
    assert [r[0] is not None for r in sql.select(parse_sql_seconds(F.col("t"))).collect()] == [True, False, False]


def test_json_decode_status_and_partial_fields(spark):
    # Payloads made up for the test, including a deliberately truncated one.
    rows = [
        ('{"score": 600, "product_id": 3, "player_id": 7}',),
        ('{"player_id": 7, "score": "600", "product_id": 3.5, "extra": 1}',),
        ('{"score": 600.5, "product_id": 3',),
        (None,),
        ("[1, 2]",),
    ]
    df = decode_json(spark.createDataFrame(rows, "value string"), SCORE_SCHEMA)
    got = [tuple(r) for r in df.select("score", "product_id", "player_id", "status").collect()]
    assert got == [
        (600.0, 3, 7, "ok"),
        (None, None, 7, "ok"),
        (None, None, None, "malformed"),
        (None, None, None, "null"),
        (None, None, None, "malformed"),
    ]


def test_keyed_lines(spark):
    # Catalog lines made up for the test, including a blank line and a trailing carriage return.
    rows = [("1|{\"id\": 1}\r",), ("",), ("no separator",), (" 2 |a|b",)]
    df = split_keyed_lines(spark.createDataFrame(rows, "line string"))
    got = [tuple(r) for r in df.select("is_record", "record_key", "value").collect()]
    assert got == [(True, "1", '{"id": 1}'), (False, None, None), (False, None, None), (True, " 2 ", "a|b")]


def test_latest_by_key_deletes_and_revival(spark):
    rows = [("k", "a", 1), ("k", None, 2), ("j", "x", 1), ("j", None, 2), ("j", "y", 3)]
    df = spark.createDataFrame(rows, "key string, value string, o int")
    got = sorted(tuple(r) for r in latest_by_key(df, "key", order=("o",)).select("key", "value").collect())
    assert got == [("j", "y")]


def test_filter_not_and_branch(spark):
    # Names made up for the test.
    df = spark.createDataFrame([("randy",), (" randy",), (None,), ("Izzy",)], "n string")
    kept = filter_not(df, F.col("n").isNull() | (F.lower("n") == "randy"))
    assert sorted(r[0] for r in kept.collect()) == [" randy", "Izzy"]
    routed = branch(df, [("a", F.col("n") == "Izzy"), ("b", F.col("n").isNotNull())])
    assert sorted((r[0], r[1]) for r in routed.collect()) == [(" randy", "b"), ("Izzy", "a"), ("randy", "b")]


def test_header_edit(spark):
    schema = "headers array<struct<key:string,value:binary>>"
    df = spark.createDataFrame([([("firmware", b"1"), ("gw", b"2"), ("firmware", b"3")],), (None,)], schema)
    got = [[(h["key"], bytes(h["value"])) for h in r[0]] for r in df.select(edit_headers(F.col("headers"), "firmware", "hello", b"world")).collect()]
    assert got == [[("gw", b"2"), ("hello", b"world")], [("hello", b"world")]]


def test_like_without_escape(spark):
    df = spark.createDataFrame([("Night",), ("A Night_x",), ("night",), ("a\\Night",), (None,)], "t string")
    got = [r[0] for r in df.where(like_no_escape(F.col("t"), "%Night%")).collect()]
    assert got == ["Night", "A Night_x", "a\\Night"]
    assert df.where(like_no_escape(F.col("t"), "_Night")).count() == 0


def _random_keyed(spark, n=400, keys=3, seed=7):
    rnd = random.Random(seed)
    rows = [(f"k{rnd.randrange(keys)}", i, rnd.randrange(50), rnd.choice([None, "v", "w", "x"])) for i in range(n)]
    return rows, spark.createDataFrame(rows, "key string, o long, t long, v string")


def test_chunked_running_matches_plain_window(spark):
    rows, df = _random_keyed(spark)
    chunk = F.floor(F.col("o") / 7)
    got = running(df, ["key"], ["o"], chunk, [Running("s", "sum", F.col("t")), Running("m", "max", F.col("t"), inclusive=False)])
    w = Window.partitionBy("key").orderBy("o")
    want = df.withColumn("s", F.sum("t").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "m", F.max("t").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    assert sorted(map(tuple, got.select("key", "o", "s", "m").collect())) == sorted(map(tuple, want.select("key", "o", "s", "m").collect()))
    seq = sequence_number(df, ["key"], ["o"], chunk)
    want_seq = df.withColumn("seq", F.row_number().over(w))
    assert sorted(map(tuple, seq.select("key", "o", "seq").collect())) == sorted(map(tuple, want_seq.select("key", "o", "seq").collect()))


def test_running_count_reset_golden_and_random(spark):
    df = spark.createDataFrame([("k", i, v) for i, v in enumerate(["v", "v", "v", None, "v"])], "key string, o long, v string")
    got = [r[0] for r in running_count_reset(df, "key", "v", ["o"], F.floor(F.col("o") / 2)).orderBy("o").select("running_count").collect()]
    assert got == [1, 2, 3, None, 1]
    rows, rdf = _random_keyed(spark)
    out = {(r.key, r.o): r.running_count for r in running_count_reset(rdf, "key", "v", ["o"], F.floor(F.col("o") / 5)).collect()}
    counts = {}
    for key, o, _, v in rows:
        if v is None:
            counts[key] = 0
            assert out[(key, o)] is None
        else:
            counts[key] = counts.get(key, 0) + 1
            assert out[(key, o)] == counts[key]


def _reduce_model(values):
    state, out = None, []
    for v in values:
        if state is None:
            state = v
        elif v == "check-out":
            state = None
        else:
            state = "test"
        out.append(state)
    return out


def test_reduce_with_deletes_matches_sequential_model(spark):
    rnd = random.Random(3)
    rows = []
    for k in range(60):
        n = rnd.randrange(1, 9)
        for i in range(n):
            rows.append((f"p{k}", i, rnd.choice(["check-in", "check-out", "check-out", "other"])))
    df = spark.createDataFrame(rows, "key string, o long, v string")
    got = {(r.key, r.o): r.stored for r in reduce_with_deletes(df, "key", "v", ["o"], F.floor(F.col("o") / 3), "check-out", "test").collect()}
    by_key = {}
    for key, o, v in rows:
        by_key.setdefault(key, []).append((o, v))
    for key, items in by_key.items():
        model = _reduce_model([v for _, v in items])
        assert [got[(key, o)] for o, _ in items] == model


def test_top_distinct_first_arrival_wins(spark):
    # Scores of the leaderboard walkthrough, then a tied later score that must not enter.
    rows = [(1, 1000.0, 1, 1), (1, 2000.0, 2, 2), (1, 4000.0, 3, 3), (1, 500.0, 4, 4), (1, 4000.0, 4, 5),
            (6, 800.0, 1, 6), (6, 2500.0, 2, 7), (6, 9000.0, 3, 8), (6, 1200.0, 4, 9)]
    df = spark.createDataFrame(rows, "product_id long, score double, player_id long, o long")
    got = sorted(tuple(r) for r in top_distinct(df, ["product_id"], "score", ["o"], ["player_id"]).select("product_id", "rank", "player_id").collect())
    assert got == [(1, 1, 3), (1, 2, 2), (1, 3, 1), (6, 1, 3), (6, 2, 2), (6, 3, 4)]


def test_running_top_distinct_matches_sequential_model(spark):
    rnd = random.Random(11)
    rows = []
    for p in (1, 2):
        for seq in range(1, 120):
            rows.append((p, seq, 0, seq, float(rnd.randrange(20)), seq % 5, f"n{seq}", f"g{p}",
                         dt.datetime(2025, 3, 3) + dt.timedelta(seconds=seq)))
    schema = "product_id long, seq long, log_partition int, log_offset long, score double, player_id long, player_name string, game_name string, log_time timestamp"
    df = spark.createDataFrame(rows, schema)
    got = {(r.product_id, r.seq): [(e.score, e.player_id) for e in r.top] for r in running_top_distinct(df, chunk_rows=17).collect()}
    for p in (1, 2):
        held = []
        for r in [x for x in rows if x[0] == p]:
            if all(h[0] != r[4] for h in held):
                held = sorted(held + [(r[4], r[1], r[5])], key=lambda h: (-h[0], h[1]))[:3]
            assert got[(p, r[1])] == [(h[0], h[2]) for h in held]


def test_band_join_matches_brute_force(spark):
    rnd = random.Random(5)
    left = [(f"k{rnd.randrange(3)}", rnd.randrange(0, 600_000)) for _ in range(80)]
    right = [(f"k{rnd.randrange(3)}", rnd.randrange(0, 600_000)) for _ in range(80)]
    left += [("k0", 1_000_000)]
    right += [("k0", 1_060_000), ("k0", 1_060_001)]
    ldf = spark.createDataFrame(left, "key string, a long")
    rdf = spark.createDataFrame(right, "key string, b long")
    got = sorted(tuple(r) for r in band_join(ldf, rdf, ["key"], "a", "b", 60_000).select("key", "a", "b").collect())
    want = sorted((k, a, b) for k, a in left for k2, b in right if k == k2 and abs(a - b) <= 60_000)
    assert got == want


def test_range_counts_and_sessions_match_brute_force(spark):
    rnd = random.Random(9)
    ms = sorted({rnd.randrange(0, 200_000) for _ in range(150)} | {300_000, 305_000, 310_001})
    df = spark.createDataFrame([("k", m, dt.datetime(2025, 1, 1) + dt.timedelta(milliseconds=m)) for m in ms], "key string, ms long, t timestamp")
    got = {r.ms: r.n for r in range_counts(df, ["key"], "ms", 1, 5001, "n", chunk_ms=20_000).collect()}
    assert got == {m: sum(1 for u in ms if m + 1 <= u <= m + 5001) for m in ms}
    sess = sorted((r.pulse_count, r.session_start) for r in sessions(df, ["key"], "t", 5_000, chunk_ms=10_000).collect())
    expected, start, count, prev = [], None, 0, None
    for m in ms:
        if prev is not None and m - prev > 5_000:
            expected.append((count, dt.datetime(2025, 1, 1) + dt.timedelta(milliseconds=start)))
            start, count = None, 0
        start = m if start is None else start
        count += 1
        prev = m
    expected.append((count, dt.datetime(2025, 1, 1) + dt.timedelta(milliseconds=start)))
    assert sess == sorted(expected)


def test_validity_intervals_match_lead(spark):
    from streamtables.operators.joins import validity_intervals

    rnd = random.Random(21)
    rows = []
    for i in range(300):
        t = dt.datetime(2025, 3, 3) + dt.timedelta(minutes=rnd.randrange(0, 600))
        rows.append((f"k{rnd.randrange(3)}", t, rnd.randrange(2), i, "v"))
    df = spark.createDataFrame(rows, "record_key string, log_time timestamp, log_partition int, log_offset long, value string")
    got = sorted(map(tuple, validity_intervals(df, "record_key").select("record_key", "log_offset", "valid_from", "valid_to").collect()))
    w = Window.partitionBy("record_key").orderBy("log_time", "log_partition", "log_offset")
    want = sorted(map(tuple, df.select("record_key", "log_offset", F.col("log_time").alias("valid_from"), F.lead("log_time").over(w).alias("valid_to")).collect()))
    assert got == want


def test_asof_join_matches_brute_force(spark):
    from streamtables.operators.joins import asof_join

    rnd = random.Random(23)
    start = dt.datetime(2025, 3, 3)
    # Few distinct times, so that many updates and rows share one.
    updates = [(f"k{rnd.randrange(3)}", start + dt.timedelta(minutes=rnd.randrange(0, 300, 10)), 0, i, rnd.choice([None, f"v{i}"])) for i in range(120)]
    asks = [(i, rnd.choice(["k0", "k1", "k2", "k9", None]), start + dt.timedelta(minutes=rnd.randrange(0, 300, 10))) for i in range(120)]
    table = spark.createDataFrame(updates, "record_key string, log_time timestamp, log_partition int, log_offset long, name string")
    stream = spark.createDataFrame(asks, "id int, key string, log_time timestamp")
    got = {r.id: r.name for r in asof_join(stream, table, F.col("key"), "record_key", ["name"]).collect()}
    want = {}
    for i, key, t in asks:
        before = [u for u in updates if u[0] == key and u[1] <= t]
        if before:
            want[i] = max(before, key=lambda u: u[1:4])[4]
    assert got == want


def test_stop_words_as_sql_function(spark):
    from streamtables.functions.text import register_sql_functions

    register_sql_functions(spark)
    row = spark.sql("SELECT remove_stop_words('The fox over the fox') AS a, remove_stop_words('The Fox', array('Fox')) AS b, "
                    "remove_stop_words(CAST(NULL AS STRING)) AS c").first()
    assert (row.a, row.b, row.c) == ("fox fox", "the fox", None)
