"""Spark results against plain-Python or pandas versions of the same rules."""
import json
import math
import random
import string

import pandas as pd

from lakeshore.operators.relational import first_per_key
from lakeshore.plans import events, tallies, trip_reports

PUNCT_AND_DIGITS = set(string.punctuation) | set(string.digits)
# characters that stress case mapping, whitespace and punctuation rules
POOL = (list("aAzZ09 .,-_'#!?") + ["\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1f", "\x85",
        "\xa0", " ", " ", "　", "É", "é", "ß", "İ", "Σ", "ǅ", "Ж", "字", "😀", "ﬁ"])


def python_words(messages):
    out = []
    for message in messages:
        if message is None:
            continue
        for piece in message.split(" "):
            word = "".join(ch for ch in piece.lower() if ch not in PUNCT_AND_DIGITS).strip()
            if word:
                out.append(word)
    return out


def test_word_cleaning_matches_python_rules(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        messages = ["".join(rng.choice(POOL) for _ in range(rng.randint(0, 25)))
                    for _ in range(rng.randint(0, 3))]
        rows.append((str(i), "PushEvent", json.dumps([{"message": m} for m in messages]), messages))
    flat = spark.createDataFrame([r[:3] for r in rows], "id string, type string, payload_commits string")
    got = {}
    for r in events.commit_words(flat).collect():
        got.setdefault(r.github_event_foreign_key, []).append(r.word)
    counts = {r.id: r.words_count for r in events.push_commit_stats(flat).collect()}
    for key, _, _, messages in rows:
        want = python_words(messages)
        assert sorted(got.get(key, [])) == sorted(want), (key, messages)
        assert counts[key] == len(want)


def test_first_per_key_matches_pandas(spark):
    rng = random.Random(3)
    data = [(rng.choice([1, 2, None]), rng.randint(0, 5), rng.choice([None, 1.5, 2.5, -1.0]),
             rng.choice([None, "a", "b"])) for _ in range(300)]
    df = spark.createDataFrame(data, "k1 int, k2 int, x double, y string")
    got = sorted(first_per_key(df, ["k1", "k2"], ["x", "y"]).collect(), key=str)
    pdf = pd.DataFrame(data, columns=["k1", "k2", "x", "y"])
    want = []
    for _, group in pdf.groupby(["k1", "k2"], dropna=False):
        first = group.sort_values(["x", "y"], na_position="last", kind="stable").iloc[0]
        want.append(tuple(None if (isinstance(v, float) and math.isnan(v)) or v is None else v
                          for v in first))
    norm = [tuple(None if v is None else (int(v) if i < 2 else v) for i, v in enumerate(r)) for r in want]
    assert [tuple(r) for r in got] == sorted(norm, key=str)


def test_approximate_results_within_their_bounds(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        exact = trip_reports.fhv_distinct_bases(spark, d).first().bases
        approx = trip_reports.approx_distinct_bases(spark, d).first().approx_bases
        assert abs(approx - exact) <= 0.05 * exact
        totals = sorted(r.population for r in tallies.population_by_country(
            spark.read.parquet(f"{d}/population_grid.parquet")).collect() if r.population is not None)
        value = tallies.approx_median_country_population(spark, d).first().approx_median
        n = len(totals)
        ranks = [i + 1 for i, v in enumerate(totals) if v == value]
        assert ranks and min(abs(r - math.ceil(n / 2)) for r in ranks) <= max(1, 0.01 * n)


def test_population_parsing_rules(spark):
    lines = spark.createDataFrame(
        [("1\t2\t3.5", "A"), ("1\t2\tNaN", "A"), ("latitude\tlongitude\tpopulation", "A"),
         ("1\t2", "B"), ("1,2,3", "B"), ("", "B"), ("1\t2\tinf", "C"), ("1\t2\t0.1", None)],
        "_c0 string, country string")
    got = {r.country: r.population for r in tallies.population_by_country(lines).collect()}
    assert got["A"] == 3.5 and got["B"] is None and got["C"] is None
    assert abs(got[None] - 0.1) < 1e-7   # a 32-bit float, widened
    etl = {r.etl_time for r in tallies.population_by_country(lines).collect()}
    assert len(etl) == 1


def test_trips_per_month_label_uses_english_abbreviations(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.datetime(2088, 12, 1),), (dt.datetime(2019, 1, 31, 23),)],
                               "pickup_datetime timestamp_ntz")
    got = {r.ym: r.cnt for r in trip_reports.trips_per_month_label(df, "pickup_datetime").collect()}
    assert got == {"Dec 2088": 1, "Jan 2019": 1}


def test_plain_tokens_match_python_split(spark):
    rng = random.Random(11)
    messages = ["".join(rng.choice(POOL) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    flat = spark.createDataFrame([("1", "PushEvent", json.dumps([{"message": m} for m in messages]))],
                                 "id string, type string, payload_commits string")
    got = {r.word: r["count"] for r in events.plain_token_counts(flat).collect()}
    want = {}
    for m in messages:
        for token in m.split():
            want[token] = want.get(token, 0) + 1
    assert got == want


def test_exact_median_matches_the_full_median(spark):
    import statistics
    rng = random.Random(5)
    for n in (1, 2, 7, 1000, 1001, 5000):
        data = [(float(rng.choice([rng.randint(0, 50), rng.random()])),) for _ in range(n)]
        df = spark.createDataFrame(data + [(None,)], "x double")
        got = tallies.exact_median(df, "x").first().median
        assert got == statistics.median(v for (v,) in data), n
    for data in ([1.0] * 500 + [2.0] * 500, [3.0] * 999, [1.0] * 300 + [2.0] * 2 + [5.0] * 300):
        df = spark.createDataFrame([(x,) for x in data], "x double")
        assert tallies.exact_median(df, "x").first().median == \
            statistics.median(data)
    empty = spark.createDataFrame([(None,)], "x double")
    assert tallies.exact_median(empty, "x").first().median is None


def test_range_bucket_matches_counting_bounds(spark):
    from lakeshore.functions.columns import range_bucket
    rng = random.Random(13)
    settings = [(0, 43, 5), (-10, 10, 3), (5, 5, 1), (1, 100, 7)]
    values = [rng.randint(-20, 120) for _ in range(300)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    cols = [range_bucket("x", a, b, c).alias(f"b{i}") for i, (a, b, c) in enumerate(settings)]
    for row in df.select("x", *cols).collect():
        for i, (a, b, c) in enumerate(settings):
            want = None if row.x is None else sum(1 for bound in range(a, b + 1, c) if bound <= row.x)
            assert row[f"b{i}"] == want, (row.x, a, b, c)
