"""Properties of the distribution, correlation and evaluation operators on generated data."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.operators import sentiment

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-1e3, 1e3, allow_nan=False)),
                  min_size=0, max_size=40)


def long_df(spark, vals):
    return spark.createDataFrame([("s", v) for v in vals], "series string, value double")


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from([0.0, 0.25, 0.5, 0.75, 1.0]), st.sampled_from([0.0, 1.0])),
                     min_size=1, max_size=40))
def test_recall_never_falls_as_threshold_falls(spark, rows):
    df = spark.createDataFrame(rows, "prediction double, positive double")
    curve = sentiment.precision_recall_by_threshold(df).collect()
    assert [r.threshold for r in curve] == sorted({s for s, _ in rows}, reverse=True)
    positives = sum(1 for _, label in rows if label == 1.0)
    if positives == 0:
        assert all(r.recall is None for r in curve)
        return
    recalls = [r.recall for r in curve]
    assert recalls == sorted(recalls) and recalls[-1] == 1.0
    assert math.isclose(curve[-1].precision, positives / len(rows))


@SETTINGS
@given(vals=st.lists(st.tuples(st.integers(0, 30), st.integers(-5, 5)), min_size=1, max_size=60, unique_by=lambda t: t[0]),
       parts=st.integers(1, 6))
def test_running_sums_and_positions_match_a_sequential_scan(spark, vals, parts):
    from pyspark.sql import functions as F

    from revlens.operators.ordering import global_positions, running_sums
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.createDataFrame(vals, "k int, v int").repartition(parts)
        sums = {r.k: r.v_running for r in running_sums(df, [F.desc("k")], ["v"]).collect()}
        pos = {r.k: r.position for r in global_positions(df, [F.desc("k")]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    total = 0
    for i, (k, v) in enumerate(sorted(vals, reverse=True)):
        total += v
        assert sums[k] == total and pos[k] == i


def java_split(text: str, sep_pattern: str) -> list[str]:
    """Java's String.split(regex): no match gives the whole string; trailing empty pieces are dropped."""
    import re
    if re.search(sep_pattern, text) is None:
        return [text]
    parts = re.split(sep_pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def brute_force_words(text: str) -> list[str]:
    """Replace non-word runs by a space, lower-case, split on single spaces (the word-report rule)."""
    import re
    return java_split(re.sub(r"[^A-Za-z0-9_]+", " ", text).lower(), " ")


texts = st.text(alphabet=st.sampled_from(list("aZ9_ x!.,'\n") + ["é", "😀", "中", "\u212a", "\u0130"]), max_size=25)


@SETTINGS
@given(batch=st.lists(st.tuples(texts, st.sampled_from([1.0, 3.0, 4.0, 5.0])), min_size=1, max_size=12))
def test_word_counts_match_brute_force(spark, batch):
    from collections import Counter

    from revlens.functions import ENGLISH_STOP_WORDS
    from revlens.operators.reports import word_counts
    df = spark.createDataFrame(batch, "text string, stars double")
    got = {(r.sentiment, r.word): r["count"] for r in word_counts(df).collect()}
    expected = Counter()
    for text, stars in batch:
        sentiment = "positive" if stars > 3 else "negative"
        for w in brute_force_words(text):
            if w not in ENGLISH_STOP_WORDS:
                expected[(sentiment, w)] += 1
    assert got == dict(expected)


@SETTINGS
@given(lists=st.lists(st.text(alphabet=st.sampled_from(list("ab ,")), max_size=12), min_size=1, max_size=15))
def test_list_length_matches_java_split(spark, lists):
    from revlens.functions import list_length
    df = spark.createDataFrame([(s,) for s in lists], "s string")
    got = [r[0] for r in df.select(list_length("s")).collect()]
    assert got == [len(java_split(s, ",")) for s in lists]


def strict_time(s: str):
    """Brute force: exactly yyyy-MM-dd HH:mm:ss with ASCII digits, and a real calendar time."""
    import datetime as dt
    import re
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s) is None:
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


times = st.builds(lambda y, mo, d, h, mi, se, form: form.format(y=y, mo=mo, d=d, h=h, mi=mi, se=se),
                  st.integers(1900, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
                  st.integers(0, 61), st.integers(0, 61),
                  st.sampled_from(["{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{se:02d}",
                                   "{y:04d}-{mo}-{d} {h}:{mi}:{se}", "{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{se:02d}Z",
                                   " {y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{se:02d}",
                                   "{d:02d}-{mo:02d}-{y:04d} {h:02d}:{mi:02d}:{se:02d}",
                                   "{y:04d}/{mo:02d}/{d:02d} {h:02d}:{mi:02d}:{se:02d}"]))


@SETTINGS
@given(samples=st.lists(times, min_size=1, max_size=30))
def test_calendar_time_matches_strict_parse(spark, samples):
    from revlens.functions import calendar_time
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    assert [r[0] for r in df.select(calendar_time("s")).collect()] == [strict_time(s) for s in samples]


def java_join_year(text: str):
    """The text before the first '-' of the part before the first space, read as a 32-bit integer."""
    import re
    head = text.partition(" ")[0].partition("-")[0]
    if re.fullmatch(r"[+]?[0-9]+", head) is None:
        return None
    value = int(head)
    return value if value < 2 ** 31 else None


signups = st.text(alphabet=st.sampled_from(list("0129-/ :+x")), max_size=16)


@SETTINGS
@given(values=st.lists(signups, min_size=1, max_size=20))
def test_join_year_matches_java_parsing(spark, values):
    import datetime as dt

    from revlens.operators.reports import user_details
    rows = [(f"u{i}", 1, 4.0, v, "None") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "user_id string, review_count bigint, average_stars double, "
                                     "yelping_since string, friends string")
    got = {r.user_id: r.yelping_for for r in user_details(df, dt.date(2024, 7, 1)).collect()}
    expected = {f"u{i}": 2024 - y for i, v in enumerate(values) if (y := java_join_year(v)) is not None
                and -2 ** 31 <= 2024 - y}
    assert got == expected
