import pytest
from pyspark.sql import functions as F

from tidepool.operators import logs, people
from tidepool.operators.collections import (
    append, celsius_to_fahrenheit, fold_sum, intersection, reduce_sum, sample_n, subtract_keep_repeats,
)
from tidepool.operators.text import first_n, first_or_fail, token_rows, top_values

LEFT = [-4, -4, 12, 60, None]
RIGHT = [12, 12, -7, 400]


def nums(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value long")


def values(df):
    return sorted((r.value for r in df.collect()), key=lambda v: (v is not None, v))


def test_set_operations(spark):
    a, b = nums(spark, LEFT), nums(spark, RIGHT)
    assert values(append(a, b)) == [None, -7, -4, -4, 12, 12, 12, 60, 400]
    assert values(intersection(a, b)) == [12]
    assert values(subtract_keep_repeats(a, b, ["value"])) == [None, -4, -4, 60]
    assert values(subtract_keep_repeats(b, a, ["value"])) == [-7, 400]
    assert values(subtract_keep_repeats(a, nums(spark, [None, 60]), ["value"])) == [-4, -4, 12]
    assert values(intersection(a, nums(spark, [None]))) == [None]


def test_reduce_and_fold(spark):
    df = nums(spark, [-250, 75, 75, None, 4]).select(F.col("value").cast("double").alias("v"))
    assert reduce_sum(df, "v").first().total == -96.0
    empty = df.where("v > 100")
    with pytest.raises(Exception):
        reduce_sum(empty, "v").collect()
    r = fold_sum(empty.repartition(3), "v").first()
    assert (r.total, r.n) == (0.0, 0)


def test_fahrenheit(spark):
    df = spark.createDataFrame([(c,) for c in [-273.15, -40.0, 0.0, 37.0, 999.9, None]], "c double")
    got = [r.f for r in df.select(celsius_to_fahrenheit("c").alias("f")).collect()]
    assert got == [pytest.approx(f) for f in (-459.67, -40.0, 32.0, 98.6, 1831.82)] + [None]


def test_sample_n(spark):
    df = nums(spark, [7 * i - 90 for i in range(25)]).repartition(3)
    s = values(sample_n(df, 6, seed=5))
    assert len(s) == 6 and len(set(s)) == 6
    assert len(values(sample_n(df, 30, seed=5))) == 25
    assert values(sample_n(df.repartition(5), 6, seed=5)) == s


# People made up for these tests.
PEOPLE = [("Ines", None, "Varga", "welder", ["arc", "night shift"]),
          ("Tomo", "K", "Lindqvist", "pilot", None),
          ("Tomo", "K", "Lindqvist", "pilot", None),
          ("Oda", None, None, "pilot", ["gliders", "gliders"]),
          ("Wren", None, "Osei", " pilot", ["Gliders"]),
          ("Ada", None, "Quist", None, [])]


def test_people(spark):
    df = spark.createDataFrame(PEOPLE, "fname string, mi string, lname string, pos string, tags array<string>")
    names = [r.full_name for r in people.names_with_position(df, "pilot").collect()]
    assert sorted(map(str, names)) == ["None", "Tomo Lindqvist", "Tomo Lindqvist"]
    assert [r.full_name for r in people.names_with_tag(df, "night shift").collect()] == ["Ines Varga"]
    assert people.names_with_tag(df, "night").count() == 0
    assert [r.full_name for r in people.names_with_tag(df, "gliders").collect()] == [None]
    copies = {(r.fname, r.pos): r.copies for r in people.distinct_people(df).collect()}
    assert copies[("Tomo", "pilot")] == 2 and len(copies) == 5
    groups = {r.pos: r for r in people.people_by_position(df).collect()}
    assert groups["pilot"].size == 3 and groups["welder"].size == 1


def test_roster(spark):
    # Roster documents made up for this test, three of them broken.
    doc = ('{"people": [{"fname": "Ines", "lname": "Varga", "tags": ["arc", "night shift"]},'
           '{"fname": "Wren", "lname": "Osei", "tags": []}, 5, {"fname": "Oda", "tags": [1]}]}')
    docs = spark.createDataFrame([(1, doc), (2, '{"staff": []}'), (3, '{"people": {}}'), (4, '{"people": [')],
                                 "doc_id long, body string")
    rows = people.roster_people(docs).orderBy("doc_id", "position").collect()
    assert [r.fname for r in rows] == ["Ines", "Wren", None, "Oda"]
    assert rows[1].tags == [] and rows[3].tags is None
    assert [r.full_name for r in people.roster_names_with_tag(docs, "arc").collect()] == ["Ines Varga"]
    assert sorted(r.doc_id for r in people.roster_quarantine(docs).collect()) == [2, 3, 4]


LOG = ["f0 f1 f2 f3 f4 f5 f6 /a f8 f9 f10 200", "g0 f1 f2 f3 f4 f5 f6 /a f8 f9 f10 200",
       "f0 f1 f2 f3 f4 f5 f6 /b f8 f9 f10 200", "f0  f2 f3 f4 f5 f6 /a f8 f9 f10 404", "too short", ""]


def lines(spark):
    return spark.createDataFrame([("log", i + 1, v) for i, v in enumerate(LOG)], "path string, line_no long, value string")


def test_log_report(spark):
    rep = {r.status: [(p.status, p.path) for p in r.pairs] for r in logs.status_report(lines(spark)).collect()}
    assert rep == {"200": [("200", "/a"), ("200", "/b")], "404": [("404", "/a")]}
    with pytest.raises(Exception):
        logs.status_report(lines(spark), strict=True).collect()
    short = {r.line_no: r.fields for r in logs.short_lines(lines(spark)).collect()}
    assert short == {5: 2, 6: 1}
    pairs = [(r.position, r.status, r.path) for r in logs.sorted_pairs(lines(spark)).orderBy("position").collect()]
    assert pairs == [(1, "200", "/a"), (2, "200", "/b"), (3, "404", "/a")]


def test_log_sample_is_repeatable(spark):
    big = spark.range(5000).select(F.lit("p").alias("path"), F.col("id").alias("line_no"), F.lit("x").alias("value"))
    a = logs.sample_lines(big, 0.1, seed=3)
    b = logs.sample_lines(big.repartition(7), 0.1, seed=3)
    assert sorted(r.line_no for r in a.collect()) == sorted(r.line_no for r in b.collect())
    assert abs(a.count() - 500) <= 4 * (5000 * 0.1 * 0.9) ** 0.5 + 1


def test_top_take_first(spark):
    df = spark.createDataFrame([("t", 1, "b Z c a c")], "path string, line_no long, value string")
    toks = token_rows(df)
    assert toks.count() == 5
    assert [r.token for r in top_values(toks, "token", 3).orderBy("rank").collect()] == ["c", "c", "b"]
    order = ["path", "line_no", "position"]
    assert [r.token for r in first_n(toks, order, 3, order + ["token"]).orderBy("rank").collect()] == ["b", "Z", "c"]
    assert first_or_fail(toks, order, order + ["token"]).first().token == "b"
    with pytest.raises(Exception):
        first_or_fail(toks.where("token = 'none'"), order, order + ["token"]).collect()
