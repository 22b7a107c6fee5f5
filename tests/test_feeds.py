import json
from datetime import datetime, timedelta, timezone

from tidepool.operators import feeds
from tidepool.operators.text import space_word_count
from tidepool.schemas import FEED_RESPONSE

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def responses(spark, bodies, landed=None):
    rows = []
    for i, body in enumerate(bodies):
        fetched = T0 + timedelta(seconds=10 * i)
        land = fetched + timedelta(seconds=(landed[i] if landed else 1))
        rows.append((i + 1, "top", fetched, land, 200, body))
    return spark.createDataFrame(rows, FEED_RESPONSE)


# A made-up feed response with two entries.
X10 = '{"1": {"price": 1.5, "symbol": "AAA"}, "2": {"price": 2.5, "symbol": "BBB"}}'


def test_entries_documents_and_word_count(spark):
    df = responses(spark, [X10])
    entries = feeds.entry_records(df).orderBy("entry_index").collect()
    assert [r.symbol for r in entries] == ["AAA", "BBB"]
    assert [json.loads(bytes(r.data)) for r in entries] == [{"price": 1.5, "symbol": "AAA"}, {"price": 2.5, "symbol": "BBB"}]
    docs = feeds.document_records(df).collect()
    assert len(docs) == 1 and json.loads(bytes(docs[0].data)) == json.loads(X10) and docs[0].entries == 2
    texts = feeds.entry_records(df).selectExpr("cast(data as string) as text")
    counts = {r.word: r["count"] for r in space_word_count(texts, "text").collect()}
    assert counts == {'{"price":': 2, '"symbol":': 2, "1.5,": 1, "2.5,": 1, '"AAA"}': 1, '"BBB"}': 1}


def test_classification(spark):
    bodies = [X10, None, "", "[]", "null", '"x"', '{"1": {"a": 1}', '{"error": "rate limited"}', '{"1": 1} junk']
    kinds = {r.response_id: (r.kind, r.entries) for r in feeds.classify(responses(spark, bodies)).collect()}
    assert kinds == {1: ("object", 2), 2: ("empty", None), 3: ("empty", None), 4: ("not_object", None),
                     5: ("not_object", None), 6: ("not_object", None), 7: ("invalid", None),
                     8: ("object", 1), 9: ("invalid", None)}


def test_latest_history_and_late(spark):
    b1 = json.dumps({"1": {"symbol": "AAA", "price": "2e-05", "rank": 1, "updated": 100},
                     "2": {"symbol": "BBB", "price": None, "rank": 2, "updated": 100}})
    b2 = json.dumps({"1": {"symbol": "AAA", "price": 3, "rank": 1, "updated": 200}})
    b3 = json.dumps({"1": {"symbol": "AAA", "price": 3, "rank": 1, "updated": 200}, "2": "not an entry"})
    df = responses(spark, [b1, b2, b3], landed=[1, 100, 1])
    latest = {r.symbol: r for r in feeds.latest_per_symbol(df).collect()}
    assert latest["AAA"].response_id == 3 and latest["AAA"].price == 3.0 and latest["BBB"].price is None
    hist = {(r.symbol, r.updated): (r.price, r.times_seen) for r in feeds.price_history(df).collect()}
    assert hist == {("AAA", 100): (2e-05, 1), ("BBB", 100): (None, 1), ("AAA", 200): (3.0, 2)}
    late = [r.response_id for r in feeds.late_responses(df).collect()]
    assert late == [2]
