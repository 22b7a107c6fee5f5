"""The corpus pipeline from raw rows to packed windows."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    # Made-up prose from a list of made-up words; a passage of it is a benchmark item.
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghij", k=draw.randrange(3, 9))) for _ in range(800)]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    clean = {i: prose(120) for i in range(40)}
    passage = prose(40)
    rows = [(i, x, "en", "a", "x") for i, x in clean.items()]
    rows += [(100, clean[3], "en", "a", "x"), (101, clean[4] + " end", "en", "a", "x"), rows[5], (102, passage + " " + prose(60), "en", "a", "x")]
    rows += [(103, None, "en", "a", None), (104, "", None, None, "x"), (105, "short", "en", "a", "x"), (106, "spam " * 200, "en", "a", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, found string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("1", passage), ("2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(clean)
    assert all(sum(p.length for p in pieces if p.doc_id == k) == next(p.doc_tokens for p in pieces if p.doc_id == k) for k in clean)
