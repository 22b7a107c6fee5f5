"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np

from tidepool.llm import ngram_join
from tidepool.llm.components import connected_components
from tidepool.llm.ngram_join import keep_one_of_each_group, near_duplicate_groups


def brute_groups(rows):
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def corpus():
    """Made-up texts: edited copies of a few originals, exact copies, a shared passage, and odd ones."""
    draw = random.Random(7)
    word = lambda: "".join(draw.choices("abcdefgh", k=4))
    passage = [word() for _ in range(40)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two", "a b c d e", "a b c d e f", "x " * 3000]
    for size in (8, 30, 120, 400):
        original = [word() for _ in range(size)]
        for edits in [0, 0, 1, 1, 1, 2, 2, 3, 4, 5, 6, 8, 12]:
            copy = list(original)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            texts.append(" ".join(copy[: len(copy) * 4 // 5]))
    texts += [" ".join(passage + [word() for _ in range(n)]) for n in (0, 3, 5, 9, 14, 20, 40, 80) for _ in range(4)]
    draw.shuffle(texts)
    return list(enumerate(texts, 5))


def test_groups_equal_a_comparison_of_all_pairs(documents):
    rows = corpus()
    found = near_duplicate_groups(documents(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows)
    assert len(found) == len(rows)


def test_ngrams_of_one_group_are_not_read_again(documents, monkeypatch):
    sizes = []

    def mixed(prefixes, groups):
        left = original(prefixes, groups)
        sizes.append((prefixes.count(), left.count()))
        return left

    original = ngram_join._mixed_prefixes
    monkeypatch.setattr(ngram_join, "_mixed_prefixes", mixed)
    near_duplicate_groups(documents(corpus()))
    (_, first), (second, fewer), (third, _) = sizes
    assert second == first and third == fewer < first


def test_one_document_of_each_group_stays(documents):
    rows = corpus()
    left = keep_one_of_each_group(documents(rows))
    assert left.columns == ["doc_id", "text", "lang", "source"]
    assert sorted(r.doc_id for r in left.collect()) == sorted({g for _, g in brute_groups(rows).values()})


def test_one_row_stays_of_repeated_and_missing_ids(documents):
    text = "one two three four five six"
    rows = [(1, text), (1, text), (None, text), (None, text), (None, "other"), (None, "other"), (2, "more"), (2, "more"), (3, text), (None, None)]
    assert sorted(keep_one_of_each_group(documents(rows)).select("doc_id", "text").collect(), key=str) == sorted(
        [(1, text), (None, "other"), (2, "more"), (None, None)], key=str
    )


def test_a_large_group_with_few_probes_is_compared_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TREE_SETS", 16)
    monkeypatch.setattr(ngram_join, "GROUP_PAIRS", 20)
    held = []

    def map_groups(df, key, function, schema):
        held.extend(r["count"] for r in df.groupBy(key).count().collect())
        return original(df, key, function, schema)

    original = ngram_join.map_groups
    monkeypatch.setattr(ngram_join, "map_groups", map_groups)
    owners = {i: 0 if i < 600 else 600 for i in range(603)}
    sets = [(i, bytearray(np.array([*range(100), 1000 + i], np.uint64).tobytes())) for i in owners]
    prefixes = spark.createDataFrame([(5, i, 101, 0, 0.0, own) for i, own in owners.items()], "token long, id long, n long, place long, common double, own long")
    counts = spark.sparkContext.broadcast(np.ones(ngram_join.COUNT_CELLS, np.uint32))
    links = ngram_join._cross_links(prefixes, spark.createDataFrame(sets, "id long, tokens binary"), counts, 75).collect()
    assert {r.a for r in links} == {600, 601, 602} and all(r.b < 600 for r in links)
    assert sum(held) == 600 + 3 * 38 and max(held) <= 200


def test_empty_table_has_no_groups(documents):
    assert near_duplicate_groups(documents([])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100)}
