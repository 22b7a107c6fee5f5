"""Token alignment against tokenizers run on whole texts and groups found by comparing all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest

from tidepool.llm import token_alignment
from tidepool.llm.token_alignment import TokenPair, align_tokenizers, common_ends


@pytest.fixture
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, x) for x in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def made_up_texts():
    """Made-up words, marks, white space of all kinds and names of special tokens."""
    draw = random.Random(3)
    parts = ["the", "Donaudampfschiff", "it's", "naïve", "東京", "🙂", "12345", "--", "…", "<|endoftext|>", "<s>", "x" * 60, "á", "\x00"]
    gaps = [" "] * 12 + ["  ", "\n", " \n", "\n ", "\t", " ", " \n ", ", ", "▁", "　 "]
    texts = ["".join(draw.choice(parts) + draw.choice(gaps) for _ in range(draw.randrange(1, 40))).strip(draw.choice(["", " "])) for _ in range(150)]
    return [None, "", " ", "\n", "a", "a", " a", *texts, *texts[:20]]


def plain_alignment(texts, ranks, pieces):
    from tokenizers import Tokenizer

    pair = TokenPair(ranks, pieces)
    whole = Tokenizer.from_file(os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    out, counts = [], Counter()
    for text in texts:
        a = whole.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pair.second.encode(text or "")
        size_a, size_b = [len(pair.bytes_a[x]) for x in a], [len(pair.bytes_b[x]) for x in b]
        if not text or b"".join(pair.bytes_b[x] for x in b) != (" " + text).encode():
            out.append(([], [], "", []))
            continue
        spans = [[(sum(s[:i]), sum(s[: i + 1])) for i in range(len(s))] for s in (size_a, size_b)]
        links = [(a[i], b[j]) for i, (x, y) in enumerate(spans[0]) for j, (v, w) in enumerate(spans[1]) if x < w and v < y]
        counts.update(links)
        groups, left = [], [list(zip(a, spans[0])), list(zip(b, spans[1]))]
        for end in sorted({y for _, y in spans[0]} & {y for _, y in spans[1]}):
            groups.append("|".join(",".join(str(t) for t, (_, y) in side if y <= end) for side in left))
            left = [[(t, s) for t, s in side if s[1] > end] for side in left]
        out.append((a, b, ";".join(groups), links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (len(a), len(b), g.count("|"), len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), hashlib.sha256(g.encode()).hexdigest() if g else "", g)
        for a, b, g, x in out
    ]


@pytest.mark.parametrize("block", [2_000_000, 500])
def test_alignment_equals_a_comparison_of_all_tokens(spark, files, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block)
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, x, "y") for i, x in enumerate(texts)], "doc_id long, text string, part string").repartition(3)
    found = sorted(align_tokenizers(rows, "doc_id", *files, with_groups=True).collect())
    assert [tuple(r)[1:-1] + (r.groups or "",) for r in found] == plain_alignment(texts, *files)
    assert [r.doc_id for r in found] == list(range(len(texts)))


def test_common_ends_of_random_cuts():
    draw = random.Random(9)
    for share in (0.02, 0.5, 0.98):
        for size in (1, 2, 7, 400):
            ends = range(1, size + 1)
            a, b = (sorted({*(x for x in ends if draw.random() < share or x % 50 < 30), size}) for _ in range(2))
            both = sorted(set(a) & set(b))
            assert common_ends(a, b) == ([a.index(x) + 1 for x in both], [b.index(x) + 1 for x in both])
    assert common_ends([], []) == ([], [])


def test_empty_table(spark, files):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), "doc_id", *files).count() == 0
