"""What tasks over large tables hold at a time."""

import os
import tracemalloc

import numpy as np
from tokenizers import Tokenizer

from tidepool.llm import packing
from tidepool.llm.tallies import collect_entries, deal_out

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def traced(work):
    """The result of ``work``, with the bytes that it left and those that it held at most."""
    tracemalloc.start()
    try:
        out = work()
        return out, *tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def test_remembered_pieces_take_few_bytes(monkeypatch):
    monkeypatch.setattr(packing, "READY_WORDS", 1000, raising=False)
    encoder = packing.WordEncoder(PATH)
    # Made-up words, all different.
    blocks = [[b" ".join(b"w%dx" % (i * 7919) for i in range(k, k + 1000))] for k in range(0, 60_000, 1000)]
    _, left, _ = traced(lambda: [None for block in blocks for _ in encoder.encode(block)])
    assert left < 90 * 60_000


def test_ids_stay_right_when_pieces_are_set_aside_and_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "READY_WORDS", 20, raising=False)
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 70)
    encoder, tokenizer = packing.WordEncoder(PATH), Tokenizer.from_file(PATH)
    # Made-up texts that come back to earlier words, with a word that starts like another.
    texts = [" ".join(f"Word{i * k % 41} é{i % 5}, wo" for i in range(12)) for k in range(1, 30)] * 2
    for text in texts:
        (ids,) = encoder.encode([text.encode()])
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_entries_are_dealt_out_without_copies_of_them_all():
    n = 400_000
    tokens = np.random.default_rng(5).integers(0, 1 << 63, n, np.uint64) * np.uint64(2)
    owners = np.arange(n, dtype=np.int32) % 1000 - 1
    deal = lambda n: deal_out(50, 7000, tokens[:n], owners[:n], np.broadcast_to(np.int32(1), n), np.uint32)
    deal(10)  # what the first call imports doesn't count
    rows, _, most = traced(lambda: deal(n))
    assert most < 40 * n
    found = [collect_entries(rows.slice(i, 1), np.uint32) for i in range(len(rows))]
    assert sum(len(index) for index, *_ in found) == n
    documents = np.concatenate([f[1] for f in found])
    assert sorted(documents) == sorted(np.where(owners < 0, -1, owners + 7000))
