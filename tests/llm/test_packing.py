"""Packed pieces put back together are the tokenizer's own ids."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidepool.llm.frames import begin_work, remembered
from tidepool.llm.packing import pack_documents


def test_pieces_give_back_every_document_and_windows_are_full(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made-up texts with marks, digits, accents, special names and odd white space.
    texts = [None, "", " ", "It's 3.5%, isn't it?!.. A,B", "É.É, ñ— ,x y Z", "a<|endoftext|>b <|ENDOFTEXT|>. C", "x$$$ y### (z) é. #", "(a)...b;c:'s d's"]
    texts += [" ".join(f"Word{i * k % 97}, and" for i in range(k * 9)) for k in range(1, 60)] + ["long " * 20000] * 2
    rows = list(enumerate(texts))
    found = pack_documents(documents(rows), "doc_id", path).collect()
    whole, windows = defaultdict(dict), defaultdict(list)
    for r in found:
        whole[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        windows[r.sequence_id].append((r.offset, r.length, r.tier))
        assert r.length == len(r.ids) // 4 > 0
    tokenizer = Tokenizer.from_file(path)
    for key, text in rows:
        ids = [x for _, part in sorted(whole[key].items()) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], text
    gaps = 0
    for pieces in windows.values():
        at = 0
        for offset, length, tier in sorted(pieces):
            assert offset == at
            at += length
        gaps += at != tier
    assert gaps <= 8  # at most one for each task


def test_a_worker_remembers_only_for_the_same_work():
    begin_work("packing")
    first = remembered(list, "ab")
    begin_work("packing")
    assert remembered(list, "ab") is first
    begin_work("joining")
    assert remembered(list, "ab") is not first
