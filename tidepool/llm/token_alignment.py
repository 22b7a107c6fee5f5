"""Align the tokens that two tokenizers cut the same texts into."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .frames import map_batches, map_groups, remembered, staged
from .tallies import first_uid, part_count
from .words import mix

#: Links between tokens that a task holds before it writes them; bounds its memory.
BLOCK_LINKS = 2_000_000
#: Different words whose tokens a worker remembers, about, and the longest one, in characters.
REMEMBERED_WORDS, LONGEST_WORD = 200_000, 40
#: Bytes of text that are tokenized at a time.
BLOCK_BYTES = 1 << 20

#: How the byte-level vocabulary splits text before it merges bytes.
BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Neither tokenizer joins anything over a space, unless there is more white space on both sides of it.
_WIDE_SPACE = re.compile(r"\s \s")


class TokenPair:
    """Ids of texts in two tokenizers: byte pairs from a rank file, and pieces that mark a space before each word.

    Both start anew at a space between two words. So the tokens of a word are found once
    and remembered, and only texts with other white space are tokenized as a whole.
    """

    def __init__(self, ranks: str, pieces: str):
        import sentencepiece
        import tiktoken

        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes_a = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.bytes_a[rank] = token
        self.first = tiktoken.Encoding("ranks", pat_str=BYTE_SPLIT, mergeable_ranks=table, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self.second.id_to_piece(i) for i in range(len(self.second))]
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self.second.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.known: dict[str, tuple[bytes, bytes]] = {}

    def _tokenize(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        for text, other in zip(texts, self.second.encode(texts, num_threads=1)):
            yield array("I", self.first.encode_ordinary(" " + text)).tobytes(), array("I", other).tobytes()

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per text its ids in both, the first with a space before the text."""
        split = [None if _WIDE_SPACE.search(x) else x.split(" ") for x in texts]
        split = [None if x and ("" in x or max(map(len, x)) > LONGEST_WORD) else x for x in split]
        missing = list(set().union(*(x for x in split if x)).difference(self.known))
        new = dict(zip(missing, self._tokenize(missing)))
        if len(self.known) < REMEMBERED_WORDS:
            self.known |= new
        known = self.known
        for text, own in zip(texts, split):
            if own:
                both = map(b"".join, zip(*[known[w] if w in known else new[w] for w in own]))
            else:
                both = next(self._tokenize([text]))
            yield tuple(np.frombuffer(x, np.uint32) for x in both)


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Cut two token sequences into groups where tokens of both end, given the bytes before each token's end.

    Returns for each group how many tokens of ``a`` and of ``b`` lie before its end. While
    tokens match one to one, the difference between their numbers stays the same, so whole
    stretches are compared at once, each twice as long as the one before. Where a stretch
    differs, the next group is looked for token by token, and sets the new difference.
    """
    ends_a: list[int] = []
    ends_b: list[int] = []
    i = j = 0
    size = len(a)
    while i < size:
        if a[i] == b[j]:
            start, length = i, 1
            shift = j - i
            i += 1
            while i < size and a[i : i + length] == b[i + shift : i + shift + length]:
                i = min(i + length, size)
                length *= 2
            while length > 1:
                length //= 2
                if i < size and a[i : i + length] == b[i + shift : i + shift + length]:
                    i = min(i + length, size)
            j = i + shift
            ends_a.extend(range(start + 1, i + 1))
            ends_b.extend(range(start + shift + 1, j + 1))
            continue
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i += 1
        j += 1
        ends_a.append(i)
        ends_b.append(j)
    return ends_a, ends_b


class Alignment(NamedTuple):
    """Ids of a text in both tokenizers, how many of each lie before the end of each group, and the places of linked tokens."""

    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray
    links_a: np.ndarray
    links_b: np.ndarray


_NOTHING = Alignment(*(np.zeros(0, np.int64) for _ in range(6)))


class Aligner:
    """Aligns texts, with tables of the bytes and the written form of each token."""

    def __init__(self, ranks: str, pieces: str):
        self.tokens = TokenPair(ranks, pieces)
        self.tables = [pa.array(x, pa.binary()) for x in (self.tokens.bytes_a, self.tokens.bytes_b)]
        self.sizes = [pc.binary_length(x).to_numpy().astype(np.int64) for x in self.tables]
        number = lambda n, mark: [f"{i}{mark}" for i in range(n)]
        a, b = map(len, self.tables)
        self.written, self.written_b = pa.array(number(a, ",") + number(a, "|") + number(b, ",") + number(b, ";")), 2 * a

    def align(self, texts: list[str]) -> Iterator[Alignment]:
        for text, ids in zip(texts, self.tokens.encode(texts)):
            whole = b" " + text.encode("utf-8", "replace")
            if not text or any(_joined(table.take(pa.array(x))) != whole for table, x in zip(self.tables, ids)):
                yield _NOTHING
                continue
            a, b = (np.cumsum(size[x]) for size, x in zip(self.sizes, ids))
            ends = common_ends(a.tolist(), b.tolist())
            # Between two neighbouring ends lies one token of each, and each linked pair has one such stretch in common.
            cuts = np.sort(np.concatenate([a, b]), kind="stable")
            cuts = cuts[np.append(True, cuts[1:] != cuts[:-1])]
            yield Alignment(*ids, *(np.array(x) for x in ends), np.searchsorted(a, cuts), np.searchsorted(b, cuts))

    def write(self, found: Alignment) -> bytes:
        """The groups as ``a1,a2|b1;a3|b2``: ids of the first tokenizer, then those of the second."""
        a, b, ends_a, ends_b = found[:4]
        out = np.empty(len(a) + len(b), np.int64)
        size_a, size_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[ends_a - 1] = last_b[ends_b - 1] = 1
        half_b = (len(self.written) - self.written_b) // 2
        out[np.arange(len(a)) + np.repeat(ends_b - size_b, size_a)] = a + last_a * (self.written_b // 2)
        out[np.arange(len(b)) + np.repeat(ends_a, size_b)] = self.written_b + b + last_b * half_b
        return _joined(self.written.take(pa.array(out)))[:-1]


def _joined(values: pa.Array) -> bytes:
    data = values.buffers()[2]
    return data.to_pybytes() if data else b""


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, mostly small ones, in few bytes: all first bytes, then all second ones, and so on."""
    return len(numbers).to_bytes(8, "little") + pa.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = 4 * int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0]


def align_tokenizers(documents: DataFrame, key: str, ranks: str, pieces: str, text: str = "text", with_groups: bool = False) -> DataFrame:
    """Per row its key and how the tokens of two tokenizers cover the text.

    ``ranks`` is a byte-pair rank file and ``pieces`` a piece model, both at paths that every
    executor can open. Columns: ``n_a``, ``n_b`` (tokens), ``n_groups`` (stretches that end where
    tokens of both end), ``n_links`` (pairs of tokens that share bytes), ``groups_sha256`` and, if
    asked for, ``groups`` itself. A pair of ids counts how many links of the whole corpus join it:
    ``count_sum`` adds that up over the row's links, and ``n_best`` says how many links have the
    highest count that their second id has with any first id.

    Null and empty texts, and those that a tokenizer changes, have no tokens: zeros and an
    empty string. Repeated rows count once each, keys may be null, extra columns are ignored.

    A task names each pair of ids once per block of documents. Whoever gets the pairs of an
    id adds up those of all blocks and answers each, so no frequent pair fills a task.
    """
    parts = part_count(documents.sparkSession)
    kind = documents.schema[key].dataType.simpleString()
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    fields = f"part int, block long, pairs binary, amounts binary, `{key}` {kind}, " + ", ".join(f"{c} long" for c in counts) + ", groups_sha256 string, groups string"

    names = ["part", "block", "pairs", "amounts", key, *counts, "groups_sha256", "groups"]

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = remembered(Aligner, ranks, pieces)
        uid, held, rows = first_uid(), [], []
        key_kind = None

        def flush() -> pa.RecordBatch:
            """Rows of documents, with their links as numbers of pairs, then one row of pairs for each range of second ids."""
            nonlocal uid
            codes = np.concatenate([np.zeros(0, np.uint64), *held])
            pairs, place, amounts = np.unique(codes, return_inverse=True, return_counts=True)
            part = ((mix((pairs >> np.uint64(32)) + np.uint64(1)) >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            # Frequent pairs get small numbers, which pack well; ``places`` leads from these to the order of the answers.
            by_count = np.argsort(-amounts, kind="stable")
            number = np.empty(len(pairs), np.uint32)
            number[by_count] = np.arange(len(pairs))
            places = np.empty(len(pairs), np.int64)
            places[order] = np.arange(len(pairs))
            links = np.split(number[place], np.cumsum([len(x) for x in held])[:-1]) if held else []
            cut = np.flatnonzero(np.r_[True, part[order][1:] != part[order][:-1]]) if len(pairs) else np.zeros(0, np.int64)
            spans = [order[x:y] for x, y in zip(cut, np.append(cut[1:], len(order)))]
            more = 1 + len(spans)
            columns = [
                pa.array([None] * (len(rows) + 1) + [int(part[x[0]]) for x in spans], pa.int32()), pa.array([uid] * (len(rows) + more), pa.int64()),
                pa.array([_pack(x) for x in links] + [_pack(places[by_count].astype(np.uint32))] + [pairs[x].tobytes() for x in spans], pa.binary()),
                pa.array([b""] * len(rows) + [None] + [amounts[x].astype(np.int64).tobytes() for x in spans], pa.binary()),
                pa.array([r[0] for r in rows] + [None] * more, key_kind),
                *(pa.array([r[1][c] for r in rows] + [None] * more, pa.int64()) for c in range(4)),
                *(pa.array([r[c] for r in rows] + [None] * more, pa.string()) for c in (2, 3)),
            ]
            uid += 1
            held.clear()
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        total = 0
        for batch in batches:
            key_kind = batch.column(0).type
            keys, texts = batch.column(0).to_pylist(), pc.fill_null(batch.column(1), "")
            sizes, first = np.cumsum(pc.binary_length(texts).to_numpy()), 0
            while first < len(keys):
                last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + BLOCK_BYTES, side="right")))
                for name, found in zip(keys[first:last], aligner.align(texts.slice(first, last - first).to_pylist())):
                    groups = aligner.write(found) if len(found.a) else b""
                    digest = hashlib.sha256(groups).hexdigest() if groups else ""
                    held.append((found.b[found.links_b].astype(np.uint64) << np.uint64(32)) + found.a[found.links_a].astype(np.uint64))
                    rows.append((name, [len(found.a), len(found.b), len(found.ends_a), len(found.links_a)], digest, groups.decode() if with_groups else None))
                    total += len(found.links_a)
                    if total >= BLOCK_LINKS:
                        yield flush()
                        total = 0
                first = last
        if rows:
            yield flush()

    def answer(rows: pa.Table) -> pa.Table:
        """Per block the counts of its pairs, doubled, plus one where no other pair of the second id has a higher one."""
        asked = rows.column("pairs").to_pylist()
        pairs, place = np.unique(np.frombuffer(b"".join(asked), np.uint64), return_inverse=True)
        amounts = np.frombuffer(b"".join(rows.column("amounts").to_pylist()), np.int64)
        totals = np.bincount(place, weights=amounts, minlength=len(pairs)).astype(np.int64)
        second = pairs >> np.uint64(32)
        first = np.flatnonzero(np.r_[True, second[1:] != second[:-1]])
        highest = np.repeat(np.maximum.reduceat(totals, first), np.diff(np.append(first, len(pairs))))
        found = np.split((2 * totals + (totals == highest))[place], np.cumsum([len(x) // 8 for x in asked])[:-1])
        return pa.table({"part": rows.column("part"), "block": rows.column("block"), "amounts": pa.array([x.tobytes() for x in found], pa.binary())})

    def settle(rows: pa.Table) -> pa.Table:
        """Add up the answers for each document of a block."""
        answers = rows.filter(pc.is_valid(rows.column("part"))).sort_by("part")
        own = rows.filter(pc.is_null(rows.column("part")))
        places = own.filter(pc.is_null(own.column("amounts"))).column("pairs")[0].as_py()
        own = own.filter(pc.is_valid(own.column("amounts")))
        found = np.frombuffer(b"".join(answers.column("amounts").to_pylist()), np.int64)[_unpack(places)]
        links = [found[_unpack(x)] for x in own.column("pairs").to_pylist()]
        own = own.select([key, *counts, "groups_sha256", "groups"])
        return own.append_column("n_best", pa.array([int((x & 1).sum()) for x in links], pa.int64())).append_column(
            "count_sum", pa.array([int((x >> 1).sum()) for x in links], pa.int64())
        )

    dealt = staged(map_batches(documents.select(key, text), entries, fields), "token-links")
    asked = dealt.where("part is not null").select("part", "block", "pairs", "amounts")
    answered = map_groups(asked, "part", answer, "part int, block long, amounts binary")
    own = dealt.where("part is null").unionByName(answered, allowMissingColumns=True)
    out = f"`{key}` {kind}, " + ", ".join(f"{c} long" for c in counts) + ", groups_sha256 string, groups string, n_best long, count_sum long"
    return map_groups(own, "block", settle, out).select(key, *counts, "n_best", "count_sum", "groups_sha256", *(["groups"] if with_groups else []))


def document_alignment(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How byte pairs and pieces cover every document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, x) for x in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, base, "documents"), "doc_id", *files)
