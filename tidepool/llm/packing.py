"""Pack tokenized documents into training windows of several lengths."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .frames import map_batches, remembered

#: Window lengths in tokens, each a power of two; a document goes to the shortest that holds it.
TIERS = (512, 1024, 2048, 4096)
#: Tokens of the windows that one training step takes together.
STEP_TOKENS = 1 << 16
#: Id that ends every document.
END_ID = 2
#: Distinct pieces of words whose ids a worker remembers, and bytes of text that it handles at a time.
REMEMBERED_WORDS = 1_200_000
BLOCK_BYTES = 1 << 21
#: Of the remembered pieces, how many are kept ready for use, and pieces given to the tokenizer at a time.
READY_WORDS = 1 << 18
BATCH_WORDS = 1 << 12

_BEFORE_MARK = re.compile(rb"(?<=[A-Za-z0-9])(?=[.,;:!?$%&*#)])")


class PieceStore:
    """Ids of many pieces of words, in a third of the memory of a dictionary.

    Piece, space and ids follow each other in one buffer; sorted hashes tell where. The
    piece itself is compared too, so equal hashes do no harm.
    """

    def __init__(self):
        self.data = bytearray()
        self.hashes, self.starts, self.ends = (np.zeros(0, np.int64) for _ in range(3))

    def __len__(self) -> int:
        return len(self.hashes)

    def add(self, found: dict[bytes, bytes]) -> None:
        hashes = np.fromiter(map(hash, found), np.int64, len(found))
        ends = len(self.data) + np.cumsum(np.fromiter((len(w) + 1 + len(ids) for w, ids in found.items()), np.int64, len(found)))
        starts = np.append(len(self.data), ends)[:-1]
        self.data += b"".join(x for w, ids in found.items() for x in (w, b" ", ids))
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes, self.starts, self.ends = (
            np.insert(old, at, new[order]) for old, new in ((self.hashes, hashes), (self.starts, starts), (self.ends, ends))
        )

    def find(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Those of ``words`` that are stored, with their ids."""
        if not len(self):
            return {}
        hashes = np.fromiter(map(hash, words), np.int64, len(words))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self) - 1)
        same = np.flatnonzero(self.hashes[at] == hashes)
        out = {}
        for i, start, end in zip(same.tolist(), self.starts[at[same]].tolist(), self.ends[at[same]].tolist()):
            word, entry = words[i], bytes(self.data[start:end])
            if entry.startswith(word + b" "):
                out[word] = entry[len(word) + 1 :]
        return out


class WordEncoder:
    """Ids of texts, as little-endian 32-bit numbers, for a lower-casing tokenizer of words.

    Such a tokenizer joins nothing over white space, nor a letter with a mark behind it.
    So texts fall into pieces that repeat, and each piece is tokenized once and remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.store = PieceStore()

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        # Names of special tokens, as in <|this|>, keep their case.
        words = [_BEFORE_MARK.sub(b" ", x if b"<|" in x else x.lower()).split() for x in texts]
        missing = set().union(*words).difference(self.known)
        if len(self.known) + len(missing) > READY_WORDS:
            self.known = {}
            missing = set().union(*words)
        self.known.update(self.store.find(list(missing)))
        new, made = list(missing.difference(self.known)), {}
        for i in range(0, len(new), BATCH_WORDS):
            part = new[i : i + BATCH_WORDS]
            found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in part], add_special_tokens=False)
            made.update((w, struct.pack(f"<{len(ids)}I", *ids)) for w, ids in zip(part, (e.ids for e in found)))
        self.known.update(made)
        if len(self.store) + len(made) > REMEMBERED_WORDS:
            self.store = PieceStore()
        self.store.add(made)
        get = self.known.__getitem__
        for own in words:
            yield b"".join(map(get, own))


class TierPacker:
    """Fill windows of every tier from a stream of documents.

    A document waits in the shortest tier that holds it; a longer one than any fills whole
    windows of the longest tier first. A tier whose waiting tokens reach its length gives
    a full window, and the document at its end goes on in the next. What still waits at
    the end of the stream, less than a window in each tier, fills windows of the longest
    tier together, so only the last of them may have a gap.

    Windows of a tier form steps of ``step_tokens``; those left over at the end are
    grouped over all tiers, longest first.
    """

    def __init__(self, tiers: Sequence[int], step_tokens: int, first_id: int):
        self.tiers, self.step_tokens, self.next_window, self.next_step = sorted(tiers), step_tokens, first_id, first_id
        self.waiting: dict[int, list] = {t: [] for t in self.tiers}
        self.tokens = dict.fromkeys(self.tiers, 0)
        self.step: dict[int, list] = {t: [] for t in self.tiers}

    def add(self, doc, ids: bytes) -> Iterator[tuple]:
        length, longest, start = len(ids) // 4, self.tiers[-1], 0
        while start < length:
            left = length - start
            tier = next((t for t in self.tiers if left <= t), longest)
            take = min(left, tier)
            self.waiting[tier].append((doc, start, take, ids[4 * start : 4 * (start + take)], length))
            self.tokens[tier] += take
            start += take
            if self.tokens[tier] >= tier:
                yield from self._placed(tier, self._window(tier, tier))

    def _window(self, tier: int, room: int) -> list:
        """Take up to ``room`` waiting tokens of a tier; a piece that crosses the end is cut."""
        out, waiting, used = [], self.waiting[tier], 0
        while waiting and used < room:
            doc, start, length, ids, total = waiting.pop(0)
            take = min(length, room - used)
            out.append((doc, start, take, ids[: 4 * take], total))
            if take < length:
                waiting.insert(0, (doc, start + take, length - take, ids[4 * take :], total))
            used += take
        self.tokens[tier] -= used
        return out

    def _placed(self, tier: int, pieces: list) -> Iterator[tuple]:
        self.step[tier].append((tier, pieces))
        if len(self.step[tier]) * tier >= self.step_tokens:
            yield from self._emit(self.step[tier])
            self.step[tier] = []

    def _emit(self, windows: list) -> Iterator[tuple]:
        for tier, pieces in windows:
            at = 0
            for doc, start, length, ids, total in pieces:
                yield doc, start, length, ids, total, self.next_window, at, tier, self.next_step
                at += length
            self.next_window += 1
        self.next_step += 1

    def finish(self) -> Iterator[tuple]:
        longest = self.tiers[-1]
        while any(self.tokens.values()):
            pieces, room = [], longest
            for tier in reversed(self.tiers):
                own = self._window(tier, room)
                pieces += own
                room -= sum(p[2] for p in own)
            yield from self._placed(longest, pieces)
        rest, step, tokens = sorted((w for x in self.step.values() for w in x), key=lambda w: -w[0]), [], 0
        for window in rest:
            step.append(window)
            tokens += window[0]
            if tokens >= self.step_tokens:
                yield from self._emit(step)
                step, tokens = [], 0
        if step:
            yield from self._emit(step)


def pack_documents(
    documents: DataFrame, key: str, tokenizer: str, text: str = "text", tiers: Sequence[int] = TIERS, step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Tokenize whole texts and pack them; one row for each piece of a document in a window.

    ``tokenizer`` is the path of a tokenizer file that every executor can open, of the kind
    that ``WordEncoder`` takes. A document is its ids and then
    ``END_ID``; a null text has only that. Pieces hold ``ids`` (little-endian unsigned 32-bit
    numbers), their ``start`` in the document, its ``doc_tokens``, and their ``offset`` in
    window ``sequence_id`` of length ``tier``, which belongs to ``step``. Each task packs
    its own rows without a shuffle and leaves at most one window with a gap. Repeated rows
    are packed once each.
    """
    columns = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset", "tier", "step"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = remembered(WordEncoder, tokenizer)
        packer = TierPacker(tiers, step_tokens, TaskContext.get().partitionId() << 32)
        kind, end = None, END_ID.to_bytes(4, "little")

        def batch_of(rows: list) -> pa.RecordBatch:
            parts = list(zip(*rows))
            return pa.RecordBatch.from_arrays([pa.array(parts[0], kind), *(pa.array(x, k) for x, k in zip(parts[1:], kinds))], [key, *columns])

        for batch in batches:
            kind = batch.column(0).type
            keys = batch.column(0).to_pylist()
            texts = pc.fill_null(batch.column(1).cast(pa.binary()), b"")
            sizes, first = pc.binary_length(texts).to_pylist(), 0
            while first < len(keys):
                last, size = first + 1, sizes[first]
                while last < len(keys) and size + sizes[last] <= BLOCK_BYTES:
                    size += sizes[last]
                    last += 1
                rows: list = []
                for doc, ids in zip(keys[first:last], encoder.encode(texts.slice(first, last - first).to_pylist())):
                    rows.extend(packer.add(doc, ids + end))
                if rows:
                    yield batch_of(rows)
                first = last
            del batch, texts  # or they would stay while the next batch comes in
        if rows := list(packer.finish()):
            yield batch_of(rows)

    if any(t & (t - 1) for t in tiers):
        raise ValueError("tiers must be powers of two")
    kind = documents.schema[key].dataType.simpleString()
    return map_batches(
        documents.select(key, text), run,
        f"`{key}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, tier int, step long",
    )


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of ``documents`` with its place, and a checksum of its ids in place of the ids.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents, "doc_id", path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier", "step"
    )


def document_packing(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into windows of 512 to 4096 tokens."""
    return packed_pieces(read_table(spark, base, "documents"))
