"""Find benchmark passages in documents by a prefix-filtered join of word windows."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .frames import map_batches
from .words import LETTERS_DIGITS, split_words, text_slices

#: Words of a window; a shorter item is one window.
WINDOW_WORDS = 13
#: Item text that is indexed together and sent to all executors; more items take more passes.
INDEX_BYTES = 1 << 24

FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])


class WindowIndex(NamedTuple):
    """Different windows, filed under their rarest word.

    ``words`` has a row per window, zeros behind short ones. ``anchors`` are the sorted
    hashes of the rarest words; those of ``anchors[i]`` are the windows
    ``first[i]:first[i + 1]``, with that word at place ``place``. ``items`` are the ids of
    the items that a window occurs in.
    """

    words: np.ndarray
    length: np.ndarray
    place: np.ndarray
    anchors: np.ndarray
    first: np.ndarray
    items: list[list[str]]


def item_windows(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text its windows, one per row."""
    out = []
    for _, data, offsets in text_slices(texts):
        words, bounds = split_words(data, offsets, LETTERS_DIGITS)
        for a, b in zip(bounds[:-1], bounds[1:]):
            own = words[a:b]
            out.append(np.lib.stride_tricks.sliding_window_view(own, min(size, len(own))) if len(own) else np.zeros((0, size), np.uint64))
    return out


def _word_counts(documents: DataFrame, text: str, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the sorted ``vocabulary`` occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                words, _ = split_words(data, offsets, LETTERS_DIGITS)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                counts += np.bincount(at[vocabulary[at] == words], minlength=len(vocabulary))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["word", "n"])

    found = map_batches(documents.select(text), run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(vocabulary), np.int64)
    out[found.column("word").to_numpy()] = found.column("n").to_numpy()
    return out


def build_index(items: pa.Table, documents: DataFrame, text: str, size: int = WINDOW_WORDS) -> WindowIndex | None:
    """Index ``items`` (id, text); words are ordered by how rare they are in ``documents``. None without any word."""
    owners: dict[bytes, set[str]] = {}
    for item, rows in zip(items.column(0).to_pylist(), item_windows(items.column(1).combine_chunks(), size)):
        for row in rows:
            owners.setdefault(row.tobytes(), set()).add(item)
    if not owners:
        return None
    kept = sorted(owners)
    length = np.array([len(x) // 8 for x in kept])
    words = np.zeros((len(kept), size), np.uint64)
    for i, x in enumerate(kept):
        words[i, : length[i]] = np.frombuffer(x, np.uint64)
    inside = np.arange(size) < length[:, None]
    vocabulary = np.unique(words[inside])
    counts = _word_counts(documents, text, vocabulary)[np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)]
    place = np.where(inside, counts, np.iinfo(np.int64).max).argmin(axis=1)
    rarest = words[np.arange(len(kept)), place]
    order = np.argsort(rarest, kind="stable")
    anchors, first = np.unique(rarest[order], return_index=True)
    return WindowIndex(
        words[order], length[order], place[order], anchors, np.append(first, len(kept)), [sorted(owners[kept[i]]) for i in order]
    )


def find_windows(index: WindowIndex, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and index row of every occurrence of an indexed window in texts of ``words``.

    A window can only occur where its rarest word does, and only if it fits into the text
    around that word. What is left is compared word by word.
    """
    coarse = np.zeros(1 << 16, bool)
    coarse[index.anchors & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(coarse[words & np.uint64(0xFFFF)])
    anchor = np.minimum(np.searchsorted(index.anchors, words[at]), len(index.anchors) - 1)
    same = index.anchors[anchor] == words[at]
    at, anchor = at[same], anchor[same]
    n = index.first[anchor + 1] - index.first[anchor]
    at, row = np.repeat(at, n), np.repeat(index.first[anchor] - np.cumsum(n) + n, n) + np.arange(n.sum())
    start = at - index.place[row]
    text = np.searchsorted(bounds, at, side="right") - 1
    fits = (start >= bounds[text]) & (start + index.length[row] <= bounds[text + 1])
    start, row = start[fits], row[fits]
    for k in range(index.words.shape[1]):
        inside = k < index.length[row]
        same = ~inside | (words[np.where(inside, start + k, 0)] == index.words[row, k])
        start, row = start[same], row[same]
    return start, row


def _mark(index: WindowIndex | None, texts: pa.Array, before: list[dict]) -> pa.Array:
    """What was found ``before`` in each text, and what ``index`` adds to it."""
    out: list[dict] = []
    for _, data, offsets in text_slices(texts):
        words, bounds = split_words(data, offsets, LETTERS_DIGITS)
        start, row = find_windows(index, words, bounds) if index and len(words) else (np.zeros(0, np.int64),) * 2
        text = np.searchsorted(bounds, start, side="right") - 1
        order = np.lexsort((start, text))
        start, row, text = start[order], row[order], text[order]
        hits = np.searchsorted(text, np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            old = before[len(out)]
            a, b = hits[i], hits[i + 1]
            if a == b:
                out.append(old | {"n_words": int(bounds[i + 1] - bounds[i])})
                continue
            spans = [(s["start"], s["end"]) for s in old["spans"]]
            spans += zip((start[a:b] - bounds[i]).tolist(), (start[a:b] - bounds[i] + index.length[row[a:b]]).tolist())
            joined: list[list[int]] = []
            for s, e in sorted(spans):
                if joined and s <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], e)
                else:
                    joined.append([s, e])
            items = set(old["items"]).union(*(index.items[r] for r in set(row[a:b].tolist())))
            out.append({
                "n_words": int(bounds[i + 1] - bounds[i]), "spans": [{"start": s, "end": e} for s, e in joined], "items": sorted(items),
            })
    return pa.array(out, _FOUND)


def mark_passages(
    documents: DataFrame, benchmark: DataFrame, item: str = "item_id", item_text: str = "text", text: str = "text",
    into: str = "found", size: int = WINDOW_WORDS,
) -> DataFrame:
    """Add struct ``into``: the words of a text, its spans of words inside benchmark windows, and the items they are from.

    A window is ``size`` consecutive words of an item, or all of a shorter one. Spans do
    not touch each other; items are sorted as strings. A null text or item has no words,
    an item without an id is left out, and repeated items count once. All other columns
    stay as they are; a column named ``into`` is replaced.
    """
    items = benchmark.select(F.col(item).cast("string"), F.col(item_text)).where(F.col(item).isNotNull())
    total = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = -(-total // INDEX_BYTES)
    empty = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().alias("spans"), F.array().alias("items")).cast(FOUND)
    marked = documents.drop(into).withColumn(into, empty)

    def marker(index: WindowIndex | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _mark(index, batch.column(text), batch.column(into).to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], batch.schema.names)

        return run

    for block in range(max(1, blocks)):
        own = items.where(F.pmod(F.xxhash64(item), F.lit(max(1, blocks))) == block).toArrow()
        marked = map_batches(marked, marker(build_index(own, documents, text, size)), marked.schema)
    return marked


def hit_words(found: Column) -> Column:
    """Words inside the spans of a struct that ``mark_passages`` made."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(found: Column) -> Column:
    """Whether at least a twentieth of the words, and at least one, is from the benchmark."""
    return (hit_words(found) > 0) & (hit_words(found) * 20 >= found["n_words"])


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is benchmark text, with a digest of the items concerned."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    found = F.col("found")
    return mark_passages(documents, read_table(spark, base, "benchmark")).select(
        "doc_id", found["n_words"].alias("n_words"), hit_words(found).alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"), F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
    )
