"""Score texts with a class-based bigram model whose word classes come from exchange clustering."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .frames import map_batches, map_groups
from .language import fold
from .tallies import BLOCK_ENTRIES, ENTRY_FIELDS, add_up, collect_entries, deal_out, first_uid, part_count, sums_by_document
from .words import SPACED, split_words, text_slices

#: Most frequent words whose classes come from counts of all their neighbours.
CORE_WORDS = 1022
#: Most frequent words that have a class and whose counts all executors know.
KNOWN_WORDS = 1 << 16
#: Classes that words are assigned to. Two more hold all other words and the end of a text.
CLASSES = 30
OTHER, END = CLASSES, CLASSES + 1
#: Added to every count of a word.
EXTRA = 0.1


class Vocabulary(NamedTuple):
    """Sorted hashes of the known words with their counts, and the training tokens, different ones and texts in all."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    texts: int


class ClassModel(NamedTuple):
    """``classes`` of the known words, log10 of each class after each class, and of each class's total count."""

    vocabulary: Vocabulary
    classes: np.ndarray
    follows: np.ndarray
    totals: np.ndarray


def count_vocabulary(training: DataFrame, text: str) -> Vocabulary:
    """Count all words of ``training``; the most frequent ones are kept."""
    parts = part_count(training.sparkSession)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            yield from deal_out(parts, 0, words, np.full(len(words), -1), n).combine_chunks().to_batches()

        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                held.append(split_words(data, offsets, SPACED)[0])
                if sum(map(len, held)) >= BLOCK_ENTRIES:
                    yield from flush()
        if held:
            yield from flush()

    most = 4 * KNOWN_WORDS // parts + 64

    def add(rows: pa.Table) -> pa.Table:
        index, _, amounts, n = collect_entries(rows)
        words = np.sort(np.frombuffer(b"".join(rows.column("tokens").to_pylist()), np.uint64))
        words = words[np.r_[True, words[1:] != words[:-1]]]
        counts = np.bincount(index, weights=amounts, minlength=n).astype(np.int64)
        top = np.argsort(-counts, kind="stable")[:most]
        # The first row has the numbers of the whole range, the others its most frequent words.
        return pa.table({
            "word": pa.array([None, *words[top].view(np.int64).tolist()], pa.int64()), "n": np.append(counts.sum(), counts[top]),
            "types": np.append(n, np.zeros(len(top), np.int64)),
        })

    # Kept small by the number of words that each range returns.
    found = map_groups(map_batches(training.select(text), entries, ENTRY_FIELDS), "part", add, "word long, n long, types long").persist()
    total = found.where("word is null").agg(F.sum("n"), F.sum("types")).first()
    top = found.where("word is not null").orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    found.unpersist()
    texts = training.count()
    words = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return Vocabulary(words[order], top.column("n").to_numpy()[order], (total[0] or 0) + texts, (total[1] or 0) + bool(texts), texts)


def find_words(table: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Index of each word in the sorted ``table``, -1 where it's missing."""
    if not len(table):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(table, words), len(table) - 1)
    return np.where(table[at] == words, at, -1)


def _with_ends(values: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """The values of all words in order, and ``end`` after the last of each text."""
    out = np.full(len(values) + len(bounds) - 1, end, np.int64)
    out[np.arange(len(values)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))] = values
    return out


def exchange_clusters(pairs: np.ndarray, movable: int, classes: int, sweeps: int = 10) -> np.ndarray:
    """Assign words to classes so that the classes of neighbours tell most about each other.

    ``pairs[v, w]`` counts word ``w`` after word ``v``; the words from ``movable`` on have a
    class each, after the first ``classes``. One word after the other goes to the class
    where the likelihood of the class bigrams is highest, until none moves.
    """
    size, total = len(pairs), classes + len(pairs) - movable
    own = np.append(np.arange(movable) % classes, np.arange(classes, total))
    member = np.eye(total)[own]
    grid = member.T @ pairs @ member
    gain = lambda x: x * np.log(np.maximum(x, 1))
    each = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for w in range(movable):
            after, before, self_ = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            after[own[w]] -= self_
            before[own[w]] -= self_
            old = own[w]
            grid[old] -= after
            grid[:, old] -= before
            grid[old, old] -= self_
            rows, columns = grid[:classes], grid[:, :classes].T
            change = gain(rows + after) - gain(rows)
            change[each, each] = 0
            change_2 = gain(columns + before) - gain(columns)
            change_2[each, each] = 0
            inner = grid[each, each]
            score = change.sum(1) + change_2.sum(1) + gain(inner + after[:classes] + before[:classes] + self_) - gain(inner)
            left, right = rows.sum(1), columns.sum(1)
            score -= gain(left + after.sum() + self_) - gain(left) + gain(right + before.sum() + self_) - gain(right)
            # Words that were in the class before stay there if no other class is better.
            new = old if score[old] >= score.max() - 1e-9 else int(score.argmax())
            grid[new] += after
            grid[:, new] += before
            grid[new, new] += self_
            if new != old:
                member[w], own[w] = np.eye(total)[new], new
                moved += 1
        if not moved:
            break
    return own


def fit_classes(training: DataFrame, text: str, vocabulary: Vocabulary) -> ClassModel:
    """Cluster the most frequent words by exchange, then file the other known words by the classes around them."""
    core = np.sort(np.argsort(-vocabulary.counts, kind="stable")[:CORE_WORDS])
    rank = np.full(len(vocabulary.words) + 1, CORE_WORDS)
    rank[core] = np.arange(len(core))
    side = CORE_WORDS + 2

    def neighbours(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(batch.column(0)):
            words, bounds = split_words(data, offsets, SPACED)
            seen = _with_ends(rank[find_words(vocabulary.words, words)], bounds, side - 1)
            yield np.bincount(np.append(side - 1, seen[:-1]) * side + seen, minlength=side * side)

    pairs = add_up(training.select(text), neighbours, side * side).reshape(side, side)
    own = exchange_clusters(pairs.astype(float), CORE_WORDS, CLASSES)
    classes = np.full(len(vocabulary.words) + 1, OTHER)
    classes[core] = own[: len(core)]

    total = CLASSES + 2
    width = KNOWN_WORDS * total

    def contexts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(batch.column(0), 1 << 22):
            words, bounds = split_words(data, offsets, SPACED)
            at = _with_ends(find_words(vocabulary.words, words), bounds, -1)
            seen = _with_ends(classes[find_words(vocabulary.words, words)], bounds, END)
            known = at >= 0
            before, after = np.append(END, seen[:-1]), np.append(seen[1:], END)
            yield np.bincount(np.append(at[known] * total + before[known], at[known] * total + after[known]), minlength=width)

    around = add_up(training.select(text), contexts, width).reshape(KNOWN_WORDS, total)[: len(vocabulary.words)]
    member = np.eye(total)[own]
    grid = member.T @ pairs @ member
    both = grid + grid.T + 0.5
    likely = np.log(both / both.sum(axis=1, keepdims=True))[:CLASSES]
    filed = (around @ likely.T).argmax(axis=1)
    classes[:-1] = np.where(classes[:-1] == OTHER, filed, classes[:-1])

    def bigrams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(batch.column(0)):
            words, bounds = split_words(data, offsets, SPACED)
            seen = _with_ends(classes[find_words(vocabulary.words, words)], bounds, END)
            yield np.bincount(np.append(END, seen[:-1]) * total + seen, minlength=total * total)

    grid = add_up(training.select(text), bigrams, total * total, slices=1).reshape(total, total) + 0.5
    follows = np.log10(grid / grid.sum(axis=1, keepdims=True))
    counts = np.bincount(classes[:-1], weights=vocabulary.counts + EXTRA, minlength=total)
    rare_types = vocabulary.types - len(vocabulary.words) - bool(vocabulary.texts)
    counts[OTHER] = vocabulary.tokens - vocabulary.texts - vocabulary.counts.sum() + EXTRA * (rare_types + 1)
    return ClassModel(vocabulary, classes, follows, np.log10(np.maximum(counts, EXTRA)))


def score_texts(documents: DataFrame, key: str, text: str, trained: str, model: ClassModel) -> DataFrame:
    """Per row its key, flag ``trained``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``trained`` says whether the model learned from the row. ``score`` is the log10
    probability of the text: of each token's class after the class before it, and of the
    token in its class. ``base_score`` takes each token by its own count. Counts of words that are
    too rare for the model's table are put together from all rows and added per row.
    """
    parts = part_count(documents.sparkSession)
    kind = documents.schema[key].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)
    fields = f"key {kind}, trained boolean, n_tokens long, n_known double, base_score double, score double, block long"

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, classes, follows, totals = shared.value
        base = np.log10(vocabulary.tokens + EXTRA * (vocabulary.types + 1))
        known_log = np.log10(np.append(vocabulary.counts, 1 - EXTRA) + EXTRA)
        uid = block = first_uid()
        held: list[tuple] = []

        def flush() -> Iterator[pa.RecordBatch]:
            dealt = deal_out(parts, block, *(np.concatenate([h[i] for h in held]) for i in (1, 0, 2)))
            held.clear()
            for name, t in (("key", key_kind), ("trained", pa.bool_()), ("n_tokens", pa.int64()), *((c, pa.float64()) for c in ("n_known", "base_score", "score"))):
                dealt = dealt.append_column(name, pa.nulls(len(dealt), t))
            yield from dealt.append_column("block", dealt.column("uid")).combine_chunks().to_batches()

        for batch in batches:
            key_kind = batch.column(0).type
            for row, data, offsets in text_slices(batch.column(1)):
                words, bounds = split_words(data, offsets, SPACED)
                n = len(bounds) - 1
                learned = batch.column(2).slice(row, n)
                at = find_words(vocabulary.words, words)
                seen = _with_ends(classes[at], bounds, END)
                starts = bounds[:-1] + np.arange(n)
                step = follows[np.append(END, seen[:-1]), seen]
                place = _with_ends(at, bounds, -1)
                inside = known_log[place] - np.where(seen == END, 0.0, totals[seen])
                ends = np.log10(vocabulary.texts + EXTRA)
                alone = np.where(seen == END, ends, known_log[place]) - base
                sums = [np.add.reduceat(x, starts) for x in (((place >= 0) | ((seen == END) & (vocabulary.texts > 0))).astype(float), alone, step + inside)]
                columns = [
                    pa.array((uid + np.arange(n)) % parts, pa.int32()), pa.array(uid + np.arange(n)), *(pa.nulls(n, pa.binary()) for _ in range(3)),
                    batch.column(0).slice(row, n), learned, pa.array(np.diff(bounds) + 1), *map(pa.array, sums), pa.array(np.full(n, block)),
                ]
                yield pa.RecordBatch.from_arrays(
                    columns, ["part", "uid", "owners", "tokens", "amounts", "key", "trained", "n_tokens", "n_known", "base_score", "score", "block"]
                )
                rare = at < 0
                owner = np.repeat(np.arange(n), np.diff(bounds))[rare]
                if len(owner):
                    held.append((uid - block + owner, words[rare], np.asarray(learned.to_pylist(), np.int64)[owner]))
                uid += n
                if sum(len(h[0]) for h in held) >= BLOCK_ENTRIES:
                    yield from flush()
                    block = uid
        if held:
            yield from flush()

    def answers(rows: pa.Table) -> pa.Table:
        """The rows of documents as they are, and for each block one row with the sums for all its documents."""
        own = rows.filter(pc.is_null(rows.column("tokens"))).drop_columns(["part"])
        entries = rows.filter(pc.is_valid(rows.column("tokens")))
        index, owners, amounts, n = collect_entries(entries)
        counts = np.bincount(index, weights=amounts, minlength=n)[index]
        found, known, logs = sums_by_document(owners, counts > 0, np.log10(counts + EXTRA))
        blocks = np.unique(np.asarray(entries.column("uid").to_pylist(), np.int64))
        cuts = np.append(np.searchsorted(found, blocks), len(found))
        pack = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
        places = found - np.repeat(blocks, np.diff(cuts))
        packed = {"block": blocks, "owners": pack(places.astype(np.int32)), "tokens": pack(known.astype(np.int32)), "amounts": pack(logs)}
        return pa.concat_tables([own, pa.table({f.name: packed.get(f.name, pa.nulls(len(blocks), f.type)) for f in own.schema}, own.schema)])

    def settle(rows: pa.Table) -> pa.Table:
        """Add up the sums for the documents of a block."""
        own, sums = rows.filter(pc.is_valid(rows.column("uid"))), rows.filter(pc.is_null(rows.column("uid")))
        read = lambda name, t: np.frombuffer(b"".join(sums.column(name).to_pylist()), t)
        place, owners = own.column("uid").to_numpy() - own.column("block").to_numpy(), read("owners", np.int32)
        known, logs = (np.bincount(owners, weights=x, minlength=len(own))[place] for x in (read("tokens", np.int32), read("amounts", np.float64)))
        column = lambda name, more: pa.array(own.column(name).to_numpy() + more)
        return pa.table({
            key: own.column("key"), trained: own.column("trained"), "n_tokens": own.column("n_tokens"),
            "n_known": column("n_known", known).cast(pa.int64()), "base_score": column("base_score", logs), "score": column("score", logs),
        })

    dealt = map_batches(documents.select(key, text, trained), entries, f"{ENTRY_FIELDS}, {fields}")
    answered = map_groups(dealt, "part", answers, f"{ENTRY_FIELDS}, {fields}".removeprefix("part int, "))
    return map_groups(answered, "block", settle, f"`{key}` {kind}, `{trained}` boolean, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """The model's log10 probability of every document, learned from nine tenths of them; ``held_out`` marks the rest."""
    documents = read_table(spark, base, "documents").select("doc_id", "text", (fold(F.col("doc_id"), 10) != 0).alias("trained"))
    training = documents.where("trained")
    vocabulary = count_vocabulary(training, "text")
    scores = score_texts(documents, "doc_id", "text", "trained", fit_classes(training, "text", vocabulary))
    return scores.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
