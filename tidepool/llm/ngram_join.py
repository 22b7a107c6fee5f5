"""Near-duplicate documents: an exact Jaccard join of word n-gram sets over prefix trees.

Few documents share enough of their n-grams with any other, so a cheap count over the whole
corpus picks those first. Their sets are then put into one global order, rare n-grams
first. Two similar sets must share n-grams at the start of that order, which gives the
candidates, and candidates are compared in prefix trees, common n-grams first.

A group of near copies needs no comparison of all its pairs: each set is first compared with
one other set, the most typical that it shares rare n-grams with, and then with any other.
That joins nearly all near copies. A set that may still be near another group is
compared with that group as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components
from .frames import give_back, map_batches, map_groups, staged
from .tallies import BLOCK_ENTRIES, ENTRY_FIELDS, add_up, collect_entries, deal_out, first_uid, part_count, sums_by_document
from .words import SPACED, split_words, text_slices, windows

SHINGLE_WORDS = 5
#: Least similarity in percent: intersection over union.
SIMILARITY = 75
#: Cells of the table of n-gram counts behind the global order, and bits of the filter of documents. Both are sent to all executors.
COUNT_CELLS = 1 << 20
FILTER_BITS = 1 << 25
#: Sets that are compared with one set in one tree, and comparisons in one group of rows.
TREE_SETS = 256
GROUP_PAIRS = 1000


def least_overlap(a, b, percent: int):
    """N-grams that sets of sizes ``a`` and ``b`` must share to be similar."""
    return -(-percent * (a + b) // (100 + percent))


def text_shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted hashes of its different runs of ``size`` words."""
    for _, data, offsets in text_slices(texts):
        words, bounds = split_words(data, offsets, SPACED)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(windows(words[a:b], size))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _count_sharing(documents: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Per row its key, a class id shared by equal sets, the size of its set, and whether it may be near another.

    Only n-grams in the lower half of the hash range are counted. A text similar to another
    shares all but ``100 - percent`` percent of its n-grams, so enough of the lower half must
    occur elsewhere too.
    """
    parts = part_count(documents.sparkSession)
    kind = documents.schema[key].dataType.simpleString()
    schema = f"{ENTRY_FIELDS}, key {kind}, class long, n long, balance double, block long"

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uid, key_kind = first_uid(), None
        keys: list = []
        rows: list[tuple] = []
        held: list[np.ndarray] = []
        classes: set = set()

        def counted() -> tuple[np.ndarray, pa.Table]:
            """Per row how many n-grams other rows of the block have too, and the block's different n-grams dealt out."""
            owners = np.repeat(np.arange(len(rows), dtype=np.int32), [len(x) for x in held])
            tokens = np.concatenate([np.zeros(0, np.uint64), *held])
            held.clear()
            order = np.argsort(tokens, kind="stable")
            tokens, owners = tokens[order], owners[order]
            del order
            first = np.ones(len(tokens), bool)
            first[1:] = tokens[1:] != tokens[:-1]
            alone = first.copy()
            alone[:-1] &= first[1:]
            here = np.bincount(owners[~alone], minlength=len(rows))
            owners[~alone] = -1
            tokens, owners = tokens[first], owners[first]
            return here, deal_out(parts, uid, tokens, owners, np.broadcast_to(np.int32(0), len(tokens)), np.uint32)

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal uid
            here, dealt = counted()
            give_back()
            kinds = {"key": key_kind, "class": pa.int64(), "n": pa.int64(), "balance": pa.float64(), "block": pa.int64()}
            columns = {"part": (np.arange(len(rows)) % parts).astype(np.int32), "uid": uid + np.arange(len(rows))}
            own = pa.table(columns | {n: pa.nulls(len(rows), pa.binary()) for n in ("owners", "tokens", "amounts")} | {
                "key": pa.array(keys, key_kind), "class": pa.array([r[0] for r in rows], pa.int64()),
                "n": pa.array([r[1] for r in rows], pa.int64()), "balance": pa.array(here - np.array([r[2] for r in rows], float)),
                "block": np.full(len(rows), uid),
            })
            for name, t in kinds.items():
                dealt = dealt.append_column(name, pa.nulls(len(dealt), t))
            yield from pa.concat_tables([own, dealt]).to_batches()
            uid += len(rows)
            for x in (keys, rows):
                x.clear()
            classes.clear()

        total = 0
        for batch in batches:
            key_kind = batch.column(0).type
            for name, found in zip(batch.column(0).to_pylist(), text_shingles(batch.column(1), size)):
                n = len(found)
                same = _signed(int(np.bitwise_xor.reduce(found * np.uint64(0x9E3779B97F4A7C15) ^ (found >> np.uint64(29))))) if n else 0
                lower = found[: np.searchsorted(found, np.uint64(1 << 63))]
                need = len(lower) - (n - -(-percent * n // 100))
                if n and (same, n) in classes:  # an equal set of this block speaks for this one
                    lower, need = lower[:0], np.inf
                classes.add((same, n))
                keys.append(name)
                rows.append((same, n, need if n else np.inf))
                held.append(lower)
                total += len(lower)
                if total >= BLOCK_ENTRIES:
                    yield from flush()
                    total = 0
        if rows:
            yield from flush()

    def answers(rows: pa.Table) -> pa.Table:
        """The rows of documents as they are, and for each block one row with all counts for its documents."""
        own = rows.filter(pc.is_null(rows.column("tokens"))).drop_columns(["part"])
        entries = rows.filter(pc.is_valid(rows.column("tokens")))
        index, owners, _, n = collect_entries(entries, np.uint32)
        found, sums = sums_by_document(owners, np.bincount(index, minlength=n)[index] > 1)
        found, sums = found[sums > 0], sums[sums > 0].astype(np.int32)
        blocks = np.unique(np.asarray(entries.column("uid").to_pylist(), np.int64))
        cuts = np.append(np.searchsorted(found, blocks), len(found))
        packed = {
            "uid": pa.nulls(len(blocks), pa.int64()), "block": blocks,
            "owners": pa.array([(found[a:b] - k).astype(np.int32).tobytes() for k, a, b in zip(blocks, cuts, cuts[1:])], pa.binary()),
            "amounts": pa.array([sums[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        }
        return pa.concat_tables([own, pa.table({f.name: packed.get(f.name, pa.nulls(len(blocks), f.type)) for f in own.schema}, own.schema)])

    def settle(rows: pa.Table) -> pa.Table:
        """Add up the counts of a block's documents."""
        own = rows.filter(pc.is_valid(rows.column("uid")))
        counts = rows.filter(pc.is_null(rows.column("uid")))
        read = lambda name: np.frombuffer(b"".join(counts.column(name).to_pylist()), np.int32)
        place = (own.column("uid").to_numpy() - own.column("block").to_numpy()).astype(np.int64)
        shared = np.bincount(read("owners"), weights=read("amounts"), minlength=len(own))[place]
        return own.select(["key", "class", "n"]).append_column("near", pa.array(own.column("balance").to_numpy() + shared >= 0))

    dealt = map_batches(documents.select(key, text), entries, schema)
    answered = map_groups(dealt, "part", answers, schema.removeprefix("part int, "))
    return map_groups(answered, "block", settle, f"key {kind}, class long, n long, near boolean")


def _id_filter(ids: DataFrame) -> np.ndarray:
    """A fixed number of bits, set where column ``id`` has a value with that remainder."""
    bit = F.pmod(F.col("id"), F.lit(FILTER_BITS)) + 1
    rows = ids.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():
        own = np.frombuffer(row["bits"], np.uint8)
        first = (row["bucket"] - 1) * len(own)
        out[first : first + len(own)] = own
    return out


def _shingle_sets(documents: DataFrame, key: str, text: str, size: int, bits: np.ndarray) -> DataFrame:
    """Key, size and n-gram set of the documents that pass the filter."""
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column(0)))
            at = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64) % FILTER_BITS
            batch = batch.filter(pa.array((shared.value[at >> 3] >> (at & 7)) & 1 == 1))
            found = list(text_shingles(batch.column(1), size))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array([len(x) for x in found], pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                ["id", "n", "tokens"],
            )

    return map_batches(documents.select(key, text), run, "id long, n long, tokens binary").where("n > 0")


def _cells(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64(COUNT_CELLS - 1)).astype(np.int64)


def _token_counts(sets: DataFrame) -> np.ndarray:
    """How many sets have a token of each cell."""
    def count(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield np.bincount(_cells(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)), minlength=COUNT_CELLS)

    return np.minimum(add_up(sets.select("tokens"), count, COUNT_CELLS), np.iinfo(np.uint32).max).astype(np.uint32)


def _prefixes(sets: DataFrame, counts, percent: int) -> DataFrame:
    """The rarest n-grams of each set, as many as two similar sets can't all differ in, and how common its n-grams are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, ids, sizes, places, common = [], [], [], [], []
            for name, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.frombuffer(raw, np.uint64)
                often = counts.value[_cells(own)]
                n = len(own)
                first = own[np.lexsort((own, often))[: n - -(-percent * n // 100) + 1]]
                tokens.append(first)
                ids += [name] * len(first)
                sizes += [n] * len(first)
                places += range(len(first))
                common += [float(np.log1p(often).mean())] * len(first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.uint64), *tokens]).view(np.int64)), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(places, pa.int64()), pa.array(common, pa.float64())], ["token", "id", "n", "place", "common"],
            )

    return map_batches(sets.select("id", "tokens"), run, "token long, id long, n long, place long, common double")


def _common_first(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return tokens[np.lexsort((tokens, ~counts[_cells(tokens)]))]


class PrefixTree:
    """Sets whose elements are in one global order, filed as the paths of a prefix tree.

    Sorted, the sets are its paths in depth-first order, and a set's ``depth`` is how much of
    its path it shares with the one before it.
    """

    def __init__(self, sets: list[np.ndarray]):
        names = [s.astype(">u8").tobytes() for s in sets]
        self.order = sorted(range(len(sets)), key=names.__getitem__)
        self.sets, self.depths, before = sets, [], np.zeros(0, np.uint64)
        for i in self.order:
            k = min(len(sets[i]), len(before))
            differs = sets[i][:k] != before[:k]
            self.depths.append(int(differs.argmax()) if differs.any() else k)
            before = sets[i]

    def overlaps(self, probe: np.ndarray, percent: int) -> list[int]:
        """How many elements each set shares with the sorted ``probe``; -1 if they are too few to be similar.

        A path takes over what was counted on the part that it shares with the path before
        it, and is given up where even a full match of what remains would not be enough.
        """
        out = [-1] * len(self.sets)
        counted = np.zeros(1, np.int64)
        for i, depth in zip(self.order, self.depths):
            own = self.sets[i]
            depth = min(depth, len(counted) - 1)
            counted = counted[: depth + 1]
            need = least_overlap(len(probe), len(own), percent)
            if min(counted[depth] + len(own) - depth, len(probe)) < need:
                continue
            rest = own[depth:]
            at = np.minimum(np.searchsorted(probe, rest), len(probe) - 1)
            counted = np.concatenate([counted, counted[depth] + np.cumsum(probe[at] == rest)])
            if counted[-1] >= need:
                out[i] = int(counted[-1])
        return out


def _similar_pairs(pairs: DataFrame, sets: DataFrame, counts, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose sets are similar."""
    pairs = staged(pairs, "candidates")
    groups = max(1, -(-pairs.count() // GROUP_PAIRS))
    many = pairs.groupBy("a").agg(F.count("*").alias("links"))
    tree = F.pmod(F.xxhash64("b"), F.ceil(F.col("links") / TREE_SETS))
    dealt = pairs.join(many, "a").withColumn("tree", tree).withColumn("group", F.pmod(F.xxhash64("a", "tree"), F.lit(groups)))
    members = dealt.join(sets.withColumnRenamed("id", "b"), "b").select("group", "tree", "a", "b", "tokens")
    probes = dealt.select("group", "tree", "a").distinct().join(sets.withColumnRenamed("id", "a"), "a").select(
        "group", "tree", "a", F.lit(None).cast("long").alias("b"), "tokens"
    )

    def compare(rows: pa.Table) -> pa.Table:
        trees: dict[tuple, tuple[list, list]] = {}
        for tree_no, a, b, raw in zip(*(rows.column(c).to_pylist() for c in ("tree", "a", "b", "tokens"))):
            trees.setdefault((a, tree_no), ([], []))[b is not None].append((b, np.frombuffer(raw, np.uint64)))
        found: tuple[list, list] = ([], [])
        for (a, _), (own, others) in trees.items():
            tree = PrefixTree([_common_first(x, counts.value) for _, x in others])
            for _, probe in own:
                for (b, _), overlap in zip(others, tree.overlaps(probe, percent)):
                    if overlap >= 0:
                        found[0].append(a)
                        found[1].append(b)
        return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})

    return map_groups(members.union(probes), "group", compare, "a long, b long")


def _mixed_prefixes(prefixes: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Prefixes with the group of their set as ``own``, without n-grams that occur in one group only.

    Later groups only join these, so an n-gram left out here stays out, and they can start from what is left.
    """
    own = F.col("id").alias("own")
    if groups is None:
        named = prefixes.select("*", own)
    else:
        named = prefixes.drop("own").join(groups.withColumnRenamed("component", "own"), "id", "left").withColumn("own", F.coalesce("own", "id"))
    mixed = named.groupBy("token").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high").select("token")
    return staged(named.join(mixed, "token"), "prefixes")


def _star_pairs(prefixes: DataFrame, rank: Column) -> DataFrame:
    """Pair each set with one of another group: of the sets that come first by ``rank`` for its n-grams, the most frequent."""
    first = prefixes.groupBy("token").agg(F.max(F.struct(rank.alias("rank"), F.col("id").alias("a"), F.col("own").alias("other"))).alias("head"))
    meet = prefixes.join(first, "token").where(F.col("own") != F.col("head.other")).groupBy("id", "head").agg(F.count("*").alias("shared"))
    return meet.groupBy("id").agg(F.max(F.struct("shared", "head")).alias("best")).select(F.col("best.head.a").alias("a"), F.col("id").alias("b"))


def _cross_links(prefixes: DataFrame, sets: DataFrame, counts, percent: int) -> DataFrame:
    """Links between sets of different groups: at least one for any two groups that have any.

    A set of the smaller group is compared with the larger group as a whole, which is
    filed in trees of ``TREE_SETS`` sets. For that the set and some set of the group must
    share their first common n-gram early enough to have the rest in common too.
    """
    share = lambda x, y: F.ceil((x + y) * percent / (100 + percent))
    members = prefixes.select("id", "own").distinct()
    sizes = members.groupBy("own").agg(F.count("*").alias("size"))
    units = prefixes.groupBy("token", "own").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.min("place").alias("first"))
    units = units.join(sizes, "own").select("token", "low", "high", "first", F.struct("size", "own").alias("group"))
    n, low, high = F.col("n"), F.col("low"), F.col("high")
    meet = prefixes.join(sizes, "own").withColumn("mine", F.struct("size", "own")).join(units, "token").where(
        (F.col("mine") < F.col("group")) & (n * 100 >= low * percent) & (high * 100 >= n * percent)
        & (F.col("place") <= n - share(n, low)) & (F.col("first") <= high - share(n, high))
    )
    probes = staged(meet.select("id", "group").distinct(), "candidates")
    asked = probes.groupBy("group").agg(F.count("*").alias("probes"))
    rounds = F.ceil(F.col("probes") / GROUP_PAIRS)
    trees = F.ceil(F.col("group.size") / TREE_SETS)
    asked = asked.select(F.col("group.own").alias("own"), "group", trees.alias("trees"), rounds.alias("rounds"), "probes")
    # Each tree is compared with its probes in rounds. The sets sent for all of them say how many bundles keep each one small.
    sent_sets = asked.agg(F.sum(F.col("group.size") * F.col("rounds") + F.col("probes") * F.col("trees"))).first()[0] or 0
    bundle = F.pmod(F.xxhash64("own", "tree", "round"), F.lit(max(1, -(-sent_sets // GROUP_PAIRS)))).alias("bundle")
    filed = members.join(asked, "own").withColumn("tree", F.pmod(F.xxhash64("id"), F.col("trees"))).withColumn(
        "round", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rounds") - 1))
    ).select("own", "tree", "round", "id", F.lit(False).alias("probe"))
    sent = probes.join(asked, "group").withColumn("round", F.pmod(F.xxhash64("id"), F.col("rounds"))).withColumn(
        "tree", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1))
    ).select("own", "tree", "round", "id", F.lit(True).alias("probe"))
    dealt = filed.union(sent).select("*", bundle).join(sets, "id").select("bundle", "own", "tree", "round", "id", "probe", "tokens")

    def compare(rows: pa.Table) -> pa.Table:
        groups: dict[tuple, tuple[list, list]] = {}
        for own, tree, turn, name, probe, raw in zip(*(rows.column(c).to_pylist() for c in ("own", "tree", "round", "id", "probe", "tokens"))):
            groups.setdefault((own, tree, turn), ([], []))[probe].append((name, np.frombuffer(raw, np.uint64)))
        found: tuple[list, list] = ([], [])
        for filed, asking in groups.values():
            tree = PrefixTree([_common_first(x, counts.value) for _, x in filed])
            for name, probe in asking:
                for (other, _), overlap in zip(filed, tree.overlaps(probe, percent)):
                    if overlap >= 0:
                        found[0].append(name)
                        found[1].append(other)
                        break
        return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})

    return map_groups(dealt, "bundle", compare, "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = SIMILARITY,
) -> DataFrame:
    """Per row its ``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    Two texts link when at least ``percent`` percent of their different runs of ``size``
    words, ``A-Z`` in lower case, are common to both; a shorter text is one run, and a text
    without words links with nothing. ``key`` is an integer column. Rows with one key count
    as one document. Rows without a key link with equal texts only. Extra columns are ignored.
    """
    spark = documents.sparkSession
    rows = staged(_count_sharing(documents, key, text, size, percent), "shingle-rows")
    classes = rows.where("n > 0").groupBy("class", "n").agg(F.min("key").cast("long").alias("id"), F.max("near").alias("near"))
    classes = staged(classes, "shingle-classes")
    bits = _id_filter(classes.where("near and id is not null").select("id"))
    sets = staged(_shingle_sets(documents, key, text, size, bits), "shingle-sets")
    counts = spark.sparkContext.broadcast(_token_counts(sets))
    prefixes = staged(_prefixes(sets, counts, percent), "prefixes")

    groups = None
    for rank in (F.col("common"), F.xxhash64("id")):
        prefixes = _mixed_prefixes(prefixes, groups)
        stars = _star_pairs(prefixes, rank)
        links = _similar_pairs(stars, sets, counts, percent)
        groups = staged(connected_components(links if groups is None else links.union(groups.select("id", "component"))), "groups")
    mixed = _mixed_prefixes(prefixes, groups)
    links = _cross_links(mixed, sets, counts, percent)
    groups = connected_components(links.union(groups.select("id", "component")))

    named = classes.join(groups, "id", "left").select("class", "n", F.coalesce("component", "id").alias("component_id"))
    return rows.join(named, ["class", "n"], "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").cast("long").alias("component_id")
    )


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicate_groups(read_table(spark, base, "documents"))


def keep_one_of_each_group(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without near duplicates: of each group the row with the smallest key stays.

    Of rows that repeat a key, and of rows without a key that have the same text, one stays;
    the latter go if a row with a key has that text too.
    """
    columns = [f"`{c}`" for c in documents.columns]
    groups = near_duplicate_groups(documents, key, text).select(F.col(key).alias("key"), "component_id")
    found = groups.groupBy("key").agg(F.count("*").alias("rows"), F.max("component_id").alias("component_id"))
    found = staged(found.where("key is null or rows > 1 or key != component_id"), "duplicates")
    left = documents.join(found.select(F.col("key").alias(key)), key, "left_anti").select(columns)
    again = found.where("rows > 1 and key = component_id").select(F.col("key").alias(key))
    if again.head(1):
        left = left.union(documents.join(again, key, "left_semi").select(columns).dropDuplicates([key]))
    nameless = documents.where(F.col(key).isNull())
    if found.where("key is null").head(1):
        named = documents.where(F.col(key).isNotNull()).select(text)
        left = left.where(F.col(key).isNotNull()).union(nameless.dropDuplicates([text]).join(named, text, "left_anti").select(columns))
    return left
