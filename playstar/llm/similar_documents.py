"""Groups of documents whose word shingles overlap, found through token-combination prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Comparing all pairs is out of the question, so each document is
indexed under a few keys taken from a prefix of its shingles, chosen such that
any two linked documents share a key:

* The order of shingles is global: rare shingles first, shingles of common
  passages last. A document may miss at most ``n - ceil(t * n)`` of its ``n``
  shingles in a partner, so a prefix with one shingle more must meet it.
* A rare shingle is a key of its own. Frequent shingles fall into classes, and a
  key is a pair of one class. A class with c shingles in the prefix then counts
  for c - 1, and the prefix is extended until the counts suffice. Documents that
  only share a common passage so never meet.

Which shingles are frequent only steers the cost: any fixed choice finds every
link. Candidates are always verified on the whole shingle sets.

A key may be shared by thousands of near copies. They aren't paired with each
other: all are compared with one hub, the document with the smallest share of
rare shingles. Documents that are then still in different groups meet through
what sets them apart from their hub: of two linked documents of which one doesn't
link to the hub, the other must share more than half of its own differences. So
only documents with an edit in common are compared, and their differences from the
hub alone tell whether they link. Far from the hub, where this tells little, shared
keys decide: linked documents share many, so the texts are only read again where
enough are shared and where the distances to the hub allow a link (the Jaccard
distance obeys the triangle inequality).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.llm.words import VISIBLE, mix, stretches
from playstar.operators.components import connected_components
from playstar.session import stored

#: The table of frequent shingles has this many bits (8 MB), whatever the corpus holds.
SLOT_BITS = 26
#: A shingle is frequent when it is seen in so many documents...
FREQUENT = 32
#: ... counting stretches of about so many shingles that hold it more than once.
COUNTED_TOGETHER = 4_000_000
#: Sets at most so far from their hub are compared by their differences from it.
NEAR = 0.5
#: The keys of a set hold all its rare shingles.
ALL_RARE = (1 << 63) - 1


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` its group of near copies: ``doc_id, n_shingles, component_id``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of anything but blanks, A-Z folded. Sets hold the distinct runs of
    ``words`` words; a shorter text is one shingle. Documents link when
    ``100 * shared >= percent * union``; a group is everything that links reach,
    and ``component_id`` its smallest ``doc_id``.

    NULL, empty and blank texts have no shingles and form a group of their own
    row. Repeated rows are kept, each with its group. Rows without a ``doc_id``
    link like others; their group's id is NULL only if no member has one. No
    rows give no rows.

    Sets are told apart by 60-bit hashes; of 10^8 different sets, two coincide with
    a probability of less than 1%.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("text_id", F.xxhash64("text"))
    table = docs.sparkSession.sparkContext.broadcast(_frequent_shingles(docs, words))
    indexed = stored(
        docs.mapInArrow(_indexer(table, words, percent), "doc_id long, text_id long, n int, node long, last long, keys array<long>"),
        "shingle-index",
    )
    links = _links(docs, indexed, words, percent)
    groups = connected_components(links)
    members = indexed.select("doc_id", "n", "node")
    sets = members.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("low"))
    # Each group's smallest id, for sets with a link to others and for those without.
    linked = groups.join(sets, "node")
    lows = linked.groupBy("component").agg(F.min("low").alias("low"))
    named = linked.select("node", "component").join(lows, "component").select("node", F.col("low").alias("linked_low"))
    classes = sets.join(named, "node", "left").select("node", F.coalesce("linked_low", "low").alias("component_id"))
    return (
        members.where("n > 0")
        .join(classes, "node")
        .select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id")
        .union(members.where("n = 0").select("doc_id", F.lit(0).cast("long"), "doc_id"))
    )


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, _, cut in stretches(texts, VISIBLE):
        grams, first = cut.grams(words)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(grams[a:b])


def _frequent_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """A bit table of the shingles that many documents share.

    Counts are lower bounds: a stretch of documents reports the shingles that
    it holds more than once. That is enough to see any that a fixed share of
    all documents has, and moves a small fraction of the shingles.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def count() -> pa.RecordBatch:
            shingle, n = np.unique(np.concatenate(held), return_counts=True)
            slot = (shingle[n > 1] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            return pa.record_batch({"slot": slot, "n": n[n > 1]})

        for batch in batches:
            for shingles in _sets(batch.column("text"), words):
                held.append(shingles)
                size += len(shingles)
                if size >= COUNTED_TOGETHER:
                    yield count()
                    held, size = [], 0
        if held:
            yield count()

    bits = (
        docs.select("text")
        .mapInArrow(repeated, "slot long, n long")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= FREQUENT)
        .groupBy(F.expr("slot div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (SLOT_BITS - 6), np.int64)
    table[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return table


def _is_frequent(table: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    slot = shingles >> np.uint64(64 - SLOT_BITS)
    return (table[slot >> np.uint64(6)].view(np.uint64) >> (slot & np.uint64(63))) & np.uint64(1) > 0


def prefix_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one set of shingles (sorted hashes): rare ones alone, pairs of frequent ones by class.

    The number of classes depends on the size, in bands such that the sizes of
    two linked sets lie in the same or in neighbouring bands. Pairs are formed for
    a set's own band and the next one.
    """
    n = len(shingles)
    missing = n - -(-percent * n // 100)
    rare, common = shingles[~frequent], shingles[frequent]
    if len(rare) > missing:
        return rare[: missing + 1]
    keys = [rare]
    need = missing + 1 - len(rare)
    ratio = 100 / percent
    band = int(np.floor(np.log(n) / np.log(ratio) + 1e-9)) if percent < 100 else n
    for b in (band, band + 1) if percent < 100 else (band,):
        smallest = ratio**b if percent < 100 else n
        classes = max(1, int(smallest * (100 - percent) / 300))
        of = (mix(common) % np.uint64(classes)).astype(np.int64)
        by_class = np.argsort(of, kind="stable")
        ends = np.searchsorted(of[by_class], np.arange(classes + 1))
        nth = np.empty(len(common), np.int64)
        nth[by_class] = np.arange(len(common)) - np.repeat(ends[:-1], np.diff(ends))
        # All but the first of each class count; stop when enough do.
        upto = int(np.searchsorted(np.cumsum(nth > 0), need)) + 1
        for c in range(classes):
            members = by_class[ends[c] : ends[c + 1]]
            members = common[members[members < upto]]
            i, j = np.triu_indices(len(members), 1)
            keys.append(mix(mix(members[i] + np.uint64(b)) + members[j]))
    return np.concatenate(keys)


def _last_key(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> int:
    """Where the keys of a set end in the order of rare shingles: they hold every one up to there."""
    rare, missing = shingles[~frequent], len(shingles) - -(-percent * len(shingles) // 100)
    return int(rare[missing] >> np.uint64(1)) if len(rare) > missing else ALL_RARE


def _indexer(table, words: int, percent: int):
    """Arrow function: per row its set size, its node, its prefix keys and where they end."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = table.value
        for batch in batches:
            n, node, last, keys = [], [], [], []
            for shingles in _sets(batch.column("text"), words):
                frequent = _is_frequent(common, shingles)
                n.append(len(shingles))
                node.append(_node(shingles, frequent))
                last.append(_last_key(shingles, frequent, percent))
                # A set of one shingle has no partner but its own copies.
                keys.append(prefix_keys(shingles, frequent, percent).view(np.int64) if len(shingles) > 1 else [])
            ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            flat = np.concatenate([*keys, np.zeros(0, np.int64)]).astype(np.int64)
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    batch.column("text_id"),
                    pa.array(n, pa.int32()),
                    pa.array(np.array(node, np.uint64).view(np.int64)),
                    pa.array(last, pa.int64()),
                    pa.ListArray.from_arrays(ends, flat),
                ],
                ["doc_id", "text_id", "n", "node", "last", "keys"],
            )

    return index


def _node(shingles: np.ndarray, frequent: np.ndarray) -> int:
    """Id of a set: its share of rare shingles in sixteenths, then its hash. So the best hub has the smallest id."""
    rare = np.uint64(15 - int(15 * frequent.mean()) if len(shingles) else 0)
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(rare << np.uint64(59) | mix(np.array([total]))[0] >> np.uint64(5))


def _links(docs: DataFrame, indexed: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different sets that connect all sets of a group, as ``one, two``."""
    sets = indexed.where("size(keys) > 0").select("node", "n", "keys").dropDuplicates(["node"])
    # Copies are gone, so the index is dealt out once, by key, for finding hubs and for joining them.
    entry = sets.select(F.explode("keys").alias("key"), "node").repartition("key")
    hubs = entry.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last")
    shared = stored(entry.join(hubs.select("key", "hub"), "key"), "shared-keys")
    sizes = indexed.join(shared.select("node").distinct(), "node", "left_semi").select("node", "n", "last").distinct()
    sizes = stored(sizes, "set-sizes")
    compare = lambda pairs: _compared(pairs, sizes, lambda nodes: _texts_of(docs, indexed, nodes), words, percent)
    stars = shared.where("node <> hub").select("hub", "node").distinct()
    stars = stored(compare(stars), "stars")
    groups = connected_components(stars.where("linked").select("one", "two"))

    # What is left: sets that share a hub or a key and are in different groups after all hubs were tried.
    placed = stars.withColumnsRenamed({"one": "hub", "two": "node"}).join(groups, "node", "left")
    placed = stored(placed.withColumn("component", F.coalesce("component", "node")), "placed-sets")
    far = compare(_sharing_keys(shared, placed, groups, sizes, percent)).where("linked")
    return stars.where("linked").select("one", "two").union(_sharing_edits(placed, percent)).union(far.select("one", "two"))


def _sharing_edits(placed: DataFrame, percent: int) -> DataFrame:
    """Links between sets near one hub, found and verified by the differences from it that they share: ``one, two``."""
    near = placed.where(F.col("distance") <= NEAR)
    ends = near.groupBy("hub").agg(F.bool_and("linked").alias("done"), F.min("component").alias("low"), F.max("component").alias("high"))
    near = near.join(ends.where("not done and low <> high"), "hub", "left_semi")
    # Rare edits come first, so sets that only share a passage their hub lacks seldom meet. Those that one set alone has only take up places.
    shared = (
        near.select("hub", "node", F.explode("gap").alias("edit"))
        .withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("hub", "edit")))
        .where("sets > 1")
        .groupBy("hub", "node")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "edit"))).alias("shared"))
    )
    edits = (
        near.select("hub", "node", "component", "linked", "front", F.size("gap").alias("edits"))
        .join(shared, ["hub", "node"])
        .select("*", F.posexplode("shared").alias("place", "gap"))
        .withColumn("front", F.col("place") + F.col("edits") - F.size("shared") < F.col("front"))
        .where("front or not linked")
        .select("hub", "node", "component", "linked", "front", "gap.edit")
    )
    one, two = edits.where("not linked").alias("one"), edits.where("front").alias("two")
    pairs = (
        one.join(two, (F.col("one.hub") == F.col("two.hub")) & (F.col("one.edit") == F.col("two.edit")))
        .where(F.col("one.component") != F.col("two.component"))
        .where(F.col("two.linked") | (F.col("one.front") & (F.col("one.node") < F.col("two.node"))))
        .select("one.hub", F.col("one.node").alias("one"), F.col("two.node").alias("two"))
        .distinct()
    )
    # What two sets don't share is what only one of them has as a difference from the hub.
    apart = F.expr("size(gap1) + size(gap2) - 2 * size(array_intersect(gap1, gap2))")
    return (
        pairs.join(placed.select("hub", F.col("node").alias("one"), F.col("n").alias("n1"), F.col("gap").alias("gap1")), ["hub", "one"])
        .join(placed.select("hub", F.col("node").alias("two"), F.col("n").alias("n2"), F.col("gap").alias("gap2")), ["hub", "two"])
        .where(apart * (100 + percent) <= (F.col("n1") + F.col("n2")) * (100 - percent))
        .select("one", "two")
    )


def _sharing_keys(shared: DataFrame, placed: DataFrame, groups: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share enough keys to link, one of them far from its hub or of another size: ``one, two``.

    Of two sets, take the one whose keys end first. The other has its shingles up
    to there among its own keys, if it has them at all, and may lack only
    a few. A pair that shares a key of which one is the hub, or both are near the
    hub, may be counted short here; it is compared elsewhere.
    """
    reach = 1 - percent / 100 + 1e-6
    hub_sizes = sizes.select(F.col("node").alias("hub"), F.col("n").alias("hub_n"))
    spread = (
        shared.where("node <> hub")
        .select("hub", "node")
        .distinct()
        .join(placed.select("hub", "node", "distance"), ["hub", "node"], "left")
        .join(groups, "node", "left")
        .join(sizes, "node")
        .join(hub_sizes, "hub")
        # Sets of too different sizes for their hub weren't measured against it; their sizes say how near they can be.
        .withColumn("guessed", F.col("distance").isNull())
        .withColumn("distance", F.coalesce("distance", 1 - F.least("n", "hub_n") / F.greatest("n", "hub_n")))
        .select("hub", "node", "n", "last", "distance", "guessed", F.coalesce("component", "node").alias("component"))
        .withColumn("far", F.col("guessed") | (F.col("distance") > NEAR))
    )
    spread = stored(spread, "hub-distances")
    # Linked sets are about as far from any hub, so a set only matters where its hub has one that is far and near enough to it.
    nearest = spread.where("far").groupBy("hub").agg(F.min("distance").alias("nearest"))
    spread = spread.join(nearest, "hub").where(F.col("far") | (F.col("distance") >= F.col("nearest") - reach)).drop("nearest")
    held = stored(shared.join(spread, ["hub", "node"]).drop("hub"), "far-keys")
    one, two = held.where("far").alias("one"), held.alias("two")
    n1, n2, last1, last2 = (F.col(c) for c in ("one.n", "two.n", "one.last", "two.last"))
    in_both = F.ceil((n1 + n2) * percent / (100 + percent) - 1e-6)
    needed = in_both + 1 - F.ceil(F.when(last1 <= last2, n1).otherwise(n2) * percent / 100 - 1e-6)
    needed = F.when(F.least(last1, last2) < ALL_RARE, needed).otherwise(1)
    apart = F.col("one.distance") - F.col("two.distance")
    return (
        one.join(two, F.col("one.key") == F.col("two.key"))
        .where(F.col("one.component") != F.col("two.component"))
        .where(~F.col("two.far") | (F.col("one.node") < F.col("two.node")))
        .where((F.col("two.guessed") | (apart <= reach)) & (F.col("one.guessed") | (-apart <= reach)))
        .where(F.least(n1, n2) * 100 >= F.greatest(n1, n2) * percent)
        .groupBy(F.least("one.node", "two.node").alias("one"), F.greatest("one.node", "two.node").alias("two"))
        .agg(F.count(F.lit(1)).alias("keys"), F.min(needed).alias("needed"))
        .where("keys >= needed")
        .select("one", "two")
    )


def _texts_of(docs: DataFrame, indexed: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text for each of ``nodes``: ``node, text``. Texts are moved, not their sets, as they compress better."""
    owner = indexed.join(nodes, "node", "left_semi").groupBy("node").agg(F.min(F.struct("doc_id", "text_id")).alias("owner"))
    owner = owner.select("node", F.col("owner.doc_id").alias("owner"), F.col("owner.text_id").alias("owned"))
    same = F.col("doc_id").eqNullSafe(F.col("owner")) & (F.col("text_id") == F.col("owned"))
    return docs.join(owner, same).select("node", "text").dropDuplicates(["node"])


def _compared(pairs: DataFrame, sizes: DataFrame, texts_of, words: int, percent: int) -> DataFrame:
    """Jaccard distance of each pair of nodes and whether it links: ``one, two, n, distance, linked, gap, front``.

    ``n`` is the size of ``two``. ``gap`` lists what only one of the two has, for
    pairs up to ``NEAR``. A set that links to ``two``, but not to ``one``, shares so much of it
    that it must share one of any ``front`` of them. Pairs whose sizes alone rule out a link are left out.
    """
    one, two = pairs.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, distance, linked, gaps, front = [], [], [], [], []
            for a, b in zip(_sets(batch.column("a"), words), _sets(batch.column("b"), words)):
                shared = np.isin(b, a, assume_unique=True)
                both = int(shared.sum())
                union = len(a) + len(b) - both
                n.append(len(b))
                distance.append(1 - both / union)
                linked.append(100 * both >= percent * union)
                gap = np.zeros(0, np.uint64)
                if distance[-1] <= NEAR:
                    gap = np.concatenate([b[~shared], mix(np.setdiff1d(a, b, assume_unique=True) + np.uint64(1))])
                must_share = ((100 + percent) * len(gap) - (100 - percent) * (len(b) - len(a))) // (2 * (100 + percent)) + 1
                gaps.append(gap.view(np.int64))
                front.append(len(gap) - max(must_share, 1) + 1)
            yield pa.record_batch(
                [
                    batch.column("one"), batch.column("two"), pa.array(n, pa.int32()), pa.array(distance, pa.float64()),
                    pa.array(linked, pa.bool_()), pa.array(gaps, pa.list_(pa.int64())), pa.array(front, pa.int32()),
                ],
                ["one", "two", "n", "distance", "linked", "gap", "front"],
            )

    pairs = stored(
        pairs.select(F.col(one).alias("one"), F.col(two).alias("two"))
        .join(sizes.select(F.col("node").alias("one"), F.col("n").alias("n1")), "one")
        .join(sizes.select(F.col("node").alias("two"), F.col("n").alias("n2")), "two")
        .where(F.least("n1", "n2") * 100 >= F.greatest("n1", "n2") * percent)
        .select("one", "two"),
        "set-pairs",
    )
    texts = texts_of(pairs.select("one").union(pairs.select("two")).toDF("node").distinct())
    return (
        pairs.join(texts.select(F.col("node").alias("one"), F.col("text").alias("a")), "one")
        .join(texts.select(F.col("node").alias("two"), F.col("text").alias("b")), "two")
        .select("one", "two", "a", "b")
        .mapInArrow(compare, "one long, two long, n int, distance double, linked boolean, gap array<long>, front int")
    )
