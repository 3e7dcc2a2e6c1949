"""Exact Jaccard join of documents on their word shingles, without comparing all pairs.

Two sets of similarity t differ in at most (1-t)/(1+t) of their summed sizes.  Shingles
are hashed into more segments than that, so a similar pair must agree on some segment:
the pigeonhole principle.  The number of segments follows the size band of the larger
document; a document also files under the next band if a partner may lie there.

What a document files for a band:

* a key for each segment's subset of its shingles;
* for a few wide segments also keys for the subset less any one shingle, which find
  partners that differ there by one, so that a wide segment counts for two;
* no key for subsets of no shingle: many documents share those, so they cost most.
  Spare segments pay for leaving them out.  The rare documents with more of them than
  is paid for file them apart, to meet only each other.

Documents that share keys form clusters.  Large clusters file again under another hash,
each cluster by itself, as long as that splits them: chance ties don't recur, while similar
pairs share a key every time.  A cluster is cut into blocks, and a pair of blocks is
compared exactly as one task's work.  The first block meets all others; after that only
documents that aren't linked to the cluster's largest component yet meet the rest, so a
crowd of near copies costs in proportion to its size.  Equal sets count as one document
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlane.llm.components import components
from ledgerlane.llm.scratch import BROADCAST_ROWS, small_side, stored
from ledgerlane.llm.words import mix, shingle_set

BAND = 1.25
WIDE = 2
TILE_SHINGLES = 1_500_000
TILE_ROWS = 256
FLUSH_KEYS = 2_000_000
BAND_BITS = 127


def _band_top(band: int) -> int:
    """Largest set size of a band."""
    return int(np.ceil(BAND ** (band + 1))) - 1


def _band_of(size: int) -> int:
    band = max(int(np.log(size) / np.log(BAND)) - 1, 0)
    while _band_top(band) < size:
        band += 1
    return band


def _extend(total: np.ndarray, *parts) -> np.ndarray:
    for part in parts:
        total = mix((total * np.uint64(0x9E3779B97F4A7C15)) ^ np.asarray(part).astype(np.uint64))
    return total


def _combine(*parts) -> np.ndarray:
    return _extend(np.full(1, 0x2545F4914F6CDD1D, np.uint64), *parts)


@lru_cache(maxsize=128)
def _segment_hashes(seed: int, band: int, segments: int) -> np.ndarray:
    return _combine(seed, band, np.arange(segments))


@lru_cache(maxsize=128)
def _place_hash(seed: int) -> np.ndarray:
    return _combine(seed)


def band_keys(shingles: np.ndarray, band: int, percent: int, seed: int = 0) -> np.ndarray:
    """The keys that a set files for a band; two sets of the similarity or more share one."""
    differ = (100 - percent) * 2 * _band_top(band) // (100 + percent)
    spare = 1 + differ // 12
    # A wide segment takes two of the slots, any other one.
    slots = differ + 1 + spare
    wide = min(WIDE, slots // 4)
    segments = slots - wide
    place = ((mix(shingles ^ _place_hash(seed)) >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
    place[place >= segments] -= segments
    # Short numbers sort in linear time.
    order = np.argsort(place.astype(np.uint16) if segments <= 1 << 16 else place, kind="stable")
    ordered = mix(shingles[order])
    count = np.bincount(place, minlength=segments)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ordered)])
    ends = np.cumsum(count)
    total = running[ends] - running[ends - count]
    hashes = _segment_hashes(seed, band, segments)
    full = count > 0
    keys = [_extend(hashes[full], total[full])]
    for k in range(wide):
        if count[k] > 1:
            keys.append(_extend(hashes[k : k + 1], total[k] - ordered[ends[k] - count[k] : ends[k]]))
    # A wide segment finds all partners only if it holds two shingles.
    if (~full[wide:]).sum() + 2 * (count[:wide] < 2).sum() > spare:
        empty = ~full
        empty[:wide] |= count[:wide] == 1
        keys.append(_extend(hashes[empty], 0, 1))
    return np.concatenate(keys)


def _bands(size: int, percent: int) -> range:
    """The size's own band and those of larger partners."""
    return range(_band_of(size), _band_of(100 * size // percent) + 1)


def _similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Places of the similar pairs between two groups of sets, by products of their incidence matrices."""
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    run = np.diff(np.append(starts, len(flat)))
    shared = np.repeat(run > 1, run)
    column = np.repeat(np.cumsum(run > 1) - 1, run)[shared]
    owner = owner[shared]
    common = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int((run > 1).sum()), 8192):
        a, b = np.searchsorted(column, [at, at + 8192])
        table = np.zeros((len(sets), 8192), np.float32)
        table[owner[a:b], column[a:b] - at] = 1
        common += table[left] @ table[right].T
    union = sizes[left][:, None] + sizes[right][None] - common
    for i, j in np.argwhere(100 * common >= percent * union):
        if left[i] != right[j]:
            yield int(left[i]), int(right[j])


def _tile_rows(band: Column) -> Column:
    """Documents of a band that make a block."""
    return F.greatest(F.lit(1), F.least(F.lit(TILE_ROWS), F.floor(TILE_SHINGLES / F.pow(F.lit(BAND), band + 1))))


def _clusters(documents: DataFrame, words: int, percent: int, seed: int) -> DataFrame:
    """Return `part`, `band` and `node` of documents that share keys; null bands mean all that a document needs.

    Only documents of the same `part` meet.  Within a batch each key stays with one
    document, and a key of its own ties each of the others to that one, so a key that
    very many documents share sends few rows to its task.
    """

    def marked(key: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Keys whose last bits tell the band, which saves a column in the largest shuffle."""
        return (key & ~np.uint64(BAND_BITS)) | band.astype(np.uint64)

    def flush(found: list[tuple[np.ndarray, int, int]]) -> pd.DataFrame:
        lengths = [len(x[0]) for x in found]
        band, node = np.repeat([x[1] for x in found], lengths), np.repeat([x[2] for x in found], lengths)
        key = marked(np.concatenate([x[0] for x in found]), band)
        order = np.argsort(key, kind="stable")
        key, band, node = key[order], band[order], node[order]
        first = np.concatenate([[True], key[1:] != key[:-1]])
        head = node[np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]
        ties = np.unique(np.stack([band[~first], head[~first], node[~first]], 1), axis=0)
        ties = ties[ties[:, 1] != ties[:, 2]]
        tie = marked(_combine(seed, ties[:, 0], ties[:, 1], ties[:, 2], 7), ties[:, 0])
        return pd.DataFrame(
            {
                "key": np.concatenate([key[first], tie, tie]).view(np.int64),
                "node": np.concatenate([node[first], ties[:, 1], ties[:, 2]]),
            }
        )

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, size = [], 0
            for node, text, band, part in zip(batch["node"], batch["text"], batch["band"], batch["part"], strict=True):
                shingles = shingle_set(text, words)
                if not len(shingles):
                    continue
                for b in _bands(len(shingles), percent) if band is None or band != band else [int(band)]:
                    keys = band_keys(shingles, b, percent, seed)
                    found.append((_combine(keys, part) if part else keys, b, node))
                    size += len(keys)
                if size > FLUSH_KEYS:
                    yield flush(found)
                    found, size = [], 0
            if found:
                yield flush(found)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Tie each row to the smallest node with its key; keys come sorted.

        Near copies share most keys, so most of their ties are equal and fall together.
        """
        last = None
        for rows in batches:
            if last is not None:
                rows = pd.concat([last, rows])
            key, node = rows["key"].to_numpy(), rows["node"].to_numpy()
            first = np.concatenate([[True], key[1:] != key[:-1]])
            head = node[np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]
            last = pd.DataFrame({"key": key[-1:], "node": head[-1:]})
            tied = node != head
            yield pd.DataFrame({"band": key[tied] & BAND_BITS, "a": head[tied], "b": node[tied]}).drop_duplicates()

    filed = documents.mapInPandas(file, "key long, node long")
    sorted_keys = filed.repartition("key").sortWithinPartitions("key", "node")
    met = stored(sorted_keys.mapInPandas(link, "band int, a long, b long").distinct(), "shared-keys")
    # A document is a place of its own in each band, numbered by a hash.
    place = lambda c: F.xxhash64("band", c)
    places = stored(met.select("band", F.explode(F.array("a", "b")).alias("node")).distinct(), "places")
    found = components(met.select(place("a").alias("a"), place("b").alias("b")), "a", "b")
    named = places.withColumn("place", place("node")).join(found.withColumnRenamed("node", "place"), "place")
    return stored(named.select(F.xxhash64("component", F.lit(seed)).alias("part"), "band", "node"), "clusters")


def _still_apart(unmet: DataFrame, labels: DataFrame) -> DataFrame:
    """Deal blocks anew so that only documents outside a cluster's largest component meet the others.

    Documents of one component are linked already, so a crowd of near copies ends here.
    """
    labelled = unmet.select("part", "band", "node").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = labelled.groupBy("part", "component").agg(F.count("*").alias("n"), F.first("band").alias("band"))
    largest = groups.groupBy("part").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("linked"), F.sum("n").alias("n"), F.first(_tile_rows(F.col("band"))).alias("rows")
    )
    cut = largest.where("n > linked").select(
        "part", "main", F.ceil((F.col("n") - F.col("linked")) / F.col("rows")).cast("int").alias("apart"), F.ceil(F.col("linked") / F.col("rows")).cast("int").alias("joined")
    )
    outside, place = F.col("component") != F.col("main"), F.xxhash64("node")
    dealt = labelled.join(cut, "part").select(
        "part",
        "node",
        F.when(outside, F.pmod(place, "apart")).otherwise(F.col("apart") + F.pmod(place, "joined")).cast("int").alias("block"),
        F.when(outside, F.col("apart") + F.col("joined") - 1).otherwise(F.col("apart") - 1).alias("last"),
    )
    return stored(dealt, "cluster-blocks")


def similar_documents(rows: DataFrame, key: str, text: str, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Return `key`, `n_shingles` and `component` of every document.

    Two documents link when their sets' intersection is at least `percent` hundredths of
    their union; a component is the smallest key reachable over links.  A text of fewer
    than `words` words is one shingle; one without words (null or empty) has none and
    links with nothing.  `key` is an integer that identifies a row; rows without it are left out.
    """
    documents = rows.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))

    def measure(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sets = [shingle_set(t, words) for t in part["text"]]
            sums = np.array([[s.sum(), _combine(s).sum()] for s in sets], np.uint64).view(np.int64)
            yield pd.DataFrame({"node": part["node"], "n_shingles": [len(s) for s in sets], "a": sums[:, 0], "b": sums[:, 1]})

    sized = stored(documents.mapInPandas(measure, "node long, n_shingles long, a long, b long"), "set-sizes")
    # Equal sets: one of them stands for all.
    equal = sized.where("n_shingles > 0").groupBy("n_shingles", "a", "b").agg(F.min("node").alias("head"), F.count("*").alias("copies"))
    equal = stored(equal, "equal-sets")
    copies = sized.join(equal.where("copies > 1"), ["n_shingles", "a", "b"]).where("node != head").select("node", "head")
    copies = stored(copies, "set-copies")
    single = documents.join(small_side(copies.select("node")), "node", "left_anti").select("node", "text", F.lit(None).cast("int").alias("band"), F.lit(0).cast("long").alias("part"))
    seed = 0
    members = _clusters(single, words, percent, seed)
    while True:
        # Clusters of more than one tile try to split.
        sizes = members.groupBy("part").agg(F.count("*").alias("n"), F.first("band").alias("band"))
        large = stored(sizes.where(F.col("n") > _tile_rows(F.col("band"))).select("part"), "large-clusters")
        before = members.join(large, "part").groupBy("part").count().agg(F.sum(F.pow("count", F.lit(2)))).first()[0] or 0
        if not before:
            break
        again = documents.join(small_side(stored(members.join(large, "part"), "large-members")), "node").select("node", "text", F.col("band").cast("int").alias("band"), "part")
        seed += 1
        split = _clusters(again, words, percent, seed)
        after = split.groupBy("part").count().agg(F.sum(F.pow("count", F.lit(2)))).first()[0] or 0
        members = stored(members.join(large, "part", "left_anti").unionByName(split), "clusters")
        if after > 0.7 * before:
            break
    blocks = members.groupBy("part").agg(F.ceil(F.count("*") / F.first(_tile_rows(F.col("band")))).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = members.join(blocks, "part").withColumn("block", block)
    # The first block meets all, the others only the first one.
    dealt = stored(dealt.withColumn("last", F.when(F.col("block") == 0, F.col("blocks") - 1).otherwise(0)), "cluster-blocks")

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, words).view(np.int64) for t in texts], dtype=object)

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        """A tree of links that joins whatever the tile's similar pairs join."""
        i, j, block = tile["i"].iloc[0], tile["j"].iloc[0], tile["block"].to_numpy()
        node, up = tile["node"].to_numpy(), list(range(len(tile)))
        links = []

        def top(x: int) -> int:
            while up[x] != x:
                up[x] = up[up[x]]
                x = up[x]
            return x

        for a, b in _similar(list(tile["shingles"]), np.flatnonzero(block == i), np.flatnonzero(block == j), percent):
            if (x := top(a)) != (y := top(b)):
                up[x] = y
                links.append((node[a], node[b]))
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    def links_within(dealt: DataFrame) -> DataFrame:
        """Links of documents whose `block` of a `part` meets the blocks from 0 to `last`."""
        places = dealt.groupBy("node").agg(F.collect_list(F.struct("part", "block", "last")).alias("places"))
        placed = documents.join(small_side(stored(places, "clustered"), BROADCAST_ROWS // 4), "node")
        sets = placed.select("node", "places", shingles("text").alias("shingles"))
        tiles = (
            sets.select("node", "shingles", F.inline("places"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
            .select("part", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "shingles")
        )
        return stored(tiles.groupBy("part", "i", "j").applyInPandas(compare, "a long, b long"), "similar-pairs")

    links = links_within(dealt)
    unmet = dealt.where("block > 0")
    if unmet.limit(1).count():
        links = links.union(links_within(_still_apart(unmet, components(links, "a", "b"))))
    found = components(links.union(copies), "a", "b").withColumnRenamed("component", "found")
    return sized.join(found, "node", "left").select(
        F.col("node").alias(key), "n_shingles", F.coalesce("found", "node").alias("component")
    )
