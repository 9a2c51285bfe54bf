"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Jaccard distance is a metric, and the join uses it in two places.

*Finding regions.*  Most documents are at distance 1 from all others, where no
pivot tells them apart.  So the first cut is by MinHash: documents that agree
in a run of hash values form a candidate region, in many independent ways, and
two documents within the join distance miss each other in all of them with a
chance of about one in a billion.  Each region's pivot takes in the members
that are anywhere near it; what it leaves is cut again by longer runs.

*Joining a region.*  Inside a region distances are exact.  Pivots split it into
Voronoi cells, the triangle inequality says which documents near a border other
cells must see too, and cells are joined the same way until they are small.

Copies are folded into one representative before any of this, and the result
is connected components, so a group of copies never becomes a list of pairs.
A region too large for one task is dealt over blocks: blocks are joined on
their own.  Documents that are still apart from their region's main component
are then dealt into parts, and every part is joined with every block, so a task
never holds more than one of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import words
from chatlens.llm.common import connected_components, key_filter, prepare, read_columns, stored

PERCENT = 75
BANDS, BAND_HASHES = 40, 3
HASHES = BANDS * BAND_HASHES
# A pivot keeps members whose estimated similarity is at least this, far below the join's own
# threshold: what a pivot keeps together is joined exactly, what it leaves is cut once more.
NEAR_PIVOT = 0.4
# A region that is cut again is cut in this many ways.  Linked documents share about seventeen
# regions, so they stay together in one of the parts with near certainty.
CUTS = 4
# Shingles that one task joins at a time; larger regions are dealt over blocks.
BLOCK_SHINGLES = 800_000
BLOCK_PIVOTS = 16
CELL = 64

_SEEDS = np.random.default_rng(11).integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
_FACTORS = np.random.default_rng(13).integers(0, 1 << 31, (HASHES, 1), dtype=np.uint32) * 2 + 1
_BAND_SEEDS = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

SKETCH_SCHEMA = ("doc_id long, n_shingles long, set_low long, set_high long, "
                 "bands array<long>, sketch binary")


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """``HASHES`` minima of a non-empty shingle set under as many hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, (1 << 32) - 1, np.uint32)
    for k in range(0, len(short), 256):
        np.minimum(least, ((short[k:k + 256] ^ _SEEDS) * _FACTORS).min(1), out=least)
    return least


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, low, high, bands, sketches = [], [], [], [], []
        for shingles in words.shingle_sets(batch["text"]):
            counts.append(len(shingles))
            low.append(np.add.reduce(words.mix(shingles)))
            high.append(np.add.reduce(words.mix(~shingles)))
            if not len(shingles):
                bands.append([])
                sketches.append(b"")
                continue
            least = min_hashes(shingles)
            run = least.reshape(BANDS, BAND_HASHES).astype(np.uint64)
            keys = words.mix(run[:, 0] | run[:, 1] << np.uint64(32))
            bands.append(words.mix(keys ^ run[:, 2] ^ _BAND_SEEDS).view(np.int64))
            sketches.append((least >> 24).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([
            batch["doc_id"], pa.array(counts, pa.int64()),
            pa.array(np.array(low, np.uint64).view(np.int64)),
            pa.array(np.array(high, np.uint64).view(np.int64)),
            pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
        ], names=["doc_id", "n_shingles", "set_low", "set_high", "bands", "sketch"])


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Shingle count, set digest and MinHash values of every document."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sketches, SKETCH_SCHEMA)


def _likeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, HASHES)
                           for c in ("sketch", "pivot_sketch"))
            alike = (left == right).mean(1)
            # Unrelated values agree in a byte once in 256 times.
            near = pa.array((alike - 1 / 256) / (1 - 1 / 256) >= NEAR_PIVOT)
            yield batch.select(["member", "pivot"]).filter(near)


def _candidate_regions(classes: DataFrame) -> DataFrame:
    """``(node, component)`` of sets that may be linked: a superset of the linked pairs."""
    regions = classes.select(F.col("class_id").alias("member"), F.posexplode("bands").alias("band", "region"))
    near = None
    while True:
        pivots = (regions.groupBy("region").agg(F.min("member").alias("pivot"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"))
        members = stored(regions.join(pivots, "region"), "regions")
        sketches = classes.select("class_id", "sketch")
        found = stored(
            members.where("member <> pivot").select("member", "pivot").distinct()
            .join(sketches.withColumnRenamed("class_id", "member"), "member")
            .join(sketches.select(F.col("class_id").alias("pivot"), F.col("sketch").alias("pivot_sketch")), "pivot")
            .mapInArrow(_likeness, "member long, pivot long"), "near_pivots")
        near = found if near is None else near.unionByName(found)
        components = connected_components(near, "member", "pivot")
        # Members that the pivot left apart from each other are cut again by a longer run.
        rest = (members.where("member <> pivot")
                .join(components.withColumnRenamed("node", "member"), "member", "left")
                .withColumn("component", F.coalesce("component", "member")))
        apart = (rest.groupBy("region").agg(F.min("component").alias("a"), F.max("component").alias("b"))
                 .where("a <> b").select("region"))
        rest = stored(rest.join(apart, "region").select("member", "band", "region"), "regions_left")
        if rest.isEmpty():
            return components
        further = [(F.col("band") + k) % BANDS for k in range(1, CUTS + 1)]
        regions = (
            rest.join(classes.select(F.col("class_id").alias("member"), "bands"), "member")
            .select("member", "region", F.explode(F.array(*further)).alias("band"), "bands")
            .select("member", "band", F.xxhash64("region", F.get("bands", F.col("band"))).alias("region")))


class _Region:
    """The shingle sets that one task joins."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        values, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.marks = np.zeros(len(values), np.int32)
        self.group = np.arange(len(sets))

    def compare(self, i: int, others: np.ndarray) -> np.ndarray:
        """Exact distances from set i to ``others``; linked ones are united."""
        own = self.flat[self.starts[i]:self.starts[i] + self.sizes[i]]
        self.marks[own] = 1
        if len(others) * 4 > len(self.sizes):
            shared = np.add.reduceat(self.marks[self.flat], self.starts)[others]
        else:
            shared = np.array([self.marks[self.flat[self.starts[k]:self.starts[k] + self.sizes[k]]].sum()
                               for k in others], np.int64)
        self.marks[own] = 0
        union = self.sizes[i] + self.sizes[others] - shared
        tied = np.unique(self.group[np.append(others[100 * shared >= PERCENT * union], i)])
        if len(tied) > 1:
            self.group[np.isin(self.group, tied[1:])] = tied[0]
        return 1 - shared / union

    def join(self, home: np.ndarray, guests: np.ndarray) -> None:
        """Link every pair of ``home`` sets, and every ``home`` set with every guest."""
        everyone = np.concatenate([home, guests])
        if len(home) > CELL:
            pivots = home[np.linspace(0, len(home) - 1, max(2, int(len(home) ** 0.5) // 2)).astype(int)]
            distances = np.stack([self.compare(int(p), everyone) for p in pivots], 1)
            nearest, cell = distances.min(1), distances.argmin(1)
            # A set linked to one in cell c is at most this far from the pivot of c.
            reach = distances <= nearest[:, None] + 2 * (1 - PERCENT / 100) + 1e-9
            at_home = np.arange(len(everyone)) < len(home)
            cells = [(everyone[at_home & (cell == c)], everyone[reach[:, c] & ~(at_home & (cell == c))])
                     for c in range(len(pivots))]
            if sum(len(h) * (len(h) + len(g)) for h, g in cells) < 0.7 * len(home) * len(everyone):
                for own, near in cells:
                    self.join(own, near)
                return
        for k, i in enumerate(home):
            others = everyone[k + 1:]
            others = others[self.group[others] != self.group[i]]
            if len(others):
                self.compare(int(i), others)


def _join_block(table: pa.Table) -> pa.Table:
    """Star edges of the linked sets of one block; sets sent to all blocks are ``everywhere``."""
    table = table.sort_by("class_id")
    ids = table["class_id"].to_numpy()
    region = _Region([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])
    region.join(np.arange(len(ids)), np.zeros(0, np.int64))
    linked = region.group != np.arange(len(ids))
    return pa.table({"left": ids[linked], "right": ids[region.group[linked]]})


def _candidate_sets(keep):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(keep.value(batch["doc_id"].to_numpy())))
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                sets = [s.tobytes() for s in words.shingle_sets(part["text"])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())],
                                                 names=["class_id", "shingles"])
    return run


def _meetings(sets: DataFrame) -> DataFrame:
    """``sets`` with the ``block`` of every task in which they meet others of their region.

    Each unsettled set meets all sets.  A task holds one of the region's ``parts``
    of unsettled sets and one of its ``blocks`` of all sets.
    """
    home = F.pmod(F.xxhash64("class_id"), F.col("blocks"))
    part = F.pmod(F.xxhash64("class_id", F.lit("part")), F.col("parts"))
    zero = F.lit(0).cast("long")
    at_home = F.transform(F.sequence(zero, F.col("parts").cast("long") - 1), lambda p: p * F.col("blocks") + home)
    with_part = F.transform(F.sequence(zero, F.col("blocks").cast("long") - 1), lambda b: part * F.col("blocks") + b)
    return sets.withColumn("block", F.explode(
        F.when(F.col("settled"), at_home).otherwise(F.array_union(at_home, with_part))))


def _links(docs: DataFrame, classes: DataFrame, regions: DataFrame) -> DataFrame:
    """Edges that join every pair of linked sets, directly or through others."""
    sizes = (regions.join(classes.select(F.col("class_id").alias("node"), "n_shingles"), "node")
             .groupBy("component").agg(F.sum("n_shingles").alias("size"))
             .withColumn("blocks", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int")))
    regions = stored(regions.join(sizes, "component")
                     .select(F.col("node").alias("class_id"), F.col("component").alias("region"), "blocks"), "dealt")
    keep = key_filter(regions, "class_id")
    sets = stored(docs.select(F.col("doc_id").cast("long"), "text")
                  .mapInArrow(_candidate_sets(keep), "class_id long, shingles binary")
                  .join(regions, "class_id"), "shingle_sets")
    home = F.pmod(F.xxhash64("class_id"), F.col("blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))

    def joined(rows: DataFrame) -> DataFrame:
        return rows.groupBy("region", "block").applyInArrow(_join_block, "left long, right long")

    # The pivots of a dealt region are in all its blocks and tie the blocks together.
    pivot = (F.pmod(F.xxhash64("class_id", F.lit("pivot")), F.lit(1 << 20)) * F.col("members")
             < F.lit(BLOCK_PIVOTS << 20))
    members = regions.where("blocks > 1").groupBy("region").agg(F.count("*").alias("members"))
    sets = sets.join(members, "region", "left").withColumn("members", F.coalesce("members", F.lit(1)))
    shared = (F.col("blocks") > 1) & pivot
    first = stored(joined(sets.where(~shared).withColumn("block", home)
                          .unionByName(sets.where(shared).withColumn("block", every))), "links")
    if members.isEmpty():
        return first
    # Then whatever is not in its region's largest component meets every block, one part at a time.
    large = regions.where("blocks > 1").join(
        connected_components(first).withColumnRenamed("node", "class_id"), "class_id", "left").withColumn(
        "component", F.coalesce("component", "class_id"))
    main = (large.groupBy("region", "component").count().groupBy("region")
            .agg(F.max(F.struct("count", "component")).alias("main")).select("region", "main.component"))
    settled = large.join(main, ["region", "component"]).select("class_id", F.lit(True).alias("settled"))
    parts = (large.join(settled, "class_id", "left_anti")
             .join(classes.select("class_id", "n_shingles"), "class_id").groupBy("region")
             .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts")))
    again = sets.where("blocks > 1").join(settled, "class_id", "left").join(parts, "region")
    return first.unionByName(stored(joined(_meetings(again)), "links_left"))


def jaccard_components(docs: DataFrame) -> DataFrame:
    """Connected components of documents whose word shingles are at least 75 % alike.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles`` (distinct runs of five words; a shorter
    text is one run) and ``component_id``, the smallest ``doc_id`` reachable by
    links.  Null and empty texts have no shingles and stay alone.
    """
    prepare(docs.sparkSession)
    sketches = stored(sketch_documents(docs), "sketches")
    classes = stored(
        sketches.where("n_shingles > 0").groupBy("set_low", "set_high", "n_shingles")
        .agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        "classes")
    links = _links(docs, classes, _candidate_regions(classes))
    components = connected_components(links).withColumnRenamed("node", "class_id")
    named = (classes.select("set_low", "set_high", "n_shingles", "class_id").join(components, "class_id", "left")
             .select("set_low", "set_high", "n_shingles", F.coalesce("component", "class_id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "set_low", "set_high")
            .join(named, ["set_low", "set_high", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def jaccard_components_query(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return jaccard_components(read_columns(spark, root, "documents", "doc_id", "text"))
