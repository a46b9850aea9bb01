"""Groups of documents whose word-shingle sets have at least a given Jaccard similarity.

The join is exact and never lists all pairs of a group:

1. Every document becomes the set of its hashed word n-grams.  Of two similar sets, each holds at least
   ``percent`` of the other's elements, so whatever order elements are put in, the first ones of both, somewhat
   more than the rest that may differ, have one in common.  Documents that share such an element lie in
   one tile.  Frequent elements come last in the order, so passages that many documents
   have in common make no tiles.
2. A tile is sorted by set size and cut into bands where the next set is too large to be similar.
   A document that shares too few of its tiles' bands with others has no similar one and leaves:
   first by the rarest part of its elements, then, among those left, by all of them.
3. What is left is mostly copies.  The bands of its tiles connect it into candidate groups;
   every similar pair lies inside one.
4. In a candidate group, documents are compared by bitmaps of their hashed elements.  The
   number of differing bits bounds the overlap from above; only pairs that pass are
   intersected exactly.  Documents already connected are not compared again, and a group
   larger than `BLOCK` documents is compared block by block, each in its own task.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propspark.llm.batches import slices
from propspark.llm.components import connected_components
from propspark.session import ship_by_value, stored

# Documents compared with one another in one step; two blocks at a time bound a task's memory.
BLOCK = 1000
BITMAP_BITS = 1024
# Counters that tell frequent shingles from rare ones: each adds up the shingles whose hashes start with its number.
COUNTER_BITS = 20
COUNTER_PARTS = 64

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that sums of them identify a set."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its ``n``-word shingles.

    A-Z are lower-cased and words are separated by ASCII white space.  A text with fewer
    words gives one shingle of all of them; without words the set is empty.
    """
    words = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    flat = np.array([*itertools.chain.from_iterable(words), b""], dtype=object)[:-1]
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
    out, start = [], 0
    for w in words:
        h = hashes[start : start + len(w)]
        start += len(w)
        size = min(n, len(h))
        if not size:
            out.append(h)
            continue
        grams = np.full(len(h) - size + 1, np.uint64(size))
        for k in range(size):
            grams = grams * _MIX + h[k : len(h) - size + 1 + k]
        out.append(np.unique(_mixed(grams)))
    return out


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """How far each counter lies above the average, in quarters of a doubling; 0 for the rare ones."""
    return np.clip(4 * np.log2((counts + 1) / (counts.mean() + 1)), 0, 255).astype(np.uint64)


def tile_keys(shingles: np.ndarray, percent: int, levels: np.ndarray) -> np.ndarray:
    """Keys of the tiles of one shingle set, rare ones first; similar sets share as many as `shared_tiles` says."""
    size = len(shingles)
    if not size:
        return np.empty(0, np.uint64)
    order = (levels[shingles >> np.uint64(64 - COUNTER_BITS)] << np.uint64(56)) | (_mixed(shingles + _MIX) >> np.uint64(8))
    others = size * (100 - percent) // 100
    first = others + others // 2 + 1
    return np.partition(order, first - 1)[:first]


def shared_tiles(size: Column, percent: int) -> Column:
    """How many tiles a set of ``size`` elements shares at least with each similar one.

    Up to size * (1 - percent / 100) elements of a set are missing in a similar one.  Tiles
    are half as many again and one more, so that half and one are common to both; the smaller set decides.
    """
    smaller = F.ceil(size * percent / 100)
    return F.floor(F.floor(smaller * (100 - percent) / 100) / 2) + 1


def _summaries(n: int):
    """One row for each text, with two sums that tell its set; at the end, rows with the counters of the partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column(1).to_pylist(), n)
            used = np.concatenate([*sets, np.empty(0, np.uint64)]) >> np.uint64(64 - COUNTER_BITS)
            counts += np.bincount(used.astype(np.int64), minlength=len(counts)).astype(np.uint32)
            sums = [[int(_mixed(s ^ np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for k in (1, 2)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": part.column(0),
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "set_a": pa.array(sums[0], pa.int64()),
                    "set_b": pa.array(sums[1], pa.int64()),
                    "part": pa.nulls(len(sets), pa.int32()),
                    "counts": pa.nulls(len(sets), pa.binary()),
                }
            )
        nothing = pa.nulls(COUNTER_PARTS, pa.int64())
        parts = [c.tobytes() for c in np.split(counts, COUNTER_PARTS)]
        columns = {"doc_id": nothing, "n_shingles": nothing, "set_a": nothing, "set_b": nothing, "part": np.arange(COUNTER_PARTS, dtype=np.int32), "counts": parts}
        yield pa.RecordBatch.from_pydict(columns)

    return run


def _add_counts(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, np.uint32) for c in rows["counts"])
    return pd.DataFrame({"part": rows["part"].iloc[:1], "counts": [total.astype(np.uint32).tobytes()]})


def _levels(summaries: DataFrame) -> np.ndarray:
    """The frequency levels of all counters; those of very many partitions are added up in two steps."""
    counts = summaries.where("part is not null").select("part", "counts", F.pmod(F.hash("counts"), F.lit(32)).alias("some"))
    for keys in (["part", "some"], ["part"]):
        counts = counts.groupBy(*keys).applyInPandas(_add_counts, "part int, counts binary")
        counts = counts.withColumn("some", F.lit(0))
    found = sorted((r["part"], r["counts"]) for r in counts.collect())
    return frequency_levels(np.frombuffer(b"".join(c for _, c in found), np.uint32)) if found else np.zeros(1 << COUNTER_BITS, np.uint64)


def _tiles(n: int, percent: int, levels: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = levels.astype(np.uint64)
        for part in slices(batches, "text"):
            sets = shingle_sets(part.column(1).to_pylist(), n)
            yield _tile_rows(part.column(0), sets, [tile_keys(s, percent, wide) for s in sets])

    return run


def _tile_rows(docs: pa.Array, sets: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
    offsets = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
    tiles = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64)))
    return pa.RecordBatch.from_arrays([docs, pa.array(map(len, sets), pa.int64()), tiles], ["doc_id", "size", "tiles"])


def _shingle_tiles(percent: int, levels: np.ndarray | None = None):
    """Tiles of documents whose sets are known, from rows (doc_id, shingles); without ``levels``, one for every element."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "shingles"):
            sets = [np.frombuffer(s, np.uint64) for s in part.column(1).to_pylist()]
            keys = sets if levels is None else [tile_keys(s, percent, levels.astype(np.uint64)) for s in sets]
            yield _tile_rows(part.column(0), sets, keys)

    return run


def _shared_rows(percent: int):
    """From rows sorted by (tile, size, doc_id): (doc_id, size) of those that share a band with another row.

    The first and the last row of a partition come out as well, as their bands may go on in others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the latest row, and whether it shares a band with the one before
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(k).to_numpy() for k in range(3)]
            before = True
            if held:
                rows, before = [np.r_[h, r] for h, r in zip(held[0], rows)], held[1]
            tiles, sizes, docs = rows
            same = np.r_[before, (tiles[1:] == tiles[:-1]) & (sizes[:-1] * 100 >= sizes[1:] * percent)]
            shared = same[:-1] | same[1:]
            yield pa.RecordBatch.from_arrays([pa.array(docs[:-1][shared]), pa.array(sizes[:-1][shared])], ["doc_id", "size"])
            held = [r[-1:] for r in rows], bool(same[-1])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(held[0][2]), pa.array(held[0][1])], ["doc_id", "size"])

    return run


def _tie_tiles(percent: int):
    """From rows sorted by (tile, size, doc_id): tie each document to the first one of its band.

    A band ends where the next set of the tile is too large to be similar.  Only the latest one is
    remembered.  The first document of a partition's first and last band comes out with the
    tile's key as well, as the tile may go on in other partitions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            tiles, sizes, docs = (batch.column(k).to_numpy() for k in range(3))
            if last is None:
                yield _edges(docs[:1], docs[:1], tiles[:1])
                last = tiles[0], sizes[0], docs[0]
            tile, size, lead = last
            tiles_before, sizes_before = np.r_[tile, tiles[:-1]], np.r_[size, sizes[:-1]]
            first = (tiles != tiles_before) | (sizes_before * 100 < sizes * percent)
            at = np.maximum.accumulate(np.where(first, np.arange(len(docs)), -1))
            leads = np.where(at >= 0, docs[at], lead)
            other = docs != leads
            yield _edges(docs[other], leads[other], None)
            last = tiles[-1], sizes[-1], leads[-1]
        if last is not None:
            tile, _, lead = last
            yield _edges(np.array([lead]), np.array([lead]), np.array([tile]))

    return run


def _edges(a: np.ndarray, b: np.ndarray, tile: np.ndarray | None) -> pa.RecordBatch:
    tiles = pa.nulls(len(a), pa.int64()) if tile is None else pa.array(tile, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), tiles], ["a", "b", "tile"])


def link_block(ids: np.ndarray, labels: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that connect the documents of one block as their similar pairs do.

    ``labels`` says which documents are known to be connected.  A document is compared with
    those not yet reached from it, so a block of near copies costs few comparisons each, and
    the edges are at most as many as the documents.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    bits = np.zeros((len(sets), BITMAP_BITS), dtype=bool)
    for k, s in enumerate(sets):
        bits[k, (s & np.uint64(BITMAP_BITS - 1)).astype(np.int64)] = True
    maps = np.packbits(bits, axis=1).view(np.uint64)
    left = np.ones(len(sets), dtype=bool)
    edges = []
    while left.any():
        queue = [int(np.flatnonzero(left)[0])]
        left[queue[0]] = False
        while queue:
            p = queue.pop()
            known = np.flatnonzero(left & (labels == labels[p]))
            left[known] = False
            queue.extend(known.tolist())
            rest = np.flatnonzero(left)
            if not len(rest):
                continue
            apart = np.bitwise_count(maps[rest] ^ maps[p]).sum(axis=1, dtype=np.int64)
            total = sizes[rest] + sizes[p]
            overlap = np.minimum((total - apart) // 2, np.minimum(sizes[rest], sizes[p]))
            for q in rest[(100 + percent) * overlap >= percent * total].tolist():
                shared = len(np.intersect1d(sets[p], sets[q], assume_unique=True))
                if (100 + percent) * shared >= percent * (sizes[p] + sizes[q]):
                    edges.append((int(ids[p]), int(ids[q])))
                    left[q] = False
                    queue.append(q)
    return edges


def _link_blocks(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        edges = []
        for _, block in rows.groupby("block", sort=False):
            sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
            edges += link_block(block["doc_id"].to_numpy(), block["label"].to_numpy(), sets, percent)
        return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")

    return run


def _linked(placed: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Edges found inside each block of ``placed`` (block, doc_id, label); small blocks share tasks."""
    tasks = max(1, placed.count() // BLOCK)
    dealt = placed.withColumn("task", F.expr(f"pmod(xxhash64(block), {tasks})")).join(members.select("doc_id", "shingles"), "doc_id")
    return dealt.groupBy("task").applyInPandas(_link_blocks(percent), "a bigint, b bigint")


def _sorted_tiles(tiles: DataFrame) -> DataFrame:
    """Rows (tile, size, doc_id) from (tiles, size, doc_id), in order.

    They are dealt by ranges of all three, so that a tile of very many documents is spread over several tasks.
    """
    order = ["tile", "size", "doc_id"]
    rows = tiles.select(F.explode("tiles").alias("tile"), "size", "doc_id")
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _sharing(tiles: DataFrame, least: Column, percent: int) -> DataFrame:
    """(doc_id) of the documents that share at least ``least`` of their tiles' bands with others."""
    shared = _sorted_tiles(tiles).mapInArrow(_shared_rows(percent), "doc_id bigint, size bigint")
    counts = shared.groupBy("doc_id", "size").count()
    return stored(counts.where(F.col("count") >= least).select("doc_id").distinct(), "jaccard")


def _candidate_edges(tiles: DataFrame, percent: int) -> DataFrame:
    """Edges that connect all documents sharing a band of a tile, from rows (tiles, size, doc_id).

    The few tiles that cross from one task to the next are tied last.
    """
    tied = _sorted_tiles(tiles).mapInArrow(_tie_tiles(percent), "a bigint, b bigint, tile bigint")
    tied = stored(tied.distinct(), "jaccard")
    crossing = tied.where("tile is not null")
    leads = crossing.groupBy("tile").agg(F.min("b").alias("lead"))
    return tied.where("tile is null").select("a", "b").union(crossing.join(leads, "tile").select("a", F.col("lead").alias("b")))


def _groups(tiles: DataFrame, percent: int) -> DataFrame:
    """(doc_id, grp) of the documents that share a band of a tile with others."""
    found = stored(connected_components(_candidate_edges(tiles, percent)), "jaccard")
    # Counts by group are written first, so that a join with one very large group can be split.
    shared = stored(found.groupBy("component").count().where("count > 1").select("component"), "jaccard")
    return found.join(shared, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("grp"))


def _shingles(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = [s.tobytes() for s in shingle_sets(part.column(1).to_pylist(), n)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return run


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents link when the Jaccard similarity of their ``n``-word shingle sets is at
    least ``percent`` / 100; a component is what links reach, named by its smallest doc_id.
    Empty and null texts have no shingles and link with nothing.  A row without a doc_id is
    returned with a null component, and rows that repeat a doc_id fall into one component.
    """
    for module in (__name__, slices.__module__):
        ship_by_value(module)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, part int, counts binary"
    summaries = stored(docs.mapInArrow(_summaries(n), schema), "jaccard")
    named = summaries.where("doc_id is not null and n_shingles > 0")

    # Equal sets are one class; its smallest document stands for it from here on.
    sets = ["n_shingles", "set_a", "set_b"]
    # Written first, so that the join with one very large class can be split.
    copies = stored(named.groupBy(*sets).agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("a")).where("a <> b").drop("a"), "jaccard")
    copies = stored(named.select(*sets, "doc_id").join(copies, sets).where("doc_id <> b").select(F.col("doc_id").alias("a"), "b"), "jaccard")

    tiled = "doc_id bigint, size bigint, tiles array<bigint>"
    levels = _levels(summaries).astype(np.uint8)
    tiles = docs.where("doc_id is not null").mapInArrow(_tiles(n, percent, levels), tiled)
    tiles = tiles.join(copies, tiles["doc_id"] == copies["a"], "left_anti")
    size = F.col("size")
    members = docs.join(_sharing(tiles, shared_tiles(size, percent), percent), "doc_id")
    members = stored(members.select("doc_id", "text").mapInArrow(_shingles(n), "doc_id bigint, shingles binary"), "jaccard")
    left = _sharing(members.mapInArrow(_shingle_tiles(percent), tiled), F.ceil(size * percent / 100), percent)
    members = members.join(left, "doc_id")

    groups = _groups(members.mapInArrow(_shingle_tiles(percent, levels), tiled), percent)
    links = _group_links(groups, members, percent)
    found = connected_components(links.union(copies))
    out = summaries.where("n_shingles is not null").select("doc_id", "n_shingles")
    out = out.join(found, out["doc_id"] == found["node"], "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _group_links(groups: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Edges that connect the documents of each candidate group as their similar pairs do.

    Only the last step of each comparison reads the shingles; blocks are planned without them.
    """
    sizes = members.select("doc_id", (F.length("shingles") / 8).cast("bigint").alias("size"))
    narrow = groups.join(sizes, "doc_id").select("grp", "doc_id", "size")
    parts = stored(narrow.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).alias("parts")), "jaccard")
    placed = stored(narrow.join(parts, "grp").withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)")), "jaccard")
    block = F.concat_ws("/", "grp", "part").alias("block")
    inside = stored(_linked(placed.select(block, "doc_id", F.col("doc_id").alias("label")), members, percent), "jaccard")

    large = placed.where("parts > 1").select("grp", "doc_id", "size")
    if large.isEmpty():
        return inside
    labelled = _labelled(large, inside)
    # A few documents of each connected part of a block, compared with those of other blocks, join most parts.
    mixed = F.xxhash64("doc_id")
    few = F.array_distinct(F.array(F.min("doc_id"), F.max("doc_id"), F.min_by("doc_id", mixed), F.max_by("doc_id", mixed)))
    few = labelled.groupBy("grp", "label").agg(few.alias("ids")).select("grp", "label", F.explode("ids").alias("doc_id"))
    counts = few.groupBy("grp").agg(F.ceil(F.count("*") / BLOCK).alias("n"))
    block = F.concat_ws("/", "grp", F.expr("pmod(xxhash64(doc_id, 1), n)")).alias("block")
    inside = stored(inside.union(_linked(few.join(counts, "grp").select(block, "doc_id", "label"), members, percent)), "jaccard")
    return inside.union(_linked(_across(_labelled(large, inside), percent), members, percent))


def _labelled(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """``rows`` with the connected part that each document belongs to so far."""
    known = connected_components(edges)
    return rows.join(known, rows["doc_id"] == known["node"], "left").withColumn("label", F.coalesce("component", "doc_id")).drop("node", "component")


def _across(rows: DataFrame, percent: int) -> DataFrame:
    """(block, doc_id, label): pairs of blocks of large groups that may hold similar documents.

    Blocks are cut so that documents of one connected part lie together.  Two blocks
    meet only if they hold different parts and sizes that can be similar, so a group that is
    already one part needs no further comparison.
    """
    weight = rows.groupBy("grp", "label").agg(F.count("*").alias("n"))
    # Large parts are dealt into blocks of their own, all other documents by their size.
    band = F.floor(F.log("size") / F.log(F.lit(100 / percent)))
    kind = F.when(F.col("n") >= BLOCK, F.format_string("part %d", "label")).otherwise(F.format_string("size %d", band))
    rows = rows.join(weight, ["grp", "label"]).withColumn("kind", kind)
    cuts = rows.groupBy("grp", "kind").agg(F.ceil(F.count("*") / BLOCK).alias("cuts"))
    cell = F.concat_ws("/", "kind", F.expr("pmod(xxhash64(doc_id, 2), cuts)")).alias("cell")
    rows = stored(rows.join(cuts, ["grp", "kind"]).select("grp", "doc_id", "label", "size", cell), "jaccard")
    cells = rows.groupBy("grp", "cell").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("size").alias("least"), F.max("size").alias("most"))
    meet = cells.alias("one").join(
        cells.alias("two"),
        (F.col("one.grp") == F.col("two.grp"))
        & (F.col("one.cell") <= F.col("two.cell"))
        & ~((F.col("one.low") == F.col("two.high")) & (F.col("one.high") == F.col("two.low")))
        & (F.col("one.least") * percent <= F.col("two.most") * 100)
        & (F.col("two.least") * percent <= F.col("one.most") * 100),
    ).select(F.col("one.grp").alias("grp"), F.col("one.cell").alias("x"), F.col("two.cell").alias("y"))
    cell = F.explode(F.array_distinct(F.array("x", "y"))).alias("cell")
    meet = meet.select("grp", F.concat_ws("/", "grp", "x", "y").alias("block"), cell)
    return rows.join(meet, ["grp", "cell"]).select("block", "doc_id", "label")
