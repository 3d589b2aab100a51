"""Near-duplicate documents: an exact join of word-shingle sets by Jaccard similarity.

One minus the Jaccard similarity is a metric, so a join can divide the space around pivots and compare
only what the triangle inequality leaves. Most texts share nothing, though, and are equally far from
any text that could serve as a pivot. The first division therefore takes parts of sets as pivots:
the space of shingles is cut into more parts than two linked sets can differ in, so linked
sets agree on a whole part and meet in its region. There are an eighth more parts than needed, so linked sets
agree on many, and a set that agrees with others on too few is left out. Regions that overlap form a
cluster, and a cluster is joined in one of two ways:

- A small cluster is joined directly, in one task.
- A large one is divided around pivot texts: each text goes to the region of its nearest pivot and to a
  ring of it by distance; a region is copied to the others that may hold texts within the linking
  distance of its own, as the distances to all pivots tell; and each such pair of regions, whose size
  is bounded, is joined in one task.

Texts are linked, never listed in pairs: a task returns for each text one link to its component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.exact_dedup import filter_bits, hit_cells, in_cells
from ordermart.llm.learned import forget
from ordermart.llm.texts import SPACED, hash_grams, hash_words, mix, slices
from ordermart.sources.workspace import discard, free_shuffles, materialize

SHINGLE_WORDS = 4
#: Sets are linked from this similarity on, in hundredths.
SIMILARITY = 85
#: Bounds of what one task joins: shingles, and sets.
REGION_SHINGLES, REGION_SETS = 200_000, 1_000
PIVOTS = 8
#: Parts are dealt to groups of about so many, and to MIN_GROUPS at least.
GROUP_PARTS, MIN_GROUPS = 1 << 20, 1 << 11
#: Links that a task collects before it returns them.
HELD_LINKS = 1_000_000
#: The lower half of a set's hash, by which parts name their sets.
BRIEF = 0xFFFFFFFF
#: Width of a ring around a pivot, as a share of the linking distance.
RING = 0.5


def shingle_sets(texts: list[str], k: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of k words; of all its words if it has fewer."""
    words, bounds = hash_words(texts, SPACED)
    return [np.unique(hash_grams(words[a:b], min(k, b - a))) if b > a else np.empty(0, np.uint64) for a, b in zip(bounds, bounds[1:])]


def set_hash(shingles: np.ndarray) -> int:
    """64-bit identity of a set; equal sets share it."""
    return int((mix(shingles).sum(dtype=np.uint64) + mix(np.array([len(shingles)], np.uint64))).view(np.int64)[0])


class Parts:
    """Cuts sets into parts so that any two linked sets have a part in common.

    Sets are graded by size, so that linked sets are of the same grade or of neighbouring ones. For a grade
    and the next, `most` bounds the shingles in which two linked sets can differ, and there are more
    parts than that. Some parts are left over for sets that have nothing in a few of them; a set with more
    empty parts than that also names the empty ones.
    """

    def __init__(self, similarity: int):
        self.least = similarity / 100
        self.ratio = 1 / (self.least - 0.01)

    def grade(self, size: int) -> int:
        return int(math.log(size) / math.log(self.ratio) + 1e-9)

    def count(self, grade: int) -> tuple[int, int]:
        """Number of parts, and how many of them may be empty."""
        largest = math.floor(self.ratio ** (grade + 1) + 1e-6)
        most = math.floor((1 - self.least) / (1 + self.least) * (largest + largest / self.least) + 1e-6)
        spare = 1 + most // 8 if most else 0
        return most + 1 + spare, spare

    def keys(self, shingles: np.ndarray) -> tuple[np.ndarray, int]:
        """Hashes of the set's parts, for its own grade and the one below, and how many of them a linked set shares."""
        out, own, least = [], self.grade(len(shingles)), []
        for grade in range(max(0, own - 1), own + 1):
            count, spare = self.count(grade)
            part = ((shingles >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            first = np.flatnonzero(np.diff(part, prepend=np.uint64(count)))
            label = np.uint64(grade << 40) + part[first]
            out.append(mix(np.add.reduceat(mix(shingles + np.uint64(1)), first) + mix(label)))
            empty = count - len(first)
            if empty > spare:
                missing = np.setdiff1d(np.arange(count, dtype=np.uint64), part[first])
                out.append(mix(mix(np.uint64(grade << 40) + missing)))
                empty = 0
            least.append(1 + spare - empty)
        return np.concatenate(out), min(least)


class NamedParts:
    """The parts of sets that are handled together, each key named once.

    Of these sets only the first names a key; the others name that set instead, as a peer. So a part
    that very many sets share does not bring one row for each of them to the same task. Sets without a node
    and repeated ones have nothing.
    """

    def __init__(self, nodes: list[int | None], sets: list[np.ndarray], parts: Parts):
        nothing = [None] * len(sets)
        self.keys, self.peers = list(nothing), list(nothing)
        #: How many keys a set shares with others at hand, and how many a linked set shares at least.
        self.shared, self.least = list(nothing), list(nothing)
        chosen = sorted({node: i for i, node in reversed(list(enumerate(nodes))) if node is not None}.values())
        if not chosen:
            return
        keys, least = zip(*(parts.keys(sets[i]) for i in chosen))
        owner, flat = np.repeat(np.arange(len(chosen)), [len(x) for x in keys]), np.concatenate(keys)
        _, at, back, holders = np.unique(flat, return_index=True, return_inverse=True, return_counts=True)
        is_first, to = at[back] == np.arange(len(flat)), owner[at[back]]
        shared = np.bincount(owner, holders[back] > 1, len(chosen)).astype(int).tolist()
        own, end = np.array([nodes[i] for i in chosen], np.int64), 0
        for j, i in enumerate(chosen):
            run = slice(end, end + len(keys[j]))
            end = run.stop
            self.keys[i] = flat[run][is_first[run]].view(np.int64)
            self.peers[i] = own[np.setdiff1d(to[run], [j])]
            self.shared[i], self.least[i] = shared[j], least[j]

    def columns(self) -> list[pa.Array]:
        """Peers, shared and least."""
        return [pa.array(self.peers, pa.list_(pa.int64())), pa.array(self.shared, pa.int64()), pa.array(self.least, pa.int64())]


def describe_sets(docs: DataFrame, k: int, similarity: int) -> DataFrame:
    """For each text its set's size and hash, sets that share a part with it, and its counts of shared parts."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        parts = Parts(similarity)
        for batch in batches:
            for rows, texts in slices(batch):
                sets = shingle_sets(texts, k)
                nodes = [set_hash(s) if len(s) else None for s in sets]
                named = NamedParts(nodes, sets, parts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("print"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()), *named.columns()],
                    ["doc_id", "print", "n_shingles", "node", "peers", "shared", "least"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("print")).mapInArrow(
        describe, "doc_id long, print long, n_shingles long, node long, peers array<long>, shared long, least long")


def pack_parts(keys: np.ndarray, nodes: np.ndarray, groups: int) -> pa.RecordBatch:
    """Parts and the sets that have them, one row for each group: 64-bit numbers of half a key and half a node.

    The upper bits of a key tell its group. Halves make rows of a third less, and may only bring too many sets together.
    """
    group = (keys.view(np.uint64) >> np.uint64(65 - groups.bit_length())).astype(np.int64)
    order = np.argsort(group, kind="stable")
    pairs = ((keys.view(np.uint64) << np.uint64(32)) | (nodes.view(np.uint64) & np.uint64(BRIEF)))[order]
    found, first = np.unique(group[order], return_index=True)
    ends = np.append(first, len(pairs)).astype(np.int32) * np.int32(8)
    return pa.RecordBatch.from_arrays(
        [pa.array(found), pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(pairs)])], ["part_group", "pairs"])


def part_keys(docs: DataFrame, k: int, similarity: int, groups: int) -> DataFrame:
    """The named parts of all texts' sets, packed by `pack_parts`."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        parts = Parts(similarity)
        for batch in batches:
            for _, texts in slices(batch):
                sets = shingle_sets(texts, k)
                nodes = [set_hash(s) if len(s) else None for s in sets]
                named = [(node, keys) for node, keys in zip(nodes, NamedParts(nodes, sets, parts).keys) if keys is not None]
                if named:
                    owners, keys = zip(*named)
                    yield pack_parts(np.concatenate(keys), np.repeat(np.array(owners, np.int64), [len(x) for x in keys]), groups)

    return docs.select("text").mapInArrow(name, "part_group long, pairs binary")


def read_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The arrays of the column shingles."""
    column = batch.column("shingles")
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends, ends[1:])]


def narrow_clusters(sets: DataFrame, similarity: int, groups: int) -> DataFrame:
    """The clustered sets that can still have a link, in clusters of their own.

    A set is at most as similar to another as the share of its shingles that stand in any other set. Without
    the sets that this rules out, most of what they held together falls apart.
    """
    each = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = materialize(each.groupBy("shingle").count().filter("count > 1").select("shingle"), "common-shingles")
    able = each.join(common, "shingle").groupBy("node", "size").count().filter(F.col("count") * 100 >= F.col("size") * similarity)
    left = materialize(sets.join(able.select("node"), "node").select("node", "shingles"), "linkable-sets")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(similarity)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                nodes = rows.column("node")
                # stored as signed numbers, parts are cut from sorted unsigned ones
                named = NamedParts(nodes.to_pylist(), [np.sort(s.view(np.uint64)) for s in read_sets(rows)], parts)
                yield pa.RecordBatch.from_arrays(
                    [nodes, pa.array(named.keys, pa.list_(pa.int64())), *named.columns()], ["node", "keys", "peers", "shared", "least"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            if len(keys.flatten()):
                owners = np.repeat(batch.column("node").to_numpy(), keys.value_lengths().fill_null(0).to_numpy())
                yield pack_parts(keys.flatten().to_numpy(), owners, groups)

    described = materialize(left.mapInArrow(describe, "node long, keys array<long>, peers array<long>, shared long, least long"), "linkable-parts")
    clusters = clusters_of(described, described.select("node", "keys").mapInArrow(pack, "part_group long, pairs binary"))
    narrowed = materialize(left.join(clusters, "node"), "narrowed-sets")
    discard(common, left, described)
    return narrowed


def link_holders(pairs: np.ndarray) -> np.ndarray:
    """Link each set to the first one with the same part, and that one to itself; a part that only one has links nothing.

    A link is one number, too: the set in the upper half, the first one in the lower.
    """
    pairs = np.unique(pairs)
    keys, nodes = pairs >> np.uint64(32), pairs & np.uint64(BRIEF)
    new = np.append(True, keys[1:] != keys[:-1])
    heads = nodes[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    second = ~new & np.append(False, new[:-1])
    return np.append(nodes[~new] << np.uint64(32) | heads[~new], heads[second] << np.uint64(32) | heads[second])


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of all groups of parts, which come one after the other, with the number of parts behind each."""
    group, pairs, links, held = None, [], [], 0

    def counted() -> pa.RecordBatch:
        linked, count = np.unique(np.concatenate([np.empty(0, np.uint64), *links]), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array((linked >> np.uint64(32)).astype(np.int64)), pa.array((linked & np.uint64(BRIEF)).astype(np.int64)), pa.array(count)], ["a", "b", "shared"])

    for batch in batches:
        for name, some in zip(batch.column("part_group").to_pylist(), batch.column("pairs").to_pylist()):
            if name != group and pairs:
                links.append(link_holders(np.frombuffer(b"".join(pairs), np.uint64)))
                pairs, held = [], held + len(links[-1])
                if held > HELD_LINKS:
                    yield counted()
                    links, held = [], 0
            group = name
            pairs.append(some)
    if pairs:
        links.append(link_holders(np.frombuffer(b"".join(pairs), np.uint64)))
    yield counted()


def clusters_of(described: DataFrame, keys: DataFrame) -> DataFrame:
    """Columns node and cluster of all sets that share enough parts with others to be linked."""
    runs = keys.repartition("part_group").sortWithinPartitions("part_group").mapInArrow(_link_groups, "a long, b long, shared long")
    shared = materialize(runs, "shared-parts")
    brief = lambda node: F.col(node).bitwiseAND(F.lit(BRIEF))
    # equal texts in several places: each place knows some of the parts that their set shares
    counts = described.select(brief("node").alias("brief"), "node", "shared", "least").unionByName(
        shared.select(F.col("a").alias("brief"), "shared"), allowMissingColumns=True)
    # what sets of the same brief name share with each other is not known, so they always stay, and together
    able = counts.groupBy("brief").agg(F.sum("shared").alias("shared"), F.max("least").alias("least"), (F.min("node") < F.max("node")).alias("several"))
    able = able.filter("shared >= least or several").select("brief")
    peers = described.select(brief("node").alias("a"), F.explode("peers").alias("b")).select("a", brief("b").alias("b"))
    roots = connected_components(shared.filter("a <> b").select("a", "b").unionByName(peers)).withColumnRenamed("node", "brief")
    nodes = described.select("node", brief("node").alias("brief")).join(able, "brief").distinct()
    return nodes.join(roots, "brief", "left").select("node", F.coalesce("root", "brief").alias("cluster"))


def sets_of(docs: DataFrame, clusters: DataFrame, k: int) -> DataFrame:
    """Columns cluster, node and shingles, once for each set in `clusters`.

    A Bloom filter of the wanted sets spares the others the way; what it lets pass in error, the join drops.
    """
    bits = filter_bits(clusters.count())
    wanted = docs.sparkSession.sparkContext.broadcast(hit_cells(clusters.select("node"), bits, 1))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch):
                sets = {set_hash(s): s for s in shingle_sets(texts, k) if len(s)}
                nodes = np.array(list(sets), np.int64)
                nodes = nodes[in_cells(wanted.value, nodes, bits)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes), pa.array([sets[n].view(np.int64) for n in nodes.tolist()], pa.list_(pa.int64()))], ["node", "shingles"])

    sets = docs.select("text").mapInArrow(emit, "node long, shingles array<long>")
    return sets.groupBy("node").agg(F.first("shingles").alias("shingles")).join(clusters, "node")


def link_sets(nodes: np.ndarray, sets: list[np.ndarray], similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from sets to the smallest-placed set of their component, by exact similarity."""
    sizes = np.array([len(s) for s in sets])
    owner, flat = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.append(True, flat[1:] != flat[:-1])
    column = np.cumsum(new) - 1
    holders = np.bincount(column)
    # a set can only be as similar to another as the share of its shingles that others have, too
    shared = np.bincount(owner, holders[column] > 1, len(sets))
    able = 100 * shared >= similarity * sizes
    keep = able[owner] & (holders[column] > 1)
    owner, column = owner[keep], column[keep]
    count, place = int(able.sum()), np.cumsum(able) - 1
    if count < 2:
        return nodes[:0], nodes[:0]
    rows = place[owner]
    holders = np.bincount(column, minlength=len(holders))[column]
    overlap = np.zeros((count, count), np.float32)
    rare = holders <= 8
    few, at = rows[rare], column[rare]
    for shift in range(1, 8):
        same = at[shift:] == at[:-shift]
        pairs = few[:-shift][same] * count + few[shift:][same]
        overlap += np.bincount(pairs, minlength=count * count).reshape(count, count)
    overlap += overlap.T
    _, common = np.unique(column[~rare], return_inverse=True)
    many = rows[~rare]
    for start in range(0, int(common.max()) + 1 if len(common) else 0, 2048):
        block = (common >= start) & (common < start + 2048)
        there = np.zeros((count, 2048), np.float32)
        there[many[block], common[block] - start] = 1
        overlap += there @ there.T
    size = sizes[able]
    linked = 100 * overlap.astype(np.int64) >= similarity * (size[:, None] + size[None, :] - overlap.astype(np.int64))
    np.fill_diagonal(linked, True)
    root = np.arange(count)
    while True:
        least = np.where(linked, root[None, :], count).min(axis=1)
        least = least[least]
        if (least == root).all():
            break
        root = least
    own = nodes[able]
    moved = root != np.arange(count)
    return own[moved], own[root[moved]]


def join_regions(regions: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) among the sets of each value of the column region; a region must fit into a task."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, nodes, sets = None, [], []

        def links() -> pa.RecordBatch:
            a, b = link_sets(np.array(nodes, np.int64), sets, similarity) if len(nodes) > 1 else ([], [])
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            for name, node, shingles in zip(batch.column("region").to_pylist(), batch.column("node").to_pylist(), read_sets(batch)):
                if name != region:
                    yield links()
                    region, nodes, sets = name, [], []
                nodes.append(node)
                sets.append(shingles.copy())
        yield links()

    return regions.select("region", "node", "shingles").repartition("region").sortWithinPartitions("region").mapInArrow(join, "a long, b long")


def divide(sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs of regions of large clusters: columns region (one for each pair), node and shingles."""
    reach = 1 - similarity / 100
    order = Window.partitionBy("cluster").orderBy(F.xxhash64("node"))
    pivots = sets.select("cluster", "node", "shingles", F.row_number().over(order).alias("rank")).filter(F.col("rank") <= PIVOTS)
    pivots = pivots.groupBy("cluster").agg(F.collect_list("shingles").alias("pivots"))  # at most PIVOTS

    def distance(pivot: Column) -> Column:
        common = F.size(F.array_intersect("shingles", pivot))
        return 1 - common / (F.size("shingles") + F.size(pivot) - common)

    placed = sets.join(pivots, "cluster").select(
        "cluster", "node", "shingles", F.transform("pivots", distance).alias("distances"))
    nearest = F.array_min("distances")
    placed = materialize(placed.withColumns({
        "cell": F.array_position("distances", nearest).cast("int"), "ring": F.floor(nearest / (reach * RING)).cast("int")}), "placed-sets")
    ends = [f(F.element_at("distances", F.least(F.lit(i + 1), F.size("distances")))).alias(f"{name}{i}")
            for i in range(PIVOTS) for name, f in (("low", F.min), ("high", F.max))]
    rings = placed.groupBy("cluster", "cell", "ring").agg(_blocks().alias("blocks"), *ends)
    areas = materialize(rings.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
        "area", F.xxhash64("cluster", "cell", "ring", "block")), "regions")
    one, two = areas.alias("one"), areas.alias("two")
    near = (F.col("one.cluster") == F.col("two.cluster")) & (F.col("one.area") <= F.col("two.area"))
    for i in range(PIVOTS):  # no text of one region is within reach of the other if their distances to a pivot differ by more
        near &= (F.col(f"one.low{i}") - F.col(f"two.high{i}") <= reach + 1e-9) & (F.col(f"two.low{i}") - F.col(f"one.high{i}") <= reach + 1e-9)
    pairs = one.join(two, near).select(F.xxhash64("one.area", "two.area").alias("region"),
                                       F.explode(F.array_distinct(F.array("one.area", "two.area"))).alias("area"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    members = placed.join(rings.select("cluster", "cell", "ring", "blocks"), ["cluster", "cell", "ring"]).select(
        F.xxhash64("cluster", "cell", "ring", block).alias("area"), "node", "shingles")
    return members.join(pairs, "area").select("region", "node", "shingles")


def _blocks() -> Column:
    """How many tasks the sets of a group need."""
    return F.ceil(F.greatest(F.sum(F.size("shingles")) / REGION_SHINGLES, F.count("*") / REGION_SETS)).cast("int")


def by_size(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sets of clusters that fit into a task, each as a region, and those of larger clusters."""
    sizes = materialize(sets.groupBy("cluster").agg(_blocks().alias("blocks")), "cluster-sizes")
    sized = sets.join(sizes, "cluster")
    return (sized.filter("blocks = 1").drop("blocks").withColumnRenamed("cluster", "region"),
            sized.filter("blocks > 1").drop("blocks"))


def _grouped(docs: DataFrame, k: int, similarity: int) -> DataFrame:
    """For each row doc_id, print (a checksum of its text), n_shingles and first, the first row of its component."""
    with free_shuffles(docs.sparkSession):
        described = materialize(describe_sets(docs, k, similarity), "shingle-sets")
        known = described.filter("node is not null")
        shingles = known.agg(F.sum("n_shingles")).first()[0] or 0
        groups = max(MIN_GROUPS, 1 << (shingles // GROUP_PARTS).bit_length())
        clusters = materialize(clusters_of(known, part_keys(docs, k, similarity, groups)), "clusters")
        sets = materialize(sets_of(docs, clusters, k), "clustered-sets")
        narrowed = narrow_clusters(sets, similarity, groups)
        discard(sets)
        small, large = by_size(narrowed)
        links = join_regions(small, similarity)
        if not large.isEmpty():
            links = links.unionByName(join_regions(divide(large, similarity), similarity))
        roots = connected_components(links)
        discard(narrowed)
        row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "print")
        columns = ["doc_id", "print", "n_shingles"]
        some = known.select(*columns, "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        # stored, so that the join has two sides of its own and Spark can split the rows of a large group
        least = materialize(some.groupBy("root").agg(F.min(row).alias("first")), "component-ids")
    return some.join(least, "root").select(*columns, "first").unionByName(
        described.filter("node is null").select(*columns, row.alias("first")))


def near_duplicate_groups(docs: DataFrame, k: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """For each row of `docs` (columns doc_id and text) doc_id, n_shingles and component_id.

    Texts are linked if the sets of their k-word shingles are similar by at least `similarity` hundredths;
    component_id is the smallest doc_id that links lead to. A text of fewer than k words has one shingle,
    all its words; a null text or one without words has none and is linked with nothing. Rows that share an
    id are compared each on its own. Sets are told apart by 64-bit hashes. An empty table gives no rows.
    """
    return _grouped(docs, k, similarity).select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, k: int = 5, similarity: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest doc_id stays.

    All columns are kept as they are. Rows are told apart by id and text, so of rows that share an id only
    those go that resemble an earlier one; rows that share both stay or go together. A null id comes last.
    """
    gone = _grouped(docs, k, similarity).filter(~(F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("print") == F.col("first.print"))))
    gone = materialize(gone.select(F.col("doc_id").alias("__near_id"), F.col("print").alias("__near_print")), "near-duplicates")
    bits = filter_bits(gone.count())
    cells = docs.sparkSession.sparkContext.broadcast(hit_cells(gone.select("__near_print"), bits, 1))

    @F.pandas_udf("boolean")
    def suspect(prints: pd.Series) -> pd.Series:
        return pd.Series(in_cells(cells.value, prints.to_numpy(), bits))

    # only texts that may have to go are moved for the comparison
    found = suspect(F.xxhash64(docs["text"]))
    same = docs["doc_id"].eqNullSafe(F.col("__near_id")) & (F.xxhash64(docs["text"]) == F.col("__near_print"))
    return docs.filter(~found).unionByName(docs.filter(found).join(gone, same, "left_anti"))


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Groups of near-duplicate documents among all of the folder `source`."""
    return near_duplicate_groups(spark.read.parquet(f"{source}/documents.parquet"))
