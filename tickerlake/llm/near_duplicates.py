"""Near-duplicate groups of documents by SuperMinHash signatures.

Texts with equal shingle sets are one class from the start. Classes meet in the
buckets of their signature bands. A class that shares too few of its shingles with all
others together cannot be similar to any of them and takes no further part. The rest are
compared with the bucket's most typical and its largest member. Members still in different
components then meet where they differ from the typical one in the same way, since only
that can make them similar: in the end every two members of a bucket are compared, joined
or known to be too far apart. Pairs are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.words import mix, slices, split_words, windows
from tickerlake.sources.store import materialize

SHINGLE = 5
BANDS, ROWS = 32, 4
_CHUNK = 40_000
#: Document ids that are broadcast, at most (some 100 MB a task's process).
BROADCAST_IDS = 4_000_000
#: Centres that the largest family has in the first round after its ends, and their growth from round to round.
CENTRES, GROWTH = 16, 256


def super_minhash(elements: np.ndarray, owner: np.ndarray, n: int, size: int = BANDS * ROWS) -> np.ndarray:
    """Signatures of ``n`` sets given as hashed elements with their set's number, ascending.

    Every element walks through its own random permutation of the slots, all
    elements one step at a time. Step i offers values in [i, i + 1), so a set
    is finished as soon as all its slots are filled. Empty sets keep the largest value.
    """
    signature = np.full((n, size), np.iinfo(np.int64).max, dtype=np.int64)
    flat = signature.reshape(-1)
    slots = np.tile(np.arange(size, dtype=np.uint8), (len(elements), 1))
    active = np.arange(len(elements))
    for i in range(size):
        draw = mix(elements[active] + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        other = i + ((draw >> np.uint64(32)) % np.uint64(size - i)).astype(np.int64)
        chosen = slots[active, other]
        slots[active, other] = slots[active, i]
        value = (i << 32) | (draw & np.uint64(0xFFFFFFFF)).astype(np.int64)
        np.minimum.at(flat, owner[active] * size + chosen, value)
        done = signature.max(axis=1) < ((i + 1) << 32)
        active = active[~done[owner[active]]]
        if not len(active):
            break
    return signature


def _distinct_shingles(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text of a slice, with the text's number, ascending."""
    hashes, owner, _ = windows(split_words(part["text"], lower=True), SHINGLE, short=True)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            hashes, owner = _distinct_shingles(part)
            n = len(part)
            first = np.searchsorted(owner, np.arange(n + 1))
            prints = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
            np.add.at(prints[0], owner, mix(hashes))
            np.add.at(prints[1], owner, mix(hashes ^ np.uint64(0xD6E8FEB86659FD93)))
            bands = np.zeros((n, BANDS), np.uint64)
            a = 0
            while a < n:
                b = max(a + 1, int(np.searchsorted(first, first[a] + _CHUNK, side="right")) - 1)
                span = slice(first[a], first[b])
                signature = super_minhash(hashes[span], owner[span] - a, b - a).astype(np.uint64).reshape(b - a, BANDS, ROWS)
                value = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (b - a, BANDS))
                for r in range(ROWS):
                    value = mix(value * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, r])
                bands[a:b] = value
                a = b
            edges = pa.array(np.arange(n + 1) * BANDS, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(first), pa.int64()), pa.array(prints[0].view(np.int64)),
                 pa.array(prints[1].view(np.int64)), pa.ListArray.from_arrays(edges, pa.array(bands.reshape(-1).view(np.int64)))],
                names=["doc_id", "n_shingles", "print_a", "print_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            hashes, owner = _distinct_shingles(part)
            edges = pa.array(np.searchsorted(owner, np.arange(len(part) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part["node"], pa.ListArray.from_arrays(edges, pa.array(hashes.view(np.int64)))], names=["node", "shingles"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``links`` (a, b), by alternating star contraction."""
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        # Dealt by ``a`` once, the rows are neither shuffled again for the minimum nor for the join or the distinct pairs.
        both = links.union(links.select("b", "a")).repartition("a")
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(low.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                 .repartition("a").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low.hint("merge"), "a")
        links = materialize(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(small.select("a", F.col("m").alias("b"))).where("a != b").repartition("a").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def _similar(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets share at least ``similarity`` percent of their union."""
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .where(100 * shared >= similarity * (F.size("x") + F.size("y") - shared)).select("a", "b"))


def _common(nodes: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """(node, size, common) of the nodes that may be similar to one in another component.

    ``nodes`` has (node, size, component); ``common`` counts a node's shingles that other
    components have too. Shingles are told apart by 32 bits, which can only raise the count.
    """
    found = (sets.join(nodes, "node").select("node", "size", "component", F.explode("shingles").alias("shingle"))
             .withColumn("shingle", F.shiftright("shingle", 32).cast("int")).repartition("shingle"))
    across = found.groupBy("shingle").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d").select("shingle")
    return (found.join(across.hint("merge"), "shingle").groupBy("node", "size").agg(F.count("*").alias("common"))
            .where(100 * F.col("common") >= similarity * F.col("size")))


def _may_be_similar(a: str, b: str, similarity: int) -> Column:
    """Whether two nodes have enough common shingles for their sizes; what two sets share is at most the lesser count."""
    return (100 + similarity) * F.least(f"{a}.common", f"{b}.common") >= similarity * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _differences(families: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Per row (head, node) of ``families``: ``traits``, the shingles that only one of the two texts has.

    Two sets are similar when ``(100 + similarity) * d <= (100 - similarity) * (sum of their sizes)``, d being
    the number of shingles that only one has. ``excess`` is the node's part of it, and a node is similar to
    its head up to an excess of ``reach``.
    """
    of = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    traits = F.concat(F.array_except("node_set", "head_set"), F.array_except("head_set", "node_set"))
    return (families.join(of("node"), "node").join(of("head"), "head").withColumn("traits", traits)
            .select("head", "node", "traits", ((100 - similarity) * F.size("head_set")).alias("reach"),
                    ((100 + similarity) * F.size("traits") - (100 - similarity) * F.size("node_set")).alias("excess")))


def _candidates(members: DataFrame, share: float, similarity: int) -> DataFrame:
    """Pairs (a, b) of a family's ``members`` in different components that may be similar, one of them with a rank below ``share``.

    What two members have in common against their head brings them closer: they are similar when they share
    at least ``(a.excess + b.excess) / (2 * (100 + similarity))`` traits. Two members similar to the head are
    joined already, so ``a``, the one with the larger excess, is not, and at least one trait must be shared.
    Traits are taken from rare to frequent; the first that a similar pair shares has enough of both members'
    traits from there on (``left``), so the frequent ones at the end need no look.
    """
    found = members.withColumn("trait", F.explode("traits")).drop("traits").repartition("head", "trait")
    across = (found.groupBy("head", "trait").agg(F.count("*").alias("n"), F.min("component").alias("c"), F.max("component").alias("d"))
              .where("c < d").select("head", "trait", "n"))
    rare_last = Window.partitionBy("head", "node").orderBy(F.desc("n"), F.desc("trait"))
    weight = 2 * (100 + similarity)
    shared = found.join(across.hint("merge"), ["head", "trait"]).withColumn("left", weight * F.row_number().over(rare_last))
    # The other's excess is above ``reach`` for the smaller one, and at least that of one trait for the larger one.
    smaller = F.col("left") >= F.col("excess") + F.greatest("excess", F.col("reach") + 1)
    larger = (F.col("excess") > F.col("reach")) & (F.col("left") >= F.col("excess") - F.col("reach") + 2 * similarity)
    shared = materialize(shared.withColumns({"smaller": smaller, "larger": larger}).where("smaller OR larger").drop("n", "reach"))

    def met(a: DataFrame, b: DataFrame) -> DataFrame:
        a, b = a.where("larger").alias("a"), b.where("smaller").alias("b")
        same = (F.col("a.head") == F.col("b.head")) & (F.col("a.trait") == F.col("b.trait")) & (F.col("a.component") != F.col("b.component"))
        once = F.struct("a.excess", "a.node") > F.struct("b.excess", "b.node")
        enough = F.least("a.left", "b.left") >= F.col("a.excess") + F.col("b.excess")
        return a.join(b, same & once & enough).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))

    chosen, others = shared.where(F.col("rank") < share), shared.where(F.col("rank") >= share)
    return met(chosen, shared).union(met(others, chosen)).distinct()


def _join_rest(families: DataFrame, sets: DataFrame, groups: DataFrame, similarity: int) -> DataFrame:
    """``groups`` (node, component) after all members of a family in different components are compared.

    ``families`` has a row (head, node) per member, which was compared with its head before. Each round takes a
    growing share of all nodes as centres, in an order given by their hash, and compares them with the members
    that no earlier round had as centres. Links join components, so that later rounds have fewer pairs left.
    """
    largest = families.groupBy("head").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
    if not largest:
        return groups
    rank = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / (1 << 30)
    differences = materialize(_differences(families, sets, similarity).withColumn("rank", rank))
    done, share = 0.0, min(1.0, CENTRES / largest)
    while True:
        members = differences.where(F.col("rank") >= done).join(groups, "node")
        mixed = members.groupBy("head").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c < d").select("head")
        links = materialize(_similar(_candidates(members.join(mixed, "head"), share, similarity), sets, similarity))
        if not links.isEmpty():
            of = lambda node: groups.select(F.col("node").alias(node), F.col("component").alias(f"{node}_in"))
            moved = connected_components(links.join(of("a"), "a").join(of("b"), "b").select(F.col("a_in").alias("a"), F.col("b_in").alias("b")))
            groups = materialize(groups.join(moved.select(F.col("node").alias("component"), F.col("component").alias("into")), "component", "left")
                                 .select("node", F.coalesce("into", "component").alias("component")))
        if share >= 1:
            return groups
        done, share = share, min(1.0, share * GROWTH)


def near_duplicate_groups(docs: DataFrame, similarity: int = 75) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (the group's smallest doc_id) and kept.

    Documents are linked when their sets of distinct five-word shingles share at
    least ``similarity`` percent of their union. Null and empty texts have no
    shingles and stand alone. Rows without a doc_id stand alone too, without a
    component. Repeated rows with one doc_id are one node.
    """
    signed = materialize(docs.select("doc_id", "text").mapInArrow(
        _signed, "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"))
    filled = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    buckets = materialize(classes.select("node", "size", F.explode("bands").alias("band")))
    # Most buckets have one member; the others are far fewer rows and are read in every round.
    met = materialize(buckets.join(buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "band"))
    members = materialize(met.select("node", "size", F.col("node").alias("component")).distinct())
    # Up to a checked number the ids travel to the texts; beyond it both are shuffled.
    wanted = F.broadcast(members) if members.count() <= BROADCAST_IDS else members
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(wanted, "node", "left_semi")
    sets = materialize(texts.mapInArrow(_sets, "node long, shingles array<long>"))
    common = materialize(_common(members, sets, similarity))
    met = met.join(common, ["node", "size"])
    typical = F.struct((F.col("size") - F.col("common")).alias("own"), "node", "size", "common")
    ends = (met.groupBy("band").agg(F.min(typical).alias("low"), F.max(F.struct("node", "size", "common")).alias("high"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    met = materialize(met.join(ends, "band"))
    either = met.withColumn("end", F.explode(F.array(F.struct("low.node", "low.size", "low.common"), "high")))
    pairs = materialize(either.alias("m").where((F.col("node") != F.col("end.node")) & _may_be_similar("m", "end", similarity))
                        .select(F.least("node", "end.node").alias("a"), F.greatest("node", "end.node").alias("b")).distinct())
    links = _similar(pairs, sets, similarity)
    # A doc_id with several texts joins their classes; copies take no part in the search and follow their class.
    homes = materialize(filled.join(classes.select("print_a", "print_b", "node"), ["print_a", "print_b"])
                        .groupBy("doc_id").agg(F.min("node").alias("node"), F.collect_set("node").alias("nodes")))
    several = homes.where(F.size("nodes") > 1).select(F.explode("nodes").alias("a"), F.col("node").alias("b")).where("a != b")
    groups = connected_components(links.union(several))
    # Nodes without a link yet are components of their own.
    groups = materialize(groups.union(members.join(groups, "node", "left_anti").select("node", "component").distinct()))
    families = met.where("node NOT IN (low.node, high.node)").select(F.col("low.node").alias("head"), "node").distinct()
    groups = _join_rest(families, sets, groups, similarity)
    found = homes.select("doc_id", "node").join(groups, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component"))
    out = signed.select("doc_id", "n_shingles").join(found, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it represents the group."""
    return near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: one document of each near-duplicate group stays, and one row of each doc_id; rows without doc_id all stay."""
    groups = materialize(near_duplicate_groups(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n")))
    once = docs.join(groups.where("NOT kept OR n > 1"), "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("kept AND n > 1")
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))
