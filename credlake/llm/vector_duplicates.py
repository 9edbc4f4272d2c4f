"""Link near-equal vectors with a forest of random-projection trees.

A tree splits the vectors again and again by their projection on a random direction. Vectors close to a split go to
both sides, so near neighbours seldom part, and over several trees they meet in some leaf almost surely.
Vectors of a leaf are compared with each other in double precision, leaf by leaf, and links are united.

Splits go through medians of a bounded sample. Below the splits that the sample can follow, each one goes through the median
of those sampled vectors that came down to its nearest sampled node. So the trees are as deep as the table is
large and stay balanced, also if all vectors point in much the same direction, while what is broadcast stays small.
Large leaves are compared in blocks that many tasks share, which splits groups of near copies of any size.

A pair that meets in several leaves counts in the first one only. Hence leaves return
counts and local groups, one row per vector, and never pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlake.llm.components import components
from credlake.streaming.state import shared_root
from credlake.workers import travel_by_value

MIN_COSINE = 0.98
TREES = 8
LEAF_ROWS = 1_000
BLOCK_ROWS = 256
#: Vectors from which the medians of the splits are taken, and how many of them a node needs to be split by its own.
SAMPLE_ROWS = 4_096
NODE_ROWS = 64
#: Half the width of the overlap at a split, for unit vectors, times the root of their length.
OVERLAP = 0.15
LEAVES_PER_TREE = 1 << 40


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def unit(vectors: list) -> np.ndarray:
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def direction(tree: int, node: int, size: int) -> np.ndarray:
    """The random unit vector of a split. Nodes are numbered from 1; those below node n are 2n and 2n + 1."""
    drawn = np.random.default_rng([tree, node]).standard_normal(size)
    return drawn / np.linalg.norm(drawn)


class Splits:
    """Where the nodes of one tree split, by medians of a sample."""

    def __init__(self, sample: np.ndarray, tree: int, depth: int):
        self.sample, self.tree = sample, tree
        self.thresholds: dict[int, float] = {}
        #: The sampled vectors of nodes with too few of them for splits of their own.
        self.ends: dict[int, np.ndarray] = {}
        waiting = [(1, np.arange(len(sample)))]
        while waiting:
            node, members = waiting.pop()
            if len(members) < NODE_ROWS or node >= 1 << depth:
                self.ends[node] = members
                continue
            heights = sample[members] @ direction(tree, node, sample.shape[1])
            self.thresholds[node] = middle = float(np.median(heights))
            waiting += [(2 * node, members[heights < middle]), (2 * node + 1, members[heights >= middle])]

    def __getitem__(self, node: int) -> float:
        if node not in self.thresholds:
            above = node
            while above > 1 and not len(self.ends.get(above, ())):
                above >>= 1
            members = self.ends.get(above, np.arange(len(self.sample)))
            self.thresholds[node] = float(np.median(self.sample[members] @ direction(self.tree, node, self.sample.shape[1])))
        return self.thresholds[node]


def leaves(rows: np.ndarray, tree: int, depth: int, splits: Splits) -> list[tuple[int, np.ndarray]]:
    """The leaves that vectors fall into, with the positions of their vectors."""
    overlap = OVERLAP / np.sqrt(rows.shape[1])
    found, waiting = [], [(1, np.arange(len(rows)))]
    while waiting:
        node, members = waiting.pop()
        if not len(members):
            continue
        if node >= 1 << depth:
            found.append((tree * LEAVES_PER_TREE + node, members))
            continue
        heights = rows[members] @ direction(tree, node, rows.shape[1]) - splits[node]
        waiting += [(2 * node, members[heights < overlap]), (2 * node + 1, members[heights >= -overlap])]
    return found


def compare(frame: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links within a block of a leaf, or between two of its blocks.

    Returns ``rep``, ``links`` (vectors linked here and in no earlier leaf) and ``root`` (the smallest ``rep`` of its
    group here).
    """
    frame = frame.sort_values(["side", "rep"], kind="stable").reset_index(drop=True)
    rows, leaf = unit(list(frame.vector)), int(frame.leaf.iloc[0])
    weight, side = frame.copies.to_numpy(np.float64), frame.side.to_numpy()
    linked = rows @ rows.T >= min_cosine
    # In a comparison of two blocks, pairs within a block belong to another task.
    if frame.block_a.iloc[0] != frame.block_b.iloc[0]:
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, False)
    earlier = [[at for at in places if at < leaf] for places in frame.leaves]
    names = {at: i for i, at in enumerate(sorted({at for places in earlier for at in places}))}
    within = np.zeros((len(frame), len(names)), np.float32)
    for i, places in enumerate(earlier):
        within[i, [names[at] for at in places]] = 1
    links = (linked & (within @ within.T == 0)) @ weight
    label = np.arange(len(frame))
    order = np.argsort(frame.rep.to_numpy(), kind="stable")
    rank = np.empty(len(frame), np.int64)
    rank[order] = label
    while True:
        lowest = np.minimum(rank, np.where(linked, rank[None, :], len(frame)).min(axis=1, initial=len(frame)))
        if (lowest == rank).all():
            break
        rank = lowest
    return pd.DataFrame({
        "rep": frame.rep, "links": links.astype(np.int64), "root": frame.rep.to_numpy()[order][rank]
    })[linked.any(axis=1)]


def link_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    min_cosine: float = MIN_COSINE, trees: int = TREES,
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their labels are equal and not null and their cosine is at least ``min_cosine``.
    Vectors that are null, zero, or hold null or non-finite components have no links. ``component_id`` is the
    smallest id that links reach, itself included, and ``kept`` marks its vector. Repeated
    rows are vectors of their own and link with each other. Vectors of different lengths are never linked.
    """
    shared_root(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    fit = usable(F.col("vector")) & F.col("label").isNotNull()
    # Adding zero makes -0.0 and 0.0 one value.
    key = F.when(fit, F.sha2(F.concat_ws(
        ",", F.col("label").cast("string"), F.transform("vector", lambda v: (v + F.lit(0.0)).cast("string"))), 256))
    rows = rows.withColumn("key", key)
    classes = rows.filter("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"),
        F.first("label").alias("label"), F.first("vector").alias("vector"),
    ).filter("rep IS NOT NULL").checkpoint()

    per_size = {r["size"]: r["n"] for r in classes.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n")).collect()}
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 40)) / float(1 << 40)
    met = None
    for size, n in sorted(per_size.items()):
        one_size = classes.filter(F.size("vector") == size)
        sample = unit([r[0] for r in one_size.filter(drawn <= SAMPLE_ROWS / n).select("vector").collect()] or [[1.0] * size])
        found = _compare_leaves(one_size, sample, n, trees, min_cosine)
        met = found if met is None else met.union(found)
    if met is None:
        return vectors.select(
            F.col(vec_id).alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
            F.col(vec_id).alias("component_id"), F.lit(True).alias("kept"))
    met = met.checkpoint()
    linked = components(met, "rep", "root")
    links = met.groupBy("rep").agg(F.sum("links").alias("links"))
    per_class = (
        classes.select("key", "rep", "copies").join(links, "rep", "left")
        .join(linked, F.col("rep") == F.col("node"), "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "rep").alias("root"))
    )
    root = F.coalesce("root", "vec_id")
    return rows.select("vec_id", "key").join(per_class, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        root.alias("component_id"), F.col("vec_id").eqNullSafe(root).alias("kept"))


def _compare_leaves(classes: DataFrame, sample: np.ndarray, n: int, trees: int, min_cosine: float) -> DataFrame:
    depth = max(0, int(np.ceil(np.log2(max(n, 1) / LEAF_ROWS))))
    splits = [Splits(sample, tree, depth) for tree in range(trees)]

    def place(frames):
        for frame in frames:
            places = [[] for _ in range(len(frame))]
            if len(frame):
                rows = unit(list(frame.vector))
                for tree in range(trees):
                    for leaf, members in leaves(rows, tree, depth, splits[tree]):
                        for i in members:
                            places[i].append(leaf)
            yield frame.assign(leaves=places)

    kinds = {f.name: f.dataType.simpleString() for f in classes.schema.fields}
    columns = ("rep", "copies", "label", "vector")
    placed = classes.select(*columns).mapInPandas(
        place, ", ".join(f"{c} {kinds[c]}" for c in columns) + ", leaves array<long>").checkpoint()
    each = placed.withColumn("leaf", F.explode("leaves"))
    blocks = each.groupBy("leaf", "label").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("rep"), "n_blocks").cast("int")
    others = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    dealt = (
        each.join(blocks, ["leaf", "label"]).withColumn("own", own).withColumn("other", F.explode(others))
        .select(
            *columns, "leaves", "leaf", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"),
            (F.col("own") > F.col("other")).cast("int").alias("side"))
    )
    return dealt.groupBy("leaf", "label", "block_a", "block_b").applyInPandas(
        lambda frame: compare(frame, min_cosine), f"rep {kinds['rep']}, links long, root {kinds['rep']}")


travel_by_value(__name__)
