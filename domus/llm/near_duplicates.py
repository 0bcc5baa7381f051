"""Groups of texts that share most of their word shingles.

Copies with the same shingles become one class first. A forest of random trees
then finds candidates among the classes: a node holds the classes that agree on
the minwise tokens chosen along its path, small nodes are compared
exhaustively, and larger ones branch by further tokens. Two texts with
similarity s stay together with probability s per chosen token. There are so many
branches that near copies live on from level to level, while the nodes of texts
that merely share a template shrink. As many independent trees are grown as the
wanted recall takes. Candidates are confirmed on their full sets of shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.llm.components import connected_components
from domus.llm.strings import mix, runs, shingles, slices, utf8, word_hashes
from domus.session import materialize, temporary_tables

#: Share of the links at the least similarity that the trees find; more similar texts are lost more rarely.
RECALL = 0.999
#: Levels of branching that this recall allows for.
LEVELS = 3
#: A large node has about this many branches; the more similar the texts looked for, the more tokens each branch takes.
BRANCHES = 4
#: Minwise tokens of each text: the first ones root the trees, all serve for branching and for the estimate.
TOKENS = 64
#: A node of more classes branches.
NODE = 256
#: A class leaves the tree with a large node's first one if its estimated similarity is short of the wanted one by this at most.
NEARLY = 0.1
#: Classes whose estimated similarity falls short by more than this are no candidates: four standard deviations.
MARGIN = 0.2
#: Texts of a candidate group that one task compares at once.
BLOCK = 400

_FACTORS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def _leaving(percent: int) -> float:
    """Estimated similarity with a large node's first class from which on a class leaves the tree with it."""
    return max(0.2, percent / 100 - NEARLY)


def _branching(percent: int) -> tuple[int, float]:
    """Tokens of each branch and mean number of branches: texts as similar as those that leave just keep their number of nodes."""
    leaving = min(_leaving(percent), 0.95)
    tokens = max(1, int(math.log(BRANCHES) / -math.log(leaving)))
    return tokens, leaving ** -tokens


def tree_count(percent: int, recall: float = RECALL) -> int:
    """Trees that together find a link of `percent` similarity with probability `recall`, after `LEVELS` levels of branching."""
    similarity, (tokens, branches) = percent / 100, _branching(percent)
    lost = 0.0
    for _ in range(LEVELS):
        parted = 1 - similarity ** tokens * (1 - lost)
        # Some nodes have one branch more than others.
        lost = parted ** int(branches) * (1 - branches % 1 * (1 - parted))
    return min(TOKENS, math.ceil(math.log(1 - recall) / math.log(max(1e-9, 1 - similarity * (1 - lost)))))


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text in rising order."""
    hashes, starts = shingles(*word_hashes(*utf8(texts)), size)
    return [np.unique(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:])]


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Each text's set size, a 128-bit digest of its set, and the upper halves of its minwise hashes."""
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part.column("text"), size)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            tokens = np.zeros((len(sets), TOKENS), ">u4")
            digest = np.zeros((len(sets), 2), np.uint64)
            if len(full):
                flat, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                digest[full, 0], digest[full, 1] = np.add.reduceat(flat, starts), np.add.reduceat(mix(flat), starts)
                for k, factor in enumerate(_FACTORS):
                    tokens[full, k] = np.minimum.reduceat(flat * factor, starts) >> np.uint64(32)
            raw = tokens.tobytes()
            width = 4 * TOKENS
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(sizes, pa.int64()), pa.array(digest[:, 0].view(np.int64)), pa.array(digest[:, 1].view(np.int64)),
                pa.array([raw[i : i + width] for i in range(0, len(raw), width)], pa.binary())], names=["id", "n_shingles", "high", "low", "tokens"])


def _token(index: Column) -> Column:
    return F.substring("tokens", index * 4 + 1, F.lit(4))


def _agreement(tokens: pd.Series, others: pd.Series) -> pd.Series:
    """Estimated similarity: the share of minwise tokens that two classes have in common."""
    left, right = (np.frombuffer(b"".join(side), ">u4").reshape(-1, TOKENS) for side in (tokens, others))
    return pd.Series((left == right).mean(axis=1))


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Families of classes that may be linked: `family` (the least id of one node's candidates) and `id`.

    In a node too large to compare, the classes near its first one form a
    family and branch no more, so a mass of near copies costs one comparison
    each. As Jaccard distance obeys the triangle inequality, all that such a
    class may be linked with is not much farther from the first one and joins
    the family too. The others branch by further tokens.
    """
    level = classes.select("id", F.explode(F.array(*[F.xxhash64(F.lit(t), _token(F.lit(t))) for t in range(tree_count(percent))])).alias("path"))
    small, families, leaving = [], [], _leaving(percent)
    n_tokens, mean_branches = _branching(percent)
    near = F.pandas_udf(_agreement, "double")
    while True:
        level = materialize(level, "nodes")
        sizes = level.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        level = materialize(level.join(sizes, "path"), "nodes")
        small.append(level.where(F.col("n") <= NODE).select("path", "id"))
        large = level.where(F.col("n") > NODE).select("path", "id")
        if large.isEmpty():
            break
        first = large.groupBy("path").agg(F.min("id").alias("family")).join(
            classes.select(F.col("id").alias("family"), F.col("tokens").alias("first")), "family")
        rated = materialize(large.join(classes.select("id", "tokens"), "id").join(first, "path").select(
            "path", "id", "tokens", "family", near("tokens", "first").alias("near")), "nodes")
        families.append(rated.where(F.col("near") >= leaving - (1 - percent / 100) - 1.5 * MARGIN).select("family", "id"))
        chosen = [_token(F.pmod(F.xxhash64("path", "branch", F.lit(k)), F.lit(TOKENS)).cast("int")) for k in range(n_tokens)]
        # Some nodes have one branch more than others, which gives the mean.
        branches = F.floor(mean_branches + F.pmod(F.xxhash64("path", F.lit(0)), F.lit(1000)) / 1000).cast("int")
        level = rated.where((F.col("near") < leaving) & (F.col("id") != F.col("family"))).select(
            "id", "path", "tokens", F.explode(F.sequence(F.lit(1), branches)).alias("branch")
        ).select("id", F.xxhash64("path", "branch", *chosen).alias("path"))
    nodes = reduce(DataFrame.unionByName, small).join(classes, "id").select("path", "id", "tokens")
    compared = nodes.repartition("path").sortWithinPartitions("path").mapInArrow(
        lambda batches: _compare_nodes(batches, percent / 100 - MARGIN), "family long, id long")
    return reduce(DataFrame.unionByName, families, compared).distinct()


def _compare_nodes(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Within each node, each class joined to the least id that it may be connected with; rows come sorted by node."""
    for group in runs(batches, ["path"]):
        ids = group.column("id").to_numpy()
        if len(ids) < 2:
            continue
        tokens = np.frombuffer(b"".join(group.column("tokens").to_pylist()), np.uint8).reshape(len(ids), TOKENS, 4)[:, :, 3]
        near = np.stack([(tokens == row).sum(axis=1) for row in tokens]) >= least * TOKENS
        label = ids.copy()
        while True:
            lower = np.where(near, label, label[:, None]).min(axis=1)
            if (lower == label).all():
                break
            label = lower
        shared = near.sum(axis=1) > 1
        if shared.any():
            yield pa.RecordBatch.from_arrays([pa.array(label[shared]), pa.array(ids[shared])], names=["family", "id"])


def linked_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the least id among the sets that it is connected with by links of `percent` similarity.

    One set after another is compared with all; sets already connected need no
    comparison with each other, so a group of near copies takes few turns.
    """
    sizes = np.array([len(s) for s in sets])
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    label, waiting = ids.copy(), np.ones(len(ids), bool)
    while True:
        left, counts = np.unique(label[waiting], return_counts=True)
        if len(left) < 2:
            return label
        turn = np.flatnonzero(waiting & (label == left[counts.argmin()]))[0]
        waiting[turn] = False
        member = np.zeros(places.max() + 1, bool)
        member[places[starts[turn] : starts[turn] + sizes[turn]]] = True
        shared = np.add.reduceat(member[places], starts, dtype=np.int64)
        linked = np.unique(label[100 * shared >= percent * (sizes + sizes[turn] - shared)])
        label[np.isin(label, linked)] = linked[0]


def _confirm(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the texts of each `cell` of a family: each `id` with the least `root` that it is linked to there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["family", "cell"]):
            ids = group.column("id").to_numpy()
            sets = [s for part in slices(group.select(["text"]).combine_chunks().to_batches()[0], "text") for s in shingle_sets(part.column(0), size)]
            yield pa.RecordBatch.from_arrays([group.column("family").combine_chunks(), pa.array(ids), pa.array(linked_sets(ids, sets, percent))],
                                             names=["family", "id", "root"])

    ordered = rows.select("family", "cell", "id", "text").repartition("family", "cell").sortWithinPartitions("family", "cell")
    return ordered.mapInArrow(run, "family long, id long, root long")


def _links(families: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges `id`, `root` of the texts that are linked within a family.

    A family of more than `BLOCK` texts is dealt to blocks, each with the
    family's first text. Texts are fetched by a sort-merge join at any size, so
    that the work grows evenly. Texts not connected with it there then meet every
    block, in blocks of their own, so no link between two blocks is missed.
    """
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = materialize(
        families.join(blocks, "family").join(texts.hint("merge"), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), "families")
    everywhere = F.when(F.col("id") == F.col("family"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = materialize(_confirm(members.withColumn("cell", F.explode(everywhere)), size, percent), "links")
    split = members.where("blocks > 1").select("family", "id", "text", "block", "blocks")
    if split.isEmpty():
        return first.select("id", "root")
    apart = first.join(split.select("family", "id"), ["family", "id"], "left_semi").where("root != family").select("family", "id").distinct()
    teams = apart.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("teams"))
    met = split.join(teams, "family").join(apart.withColumn("apart", F.lit(True)), ["family", "id"], "left")
    team = F.pmod(F.xxhash64("id", F.lit(1)), F.col("teams")).cast("int")
    as_block = F.transform(F.sequence(F.lit(0), F.col("teams") - 1), lambda t: F.col("block") * F.col("teams") + t)
    as_team = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b * F.col("teams") + team)
    cells = F.when(F.col("apart"), F.array_union(as_block, as_team)).otherwise(as_block)
    second = _confirm(met.withColumn("cell", F.explode(cells)), size, percent)
    return first.select("id", "root").unionByName(second.select("id", "root"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Connect texts whose sets of `size`-word shingles have a Jaccard similarity of `percent` % or more.

    Returns `key` (a whole number, unique), `n_shingles` and `component_id`, the
    smallest key in reach over links. Words are parted by ASCII white space and
    A-Z count as a-z. A text with fewer words than `size` has one shingle of all
    of them; one without words, or null, has none and is linked with nothing.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = materialize(rows.mapInArrow(
        lambda batches: _sketch(batches, size), "id long, n_shingles long, high long, low long, tokens binary"), "sketches")
    same = ["high", "low", "n_shingles"]
    copies = materialize(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("class")), "classes")
    classes = sketches.select("id", "tokens").join(copies.select(F.col("class").alias("id")), "id")
    with temporary_tables():
        families = materialize(_candidates(classes, percent), "candidates", outlast=True)
    with temporary_tables():
        roots = materialize(connected_components(_links(families, rows, size, percent)), "components", outlast=True)
    return (
        sketches.select("id", *same).join(copies, same, "left")
        .join(roots.withColumnRenamed("node", "class"), "class", "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "class", "id").alias("component_id"))
    )
