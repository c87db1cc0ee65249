"""Nearest neighbours by cosine, from a forest of random-projection trees.

Each tree halves space again and again: a node projects vectors on the line
through two random ones and cuts at the median. The forest is fitted on a
bounded sample, every vector is then dealt to one leaf of each tree, and a
query visits the leaves in the order of one priority queue that all trees
share. What lies in a visited leaf is compared exactly, leaf by leaf, in Spark
tasks. How many leaves a query needs is measured on the sample: few where
vectors form clusters, many where they are spread evenly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sensorline.llm.common import staged
from sensorline.session import table_path

TREES = 2
SAMPLE = 8192  # vectors that the forest is fitted on, about
LEAF_ROWS = 4096
LEAF_SAMPLE = 16  # least sample vectors a leaf, which bounds the number of leaves
PROBED = 256  # sample vectors that the number of visited leaves is measured with
RECALL = 0.98  # share of the sample's nearest neighbours that lie in visited leaves
BLOCK = 2048
CLOSE = 1e-9  # scores this near are computed again before they are ranked


def unit(vectors: np.ndarray) -> np.ndarray:
    """vectors scaled to length one, in double precision."""
    scaled = vectors.astype(np.float64)
    scaled = np.ldexp(scaled, -np.frexp(np.abs(scaled).max(axis=1, keepdims=True))[1])  # exact, and squares stay finite
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


class Forest:
    """Complete binary trees; leaf t * 2**depth + i is leaf i of tree t."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        nodes, dims = (1 << depth) - 1, sample.shape[1]
        self.depth, self.trees = depth, trees
        self.normals, self.cuts = np.zeros((trees, nodes, dims)), np.zeros((trees, nodes))
        for t in range(trees):
            members = [np.arange(len(sample))]
            for node in range(nodes):
                held = members[node]
                ends = sample[rng.choice(held if len(held) > 1 else len(sample), 2)]
                line = ends[0] - ends[1]
                if not line.any():
                    line = rng.standard_normal(dims)
                self.normals[t, node] = line / np.linalg.norm(line)
                along = sample[held] @ self.normals[t, node]
                self.cuts[t, node] = np.median(along) if len(held) else 0.0
                right = along > self.cuts[t, node]
                members += [held[~right], held[right]]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.empty((len(vectors), self.trees), np.int64)
        for t in range(self.trees):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                along = np.einsum("ij,ij->i", vectors, self.normals[t, node])
                node = 2 * node + 1 + (along > self.cuts[t, node])
            found[:, t] = node - ((1 << self.depth) - 1) + (t << self.depth)
        return found

    def visits(self, vectors: np.ndarray, count: int) -> Iterator[list[int]]:
        """The first count leaves that each vector visits: nearest cut first, over all trees."""
        nodes = self.cuts.shape[1]
        for vector in vectors:
            beyond = (self.normals @ vector - self.cuts).tolist()  # positive: the vector lies on the right
            queue, found = [(0.0, t, 0) for t in range(self.trees)], []
            while queue and len(found) < count:
                far, t, node = heapq.heappop(queue)
                if node >= nodes:
                    found.append(node - nodes + (t << self.depth))
                    continue
                over = beyond[t][node]
                heapq.heappush(queue, (max(far, over), t, 2 * node + 1))
                heapq.heappush(queue, (max(far, -over), t, 2 * node + 2))
            yield found


def needed_visits(forest: Forest, sample: np.ndarray, k: int) -> int:
    """How many leaves a query must visit to meet RECALL of its k nearest in the sample."""
    total = forest.trees << forest.depth
    queries = sample[:PROBED]
    scores = queries @ sample.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    place, leaves = np.empty(total, np.int64), forest.leaves(sample)
    waits = []
    for near, order in zip(nearest, forest.visits(queries, total)):
        place[order] = np.arange(total)
        waits.append(place[leaves[near]].min(axis=1))
    waits = np.concatenate(waits) if waits else np.zeros(0)
    return int(np.quantile(waits, RECALL, method="higher")) + 1 if len(waits) else total


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, which have one length and no nulls."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def least_ids(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Which rows to keep so that each distinct vector has its k smallest different ids."""
    raw = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1])))[:, 0]
    group = np.unique(raw, return_inverse=True)[1]
    order = np.lexsort((ids, group))
    group, ids = group[order], ids[order]
    new = np.append(True, (group[1:] != group[:-1]) | (ids[1:] != ids[:-1]))
    order, group = order[new], group[new]
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    rank = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
    return np.sort(order[rank < k])


class Best:
    """The k best candidates of each query of one leaf: greatest score first, then smallest id."""

    def __init__(self, queries: np.ndarray, k: int):
        self.queries, self.k = queries, k
        self.scores, self.ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)

    def add(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        for i in range(0, len(self.queries), BLOCK):
            part = slice(i, i + BLOCK)
            rough = self.queries[part] @ vectors.T
            least = self.scores[part, -1]
            if len(ids) > self.k:
                least = np.maximum(least, np.partition(rough, -self.k, axis=1)[:, -self.k])
            q, c = np.nonzero(rough >= least[:, None] - CLOSE)
            # A plain sum over each pair gives equal vectors equal scores, which a matrix product may not.
            exact = (self.queries[part][q] * vectors[c]).sum(axis=1)
            known = np.isfinite(self.scores[part])
            q = np.concatenate([q, np.nonzero(known)[0]])
            score, found = np.append(exact, self.scores[part][known]), np.append(ids[c], self.ids[part][known])
            order = np.lexsort((found, -score, q))
            q, score, found = q[order], score[order], found[order]
            new = np.append(True, (q[1:] != q[:-1]) | (found[1:] != found[:-1]) | (score[1:] != score[:-1]))[:len(q)]
            q, score, found = q[new], score[new], found[new]  # a row that came twice counts once
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            top = rank < self.k
            self.scores[i + q[top], rank[top]], self.ids[i + q[top], rank[top]] = score[top], found[top]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows nearest to each query row found by the forest, by cosine.

    vectors has vec_id (bigint) and embedding (array of float or double); other
    columns are ignored. A row is never its own neighbour; equal scores rank the
    smaller vec_id first. Rows without a direction take no part, nor do vectors of
    another length than most. Repeated rows count once. A query with fewer than k
    candidates gets them all, and an empty table gives no rows. The forest has as
    many leaves as the sample allows; in far larger tables leaves grow with the table.
    """
    rows = vectors.select("vec_id", "embedding", is_query.alias("asks")).filter(usable(F.col("embedding")))
    common = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.filter(F.size("embedding") == common["dims"])
    drawn = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) < int(SAMPLE / common["count"] * (1 << 30)) + 1
    sample = rows.filter(drawn).select("embedding").toArrow()["embedding"].combine_chunks()
    sample = unit(matrix(sample)) if len(sample) else np.eye(1, common["dims"])
    leaves = max(1, min(common["count"] // LEAF_ROWS, len(sample) // LEAF_SAMPLE))
    forest = Forest(sample, TREES, (leaves - 1).bit_length())
    visits = needed_visits(forest, sample, k)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = matrix(batch["embedding"])
                kept = least_ids(found, batch["id"].to_numpy(), k + 1)
                yield spread(batch.take(pa.array(kept)), forest.leaves(unit(found[kept])), False)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK):
                part = batch.slice(i, BLOCK)
                yield spread(part, np.array(list(forest.visits(unit(matrix(part["embedding"])), visits))), True)

    def spread(batch: pa.RecordBatch, leaves: np.ndarray, asks: bool) -> pa.RecordBatch:
        copies = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), leaves.shape[1])))
        return pa.RecordBatch.from_arrays(
            [pa.array(leaves.ravel()), pa.array(np.full(leaves.size, not asks)), copies["id"], copies["embedding"]],
            names=["leaf", "candidate", "id", "embedding"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf, names, asked, best = None, [], [], None
        for batch in batches:
            place, is_candidate = batch["leaf"].to_numpy(), batch["candidate"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((place[1:] != place[:-1]) | (is_candidate[1:] != is_candidate[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                if place[start] != leaf:
                    yield from answers(names, best)
                    leaf, names, asked, best = place[start], [], [], None
                part = batch.slice(start, end - start)
                found, ids = unit(matrix(part["embedding"])), part["id"].to_numpy()
                if not is_candidate[start]:
                    names.append(ids)
                    asked.append(found)
                elif asked:
                    best = best or Best(np.concatenate(asked), k + 1)
                    for i in range(0, len(ids), BLOCK):
                        best.add(found[i:i + BLOCK], ids[i:i + BLOCK])
        yield from answers(names, best)

    def answers(names: list[np.ndarray], best: Best | None) -> Iterator[pa.RecordBatch]:
        if best:
            q, place = np.nonzero(np.isfinite(best.scores))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(names)[q]), pa.array(best.ids[q, place]), pa.array(best.scores[q, place])],
                names=["asked_id", "vec_id", "score"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    layout = f"leaf bigint, candidate boolean, id bigint, embedding {kind}"
    asking = rows.filter("asks").select("vec_id", "embedding", F.xxhash64("embedding").alias("k1"),
                                        F.xxhash64(F.lit(1), "embedding").alias("k2"))
    # Queries with equal vectors are searched once, with room for each one's own row among the results.
    classes = staged(asking.groupBy("k1", "k2").agg(F.min("vec_id").alias("id"), F.first("embedding").alias("embedding")), "queries")
    candidates = rows.select(F.col("vec_id").alias("id"), "embedding").mapInArrow(dealt, layout)
    questions = classes.select("id", "embedding").mapInArrow(routed, layout)
    found = candidates.union(questions).repartition("leaf").sortWithinPartitions("leaf", "candidate") \
        .mapInArrow(compared, "asked_id bigint, vec_id bigint, score double").groupBy("asked_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("asked_id").orderBy(F.desc("score"), "vec_id")
    short = found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
    lists = short.groupBy("asked_id").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    asked = asking.select(F.col("vec_id").alias("query_id"), "k1", "k2").distinct() \
        .join(classes.select("k1", "k2", F.col("id").alias("asked_id")), ["k1", "k2"]).join(lists, "asked_id")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return asked.select("query_id", F.posexplode(others).alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth vector of the embeddings table."""
    return nearest(spark.read.parquet(table_path(base_dir, "embeddings")), F.col("vec_id") % 50 == 0)
