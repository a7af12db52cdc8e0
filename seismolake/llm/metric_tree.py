"""Exact top-k search by inner product with M-trees.

With one more component, sqrt(M^2 - |x|^2) for M the longest vector, all vectors have one length,
and the largest inner products are the smallest distances to the query.  Each shard of vectors
is indexed by an M-tree: pages of objects under a routing object with a covering radius, each
with its distance to the parent.  Best-first search opens the pages with the smallest possible
distance next, and the triangle inequality over stored distances saves computations.  A block of
queries is answered together, so that a page is read once for all queries that open it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake.llm.arrays import written

PAGE = 512                  # objects in a leaf, and most children of a node
SHARD_ROWS = 25_000
BLOCK_ROWS = 10_000         # queries that one task answers


class Node(NamedTuple):
    """A page.  A leaf holds the objects ``first`` to ``last``, an inner node child pages.

    ``near`` has the distances of either to this node's routing object, in rising order in a leaf.
    """

    near: np.ndarray
    first: int
    last: int
    children: np.ndarray


class MTree:
    """Objects are stored in the order of the leaves, so that a page is read in one piece.

    ``routers`` and ``radii`` have each page's routing object and the radius that covers all below it.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        squares = (vectors ** 2).sum(axis=1)
        self.longest = squares.max()
        self.points = np.concatenate([vectors, np.sqrt(self.longest - squares)[:, None]], axis=1)
        self.rng = np.random.default_rng(3)
        self.order: list[np.ndarray] = []
        self.filed = 0
        self.nodes: list[Node | None] = []
        routers: list[np.ndarray] = []
        radii: list[float] = []
        self._page(np.arange(len(ids)), routers, radii)
        self.routers, self.radii = np.stack(routers), np.array(radii)
        order = np.concatenate(self.order)
        self.vectors, self.ids = vectors[order], ids[order]

    def _page(self, objects: np.ndarray, routers: list[np.ndarray], radii: list[float]) -> int:
        """Bulk load: objects go to the nearest of a few routing objects, level by level."""
        points = self.points[objects]
        router = points[np.argmin(((points - points.mean(axis=0)) ** 2).sum(axis=1))]
        near = np.sqrt(((points - router) ** 2).sum(axis=1))
        number, first = len(self.nodes), self.filed
        self.nodes.append(None)
        routers.append(router)
        radii.append(float(near.max()))
        if len(objects) <= PAGE:
            rising = np.argsort(near, kind="stable")
            self.order.append(objects[rising])
            self.filed += len(objects)
            self.nodes[number] = Node(near[rising], first, self.filed, np.zeros(0, np.int64))
            return number
        count = min(PAGE, -(-2 * len(objects) // PAGE))
        drawn = self.points[self.rng.choice(objects, count, replace=False)]
        nearest = ((drawn ** 2).sum(axis=1) - 2 * points @ drawn.T).argmin(axis=1)
        groups = [objects[nearest == k] for k in range(count)]
        # Equal vectors cannot be told apart: a group of most objects is cut into full pages.
        groups = [part for g in groups for part in
                  (np.array_split(g, -(-len(g) // PAGE)) if 2 * len(g) > len(objects) else [g])]
        children = np.array([self._page(g, routers, radii) for g in groups if len(g)])
        apart = np.sqrt(((np.stack([routers[c] for c in children]) - router) ** 2).sum(axis=1))
        self.nodes[number] = Node(apart, first, self.filed, children)
        return number

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of ``queries``, id and score of each query's ``k`` best objects, ties to the smaller id.

        Objects with the query's ``own`` id are left out.  Every query opens its nearest pages
        first: one, then two, then four, until none can hold a better object.  Queries that open
        the same page share one matrix product.
        """
        squares = (queries ** 2).sum(axis=1)
        slack = 1e-6 * (1 + np.sqrt(squares + self.longest))
        points = np.pad(queries, ((0, 0), (0, 1)))
        # Partial sums below 2^24 are exact in single precision, which is twice as fast.
        exact = np.float32 if self.longest * squares.max() < 2.0 ** 48 else np.float64
        stored, asked = self.vectors.astype(exact), queries.astype(exact)
        scores, ids = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
        limit = np.full(len(queries), np.inf)           # the k-th best distance so far, with slack

        def distances(asking: np.ndarray, pages: np.ndarray) -> np.ndarray:
            routers = self.routers[pages]
            products = points[asking] @ routers.T
            return np.sqrt(np.maximum(0.0, squares[asking, None] + (routers ** 2).sum(axis=1) - 2 * products))

        everyone = np.arange(len(queries))
        to_router = np.zeros((len(queries), len(self.nodes)))
        waiting = np.full(to_router.shape, np.inf)      # least distance to anything in a page not yet opened
        to_router[:, :1] = distances(everyone, np.zeros(1, np.int64))
        waiting[:, 0] = np.maximum(0.0, to_router[:, 0] - self.radii[0])
        width = 1
        while True:
            waiting[waiting > limit[:, None]] = np.inf
            width = min(width, len(self.nodes))
            nearest = np.argpartition(waiting, width - 1, axis=1)[:, :width]
            asking, page = np.repeat(everyone, width), nearest.ravel()
            open_ = np.isfinite(waiting[asking, page])
            asking, page = asking[open_], page[open_]
            if not len(page):
                break
            waiting[asking, page] = np.inf
            by_page = np.argsort(page, kind="stable")
            asking, page = asking[by_page], page[by_page]
            for group in np.split(np.arange(len(page)), np.flatnonzero(np.diff(page)) + 1):
                node, at, who = self.nodes[page[group[0]]], page[group[0]], asking[group]
                apart = to_router[who, at]
                if len(node.children):
                    hopeful = np.abs(apart[:, None] - node.near) - self.radii[node.children] <= limit[who, None]
                    some = np.flatnonzero(hopeful.any(axis=0))
                    pages = node.children[some]
                    to_router[np.ix_(who, pages)] = found = distances(who, pages)
                    least = np.maximum(0.0, found - self.radii[pages])
                    waiting[np.ix_(who, pages)] = np.where(hopeful[:, some], least, np.inf)
                    continue
                low = np.searchsorted(node.near, (apart - limit[who]).min(), side="left")
                high = np.searchsorted(node.near, (apart + limit[who]).max(), side="right")
                rows = slice(node.first + low, node.first + high)
                touched = _keep_best(scores, ids, who, asked[who] @ stored[rows].T, self.ids[rows], own[who])
                reach = np.sqrt(np.maximum(0.0, squares[touched] + self.longest - 2 * scores[touched, -1]))
                limit[touched] = reach + slack[touched]
            width *= 2
        row, place = np.nonzero(np.isfinite(scores))
        return row, ids[row, place], scores[row, place]


def _keep_best(scores: np.ndarray, ids: np.ndarray, who: np.ndarray, found: np.ndarray, of: np.ndarray,
               own: np.ndarray) -> np.ndarray:
    """Merge the scores ``found`` of objects ``of`` into the best of the queries ``who``; returns those changed."""
    k = scores.shape[1]
    asked = np.flatnonzero(np.isin(of, own))
    found[:, asked] = np.where(own[:, None] == of[asked], -np.inf, found[:, asked])
    least = scores[who, -1]
    if found.shape[1] > k and np.isinf(least).any():
        least = np.maximum(least, np.partition(found, -k, axis=1)[:, -k])
    row, column = np.nonzero(found >= least[:, None])
    value = found[row, column].astype(np.float64)
    row, column, value = (x[np.isfinite(value)] for x in (row, column, value))
    changed = np.unique(who[row])
    query = np.concatenate([who[row], np.repeat(changed, k)])
    value = np.concatenate([value, scores[changed].ravel()])
    name = np.concatenate([of[column], ids[changed].ravel()])
    order = np.lexsort((name, -value, query))
    query, value, name = query[order], value[order], name[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    kept = place < k
    scores[query[kept], place[kept]] = value[kept]
    ids[query[kept], place[kept]] = name[kept]
    return changed


def scaled_vector(embedding: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of every component, or null if any is null or not finite."""
    fine = F.forall(embedding, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double")) != F.lit(float("inf"))), F.lit(False)))
    return F.when(fine, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrix(column: pa.ChunkedArray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(column.take(pa.array(rows)))).reshape(len(rows), size)


NO_ID = -(1 << 63)          # stands for a null id inside a task


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the highest inner product.

    Both have ``id`` (long) and ``vector`` (array of whole doubles).  Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``.  A row with the query's id is no candidate; repeated rows
    of a query count once; rows with null vectors take no part, and only vectors of the query's
    length are compared.  Blocks of queries meet shards of vectors; each pair of them is one
    task's work, and only its ``k`` best per query are shuffled on.
    """
    vectors = written(vectors.filter("vector is not null"), "search-vectors")
    queries = written(queries.filter("id is not null and vector is not null").dropDuplicates(["id"]), "search-queries")
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int"))\
        .withColumn("block", every(blocks))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))\
        .withColumn("shard", every(shards))

    def search(data: pa.Table, wanted: pa.Table) -> pa.Table:
        lengths, ids = (np.asarray(x) for x in (pc.list_value_length(data.column("vector")),
                                                data.column("id").fill_null(NO_ID)))
        sizes, asking = (np.asarray(x) for x in (pc.list_value_length(wanted.column("vector")),
                                                 wanted.column("id")))
        found = []
        for size in np.unique(sizes):
            rows, own = np.flatnonzero(lengths == size), np.flatnonzero(sizes == size)
            if len(rows):
                tree = MTree(_matrix(data.column("vector"), rows, size), ids[rows])
                query, best, scores = tree.search(_matrix(wanted.column("vector"), own, size), asking[own], k)
                found.append((asking[own][query], best, scores.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    best = (dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score")
