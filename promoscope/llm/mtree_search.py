"""Exact top-k search by inner product in a paged M-tree.

Vectors are lifted by one coordinate so that all have the same length.  Then the
largest inner product belongs to the smallest Euclidean distance, a metric in
which the triangle inequality can rule out whole nodes.

Near vectors are put into one cell, and a cell into pages of bounded size.  A
page is a tree of leaf nodes, each with a routing vector, a covering radius and
the stored distance of every entry to it.  A query visits leaves by ascending
lower bound and stops when the bound passes its k-th best distance; inside a
leaf it computes only entries whose stored distance allows a closer match.  One
page near the query gives a first k-th best score, which the search of all other
pages starts from, so they return little more than the answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm.sampling import hashed_sample
from promoscope.session import run_folder

PAGE_ROWS, LEAF_ROWS, QUERY_ROWS, MOST_CELLS = 8192, 256, 8192, 256
_NONE = np.iinfo(np.int64).min


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add the coordinate that gives every vector the squared length ``longest``."""
    own = (vectors.astype(np.float64) ** 2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - own, 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


@dataclass
class Page:
    """The leaves of one page."""

    routers: np.ndarray             # lifted routing vector of each leaf
    radii: np.ndarray
    leaves: list[tuple]             # ids, vectors and distances to the router, by that distance
    longest: float

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, longest: float) -> Page:
        lifted = _lift(vectors, longest)
        rng = np.random.default_rng(len(ids))
        routers = lifted[rng.choice(len(ids), -(-len(ids) // LEAF_ROWS), replace=False)]
        near = _distances(lifted, routers)
        leaf, leaves, radii = near.argmin(axis=1), [], []
        for i in range(len(routers)):
            members = np.flatnonzero(leaf == i)
            members = members[np.argsort(near[members, i])]
            leaves.append((ids[members], vectors[members], near[members, i]))
            radii.append(near[members[-1], i] if len(members) else -np.inf)
        return cls(routers, np.array(radii), leaves, longest)

    def search(self, own_id: int, query: np.ndarray, to_routers: np.ndarray, k: int, least: int) -> tuple:
        """Ids and scores of the k best entries that score at least ``least``."""
        length = float((query.astype(np.float64) ** 2).sum()) + self.longest
        slack = 1e-6 * (1 + np.sqrt(length))

        def reach(score: int) -> float:
            return np.inf if score == _NONE else np.sqrt(max(length - 2.0 * score, 0)) + slack

        ids, scores, radius = np.zeros(0, np.int64), np.zeros(0, np.int64), reach(least)
        bounds = to_routers - self.radii
        for i in np.argsort(bounds):
            if bounds[i] > radius:
                break
            names, vectors, stored = self.leaves[i]
            a, b = np.searchsorted(stored, [to_routers[i] - radius, to_routers[i] + radius])
            if a == b:
                continue
            found = vectors[a:b] @ query
            good = (found >= least) & (names[a:b] != own_id)
            ids, scores = np.concatenate([ids, names[a:b][good]]), np.concatenate([scores, found[good]])
            if len(ids) >= k:
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                least = max(least, int(scores[-1]))
                radius = reach(least)
        return ids, scores


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query, the ``k`` vectors with the largest inner product.

    Both tables have id (long) and vector (array of whole numbers whose products
    fit in a long).  Returns query_id, rank (from 1), id and score; ties go to
    the smaller id.  A vector never matches a query of its own id.  Rows with a
    null id or vector or a null inside it take no part; shorter vectors end in
    zeros.  Where an id repeats, its least vector counts.  With fewer than ``k``
    vectors, all are returned; without any, the result is empty.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "nearest")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)

    def clean(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"))
                .filter("id is not null and vector is not null and not exists(vector, x -> x is null)")
                .groupBy("id").agg(F.min("vector").alias("vector")))

    clean(vectors).write.parquet(f"{folder}/vectors")
    clean(queries).write.parquet(f"{folder}/queries")
    entries, asked = spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/queries")
    total, longest, width = entries.agg(F.count("*"), F.max(squares), F.max(F.size("vector"))).first()
    n_asked, asked_width = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, asked_width or 0, 1)
    longest = float(longest or 0)

    # routing vectors of the cells: a sample of bounded size
    n_cells = min(MOST_CELLS, total // PAGE_ROWS + 1)
    pivots = hashed_sample(entries, "id", n_cells).toArrow()
    pivots = _lift(_matrix(pivots.column("vector"), width), longest) if total else np.zeros((1, width + 1))

    def place(lifted: bool):
        def run(batches):
            for batch in batches:
                rows = _matrix(batch.column("vector"), width)
                points = _lift(rows, longest) if lifted else np.column_stack([rows, np.zeros(len(rows))])
                near = _distances(points, pivots) if len(rows) else np.zeros((0, len(pivots)))
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id"), "vector": batch.column("vector"),
                    "cell": pa.array(near.argmin(axis=1), pa.int32()), "away": pa.array(near.min(axis=1), pa.float64()),
                    "all_away": pa.array(list(near) if not lifted else [None] * len(rows), pa.list_(pa.float64()))})
        return run

    placed = "id long, vector array<long>, cell int, away double, all_away array<double>"
    entries.mapInArrow(place(True), placed).drop("all_away").write.parquet(f"{folder}/placed")
    entries = spark.read.parquet(f"{folder}/placed")
    cells = entries.groupBy("cell").agg(F.max("away").alias("radius"), F.expr(f"cast(count(*) div {PAGE_ROWS} + 1 as int)").alias("pages"))
    cells.write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")       # at most MOST_CELLS rows
    parts = n_asked // QUERY_ROWS + 1
    paged = entries.join(cells.select("cell", "pages"), "cell").withColumn("page", F.expr("pmod(hash(id), pages)"))
    asked = asked.mapInArrow(place(False), placed).withColumn("part", F.expr(f"pmod(hash(id), {parts})"))

    def visit(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if left.num_rows and right.num_rows:
            page = Page.build(left.column("id").to_numpy(), _matrix(left.column("vector"), width), longest)
            rows = _matrix(right.column("vector"), width)
            away = _distances(np.column_stack([rows, np.zeros(len(rows))]), page.routers)
            for own, query, near, least in zip(right.column("id").to_pylist(), rows, away,
                                               right.column("least").fill_null(_NONE).to_pylist()):
                ids, scores = page.search(own, query, near, k, least)
                found.append((np.full(len(ids), own), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), (pa.array(c, pa.int64()) for c in columns))))

    def search(requests: DataFrame) -> DataFrame:
        spread = paged.select("id", "vector", "cell", "page", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        return (spread.groupBy("cell", "page", "part").cogroup(requests.groupBy("cell", "page", "part"))
                .applyInArrow(visit, "query_id long, id long, score long"))

    # first, one page of the nearest cell sets a score that the answer can't fall below
    home = asked.join(cells, "cell").withColumn("page", F.expr("pmod(hash(id), pages)")).withColumn("least", F.lit(None).cast("long"))
    (search(home).groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
     .write.parquet(f"{folder}/least"))
    least = spark.read.parquet(f"{folder}/least").withColumnRenamed("query_id", "id")
    reach = F.sqrt(F.greatest(squares + F.lit(longest) - 2.0 * F.col("least"), F.lit(0.0))) * 1.000001 + 0.001
    wanted = (asked.drop("cell").join(least, "id", "left")
              .select("id", "vector", "part", "least", reach.alias("reach"), F.posexplode("all_away").alias("cell", "to_cell"))
              .join(cells, "cell").filter("least is null or to_cell - radius <= reach")
              .select("id", "vector", "part", "least", "cell", F.explode(F.expr("sequence(0, pages - 1)")).alias("page")))
    order = F.struct((-F.col("score")).alias("low"), "id")
    best = search(wanted).groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(order)), 1, k).alias("best"))
    return (best.select("query_id", F.posexplode("best").alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias("id"), (-F.col("b.low")).alias("score")))
