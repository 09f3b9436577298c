"""Link near-duplicate embeddings by quantised tile products.

Vectors are dealt into tiles and every pair of tiles is one product of 8-bit
codes. Each vector's rounding error is known, which bounds how far a product
can be from the true cosine. Vectors whose largest product is too small by more
than that link with nothing in the other tile. For the others, most pairs are
settled by the bound alone, and only those that it leaves open are computed in
double precision. A tile pair reports sums and groups per vector, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.components import connected_components
from ridelens.session import ensure_checkpoint_folder
from ridelens.sources.tables import read_table

TILE = 4096
STRIP = 512
MIN_COSINE = 0.9
ROUNDING = 1e-9  # of sums in double precision


class Tile:
    """Unit vectors with their 8-bit codes, the codes' step, and the length of what the codes miss."""

    def __init__(self, vectors: np.ndarray):
        # Dividing by the largest part first keeps very large and very small vectors exact.
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        self.units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.step = np.abs(self.units).max(axis=1) / 127
        codes = np.rint(self.units / self.step[:, None]).astype(np.int8)
        self.missing = np.linalg.norm(self.units - codes * self.step[:, None], axis=1)
        # Sums of products of codes are whole numbers, exact in this type.
        self.codes = codes.astype(np.float32 if codes.shape[1] < (1 << 24) // 127**2 else np.float64)
        self.scaled = self.codes * self.step[:, None].astype(self.codes.dtype)


def may_link(a: Tile, rows: slice, b: Tile, min_cosine: float) -> np.ndarray:
    """Places of those ``rows`` of ``a`` whose largest product with another vector of ``b`` leaves room for a link."""
    products = a.codes[rows] @ b.scaled.T
    if a is b:
        np.fill_diagonal(products[:, rows.start :], -np.inf)
    largest = products.max(axis=1) * a.step[rows]
    missing = b.missing.max()
    rounding = ROUNDING + len(b.scaled.T) * 2.0**-21  # scaled codes are no whole numbers, so their sums are rounded
    error = a.missing[rows] * (1 + missing) + missing + rounding
    return rows.start + np.flatnonzero(largest + error >= min_cosine)


def links(a: Tile, b: Tile, min_cosine: float) -> np.ndarray:
    """Which vectors of ``a`` and ``b`` have at least ``min_cosine``. In one tile, a vector's link with itself may be left out."""
    out = np.zeros((len(a.codes), len(b.codes)), bool)
    for low in range(0, len(a.codes), STRIP):
        rows = may_link(a, slice(low, low + STRIP), b, min_cosine)
        near = (a.codes[rows] @ b.codes.T) * a.step[rows, None] * b.step
        error = a.missing[rows, None] * (1 + b.missing) + b.missing + ROUNDING
        out[rows] = near - error >= min_cosine
        i, j = np.nonzero((near + error >= min_cosine) & ~out[rows])
        for part in range(0, len(i), 1 << 16):
            at, to = rows[i[part : part + (1 << 16)]], j[part : part + (1 << 16)]
            out[at, to] = np.einsum("ij,ij->i", a.units[at], b.units[to]) >= min_cosine
    return out


def lowest_reachable(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column of a link matrix leads to."""
    none = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.array([left[column].min(initial=none) for column in linked.T]))
        new_left = np.minimum(left, np.array([new_right[row].min(initial=none) for row in linked]))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def compare_tiles(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """For each vector of two tiles (or one) with links: how many vectors it links to, and the smallest id reached."""
    tiles = [part for _, part in rows.groupby("tile")]
    ids, copies = ([part[c].to_numpy(np.int64) for part in tiles] for c in ("vec_id", "copies"))
    made = [Tile(np.array(part["embedding"].tolist(), np.float64)) for part in tiles]
    linked = links(made[0], made[-1], min_cosine)
    alone = len(tiles) == 1
    if alone:
        if rows["first"].iloc[0] != rows["second"].iloc[0]:
            return pd.DataFrame({"vec_id": ids[0][:0], "found": ids[0][:0], "low": ids[0][:0]})
        linked |= linked.T
        np.fill_diagonal(linked, False)
    i, j = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked = linked[np.ix_(i, j)]
    low = lowest_reachable(linked, ids[0][i], ids[-1][j])
    out = [pd.DataFrame({"vec_id": ids[0][i], "found": linked @ copies[-1][j], "low": low[0]})]
    if not alone:
        out.append(pd.DataFrame({"vec_id": ids[-1][j], "found": linked.T @ copies[0][i], "low": low[1]}))
    return pd.concat(out, ignore_index=True)


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tile: int = TILE) -> DataFrame:
    """For every vector, how many others have at least ``min_cosine`` with it, and its group.

    All vectors of one length are compared with each other, equal ones as one.
    Null, empty and zero vectors and those with null or non-finite parts link
    with nothing, nor do vectors of different lengths. Returns vec_id, n_links,
    component_id (the smallest vec_id that links lead to) and kept (it is the
    smallest). vec_id is a whole number and unique. The work grows with the
    square of the number of different vectors, as every pair is settled.
    """
    parts = F.col("embedding")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    # Adding 0 turns -0 into 0, so that equal vectors have equal bytes.
    good = vectors.filter(sound).select("vec_id", F.transform(parts, lambda x: x + F.lit(0).cast("float")).alias("embedding"))
    distinct = good.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    n_tiles = max(1, -(-distinct.count() // tile))
    dealt = distinct.select(
        F.col("first_id").alias("vec_id"), "embedding", "copies", F.size("embedding").alias("width"),
        F.pmod(F.xxhash64("first_id"), F.lit(n_tiles)).alias("tile"),
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
    found = (
        dealt.withColumns({"first": F.least("tile", "other"), "second": F.greatest("tile", "other")})
        .groupBy("width", "first", "second")
        .applyInPandas(lambda rows: compare_tiles(rows, min_cosine), "vec_id long, found long, low long")
        .checkpoint()
    )
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    classes = (
        distinct.join(found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("found").alias("found")), "first_id", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("embedding", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "first_id").alias("component_id"))
    )
    linked = good.join(classes, "embedding").select("vec_id", "n_links", "component_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding."""
    ensure_checkpoint_folder(spark)
    return link_vectors(read_table(spark, folder, "embeddings"))
