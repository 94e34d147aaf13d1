"""Near-duplicate embeddings by an exact metric range join.

On unit vectors, a cosine of at least ``threshold`` means a distance of at most
``r = sqrt(2 - 2 * threshold)``.  Pivots divide the vectors into cells: each vector
is at home with its nearest pivot.  By the triangle inequality, a vector can be
within ``r`` of another cell's inhabitants only if it lies within ``r`` of the border
between the two pivots; there it also visits the other cell.  Cells are then joined
independently of each other, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.storage import stored

#: Slack for rounding when cells are chosen; links themselves are decided exactly.
ROUNDING = 1e-6


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def cells(unit: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each vector and a table of the lower cells that it visits.

    A pair of vectors from two cells is compared in the lower one.  The distance of a
    vector to the border between pivots p and q is (|x-p|^2 - |x-q|^2) / 2|p-q|, which
    is (q.x - p.x) / |p-q| for unit vectors.
    """
    near = unit @ pivots.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    border = near[np.arange(len(unit)), home][:, None] - near
    visits = border <= (radius + ROUNDING) * apart[home] + ROUNDING
    return home, visits & (np.arange(len(pivots)) < home[:, None])


def _join_block(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the vectors of one pair of blocks: partners of each and its lowest partner.

    Only one row leaves for each linked vector, however many partners it has.
    """
    first, second = int(block["i"].iat[0]), int(block["j"].iat[0])
    rows = block[block["block"] == first]
    columns = rows if first == second else block[block["block"] == second]
    if rows.empty or columns.empty:
        return pd.DataFrame({"id": [], "partners": [], "root": []}).astype("int64")
    linked = _unit(np.stack(rows["vector"])) @ _unit(np.stack(columns["vector"])).T >= threshold
    linked &= rows["at_home"].to_numpy()[:, None] | columns["at_home"].to_numpy()[None, :]
    a, b = rows["id"].to_numpy(), columns["id"].to_numpy()
    if first == second:
        np.fill_diagonal(linked, False)
    partners = [linked @ columns["copies"].to_numpy()]
    ids = [a]
    if first != second:
        partners.append(rows["copies"].to_numpy() @ linked)
        ids.append(b)
    root, other = a.copy(), b.copy()
    top = np.iinfo(np.int64).max
    while True:  # lowest id within the block, reached over links
        lower = np.minimum(root, np.where(linked, other[None, :], top).min(axis=1))
        other_lower = np.minimum(other, np.where(linked, lower[:, None], top).min(axis=0))
        if first == second:
            lower = other_lower = np.minimum(lower, other_lower)
        if (lower == root).all() and (other_lower == other).all():
            break
        root, other = lower, other_lower
    roots = [root] if first == second else [root, other]
    found = pd.DataFrame({"id": np.concatenate(ids), "partners": np.concatenate(partners), "root": np.concatenate(roots)})
    return found[found["partners"] > 0].astype("int64")


def near_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    n_pivots: int = 16,
    block: int = 1000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(id, n_links, component_id) of every vector.

    Vectors are compared if their labels are equal and not null, by cosine in double
    precision.  Null, empty and zero vectors, and those with null or non-finite
    components, link with nothing, nor do vectors of different length or without an id.  Equal vectors are joined once, with their number.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = (
        F.col(id_col).isNotNull()
        & F.col(label_col).isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), usable.alias("usable")
    )
    good = rows.where("usable")
    distinct = stored(
        good.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct_vectors"
    )
    # A bounded number of pivots, of the same length as most vectors.
    picked = distinct.orderBy(F.xxhash64("first"), "first").limit(n_pivots).select("vector").collect()
    sizes = [len(r["vector"]) for r in picked]
    length = max(set(sizes), key=sizes.count) if sizes else 0
    pivots = _unit(np.array([r["vector"] for r in picked if len(r["vector"]) == length], dtype=float)) if picked else None
    radius = float(np.sqrt(max(2 - 2 * threshold, 0)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.asarray(v, dtype=float) for v in batch.column(1).to_pylist()]
            found: list[list[int]] = [[0]] * len(values)  # other lengths share one cell
            fits = [i for i, v in enumerate(values) if len(v) == length]
            if fits:
                home, visits = cells(_unit(np.stack([values[i] for i in fits])), pivots, radius)
                for i, own, others in zip(fits, home, visits):
                    found[i] = [int(own), *np.flatnonzero(others).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["id", "cells"]
            )

    placed = stored(distinct.select(F.col("first").alias("id"), "vector").mapInArrow(assign, "id long, cells array<int>"), "vector_cells")
    members = (
        distinct.withColumnRenamed("first", "id")
        .join(placed, "id")
        .select("id", "label", "vector", "copies", F.size("vector").alias("length"), F.posexplode("cells").alias("at", "cell"))
        .withColumn("at_home", F.col("at") == 0)
    )
    key = ["label", "length", "cell"]
    sizes = members.groupBy(*key).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    blocked = members.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # Every pair of blocks (i, j), i <= j, is one group of at most about two blocks.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (
        blocked.withColumn("other", other)
        .withColumn("i", F.least("block", "other"))
        .withColumn("j", F.greatest("block", "other"))
        .select(*key, "i", "j", "block", "id", F.col("vector").cast("array<double>").alias("vector"), "copies", "at_home")
    )
    linked = stored(
        pairs.groupBy(*key, "i", "j").applyInPandas(
            lambda rows: _join_block(rows, threshold), "id long, partners long, root long"
        ),
        "vector_links",
    )
    roots = connected_components(linked.select("id", "root")).withColumnRenamed("node", "first")
    counted = linked.groupBy(F.col("id").alias("first")).agg(F.sum("partners").alias("partners"))
    classes = (
        distinct.join(counted, "first", "left")
        .join(roots, "first", "left")
        .select(
            "label",
            "vector",
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
            F.coalesce("root", "first").alias("component_id"),
        )
    )
    joined = good.select("id", "label", "vector").join(classes, ["label", "vector"])
    alone = rows.where("usable is null or not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.select("id", "n_links", "component_id").unionByName(alone).withColumnRenamed("id", id_col)


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.98 or more; one of each component is kept."""
    found = near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), threshold=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
