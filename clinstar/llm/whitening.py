"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are rounded down to multiples of 1/256 and kept as whole numbers, so
sums are exact whatever the order.  The statistics come from the distinct
vectors: copies don't weigh more.

Centred rows are numbered and laid out as the blocks of a distributed
matrix.  Its transpose times itself is the scatter matrix, which is as wide
as a vector is long and fits on the driver.  Its eigenvectors, divided by
the root of their eigenvalues, form the whitening matrix, and another
distributed product projects all rows.

Matrices are built in slabs of bounded size: a product with a single column
of blocks runs in few tasks, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinstar.sources.scratch import stored

STEPS = 256
SLAB_BYTES = 1 << 30
_BLOCK_ROWS = 1024
_PRODUCT_BLOCKS = 32
_TASK_BYTES = 128 << 20
_POSITION_BITS = 33
#: Share of the total variance below which a component is rounding noise.
_LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors say: their number, sums, and components by falling variance."""

    n: int
    sums: list[int]
    matrix: np.ndarray
    explained: list[float]
    identity_error: float

    @property
    def means(self) -> list[float]:
        return [s / self.n for s in self.sums]


def whole_vectors(rows: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """``rows`` with the LONG array ``x``, without rows whose vector isn't finite throughout.

    Vectors of another length than most are left out too (of equally common
    lengths the greater one stays).
    """
    v = F.col(vector_column)
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    usable = rows.where(v.isNotNull() & finite & (F.size(v) > 0))
    lengths = usable.groupBy(F.size(v).alias("length")).count()
    common = lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
    return usable.where(F.size(v) == F.lit(common)).withColumn(
        "x", F.transform(v, lambda c: F.floor(c.cast("double") * STEPS)))


def _numbered(rows: DataFrame, purpose: str) -> DataFrame:
    return stored(rows.withColumn("_tag", F.monotonically_increasing_id()), purpose)


def _slabs(numbered: DataFrame, means: list[float], slab_bytes: int) -> Iterator[tuple[DataFrame, BlockMatrix]]:
    """The centred rows as block matrices, each with the (``_tag``, ``_row``) of its rows."""
    part = F.shiftright("_tag", _POSITION_BITS)
    # One row per task that wrote the table.
    sizes = numbered.groupBy(part.alias("part")).count().orderBy("part").collect()
    most, slab, rows = max(1, slab_bytes // (8 * len(means))), [], 0
    for number, size in enumerate(sizes):
        slab.append((size["part"], rows))
        rows += size["count"]
        if number + 1 == len(sizes) or rows + sizes[number + 1]["count"] > most:
            yield _slab(numbered, means, slab, rows)
            slab, rows = [], 0


def _slab(numbered: DataFrame, means: list[float], firsts: list[tuple[int, int]],
          rows: int) -> tuple[DataFrame, BlockMatrix]:
    spark = numbered.sparkSession
    first = F.broadcast(spark.createDataFrame(firsts, "_part long, _first long"))
    position = F.col("_tag").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    own = (numbered.where(F.col("_tag").between(firsts[0][0] << _POSITION_BITS,
                                                ((firsts[-1][0] + 1) << _POSITION_BITS) - 1))
           .withColumn("_part", F.shiftright("_tag", _POSITION_BITS)).join(first, "_part")
           .withColumn("_row", F.col("_first") + position))
    centred = F.zip_with("x", F.lit(means), lambda x, mean: x - mean)
    vectors = MLUtils.convertVectorColumnsFromML(
        own.select("_row", array_to_vector(centred).alias("vector")), "vector")
    matrix = IndexedRowMatrix(vectors, rows, len(means)).toBlockMatrix(_BLOCK_ROWS, len(means))
    return own.select("_tag", "_row"), matrix


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself, on the driver: columns by columns."""
    turned = matrix.transpose()
    splits = -(-matrix.numRows() // (_PRODUCT_BLOCKS * _BLOCK_ROWS))
    # The interface of Python lacks the number of tasks that share the sum.
    product = turned._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _times(matrix: BlockMatrix, right: np.ndarray, spark) -> BlockMatrix:
    block = Matrices.dense(*right.shape, right.ravel(order="F"))
    # The product has about the root of this number of tasks.
    slices = (-(-8 * matrix.numRows() * len(right) // _TASK_BYTES)) ** 2
    blocks = spark.sparkContext.parallelize([((0, 0), block)], slices)
    return matrix.multiply(BlockMatrix(blocks, *right.shape))


def fit(vectors: DataFrame, components: int | None = None,
        slab_bytes: int = SLAB_BYTES) -> Whitening | None:
    """Learn from the distinct ``x`` of ``whole_vectors``; None if there are none.

    Keeps the first ``components`` (default: all) whose variance isn't zero.
    """
    distinct = _numbered(vectors.select("x").distinct(), "distinct-vectors")
    sums = (distinct.select(F.posexplode("x")).groupBy("pos")
            .agg(F.sum("col").alias("sum"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect())
    if not sums:
        return None
    n, totals = sums[0]["n"], [row["sum"] for row in sums]
    means = [s / n for s in totals]
    covariance = sum(_scatter(matrix) for _, matrix in _slabs(distinct, means, slab_bytes)) / n
    variances, vectors_of = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    kept = [i for i in np.argsort(-variances, kind="stable")
            if variances[i] > _LEAST_SHARE * trace][:components]
    matrix = vectors_of[:, kept] / np.sqrt(variances[kept])
    error = 0.0
    if kept:
        spread = sum(_scatter(_times(slab, matrix, vectors.sparkSession))
                     for _, slab in _slabs(distinct, means, slab_bytes)) / n
        error = float(np.abs(spread - np.eye(len(kept))).max())
    return Whitening(n, totals, matrix, [float(variances[i]) / trace for i in kept], error)


def whiten(vectors: DataFrame, model: Whitening, slab_bytes: int = SLAB_BYTES) -> DataFrame:
    """``vectors`` with the array ``whitened``: their place along each component of ``model``.

    Repeated rows and rows that share or lack an id are kept apart.
    """
    spark = vectors.sparkSession
    numbered = _numbered(vectors, "vectors")
    parts = []
    if model.matrix.shape[1]:
        for rows, matrix in _slabs(numbered, model.means, slab_bytes):
            product = _times(matrix, model.matrix, spark).toIndexedRowMatrix()
            found = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
            parts.append(rows.join(found.select(F.col("index").alias("_row"),
                                                vector_to_array("vector").alias("whitened")), "_row")
                         .drop("_row"))
    if not parts:
        return vectors.withColumn("whitened", F.array().cast("array<double>"))
    placed = parts[0]
    for part in parts[1:]:
        placed = placed.unionByName(part)
    return numbered.join(placed, "_tag").drop("_tag")


def deviation(model: Whitening) -> Column:
    """Squared distance of ``x`` from the mean, times n squared: exact, null above a LONG."""
    apart = F.zip_with("x", F.lit(model.sums), lambda x, s: F.try_subtract(
        F.try_multiply(x, F.lit(model.n).cast("long")), s.cast("long")))
    return F.aggregate(apart, F.lit(0).cast("long"),
                       lambda total, d: F.try_add(total, F.try_multiply(d, d)))
