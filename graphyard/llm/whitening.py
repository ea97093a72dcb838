"""Whitening of embeddings: uncorrelated components of variance one.

The centred vectors are the rows of a distributed block matrix. Its transpose times itself is the scatter
matrix, whose eigenvectors, found locally, give the whitening matrix. A second product of block
matrices projects the rows.

A block matrix product adds up everything that belongs to one block of the result in one task. The scatter
matrix is a single block, so the transposed side is laid out in strips: each strip of rows gets a block of
its own, and only these small blocks are added up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphyard.llm.order import numbered
from graphyard.session import store

BLOCK_ROWS = 1024
STRIP_BLOCKS = 16  # row blocks that one task multiplies and adds up
LEAST_VARIANCE = 1e-12  # of the total; components below it are rounding noise


@dataclass
class Whitening:
    """``rows`` has the columns of the input, and ``whitened``, an array with a value per component. The other fields
    describe the fit: number of vectors, their sums per dimension, the components as columns, their variances, the
    share of the total variance of each, and how far the covariance of the result is from the identity."""
    rows: DataFrame
    count: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix``, which must be one block wide, times itself."""
    wide, rows = matrix.numCols(), matrix.rowsPerBlock
    strips = -(-matrix.numRows() // (rows * STRIP_BLOCKS))
    apart = matrix.blocks.map(lambda b: ((b[0][0], b[0][0] // STRIP_BLOCKS), b[1]))
    apart = BlockMatrix(apart, rows, wide, matrix.numRows(), wide * strips)
    return apart.transpose().multiply(matrix).blocks.map(lambda b: b[1].toArray()).treeReduce(np.add)


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening:
    """Fit the whitening to all rows of ``vectors`` and apply it to them.

    ``vector_col`` is an array of numbers. Rows where it is NULL, empty, or holds NULL or non-finite entries are left
    out, and so are vectors of another length than most (of equally common lengths, the largest counts).
    Repeated rows count each. Components are unit vectors in the order of falling variance, at most ``components``;
    those without variance are left out, so equal vectors, or a single one, give none. Without any usable vector
    ``rows`` is empty. Whole numbers are summed exactly.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    usable = vectors.filter(finite & (F.size(vector_col) > 0))
    common = usable.groupBy(F.size(vector_col).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        nothing = np.empty(0)
        return Whitening(usable.withColumn("whitened", F.array().cast("array<double>")), 0, [], np.empty((0, 0)), nothing, nothing, 0.0)
    wide, n = common
    table = numbered(usable.filter(F.size(vector_col) == wide), [], "_index")
    sums = [s for _, s in sorted(table.select(F.posexplode(vector_col).alias("at", "x")).groupBy("at").agg(F.sum("x")).collect())]
    total = F.array(*[F.lit(s) for s in sums])
    centred = table.select("_index", F.transform(vector_col, lambda v, i: (v * F.lit(n) - total[i]).cast("double") / n).alias("x"))
    indexed = MLUtils.convertVectorColumnsFromML(centred.select("_index", array_to_vector("x").alias("x")), "x")
    matrix = IndexedRowMatrix(indexed, n, wide).toBlockMatrix(BLOCK_ROWS, wide)

    values, axes = np.linalg.eigh(scatter(matrix) / n)
    values, axes = np.maximum(values[::-1], 0), axes[:, ::-1]
    whole = values.sum()
    kept = min(components, int((values > LEAST_VARIANCE * whole).sum()))
    values, axes = values[:kept], axes[:, :kept]
    if not kept:
        return Whitening(table.drop("_index").withColumn("whitened", F.array().cast("array<double>")), n, sums, axes, values, values, 0.0)
    weights = DenseMatrix(wide, kept, (axes / np.sqrt(values)).ravel(order="F"))
    weights = BlockMatrix(spark.sparkContext.parallelize([((0, 0), weights)], 1), wide, kept, wide, kept)
    projected = matrix.multiply(weights)
    rows = store(spark.createDataFrame(projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist())),
                                       "_index long, whitened array<double>"), tag="whitened")
    error = float(np.abs(scatter(projected) / n - np.eye(kept)).max())
    return Whitening(table.join(rows, "_index").drop("_index"), n, sums, axes, values, values / whole, error)
