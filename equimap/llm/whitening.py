"""Whitening of embeddings: uncorrelated components of unit variance.

The centred vectors are the rows of a distributed block matrix. Its transpose
times itself gives the scatter matrix, whose eigenvectors are found on the
driver, since it has only as many rows as a vector has entries. A second
product with the whitening matrix projects every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import Scratch

COMPONENTS = 32
BLOCK_ENTRIES = 1 << 20  # 8 MB a block
NO_VARIANCE = 1e-13      # of the largest eigenvalue; below it a component is rounding error


@dataclass
class Whitening:
    """What was fitted on ``n`` vectors: entry sums, eigenvalues in falling order, and the matrix that whitens."""

    n: int
    sums: list[float]
    variances: np.ndarray
    total_variance: float
    matrix: np.ndarray


def is_usable(vector: Column) -> Column:
    """Whether the vector is there and all its entries are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def scatter(rows: BlockMatrix, parts: int) -> np.ndarray:
    """``rows`` transposed times ``rows``, added up in ``parts`` tasks instead of one."""
    turned, size = rows.transpose(), rows.numCols()
    product = turned._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, size, size).toLocalMatrix().toArray()


def usable_vectors(vectors: DataFrame, scratch: Scratch) -> DataFrame:
    """``vec_id``, ``vector`` and a gapless ``row`` number from 0, written once so that numbers stay with their rows."""
    usable = vectors.select("vec_id", F.col("vector").cast("array<double>")).where(is_usable(F.col("vector")))
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n"))
    common = sizes.first()
    placed = scratch.land(usable.where(F.size("vector") == (common["n"] if common else 0)).withColumn(
        "at", F.monotonically_increasing_id()), "vectors").withColumn("part", F.shiftright("at", 33))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))  # one row per written partition
    return placed.join(F.broadcast(before), "part").select(
        "vec_id", "vector", (F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).alias("row"))


def fit_and_whiten(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening, float]:
    """Whitened rows, the fit, and how far the whitened covariance is from the identity at most.

    ``vectors`` has ``vec_id`` and ``vector``. The rows hold both and
    ``whitened``, the projections on up to ``components`` components. Rows
    with a null vector, or one with null or non-finite entries, are left out;
    so are those of another length than most. Components without variance
    cannot be whitened: of equal vectors, or of a single one, none is left.
    Repeated rows and null ids count like any others.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    rows = usable_vectors(vectors, scratch)
    n = rows.count()
    sums = {r[0]: r[1] for r in rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect()}
    sums = [sums[k] for k in range(len(sums))]
    if not sums:
        return rows.select("vec_id", "vector", F.col("vector").alias("whitened")).limit(0), Whitening(
            0, [], np.zeros(0), 0.0, np.zeros((0, 0))), 0.0

    means = F.array(*[F.lit(s / n) for s in sums])
    centred = rows.select(F.col("row").alias("index"), array_to_vector(
        F.zip_with("vector", means, lambda x, m: x - m)).alias("vector"))
    per_block = max(1, BLOCK_ENTRIES // len(sums))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, len(sums)).toBlockMatrix(
        per_block, len(sums))
    parts = 1 + n // (4 * per_block)
    covariance = scatter(blocks, parts) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    kept = [k for k in np.argsort(-values)[:components] if values[k] > NO_VARIANCE * values.max()]
    fit = Whitening(n, sums, values[kept], float(np.trace(covariance)), directions[:, kept] / np.sqrt(values[kept]))
    if not kept:
        return rows.select("vec_id", "vector", F.array().cast("array<double>").alias("whitened")), fit, 0.0

    whitening = vectors.sparkSession.sparkContext.parallelize(
        [((0, 0), DenseMatrix(len(sums), len(kept), fit.matrix.ravel(order="F")))], 1)
    projected = blocks.multiply(BlockMatrix(whitening, len(sums), len(kept), len(sums), len(kept)))
    error = float(np.abs(scatter(projected, parts) / n - np.eye(len(kept))).max())
    indexed = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened = indexed.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))
    return rows.join(whitened, "row").drop("row"), fit, error
