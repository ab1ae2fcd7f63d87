"""Whitening of embeddings with distributed block matrices.

Whitened vectors have uncorrelated components of equal variance.  The centred
vectors are indexed and laid out as a block matrix of MLlib.  Its transpose
times itself is the scatter matrix, a small square one whose eigenvectors are
computed in one place; the block matrix times the scaled eigenvectors projects
all vectors.  Both products are spread over the blocks of rows.

Entries are first turned into whole numbers, ``x = floor(64 c) + 1000000``, so
that sums and the distance from the mean are exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.rows import numbered
from weft.llm.storage import stored

BLOCK_ENTRIES = 1 << 20  # of 8 bytes
SCALE, SHIFT = 64, 1_000_000
OUTPUT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
          "identity_error double")


def _usable(vector: str) -> Column:
    """Whether a vector has entries, all of them finite and below 2^40."""
    c = F.col(vector).cast("array<double>")
    return F.coalesce((F.size(c) > 0) & F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float(1 << 40))), F.lit(False))


def _product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """``left * right``, with the blocks of the dimension they share dealt to
    ``splits`` tasks, whose small results are added up."""
    model = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(model, left.rowsPerBlock, right.colsPerBlock)


def _scatter(rows: BlockMatrix, splits: int) -> np.ndarray:
    return _product(rows.transpose(), rows, splits).toLocalMatrix().toArray()


def whitened(embeddings: DataFrame, components: int = 32, vector: str = "embedding") -> DataFrame:
    """Each vector's first ``components`` whitened components, one row for each:
    ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``n`` vectors take part.  ``deviation`` is the exact squared distance from the
    mean times ``n`` squared (null beyond 64 bits), ``explained`` the component's
    share of the total variance, and ``identity_error`` how far the covariance
    of all whitened vectors is from the identity at most.

    Left out are vectors that are null or empty or hold null or non-finite
    entries or some beyond 2^40, and those whose length is not the most frequent one (the smaller
    of two equally frequent).  Null and repeated ids are rows like others.  Of
    a component without variance, as with fewer vectors than dimensions,
    ``whitened`` is null.  No usable vectors give no rows.
    """
    spark = embeddings.sparkSession
    c = F.col(vector).cast("array<double>")
    whole = F.transform(c, lambda v: F.floor(v * SCALE).cast("bigint") + SHIFT)
    usable = embeddings.where(_usable(vector)).select("vec_id", whole.alias("x"))
    size = usable.groupBy(F.size("x").alias("d")).count().orderBy(F.col("count").desc(), "d").first()
    if size is None:
        return spark.createDataFrame([], OUTPUT)
    d, n = size["d"], size["count"]
    rows = stored(numbered(usable.where(F.size("x") == d), "vec_id"), "vectors")
    sums = list(rows.agg(*[F.sum(F.get("x", F.lit(i))).alias(f"s{i}") for i in range(d)]).first())
    total = F.array(*[F.lit(s).cast("decimal(38,0)") for s in sums])
    apart = F.zip_with(F.col("x"), total, lambda x, s: x * F.lit(n).cast("decimal(19,0)") - s)
    rows = rows.select("vec_id", "number", apart.alias("apart"))
    deviation = F.aggregate("apart", F.lit(0).cast("decimal(38,0)"), lambda a, v: F.try_add(a, F.try_multiply(v, v)).cast("decimal(38,0)"))
    centred = F.transform("apart", lambda v: v.cast("double") / n)

    indexed = MLUtils.convertVectorColumnsFromML(rows.select("number", array_to_vector(centred).alias("row")), "row")
    height = max(1, BLOCK_ENTRIES // d)
    parts = -(-n // height)
    matrix = IndexedRowMatrix(indexed, n, d).toBlockMatrix(height, d)
    values, vectors = np.linalg.eigh(_scatter(matrix, parts) / n)
    spread = float(values.sum())
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    lively = values > max(values[0], 0) * d * np.finfo(float).eps
    scaled = vectors[:, lively] / np.sqrt(values[lively])
    k = scaled.shape[1]
    if k:
        block = spark.sparkContext.parallelize([((0, 0), DenseMatrix(d, k, scaled.ravel(order="F")))], 1)
        projected = _product(matrix, BlockMatrix(block, d, k), 1)
        error = float(np.abs(_scatter(projected, parts) / n - np.eye(k)).max())
        by_row = projected.toIndexedRowMatrix()  # held, since its Java side goes with it
        found = callMLlibFunc("getIndexedRows", by_row._java_matrix_wrapper._java_model)
        found = found.select(F.col("index").alias("number"), vector_to_array("vector").alias("values"))
    else:
        error = 0.0
        found = rows.select("number", F.array().cast("array<double>").alias("values"))
    shares = F.array(*[F.lit(float(max(v, 0) / spread) if spread > 0 else 0.0) for v in values])
    out = rows.select("vec_id", "number", deviation.try_cast("bigint").alias("deviation")).join(found, "number")
    return out.select("vec_id", "deviation", "values", F.posexplode(shares).alias("at", "explained")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
        F.get("values", F.col("at")).alias("whitened"), "explained", F.lit(error).alias("identity_error"))
