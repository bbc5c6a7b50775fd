"""Embeddings turned to their main directions and scaled to equal variance.

The centred vectors are a distributed matrix of dense blocks (Spark's
``BlockMatrix``). Its product with its own transpose is the covariance, small
enough for the eigenvectors to be found on the driver; a second product with
these projects all rows.

Coordinates are taken in steps of 1/1024, so means and distances from them are
whole numbers and exact at any number of rows.
"""
from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.columns import table
from topicflow.session import stage

COMPONENTS = 8
_STEPS = 1024
_SHIFT = 100_000
_BLOCK_ROWS = 1024
_PARTITION_BYTES = 64_000_000
_SCHEMA = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _finite(vector: str) -> F.Column:
    """Whether a vector has entries and all are finite numbers."""
    bound = F.lit(float("inf"))
    return (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < bound))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows``, written once, with a column ``index`` that counts them from 0."""
    place = F.monotonically_increasing_id()
    rows = stage(rows.select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("at")), "vectors")
    sizes = dict(rows.groupBy("part").count().collect())  # one row for each task that wrote
    starts = np.cumsum([0, *(sizes[part] for part in sorted(sizes))])
    starts = rows.sparkSession.createDataFrame(list(zip(sorted(sizes), starts.tolist(), strict=False)), "part long, start long")
    return rows.join(F.broadcast(starts), "part").select("*", (F.col("start") + F.col("at")).alias("index")).drop("part", "start", "at")


def _blocks(rows: DataFrame, n: int, size: int) -> BlockMatrix:
    """The matrix of ``rows`` (index, vector), in partitions that fit a task's memory."""
    partitions = n * size * 8 // _PARTITION_BYTES + 1
    if partitions > rows.rdd.getNumPartitions():
        rows = rows.repartition(partitions)
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "vector"), n, size).toBlockMatrix(_BLOCK_ROWS, size)


def _covariance(matrix: BlockMatrix, n: int) -> np.ndarray:
    """Covariance of the columns, which are centred."""
    # the method's Python form lacks the last argument, which lets each task multiply its part of the rows
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, matrix.blocks.getNumPartitions())
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray() / n


def whiten(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates, one row for each vector and component: the key,
    component, n, deviation, whitened, explained, identity_error.

    Components are numbered from 1 by falling variance; there are ``components``,
    or as many as vectors have entries. ``n`` is the number of vectors;
    ``deviation`` the squared distance of n times the vector from the sum of all,
    in steps of 1/1024 (null beyond 64 bits); ``explained`` the component's share
    of the variance; ``identity_error`` the largest entry by which the covariance
    of the results differs from the identity. A component without variance has
    null as ``whitened``.

    Vectors that are null or empty, hold null or non-finite entries, or are
    shorter than the longest are left out. Repeated rows each count and stay.
    Other columns are ignored. Without vectors the result is empty.
    """
    steps = F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * _STEPS) + _SHIFT)
    rows = vectors.where(_finite(vector)).select(F.col(key).alias("key"), steps.alias("steps"))
    rows = _numbered(rows)
    sizes = rows.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("size")).take(1)
    if not sizes:
        return vectors.sparkSession.createDataFrame([], f"key {vectors.schema[key].dataType.simpleString()}, {_SCHEMA}") \
                      .withColumnRenamed("key", key)
    size, n = sizes[0]
    if rows.where(F.size("steps") < size).take(1):
        rows = _numbered(rows.where(F.size("steps") == size).drop("index"))

    sums = dict(rows.select(F.posexplode("steps")).groupBy("pos").agg(F.sum("col")).collect())
    total = F.lit([sums[i] for i in range(size)])
    mean = F.lit([sums[i] / n for i in range(size)])
    centred = F.zip_with("steps", mean, lambda x, m: x - m)
    matrix = _blocks(rows.select("index", array_to_vector(centred).alias("vector")), n, size)

    covariance = _covariance(matrix, n)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components].clip(0), directions[:, ::-1][:, :components]
    explained = variances / (np.trace(covariance) or 1)
    varied = variances > variances[0] * 1e-12
    scaled = np.where(varied, directions / np.sqrt(np.where(varied, variances, 1)), 0)
    block = Matrices.dense(*scaled.shape, scaled.ravel("F"))
    projection = BlockMatrix(vectors.sparkSession.sparkContext.parallelize([((0, 0), block)], 1), *scaled.shape)
    projected = matrix.multiply(projection)
    error = float(np.abs(_covariance(projected, n) - np.diag(varied)).max())

    found = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    apart = F.zip_with("steps", total, lambda x, s: ((x * n) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, x: (a + x * x).cast("decimal(38,0)"))
    whitened = F.posexplode(vector_to_array("vector")).alias("at", "value")
    result = (rows.select("index", "key", deviation.try_cast("long").alias("deviation"))
              .join(found.select("index", whitened), "index"))

    def of_component(values: np.ndarray) -> F.Column:
        return F.get(F.lit([float(v) for v in values]), F.col("at"))

    return result.select(F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                         F.when(of_component(varied) > 0, F.col("value")).alias("whitened"),
                         of_component(explained).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened coordinates of every embedding."""
    return whiten(table(spark, folder, "embeddings"))
