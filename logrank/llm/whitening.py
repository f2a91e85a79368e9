"""Whitening of embeddings: uncorrelated components of variance one.

The covariance is summed up where the vectors are. Only its square matrix, whose
size depends on the vectors' length alone, comes to the driver, where its leading
eigenvectors are found. They go back to the tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from logrank.llm.eigen import leading_eigenpairs
from logrank.llm.vectors import batches_of, matrix

COMPONENTS = 32
AT_ONCE = 4_096  # vectors

# Variances below this share of the largest one are rounding errors of zero.
NO_VARIANCE = 1e-12


@dataclass
class Covariance:
    """``count`` vectors, their ``sums`` by dimension and their covariance ``matrix``."""

    count: int
    sums: list
    matrix: np.ndarray


@dataclass
class Whitening:
    fitted: Covariance
    variances: np.ndarray  # of the components, falling
    components: np.ndarray  # unit vectors, one column each

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.variances / np.trace(self.fitted.matrix)


def covariance(rows: DataFrame, vector_col: str) -> Covariance:
    """The covariance of a column of vectors of one length, without nulls; the divisor is
    their number. Vectors are centred before they are multiplied."""
    vector = F.col(vector_col)
    count, size = rows.agg(F.count(vector), F.coalesce(F.max(F.size(vector)), F.lit(0))).first()
    if not count:
        return Covariance(0, [], np.zeros((0, 0)))
    sums = list(rows.agg(*[F.sum(vector[k]).alias(f"s{k}") for k in range(size)]).first())
    mean = np.array([s / count for s in sums])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches_of(AT_ONCE, batches):
            centred = matrix(batch["vector"]) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"line": pa.array(range(size), pa.int32()),
                                          "products": pa.array(list(total))})

    products = rows.select(vector.alias("vector")).mapInArrow(
        multiply, "line int, products array<double>")
    lines = products.groupBy("line").agg(*[F.sum(F.col("products")[k]).alias(f"p{k}")
                                           for k in range(size)]).orderBy("line").collect()
    return Covariance(count, sums, np.array([line[1:] for line in lines]) / count)


def fit_whitening(rows: DataFrame, vector_col: str, components: int = COMPONENTS) -> Whitening:
    """Learns up to ``components`` leading components from all vectors of a column.

    Directions without variance give no component, so a table with few different
    vectors has fewer, and an empty one has none.
    """
    fitted = covariance(rows, vector_col)
    if not fitted.count:
        return Whitening(fitted, np.zeros(0), np.zeros((0, 0)))
    variances, vectors = leading_eigenpairs(fitted.matrix, components)
    real = (variances > 0) & (variances > NO_VARIANCE * variances[0])
    return Whitening(fitted, variances[real], vectors[:, real])


def whiten(rows: DataFrame, vector_col: str, model: Whitening,
           out_col: str = "whitened") -> DataFrame:
    """``rows`` with each vector's values on the components, as an array of doubles.

    Vectors must be of the length that the model was fitted to, and not null.
    """
    if not len(model.variances):
        return rows.withColumn(out_col, F.array().cast("array<double>"))
    mean = np.array([s / model.fitted.count for s in model.fitted.sums])
    scaled = model.components / np.sqrt(model.variances)
    kept = [f for f in rows.schema.fields if f.name != out_col]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(AT_ONCE, batches):
            values = (matrix(batch[vector_col]) - mean) @ scaled
            flat = pa.ListArray.from_arrays(
                pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()),
                pa.array(values.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*[batch[f.name] for f in kept], flat],
                                             [*[f.name for f in kept], out_col])

    return rows.mapInArrow(project, StructType([*kept, StructField(out_col, ArrayType(DoubleType()))]))
