"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

The covariance matrix is never built. Vectors are materialized once as dense blocks, and each matrix product requested by
the eigensolver (see ``footfall.llm.subspace``) takes one pass: a task centres a block ``X`` and accumulates ``X'(XQ)``.
Tasks only emit matrices the size of ``Q``, so memory and network I/O are O(dimension * components).

Edge cases:

* Vectors that are null, empty, or contain a null or non-finite element are dropped.
* The dimension is the most frequent vector length, with ties going to the larger. Vectors of other lengths are dropped.
* All remaining rows are used in the fit and transformed, regardless of id and including duplicates.
* A zero-variance direction cannot be scaled, so the number of components never exceeds the data's rank. An empty
  table or a single distinct vector yields none. Repeated eigenvalues get an arbitrary orthonormal eigenspace basis.
* Only the specified columns are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, size
from pyspark.sql.types import FloatType, IntegralType

from footfall.llm.corpus import named, python_job
from footfall.llm.subspace import leading_eigenpairs
from footfall.llm.totals import TreeSum
from footfall.runtime import evaluate_once, materialize, ship_package


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    Attributes:
        count: Number of training vectors.
        sums: Per-dimension sums of the training vectors, exact for integer input.
        components: Unit eigenvectors of the population covariance (divisor ``count``), as columns. The
            largest-magnitude element of each is positive.
        variances: Eigenvalues in descending order.
        total_variance: Trace of the covariance matrix.
        residual: Maximum ``|Cv - ev|`` across components, relative to the largest eigenvalue.
        identity_error: Maximum absolute element-wise difference between the whitened covariance and the identity.
        passes: Number of passes over the vectors during the fit.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    residual: float = 0.0
    identity_error: float = 0.0
    passes: int = 0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean from each row, integer part first to preserve precision with a large common offset."""
        integer_mean = (
            self.sums // self.count
            if self.sums.dtype == object
            else np.zeros(len(self.sums))
        )
        return (
            vectors
            - integer_mean.astype(float)
            - ((self.sums - integer_mean * self.count) / self.count).astype(float)
        )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances))


def fit_whitening(
    embeddings: DataFrame,
    components: int,
    vector_col: str = "embedding",
    oversamples: int | None = None,
    tolerance: float = 1e-13,
    min_variance_ratio: float = 1e-11,
) -> WhiteningModel:
    """Fit a whitening model with up to ``components`` principal components on all valid vectors.

    Args:
        oversamples: Extra directions iterated to speed up convergence. Defaults to ``max(components, 8)``.
        tolerance: Convergence threshold for a component's residual, relative to the largest eigenvalue.
        min_variance_ratio: Eigenvalues at or below this fraction of the largest are treated as zero.
    """
    if components < 1:
        raise ValueError("components must be positive")
    with python_job(embeddings.sparkSession):
        vectors = _filter_valid_vectors(
            embeddings.select(named(vector_col).alias("vector"))
        )
        blocks_df = materialize(
            vectors.mapInArrow(_to_blocks, "dimension int, rows long, block binary")
        )
        dimension_counts = blocks_df.groupBy("dimension").agg(
            F.sum("rows").alias("rows")
        )
        dimension, count = dimension_counts.orderBy(
            desc("rows"), desc("dimension")
        ).first() or (0, 0)
        empty_eigenpairs = np.empty((dimension, 0)), np.empty(0)
        if not count:
            return WhiteningModel(0, np.empty(0), *empty_eigenpairs)

        blocks = _VectorBlocks(blocks_df.filter(f"dimension = {dimension}"))
        mean_model = WhiteningModel(
            count, blocks.total(_column_sums), *empty_eigenpairs
        )

        def multiply_covariance(basis: np.ndarray) -> np.ndarray:
            return (
                blocks.total(
                    lambda rows: (centred := mean_model.centred(rows)).T
                    @ (centred @ basis)
                )
                / count
            )

        oversamples = max(components, 8) if oversamples is None else oversamples
        eigenpairs = leading_eigenpairs(
            multiply_covariance,
            dimension,
            min(components, dimension),
            oversamples,
            tolerance,
        )
        # Floating-point error in the mean leaves a small variance even when all vectors are identical.
        noise_floor = (
            0.0
            if mean_model.sums.dtype == object
            else np.square(tolerance * mean_model.sums / count).sum()
        )
        has_variance = eigenpairs.values > max(
            min_variance_ratio * eigenpairs.values[0], noise_floor
        )
        if not has_variance.any():
            return mean_model
        eigenvectors = eigenpairs.vectors[:, has_variance]
        signs = np.sign(
            np.take_along_axis(
                eigenvectors, np.abs(eigenvectors).argmax(axis=0, keepdims=True), axis=0
            )
        )
        model = replace(
            mean_model,
            components=eigenvectors * signs,
            variances=eigenpairs.values[has_variance],
        )
        return _add_fit_metrics(
            replace(
                model,
                residual=float(
                    eigenpairs.residuals[has_variance].max() / eigenpairs.values[0]
                ),
            ),
            blocks,
        )


def whiten(
    embeddings: DataFrame,
    model: WhiteningModel,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``vector`` and its ``whitened`` coordinates for every valid row, without a shuffle."""
    ship_package(embeddings.sparkSession.sparkContext)
    dimension, num_components = model.components.shape
    valid_df = _filter_valid_vectors(
        embeddings.select(
            named(id_col).alias("vec_id"), named(vector_col).alias("vector")
        )
    )

    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = model.apply(_to_matrix(batch["vector"], dimension)).ravel()
            yield batch.append_column(
                "whitened",
                pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * num_components, whitened
                ),
            )

    output_schema = valid_df.withColumn(
        "whitened", lit(None).cast("array<double>")
    ).schema
    return valid_df.filter(size("vector") == dimension).mapInArrow(
        whiten_batches, output_schema
    )


class _VectorBlocks:
    """Sums a per-block function over materialized vector blocks and counts the passes."""

    def __init__(self, blocks_df: DataFrame):
        self._sum = TreeSum(blocks_df.select("block"))
        self.passes = 0

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        self.passes += 1
        return self._sum(
            lambda batch: sum(
                block_fn(_unpack_block(block.as_py())) for block in batch["block"]
            )
        )


def _add_fit_metrics(model: WhiteningModel, blocks: _VectorBlocks) -> WhiteningModel:
    """Add the total variance and identity error, measured in one extra pass that applies the model."""
    num_components = len(model.variances)

    def compute_moments(rows: np.ndarray) -> np.ndarray:
        whitened = model.apply(rows)
        return np.hstack(
            [
                np.square(model.centred(rows)).sum(),
                whitened.sum(axis=0),
                (whitened.T @ whitened).ravel(),
            ]
        )

    (trace,), means, second_moments = np.split(
        blocks.total(compute_moments) / model.count, [1, 1 + num_components]
    )
    error = np.abs(
        second_moments.reshape(num_components, num_components)
        - np.outer(means, means)
        - np.eye(num_components)
    ).max()
    return replace(
        model,
        total_variance=float(trace),
        identity_error=float(error),
        passes=blocks.passes,
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Keep rows with a non-empty, all-finite ``vector``, casting its elements to ``long``, ``float`` or ``double``."""
    element_type = rows.schema["vector"].dataType.elementType
    cast_type = (
        "long"
        if isinstance(element_type, IntegralType)
        else "float" if isinstance(element_type, FloatType) else "double"
    )
    is_finite = "c IS NOT NULL" if cast_type == "long" else "abs(c) < double('inf')"
    typed_df = evaluate_once(rows, vector=col("vector").cast(f"array<{cast_type}>"))
    return typed_df.filter(f"size(vector) > 0 AND forall(vector, c -> {is_finite})")


def _to_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimension)


def _column_sums(rows: np.ndarray) -> np.ndarray:
    if rows.dtype.kind == "f":
        return rows.sum(axis=0, dtype=float)
    # Sum the high and low 32 bits separately to avoid int64 overflow, then combine them as Python integers.
    return ((rows >> 32).sum(axis=0).astype(object) << 32) + (rows & 0xFFFFFFFF).sum(
        axis=0
    ).astype(object)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(lengths):
            rows = _to_matrix(batch["vector"].filter(lengths == dimension), dimension)
            yield pa.record_batch(
                {
                    "dimension": [dimension],
                    "rows": [len(rows)],
                    "block": [_pack_block(rows)],
                }
            )


def _pack_block(rows: np.ndarray) -> bytes:
    """Serialize a block of vectors.

    Every pass reads all blocks, so integers are stored as offsets from the column minimum in the smallest dtype that
    fits (frame-of-reference encoding).
    """
    base = np.zeros(1, rows.dtype)
    if rows.dtype.kind == "i":
        base = rows.min(axis=0)
        offsets = (rows - base).view(np.uint64)
        rows = offsets.astype(np.min_scalar_type(offsets.max()))
    stream = BytesIO()
    np.save(stream, base)
    np.save(stream, rows)
    return stream.getvalue()


def _unpack_block(block: bytes) -> np.ndarray:
    stream = BytesIO(block)
    base = np.load(stream)
    return np.load(stream).astype(base.dtype) + base
