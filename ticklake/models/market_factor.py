"""Estimate the market factor as the first principal component of all symbols' hourly returns."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.operators.correlation import collect_return_series, build_return_matrix
from ticklake.workspace import materialize

logger = logging.getLogger(__name__)

_LOADING_SCHEMA = "symbol string, return_count bigint, loading double"
_RESIDUAL_TOLERANCE = 1e-8
_MAX_PASSES = 500

# Number of return matrix cells that a task holds in dense form at a time.
_CHUNK_CELLS = 4_000_000


def compute_factor_loadings(
    returns: DataFrame, min_returns: int = 12, basis_cells: int = 2_000_000
) -> DataFrame:
    """Compute the first principal component's ``loading`` per symbol and its ``variance_share``.

    Each symbol's returns are centred and scaled to unit norm. The Gram matrix is never formed:
    subspace iteration finds the factor as an hourly time series, with one pass over the symbols per
    iteration. Tasks share only a basis of about ``basis_cells`` elements. If that is enough for one
    basis vector per hour, a single pass is exact. If no factor is dominant enough for the iteration
    to converge, the best estimate so far is used and a warning is logged.
    """
    has_variance = F.array_min("returns") < F.array_max("returns")
    series = collect_return_series(returns).filter(
        (F.size("hours") >= min_returns) & has_variance
    )
    series = materialize(series, "series")
    num_symbols = series.count()
    hours = np.sort(
        series.select(F.explode("hours")).distinct().toArrow().column(0).to_numpy()
    )
    variance, factor = (
        _compute_leading_factor(series, hours, basis_cells)
        if num_symbols
        else (1.0, hours)
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, vectors in _iter_unit_vectors(batches, hours):
            counts = chunk["hours"].value_lengths().cast(pa.int64())
            loadings = vectors @ factor / np.sqrt(variance)
            yield pa.record_batch(
                {"symbol": chunk["symbol"], "return_count": counts, "loading": loadings}
            )

    loadings = series.mapInArrow(project, _LOADING_SCHEMA)
    return loadings.withColumn("variance_share", F.lit(variance / max(num_symbols, 1)))


def _compute_leading_factor(
    series: DataFrame, hours: np.ndarray, basis_cells: int
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue and its unit eigenvector, signed so loadings sum to >= 0."""
    subspace_dim = min(len(hours), max(2, basis_cells // len(hours)))
    image = np.random.default_rng(0).standard_normal((len(hours), subspace_dim))
    for _ in range(_MAX_PASSES):
        basis, _ = np.linalg.qr(image)
        image, vector_sum = _apply_covariance(series, hours, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ image)
        variance = eigenvalues[-1]
        factor = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(image @ eigenvectors[:, -1] - variance * factor)
        if residual <= _RESIDUAL_TOLERANCE * variance:
            break
    else:
        message = "The market factor did not settle in %d passes: relative residual %g"
        logger.warning(message, _MAX_PASSES, residual / variance)
    return float(variance), factor if vector_sum @ factor >= 0 else -factor


def _apply_covariance(
    series: DataFrame, hours: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``X.T @ X @ basis`` and ``X.sum(axis=0)``; each row of X is a symbol's unit vector."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(hours), basis.shape[1] + 1))
        for _, vectors in _iter_unit_vectors(batches, hours):
            total += vectors.T @ np.column_stack(
                [vectors @ basis, np.ones(len(vectors))]
            )
        yield pa.record_batch(
            {"column": np.arange(total.shape[1]), "cells": list(total.T)}
        )

    partial_sums = series.mapInArrow(
        compute_partial_sums, "column bigint, cells array<double>"
    )
    columns = dict(
        partial_sums.groupBy("column")
        .agg(Summarizer.sum(array_to_vector("cells")))
        .collect()
    )
    total = np.column_stack([columns[index].toArray() for index in range(len(columns))])
    return total[:, :-1], total[:, -1]


def _iter_unit_vectors(
    batches: Iterator[pa.RecordBatch], hours: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of symbols with their returns centred, zero-filled and scaled to unit norm."""
    for batch in batches:
        chunk_size = max(1, _CHUNK_CELLS // len(hours))
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            matrix = build_return_matrix(chunk, hours)
            centred = np.nan_to_num(matrix - np.nanmean(matrix, axis=1, keepdims=True))
            yield chunk, centred / np.linalg.norm(centred, axis=1, keepdims=True)
