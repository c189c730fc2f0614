"""Distributed per-group logistic regression that handles heavily skewed group sizes.

MLlib fits one model per job, and ``applyInPandas`` would put a whole group into one task. Instead,
groups are packed into blocks of bounded size. Each pass sums the gradient and Hessian across blocks
and takes one Newton step per group. Single-block groups are solved locally in the first pass.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    first,
    flatten,
    get,
    lit,
    pandas_udf,
    pmod,
    struct,
    xxhash64,
)

from evenhand.cluster import materialize, register_module_by_value, get_parallelism
from evenhand.functions.memory import raise_malloc_threshold
from evenhand.functions.reshape import sum_arrays
from evenhand.models.base import ConvergenceWarning
from evenhand.operators.columns import union_by_name
from evenhand.operators.joins import join_group_summary

register_module_by_value(__name__)

_TOLERANCE = 1e-16
_LOSS_ROUNDING = 1e-12

# Next coefficients to evaluate, best coefficients so far, their mean loss, and convergence flag.
_FIT_STATE_COLUMNS = ["coefficients", "_best", "log_loss", "converged"]


def _compute_derivatives(block: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Sum weight, loss, gradient and Hessian over (label, weight, terms) rows into a flat array."""
    label = block[:, 0]
    weight = block[:, 1]
    terms = block[:, 2:]
    log_odds = terms @ coefficients
    probability = 0.5 + 0.5 * np.tanh(log_odds / 2)
    loss = weight @ (np.logaddexp(0, log_odds) - label * log_odds)
    gradient = (weight * (label - probability)) @ terms
    hessian = (terms.T * (weight * probability * (1 - probability))) @ terms
    return np.concatenate([[weight.sum(), loss], gradient, hessian.ravel()])


def _newton_step(
    coefs: np.ndarray, best_coefs: np.ndarray, best_loss: float, sums: np.ndarray
) -> tuple:
    """Return the next fit state from the sums at ``coefs``, halving the step if loss increased."""
    n_coefs = len(coefs)
    (weight, loss), gradient, hessian = np.split(sums, [2, 2 + n_coefs])
    if loss / weight > best_loss + _LOSS_ROUNDING:
        return (coefs + best_coefs) / 2, best_coefs, best_loss, False
    hessian = hessian.reshape(n_coefs, n_coefs)
    # Scale to a unit diagonal to normalize predictor scales; least squares handles collinearity.
    scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
    step = (
        np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale, 1e-13)[0]
        / scale
    )
    return (
        coefs + step,
        coefs,
        loss / weight,
        bool(gradient @ step <= _TOLERANCE * weight),
    )


def _solve(block: np.ndarray, coefs: np.ndarray, max_steps: int) -> np.ndarray:
    best_coefs, best_loss = coefs, np.inf
    for _ in range(max_steps):
        coefs, best_coefs, best_loss, converged = _newton_step(
            coefs, best_coefs, best_loss, _compute_derivatives(block, coefs)
        )
        if converged:
            return coefs
    return best_coefs


def _step_groups(fits: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        [_newton_step(*fit) for fit in fits.itertuples(index=False)],
        columns=_FIT_STATE_COLUMNS,
    )


def _newton_pass(
    blocks_df: DataFrame, group_cols: Sequence[str], max_steps: int
) -> DataFrame:
    @pandas_udf("coefficients array<double>, sums array<double>")
    def sum_blocks(
        blocks: pd.Series, initial_coefs: pd.Series, single_block_flags: pd.Series
    ) -> pd.DataFrame:
        results = []
        for values, coefficients, is_single_block in zip(
            blocks, initial_coefs, single_block_flags
        ):
            block = values.reshape(-1, len(coefficients) + 2)
            if is_single_block:
                coefficients = _solve(block, coefficients, max_steps)
            results.append((coefficients, _compute_derivatives(block, coefficients)))
        return pd.DataFrame(results, columns=["coefficients", "sums"])

    step_groups_udf = pandas_udf(
        _step_groups,
        "coefficients array<double>, _best array<double>, log_loss double, converged boolean",
    )
    state = [first(name) for name in ("_summed.coefficients", "_best", "log_loss")]
    return (
        blocks_df.withColumn("_summed", sum_blocks("_values", "coefficients", "_alone"))
        .groupBy(*group_cols)
        .agg(struct(*state, sum_arrays(col("_summed.sums"))).alias("_state"))
        .select(*group_cols, step_groups_udf("_state").alias("_fit"))
        .select(*group_cols, "_fit.*")
    )


def fit_logit_by_group(
    df: DataFrame,
    by: Sequence[str],
    terms: Sequence[str],
    size: str = "n_records",
    label: str = "outcome",
    weight: str = "weight",
    key: str = "record_id",
    block_rows: int = 20_000,
    max_steps: int = 50,
) -> DataFrame:
    """Fit each group, returning its ``coefficients`` struct, ``log_loss`` and ``converged`` flag.

    ``size`` names the column holding each group's row count. Fits that have not converged after
    ``max_steps`` passes return their best coefficients so far and emit a ConvergenceWarning.
    """
    group_cols = [*by, size]
    n_blocks = ceil(col(size) / block_rows)
    values = array(label, weight, lit(1), *terms).cast("array<double>")
    blocks_df = materialize(
        df.select(
            *group_cols,
            pmod(xxhash64(key), n_blocks).alias("_block"),
            values.alias("_row"),
        )
        .repartition(get_parallelism(df.sparkSession), *by, "_block")
        .groupBy(*group_cols, "_block")
        .agg(flatten(collect_list("_row")).alias("_values"))
        .withColumn("_alone", n_blocks == 1)
    )
    zeros = array_repeat(lit(0.0), len(terms) + 1)
    initial_state = {"coefficients": zeros, "_best": zeros, "log_loss": lit(np.inf)}
    active_df = blocks_df.withColumns(initial_state)
    converged_dfs = []
    for _ in range(max_steps):
        fits_df = materialize(_newton_pass(active_df, group_cols, max_steps))
        converged_dfs.append(fits_df.where("converged"))
        unconverged_df = fits_df.where("NOT converged")
        if unconverged_df.isEmpty():
            break
        active_df = join_group_summary(
            blocks_df.drop(size), unconverged_df, by, size, ["_block"]
        )
    else:
        warnings.warn(
            ConvergenceWarning(unconverged_df.count(), max_steps), stacklevel=2
        )
    coef_cols = [
        get("coefficients", i).alias(name)
        for i, name in enumerate(["intercept", *terms])
    ]
    all_fits_df = union_by_name(
        [*converged_dfs, unconverged_df.withColumn("coefficients", col("_best"))]
    )
    return all_fits_df.withColumn("coefficients", struct(*coef_cols)).drop("_best")


def fit_logits_together(
    df: DataFrame, col_indices: Sequence[Sequence[int]], max_steps: Sequence[int]
) -> list[np.ndarray]:
    """Fit several logistic regressions in shared passes over ``df`` and return their coefficients.

    All columns must be doubles. ``col_indices`` lists each fit's label, weight and term columns.
    A fit that exhausts its ``max_steps`` returns its current coefficients and emits a
    ConvergenceWarning.
    """
    n_cols = len(df.columns)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([column.to_numpy() for column in batch.columns])
            yield pa.record_batch({"values": [values.tobytes()]})

    def compute_block_sums(
        packed_blocks: Iterator[bytes],
    ) -> Iterator[list[np.ndarray]]:
        raise_malloc_threshold()
        for values in packed_blocks:
            block = np.frombuffer(values).reshape(n_cols, -1)
            yield [
                _compute_derivatives(block[list(col_indices[i])].T, fits[i][0])
                for i in active
            ]

    initial_coefs = [np.zeros(len(indices) - 2) for indices in col_indices]
    fits = [(coefs, coefs, np.inf, False) for coefs in initial_coefs]
    coalesced_df = df.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    blocks_rdd = coalesced_df.mapInArrow(pack_batches, "values binary").rdd.map(
        lambda row: row[0]
    )
    blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for step in range(max(max_steps, default=0)):
            active = [
                i for i, fit in enumerate(fits) if not fit[-1] and step < max_steps[i]
            ]
            if not active:
                break
            totals = blocks_rdd.mapPartitions(compute_block_sums).reduce(
                lambda *pair: list(map(np.add, *pair))
            )
            for i, sums in zip(active, totals):
                fits[i] = _newton_step(*fits[i][:-1], sums)
    finally:
        blocks_rdd.unpersist()
    for (*_, converged), step_limit in zip(fits, max_steps):
        if not converged:
            warnings.warn(ConvergenceWarning(1, step_limit), stacklevel=2)
    return [coefs for coefs, *_ in fits]
