"""Removal effects in a first-order Markov chain of customer journeys.

Let ``M`` be the diagonal matrix of state entry counts minus the matrix of transition counts.
Because the chain is fitted to complete journeys, it reproduces their totals. So
``1 / inv(M)[f, f]`` journeys ever reach state f, each then converts with probability
``(inv(M) @ wins)[f]``, and those are the conversions (``wins``) lost when f is removed.

The linear systems are solved for blocks of states, by a restarted minimum-residual block Krylov
method. Transitions stay in a partitioned table, and each product with ``M`` is a join and a sum.
A block's task holds a bounded number of values per state, regardless of the number of transitions.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally.operators.shaping import union_by_name
from mailtally.operators.skew import salted_join
from mailtally.storage.scratch import ScratchSpace, checkpointed

BLOCK_STATES = 64
# Blocks are solved in batches to limit the size of the table written per iteration.
BLOCKS_AT_ONCE = 64

_TOLERANCE = 1e-14
_DIRECTIONS_KEPT = 512
_DIRECTIONS_CARRIED = 256
_ROUNDING = 1e-12

_RESULT_COLUMNS = ("state", "entries", "removal_effect")
_STATE_COLUMNS = ["block", "state", "entries", "wins", "scale"]
_VECTOR_COLUMNS = ["solutions", "residuals", "directions", "images", "trials"]
_PASS_SCHEMA = (
    "block int, state string, entries long, wins long, scale double, removal_effect double, "
    + ", ".join(f"{name} array<double>" for name in _VECTOR_COLUMNS)
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _orthonormalize_residuals(
    residuals: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Orthonormalise the residuals against ``directions``, which must already be orthonormal."""
    trials = residuals / np.linalg.norm(residuals, axis=0)
    # The second pass reorthogonalises to remove rounding error left by the first.
    for _ in range(2):
        orthogonal = trials - directions @ (directions.T @ trials)
        basis, singular_values, _ = np.linalg.svd(orthogonal, full_matrices=False)
        trials = basis[:, singular_values > _ROUNDING]
    return trials


def _restart_basis(
    directions: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the basis and its images under ``M`` to the subspace with the smallest singular values.

    This subspace corresponds to cycles that journeys rarely exit, and would be slowest to rebuild.
    """
    coefficients = (
        np.linalg.svd(images, full_matrices=False).Vh[::-1][:_DIRECTIONS_CARRIED].T
    )
    return directions @ coefficients, images @ coefficients


def _run_solver_step(block: pa.Table) -> pa.Table:
    """Update a block's solutions and choose the next search directions (``trials``).

    There is one system per state in the block, plus a final one for conversions. Once all converge,
    only the block's own states are returned, with their removal effects. The method converges
    because ``M`` is diagonally dominant by both rows and columns.
    """
    block = block.sort_by("state")
    conversions = block["wins"].to_numpy()
    scale = block["scale"].to_numpy()
    solutions, residuals, directions, images = (
        _to_matrix(block[name]) for name in _VECTOR_COLUMNS[:-1]
    )
    state_indices = np.arange(len(block))
    block_rows = state_indices[
        state_indices // BLOCK_STATES == block["block"][0].as_py()
    ]
    rhs = scale[:, None] * np.column_stack(
        [state_indices[:, None] == block_rows, conversions]
    )

    previous_norms = np.full(rhs.shape[1], np.inf)
    if solutions.size:
        previous_norms = np.linalg.norm(residuals, axis=0)
        q, r = np.linalg.qr(images)
        # Iterative refinement: the second update corrects the rounding error of the first.
        for _ in range(2):
            step_sizes = np.linalg.solve(r, q.T @ residuals)
            solutions = solutions + directions @ step_sizes
            residuals = residuals - images @ step_sizes
    else:
        solutions, residuals = np.zeros_like(rhs), rhs

    residual_norms = np.linalg.norm(residuals, axis=0)
    unconverged = residual_norms > _TOLERANCE * np.linalg.norm(rhs, axis=0)
    if unconverged.any():
        if (residual_norms >= previous_norms)[unconverged].all():
            raise ArithmeticError(
                f"the solver's residuals stopped falling at {residual_norms.max():.3g}"
            )
        trials = _orthonormalize_residuals(residuals[:, unconverged], directions)
        if trials.shape[1] > _DIRECTIONS_KEPT - directions.shape[1]:
            directions, images = _restart_basis(directions, images)
            trials = _orthonormalize_residuals(residuals[:, unconverged], directions)
        if not 0 < trials.shape[1] <= _DIRECTIONS_KEPT - directions.shape[1]:
            directions = directions[:, :0]
            images = images[:, :0]
            trials = _orthonormalize_residuals(residuals[:, unconverged], directions)
        effects = pa.nulls(len(block), pa.float64())
        vectors = [solutions, residuals, directions, images, trials]
    else:
        lost_conversions = solutions[block_rows, -1] / solutions[block_rows].diagonal()
        block, effects = block.take(block_rows), np.clip(
            lost_conversions / max(conversions.sum(), 1), 0.0, 1.0
        )
        vectors = [np.empty((len(block_rows), 0))] * len(_VECTOR_COLUMNS)
    columns = [
        *block.select(_STATE_COLUMNS).columns,
        effects,
        *map(_to_list_array, vectors),
    ]
    return pa.table(columns, [*_STATE_COLUMNS, "removal_effect", *_VECTOR_COLUMNS])


def _aggregate_states(steps: DataFrame) -> DataFrame:
    """Compute each state's ``entries``, conversions (``wins``) and ``scale`` factor."""

    def sum_or_zero(name: str) -> Column:
        return F.zeroifnull(F.sum(name)).alias(name)

    entries = steps.filter("target IS NOT NULL").selectExpr(
        "target AS state",
        "steps AS entries",
        "IF(source <=> target, 0, steps) AS diagonal",
    )
    conversions = steps.filter("target IS NULL").selectExpr(
        "source AS state", "steps AS wins"
    )
    # Symmetric diagonal (Jacobi) preconditioning balances high- and low-traffic states.
    scale = F.pow(F.sum("diagonal"), -0.5).alias("scale")
    return (
        union_by_name([entries, conversions])
        .groupBy("state")
        .agg(sum_or_zero("entries"), sum_or_zero("wins"), scale)
    )


def _build_transitions(steps: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the scaled ``weight`` of each transition, excluding self-loops."""
    transitions = steps.filter("source != target").selectExpr(
        "source", "target", "steps AS weight"
    )
    scaled = transitions
    for join_key in ("source", "target"):
        scales = states.selectExpr(f"state AS {join_key}", "scale")
        scaled = salted_join(scaled, scales, [join_key], census=transitions)
        scaled = scaled.selectExpr("source", "target", "weight * scale AS weight")
    return scaled


def _expand_basis(blocks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Append the trial vectors to ``directions``, and their products with ``M`` to ``images``."""
    trials = blocks.selectExpr("block", "state AS target", "trials")
    weighted_sums = (
        F.expr(f"sum(weight * get(trials, {index}))")
        for index in range(BLOCK_STATES + 1)
    )
    off_diagonal_products = (
        salted_join(transitions, trials, ["target"])
        .groupBy("block", F.col("source").alias("state"))
        .agg(F.array(*weighted_sums).alias("onward"))
    )
    images = F.transform(
        "trials", lambda value, index: value - F.zeroifnull(F.get("onward", index))
    )
    return blocks.join(off_diagonal_products, ["block", "state"], "left").withColumns(
        {
            "directions": F.concat("directions", "trials"),
            "images": F.concat("images", images),
        }
    )


def _compute_block_effects(
    states: DataFrame, transitions: DataFrame, block_ids: range
) -> DataFrame:
    """Compute the removal effects of the states in the given blocks."""
    block = F.explode(F.lit(list(block_ids)).cast("array<int>")).alias("block")
    empty_vectors = dict.fromkeys(_VECTOR_COLUMNS, F.array().cast("array<double>"))
    unconverged = F.col("removal_effect").isNull()

    def run_iteration(blocks: DataFrame) -> DataFrame:
        by_block = blocks.select(*_STATE_COLUMNS, *_VECTOR_COLUMNS[:-1]).groupBy(
            "block"
        )
        return by_block.applyInArrow(_run_solver_step, _PASS_SCHEMA)

    with ScratchSpace() as scratch:
        blocks = scratch.write(
            run_iteration(states.select("*", block).withColumns(empty_vectors))
        )
        while not blocks.filter(unconverged).isEmpty():
            updated = run_iteration(
                _expand_basis(blocks.filter(unconverged), transitions)
            )
            previous, blocks = blocks, scratch.write(
                updated.unionByName(blocks.filter(~unconverged))
            )
            scratch.release(previous)
        return checkpointed(blocks.select(*_RESULT_COLUMNS))


def removal_effects(steps: DataFrame) -> DataFrame:
    """Return each ``state``'s ``entries`` and ``removal_effect`` (share of conversions lost without it).

    ``steps`` holds transition counts from ``source`` to ``target``. A null source is the start of a
    journey and a null target is a conversion. An entry with no subsequent transition is a drop-off.
    """
    with ScratchSpace() as scratch:
        states = scratch.write(_aggregate_states(steps))
        transitions = scratch.write(_build_transitions(steps, states))
        blocks = range(max(math.ceil(states.count() / BLOCK_STATES), 1))
        batches = (
            blocks[start : start + BLOCKS_AT_ONCE] for start in blocks[::BLOCKS_AT_ONCE]
        )
        return union_by_name(
            [
                _compute_block_effects(states, transitions, block_ids)
                for block_ids in batches
            ]
        )
