"""Tests comparing removal effects with a brute-force Markov chain solve per removed flow."""

from collections import Counter
from itertools import count, groupby, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from mailtally import vocabulary as v
from mailtally.models import markov
from mailtally.models.markov import removal_effects
from mailtally.plans.campaigns.earnings import flow_removal_attribution
from mailtally.plans.definitions import load_definition
from tests.accounts import make_event
from tests.comparing import rows, run_sql

START, WON, LOST = range(3)


def build_conversion_paths(data_dir):
    query = f"""
        SELECT profile_id, name, flow FROM ({load_definition("period_events")})
        WHERE name IN ('Clicked Email', 'Placed Order') AND profile_id IS NOT NULL
        ORDER BY profile_id, event_time, event_id
    """
    for _, touches in groupby(
        run_sql(query, data_dir).to_pylist(), lambda t: t["profile_id"]
    ):
        clicks = []
        for touch in touches:
            if touch["name"] == v.CLICKED:
                clicks.append(touch["flow"])
            elif clicks:
                yield [START, *clicks, WON]
                clicks = []
        if clicks:
            yield [START, *clicks, LOST]


def brute_force_removal_effects(paths):
    visits = Counter(state for path in paths for state in path)
    state_index = {state: index for index, state in enumerate(visits)}
    transitions = np.zeros((len(state_index), len(state_index)))
    identity = np.eye(len(state_index))
    for (source, target), n in Counter(
        s for path in paths for s in pairwise(path)
    ).items():
        transitions[state_index[source], state_index[target]] = n / visits[source]

    def conversion_prob(removed=None):
        masked = transitions * [state != removed for state in state_index]
        return np.linalg.solve(identity - masked, identity[state_index[WON]])[
            state_index[START]
        ]

    baseline = conversion_prob()
    return {
        f: 1 - conversion_prob(f) / baseline
        for f in state_index.keys() - {START, WON, LOST}
    }


def solver_removal_effects(spark, paths):
    counts = Counter(transition for path in paths for transition in pairwise(path))
    sentinels = {START: None, WON: None}
    edges = [
        (sentinels.get(a, a), sentinels.get(b, b), n)
        for (a, b), n in counts.items()
        if b != LOST
    ]
    table = pa.table(list(zip(*edges)), ["source", "target", "steps"])
    return dict(
        rows(removal_effects(spark.createDataFrame(table)), "state", "removal_effect")
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_effects_and_credit_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    paths = list(build_conversion_paths(data_dir))
    touches = Counter(flow for path in paths for flow in path[1:-1])
    effects = brute_force_removal_effects(paths)
    credit_scale = sum(path[-1] == WON for path in paths) / sum(effects.values())

    actual = rows(flow_removal_attribution(spark, data_dir))
    assert sorted(actual) == [
        (
            flow,
            touches[flow],
            pytest.approx(effect, abs=1e-11),
            pytest.approx(effect * credit_scale),
        )
        for flow, effect in sorted(effects.items())
    ]


def test_attributes_no_credit_without_orders(spark, account, empty_dir):
    data_dir = account(
        email_events=[make_event(v.CLICKED, "p1", "2024-01-01", flow="cart")]
    )
    assert rows(flow_removal_attribution(spark, data_dir)) == [("cart", 1, 0.0, 0.0)]
    assert rows(flow_removal_attribution(spark, empty_dir)) == []


def test_large_chain_with_hub_and_heavy_cycles_matches_brute_force(spark):
    rng = Random(1)
    flows = [f"flow {number}" for number in range(300)]
    walks = [
        [rng.choice(["hub", rng.choice(flows)]) for _ in range(6)] for _ in range(900)
    ]
    walks += [["hub"] * 50_000, flows[:2] * 20_000, flows[100:160] * 500]
    paths = [[START, *walk, rng.choice([WON, LOST, LOST])] for walk in walks]

    actual = solver_removal_effects(spark, paths)
    assert actual == pytest.approx(brute_force_removal_effects(paths), abs=1e-10)


def test_rows_per_task_are_bounded_by_flow_count(spark, monkeypatch):
    rng = Random(2)
    flows = [f"flow {number}" for number in range(100)]
    paths = [
        [START, *rng.choices(flows, k=20), rng.choice([WON, LOST])] for _ in range(500)
    ]
    original_apply = GroupedData.applyInArrow
    group_sizes = []

    def spy_apply_in_arrow(groups, *args):
        group_sizes.extend(size for (size,) in rows(groups.count(), "count"))
        return original_apply(groups, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    actual = solver_removal_effects(spark, paths)
    assert actual == pytest.approx(brute_force_removal_effects(paths), abs=1e-11)
    assert max(group_sizes) <= len(flows)


@pytest.mark.parametrize(("kept", "carried"), [(21, 256), (30, 9)])
def test_sequential_blocks_with_restarts_match_brute_force(
    spark, monkeypatch, kept, carried
):
    monkeypatch.setattr(markov, "BLOCK_STATES", 20)
    monkeypatch.setattr(markov, "BLOCKS_AT_ONCE", 1)
    monkeypatch.setattr(markov, "_DIRECTIONS_KEPT", kept)
    monkeypatch.setattr(markov, "_DIRECTIONS_CARRIED", carried)
    flows = [f"flow {number:02}" for number in range(40)]
    paths = [
        [START, flows[n], flows[n + 20], flows[n], (WON, LOST)[n % 2]]
        for n in range(20)
    ]
    paths += [[START, flow, WON] for flow in flows] * 1_000
    actual = solver_removal_effects(spark, paths)
    assert actual == pytest.approx(brute_force_removal_effects(paths), abs=1e-11)


def test_recycling_directions_across_restarts_reduces_iterations_on_long_paths(
    monkeypatch,
):
    size = 80
    # Paths are random walks along a line of flows, with a 1% chance of ending at each step.
    matrix = 200 * np.eye(size) - 99 * (np.eye(size, k=1) + np.eye(size, k=-1))
    conversions = np.arange(size) % 2
    inverse = np.linalg.inv(matrix)
    state_cols = {
        "block": [0] * size,
        "state": [f"{n:02}" for n in range(size)],
        "wins": conversions,
    }
    state_cols |= {"entries": [200] * size, "scale": [200**-0.5] * size}
    monkeypatch.setattr(markov, "BLOCK_STATES", 4)
    monkeypatch.setattr(markov, "_DIRECTIONS_KEPT", 40)

    def count_iterations(num_recycled):
        monkeypatch.setattr(markov, "_DIRECTIONS_CARRIED", num_recycled)
        vectors = [np.empty((size, 0))] * 4
        for iteration in count():
            vector_cols = dict(
                zip(markov._VECTOR_COLUMNS, map(markov._to_list_array, vectors))
            )
            block = markov._run_solver_step(pa.table(state_cols | vector_cols))
            if not block["removal_effect"].null_count:
                exact = inverse @ conversions / inverse.diagonal() / conversions.sum()
                assert block["removal_effect"].to_pylist() == pytest.approx(
                    exact[:4], abs=1e-11
                )
                return iteration
            *solver_state, directions, images, trials = (
                markov._to_matrix(block[n]) for n in markov._VECTOR_COLUMNS
            )
            vectors = (
                *solver_state,
                np.c_[directions, trials],
                np.c_[images, matrix / 200 @ trials],
            )

    assert count_iterations(num_recycled=20) < count_iterations(num_recycled=0) / 2


def test_solver_step_raises_when_residuals_stagnate(monkeypatch):
    monkeypatch.setattr(markov, "BLOCK_STATES", 1)
    state_cols = {
        "block": [0, 0],
        "state": ["a", "b"],
        "entries": [1, 1],
        "wins": [1, 0],
    }
    # The image of the only search direction is orthogonal to both residuals.
    vector_cols = {"solutions": [[0.0, 0.0]] * 2, "residuals": [[1.0, 1.0], [0.0, 0.0]]}
    vector_cols |= dict.fromkeys(["directions", "images"], [[0.0], [1.0]])
    with pytest.raises(ArithmeticError, match="stopped falling"):
        markov._run_solver_step(
            pa.table({**state_cols, "scale": [1.0, 1.0], **vector_cols})
        )
