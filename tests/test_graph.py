"""Compare the graph algorithms with brute-force reference implementations."""

import math
from collections import defaultdict
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from fxlake.graph.components import find_currency_components
from fxlake.graph.routes import find_shortest_routes
from fxlake.queries import sql
from tests.support import (
    NAN,
    assert_rows,
    get_dataset_path,
    march,
    run_duckdb_query,
    table,
)

SCHEMA = "date date, base string, currency string, rate double"
INVALID_ROWS = [
    (march(1), "ZNQ", "X", NAN),
    (march(1), None, "X", 1.0),
    (None, "ZNQ", "X", 1.0),
]
FEE = 0.0005

SMALL_DAILY_GRAPHS = {
    march(1): {
        ("ZNQ", "b"): 2.0,
        ("b", "ZNQ"): 0.4,
        ("\U0001f4b1", "ZNQ"): 4.0,
        ("ZNQ", "\uff21"): 3.0,
        ("\uff21", ""): 5.0,
        ("\U0001f4b1", ""): 7.0,
        ("far", ""): 0.5,
        ("cut", "off"): 9.0,
        ("self", "self"): 1.0,
    },
    march(2): {("ZNQ", "b"): 3.0},
    march(3): {("no", "reserve"): 2.0, ("reserve", "here"): 2.0, ("here", "no"): 0.25},
}


def make_warehouse_df(graphs):
    rows = [
        (day, *pair, rate)
        for day, rates in graphs.items()
        for pair, rate in rates.items()
    ]
    conflicting_rows = [(*row[:3], row[3] / 2) for row in rows[:2]]
    return table(SCHEMA, rows + conflicting_rows + INVALID_ROWS)


def generate_irregular_graphs(noise):
    """Generate daily graphs with a dense core, attached paths and trees, and some reverse edges."""
    rng, graphs = Random(6), {}
    for day in range(5, 11):
        codes = ["ZNQ", *"abcd"]
        edges = rng.sample([(a, b) for a in codes for b in codes if a != b], 9)
        for path_id in range(7):
            path_codes = [f"T{path_id}.{n}" for n in range(rng.randint(1, 5))]
            edges += pairwise(
                [rng.choice(codes), *path_codes, *rng.sample(codes, path_id % 2)]
            )
            codes += path_codes
        edges += [(b, a) for a, b in edges if rng.random() < 0.7]
        true_rates = {code: rng.lognormvariate(0, 2) for code in codes}
        rates = {
            (a, b): true_rates[b] / true_rates[a] * rng.lognormvariate(0, noise)
            for a, b in edges
        }
        graphs[march(day)] = rates
    return graphs


def load_sample_graphs():
    graphs = defaultdict(dict)
    for row in run_duckdb_query(
        f"WITH {sql.DAILY_RATES_CTE} FROM daily", get_dataset_path("sf0.01")
    ).to_pylist():
        graphs[row["date"]][row["base"], row["currency"]] = row["rate"]
    return graphs


def compute_reference_routes(rates):
    edges = {(b, a): 1 / rate for (a, b), rate in rates.items()} | rates
    routes, frontier = {"ZNQ": (0, None, 1.0)}, {"ZNQ"}
    while frontier:
        frontier_edges = sorted(
            (a, b) for a, b in edges if a in frontier and b not in routes
        )
        for parent, code in frontier_edges:
            routes.setdefault(
                code,
                (
                    routes[parent][0] + 1,
                    parent,
                    routes[parent][2] * edges[parent, code],
                ),
            )
        frontier = {code for _, code in frontier_edges}
    del routes["ZNQ"]
    return routes


def assert_routes(actual_df, graphs):
    expected = [
        (day, code, *route)
        for day in graphs
        for code, route in compute_reference_routes(graphs[day]).items()
    ]
    assert_rows(actual_df, expected)


def assert_least_squares(actual_df, graphs):
    expected = {}
    for day, rates in graphs.items():
        codes = list(compute_reference_routes(rates))
        design_matrix = np.array(
            [[(code == b) - (code == a) for code in codes] for a, b in rates], float
        )
        log_rates = np.linalg.lstsq(
            design_matrix, np.log(list(rates.values())), rcond=None
        )[0]
        expected |= {
            (day, code): math.exp(log_rate) for code, log_rate in zip(codes, log_rates)
        }
    rates = {(row.date, row.code): row.rate for row in actual_df.collect()}
    assert rates == pytest.approx(expected, 1e-9)


def assert_valid_suspects(actual_df, graphs):
    """Assert that each cycle is a valid arbitrage and none remain once suspect edges are removed."""
    suspect_edges = set()
    for cycle_key, legs in groupby(sorted(actual_df.collect()), lambda leg: leg[:3]):
        legs = list(legs)
        assert [leg.step for leg in legs] == list(range(1, legs[0].legs + 1))
        assert (legs[0].base, legs[0].currency) == cycle_key[1:]
        assert all(a.currency == b.base for a, b in pairwise([*legs, legs[0]]))
        assert len({leg.base for leg in legs}) == len(legs)
        rate_product = math.prod(
            graphs[leg.date][leg.base, leg.currency] for leg in legs
        )
        assert rate_product == pytest.approx(1 + legs[0].gain)
        assert rate_product * (1 - FEE) ** len(legs) > 1
        suspect_edges.add(cycle_key)
    for day, rates in graphs.items():
        vertex_index = {
            code: i for i, code in enumerate({code for pair in rates for code in pair})
        }
        max_log_gain = np.full((len(vertex_index), len(vertex_index)), -np.inf)
        for (a, b), rate in rates.items():
            if (day, a, b) not in suspect_edges:
                max_log_gain[vertex_index[a], vertex_index[b]] = math.log(
                    rate * (1 - FEE)
                )
        for via in vertex_index.values():
            max_log_gain = np.maximum(
                max_log_gain, max_log_gain[:, [via]] + max_log_gain[via]
            )
        assert max_log_gain.diagonal().max() <= 1e-9
    return suspect_edges


def test_connected_components_handle_long_path_with_random_labels(spark):
    path_codes = Random(3).sample([f"T{i:03}" for i in range(60)], 60)
    graphs = {**SMALL_DAILY_GRAPHS, march(4): dict.fromkeys(pairwise(path_codes), 1.0)}
    components = [(1, ["ZNQ", "b", "\U0001f4b1", "\uff21", "", "far"])]
    components += [(1, ["cut", "off"]), (1, ["self"])]
    components += [(2, ["ZNQ", "b"]), (3, ["no", "reserve", "here"]), (4, path_codes)]
    expected = [
        (march(d), code, min(codes), len(codes))
        for d, codes in components
        for code in codes
    ]
    assert_rows(find_currency_components(make_warehouse_df(graphs)), expected)


def test_shortest_routes_match_breadth_first_search(spark):
    cycle_graph = dict.fromkeys(
        pairwise(["ZNQ", *(f"T{i}" for i in range(599)), "ZNQ"]), 1.01
    )
    graphs = {
        **SMALL_DAILY_GRAPHS,
        **generate_irregular_graphs(0.1),
        march(4): cycle_graph,
    }
    assert_routes(find_shortest_routes(make_warehouse_df(graphs), "ZNQ"), graphs)
