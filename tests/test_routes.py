"""Test that graph contraction applies only to nodes far from the source node."""

from itertools import combinations, pairwise

from fxlake.graph import routes
from tests.support import march
from tests.test_graph import assert_routes, make_warehouse_df


def test_clique_near_source_is_not_contracted(spark, monkeypatch):
    contracted_nodes = set()
    original_contract = routes.contract

    def contract_spy(edges_df, *args):
        contracted_nodes.update(row.neighbour for row in edges_df.collect())
        return original_contract(edges_df, *args)

    monkeypatch.setattr(routes, "contract", contract_spy)
    tail_nodes = [f"T{i}" for i in range(7)]
    pairs = [("ZNQ", "a"), *combinations("abcdefgh", 2), *pairwise(["h", *tail_nodes])]
    rates_by_date = {march(1): {pair: 1.1 + i / 7 for i, pair in enumerate(pairs)}}
    assert_routes(
        routes.find_shortest_routes(make_warehouse_df(rates_by_date), "ZNQ"),
        rates_by_date,
    )
    assert contracted_nodes and contracted_nodes < set(tail_nodes)
