"""Tests for name clustering and business groups, using a brute-force Python reference."""

import random
from datetime import date, timedelta
from itertools import combinations, pairwise

from molinete.operators import companies, graph
from tests.support import plain
from tests.support.rows import assert_same_rows, frame


def within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_connected_components_of_chain_star_and_random_graphs():
    rng = random.Random(5)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *[(399, leaf) for leaf in range(200, 400)],
        *[tuple(rng.choices(range(400, 700), k=2)) for _ in range(170)],
    ]
    nodes_df = frame("member bigint", [(node,) for node in range(710)])
    actual_df = graph.with_component(
        nodes_df, "member", frame("node bigint, root bigint", edges)
    )
    expected = plain.components(range(710), edges)
    assert_same_rows(
        actual_df, [(node, min(component)) for node, component in expected.items()]
    )


def test_name_clusters_match_single_edit_connected_components():
    rng = random.Random(6)
    words = {"".join(rng.choices("anu1", k=rng.randint(4, 6))) for _ in range(150)}
    match_keys = {word: word for word in words} | {
        "Ñandú S.A.": "nandusa",
        "NANDU-SA": "nandusa",
    }
    match_keys |= {
        "": "",
        "¿?": "",
        "X": "x",
        "z" * 900: "z" * 900,
        "z" * 901: "z" * 901,
    }
    row_counts = {name: rng.randint(1, 3) for name in sorted(match_keys)}
    edges = [
        pair
        for pair in combinations(row_counts, 2)
        if within_one_edit(*map(match_keys.get, pair))
    ]
    expected = [
        (
            name,
            row_counts[name],
            min(cluster, key=lambda member: (-row_counts[member], member)),
            len(cluster),
        )
        for name, cluster in plain.components(row_counts, edges).items()
    ]
    rows = [(name, count, 0) for name, count in [*row_counts.items(), ("None", 9)]]
    demand_df = frame("nombre_empresa string, n_rows bigint, pasajeros bigint", rows)
    assert_same_rows(companies.cluster_operator_names(demand_df), expected)


def test_shared_routes_link_operators_only_with_enough_distinct_days():
    route_activity = [
        *[("C", "1", "Cachi", 20), ("B", "1", "Cachi", 20), ("B", "2", "Cachi", 45)],
        *[
            ("A", "2", "Cachi", 20),
            ("Brief", "1", "Cachi", 19),
            ("Brief", "1", "Cachi", 19),
        ],
        *[
            ("Far", "1", "Orán", 20),
            ("None", "1", "Orán", 20),
            ("None", "1", "Cachi", 20),
        ],
        *[
            (name, "9", municipality, 20)
            for name in ("A", "Far")
            for municipality in ("Desconocido", "")
        ],
    ]
    demand_df = frame(
        "dia_transporte date, nombre_empresa string, linea string, municipio string, "
        "provincia string, pasajeros bigint, n_rows bigint",
        [
            (date(2025, 1, 25) + timedelta(offset), *route, "Salta", 1, 1)
            for *route, n_days in route_activity
            for offset in range(n_days)
        ],
    )
    singletons = [("Brief", "Brief", 1, 38), ("Far", "Far", 1, 60)]
    linked = [(name, "A", 3, 145) for name in "ABC"]
    assert_same_rows(companies.find_business_groups(demand_df), linked + singletons)
