"""Parking spots and connected components against brute force."""

import random

from curbtrace.operators.graph import connected_components
from curbtrace.operators.spots import parking_spots

from .reference import haversine


def grouped(nodes, linked):
    """Each node's group, by trying all pairs."""
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if linked(a, b):
                group[max(root(a), root(b))] = min(root(a), root(b))
    return {n: root(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    chain = list(range(1000, 1400))
    rng.shuffle(chain)
    edges = [(a, b) for a, b in zip(chain, chain[1:])] + [(5, k) for k in range(10, 200)] + [(7, 8), (8, 7), (9, 9)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 1000 for k in chain} | {k: 5 for k in (5, *range(10, 200))} | {7: 7, 8: 7}


def test_spots_equal_a_brute_force_grouping(spark):
    rng = random.Random(2)
    metre = 1 / 111_195
    positions = [(0.0, 0.0), (90.0, 10.0), (90.0, -170.0), (-33.0, 180.0), (-33.0, -180.0 + 5 * metre), (-33.0, 179.99)]
    # A chain of 9 m steps northwards, and clusters of all densities.
    positions += [(45.0 + 9 * k * metre, -121.0) for k in range(60)]
    for centre, spread in (((45.1, -121.1), 60), ((-12.3, 77.0), 25), ((69.9, 20.0), 40), ((0.0, 0.0), 15)):
        positions += [(centre[0] + rng.uniform(-spread, spread) * metre, centre[1] + rng.uniform(-spread, spread) * metre) for _ in range(70)]
    nodes = sorted(set(positions))
    expected = grouped(nodes, lambda a, b: haversine(*a, *b) < 0.01)
    sizes = {}
    for spot in expected.values():
        sizes[spot] = sizes.get(spot, 0) + 1
    assert 10 < len(sizes) < len(nodes) - 50
    rows = [*positions, *positions[:20], (None, 1.0), (1.0, None)]
    found = parking_spots(spark.createDataFrame(rows, "lat double, lon double").repartition(5)).collect()
    assert len(found) == len(nodes)
    assert {(r.lat, r.lon): ((r.spot_lat, r.spot_lon), r.positions) for r in found} == {n: (s, sizes[s]) for n, s in expected.items()}
