"""Critical links against closing each link in turn, on random networks made up for the tests."""

import random

import pytest

from transit_spark.operators import links

VISITS = "_category string, trip_id string, stop_id string, stop_sequence int"


def connected(edges, start):
    seen, open_nodes = {start}, [start]
    while open_nodes:
        node = open_nodes.pop()
        for a, b in edges:
            for here, there in ((a, b), (b, a)):
                if here == node and there not in seen:
                    seen.add(there)
                    open_nodes.append(there)
    return seen


@pytest.mark.parametrize("seed", [1, 2])
def test_critical_links_match_closing_each_link(spark, seed):
    rng = random.Random(seed)
    visits = []
    for feed, stops, trips in (("bus", 40, 22), ("rail", 12, 9)):
        for trip in range(trips):
            calls = [f"S{rng.randrange(stops):02}" for _ in range(rng.randint(1, 5))]
            visits += [(feed, f"T{trip}", stop, 10 * i) for i, stop in enumerate(calls)]
    # A long line without branches, and stops that follow none.
    visits += [("line", "T", f"{i:03}", i) for i in range(60)] + [("line", "U", "alone", 1), ("line", None, "x", 1)]
    table = spark.createDataFrame(visits + visits[:9], VISITS)
    edges = set()
    for (feed, trip, stop, place), (feed2, trip2, after, place2) in zip(visits, visits[1:]):
        if trip and (feed, trip) == (feed2, trip2) and stop != after:
            edges.add(((feed, min(stop, after)), (feed, max(stop, after))))
    want = []
    for a, b in edges:
        side = connected(edges - {(a, b)}, a)
        if b not in side:
            want.append((a[0], a[1], b[1], len(side), len(connected(edges - {(a, b)}, b))))
    got = sorted(map(tuple, links.critical_links(table).collect()))
    assert len(got) > 59 and got == sorted(want)


def test_a_network_without_links(spark):
    assert links.critical_links(spark.createDataFrame([("bus", "T", "a", 1)], VISITS)).count() == 0
