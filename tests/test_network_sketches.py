"""Route network and bounded-error answers against brute-force computations."""

import re

import numpy as np
import pytest

from aerolake.operators import graph
from aerolake.operators.graph import connected_components
from aerolake.plans import jobs
from aerolake.plans import questions_sql as qsql
from tests.oracle import duck


def _active_ends(folder):
    con = duck(folder)
    return con.execute(f"SELECT origin_airport_iata, destination_airport_iata FROM ({qsql.ACTIVE_FLIGHTS_SQL}) a").fetchall()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_components_match_union_find(spark, request, scale):
    folder = request.getfixturevalue(scale)
    ends = _active_ends(folder)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, d in ends:
        for c in (o, d):
            if c is not None:
                parent.setdefault(c, c)
    for o, d in ends:
        if o is not None and d is not None:
            a, b = find(o), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r.airport_iata: (r.component, r.size) for r in jobs.route_network_components(spark, folder).collect()}
    assert got == want


def test_long_chains_take_few_rounds(spark):
    n = 3000
    chain = np.random.default_rng(1).permutation(n).tolist()
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (n, n + 1), (n + 2, n + 2)], "src long, dst long")
    labels = connected_components(spark.range(n + 3).toDF("node"), edges, max_rounds=10)
    assert {r.node: r.label for r in labels.collect()} == dict.fromkeys(range(n), 0) | {n: n, n + 1: n, n + 2: n + 2}


def test_size_estimates_do_not_grow_with_rounds(spark, capsys):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)], "src long, dst long")
    connected_components(spark.range(301).toDF("node"), edges).explain(mode="cost")
    sizes = re.findall(r"sizeInBytes=([^,)]*)", capsys.readouterr().out)
    assert sizes and all(re.fullmatch(r"[\d.]+ (B|KiB)", size) for size in sizes)


def test_labels_and_links_are_never_broadcast(spark, monkeypatch, capsys):
    def explained(df, label):
        df.explain()
        return stored(df, label)
    stored = graph.stored
    monkeypatch.setattr(graph, "stored", explained)
    edges = spark.createDataFrame([(i, i + 1) for i in range(9)], "src long, dst long")
    assert {r.label for r in connected_components(spark.range(10).toDF("node"), edges).collect()} == {0}
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "BroadcastHashJoin" not in plans


def test_hub_rank_matches_power_iteration(spark, sf001):
    ends = _active_ends(sf001)
    nodes = sorted({c for e in ends for c in e if c is not None})
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for o, d in ends:
        if o is not None and d is not None and o != d:
            w[idx[o], idx[d]] += 1
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = (s[out > 0] / out[out > 0]) @ w[out > 0]
        nxt = 0.15 / n + 0.85 * (flow + s[out == 0].sum() / n)
        if np.abs(nxt - s).sum() < 1e-14:
            s = nxt
            break
        s = nxt
    got = {r.airport_iata: r.score for r in jobs.airport_hub_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for c, i in idx.items():
        assert got[c] == pytest.approx(s[i], rel=1e-7, abs=1e-12)


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {(r.day, r.airline_name): r["count"] for r in jobs.busiest_airlines(spark, sf001).collect()}
    approx = {(r.day, r.airline_name): r.approx_count
              for r in jobs.approx_distinct_flights_per_airline(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert approx[k] >= 1 and abs(approx[k] - v) <= 0.05 * v


def test_quantiles_bracket_ranks(spark, sf001):
    con = duck(sf001)
    dist = con.execute(f"""
        SELECT a.day, c.continent, {qsql.ROUTE_KM} AS km
        FROM ({qsql.ACTIVE_FLIGHTS_SQL}) a JOIN countries c ON c.country = a.origin_airport_country
        WHERE c.continent IS NOT NULL AND {qsql.ROUTE_KM} IS NOT NULL""").fetchall()
    groups = {}
    for day, cont, km in dist:
        groups.setdefault((day, cont), []).append(km)
    got = {(r.day, r.continent): r for r in jobs.approx_route_distance_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        r = got[k]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50_km), (0.9, r.p90_km)):
            not_above = sum(1 for x in vals if x <= v + 1e-9)
            below = sum(1 for x in vals if x < v - 1e-9)
            assert below - 0.01 * n <= q * n <= not_above + 0.01 * n


def test_heavy_hitters_bounds(spark, sf001):
    con = duck(sf001)
    rows = con.execute(f"""
        SELECT day, destination_airport_iata, count(*) FROM ({qsql.ACTIVE_FLIGHTS_SQL}) a
        WHERE destination_airport_iata IS NOT NULL GROUP BY 1, 2""").fetchall()
    totals = {}
    for day, _, c in rows:
        totals[day] = totals.get(day, 0) + c
    got = {(r.day, r.airport_iata): r.est_flights for r in jobs.approx_top_destinations(spark, sf001).collect()}
    for day, code, c in rows:
        n = totals[day]
        if c >= 0.01 * n:
            assert (day, code) in got
        if c < 0.005 * n:
            assert (day, code) not in got
        if (day, code) in got:
            assert abs(got[(day, code)] - c) <= 0.005 * n
