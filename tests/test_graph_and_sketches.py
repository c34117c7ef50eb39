"""Graph jobs against a plain breadth-first search, and sketches against exact counts."""

import os
from collections import defaultdict, deque

import duckdb

from flightlake import jobs
from flightlake.operators import graph
from flightlake.operators.flights import filter_flown


def edges_of(spark, tables):
    e = graph.flown_edges(filter_flown(jobs._flights(spark, tables))).collect()
    return [(r.src, r.dst) for r in e]


def brute_components(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, todo = {start}, deque([start])
        while todo:
            n = todo.popleft()
            for m in adj[n]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        label = min(seen)
        for n in seen:
            comp[n] = (label, len(seen))
    return comp


def brute_hops(edges, hub):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    dist, todo = {hub: 0}, deque([hub])
    while todo:
        n = todo.popleft()
        for m in adj[n]:
            if m not in dist:
                dist[m] = dist[n] + 1
                todo.append(m)
    return dist


def test_components_small_graph(spark):
    # Made-up airports: two chains and an isolated pair, with a repeated edge.
    edges = [("B", "A"), ("C", "B"), ("C", "B"), ("X", "Y"), ("D", "C"), ("Q", "P")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.icao: (r.component, r.size) for r in graph.connected_components(df).collect()}
    assert got == brute_components(edges)


def test_components_and_hops_on_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    edges = edges_of(spark, tables)
    got = {r.icao: (r.component, r.size) for r in jobs.airport_components(spark, tables).collect()}
    assert got == brute_components(edges)
    hub = edges[0][0]
    hops = {r.icao: r.hops for r in jobs.hops_from_hub(spark, tables, hub=hub).collect()}
    assert hops == brute_hops(edges, hub)


def test_hub_without_edges_gives_itself(spark):
    df = spark.createDataFrame([("A", "B")], "src string, dst string")
    assert [tuple(r) for r in graph.hops_from(df, "Z").collect()] == [("Z", 0)]


def test_distinct_estimates_within_five_percent(spark, sf001):
    con = duckdb.connect()
    path = os.path.join(sf001, "flight_records.parquet")
    exact_routes = dict(con.execute(f"""
        SELECT airline_icao, count(DISTINCT (origin_icao, dest_icao)) FROM '{path}'
        WHERE status = 'REALIZADO' AND airline_icao IS NOT NULL
          AND origin_icao NOT IN ('', 'NaN', 'None') AND dest_icao NOT IN ('', 'NaN', 'None')
        GROUP BY 1""").fetchall())
    est = {r.airline_icao: r.approx_routes
           for r in jobs.approx_distinct_routes_per_airline(spark, sf001).collect()}
    assert est.keys() == exact_routes.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact_routes.items())
    exact_codes = dict(con.execute(f"""
        SELECT yearmonth, count(DISTINCT c) FROM (
          SELECT yearmonth, origin_icao AS c FROM '{path}' UNION ALL
          SELECT yearmonth, dest_icao FROM '{path}') WHERE c NOT IN ('', 'NaN', 'None')
        GROUP BY 1""").fetchall())
    est = {r.yearmonth: r.approx_codes
           for r in jobs.approx_distinct_airport_codes_per_month(spark, sf001).collect()}
    assert est.keys() == exact_codes.keys()
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact_codes.items())


def test_punctuality_quantiles_are_true_ranks(spark, sf001):
    con = duckdb.connect()
    path = os.path.join(sf001, "flight_records.parquet")
    delays = {}
    for a, ym, d in con.execute(f"""
        SELECT airline_icao, yearmonth,
               (epoch(actual_departure) - epoch(scheduled_departure)) / 60.0
        FROM '{path}' WHERE status = 'REALIZADO' AND airline_icao <> ''
          AND scheduled_departure IS NOT NULL AND actual_departure IS NOT NULL""").fetchall():
        delays.setdefault((a, ym), []).append(d)
    out = {(r.airline_icao, r.yearmonth): r for r in jobs.airline_punctuality(spark, sf001).collect()}
    assert out.keys() == delays.keys()
    for key, values in delays.items():
        values.sort()
        n = len(values)
        row = out[key]
        assert row.flights == n
        for q, v in ((0.5, row.median_departure_delay), (0.9, row.p90_departure_delay)):
            below = sum(x < v - 1e-9 for x in values)
            at_most = sum(x <= v + 1e-9 for x in values)
            assert below <= q * n + 1 and at_most >= q * n - 1, (key, q, v)
        assert abs(row.late_share - sum(x >= 15 for x in values) / n) < 1e-9
