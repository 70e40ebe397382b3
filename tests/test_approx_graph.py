"""Approximate and graph reports against exact or brute-force results."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

import numpy as np

from screenlake.plans import analytics as A
from screenlake.plans import approx, graph

from .conftest import duck

_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)"
KEYS = f"""
WITH {A._CURRENT_HBONDS_SQL},
k AS (
  SELECT h.*, trim(split_part(trim(split_part(h.pose, c.mode_sep, 1), {_WS}), c.receptor_sep, 1), {_WS}) AS receptor,
         trim(split_part(trim(split_part(h.pose, c.mode_sep, 1), {_WS}), c.receptor_sep, 2), {_WS}) AS molecule
  FROM {{rows}} h JOIN campaigns c ON c.campaign = h.campaign)
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_molecule_estimates(spark, scale):
    mid_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = dict(
        ((c, r), n)
        for c, r, n in duck(mid_dir).sql(
            KEYS.format(rows="hbonds") + "SELECT campaign, receptor, count(DISTINCT molecule) FROM k GROUP BY ALL"
        ).fetchall()
    )
    got = approx.approx_distinct_molecules_per_receptor(spark, mid_dir).collect()
    assert {(r.campaign, r.receptor) for r in got} == set(exact)
    for r in got:
        assert abs(r.molecules_est - exact[(r.campaign, r.receptor)]) <= 0.05 * exact[(r.campaign, r.receptor)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_pose_estimates(spark, scale):
    mid_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sql = """SELECT campaign, load_no, 'hbonds', count(DISTINCT pose) FROM hbonds GROUP BY ALL
             UNION ALL SELECT campaign, load_no, 'buried_areas', count(DISTINCT pose) FROM buried_areas GROUP BY ALL"""
    exact = {(c, l, s): n for c, l, s, n in duck(mid_dir).sql(sql).fetchall()}
    got = approx.approx_distinct_poses(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n = exact[(r.campaign, r.load_no, r.source)]
        assert abs(r.poses_est - n) <= 0.03 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distance_quantiles_within_rank_error(spark, scale):
    mid_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    values = defaultdict(list)
    for c, res, d in duck(mid_dir).sql("SELECT campaign, receptor_residue, distance FROM hbonds").fetchall():
        values[(c, res)].append(d)
    got = approx.approx_distance_quantiles(spark, mid_dir).collect()
    assert len(got) == len(values)
    for r in got:
        xs = sorted(values[(r.campaign, r.receptor_residue)])
        n = len(xs)
        for q, est in ((0.5, r.p50_distance), (0.9, r.p90_distance)):
            rank = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            lo, hi = xs[max(0, rank - 1 - slack)], xs[min(n - 1, rank - 1 + slack)]
            assert lo <= est <= hi


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters(spark, scale):
    mid_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = duck(mid_dir).sql(
        KEYS.format(rows="hbonds") + "SELECT campaign, receptor, receptor_residue, count(*) FROM k GROUP BY ALL"
    ).fetchall()
    totals = defaultdict(int)
    for c, r, _, n in rows:
        totals[(c, r)] += n
    got = {(r.campaign, r.receptor, r.receptor_residue): r.bonds_est for r in approx.approx_top_residues(spark, mid_dir).collect()}
    for c, r, res, n in rows:
        share = n / totals[(c, r)]
        if share >= 0.05:
            assert abs(got[(c, r, res)] - n) <= 0.005 * totals[(c, r)]
        if share < 0.025:
            assert (c, r, res) not in got


def test_pagerank_matches_power_iteration(spark, small_dir):
    edges = duck(small_dir).sql(
        KEYS.format(rows="cur")
        + """, pr AS (SELECT DISTINCT campaign, receptor, pose, receptor_residue FROM k)
        SELECT a.campaign, a.receptor, a.receptor_residue, b.receptor_residue, count(*)
        FROM pr a JOIN pr b ON a.campaign = b.campaign AND a.pose = b.pose AND a.receptor = b.receptor
        GROUP BY ALL"""
    ).fetchall()
    graphs = defaultdict(lambda: defaultdict(float))
    nodes = defaultdict(set)
    for c, r, a, b, n in edges:
        nodes[(c, r)].add(a)
        if a != b:
            graphs[(c, r)][(a, b)] += n
    got = {(r.campaign, r.receptor, r.residue): (r.rank, r.degree) for r in graph.residue_network_rank(spark, small_dir).collect()}
    assert len(got) == sum(len(v) for v in nodes.values())
    for key, names in nodes.items():
        names = sorted(names)
        idx = {x: i for i, x in enumerate(names)}
        n = len(names)
        w = np.zeros((n, n))
        for (a, b), v in graphs[key].items():
            w[idx[a], idx[b]] = v
        out = w.sum(axis=1)
        rank = np.full(n, 1.0 / n)
        for _ in range(500):
            spread = np.zeros(n)
            for b in range(n):
                if out[b] > 0:
                    spread += rank[b] * w[b] / out[b]
                else:
                    spread += rank[b] / n
            rank = 0.15 / n + 0.85 * spread
        for x in names:
            r, deg = got[(key[0], key[1], x)]
            assert abs(r - rank[idx[x]]) < 1e-9
            assert deg == int((w[idx[x]] > 0).sum())


def test_components_match_breadth_first_search(spark, small_dir):
    links = duck(small_dir).sql(
        KEYS.format(rows="cur") + "SELECT DISTINCT campaign, molecule, receptor, receptor_residue FROM k"
    ).fetchall()
    by_site = defaultdict(set)
    by_mol = defaultdict(set)
    for c, m, r, res in links:
        by_site[(c, r, res)].add(m)
        by_mol[(c, m)].add((c, r, res))
    expected = {}
    for start in by_mol:
        if start in expected:
            continue
        seen, todo = {start}, [start]
        while todo:
            cur = todo.pop()
            for site in by_mol[cur]:
                for m in by_site[site]:
                    if (cur[0], m) not in seen:
                        seen.add((cur[0], m))
                        todo.append((cur[0], m))
        name = min(m for _, m in seen)
        for key in seen:
            expected[key] = (name, len(seen))
    got = {(r.campaign, r.molecule): (r.component, r.component_molecules)
           for r in graph.molecule_residue_components(spark, small_dir).collect()}
    assert got == expected


def test_components_on_built_graph(spark):
    import pandas as pd

    from screenlake.operators.graph import connected_components

    edges = pd.DataFrame({"campaign": "c", "node": ["b", "d", "e", "x"], "other": ["a", "c", "d", "x"]})
    out = connected_components(edges).set_index("node")["root"].to_dict()
    assert out == {"a": "a", "b": "a", "c": "c", "d": "c", "e": "c", "x": "x"}


def test_profile_clusters_cover_every_current_pose(spark, small_dir):
    clusters = graph.interaction_profile_clusters(spark, small_dir)
    fingerprints = A.interaction_fingerprints(spark, small_dir)
    assert clusters.count() == fingerprints.count()
    for r in clusters.limit(200).collect():
        assert set(r.family.split("+")) <= set(r.residues)


def test_profile_clusters_match_brute_force(spark, small_dir):
    rows = duck(small_dir).sql(
        KEYS.format(rows="cur") + "SELECT DISTINCT campaign, receptor, pose, receptor_residue FROM k"
    ).fetchall()
    sets = defaultdict(set)
    for c, r, p, res in rows:
        sets[(c, r, p)].add(res)
    popularity = defaultdict(int)
    for (c, r, _), residues in sets.items():
        for res in residues:
            popularity[(c, r, res)] += 1
    family = {}
    for (c, r, p), residues in sets.items():
        ranked = sorted(residues, key=lambda res: (-popularity[(c, r, res)], res))
        family[(c, r, p)] = "+".join(sorted(ranked[:2]))
    sizes = defaultdict(int)
    for (c, r, _), f in family.items():
        sizes[(c, r, f)] += 1
    got = {(x.campaign, x.receptor, x.pose): (x.family, x.family_poses, tuple(x.residues))
           for x in graph.interaction_profile_clusters(spark, small_dir).collect()}
    expected = {k: (f, sizes[(k[0], k[1], f)], tuple(sorted(sets[k]))) for k, f in family.items()}
    assert got == expected
