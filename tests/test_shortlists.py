"""Shortlists, stored changes and name variants against SQL or plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from screenlake.plans import keys, load
from screenlake.plans import shortlists as S
from screenlake.plans import withdraw as W

from .conftest import assert_same_rows, duck, duck_rows, spark_rows

SQL_CASES = [
    (S.missing_dockings, S.MISSING_DOCKINGS_SQL),
    (S.stored_bond_changes, S.STORED_BOND_CHANGES_SQL),
    (S.match_reference_pose, S.MATCH_REFERENCE_POSE_SQL),
    (S.unbeaten_poses, S.UNBEATEN_POSES_SQL),
    (W.withdraw_load, W.WITHDRAW_LOAD_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = query(spark, tables_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(tables_dir), sql, df.columns))


def test_changes_rebuild_the_stored_table(spark, small_dir):
    stored = {}
    for r in S.stored_bond_changes(spark, small_dir).orderBy("load_no").collect():
        assert (r.change == "insert") == ((r.campaign, r.pose) not in stored)
        stored[r.campaign, r.pose] = (r.ligand_atom, r.receptor_residue, r.receptor_atom, r.distance, r.angle)
    con = duck(small_dir)
    rows = con.sql(f"SELECT campaign, pose, ligand_atom, receptor_residue, receptor_atom, distance, angle FROM ({load.UPSERT_HBONDS_SQL})")
    assert stored == {(r[0], r[1]): r[2:] for r in rows.fetchall()}


def test_name_variants(spark, mid_dir):
    assert S.caseless("É") == S.caseless("é") != S.caseless("e")
    groups = defaultdict(lambda: (set(), set(), []))
    rows = duck(mid_dir).sql(
        f"SELECT k.molecule, k.campaign, count(*) FROM ({keys.POSE_KEYS_SQL}) k JOIN"
        " (SELECT campaign, pose FROM hbonds UNION ALL SELECT campaign, pose FROM buried_areas) r USING (campaign, pose) GROUP BY ALL"
    )
    for molecule, campaign, n in rows.fetchall():
        names, campaigns, counts = groups[S.caseless(molecule)]
        names.add(molecule), campaigns.add(campaign), counts.append(n)
    expected = {(min(n), tuple(sorted(n)), tuple(sorted(c)), sum(k)) for n, c, k in groups.values() if len(n) > 1}
    found = {(r["name"], tuple(r["variants"]), tuple(r["campaigns"]), r["rows"]) for r in S.molecule_name_variants(spark, mid_dir).collect()}
    assert found == expected and expected
