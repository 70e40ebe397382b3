"""Screening analyses against their SQL statements."""

from __future__ import annotations

import os

import pytest

from screenlake.plans import analytics as A

from .conftest import assert_same_rows, duck, duck_rows, spark_rows

ORACLE_CASES = [
    (A.current_hbond_rows, A.CURRENT_HBOND_ROWS_SQL),
    (A.pose_overwrite_counts, A.POSE_OVERWRITE_COUNTS_SQL),
    (A.redock_delta, A.REDOCK_DELTA_SQL),
    (A.residue_hbond_hotspots, A.RESIDUE_HBOND_HOTSPOTS_SQL),
    (A.residue_burial_profile, A.RESIDUE_BURIAL_PROFILE_SQL),
    (A.top_buried_poses, A.TOP_BURIED_POSES_SQL),
    (A.best_mode_per_pair, A.BEST_MODE_PER_PAIR_SQL),
    (A.interaction_fingerprints, A.INTERACTION_FINGERPRINTS_SQL),
    (A.residue_pair_cooccurrence, A.RESIDUE_PAIR_COOCCURRENCE_SQL),
    (A.receptor_selectivity, A.RECEPTOR_SELECTIVITY_SQL),
    (A.bonded_and_buried_residues, A.BONDED_AND_BURIED_RESIDUES_SQL),
    (A.hbond_geometry_stats, A.HBOND_GEOMETRY_STATS_SQL),
    (A.ligand_atom_profile, A.LIGAND_ATOM_PROFILE_SQL),
    (A.accept_donate_balance, A.ACCEPT_DONATE_BALANCE_SQL),
    (A.molecule_receptor_coverage, A.MOLECULE_RECEPTOR_COVERAGE_SQL),
    (A.mode_bond_distribution, A.MODE_BOND_DISTRIBUTION_SQL),
    (A.cross_campaign_molecules, A.CROSS_CAMPAIGN_MOLECULES_SQL),
    (A.molecules_without_hbonds, A.MOLECULES_WITHOUT_HBONDS_SQL),
    (A.docking_throughput_hourly, A.DOCKING_THROUGHPUT_HOURLY_SQL),
    (A.bonds_beyond_cutoff, A.BONDS_BEYOND_CUTOFF_SQL),
    (A.campaign_load_summary, A.CAMPAIGN_LOAD_SUMMARY_SQL),
    (A.pose_interaction_summary, A.POSE_INTERACTION_SUMMARY_SQL),
    (A.residue_contact_matrix, A.RESIDUE_CONTACT_MATRIX_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = query(spark, tables_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(tables_dir), sql, df.columns))


def test_campaign_overview_matches_sql(spark):
    from screenlake.plans import overview

    for scale in ("sf0.01", "odd"):
        tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        df = overview.campaign_overview(spark, tables_dir)
        assert_same_rows(spark_rows(df), duck_rows(duck(tables_dir), overview.CAMPAIGN_OVERVIEW_SQL, df.columns))
