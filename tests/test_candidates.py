"""Rankings, predictions and picks over many dockings."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from screenlake.plans import candidates as C

from .conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

SQL_CASES = [
    (C.consensus_over_receptors, C.CONSENSUS_OVER_RECEPTORS_SQL),
    (C.predict_missing_dockings, C.PREDICT_MISSING_DOCKINGS_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    df = query(spark, data_dir(scale))
    assert_same_rows(spark_rows(df), duck_rows(duck(data_dir(scale)), sql, df.columns))


def test_predictions_beat_the_mean(spark, mid_dir):
    by_campaign = defaultdict(list)
    for r in C.predict_missing_dockings(spark, mid_dir).where("actual IS NOT NULL").collect():
        by_campaign[r.campaign].append((r.predicted, r.actual))
    assert by_campaign
    for pairs in by_campaign.values():
        if len(pairs) >= 200:
            mean = sum(a for _, a in pairs) / len(pairs)
            assert sum((p - a) ** 2 for p, a in pairs) <= 1.1 * sum((mean - a) ** 2 for _, a in pairs)


def test_prediction_ignores_its_own_bonds(spark):
    def predicted(own):
        rows = [("c", "r1", "m1", own), ("c", "r2", "m1", 3), ("c", "r1", "m2", 5), ("c", "r2", "m2", None), ("c", "r1", "m3", 0)]
        grid = spark.createDataFrame(rows, "campaign string, receptor string, molecule string, bonds bigint")
        return C.predicted_bonds(grid).where("receptor = 'r1' AND molecule = 'm1'").first().predicted

    assert predicted(1) == pytest.approx(predicted(1000)) == pytest.approx(predicted(None))


def greedy(rows, n):
    """The picks by going through all molecules one by one."""
    out, groups = set(), defaultdict(list)
    for r in rows:
        groups[r.campaign, r.receptor].append((-r.bonds, r.molecule, set(r.contacts)))
    for group, molecules in groups.items():
        picked = []
        for order, molecule, own in sorted(molecules, key=lambda m: m[:2]):
            if len(picked) < n and all(2 * len(own & p) < len(own | p) for p in picked):
                picked.append(own)
                out.add((*group, len(picked), molecule, -order, tuple(sorted(own))))
    return out


@pytest.mark.parametrize("n,block", [(96, 20_000), (7, 3)])
def test_picks_equal_one_by_one(spark, mid_dir, n, block):
    molecules = C.molecule_contacts(spark, mid_dir)
    found = [(*r[:5], tuple(r.contacts)) for r in C.pick_diverse(molecules, n, block).collect()]
    assert len(found) == len(set(found)) and set(found) == greedy(molecules.collect(), n)
    assert C.pick_diverse(molecules.where("false"), n).count() == 0


def test_bonds_and_contacts_of_a_molecule(spark, mid_dir):
    sql = f"""
    SELECT campaign, receptor, molecule, count(*) AS bonds, list_sort(list(DISTINCT receptor_residue)) AS contacts
    FROM (FROM hbonds QUALIFY load_no = max(load_no) OVER (PARTITION BY campaign, pose)) JOIN ({C.POSE_KEYS_SQL}) USING (campaign, pose)
    GROUP BY ALL"""
    df = C.molecule_contacts(spark, mid_dir).select("campaign", "receptor", "molecule", "bonds", F.col("contacts"))
    assert_same_rows(spark_rows(df), duck_rows(duck(mid_dir), sql, df.columns))
