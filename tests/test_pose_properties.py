"""Pose keys on random names against a plain-Python statement of the rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from screenlake.functions import poses

WS = " \t\n\r\x0b\x0c"
SEPARATORS = [("+----+", "_-_"), ("*|*", ".-.")]

# Fragments that random pose names are built from (made up for the test).
FRAGMENTS = ["r", "m", "7", "é", "-", "_", "+", "*", "|", ".", " ", "\t", "\x0b", "\x0c", "A"]


def model(pose: str, mode_sep: str, receptor_sep: str):
    recep_mol = pose.split(mode_sep, 1)[0].strip(WS)
    parts = recep_mol.split(receptor_sep)
    molecule = parts[1].strip(WS) if len(parts) > 1 else None
    receptor = parts[0].strip(WS)
    pieces = pose.split(mode_sep)
    mode = pieces[1].strip(WS) if len(pieces) > 1 else None
    return recep_mol, receptor, molecule, mode


@st.composite
def pose_names(draw, mode_sep: str, receptor_sep: str):
    bits = draw(st.lists(st.sampled_from(FRAGMENTS + [mode_sep, receptor_sep] * 3), max_size=12))
    return "".join(bits)


@st.composite
def cases(draw):
    mode_sep, receptor_sep = draw(st.sampled_from(SEPARATORS))
    names = draw(st.lists(pose_names(mode_sep, receptor_sep), min_size=1, max_size=150, unique=True))
    return mode_sep, receptor_sep, names


@settings(max_examples=6, deadline=None)
@given(cases())
def test_keys_follow_literal_first_match_rules(spark, case):
    mode_sep, receptor_sep, names = case
    campaigns = spark.createDataFrame(
        [("c", mode_sep, receptor_sep)], "campaign string, mode_sep string, receptor_sep string"
    )
    rows = spark.createDataFrame([("c", n) for n in names], "campaign string, pose string")
    keyed = poses.with_pose_keys(rows, campaigns, ("recep_mol", "receptor", "mode")).collect()
    got = {r.pose: (r.recep_mol, r.receptor, r.mode) for r in keyed}
    expected = {n: model(n, mode_sep, receptor_sep) for n in names}
    for n in names:
        recep_mol, receptor, _, mode = expected[n]
        assert got[n] == (recep_mol, receptor, mode), repr(n)
    with_molecule = [n for n in names if expected[n][2] is not None]
    if with_molecule:
        rows = spark.createDataFrame([("c", n) for n in with_molecule], "campaign string, pose string")
        molecules = {r.pose: r.molecule for r in poses.with_pose_keys(rows, campaigns, ("molecule",)).collect()}
        for n in with_molecule:
            assert molecules[n] == expected[n][2], repr(n)
