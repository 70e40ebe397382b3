"""Keys derived from pose names.

A pose is named ``<receptor><receptor_sep><molecule><mode_sep><mode>`` with
the two separators of its campaign.  Separators are literal text (they may
hold regex characters such as ``*|*``); the first occurrence wins.

- ``recep_mol``: the pose before its first mode separator (the whole pose if
  there is none), trimmed.
- ``molecule``: ``recep_mol`` after its first receptor separator and before a
  second one, trimmed.  A ``recep_mol`` without a receptor separator is an
  error that names the pose.
- ``receptor``: ``recep_mol`` before its first receptor separator, trimmed.
- ``mode``: the pose after its first mode separator, up to a second one,
  trimmed; null when the pose has no mode separator.

Trimming removes only space, tab, LF, CR, VT and FF at both ends; inner
spaces, case and Unicode form are kept.  All expressions are built-in column
functions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Characters stripped from both ends of derived keys: space, tab, LF, CR, VT, FF.
KEY_WHITESPACE = " \t\n\r\x0b\x0c"

MODE_SEP = "_mode_sep"
RECEPTOR_SEP = "_receptor_sep"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_key(c: Column | str) -> Column:
    return F.btrim(_col(c), F.lit(KEY_WHITESPACE))


def recep_mol(pose: Column | str, mode_sep: Column | str) -> Column:
    return trim_key(F.split_part(_col(pose), _col(mode_sep), F.lit(1)))


def receptor(recep_mol_col: Column | str, receptor_sep: Column | str) -> Column:
    return trim_key(F.split_part(_col(recep_mol_col), _col(receptor_sep), F.lit(1)))


def molecule(
    recep_mol_col: Column | str, receptor_sep: Column | str, pose: Column | str
) -> Column:
    rm, sep = _col(recep_mol_col), _col(receptor_sep)
    return (
        F.when(rm.isNull(), F.lit(None).cast("string"))
        .when(F.position(sep, rm) > 0, trim_key(F.split_part(rm, sep, F.lit(2))))
        .otherwise(
            F.raise_error(
                F.concat(F.lit("pose has no receptor separator before its mode: "), _col(pose))
            ).cast("string")
        )
    )


def mode(pose: Column | str, mode_sep: Column | str) -> Column:
    p, sep = _col(pose), _col(mode_sep)
    return F.when(F.position(sep, p) > 0, trim_key(F.split_part(p, sep, F.lit(2))))


def with_separators(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Attach each row's campaign separators as ``_mode_sep``/``_receptor_sep``.

    A row whose campaign has no configuration fails the job, naming the campaign.
    """
    cfg = campaigns.select(
        "campaign",
        F.col("mode_sep").alias(MODE_SEP),
        F.col("receptor_sep").alias(RECEPTOR_SEP),
    )
    joined = df.join(cfg, "campaign", "left")
    missing = F.raise_error(
        F.concat(F.lit("campaign has no separator configuration: "), F.col("campaign"))
    )
    return joined.withColumn(MODE_SEP, F.coalesce(F.col(MODE_SEP), missing.cast("string"))).withColumn(
        RECEPTOR_SEP, F.coalesce(F.col(RECEPTOR_SEP), missing.cast("string"))
    )


def with_pose_keys(
    df: DataFrame,
    campaigns: DataFrame,
    keys: tuple[str, ...] = ("recep_mol", "molecule"),
    pose_col: str = "pose",
) -> DataFrame:
    """Add the requested derived key columns, using each campaign's separators."""
    out = with_separators(df, campaigns)
    rm = recep_mol(pose_col, MODE_SEP)
    exprs = {
        "recep_mol": rm,
        "molecule": molecule(rm, RECEPTOR_SEP, pose_col),
        "receptor": receptor(rm, RECEPTOR_SEP),
        "mode": mode(pose_col, MODE_SEP),
    }
    unknown = set(keys) - set(exprs)
    if unknown:
        raise ValueError(f"unknown pose keys: {sorted(unknown)}")
    out = out.withColumns({k: exprs[k] for k in keys})
    return out.drop(MODE_SEP, RECEPTOR_SEP)
