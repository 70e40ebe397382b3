"""Field layouts of the analysis files and of the six stored campaign tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Fields of one hydrogen-bond line, in file order (tab-separated).
HBOND_FIELDS: list[tuple[str, T.DataType]] = [
    ("ligand_atom", T.StringType()),
    ("accept_or_donate", T.StringType()),
    ("receptor_residue", T.StringType()),
    ("receptor_atom", T.StringType()),
    ("distance", T.DoubleType()),
    ("angle", T.DoubleType()),
    ("pose", T.StringType()),
]

# Fields of one buried-area line, in file order (tab-separated).  The share
# is a fraction although analysis files label it with a percent sign; it is
# kept as written.
BURIED_FIELDS: list[tuple[str, T.DataType]] = [
    ("residue", T.StringType()),
    ("buried_area_residue", T.DoubleType()),
    ("residue_sasa_buried", T.DoubleType()),
    ("pose", T.StringType()),
]

HBOND_COLUMNS = [name for name, _ in HBOND_FIELDS]
BURIED_COLUMNS = [name for name, _ in BURIED_FIELDS]

SOURCE_HBONDS = "hbonds"
SOURCE_BURIED = "buried_areas"

FIELDS_BY_SOURCE = {SOURCE_HBONDS: HBOND_FIELDS, SOURCE_BURIED: BURIED_FIELDS}

# Columns kept with every stored row to say where it came from: the load
# that wrote it and, for detail rows, the position of the winning input
# line (``seq`` for typed rows, ``file_name``/``line_no`` for file lines)
# and the load's input rows of that pose.
DETAIL_ORDER: tuple[str, ...] = ("load_no", "seq", "file_name", "line_no")
PROVENANCE_DETAIL: list[tuple[str, T.DataType]] = [
    ("load_no", T.IntegerType()),
    ("seq", T.LongType()),
    ("file_name", T.StringType()),
    ("line_no", T.LongType()),
    ("n_rows", T.LongType()),
]
PROVENANCE_HISTOGRAM: list[tuple[str, T.DataType]] = [("load_no", T.IntegerType())]


@dataclass(frozen=True)
class StoredTable:
    """A table of the store: its columns, its key within a campaign, and which row of a key is the newest."""

    name: str
    source: str
    key: str
    columns: tuple[tuple[str, T.DataType], ...]
    provenance: tuple[tuple[str, T.DataType], ...]
    #: Of several rows with one key, that with the largest of these is read; without any, all are.
    order: tuple[str, ...] = ()

    @property
    def public_columns(self) -> list[str]:
        return ["campaign", *[name for name, _ in self.columns]]

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField("campaign", T.StringType())]
        fields += [T.StructField(n, t) for n, t in self.columns]
        fields += [T.StructField(n, t) for n, t in self.provenance]
        return T.StructType(fields)


def _histogram(name: str, source: str, key: str) -> StoredTable:
    return StoredTable(
        name=name,
        source=source,
        key=key,
        columns=((key, T.StringType()), ("number", T.LongType())),
        provenance=tuple(PROVENANCE_HISTOGRAM),
        # Running counts of a load only grow, so the largest is the latest.
        order=("load_no", "number"),
    )


HYDROGEN_ALL_RES = StoredTable(
    name="hydrogen_all_res",
    source=SOURCE_HBONDS,
    key="pose",
    columns=tuple(HBOND_FIELDS),
    provenance=tuple(PROVENANCE_DETAIL),
    order=DETAIL_ORDER,
)
BURIED_AREA_ALL_RES = StoredTable(
    name="buried_area_all_res",
    source=SOURCE_BURIED,
    key="pose",
    columns=tuple(BURIED_FIELDS),
    provenance=tuple(PROVENANCE_DETAIL),
    order=DETAIL_ORDER,
)
HBOND_HIST_RECEP_MOL = _histogram("hydrogen_all_res_histogram_recep_mol", SOURCE_HBONDS, "recep_mol")
HBOND_HIST_MOLECULE = _histogram("hydrogen_all_res_histogram_molecule", SOURCE_HBONDS, "molecule")
BURIED_HIST_RECEP_MOL = _histogram(
    "buried_area_all_res_histogram_recep_mol", SOURCE_BURIED, "recep_mol"
)
BURIED_HIST_MOLECULE = _histogram("buried_area_all_res_histogram_molecule", SOURCE_BURIED, "molecule")

STORED_TABLES: dict[str, StoredTable] = {
    t.name: t
    for t in (
        HYDROGEN_ALL_RES,
        HBOND_HIST_RECEP_MOL,
        HBOND_HIST_MOLECULE,
        BURIED_AREA_ALL_RES,
        BURIED_HIST_RECEP_MOL,
        BURIED_HIST_MOLECULE,
    )
}

DETAIL_BY_SOURCE = {SOURCE_HBONDS: HYDROGEN_ALL_RES, SOURCE_BURIED: BURIED_AREA_ALL_RES}
HISTOGRAMS_BY_SOURCE = {
    SOURCE_HBONDS: (HBOND_HIST_RECEP_MOL, HBOND_HIST_MOLECULE),
    SOURCE_BURIED: (BURIED_HIST_RECEP_MOL, BURIED_HIST_MOLECULE),
}


def stored_table(name: str) -> StoredTable:
    """Look up a stored table by name; unknown names are an error."""
    try:
        return STORED_TABLES[name]
    except KeyError:
        known = ", ".join(sorted(STORED_TABLES))
        raise ValueError(f"unknown campaign table {name!r}; known tables: {known}") from None
