"""The load job: fill each campaign's six stored tables.

For each source (hydrogen bonds, buried areas) and load, the job

1. keeps the last row of each pose (latest in file order) for the detail table,
   keyed by ``(campaign, pose)``;
2. counts the load's rows per receptor-molecule pair and per molecule for the
   histograms, keyed by ``(campaign, key)``.

All loads go through one pass over the input.  The stored detail rows say how
often each pose occurred, so the histograms are counted from them.  The
:class:`CampaignStore` keeps each load's rows apart and reads the newest of
each key: the rows of a load replace those of earlier loads key by key, and
applying a load twice changes nothing.  A run that stopped part way is simply
run again, from the load it stopped in.

Rows come either from typed tables (file order ``seq``) or from analysis
file lines parsed by :func:`screenlake.sources.lines.ingest` (file order
``file_name``, then ``line_no``).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from screenlake.operators.checks import refuse_empty
from screenlake.operators.current import last_row_per_key
from screenlake.operators.histograms import count_both_keys
from screenlake.schemas import (
    DETAIL_BY_SOURCE,
    HISTOGRAMS_BY_SOURCE,
    PROVENANCE_DETAIL,
    SOURCE_BURIED,
    SOURCE_HBONDS,
    STORED_TABLES,
)
from screenlake.session import new_work_dir
from screenlake.sources import lines as L
from screenlake.sources.store import WHOLE_LOAD, CampaignStore
from screenlake.sources.tables import Tables
from screenlake.sources.text import read_named_file

SOURCES = (SOURCE_HBONDS, SOURCE_BURIED)
TYPED_ORDER = ("seq",)
LINE_ORDER = ("file_name", "line_no")

DETAIL = "detail"
HISTOGRAMS = "histograms"
ALL_PARTS = (DETAIL, HISTOGRAMS)


def with_provenance(rows: DataFrame) -> DataFrame:
    """Add any missing provenance column (``seq``, ``file_name``, ``line_no``) as null."""
    missing = {n: F.lit(None).cast(t) for n, t in PROVENANCE_DETAIL if n not in rows.columns}
    return rows.withColumns(missing) if missing else rows


def load_source(
    store: CampaignStore,
    campaigns: DataFrame,
    source: str,
    rows: DataFrame,
    order: Sequence[str],
    parts: Sequence[str] = ALL_PARTS,
    part: str = WHOLE_LOAD,
) -> None:
    """Write the detail rows and histograms of all loads in ``rows``, reading ``rows`` once.

    ``part`` names the share of each load that the detail rows are.  The
    histograms are always counted over whole loads.
    """
    if DETAIL in parts:
        table = DETAIL_BY_SOURCE[source]
        detail = refuse_empty(last_row_per_key(
            with_provenance(rows), ("campaign", "load_no", "pose"), order, table.schema.fieldNames(), count="n_rows"
        ), "pose", "pose")
        seen = Observation()
        store.write(table, detail.observe(seen, F.min("load_no").alias("first"), F.max("load_no").alias("last")), part)
        if HISTOGRAMS not in parts or seen.get["first"] is None:
            return
        rows = store.written(table).where(F.col("load_no").between(seen.get["first"], seen.get["last"]))
    else:
        rows = rows.withColumn("n_rows", F.lit(1).cast("bigint"))
    store.write_counts(source, count_both_keys(rows, campaigns, source))


def run_loads(
    store: CampaignStore,
    campaigns: DataFrame,
    rows_by_source: dict[str, DataFrame],
    order: Sequence[str],
    parts: Sequence[str] = ALL_PARTS,
    from_load: int | None = None,
    load_sequence: Sequence[int] | None = None,
) -> None:
    """Apply all loads, or those from ``from_load`` on, in one pass per source.

    With ``load_sequence``, the given loads are applied one after the other.
    The sources are independent and run at the same time.
    """
    if load_sequence is not None:
        chosen = [F.col("load_no") == n for n in load_sequence]
    else:
        chosen = [F.col("load_no") >= from_load if from_load is not None else F.col("load_no").isNotNull()]
    for condition in chosen:
        with ThreadPoolExecutor(max_workers=len(SOURCES)) as pool:
            list(pool.map(
                lambda item: load_source(store, campaigns, item[0], item[1].where(condition), order, parts), rows_by_source.items()
            ))


def stored_row_counts(store: CampaignStore, campaigns: DataFrame, table_names: Sequence[str]) -> DataFrame:
    """Rows stored per campaign and table (0 where none), for the given campaigns."""
    counts = None
    for name in table_names:
        part = store.keys(name).groupBy("campaign").agg(F.count(F.lit(1)).alias("rows"))
        part = part.withColumn("table_name", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    grid = campaigns.select("campaign").distinct().select(
        "campaign", F.explode(F.array(*[F.lit(n) for n in table_names])).alias("table_name")
    )
    out = grid.join(counts, ["campaign", "table_name"], "left")
    return out.select("campaign", "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def new_store(spark: SparkSession, purpose: str) -> CampaignStore:
    return CampaignStore(spark, new_work_dir(spark, purpose))


def load_typed_rows(store: CampaignStore, tables: Tables, sources=SOURCES, parts=ALL_PARTS, **kwargs) -> None:
    """Run the load job over the typed tables (file order ``seq``)."""
    run_loads(store, tables.campaigns, {s: tables.rows(s) for s in sources}, TYPED_ORDER, parts, **kwargs)


def load_line_frames(store: CampaignStore, campaigns: DataFrame, by_source: dict[str, DataFrame], **kwargs) -> None:
    """Run the load job over the lines of analysis files, given per source (complete files only)."""
    run_loads(store, campaigns, {s: L.ingest(lines, s) for s, lines in by_source.items()}, LINE_ORDER, **kwargs)


def load_file_lines(store: CampaignStore, tables: Tables, sources=SOURCES) -> None:
    """Run the load job over the tables of delivered file lines."""
    load_line_frames(store, tables.campaigns, {s: tables.lines(s) for s in sources})


def load_named_files(
    store: CampaignStore, folder: str, hbonds: str, buried_areas: str, campaign: str, mode_sep: str, receptor_sep: str
) -> None:
    """Load one bond file and one buried-area file of a folder as the campaign's next load.

    Names and folder follow no layout.  A missing file fails the run; a file
    with only a header stores nothing.
    """
    names = {SOURCE_HBONDS: hbonds, SOURCE_BURIED: buried_areas}
    load_no = max(store.loads(), default=0) + 1
    by_source = {s: read_named_file(store.spark, f"{folder}/{name}", campaign, load_no) for s, name in names.items()}
    separators = store.spark.createDataFrame(
        [(campaign, mode_sep, receptor_sep)], "campaign string, mode_sep string, receptor_sep string"
    )
    load_line_frames(store, separators, by_source)


# Reports of (spark, tables_dir): each runs the job into a fresh store.


def load_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every campaign's complete analysis files into its six tables; stored row counts."""
    tables = Tables(spark, tables_dir)
    store = new_store(spark, "load_campaign")
    load_file_lines(store, tables)
    with_files = None
    for s in SOURCES:
        part = L.complete_files_only(tables.lines(s)).select("campaign")
        with_files = part if with_files is None else with_files.unionByName(part)
    return stored_row_counts(store, with_files, list(STORED_TABLES))


def load_campaign_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill every campaign's six tables from the typed rows; stored row counts."""
    tables = Tables(spark, tables_dir)
    store = new_store(spark, "load_campaign_rows")
    load_typed_rows(store, tables)
    present = tables.hbonds.select("campaign").unionByName(tables.buried_areas.select("campaign"))
    return stored_row_counts(store, present, list(STORED_TABLES))


def _detail_columns(source: str) -> list[str]:
    return ["campaign", "pose", *[n for n, _ in DETAIL_BY_SOURCE[source].columns if n != "pose"]]


def load_hbond_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load bond files into the bond detail table and histograms; the stored detail rows."""
    store = new_store(spark, "load_hbond_files")
    load_file_lines(store, Tables(spark, tables_dir), sources=(SOURCE_HBONDS,))
    return store.read(DETAIL_BY_SOURCE[SOURCE_HBONDS]).select(*_detail_columns(SOURCE_HBONDS))


def load_buried_area_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load buried-area files into their detail table and histograms; the stored detail rows."""
    store = new_store(spark, "load_buried_area_files")
    load_file_lines(store, Tables(spark, tables_dir), sources=(SOURCE_BURIED,))
    return store.read(DETAIL_BY_SOURCE[SOURCE_BURIED]).select(*_detail_columns(SOURCE_BURIED))


def _upsert_detail(spark: SparkSession, tables_dir: str, source: str, purpose: str) -> CampaignStore:
    store = new_store(spark, purpose)
    load_typed_rows(store, Tables(spark, tables_dir), sources=(source,), parts=(DETAIL,))
    return store


def upsert_hbonds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert bond rows by pose, load by load; the stored ``hydrogen_all_res`` rows."""
    store = _upsert_detail(spark, tables_dir, SOURCE_HBONDS, "upsert_hbonds")
    return store.scan("hydrogen_all_res")


def upsert_buried_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert buried-area rows by pose, load by load; the stored ``buried_area_all_res`` rows."""
    store = _upsert_detail(spark, tables_dir, SOURCE_BURIED, "upsert_buried_areas")
    return store.scan("buried_area_all_res")


def histogram_rows(store: CampaignStore, sources=SOURCES) -> DataFrame:
    """Stored histograms as ``(campaign, histogram, key, number)``."""
    out = None
    for s in sources:
        for table in HISTOGRAMS_BY_SOURCE[s]:
            part = store.read(table).select(
                "campaign", F.lit(table.name).alias("histogram"), F.col(table.key).alias("key"), "number"
            )
            out = part if out is None else out.unionByName(part)
    return out


def upsert_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the four count histograms load by load; their stored rows."""
    store = new_store(spark, "upsert_histograms")
    load_typed_rows(store, Tables(spark, tables_dir), parts=(HISTOGRAMS,))
    return histogram_rows(store)


def scan_stored_hbonds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read back the stored bond detail table of every campaign."""
    store = _upsert_detail(spark, tables_dir, SOURCE_HBONDS, "scan_stored_hbonds")
    return scan_stored_table(store, "hydrogen_all_res")


def scan_stored_table(store: CampaignStore, table_name: str) -> DataFrame:
    """Any stored table by name, for all campaigns: its columns plus ``campaign``."""
    return store.scan(table_name)


def scan_stored_molecule_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read back ``hydrogen_all_res_histogram_molecule`` after the bond histograms are loaded."""
    store = new_store(spark, "scan_stored_table")
    load_typed_rows(store, Tables(spark, tables_dir), sources=(SOURCE_HBONDS,), parts=(HISTOGRAMS,))
    return scan_stored_table(store, "hydrogen_all_res_histogram_molecule")


# SQL statements of the stored results, for the tests.

UPSERT_HBONDS_SQL = """
SELECT campaign, ligand_atom, accept_or_donate, receptor_residue, receptor_atom, distance, angle, pose
FROM hbonds
QUALIFY row_number() OVER (PARTITION BY campaign, pose ORDER BY load_no DESC, seq DESC) = 1
"""

UPSERT_BURIED_AREAS_SQL = """
SELECT campaign, residue, buried_area_residue, residue_sasa_buried, pose
FROM buried_areas
QUALIFY row_number() OVER (PARTITION BY campaign, pose ORDER BY load_no DESC, seq DESC) = 1
"""

_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(11)||chr(12)"

SCAN_STORED_MOLECULE_HISTOGRAM_SQL = f"""
WITH k AS (
  SELECT h.campaign, h.load_no,
         trim(split_part(trim(split_part(h.pose, c.mode_sep, 1), {_WS}), c.receptor_sep, 2), {_WS}) AS molecule
  FROM hbonds h JOIN campaigns c ON c.campaign = h.campaign),
per_load AS (SELECT campaign, molecule, load_no, count(*) AS number FROM k GROUP BY ALL)
SELECT campaign, molecule, number FROM per_load
QUALIFY row_number() OVER (PARTITION BY campaign, molecule ORDER BY load_no DESC) = 1
"""

LOAD_CAMPAIGN_ROWS_SQL = f"""
WITH r AS (
  SELECT 'hydrogen_all_res' AS d, campaign, load_no, pose FROM hbonds
  UNION ALL SELECT 'buried_area_all_res', campaign, load_no, pose FROM buried_areas),
k AS (
  SELECT r.*, trim(split_part(r.pose, c.mode_sep, 1), {_WS}) AS recep_mol, c.receptor_sep
  FROM r JOIN campaigns c ON c.campaign = r.campaign),
m AS (SELECT k.*, trim(split_part(recep_mol, receptor_sep, 2), {_WS}) AS molecule FROM k)
SELECT campaign, d AS table_name, count(DISTINCT pose) AS rows FROM m GROUP BY ALL
UNION ALL SELECT campaign, d || '_histogram_recep_mol', count(DISTINCT recep_mol) FROM m GROUP BY ALL
UNION ALL SELECT campaign, d || '_histogram_molecule', count(DISTINCT molecule) FROM m GROUP BY ALL
"""


def table_differences(a: CampaignStore, b: CampaignStore, table_names: Sequence[str]) -> DataFrame:
    """Per campaign and table, the number of stored rows present in one store but not the other."""
    out = None
    for name in table_names:
        # Equal rows of the two stores cancel out, so each store is read once.
        both = a.read(name).withColumn("surplus", F.lit(1)).unionByName(b.read(name).withColumn("surplus", F.lit(-1)))
        diff = both.groupBy(*[c for c in both.columns if c != "surplus"]).agg(F.sum("surplus").alias("surplus"))
        part = diff.where(F.col("surplus") != 0).groupBy("campaign").agg(F.sum(F.abs("surplus")).alias("differing"))
        part = part.withColumn("table_name", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out


def repeat_load_unchanged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every load twice in a row and compare with applying each once.

    Output per campaign and table: rows stored after the doubled run and
    ``same_as_single``, true when its stored rows equal the single run's.
    """
    tables = Tables(spark, tables_dir)
    single = new_store(spark, "repeat_load_single")
    load_typed_rows(single, tables)
    doubled = new_store(spark, "repeat_load_doubled")
    load_typed_rows(doubled, tables, load_sequence=[n for n in single.loads() for _ in (0, 1)])
    present = tables.hbonds.select("campaign").unionByName(tables.buried_areas.select("campaign"))
    counts = stored_row_counts(doubled, present, list(STORED_TABLES))
    diffs = table_differences(single, doubled, list(STORED_TABLES))
    return counts.join(diffs, ["campaign", "table_name"], "left").select(
        "campaign", "table_name", "rows", F.coalesce(F.col("differing") == 0, F.lit(True)).alias("same_as_single")
    )


def _file_load_detail_sql(ingest_sql: str, columns: str) -> str:
    return f"""
WITH p AS ({ingest_sql})
SELECT {columns} FROM p
QUALIFY row_number() OVER (PARTITION BY campaign, pose ORDER BY load_no DESC, file_name DESC, line_no DESC) = 1
"""


def _sql_constants():
    from screenlake.plans.files import INGEST_BURIED_AREAS_SQL, INGEST_HBONDS_SQL

    hb = _file_load_detail_sql(
        INGEST_HBONDS_SQL,
        "campaign, pose, ligand_atom, accept_or_donate, receptor_residue, receptor_atom, distance, angle",
    )
    ba = _file_load_detail_sql(INGEST_BURIED_AREAS_SQL, "campaign, pose, residue, buried_area_residue, residue_sasa_buried")
    counts = f"""
WITH hb AS ({INGEST_HBONDS_SQL}), ba AS ({INGEST_BURIED_AREAS_SQL}),
r AS (SELECT 'hydrogen_all_res' AS d, campaign, pose FROM hb
      UNION ALL SELECT 'buried_area_all_res', campaign, pose FROM ba),
k AS (
  SELECT r.*, trim(split_part(r.pose, c.mode_sep, 1), {_WS}) AS recep_mol, c.receptor_sep
  FROM r JOIN campaigns c ON c.campaign = r.campaign),
m AS (SELECT k.*, trim(split_part(recep_mol, receptor_sep, 2), {_WS}) AS molecule FROM k),
counts AS (
  SELECT campaign, d AS table_name, count(DISTINCT pose) AS rows FROM m GROUP BY ALL
  UNION ALL SELECT campaign, d || '_histogram_recep_mol', count(DISTINCT recep_mol) FROM m GROUP BY ALL
  UNION ALL SELECT campaign, d || '_histogram_molecule', count(DISTINCT molecule) FROM m GROUP BY ALL),
with_files AS (
  SELECT DISTINCT campaign FROM hbond_lines WHERE NOT ends_with(file_name, '.partial')
  UNION SELECT DISTINCT campaign FROM buried_area_lines WHERE NOT ends_with(file_name, '.partial')),
names AS (SELECT unnest(['hydrogen_all_res', 'hydrogen_all_res_histogram_recep_mol',
                         'hydrogen_all_res_histogram_molecule', 'buried_area_all_res',
                         'buried_area_all_res_histogram_recep_mol', 'buried_area_all_res_histogram_molecule'])
                 AS table_name)
SELECT w.campaign, n.table_name, coalesce(c.rows, 0) AS rows
FROM with_files w JOIN names n ON true LEFT JOIN counts c ON c.campaign = w.campaign AND c.table_name = n.table_name
"""
    return hb, ba, counts


LOAD_HBOND_FILES_SQL, LOAD_BURIED_AREA_FILES_SQL, LOAD_CAMPAIGN_SQL = _sql_constants()

REPEAT_LOAD_UNCHANGED_SQL = f"SELECT *, true AS same_as_single FROM ({LOAD_CAMPAIGN_ROWS_SQL})"


def rows_after_each_load(store: CampaignStore) -> DataFrame:
    """Per table, campaign and load: the keys that it wrote, those new to the table, and all stored by then."""
    out = None
    for name in STORED_TABLES:
        table = STORED_TABLES[name]
        written = store.written(table).select("campaign", "load_no", F.col(table.key).alias("key")).distinct()
        first = F.min("load_no").over(Window.partitionBy("campaign", "key"))
        part = written.withColumn("first", first).groupBy("campaign", "load_no").agg(
            F.count(F.lit(1)).alias("written"), F.count_if(F.col("first") == F.col("load_no")).alias("new")
        )
        part = part.withColumn("table_name", F.lit(name))
        out = part if out is None else out.unionByName(part)
    so_far = Window.partitionBy("table_name", "campaign").orderBy("load_no")
    return out.select("table_name", "campaign", "load_no", "written", "new", F.sum("new").over(so_far).alias("rows"))


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of a load run: what each load wrote to each campaign's tables, and the rows stored after it.

    A load that replaced everything, or added nothing, stands out.
    """
    store = new_store(spark, "load_history")
    load_typed_rows(store, Tables(spark, tables_dir))
    return rows_after_each_load(store)
