"""Analysis-file lines: SQL comparisons and hand-built file shapes."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from screenlake.plans import files
from screenlake.schemas import SOURCE_BURIED, SOURCE_HBONDS
from screenlake.sources import lines as L

from .conftest import assert_same_rows, duck, duck_rows, spark_rows

ORACLE_CASES = [
    (files.drop_header_lines, files.DROP_HEADER_LINES_SQL),
    (files.typed_fields, files.TYPED_FIELDS_SQL),
    (files.ingest_hbonds, files.INGEST_HBONDS_SQL),
    (files.ingest_buried_areas, files.INGEST_BURIED_AREAS_SQL),
    (files.quarantine_malformed_lines, files.QUARANTINE_MALFORMED_LINES_SQL),
    (files.file_inventory, files.FILE_INVENTORY_SQL),
    (files.headerless_files, files.HEADERLESS_FILES_SQL),
    (files.repeated_data_lines, files.REPEATED_DATA_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, scale):
    import os

    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = query(spark, tables_dir)
    assert_same_rows(spark_rows(df), duck_rows(duck(tables_dir), sql, df.columns))


# Files below are built line by line and made up for the test.
LINE_SCHEMA = "campaign string, load_no int, file_name string, line_no bigint, line string"
HEADER = "# residue\tburied_area_residue[nm2]\tresidue_sasa_buried[%]\tpose"


def _lines(spark, file_name, texts, copies=()):
    rows = [("c", 1, file_name, i + 1, t) for i, t in enumerate(texts)]
    rows += [("c", 1, file_name, n, texts[n - 1]) for n in copies]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_buried_file_shapes(spark):
    texts = [
        HEADER + "\r",
        "TYR-9\t0.5\t0.25\tr_-_m+----+1\r",
        HEADER + "\r",  # header repeated mid-file
        'GLY-7\t0.2\t0.10\t"r_-_m+----+1"\textra\r',  # quotes kept, extra field ignored
        "\t0.1\t1e-2\tr_-_n+----+2\r",  # empty text stays empty
        "ÅLA-3\t0.3\t0.15\tr_-_ñ+----+1\r",  # non-ASCII accepted
    ]
    got = L.ingest(_lines(spark, "c/load_01/b/all-residue_buried_areas.dat", texts, copies=(2,)), SOURCE_BURIED)
    rows = sorted((r.line_no, r.residue, r.buried_area_residue, r.residue_sasa_buried, r.pose) for r in got.collect())
    assert rows == [
        (2, "TYR-9", 0.5, 0.25, "r_-_m+----+1"),
        (4, "GLY-7", 0.2, 0.10, '"r_-_m+----+1"'),
        (5, "", 0.1, 0.01, "r_-_n+----+2"),
        (6, "ÅLA-3", 0.3, 0.15, "r_-_ñ+----+1"),
    ]


def test_headerless_file_loses_first_line_and_copies(spark):
    texts = ["A-1\t0.1\t0.1\tr_-_m+----+1", "B-2\t0.2\t0.2\tr_-_m+----+1", "A-1\t0.1\t0.1\tr_-_m+----+1"]
    got = L.ingest(_lines(spark, "c/load_01/b/x.dat", texts), SOURCE_BURIED)
    assert [r.residue for r in got.collect()] == ["B-2"]


def test_header_without_space_is_not_a_copy(spark):
    texts = ["# ligand_atom\tx", "#ligand_atom\tx"]
    data = L.data_lines(_lines(spark, "f.dat", texts)).collect()
    assert [r.line for r in data] == ["#ligand_atom\tx"]


def test_header_only_and_empty_files_give_no_rows(spark):
    assert L.ingest(_lines(spark, "f.dat", [HEADER]), SOURCE_BURIED).count() == 0
    empty = spark.createDataFrame([], LINE_SCHEMA)
    assert L.ingest(empty, SOURCE_BURIED).count() == 0


@pytest.mark.parametrize(
    "bad,reason",
    [("A-1\t0.1\tr_-_m+----+1", "short"), ("", "short"), ("A-1\tn/a\t0.1\tr_-_m+----+1", "bad_number"),
     ("A-1\t\t0.1\tr_-_m+----+1", "bad_number")],
)
def test_malformed_line_fails_naming_it(spark, bad, reason):
    texts = [HEADER, "A-1\t0.1\t0.1\tr_-_m+----+1", bad]
    lines = _lines(spark, "c/load_01/b/all-residue_buried_areas.dat", texts)
    with pytest.raises((PySparkException, CapturedException)) as err:
        L.ingest(lines, SOURCE_BURIED).select("pose").collect()
    assert "all-residue_buried_areas.dat:3" in str(err.value)
    judged = files.malformed_lines(lines, SOURCE_BURIED).collect()
    assert [(r.line_no, r.reason) for r in judged] == [(3, reason)]


def test_partial_files_are_skipped_by_ingest(spark):
    texts = [HEADER, "A-1\tn/a\t0.1\tr_-_m+----+1"]
    lines = _lines(spark, "c/load_01/b/all-residue_buried_areas.dat.partial", texts)
    assert L.ingest(lines, SOURCE_BURIED).count() == 0


def test_hbond_fields_by_position(spark):
    texts = ["# h", "LIG-O\taccepts_from\tASP-1\tN\t2.5\t-1.5E+1\tr_-_m+----+1\tignored"]
    got = L.ingest(_lines(spark, "f.dat", texts), SOURCE_HBONDS).collect()
    assert [(r.ligand_atom, r.receptor_residue, r.distance, r.angle, r.pose) for r in got] == [
        ("LIG-O", "ASP-1", 2.5, -15.0, "r_-_m+----+1")
    ]


def test_malformed_lines_lie_apart_from_good_ones(spark, small_dir, tmp_path):
    files.separate_malformed_lines(spark, small_dir, str(tmp_path / "lines"))
    bad = spark.read.parquet(str(tmp_path / "lines" / "malformed=true"))
    good = spark.read.parquet(str(tmp_path / "lines" / "malformed=false"))
    columns = ["file_name", "line_no", "line"]
    assert bad.where("reason is null").count() == 0 and good.where("reason is not null").count() == 0
    bonds = bad.union(good).where("source = 'hbonds'").select(columns)
    assert sorted(bonds.collect()) == sorted(files.drop_header_lines(spark, small_dir).collect())


LINE_TABLE = "campaign string, load_no int, file_name string, line_no bigint, line string"


def test_files_delivered_once_are_not_shuffled(spark, tmp_path):
    """Lines made up for the test: file a has more numbers than one bitmap holds."""
    lines = [("c", 1, "a.dat", i, f"x{i % 7}\r" if i % 2 else f"x{i % 7}") for i in range(1, 40_000)]
    lines += [("c", 1, "b.dat", i, "same") for i in (2, 3, 70_000)]  # no first line, so no header
    spark.createDataFrame(lines, LINE_TABLE).write.parquet(str(tmp_path / "once"))
    once = L.clean_lines(spark.read.parquet(str(tmp_path / "once")))
    assert "Exchange hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
    expected = sorted((*row[:4], row[4].rstrip("\r"), row[2] == "a.dat" and row[3] % 7 == 1) for row in lines)
    assert sorted(map(tuple, once.collect())) == expected
    # A second delivery of some lines changes nothing.
    twice = spark.createDataFrame(lines + lines[32_000:33_000] + lines[-1:], LINE_TABLE)
    assert sorted(map(tuple, L.clean_lines(twice).collect())) == expected
