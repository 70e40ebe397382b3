"""External keyspaces, one per campaign, with files in place of a database."""

from __future__ import annotations

import pytest

from screenlake.plans import keyspaces as K
from screenlake.plans import load
from screenlake.session import new_work_dir
from screenlake.sources.keyspaces import files_under, read_keyspace_table

from .conftest import assert_same_rows, duck, duck_rows, spark_rows


def test_round_trip(spark, small_dir):
    target = files_under(new_work_dir(spark, "keyspaces-test"))
    contents = K.publish_campaign_keyspaces(spark, small_dir, target)
    con = duck(small_dir)
    assert_same_rows(spark_rows(contents), duck_rows(con, K.PUBLISH_CAMPAIGN_KEYSPACES_SQL, contents.columns))
    keyspace = contents.first().keyspace
    rows = read_keyspace_table(spark, target, keyspace, "hydrogen_all_res")
    stored = f"SELECT * FROM ({load.UPSERT_HBONDS_SQL}) WHERE campaign = '{keyspace}'"
    assert_same_rows(spark_rows(rows), duck_rows(con, stored, rows.columns))
    counts = read_keyspace_table(spark, target, keyspace, "hydrogen_all_res_histogram_molecule")
    assert dict(counts.dtypes) == {"molecule": "string", "number": "int"}
    for place in (("unknown", "hydrogen_all_res"), (keyspace, "unknown")):
        with pytest.raises(Exception, match="unknown"):
            read_keyspace_table(spark, target, *place)
