"""Loading into an external store that upserts by primary key on insert.

Some teams keep the six campaign tables in a wide-column database whose
insert replaces the row with the same primary key, written through the
database's Spark connector (a data source ``format`` with options naming
the key space and table).  There an upsert needs no merge: each load is
reduced to one row per key and appended, loads in order.  The reduction
must come first, because the parallel writes of one job have no order
among themselves.

The connector is not part of this library and this path is untested here;
:func:`load_into_keyed_store` is exercised in the tests with Spark's no-op
sink only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlake.operators.current import last_row_per_key
from screenlake.operators.histograms import load_histograms
from screenlake.operators.checks import refuse_empty
from screenlake.schemas import DETAIL_BY_SOURCE, HISTOGRAMS_BY_SOURCE, StoredTable

# Options of one table in the external store, e.g. {"keyspace": ks, "table": name}.
TableOptions = Callable[[str, StoredTable], dict[str, str]]


def load_into_keyed_store(
    rows_by_source: dict[str, DataFrame],
    campaigns: DataFrame,
    order: Sequence[str],
    loads: Sequence[int],
    sink_format: str,
    table_options: TableOptions,
) -> None:
    """Append each load's reduced rows, load after load, to a key-upserting store.

    ``table_options(campaign_independent_name, table)`` gives the writer
    options of a table; rows keep their ``campaign`` column so that a store
    keyed by (campaign, key) or one table per campaign can both be served.
    """
    for load_no in loads:
        for source, rows in rows_by_source.items():
            load_rows = rows.where(F.col("load_no") == load_no)
            detail_table = DETAIL_BY_SOURCE[source]
            fields = [n for n, _ in detail_table.columns]
            detail = refuse_empty(last_row_per_key(load_rows, ("campaign", "pose"), order, fields), "pose", "pose")
            _append(detail.select(*detail_table.public_columns), sink_format, table_options(source, detail_table))
            pairs, molecules = load_histograms(load_rows, campaigns)
            for table, counts in zip(HISTOGRAMS_BY_SOURCE[source], (pairs, molecules)):
                counts = refuse_empty(counts, table.key, table.key)
                _append(counts.select(*table.public_columns), sink_format, table_options(source, table))


def _append(rows: DataFrame, sink_format: str, options: dict[str, str]) -> None:
    rows.write.format(sink_format).options(**options).mode("append").save()
