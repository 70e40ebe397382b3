"""Command-line entry of the load jobs, for ``spark-submit`` (or ``python -m screenlake.cli``).

    spark-submit --py-files screenlake.zip screenlake/cli.py load-files --analysis-root ROOT --campaigns CAMPAIGNS --store STORE
    spark-submit --py-files screenlake.zip screenlake/cli.py load-rows  --tables-dir DIR --store STORE [--from-load N]
    spark-submit --py-files screenlake.zip screenlake/cli.py stream-files --landing LANDING --campaigns CAMPAIGNS --store STORE \
        --checkpoint CHECKPOINT [--until-caught-up]
    spark-submit --py-files screenlake.zip screenlake/cli.py compact --store STORE --target NEW_STORE

``load-files`` reads analysis text files laid out as
``ROOT/<campaign>/load_<NN>/<batch>/<name>`` and applies every load in order
to the six tables of each campaign in STORE; ``CAMPAIGNS`` is a Parquet
dataset of campaign settings (name, separators, cut-offs, receptors).
``load-rows`` does the same from typed ``hbonds`` and ``buried_areas``
tables.  Both print the stored row count of every campaign table.
``stream-files`` keeps the six tables current from line files landing in
``LANDING`` (Parquet with ``source, campaign, load_no, file_name, line_no,
line``, whole analysis files per landed file); it runs until stopped, or
until the landed files are processed with ``--until-caught-up``.
``compact`` copies a store that streams have written in many small parts to
a new one, where each load is in one.  Stop the streams meanwhile.
"""

from __future__ import annotations

import argparse

from screenlake.plans import load
from screenlake.schemas import SOURCE_BURIED, SOURCE_HBONDS, STORED_TABLES
from screenlake.session import build_session
from screenlake.sources.store import CampaignStore
from screenlake.sources.tables import Tables
from screenlake.sources.text import lines_of, read_analysis_lines, read_named_file
from screenlake.streaming import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="screenlake")
    sub = parser.add_subparsers(dest="command", required=True)
    files = sub.add_parser("load-files", help="load analysis text files")
    files.add_argument("--analysis-root", required=True, help="folder of <campaign>/load_<NN>/<batch>/<name> files")
    files.add_argument("--campaigns", required=True, help="Parquet dataset of campaign settings")
    files.add_argument("--store", required=True, help="campaign store folder (shared by all executors)")
    named = sub.add_parser("load-named", help="load two analysis files into one campaign")
    named.add_argument("--hbonds", required=True, help="hydrogen-bond file")
    named.add_argument("--buried-areas", required=True, help="buried-area file")
    named.add_argument("--campaign", required=True, help="campaign that the files belong to")
    named.add_argument("--load-no", type=int, default=1, help="number of this load of the campaign")
    named.add_argument("--campaigns", required=True, help="Parquet dataset of campaign settings")
    named.add_argument("--store", required=True, help="campaign store folder (shared by all executors)")
    rows = sub.add_parser("load-rows", help="load typed bond and buried-area tables")
    rows.add_argument("--tables-dir", required=True, help="folder holding campaigns, hbonds and buried_areas")
    rows.add_argument("--store", required=True, help="campaign store folder (shared by all executors)")
    rows.add_argument("--from-load", type=int, default=None, help="apply only this load and later ones, as after a run that stopped in it")
    stream = sub.add_parser("stream-files", help="keep the tables current from landing line files")
    stream.add_argument("--landing", required=True, help="folder where whole files land as line rows")
    stream.add_argument("--campaigns", required=True, help="Parquet dataset of campaign settings")
    stream.add_argument("--store", required=True, help="campaign store folder (shared by all executors)")
    stream.add_argument("--checkpoint", required=True, help="streaming checkpoint folder")
    stream.add_argument("--until-caught-up", action="store_true", help="stop once the landed files are processed")
    compact = sub.add_parser("compact", help="copy a store, with each load in one part")
    compact.add_argument("--store", required=True, help="campaign store folder")
    compact.add_argument("--target", required=True, help="folder of the new store")
    args = parser.parse_args(argv)

    spark = build_session()
    store = CampaignStore(spark, args.store)
    if args.command == "compact":
        for table in (*STORED_TABLES.values(), *jobs.STREAM_TABLES):
            store.copy_merged(table, CampaignStore(spark, args.target))
        return
    if args.command == "stream-files":
        lines = jobs.line_stream(spark, args.landing, with_source=True)
        query = jobs.start_campaign_file_stream(
            lines, spark.read.parquet(args.campaigns), store, args.checkpoint, "campaign_files",
            available_now=args.until_caught_up,
        )
        query.awaitTermination()
        return
    if args.command in ("load-files", "load-named"):
        if args.command == "load-files":
            lines = read_analysis_lines(spark, args.analysis_root)
            by_source = {s: lines_of(lines, s) for s in (SOURCE_HBONDS, SOURCE_BURIED)}
        else:
            paths = {SOURCE_HBONDS: args.hbonds, SOURCE_BURIED: args.buried_areas}
            by_source = {s: read_named_file(spark, p, args.campaign, args.load_no) for s, p in paths.items()}
        load.load_line_frames(store, spark.read.parquet(args.campaigns), by_source)
        present = by_source[SOURCE_HBONDS].select("campaign").unionByName(by_source[SOURCE_BURIED].select("campaign"))
    else:
        tables = Tables(spark, args.tables_dir)
        load.load_typed_rows(store, tables, from_load=args.from_load)
        present = tables.hbonds.select("campaign").unionByName(tables.buried_areas.select("campaign"))
    for row in load.stored_row_counts(store, present, list(STORED_TABLES)).orderBy("campaign", "table_name").toLocalIterator():
        print(*row, sep="\t")


if __name__ == "__main__":
    main()
