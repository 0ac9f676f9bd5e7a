"""Command line: list the queries, run one into a Parquet folder, or load the star schema.

    python -m epistar list
    python -m epistar run daily_new_cases_by_place --root /data/raw --out /data/out/daily_new
    python -m epistar star --root /data/raw --schema gold --mode overwrite

``--master`` and ``--conf key=value`` are passed to the session builder; on a
cluster they usually come from ``spark-submit`` instead.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
from collections.abc import Callable

import epistar.plans


def available_queries() -> dict[str, tuple[Callable, str]]:
    """Every ``<query>_at(spark, root)`` function of the analysis modules, with a one-line summary."""
    found = {}
    for info in pkgutil.iter_modules(epistar.plans.__path__):
        module = importlib.import_module(f"epistar.plans.{info.name}")
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.endswith("_at") and not attr.startswith("_") and callable(fn):
                name = attr[: -len("_at")]
                doc = (getattr(module, name, fn).__doc__ or "").strip()
                found[name] = (fn, doc.splitlines()[0] if doc else "")
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="epistar", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query over the raw feeds and write the result as Parquet")
    run.add_argument("query")
    run.add_argument("--root", required=True, help="folder holding <feed>.parquet")
    run.add_argument("--out", required=True, help="output folder (replaced only when the query succeeds)")
    star = sub.add_parser("star", help="build and load the star schema")
    star.add_argument("--root", required=True)
    star.add_argument("--schema", required=True)
    star.add_argument("--mode", choices=["append", "overwrite"], required=True)
    snapshot = sub.add_parser("snapshot", help="copy every raw feed to its own Parquet folder")
    snapshot.add_argument("--root", required=True)
    snapshot.add_argument("--out", required=True)
    replicate = sub.add_parser("replicate", help="empty and reload the warehouse tables from the raw tables of a database")
    replicate.add_argument("--source", required=True, help="database holding the raw tables")
    replicate.add_argument("--schema", required=True, help="schema of the existing tables to refresh")
    replicate.add_argument("--malformed-dates", choices=["fail", "quarantine"], default="fail")
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.command == "list":
        for name, (_, summary) in queries.items():
            print(f"{name}: {summary}")
        return

    from epistar.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session("epistar", args.master, conf)
    if args.command == "run":
        from epistar.sinks.files import replace_parquet_folder

        rows = replace_parquet_folder(queries[args.query][0](spark, args.root), args.out)
        print(f"{args.query}: {rows} rows written to {args.out}")
    elif args.command == "snapshot":
        from epistar.jobs.snapshot import snapshot_tables
        from epistar.sources.tables import RAW_TABLES, read_raw_table

        for row in snapshot_tables(spark, args.out, RAW_TABLES, lambda t: read_raw_table(spark, args.root, t)).collect():
            print(*row)
    elif args.command == "replicate":
        from epistar.jobs.replicate import DEFAULT_QUERIES, replicate_tables

        for row in replicate_tables(spark, args.schema, DEFAULT_QUERIES, args.source, args.malformed_dates).collect():
            print(f"{row.table_name}: {row.rows} rows, {row.quarantined} set aside")
    else:
        from epistar.jobs.star_schema import build_star_schema
        from epistar.sources.tables import RawTables

        raw = RawTables(spark, args.root)
        for row in build_star_schema(spark, raw.boletim, raw.caso, raw.obito_cartorio, args.schema, args.mode).collect():
            print(f"{row.table_name}: {row.rows} rows")


if __name__ == "__main__":
    main()
