"""Command-line interface to initialize, load and query a store and publish its marts.

Every command prints its report to standard output, as one JSON object per line.
"""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json

from vacancylake.marts import MARTS
from vacancylake.plans import load, publish
from vacancylake.plans.ingest import ingest_files
from vacancylake.plans.reclassify import reclassify
from vacancylake.quality import constraints, health, payloads
from vacancylake.reports import slices
from vacancylake.reports.drill_down import get_vacancy_details
from vacancylake.schemas import INPUT_SCHEMAS, STORE_SCHEMAS
from vacancylake.session import build_session
from vacancylake.sources.published import PublishedTables
from vacancylake.sources.tables import StoreTables, create_small_table, spread
from vacancylake.store import registry
from vacancylake.store.closing import close_unseen
from vacancylake.store.compaction import compact
from vacancylake.store.export import export_records, list_exported_sources
from vacancylake.store.folding import CodeMappings, merge_codes
from vacancylake.store.purge import purge_closed
from vacancylake.store.staged import insert_if_absent
from vacancylake.store.store import Store
from vacancylake.vocabulary import KNOWN_SOURCES, SENIORITY_LEVELS

Command = Callable[[Store, argparse.Namespace], DataFrame]

_SLICES = {
    "trends": slices.skill_trends,
    "premiums": slices.salary_premiums,
    "spread": slices.skill_spread,
    "entry-level": slices.entry_level_cohorts,
}
_OVERVIEWS = {
    "roles": slices.role_sizes,
    "readiness": health.readiness,
    "constraints": constraints.store_violations,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to the process arguments."""
    args = _build_parser().parse_args(argv)
    report = args.command(Store(build_session(), args.store), args)
    for (line,) in report.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)


def _init(store: Store, args: argparse.Namespace) -> DataFrame:
    """Create any missing store tables."""
    store.create()
    if args.copy_from:
        store.fill(
            StoreTables.in_folder(store.spark, args.copy_from),
            () if args.unchecked else STORE_SCHEMAS,
        )
    if args.database:
        store.expose(args.database)
    return store.sizes()


def _seed(store: Store, args: argparse.Namespace) -> DataFrame:
    """Insert manually prepared, normalized records without overwriting existing rows."""
    insert_if_absent(store.create(), _read(store, "staged_vacancies", args.paths))
    return store.sizes()


def _ingest(store: Store, args: argparse.Namespace) -> DataFrame:
    """Ingest JSON, CSV or JSON Lines files from one source, loading each file atomically."""
    report = ingest_files(store, args.paths, args.source, dry_run=args.dry_run)
    return report.set_aside if args.show_set_aside else report.files.orderBy("file_id")


def _load(store: Store, args: argparse.Namespace) -> DataFrame:
    """Load the batches of a Parquet feed that are not in the store yet."""
    feed = spread(_read(store, "source_records", args.paths))
    if args.dry_run:
        return load.dry_run(feed).orderBy("batch_id")
    snapshot = store.commit(load.prepare_pending_load(store.create(), feed))
    return load.read_commit_log_rows(snapshot, load.BATCH_LOG).orderBy("batch_id")


def _reclassify(store: Store, args: argparse.Namespace) -> DataFrame:
    """Rebuild roles, levels and skill links from the stored payloads using new taxonomy rules."""
    reclassify(store, _read(store, "taxonomy_rules", args.paths))
    return slices.role_sizes(store.tables())


def _register(store: Store, args: argparse.Namespace) -> DataFrame:
    """Register the roles and skills in the taxonomy rules, unless any of them violates a constraint."""
    registration = registry.register(
        store,
        registry.candidates_from_rules(_read(store, "taxonomy_rules", args.paths)),
    )
    return registration.codes.withColumn(
        "committed", lit(registration.committed)
    ).orderBy("kind", "code")


def _close(store: Store, args: argparse.Namespace) -> DataFrame:
    """Close vacancies that have not been collected or seen in a feed since the cutoff time."""
    outcomes = close_unseen(
        store, spread(_read(store, "source_records", args.paths)), args.since
    )
    return outcomes.groupBy("outcome").count().orderBy("outcome")


def _fold(store: Store, args: argparse.Namespace) -> DataFrame:
    """Merge duplicate or retired roles and skills into their replacements."""
    merge_codes(store, CodeMappings(dict(args.role), dict(args.skill)))
    return store.sizes()


def _compact(store: Store, args: argparse.Namespace) -> DataFrame:
    """Compact the store, dropping superseded rows and optimizing the layout for joins and selective reads."""
    compact(store, args.buckets)
    return store.sizes()


def _unused(store: Store, _: argparse.Namespace) -> DataFrame:
    """List folders not referenced by the current version. Delete them only once older versions have no readers."""
    return create_small_table(store.spark, zip(store.unused_folders()), "folder string")


def _export(store: Store, args: argparse.Namespace) -> DataFrame:
    """Export all vacancies as records and print each source's folder, which `ingest` can read directly."""
    export = export_records(
        store.tables(),
        PublishedTables(store.spark, args.output),
        file_format=args.format,
    )
    return create_small_table(
        store.spark,
        list_exported_sources(export).items(),
        "folder string, source_name string",
    )


def _purge(store: Store, args: argparse.Namespace) -> DataFrame:
    """Delete closed vacancies collected before the cutoff time."""
    purge_closed(store, args.before)
    return store.sizes()


def _publish(store: Store, args: argparse.Namespace) -> DataFrame:
    """Write the five marts as Parquet and JSON, and print their control totals."""
    published = publish.publish_marts(
        store.tables(), PublishedTables(store.spark, args.output)
    )
    return publish.control_totals(published.read).orderBy("mart", "role_code")


def _report(store: Store, args: argparse.Namespace) -> DataFrame:
    """Print a filtered mart or an overview of the store."""
    if args.name in _OVERVIEWS:
        return _OVERVIEWS[args.name](store.tables())
    selection = slices.Selection(args.role, args.level, args.skill, args.period)
    if args.name == "top-skills":
        return slices.top_skills(store.tables(), selection, args.rank_limit)
    return _SLICES[args.name](store.tables(), selection)


def _drill_down(store: Store, args: argparse.Namespace) -> DataFrame:
    """Print the open vacancies that contribute to the metrics for a role and skill."""
    return get_vacancy_details(
        store.tables(), args.role, args.skill, args.level, args.month
    )


def _search(store: Store, args: argparse.Namespace) -> DataFrame:
    """Print the vacancies whose raw payload contains the given JSON object."""
    return payloads.search(store.tables(), args.pattern)


def _sql(store: Store, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement against the six tables and five marts."""
    tables = store.tables()
    views = {name: tables[name] for name in STORE_SCHEMAS} | {
        name: mart(tables) for name, mart in MARTS.items()
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return store.spark.sql(args.statement)


def _read(store: Store, table_name: str, paths: Sequence[str]) -> DataFrame:
    return store.spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(*paths)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vacancylake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("store", help="the folder of the store")
        return subparser

    init_parser = add_command("init", _init)
    init_parser.add_argument(
        "--copy-from", metavar="FOLDER", help="replace its tables by those of a folder"
    )
    init_parser.add_argument(
        "--unchecked",
        action="store_true",
        help="copy them even if they break a constraint",
    )
    init_parser.add_argument(
        "--database",
        help="keep its tables and marts current in this database of the catalog",
    )

    add_command("seed", _seed).add_argument(
        "paths", nargs="+", help="Parquet files of staged vacancies"
    )

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("paths", nargs="+", help="files, folders or globs")
    ingest_parser.add_argument("--source", choices=KNOWN_SOURCES, default="manual")
    ingest_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="check the files and leave the store alone",
    )
    ingest_parser.add_argument(
        "--show-set-aside",
        action="store_true",
        help="print the records left out, not the files",
    )

    load_parser = add_command("load", _load)
    load_parser.add_argument("paths", nargs="+", help="Parquet files of source records")
    load_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="check all batches and leave the store alone",
    )

    add_command("reclassify", _reclassify).add_argument(
        "paths", nargs="+", help="Parquet files of taxonomy rules"
    )
    add_command("register", _register).add_argument(
        "paths", nargs="+", help="Parquet files of taxonomy rules"
    )

    close_parser = add_command("close", _close)
    close_parser.add_argument(
        "since", type=datetime.fromisoformat, help="an ISO 8601 time, by default in UTC"
    )
    close_parser.add_argument(
        "paths", nargs="*", help="Parquet files of source records"
    )

    fold_parser = add_command("fold", _fold)
    for flag in ("--role", "--skill"):
        fold_parser.add_argument(
            flag,
            nargs=2,
            action="append",
            default=[],
            metavar=("OLD", "NEW"),
            help="may be repeated",
        )

    export_parser = add_command("export", _export)
    export_parser.add_argument("output", help="the folder of the export")
    export_parser.add_argument("--format", choices=["json", "csv"], default="json")

    add_command("compact", _compact).add_argument(
        "--buckets", type=int, help="by default one for half a million vacancies"
    )
    add_command("unused", _unused)
    add_command("purge", _purge).add_argument(
        "before",
        type=datetime.fromisoformat,
        help="an ISO 8601 time, by default in UTC",
    )
    add_command("publish", _publish).add_argument(
        "output", help="the folder of the published marts"
    )
    add_command("sql", _sql).add_argument("statement", help="a query in Spark SQL")
    add_command("search", _search).add_argument(
        "pattern", type=json.loads, help='such as {"tags": ["relocation"]}'
    )

    drill_down_parser = add_command("drill-down", _drill_down)
    drill_down_parser.add_argument("role", help="a role code")
    drill_down_parser.add_argument("skill", help="a skill slug")
    drill_down_parser.add_argument(
        "--level", action="append", choices=SENIORITY_LEVELS, help="may be repeated"
    )
    drill_down_parser.add_argument(
        "--month", action="append", metavar="YYYY-MM", help="may be repeated"
    )

    report_parser = add_command("report", _report)
    report_parser.add_argument("name", choices=["top-skills", *_SLICES, *_OVERVIEWS])
    report_parser.add_argument("--role", help="a role code")
    report_parser.add_argument(
        "--level", action="append", choices=SENIORITY_LEVELS, help="may be repeated"
    )
    report_parser.add_argument(
        "--skill", action="append", help="a skill slug; may be repeated"
    )
    report_parser.add_argument(
        "--period", metavar="YYYY-MM", help="the month of a trend"
    )
    report_parser.add_argument(
        "--rank-limit", type=int, default=10, help="top skills per role and level"
    )
    return parser
