"""Command-line interface: ``python -m outlay COMMAND``. A failed job exits with status 1."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from outlay import catalog
from outlay.operators.gates import GateFailure
from outlay.operators.profiling import profile_schema
from outlay.plans import (
    auditing,
    dashboard,
    derived,
    extracts,
    landing,
    map_layer,
    maps,
    panels,
    publishing,
    refresh,
    rollups,
    search,
    sliders,
    summaries,
)
from outlay.plans.dashboard_release import Dashboard
from outlay.plans.published import read_current_release
from outlay.plans.releases import Releases
from outlay.plans.selections import GLOBAL, LOCAL, Selection
from outlay.schemas import PUBLISHED_SCHEMA, SOURCE_TABLE_SCHEMAS
from outlay.session import create_session
from outlay.sources.tables import read_table, scan_parquet, scan_source
from outlay.streaming.current import CurrentContracts
from outlay.streaming.job import read_file_stream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]
Subparsers = argparse._SubParsersAction

# Exceptions caused by invalid data, paths or options. Anything else is a bug and propagates with its traceback.
JOB_ERRORS = (GateFailure, OSError, ValueError, PySparkException, Py4JJavaError)

MAP_VIEWS = {
    "coverage": maps.region_coverage,
    "choropleth": maps.shade_boundaries,
    "labels": maps.match_place_labels,
    "sites": maps.place_in_boundaries,
}


def _run_land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the source datasets into the raw layer, skipping those that already exist."""
    if options.with_details and not options.details:
        raise ValueError("--with-details needs --details")
    sources = landing.contract_sources(options.source, options.details)
    landing.ingest_missing(spark, sources, options.data_dir, options.with_details)


def _run_describe(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the columns and types of any CSV or Parquet dataset."""
    return profile_schema(
        scan_source(spark, options.source, landing.raw_candidates(options.data_dir))
    )


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile a source with any schema: types, missing values, duplicate rows and duplicate keys."""
    return auditing.audit_source(spark, options.data_dir, options.source, options.key)


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean the raw contracts, apply the quality gates and write the published table."""
    output_dir = options.output_dir or options.data_dir
    if options.from_stream:
        contracts = (
            CurrentContracts(spark, options.from_stream)
            .result()
            .select(*PUBLISHED_SCHEMA.names)
        )
        publishing.publish_candidate(
            contracts, contracts.count(), output_dir
        ).or_raise()
    else:
        publishing.publish_source(spark, options.data_dir, output_dir, options.source)
    derived.bring_up_to_date(spark, output_dir, options.data_dir)


def _run_summarise(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the five summary tables from the raw contracts."""
    output_dir = options.output_dir or options.data_dir
    summaries.build_marts(
        publishing.admit_source(spark, options.data_dir, output_dir), output_dir
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the land, publish and summarise stages, stopping at the first failure."""
    return refresh.refresh(
        spark, options.source, options.data_dir, options.output_dir or options.data_dir
    )


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the contracts, filter options, precomputed panels, map coverage and search index as one release."""
    features = map_layer.scan_boundaries(spark, options.boundaries)
    target = Dashboard(
        spark,
        options.dashboard_dir,
        features,
        derived.optional_details(spark, options.data_dir),
    )
    if options.refresh:
        target.refresh(options.refresh, options.data_dir)
        return
    if options.from_stream:
        contracts = CurrentContracts(spark, options.from_stream).result()
    else:
        contracts = read_current_release(spark, options.data_dir)
    feed_row_count = sum(scan_parquet(spark, path).count() for path in options.feed)
    target.release(
        contracts,
        read_table(spark, options.data_dir, landing.RAW_DATASET).count()
        + feed_row_count,
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the published table as small per-region files with a manifest, for browser download."""
    return extracts.export_extracts(
        read_current_release(spark, options.data_dir),
        options.export_dir,
        options.extract_rows,
    )


def _build_selection(options: argparse.Namespace) -> Selection:
    field_values = {
        field.name: getattr(options, field.name)
        for field in dataclasses.fields(Selection)
    }
    return Selection(
        **{name: value for name, value in field_values.items() if value is not None}
    )


def _run_slider(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Return the panels for one slider position of a local selection. All positions are precomputed once per release."""
    slider_moves = derived.current_moves(
        spark, options.data_dir, _build_selection(options)
    )
    return sliders.stored_move(slider_moves, options.handle, options.value).orderBy(
        "panel", "sort_position"
    )


def _run_drilldown(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Return the dashboard's five panels for one selection."""
    selection = _build_selection(options)
    if options.stored and selection.scope == GLOBAL:
        panels_df = rollups.stored_drilldown(
            derived.current_panels(spark, options.data_dir), selection
        )
    else:
        panels_df = panels.drilldown(
            read_current_release(spark, options.data_dir), selection
        )
    return panels_df.orderBy("panel", "sort_position")


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run SQL against the published table, exposed as "contracts"."""
    return dashboard.query_view(
        read_current_release(spark, options.data_dir),
        options.statement,
        dict(options.param),
    )


def _run_search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rank the published contracts by the keyword relevance of their descriptions and remarks."""
    if options.indexed or derived.is_released(
        spark, options.data_dir, search.INDEX_DATASET
    ):
        postings = derived.current_index(spark, options.data_dir)
        matches = search.search_index(postings, [options.text], options.limit)
    else:
        details = derived.optional_details(spark, options.data_dir)
        matches = search.search(
            read_current_release(spark, options.data_dir),
            details,
            [options.text],
            options.limit,
        )
    return matches.orderBy("sort_position")


def _run_layer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the region picker's map layer from a GeoJSON file."""
    contracts = read_current_release(spark, options.data_dir)
    output_dir = options.output_dir or options.data_dir
    return map_layer.outline(
        map_layer.write_layer(contracts, options.boundaries, output_dir)
    )


def _run_map(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Join the published contracts to the boundaries in a GeoJSON file or a saved map layer."""
    features = map_layer.scan_boundaries(spark, options.boundaries)
    return MAP_VIEWS[options.view](
        contracts=read_current_release(spark, options.data_dir), features=features
    )


def _run_merge(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge batches of raw contract versions into a published table, skipping those already merged."""
    releases = Releases(spark, options.releases_dir)
    releases.start(read_table(spark, options.data_dir, landing.RAW_DATASET))
    for name, path in options.delivery:
        releases.merge(name, scan_parquet(spark, path))
    derived.bring_up_to_date(spark, options.releases_dir, options.data_dir)
    return releases.changes_since_start()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job on the files in a directory, resuming from its last checkpoint."""
    job = catalog.STREAM_JOBS[options.job].from_data_dir(
        spark, options.job_dir, options.data_dir
    )
    stream_df = read_file_stream(
        spark, options.arrivals_dir, SOURCE_TABLE_SCHEMAS[job.source_table]
    )
    job.start(stream_df, options.every).awaitTermination()
    return job.result()


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query against the data directory."""
    query = catalog.queries()[options.query]
    if not options.output_dir:
        return query(spark, options.data_dir)
    if "output_dir" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{options.query} keeps no tables of its own; use --output to write its result"
        )
    return query(spark, options.data_dir, output_dir=options.output_dir)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not name or not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _add_command(
    subparsers: Subparsers, name: str, handler: Command, has_result: bool = True
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(
        name,
        help=handler.__doc__,
        description=handler.__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(run=handler)
    parser.add_argument(
        "--data-dir", default="data", help="the folder of the raw and published tables"
    )
    if has_result:
        parser.add_argument(
            "--output", help="write the whole result to this new Parquet dataset"
        )
        parser.add_argument(
            "--rows",
            type=int,
            default=100,
            help="without --output, print this many rows",
        )
    return parser


def _add_refresh_commands(subparsers: Subparsers) -> None:
    land_parser = _add_command(subparsers, "land", _run_land, has_result=False)
    land_parser.add_argument("--details", help="the optional details dataset")
    land_parser.add_argument(
        "--with-details", action="store_true", help="land the details too"
    )
    describe_parser = _add_command(subparsers, "describe", _run_describe)
    audit_parser = _add_command(subparsers, "audit", _run_audit)
    audit_parser.add_argument(
        "--key", default=auditing.BUSINESS_KEY, help="the column that should not repeat"
    )
    publish_parser = _add_command(subparsers, "publish", _run_publish, has_result=False)
    publish_parser.add_argument(
        "--from-stream",
        metavar="JOB_DIR",
        help="publish the table of stream_current_contracts",
    )
    summarise_parser = _add_command(
        subparsers, "summarise", _run_summarise, has_result=False
    )
    refresh_parser = _add_command(subparsers, "refresh", _run_refresh)
    for parser in (land_parser, refresh_parser):
        parser.add_argument("source", help="the contracts, as CSV or Parquet")
    for parser in (describe_parser, audit_parser, publish_parser):
        parser.add_argument(
            "source",
            nargs="?",
            help="default: the data folder's raw CSV, else its raw Parquet",
        )
    for parser in (publish_parser, summarise_parser, refresh_parser):
        parser.add_argument(
            "--output-dir", help="where the tables go; default: the data folder"
        )


def _add_dashboard_commands(subparsers: Subparsers) -> None:
    release_parser = _add_command(subparsers, "release", _release, has_result=False)
    release_parser.add_argument(
        "dashboard_dir",
        help="the folder that the dashboard reads; it is the --data-dir of queries",
    )
    release_parser.add_argument(
        "boundaries", help="a GeoJSON feature collection or a written layer"
    )
    source_group = release_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--refresh",
        metavar="SOURCE",
        help="refresh the data folder first; default: take it as it is",
    )
    source_group.add_argument(
        "--from-stream",
        metavar="JOB_DIR",
        help="release the table of stream_current_contracts",
    )
    release_parser.add_argument(
        "--feed",
        nargs="+",
        default=[],
        metavar="PATH",
        help="the merged or streamed rows, to count",
    )

    export_parser = _add_command(subparsers, "export", _run_export)
    export_parser.add_argument(
        "export_dir", help="a new folder for the extracts and their manifest"
    )
    export_parser.add_argument(
        "--extract-rows",
        type=int,
        default=extracts.ROWS_PER_EXTRACT,
        help="the contracts in one file",
    )

    layer_parser = _add_command(subparsers, "layer", _run_layer)
    layer_parser.add_argument("boundaries", help="a GeoJSON feature collection")
    layer_parser.add_argument(
        "--output-dir", help="where the layer goes; default: the data folder"
    )


def _add_selection_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--region")
    options.add_argument("--category")
    for bound in ("min", "max"):
        options.add_argument(f"--budget-{bound}", type=float, metavar="MILLIONS")
        options.add_argument(f"--progress-{bound}", type=float, metavar="PERCENT")
    options.add_argument(
        "--date-from", type=datetime.date.fromisoformat, metavar="YYYY-MM-DD"
    )


def _add_query_commands(subparsers: Subparsers) -> None:
    drilldown_parser = _add_command(subparsers, "drilldown", _run_drilldown)
    drilldown_parser.add_argument(
        "--stored",
        action="store_true",
        help="answer a global selection from stored panels",
    )
    drilldown_parser.add_argument(
        "--scope",
        choices=(GLOBAL, LOCAL),
        help="only the local scope applies the bounds below",
    )
    _add_selection_options(drilldown_parser)

    slide_parser = _add_command(subparsers, "slide", _run_slider)
    slide_parser.add_argument("handle", choices=sliders.HANDLES)
    slide_parser.add_argument(
        "value", type=int, help="the handle's new position, in millions or percent"
    )
    slide_parser.set_defaults(scope=LOCAL)
    _add_selection_options(slide_parser)

    sql_parser = _add_command(subparsers, "sql", _run_sql)
    sql_parser.add_argument(
        "statement", help="SQL text, in which :NAME stands for a parameter"
    )
    sql_parser.add_argument(
        "--param",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    search_parser = _add_command(subparsers, "search", _run_search)
    search_parser.add_argument("text")
    search_parser.add_argument("--limit", type=int, default=search.RESULTS_PER_SEARCH)
    search_parser.add_argument(
        "--indexed", action="store_true", help="answer from a stored index"
    )

    map_parser = _add_command(subparsers, "map", _run_map)
    map_parser.add_argument(
        "boundaries",
        help="a GeoJSON feature collection, a folder of them, or a written layer",
    )
    map_parser.add_argument("--view", choices=MAP_VIEWS, default="coverage")

    queries = catalog.queries()
    report_parser = _add_command(subparsers, "report", _run_report)
    report_parser.add_argument("query", choices=queries, metavar="QUERY")
    report_parser.add_argument(
        "--output-dir",
        help="where a query that writes tables keeps them; default: scratch space",
    )
    report_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}: {query.__doc__}" for name, query in sorted(queries.items())
    )


def _add_feed_commands(subparsers: Subparsers) -> None:
    merge_parser = _add_command(subparsers, "merge", _run_merge)
    merge_parser.add_argument(
        "releases_dir",
        help="the data folder itself, or another one to try the deliveries out in",
    )
    merge_parser.add_argument(
        "delivery", type=_parse_key_value, nargs="*", metavar="NAME=PATH"
    )

    stream_parser = _add_command(subparsers, "stream", _run_stream)
    stream_parser.add_argument(
        "job",
        choices=catalog.STREAM_JOBS,
        metavar="JOB",
        help=", ".join(catalog.STREAM_JOBS),
    )
    stream_parser.add_argument(
        "arrivals_dir", help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "job_dir", help="the folder for the job's checkpoint and tables"
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, as in "1 minute"; default: catch up once',
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = argparse.ArgumentParser(
        "outlay", description="Spark jobs on public-works contracts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_refresh_commands(subparsers)
    _add_dashboard_commands(subparsers)
    _add_query_commands(subparsers)
    _add_feed_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("outlay").setLevel(logging.INFO)
    spark = create_session()
    try:
        result = options.run(spark, options)
        if result is not None and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(options.rows, truncate=False)
    except JOB_ERRORS as exc:
        log.error("%s", exc)
        return 1
    return 0
