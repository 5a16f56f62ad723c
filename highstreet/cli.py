"""Run the jobs, streams and reports over the exports of a local-business review site."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from highstreet import catalog
from highstreet.functions.english import english_polarity
from highstreet.locations import Locations
from highstreet.operators.sentiment import Sentiment, WordList
from highstreet.plans import business_job, checkin_job, conversions, text_jobs, user_job
from highstreet.plans.publishing import Publisher, validate_output_path
from highstreet.plans.refresh import JOBS, refresh_report, run_full_refresh
from highstreet.session import get_session
from highstreet.sources import schemas, sinks
from highstreet.sources.readers import read_export
from highstreet.streaming import checkins, reviews, tips
from highstreet.streaming.runner import read_file_stream

logger = logging.getLogger(__name__)

_JOBS = (*JOBS, "tip", "review", "filtered_business", "checkin_trends", "user_tiers")
_STREAMS = (
    "tip_labels",
    "tip_matches",
    "peak_hours",
    "city_weeks",
    "ratings",
    "sessions",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("highstreet").setLevel(logging.INFO)
    try:
        options.command(options)
    except (ValueError, sinks.WriteError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _run_refresh(options: Namespace) -> None:
    """Run a full refresh, overwriting the business, check-in and user outputs."""
    locations = Locations.from_file(options.locations)
    spark = _create_session(options)
    root = locations.output_root
    publisher = _create_publisher(options)
    run_full_refresh(
        spark, locations.inputs, root, options.run_id, publisher, options.all_fields
    )
    if options.count:
        refresh_report(spark, locations.inputs, root).show()


def _run_job(options: Namespace) -> None:
    """Run one batch job, writing to a directory named after the job."""
    locations = Locations.from_file(options.locations)
    spark = _create_session(options)
    output = locations.output(options.name)
    match options.name:
        case "tip":
            text_jobs.run_tip_job(
                spark,
                locations.source("tip"),
                output,
                _load_sentiment_scorer(spark, locations),
            )
        case "review":
            scorer = _load_sentiment_scorer(spark, locations)
            text_jobs.run_review_job(spark, locations.source("review"), output, scorer)
        case "business":
            source = locations.source("business")
            publisher = _create_publisher(options)
            business_job.run_business_job(
                spark, source, output, publisher, options.all_fields
            )
        case "filtered_business":
            inputs = {"business": locations.source("business")}
            business_job.export_filtered_businesses(
                spark, inputs, locations.output_root, all_fields=options.all_fields
            )
        case "checkin_trends":
            checkin_lists = read_export(spark, locations.source("checkin"), "checkin")
            checkin_job.save_checkin_trends(checkin_lists, output)
        case "user_tiers":
            user_job.save_user_tiers(
                read_export(spark, locations.source("user"), "user"), output
            )
        case entity:
            JOBS[entity](
                spark, locations.source(entity), output, _create_publisher(options)
            )


def _run_convert(options: Namespace) -> None:
    """Convert the exports to the Parquet tables used by reports, in the "tables" directory."""
    locations = Locations.from_file(options.locations)
    spark = _create_session(options)
    for entity in options.entity or locations.inputs:
        table_path = locations.output(
            "tables", f"{schemas.TABLE_BY_ENTITY[entity]}.parquet"
        )
        source = locations.source(entity)
        conversions.convert_to_parquet(
            spark, source, entity, table_path, options.all_fields
        )


def _run_archive(options: Namespace) -> None:
    """Copy the exports, line for line, to the "archive" directory."""
    locations = Locations.from_file(options.locations)
    spark = _create_session(options)
    for entity in options.entity or locations.inputs:
        conversions.archive_lines(
            spark, locations.source(entity), locations.output("archive", entity)
        )


def _run_stream(options: Namespace) -> None:
    """Process files added to the input directories since the last run."""
    locations = Locations.from_file(options.locations)
    spark = _create_session(options)
    output_dir = locations.output("streams", options.name)

    def read_stream(entity: str) -> DataFrame:
        return read_file_stream(spark, locations.source(entity), entity)

    match options.name:
        case "tip_labels":
            job = tips.enrichment_job(
                read_stream("tip"), output_dir, _load_sentiment_scorer(spark, locations)
            )
        case "tip_matches":
            job = tips.review_match_job(
                read_stream("tip"), read_stream("review"), output_dir
            )
        case "peak_hours":
            job = checkins.peak_hours_job(read_stream("checkin"), output_dir)
        case "city_weeks":
            businesses = read_export(spark, locations.source("business"), "business")
            job = checkins.city_windows_job(
                read_stream("checkin"), businesses, output_dir
            )
        case "ratings":
            job = reviews.ratings_job(read_stream("review"), output_dir)
        case _:
            job = reviews.sessions_job(read_stream("review"), output_dir)
    job.start(options.every).awaitTermination()
    job.read().show()


def _run_report(options: Namespace) -> None:
    """Compute a report, and save it or show its first rows."""
    report = catalog.reports().get(options.name)
    params = dict(options.set)
    if report is None:
        raise ValueError(
            f"There is no report {options.name!r}; see the command 'list'."
        )
    allowed_params = list(inspect.signature(report).parameters)[2:]
    if not params.keys() <= set(allowed_params):
        raise ValueError(f"The parameters of {options.name} are {allowed_params}.")
    spark = _create_session(options)
    if not options.output:
        report(spark, options.tables, **params).show()
        return
    validate_output_path(spark, options.tables, options.output)
    if not options.overwrite:
        sinks.require_absent(spark, [options.output])
    mode = "overwrite" if options.overwrite else "errorifexists"
    sinks.write(
        report(spark, options.tables, **params), options.output, options.format, mode
    )


def _list_reports(_: Namespace) -> None:
    """List the reports."""
    for name, report in sorted(catalog.reports().items()):
        print(f"{name:34}{catalog.summary(report)}")


def _create_session(options: Namespace) -> SparkSession:
    return get_session(settings=dict(options.conf))


def _create_publisher(options: Namespace) -> Publisher:
    return Publisher(options.separate, lambda path: logger.info("Wrote to %s", path))


def _load_sentiment_scorer(spark: SparkSession, locations: Locations) -> Sentiment:
    lexicon_path = locations.sentiment_words
    return (
        WordList(spark.read.parquet(lexicon_path)) if lexicon_path else english_polarity
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = _parse_setting(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="highstreet", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler, conf=[])
        subparser.add_argument(
            "--conf", type=_parse_setting, action="append", help="a Spark NAME=VALUE"
        )
        return subparser

    location_args, publish_args, entity_args = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    location_args.add_argument(
        "--locations", required=True, help="TOML file naming inputs and output"
    )
    publish_args.add_argument(
        "--separate", action="store_true", help="one subfolder per result"
    )
    publish_args.add_argument(
        "--all-fields",
        action="store_true",
        help="keep the listings' undeclared fields too",
    )
    entity_args.add_argument(
        "--entity",
        action="append",
        choices=[*schemas.SCHEMA_BY_ENTITY],
        help="default: all inputs",
    )

    refresh = add_command("refresh", _run_refresh, location_args, publish_args)
    refresh.add_argument(
        "--run-id", help="a restart under the same id skips finished folders"
    )
    refresh.add_argument(
        "--count", action="store_true", help="show the rows in and out"
    )
    add_command("job", _run_job, location_args, publish_args).add_argument(
        "name", choices=_JOBS
    )
    convert = add_command("convert", _run_convert, location_args, entity_args)
    convert.add_argument(
        "--all-fields", action="store_true", help="keep undeclared fields too"
    )
    add_command("archive", _run_archive, location_args, entity_args)

    stream = add_command("stream", _run_stream, location_args)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--every", help='keep running, at an interval such as "5 minutes"'
    )

    report = add_command("report", _run_report)
    report.add_argument("name")
    report.add_argument("--tables", required=True, help="the folder of Parquet tables")
    report.add_argument("--output", help="the folder to write")
    report.add_argument("--format", choices=["parquet", "json"], default="parquet")
    report.add_argument(
        "--overwrite", action="store_true", help="replace an earlier output"
    )
    report.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    add_command("list", _list_reports)
    return parser
