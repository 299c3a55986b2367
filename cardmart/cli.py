"""The command line: ``python -m cardmart --help``."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardmart import model
from cardmart.errors import IntegrityError
from cardmart.functions.risk import BY_DESCRIPTION_TEXT, RiskAccounts
from cardmart.operators.selection import sort_rows
from cardmart.plans.audit.cutoff import build_audit_reports
from cardmart.plans.audit.profiling import build_profile_reports
from cardmart.plans.end_to_end import (
    RISK_RANKING,
    run_risk_ranking_pipeline,
    write_risk_reports,
)
from cardmart.plans.ingest.export_files import load_export
from cardmart.plans.maintenance.deliveries import update_mart
from cardmart.plans.modelling.build import Download
from cardmart.plans.modelling.dimensions import standard_concepts
from cardmart.plans.modelling.links import BROKEN_ROWS, publish_star_if_valid
from cardmart.plans.modelling.rehearsal import rehearse
from cardmart.plans.modelling.star import Star
from cardmart.plans.risk.business import (
    build_business_reports,
    rank_published_institutions,
)
from cardmart.plans.risk.measures import resolve_account_keys
from cardmart.registry import SUBJECTS, get_all_queries, get_subject_queries
from cardmart.session import build_session
from cardmart.sources.catalog import register_layers
from cardmart.sources.csv_files import STANDARD_EXPORT, ExportFormat, write_csv
from cardmart.sources.warehouse import Layers

Results = Mapping[str, DataFrame]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show or save the tables that it produces."""
    options = _build_parser().parse_args(arguments)
    if options.command is _list:
        return _list()

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cardmart").setLevel(logging.INFO)
    for name, rows in options.command(build_session(options.master), options).items():
        if options.save and options.csv:
            write_csv(rows, f"{options.save}/{name}")
        elif options.save:
            rows.write.parquet(f"{options.save}/{name}")
        else:
            print(name)
            rows.show(options.rows, truncate=50)


def _list() -> None:
    """List the queries."""
    for subject in SUBJECTS:
        print(subject.removeprefix("plans."))
        for name, query in get_subject_queries(subject).items():
            print(f"  {name:<31}{inspect.getdoc(query).splitlines()[0]}")


def _run(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Run a query over a data folder."""
    query = get_all_queries()[options.query]
    return {options.query: query(spark, options.data_dir, **dict(options.parameters))}


def _load(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Load export files into a mart, publish their star and rank the institutions by risk."""
    ranking = run_risk_ranking_pipeline(
        spark,
        options.export_dir,
        options.mart,
        accounts=_build_risk_accounts(options),
        layout=_build_export_format(options),
        only_new_files=options.only_new_files,
        build_id=options.build_id,
    )
    return {RISK_RANKING: sort_rows(ranking, "risk_rank")}


def _rehearse(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Show what loading export files would change in a mart, without changing it."""
    raw = load_export(
        Layers(spark).raw, options.export_dir, _build_export_format(options)
    )
    return vars(rehearse(Download(raw), _read_published_star(spark, options)))


def _update(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Apply a feed of new and restated filings to a mart, and refresh its risk reports."""
    feed = spark.read.schema(model.to_ddl(model.FEED_COLUMNS)).parquet(options.feed)
    layers = Layers(spark, options.mart)
    ranking = write_risk_reports(
        layers, update_mart(layers, feed), _build_risk_accounts(options)
    )
    return {RISK_RANKING: sort_rows(ranking, "risk_rank")}


def _publish(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Publish the star of a data folder with its risk view, unless it has broken links."""
    layers = Layers(spark, options.mart)
    star = Star.in_folder(spark, options.data_dir)
    outcome = publish_star_if_valid(
        layers, star, resolve_account_keys(star, _build_risk_accounts(options))
    )
    if not outcome.published:
        raise IntegrityError(
            f"refused {outcome}; see {model.REPORT_LAYER}.{BROKEN_ROWS}"
        )
    return {model.RISK_VIEW: layers.curated.read(model.RISK_VIEW)}


def _report(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Report the risk view, the largest banks and the system's health of a published star."""
    return build_business_reports(
        Layers(spark, options.mart), options.date, _build_risk_accounts(options)
    )


def _rank(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Rank the institutions of a published star by risk, over a selection of its fact."""
    layers = Layers(spark, options.mart)
    selection = expr(options.where)
    ranking = rank_published_institutions(
        layers, selection, options.within, _build_risk_accounts(options)
    )
    return {RISK_RANKING: sort_rows(ranking, *options.within, "risk_rank")}


def _profile(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Profile a mart's published star."""
    raw = Layers(spark, options.mart).raw.read(model.RAW_TABLE)
    star = _read_published_star(spark, options)
    return build_profile_reports(
        star, raw, standard_concepts(spark), options.description
    )


def _audit(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Audit one cut-off date and one institution in a mart's published star."""
    return build_audit_reports(
        _read_published_star(spark, options), options.date, options.institution
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> Results:
    """Run SQL over a mart's schemas datos_originales, datos_tarjetas and informes."""
    register_layers(Layers(spark, options.mart))
    return {"result": spark.sql(options.statement)}


def _read_published_star(spark: SparkSession, options: argparse.Namespace) -> Star:
    return Star.in_warehouse(Layers(spark, options.mart).curated)


def _build_risk_accounts(options: argparse.Namespace) -> RiskAccounts:
    texts = (options.portfolio, options.arrears, options.write_offs)
    return RiskAccounts("descripcion", *map(tuple, texts))


def _build_export_format(options: argparse.Namespace) -> ExportFormat:
    return ExportFormat(
        date_pattern=options.date_pattern,
        locale_numbers=tuple(options.locale_numbers),
        fields=tuple(options.fields or STANDARD_EXPORT.fields),
        by_header=not options.fields,
        max_rejected_share=options.max_rejected_share,
    )


def _parameter(assignment: str) -> tuple[str, object]:
    name, _, value = assignment.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardmart")
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, *argument_groups: Callable) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        text = command.__doc__
        added = commands.add_parser(name, help=text, description=text)
        added.set_defaults(command=command)
        for add_arguments in argument_groups:
            add_arguments(added)
        return added

    add(_list)

    run = add(_run, _output_arguments)
    run.add_argument("query", choices=get_all_queries(), metavar="query")
    run.add_argument("data_dir", help="a folder of input tables")
    run.add_argument("parameters", nargs="*", type=_parameter, metavar="name=value")

    load = add(_load, _export_arguments, _mart_arguments, _account_arguments)
    load.add_argument(
        "--only-new-files", action="store_true", help="keep earlier files' rows"
    )
    load.add_argument(
        "--build-id", help="a name for this export; repeat it to resume the build"
    )

    add(_rehearse, _export_arguments, _mart_arguments)

    update = add(_update, _mart_arguments, _account_arguments)
    update.add_argument("feed", help="a Parquet file or folder of feed lines")

    publish = add(_publish, _mart_arguments, _account_arguments)
    publish.add_argument("data_dir", help="a folder with the fact and its dimensions")

    report = add(_report, _mart_arguments, _account_arguments)
    report.add_argument("--date", type=int, required=True, metavar="YYYYMMDD")

    rank = add(_rank, _mart_arguments, _account_arguments)
    rank.add_argument(
        "--where", default="true", help="an SQL condition on the fact's columns"
    )
    rank.add_argument("--within", nargs="+", default=(), metavar="COLUMN")

    profile = add(_profile, _mart_arguments)
    profile.add_argument("--description", type=int, required=True, metavar="KEY")

    audit = add(_audit, _mart_arguments)
    audit.add_argument("--date", type=int, required=True, metavar="YYYYMMDD")
    audit.add_argument("--institution", type=int, required=True, metavar="KEY")

    add(_sql, _mart_arguments).add_argument("statement")
    return parser


def _output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--master", help="the Spark master; by default, that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to show"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write whole results here, as Parquet"
    )
    parser.add_argument("--csv", action="store_true", help="save as CSV instead")


def _mart_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("mart", help="the folder of the mart")
    _output_arguments(parser)


def _export_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("export_dir", help="a folder of CSV export files")
    parser.add_argument(
        "--fields", nargs="+", help="in file order, to use in place of the headers"
    )
    parser.add_argument("--date-pattern", default=STANDARD_EXPORT.date_pattern)
    parser.add_argument(
        "--max-rejected-share",
        type=float,
        default=0.2,
        help="stop if a larger share of lines is rejected (default: %(default)s)",
    )
    parser.add_argument(
        "--locale-numbers",
        nargs="+",
        default=(),
        choices=("persona_juridica", "total_tarjetas"),
        help="columns written like 1.234,56",
    )


def _account_arguments(parser: argparse.ArgumentParser) -> None:
    for accounts in ("portfolio", "arrears", "write_offs"):
        parser.add_argument(
            f"--{accounts.replace('_', '-')}",
            nargs="+",
            default=getattr(BY_DESCRIPTION_TEXT, accounts),
            metavar="DESCRIPTION",
            help="default: %(default)s",
        )
