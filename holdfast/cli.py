"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from holdfast.features.snapshots import DEFAULT_MONTHS, store_snapshots
from holdfast.features.table import FEATURE_SOURCES, FEATURE_TABLE_NAME, feature_table
from holdfast.feed.history import open_history, append_versions
from holdfast.feed.merge import apply_delivery, open_statement_table
from holdfast.feed.refresh import refresh_features
from holdfast.feed.validation import store_delivery
from holdfast.models.model import ChurnModel
from holdfast.plans.analysis_report import run_analysis
from holdfast.plans.campaign import offer_uplift, run_campaign, get_trial_members
from holdfast.plans.dashboard import export_dashboard_extract
from holdfast.plans.feature_table import run_feature_table
from holdfast.plans.full_run import STAGES, FullRun
from holdfast.plans.model_report import run_model_report
from holdfast.plans.open_accounts import score_open_accounts
from holdfast.registry import named_queries
from holdfast.reporting import log, log_table, report
from holdfast.session import build_session
from holdfast.settings import Settings
from holdfast.sources.files import SharedPath
from holdfast.sources.namespaces import (
    CATALOG_PREFIX,
    Folder,
    Namespace,
    open_namespace,
)
from holdfast.sources.schemas import SchemaError
from holdfast.streaming.alerts import DeclineAlertStream
from holdfast.streaming.customers import ChurnScoreStream, RiskSegmentStream
from holdfast.streaming.feed import FeedMergeStream
from holdfast.streaming.ingest import ActivityIngest
from holdfast.streaming.job import CheckpointMismatch
from holdfast.streaming.replay import backfill
from holdfast.streaming.tickets import TicketMixStream

Options = argparse.Namespace

# Each streaming job, and the fixed tables that it takes besides its stream.
STREAMS = {
    "ingest": (ActivityIngest, ()),
    "segments": (RiskSegmentStream, ()),
    "alerts": (DeclineAlertStream, ()),
    "tickets": (TicketMixStream, ("customers",)),
    "feed": (FeedMergeStream, ("monthly_activity",)),
    "scores": (ChurnScoreStream, ("customers",)),
}

# The settings that each kind of work looks at.
_RULE = ("high_risk_spend", "medium_risk_spend")
_SPLIT = ("train_fraction", "split_seed")
_FIT = ("categorical", "trees", "max_depth", "fit_tasks")
_TIERS = ("high_tier_from", "medium_tier_from")


def _open_output_namespace(inputs: Namespace, options: Options) -> Namespace:
    return open_namespace(inputs.spark, options.output, options.format)


def run(inputs: Namespace, options: Options) -> None:
    """Analysis, feature table and models in one go; resumes an unfinished run."""
    job = FullRun(inputs, options.output, options.format, options.settings)
    job.run(options.stop_after)
    if options.stop_after == STAGES[-1]:
        log_table("Stored outputs", job.stored_outputs())


def analysis(inputs: Namespace, options: Options) -> None:
    """Store the ten analysis reports."""
    log_table(
        "Stored reports",
        run_analysis(inputs, _open_output_namespace(inputs, options), options.settings),
    )


def features(inputs: Namespace, options: Options) -> None:
    """Build and store the feature table."""
    run_feature_table(inputs, _open_output_namespace(inputs, options), options.settings)


def models(inputs: Namespace, options: Options) -> None:
    """Train on the feature table in --input; export the reports and save both models."""
    run_model_report(inputs, options.output, options.settings).save_models(
        options.output
    )


def score(inputs: Namespace, options: Options) -> None:
    """Score the open accounts of the feature table in --input with a saved model."""
    score_open_accounts(
        inputs.load(FEATURE_TABLE_NAME),
        options.model,
        _open_output_namespace(inputs, options),
        options.settings,
    )


def campaign(inputs: Namespace, options: Options) -> None:
    """Draw the next retention campaign with a saved model; store it and export the customers to contact."""
    *sources, offers = inputs.load_all([*FEATURE_SOURCES, "retention_offers"]).values()
    model = ChurnModel.load(inputs.spark, options.model)
    outputs = Folder(inputs.spark, options.output, options.format)
    drawn = run_campaign(
        feature_table(*sources), offers, model, outputs, options.settings
    )
    log_table("Assignments", drawn.groupBy("risk_tier", "assignment").count())


def uplift(inputs: Namespace, options: Options) -> None:
    """Measure what earlier offers achieved in each risk tier of a saved model."""
    activity, customers, labels, offers = inputs.load_all(
        [*FEATURE_SOURCES, "retention_offers"]
    ).values()
    model = ChurnModel.load(inputs.spark, options.model)
    measured = offer_uplift(
        get_trial_members(offers, labels), activity, customers, model, options.settings
    )
    report(
        {"retention_offer_uplift": measured}, _open_output_namespace(inputs, options)
    )


def dashboard(inputs: Namespace, options: Options) -> None:
    """Export the per-customer CSV extract."""
    export_dashboard_extract(inputs, options.output)


def snapshots(inputs: Namespace, options: Options) -> None:
    """Build or rebuild monthly feature snapshots."""
    tables = inputs.load_all(["monthly_activity", "churn_labels"])
    store_snapshots(*tables.values(), options.output, options.months)


def merge(inputs: Namespace, options: Options) -> None:
    """Merge activity_feed into the statements kept in --output, and refresh the features kept there."""
    activity, customers, labels, feed = inputs.load_all(
        [*FEATURE_SOURCES, "activity_feed"]
    ).values()
    statements = open_statement_table(activity, f"{options.output}/statements")
    records = Folder(
        inputs.spark,
        f"{options.output}/deliveries/{statements.version() + 1}",
        options.format,
    )
    delivery = apply_delivery(statements, feed, records)
    log_table(
        f"Rows in quarantine at {records.location}",
        delivery.rejected.groupBy("reject_reason").count(),
    )
    refresh_features(
        statements, customers, labels, f"{options.output}/{FEATURE_TABLE_NAME}"
    )


def history(inputs: Namespace, options: Options) -> None:
    """Add activity_feed to the history of all statement versions kept in --output."""
    activity, feed = inputs.load_all(["monthly_activity", "activity_feed"]).values()
    versions = open_history(activity, f"{options.output}/history")
    records = Folder(
        inputs.spark,
        f"{options.output}/recorded/{versions.version() + 1}",
        options.format,
    )
    append_versions(versions, store_delivery(feed, records).accepted)


def stream(inputs: Namespace, options: Options) -> None:
    """Process the Parquet files in the inbox that the job kept in --output has not seen yet."""
    kind, fixed_tables = STREAMS[options.job]
    arguments = list(inputs.load_all(fixed_tables).values())
    if kind is ChurnScoreStream and options.model:
        arguments.append(ChurnModel.load(inputs.spark, options.model))
    if kind is RiskSegmentStream:
        arguments.append(options.settings.rule)
    job = kind(inputs.spark, options.output, *arguments)
    if not options.inbox:
        SharedPath(inputs.spark, job.inbox).make_folder()
    if options.backfill:
        backfill(job, inputs.load(job.source), options.backfill)
    job.start(
        job.watch(options.inbox or job.inbox, options.files_per_batch), options.every
    ).awaitTermination()


def query(inputs: Namespace, options: Options) -> None:
    """Run a ready-made query, or Spark SQL given as text or as a .sql file; show the result or store it."""
    ready_made = named_queries().get(options.name)
    script = (
        Path(options.name).read_text(encoding="utf-8")
        if options.name.endswith(".sql")
        else options.name
    )
    result = (
        ready_made(inputs.spark, options.input) if ready_made else inputs.sql(script)
    )
    name = options.name if ready_made else "result"
    if options.output:
        _open_output_namespace(inputs, options).write(result, name)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all subcommands. Each takes its name and help from the function that carries it out."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Churn analysis and scoring on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    namespace_help = f"a folder of tables, or {CATALOG_PREFIX}SCHEMA"

    def add(
        action: Callable[[Namespace, Options], None],
        output_help: str = "a folder",
        settings: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        command.add_argument("--input", required=True, help=namespace_help)
        command.add_argument(
            "--input-format", default="parquet", help="file format of an input folder"
        )
        command.add_argument("--output", required=action is not query, help=output_help)
        command.add_argument(
            "--format",
            default="parquet",
            help="format of stored tables; exports are CSV",
        )
        command.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        for setting in (
            setting for setting in fields(Settings) if setting.name in settings
        ):
            kind = type(setting.default)
            parsing = (
                {"nargs": "*"}
                if kind is tuple
                else {"type": date.fromisoformat if kind is date else kind}
            )
            option = setting.name.replace("_", "-")
            meaning = f"{setting.metadata['meaning']} (default: %(default)s)"
            command.add_argument(
                f"--{option}", default=setting.default, help=meaning, **parsing
            )
        return command

    running = add(run, settings=("as_of", *_RULE, *_SPLIT, *_FIT, *_TIERS))
    running.add_argument(
        "--stop-after",
        choices=STAGES,
        default=STAGES[-1],
        help="last stage to do for now",
    )
    add(analysis, namespace_help, ("as_of", *_RULE))
    add(features, namespace_help, _SPLIT)
    add(models, settings=(*_FIT, *_TIERS))
    for action, output_help in (
        (score, namespace_help),
        (campaign, "a folder"),
        (uplift, namespace_help),
    ):
        add(action, output_help, _TIERS).add_argument(
            "--model", required=True, help="folder of a saved model"
        )
    add(dashboard)
    add(snapshots).add_argument(
        "--months", nargs="+", type=date.fromisoformat, default=DEFAULT_MONTHS
    )
    add(merge)
    add(history)

    streaming = add(stream, settings=_RULE)
    streaming.add_argument("job", choices=STREAMS)
    feeding = streaming.add_mutually_exclusive_group()
    feeding.add_argument(
        "--inbox", help="folder in which new files appear; OUTPUT/inbox by default"
    )
    feeding.add_argument(
        "--backfill",
        type=int,
        metavar="N",
        help="first replay the stored table in N deliveries",
    )
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    streaming.add_argument("--files-per-batch", type=int)
    streaming.add_argument(
        "--model", help="saved model for the first run of the scores job"
    )

    asking = add(query, namespace_help)
    asking.add_argument(
        "name", help="a name from the list below, SQL text or a .sql file"
    )
    asking.formatter_class = argparse.RawDescriptionHelpFormatter
    asking.epilog = "\n".join(
        f"{name:28} {inspect.getdoc(each)}" for name, each in named_queries().items()
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    if options.action is query and options.name.isidentifier():
        if options.name not in named_queries():
            parser.error(
                f"no query is named {options.name}; see 'holdfast query --help'"
            )
        if options.input_format != "parquet":
            parser.error(
                "ready-made queries read Parquet folders and catalog schemas only"
            )
    try:
        given = {
            each.name: getattr(options, each.name)
            for each in fields(Settings)
            if each.name in options
        }
        options.settings = Settings(**given)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    inputs = open_namespace(
        build_session(options.master), options.input, options.input_format
    )
    try:
        options.action(inputs, options)
    except (SchemaError, CheckpointMismatch) as error:
        log.error("%s", error)
        return 1
    return 0
