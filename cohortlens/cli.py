"""Run the batch jobs, the streaming jobs and the named queries from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from cohortlens import plans
from cohortlens.jobs import early_warning, engagement, ingest, retraining, runner
from cohortlens.jobs.delivery import DeliveryRefresh
from cohortlens.jobs.refresh import WeeklyStore
from cohortlens.operators.engagement import DEFAULT_WEIGHTS
from cohortlens.operators.engagement_model import EngagementModel
from cohortlens.runtime.session import build_session
from cohortlens.sources.deliveries import open_clicks_table
from cohortlens.sources.schemas import CLICK_FILE_FIELDS
from cohortlens.sources.tables import FORMATS, Tables, read_parquet, write_table
from cohortlens.streaming import early_warning as live_risk
from cohortlens.streaming import engagement as live_engagement
from cohortlens.streaming.recommendation import LiveRecommendations
from cohortlens.streaming.replay import backfill

LIVE_JOBS = {
    "weekly-activity": live_engagement.LiveWeeklyActivity,
    "weekly-features": live_engagement.LiveWeeklyFeatures,
    "engagement-scores": live_engagement.LiveEngagementScores,
    "course-weeks": live_engagement.LiveCourseWeeks,
    "early-activity": live_risk.LiveEarlyActivity,
    "risk-scores": live_risk.LiveRiskScores,
    "escalations": live_risk.LiveEscalations,
    "recommendations": LiveRecommendations,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cohortlens").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in plans.named_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session()
    options.action(Tables(spark, options.input, options.format), options)


def _run_jobs(tables: Tables, options: argparse.Namespace) -> None:
    """Run the engagement, early-warning and recommendation jobs, or some of them."""
    sizes_df = runner.run_jobs(
        tables.spark,
        options.input,
        options.output,
        options.format,
        options.jobs,
        options.resume,
    )
    sizes_df.show()


def _train(tables: Tables, options: argparse.Namespace) -> None:
    """Train and save the risk model alone, without the early-warning reports."""
    print(
        early_warning.train_model(
            tables.spark, options.input, options.output, options.format
        )
    )


def _score(tables: Tables, options: argparse.Namespace) -> None:
    """Score the running enrolments with a saved risk model."""
    risks_df = early_warning.score_running(
        tables.spark, options.input, options.model, options.output, options.format
    )
    risks_df.groupBy("tier").count().show()


def _retrain(tables: Tables, options: argparse.Namespace) -> None:
    """Add a version to the risk model in the output folder, and use it if it is better."""
    retraining.retrain(tables, options.output, options.known_by, options.test_on).show()


def _score_engagement(tables: Tables, options: argparse.Namespace) -> None:
    """Score the running enrolments with a saved engagement model."""
    scored_df = engagement.score_running(
        tables.spark, options.input, options.model, options.output, options.format
    )
    scored_df.groupBy("archetype").count().show()


def _query(tables: Tables, options: argparse.Namespace) -> None:
    """Write the result of a named query over Parquet tables to a new CSV folder."""
    if options.format != "parquet":
        raise SystemExit(
            "named queries read Parquet; convert the tables with the export command"
        )
    write_table(
        plans.named_queries()[options.name](tables.spark, options.input), options.output
    )


def _export(tables: Tables, options: argparse.Namespace) -> None:
    """Copy the seven source tables, for instance from a CSV extract to Parquet."""
    ingest.export_tables(tables, options.output, options.to)


def _load_click_files(tables: Tables, options: argparse.Namespace) -> None:
    """Load the delivered click files that are not loaded yet."""
    ingest.ClickLoader(tables.spark, options.output).load(tables["vle_export_lines"])


def _merge_enrolment_files(tables: Tables, options: argparse.Namespace) -> None:
    """Merge the delivered enrolment files that are not merged yet."""
    merger = ingest.EnrolmentMerger(tables.spark, options.output)
    merger.merge(tables["info_export_lines"], tables.enrolments)


def _refresh(tables: Tables, options: argparse.Namespace) -> None:
    """Merge one numbered load, or all that load-clicks has written, into the weekly activity."""
    store = WeeklyStore(tables.spark, options.output)
    if options.load is not None:
        clicks_df = read_parquet(tables.spark, options.clicks, CLICK_FILE_FIELDS)
        store.merge_clicks(clicks_df, tables.sites, options.load)
        return
    clicks_table = open_clicks_table(tables.spark, options.clicks)
    if not clicks_table.batches():
        raise SystemExit(
            f"{options.clicks} is no output of load-clicks; Parquet files need --load"
        )
    store.merge_clicks(tables.stored("student_vle"), tables.sites, 0)
    for batch_id in sorted(set(clicks_table.batches()) - set(store.merged_loads())):
        store.merge_clicks(clicks_table.read_batch(batch_id), tables.sites, batch_id)


def _process_delivery(tables: Tables, options: argparse.Namespace) -> None:
    """Load the new click and enrolment files, and bring the stored weekly scores up to date."""
    model = options.model and EngagementModel.load(tables.spark, options.model)
    job = DeliveryRefresh(
        tables, options.output, model.weights if model else DEFAULT_WEIGHTS
    )
    job.run(tables["vle_export_lines"], tables["info_export_lines"])


def _stream(tables: Tables, options: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in an inbox."""
    job_cls = LIVE_JOBS[options.name]
    paths = [options.inbox, options.output]
    if issubclass(job_cls, live_risk.LiveRiskScores) and not options.model:
        raise SystemExit(f"{options.name} needs --model")
    if issubclass(
        job_cls, (live_risk.LiveRiskScores, live_engagement.LiveEngagementScores)
    ):
        paths.append(options.model)
    job = job_cls(tables, *paths)
    if options.backfill:
        backfill(job)
    job.start(options.every, options.max_files).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the source tables"
        )
        subparser.add_argument(
            "--format", choices=FORMATS, default="parquet", help="their format"
        )
        subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run_jobs)
    run.add_argument(
        "--jobs", nargs="+", choices=runner.JOBS, default=list(runner.JOBS)
    )
    run.add_argument(
        "--fresh",
        dest="resume",
        action="store_false",
        help="do not resume a stopped run",
    )
    add_command("train", _train)
    add_command("score", _score).add_argument(
        "--model", required=True, help="saved risk model"
    )
    retrain = add_command("retrain", _retrain)
    retrain.add_argument(
        "--known-by",
        required=True,
        type=date.fromisoformat,
        help="train on courses ended by then",
    )
    retrain.add_argument(
        "--test-on", required=True, help="presentation to compare the models on"
    )
    score_engagement = add_command("score-engagement", _score_engagement)
    score_engagement.add_argument(
        "--model", required=True, help="saved engagement model"
    )
    add_command("query", _query).add_argument(
        "name", choices=plans.named_queries(), metavar="name"
    )
    add_command("export", _export).add_argument("--to", choices=FORMATS, required=True)
    add_command("load-clicks", _load_click_files)
    add_command("merge-enrolments", _merge_enrolment_files)
    refresh = add_command("refresh", _refresh)
    refresh.add_argument(
        "--clicks", required=True, help="output of load-clicks, or Parquet files"
    )
    refresh.add_argument(
        "--load", type=int, help="number of the load, for Parquet files"
    )
    add_command("deliver", _process_delivery).add_argument(
        "--model", help="saved engagement model"
    )
    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=LIVE_JOBS)
    stream.add_argument(
        "--inbox", required=True, help="folder with a subfolder per streamed table"
    )
    stream.add_argument("--model", help="saved risk or engagement model")
    stream.add_argument(
        "--every", help="keep running, with a batch every '10 minutes' or the like"
    )
    stream.add_argument(
        "--max-files", type=int, help="most files per table in one batch"
    )
    stream.add_argument(
        "--backfill", action="store_true", help="first feed it the stored history"
    )
    return parser
