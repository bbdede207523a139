"""The command line: one subcommand per job. Run `python -m chequered --help` for the list."""

import argparse
import json
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import SparkSession

from chequered.catalogue import discover_queries
from chequered.errors import InputError
from chequered.features.definitions import FORM_WINDOW
from chequered.features.form_windows import WINDOW_LENGTHS, compare_form_windows
from chequered.features.recipe import Recipe
from chequered.features.store import FeatureStore
from chequered.functions.splits import DEFAULT_SPLIT, SplitSeasons
from chequered.ingest.archive import SeasonArchive
from chequered.ingest.feed import Feed
from chequered.ingest.retries import collect_with_retries
from chequered.ingest.season_store import SeasonStore
from chequered.model.boosting import BASELINE_SETTINGS
from chequered.model.trees import Settings
from chequered.model.tuning import FULL_GRID, SHORT_GRID, grid
from chequered.plans.features import CSV_READERS, load_history, run_features
from chequered.plans.forecast import publish_forecast, read_forecast
from chequered.plans.ingest import run_ingest, seasons_path
from chequered.plans.projection import run_projection, run_title_odds
from chequered.plans.refresh import Refresh
from chequered.plans.reports import read_report, write_reports
from chequered.plans.retraining import run_retraining
from chequered.plans.scoring import run_scoring
from chequered.plans.training import load_features, run_training
from chequered.projection.championship import Championship
from chequered.projection.scenarios import DEFAULT_SCENARIOS, Scenarios
from chequered.projection.updates import update_stored_championship
from chequered.session import build_session
from chequered.sources.schemas import TABLES
from chequered.sources.tables import read_validated_parquet, read_table, write_tables
from chequered.sources.versions import current
from chequered.streaming import feed_jobs, result_jobs
from chequered.streaming.job import UNBOUNDED_DURATION, StreamJob

log = logging.getLogger(__name__)

Args = argparse.Namespace

PARAM_GRIDS = {"full": FULL_GRID, "short": SHORT_GRID, "none": ()}

# Each stream job, made from a session, the folder that it needs at rest, and its output folder.
STREAM_JOBS: dict[str, Callable[[SparkSession, str, str], StreamJob]] = {
    "clean-results": lambda s, data, out: feed_jobs.CleanResultsJob(
        Feed.read(s, data), out
    ),
    "race-health": lambda s, data, out: feed_jobs.RaceHealthJob(
        Feed.read(s, data), out
    ),
    "race-quali-pairs": lambda s, _, out: feed_jobs.RaceQualiPairsJob(s, out),
    "daily-arrivals": lambda s, data, out: feed_jobs.DailyArrivalsJob(
        read_table(s, data, "event_schedule"), out
    ),
    "live-standings": lambda s, _, out: result_jobs.LiveStandingsJob(s, out),
    "driver-form": lambda s, _, out: result_jobs.DriverForm(s, out),
    "projection": lambda s, data, out: result_jobs.ProjectionUpdatesJob(
        Championship.read(s, data), out
    ),
    "score": result_jobs.ScoreEntries,
}


def ingest(spark: SparkSession, args: Args) -> None:
    """Clean and verify the feed, and write the seasons and the master file."""
    feed = None if args.manual_only else Feed.read(spark, args.data, args.landing)
    manual = read_table(spark, args.data, "manual_results")
    run_ingest(feed, manual, args.output, args.first_season, args.last_season)
    if feed:
        read_report(spark, args.output, "collection_summary").show()


def archive(spark: SparkSession, args: Args) -> None:
    """Save cleaned results season by season, going on where an earlier run stopped."""
    SeasonArchive(spark, args.output).ingest(_feed(spark, args))


def retry(spark: SparkSession, args: Args) -> None:
    """Collect each season up to three times, until it passes verification."""
    store = SeasonStore(spark, seasons_path(args.output))
    write_reports(
        spark,
        args.output,
        {"attempts": collect_with_retries(_feed(spark, args), store)},
    )


def superseded(spark: SparkSession, args: Args) -> None:
    """List the season folders of an ingest output that later runs replaced; they may be deleted."""
    for path in SeasonStore(spark, seasons_path(args.output)).superseded_paths():
        print(path)


def features(spark: SparkSession, args: Args) -> None:
    """Build, audit and store the feature table, or add newly run races to it."""
    history = load_history(spark, args.history, args.format, args.multi_line)
    keywords = read_validated_parquet(spark, args.keywords, TABLES["circuit_keywords"])
    store = FeatureStore(spark, args.output)
    if args.append:
        store.add_races(history, keywords)
    else:
        run_features(history, keywords, args.output, args.leak_free, args.form_window)
        read_report(spark, args.output, "stage_summary").filter(
            "issues + warnings > 0"
        ).show()
    if args.csv:
        store.export_csv()


def windows(spark: SparkSession, args: Args) -> None:
    """Compare how well form foretells the finish at several window lengths."""
    history = load_history(spark, args.history, args.format, args.multi_line)
    write_reports(
        spark,
        args.output,
        {"form_windows": compare_form_windows(history, args.lengths)},
    )
    read_report(spark, args.output, "form_windows").sort(
        "feature", "split", "window_size"
    ).show()


def train(spark: SparkSession, args: Args) -> None:
    """Tune, fit, evaluate and save the finishing-position model."""
    table = load_features(spark, args.features, args.format, args.multi_line)
    recipe = Recipe.recorded_in(spark, current(spark, args.features))
    choices = args.split, args.grid, args.baseline
    run_training(table, args.output, *choices, recipe, args.finalists).show()


def score(spark: SparkSession, args: Args) -> None:
    """Predict finishing positions for a feature table with a saved model."""
    run_scoring(
        spark, args.model, args.features, args.output, args.format, args.multi_line
    )


def retrain(spark: SparkSession, args: Args) -> None:
    """Add a version to the model in the output folder; it takes over if it beats the current."""
    history = load_history(spark, args.history, args.format, args.multi_line)
    keywords = read_validated_parquet(spark, args.keywords, TABLES["circuit_keywords"])
    seasons = args.last_season, args.test_season
    run_retraining(history, keywords, args.output, *seasons, args.settings).show()


def project(spark: SparkSession, args: Args) -> None:
    """Play the remaining races once and save the projected standings."""
    run = run_projection(
        Championship.read(spark, args.data), args.output, args.seed, args.stamp
    )
    run.drivers.filter("final_position <= 15").orderBy(
        "series_id", "final_position"
    ).show()


def odds(spark: SparkSession, args: Args) -> None:
    """Estimate and save each driver's chance of the title."""
    scenarios = Scenarios(args.scenarios, args.seed)
    run_title_odds(
        Championship.read(spark, args.data), args.output, scenarios, args.stamp
    ).show()


def forecast(spark: SparkSession, args: Args) -> None:
    """Publish projected standings and title odds together, under one stamp."""
    opening = Championship.read(spark, args.data)
    scenarios = Scenarios(args.scenarios, args.seed)
    stamp = publish_forecast(opening, args.output, scenarios, args.stamp, args.odds)
    read_forecast(spark, args.output, stamp).filter("final_position = 1").show()


def update(spark: SparkSession, args: Args) -> None:
    """Count hand-entered races into the stored standings and calendar."""
    manual = read_table(spark, args.data, "manual_results")
    update_stored_championship(Championship.read(spark, args.data), manual, args.output)


def refresh(spark: SparkSession, args: Args) -> None:
    """Run ingest, features, training and projection, from the first unfinished stage."""
    job = Refresh(spark, args.data, args.output, args.baseline, args.grid, args.split)
    job.run(args.retrain)
    job.summary().show()


def stream(spark: SparkSession, args: Args) -> None:
    """Keep a table current from folders in which Parquet files land."""
    job = STREAM_JOBS[args.job](spark, args.at_rest, args.output)
    limits = {"max_files": args.max_files, "max_file_age": args.max_file_age}
    job.start(*args.landing, every=args.every, **limits).awaitTermination()


def query(spark: SparkSession, args: Args) -> None:
    """Run one of the ready-made queries and save its result."""
    write_tables(
        spark, args.output, {args.name: discover_queries()[args.name](spark, args.data)}
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chequered")
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(run: Callable, epilog: str = "", **inputs: str) -> Callable:
        sub = commands.add_parser(
            run.__name__,
            help=run.__doc__,
            description=run.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(run=run)
        for name, meaning in {**inputs, "output": "folder to write below"}.items():
            sub.add_argument(name, help=meaning)
        return sub.add_argument

    tables = "folder of input tables"
    for run in (ingest, archive, retry):
        option = command(run, data=tables)
        option("--first-season", type=int)
        option("--last-season", type=int)
        option(
            "--landing", help="take race and qualifying rows from landed session files"
        )
        if run is ingest:
            option("--manual-only", action="store_true", help="skip the feed")
    command(superseded)

    option = command(
        features, history="results history", keywords="circuit keywords table"
    )
    _add_file_options(option, CSV_READERS)
    option(
        "--form-window",
        type=int,
        default=FORM_WINDOW,
        help="rows that form looks back on",
    )
    option(
        "--leak-free", action="store_true", help="let no feature see the current race"
    )
    option(
        "--append", action="store_true", help="the history holds only newly run races"
    )
    option("--csv", action="store_true", help="also write the table as CSV")

    option = command(windows, history="results history")
    _add_file_options(option, CSV_READERS)
    option("--lengths", type=int, nargs="+", default=WINDOW_LENGTHS)

    option = command(train, features="feature table")
    _add_file_options(option, ["csv"])
    _add_model_options(option, default_grid="full")
    option(
        "--finalists",
        type=int,
        help="screen the grid, and go on with so many fits a rate",
    )
    _add_file_options(
        command(score, model="saved model", features="feature table"), ["csv"]
    )

    option = command(
        retrain, history="results history", keywords="circuit keywords table"
    )
    _add_file_options(option, CSV_READERS)
    option(
        "--last-season", type=int, required=True, help="the last season to learn from"
    )
    option(
        "--test-season",
        type=int,
        required=True,
        help="a later one to compare the versions on",
    )
    option(
        "--settings",
        type=_settings,
        default=BASELINE_SETTINGS,
        help='JSON, such as {"trees": 50}',
    )

    for run in (project, odds, forecast):
        option = command(run, data=tables)
        option("--seed", type=int, default=DEFAULT_SCENARIOS.seed)
        option("--stamp", help="names the run; by default the date and time")
        if run is not project:
            option("--scenarios", type=int, default=DEFAULT_SCENARIOS.count)
        if run is forecast:
            option(
                "--no-odds",
                dest="odds",
                action="store_false",
                help="only the standings",
            )
    command(update, data=tables)

    option = command(refresh, data=tables)
    _add_model_options(option, default_grid="none")
    option("--retrain", action="store_true", help="start from the stored master file")

    option = command(stream)
    option("--job", choices=STREAM_JOBS, required=True)
    option(
        "--landing", nargs="+", required=True, help="one folder for each input stream"
    )
    option(
        "--at-rest",
        default=".",
        help="folder of input tables, or the model for the score job",
    )
    option(
        "--every",
        help='for example "1 minute"; without it the job stops once it is current',
    )
    option("--max-files", type=int, help="the most files to take into one batch")
    option(
        "--max-file-age",
        default=UNBOUNDED_DURATION,
        help='such as "30d"; older files are passed over',
    )

    purposes = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in discover_queries().items()
    )
    option = command(query, purposes, data=tables)
    option(
        "--name",
        choices=discover_queries(),
        required=True,
        metavar="NAME",
        help="see the list below",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("chequered").setLevel(logging.INFO)
    conf = dict(setting.split("=", 1) for setting in args.conf)
    try:
        args.run(
            SparkSession.getActiveSession() or build_session(args.master, conf), args
        )
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0


def _feed(spark: SparkSession, args: Args) -> Feed:
    return Feed.read(spark, args.data, args.landing).within(
        args.first_season, args.last_season
    )


def _add_file_options(option: Callable, csv_formats: Iterable[str]) -> None:
    option("--format", choices=["parquet", *csv_formats], default="parquet")
    promise = "no CSV value spans lines, so that large files can be split"
    option("--one-line-rows", dest="multi_line", action="store_false", help=promise)


def _settings(text: str) -> Settings:
    return Settings(**json.loads(text))


def _add_model_options(option: Callable, default_grid: str) -> None:
    def settings_grid(text: str) -> Sequence[Settings]:
        return PARAM_GRIDS[text] if text in PARAM_GRIDS else grid(**json.loads(text))

    def seasons(text: str) -> SplitSeasons:
        return SplitSeasons(*map(int, text.split(",")))

    option(
        "--grid",
        type=settings_grid,
        default=default_grid,
        help="full, short, none or JSON",
    )
    option(
        "--baseline",
        type=_settings,
        default=BASELINE_SETTINGS,
        help='JSON, such as {"trees": 50}',
    )
    option(
        "--split",
        type=seasons,
        default=DEFAULT_SPLIT,
        help="seasons, such as 2023,2024,2025",
    )
