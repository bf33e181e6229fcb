"""Command-line interface with one subcommand per stage, run via ``python -m riskloom`` or ``spark-submit``.

Every command prints its result as JSON and exits with status 1 on an error or a failed check.
"""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskloom.calibration.maps import CALIBRATION_METHODS
from riskloom.conventions import (
    APPLICANT_ID_COL,
    DEFAULT_CANDIDATE,
    DEFAULT_FOLDS,
    DEFAULT_SEED,
    DEFAULT_THRESHOLD,
    EXPLANATION_METHODS,
    SPLIT_COL,
)
from riskloom.evaluation.curves import threshold_grid
from riskloom.explain.importance import DEFAULT_SAMPLE_SIZE
from riskloom.explain.payloads import DEFAULT_TOP_K
from riskloom.explain.selection import COHORTS, DEFAULT_COHORT_SIZE
from riskloom.features.applicant_store import write_applicant_store
from riskloom.modeling.binning import DEFAULT_BINS, MAX_BINS
from riskloom.modeling.cross_validation import REFIT_SEED_OFFSET
from riskloom.modeling.dataset import Matrices
from riskloom.modeling.model import Model
from riskloom.modeling.publishing import OOF_PREDICTIONS
from riskloom.modeling.random_forest import ForestSettings
from riskloom.modeling.saved_pipeline import SavedPipeline, holds_pipeline
from riskloom.modeling.search import DEFAULT_TRIALS
from riskloom.modeling.settings import BASELINE_SETTINGS, FAMILIES
from riskloom.modeling.study import Study
from riskloom.operators.actions import collect_summary
from riskloom.plans.baselines import train_baseline_models
from riskloom.plans.evaluation import evaluate_best_tuned
from riskloom.plans.explanations import ExplanationOptions, explain_model
from riskloom.plans.forest import explain_pipeline, train_and_score
from riskloom.plans.full_run import STAGES, FullRun
from riskloom.plans.interim import convert_delivery
from riskloom.plans.matrices import build_matrices
from riskloom.plans.model_review import REVIEW, write_model_review
from riskloom.plans.new_applicants import report_applicants
from riskloom.plans.reporting import ReportOptions, write_reports
from riskloom.plans.request_log import process_request_log
from riskloom.plans.run_folder import RunFolder
from riskloom.plans.tuning import tune_and_publish
from riskloom.plans.validation import validate_delivery
from riskloom.quality.audit import Artifacts, agreement_checks, run_checks
from riskloom.reports.assembly import report_totals
from riskloom.reports.cases import AUTO
from riskloom.reports.documents import read_finished_reports, write_documents
from riskloom.reports.language_model import DEFAULT_MODEL, LanguageModel
from riskloom.reports.narratives import REPORT_TYPES
from riskloom.reports.replies import CallPolicy, RememberingModel, ReplyStore
from riskloom.reports.store import ReportStore
from riskloom.serving.backfill import backfill_reports
from riskloom.serving.explanation_service import index_explanations, serve_explanations
from riskloom.serving.report_service import serve_reports
from riskloom.serving.retrieval import explanation_lookup
from riskloom.serving.service import RequestService
from riskloom.session import get_session
from riskloom.sources.bucketed import BucketedStore
from riskloom.sources.catalog import RAW_TABLES, read_tables
from riskloom.sources.json_lines import read_explanations
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.outputs import Outputs
from riskloom.sources.publication import PublishDestination
from riskloom.sources.raw_csv import read_raw_table
from riskloom.streaming.explanations import ExplanationIndexStream
from riskloom.streaming.installments import InstallmentFeatureStream
from riskloom.streaming.job import StreamJob
from riskloom.streaming.requests import (
    ExplainRequestStream,
    ScoreHistogramStream,
    ScoreRequestStream,
)
from riskloom.streaming.service import DEFAULT_HORIZON_DAYS, RequestServiceStream


def _path_option(help_text: str) -> dict:
    return {"required": True, "help": help_text}


def _numeric_option(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default {default})",
    }


def _multi_choice_option(
    choices: Sequence[str], help_text: str, nargs: str = "+"
) -> dict:
    return {
        "nargs": nargs,
        "choices": choices,
        "default": list(choices),
        "help": f"{help_text} (default all)",
    }


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


_COHORT_OPTIONS = [f"{cohort.replace('_', '-')}-cases" for cohort in COHORTS]
OPTIONS = {
    "delivery": _path_option("folder with the eight raw CSV tables"),
    "input": _path_option("folder or table to read"),
    "input-format": {
        "choices": ("parquet", "csv", "store"),
        "default": "parquet",
        "help": "form of the raw tables",
    },
    "output": _path_option("folder to write to"),
    "overwrite": _flag_option("replace existing outputs"),
    "publish": _flag_option(
        "make all outputs appear at once, as a new version; see show-published"
    ),
    "buckets": {
        "type": int,
        "help": "buckets of applicants (default the shuffle partitions)",
    },
    "shards": {
        "type": int,
        "help": "folders of the index (default the shuffle partitions)",
    },
    "trees": _numeric_option(ForestSettings.trees, "trees of the random forest"),
    "max-depth": _numeric_option(ForestSettings.max_depth, "levels of each tree"),
    "index": _path_option("folder that build-explanation-index wrote"),
    "reply-store": {
        "help": "folder that keeps every reply, so that a later run sends only unanswered prompts"
    },
    "horizon-days": _numeric_option(
        DEFAULT_HORIZON_DAYS, "days for which request ids are remembered"
    ),
    "force": _flag_option("convert finished tables again"),
    "matrices": _path_option("folder that build-features wrote"),
    "families": _multi_choice_option(FAMILIES, "model families"),
    "folds": _numeric_option(DEFAULT_FOLDS, "cross-validation folds"),
    "bins": _numeric_option(
        DEFAULT_BINS, "bins per feature, one of them for missing values"
    ),
    "seed": _numeric_option(DEFAULT_SEED, "seed of all random choices"),
    "threshold": _numeric_option(
        DEFAULT_THRESHOLD, "probability from which a default is predicted"
    ),
    "threshold-grid": {
        "nargs": 3,
        "type": float,
        "default": [],
        "help": "lowest, highest and step of the thresholds",
    },
    "trials": _numeric_option(DEFAULT_TRIALS, "search trials per family"),
    "calibration": _multi_choice_option(
        CALIBRATION_METHODS, "calibrations to compare with the plain model", nargs="*"
    ),
    "baselines": {"help": "folder that train-baselines wrote, to compare with"},
    "predictions": _path_option("Parquet table of out-of-fold predictions"),
    "candidate": {
        "default": DEFAULT_CANDIDATE,
        "help": "candidate whose scores select the cases",
    },
    "applicants": _path_option("Parquet table with the model's features"),
    "model": _path_option("saved model, or Parquet table of trees"),
    "methods": _multi_choice_option(EXPLANATION_METHODS, "explanation methods"),
    "sample-size": _numeric_option(
        DEFAULT_SAMPLE_SIZE, "applicants sampled for global importance"
    ),
    "top-k": _numeric_option(DEFAULT_TOP_K, "features per list"),
    "cohort-size": _numeric_option(DEFAULT_COHORT_SIZE, "cases per cohort"),
    **{
        option: {"type": int, "help": "cases of this cohort (default --cohort-size)"}
        for option in _COHORT_OPTIONS
    },
    "explanations": _path_option(
        "Parquet table of lines, JSON Lines file, or folder that generate-explanations wrote"
    ),
    "report-types": _multi_choice_option(REPORT_TYPES, "report types"),
    "source": {
        "choices": (AUTO, *EXPLANATION_METHODS),
        "help": "report on one method's lines (default all)",
    },
    "limit": {"type": int, "help": "report on the first cases only (default all)"},
    "language-model-url": {
        "help": "address of the language model; without it, texts are deterministic"
    },
    "language-model": {"default": DEFAULT_MODEL, "help": "name of the language model"},
    "timeout": _numeric_option(
        LanguageModel.timeout_seconds, "seconds to wait for one reply"
    ),
    "retries": _numeric_option(LanguageModel.retries, "further attempts per reply"),
    "concurrency": {
        "type": int,
        "help": "requests open at once (default one per task)",
    },
    "no-fallback": _flag_option("fail instead of using the deterministic text"),
    "layout": {
        "choices": ("run", "tables"),
        "default": "run",
        "help": "a run folder, or a folder of tables",
    },
    "requests": _path_option("Parquet table of requests"),
    "reports": _path_option(
        "folder that generate-risk-reports wrote; an absent one is an empty store"
    ),
    "stop-after": {
        "choices": STAGES,
        "default": STAGES[-1],
        "help": "last stage to run",
    },
    "follow": _flag_option("keep running instead of stopping once caught up"),
}
_MODELLING_OPTIONS = "matrices output overwrite families folds bins seed threshold"
_EXPLANATION_OPTIONS = (
    f"methods sample-size top-k cohort-size {' '.join(_COHORT_OPTIONS)}"
)
_REPORT_OPTIONS = "report-types limit language-model-url language-model timeout retries concurrency reply-store no-fallback"
COMMANDS: dict[str, tuple[Callable, list[str]]] = {}


def command(options: str) -> Callable:
    """Register a handler as a subcommand with the given options. A handler returns False to signal a failed check."""

    def register(handler: Callable) -> Callable:
        option_names = options.replace("overwrite", "overwrite publish").split()
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, option_names)
        return handler

    return register


@command("delivery output overwrite")
def validate_raw_data(spark, args):
    """Validate a raw CSV delivery and write its data quality reports."""
    validation = validate_delivery(args.delivery, args.outputs)
    _print_json(
        {
            "is_valid": validation.is_valid,
            "findings": _collect_records(validation.findings),
        }
    )
    return validation.is_valid


@command("delivery output force")
def build_interim_parquet(spark, args):
    """Convert a raw CSV delivery to Parquet, skipping tables that are already converted."""
    _print_json(
        _collect_records(
            convert_delivery(spark, args.delivery, args.output, args.force)
        )
    )


@command("input output overwrite buckets")
def build_applicant_store(spark, args):
    """Write the eight Parquet tables bucketed by applicant, so features can be built without a shuffle."""
    store = write_applicant_store(
        read_tables(spark, args.input), args.outputs, args.buckets
    )
    _print_json(
        {
            name: {"has_pooled_accounts": table.pooled is not None}
            for name, table in store.tables.items()
        }
    )


@command("input input-format output overwrite")
def build_features(spark, args):
    """Build the feature matrices from the eight raw tables."""
    if args.input_format == "csv":
        tables = {name: read_raw_table(spark, args.input, name) for name in RAW_TABLES}
    elif args.input_format == "store":
        tables = BucketedStore.open(spark, args.input)
    else:
        tables = read_tables(spark, args.input)
    _print_json(
        _collect_records(
            build_matrices(tables, args.outputs).groupBy(SPLIT_COL).count()
        )
    )


@command("matrices output overwrite trees max-depth seed threshold")
def train_forest(spark, args):
    """Fit and save a random forest pipeline, including preprocessing, and score the test set."""
    settings = ForestSettings(
        args.trees, args.max_depth, seed=args.seed + REFIT_SEED_OFFSET
    )
    scores = train_and_score(
        Matrices.read(spark, args.matrices), args.outputs, settings, args.threshold
    )
    _print_json(_collect_records(scores.groupBy("predicted_label").count()))


@command(_MODELLING_OPTIONS)
def train_baselines(spark, args):
    """Cross-validate the model families with their baseline hyperparameters."""
    settings = {family: BASELINE_SETTINGS[family] for family in args.families}
    matrices = Matrices.read(
        spark, args.matrices, folds=args.folds, seed=args.seed, bins=args.bins
    )
    _print_json(
        _collect_records(
            train_baseline_models(matrices, args.outputs, settings, args.threshold)
        )
    )


@command(f"{_MODELLING_OPTIONS} trials calibration baselines threshold-grid")
def tune_models(spark, args):
    """Tune and calibrate the model families, and publish the best candidate."""
    baselines = (
        spark.read.parquet(f"{args.baselines}/{OOF_PREDICTIONS}")
        if args.baselines
        else None
    )
    matrices = Matrices.read(
        spark, args.matrices, folds=args.folds, seed=args.seed, bins=args.bins
    )
    tuning_args = (
        args.families,
        args.trials,
        args.calibration,
        args.threshold,
        threshold_grid(*args.threshold_grid),
    )
    _print_json(
        _collect_records(
            tune_and_publish(matrices, args.outputs, baselines, *tuning_args)
        )
    )


@command("matrices output families trials folds seed")
def run_study(spark, args):
    """Start or resume a persisted search over all hyperparameters, guided by previous trials."""
    dataset = Matrices.read(
        spark, args.matrices, folds=args.folds, seed=args.seed, bins=MAX_BINS
    ).dataset
    _print_json(
        _collect_records(
            Study(dataset, args.output)
            .run(args.families, args.trials)
            .filter("is_best")
        )
    )


@command("predictions output overwrite threshold threshold-grid")
def evaluate(spark, args):
    """Write the evaluation tables for the best tuned candidate in a prediction table."""
    predictions = spark.read.parquet(args.predictions)
    grid = threshold_grid(*args.threshold_grid)
    _print_json(
        _collect_records(
            evaluate_best_tuned(predictions, args.outputs, args.threshold, grid)
        )
    )


@command("predictions output overwrite threshold")
def review_models(spark, args):
    """Write a review page with the leaderboard and charts for every candidate in a prediction table."""
    write_model_review(
        spark.read.parquet(args.predictions), args.outputs, args.threshold
    )
    _print_json({"review": args.outputs.path(REVIEW)})


@command(
    f"predictions candidate applicants model output overwrite {_EXPLANATION_OPTIONS} seed threshold"
)
def generate_explanations(spark, args):
    """Generate global model explanations and local explanations for representative applicants."""
    options = _explanation_options(args)
    inputs = (
        spark.read.parquet(args.predictions),
        args.candidate,
        _read_applicants(spark, args, "train"),
    )
    model = _load_model_or_pipeline(spark, args)
    explain = explain_pipeline if isinstance(model, SavedPipeline) else explain_model
    _print_json(
        _collect_records(
            explain(*inputs, model, args.outputs, options, args.threshold).drop(
                "shapley"
            )
        )
    )


@command(f"explanations output overwrite source {_REPORT_OPTIONS}")
def generate_risk_reports(spark, args):
    """Generate narrative reports from stored explanations."""
    explanations = read_explanations(spark, args.explanations)
    _print_json(
        report_totals(
            write_reports(
                explanations, args.outputs, _report_options(spark, args, args.source)
            )
        )
    )


@command("input layout")
def verify_artifacts(spark, args):
    """Verify that the stored artifacts exist and are consistent with each other."""
    if args.layout == "run":
        audit = RunFolder(spark, args.input).audit()
    else:
        audit = run_checks(
            spark, agreement_checks(Artifacts.in_folder(spark, args.input))
        )
    _print_json(audit.as_document())
    return audit.passed


@command(
    f"delivery output stop-after trials folds bins seed threshold threshold-grid {_EXPLANATION_OPTIONS} {_REPORT_OPTIONS}"
)
def run(spark, args):
    """Run or resume every stage from raw CSV files to audited reports."""
    run_options = {
        name: getattr(args, name)
        for name in ("trials", "folds", "bins", "seed", "threshold")
    }
    run_options |= {
        "threshold_grid": threshold_grid(*args.threshold_grid),
        "explanations": _explanation_options(args),
    }
    run_options["reports"] = _report_options(spark, args, AUTO)
    pipeline = FullRun(args.delivery, RunFolder(spark, args.output), **run_options)
    stage_results = _collect_records(pipeline.resume(args.stop_after))
    _print_json(stage_results)
    return stage_results[-1]["passed"]


@command("applicants model output overwrite threshold")
def score(spark, args):
    """Score a table of applicants."""
    scores = _load_model_or_pipeline(spark, args).score(
        _read_applicants(spark, args, "test"),
        APPLICANT_ID_COL,
        threshold=args.threshold,
    )
    predictions = args.outputs.parquet("predictions.parquet", scores)
    _print_json(_collect_records(predictions.groupBy("predicted_label").count()))


@command(f"applicants model output overwrite threshold top-k {_REPORT_OPTIONS}")
def report_new_applicants(spark, args):
    """Generate scores, explanations and reports for every applicant in a table."""
    inputs = (
        _read_applicants(spark, args, "test"),
        _load_model(spark, args),
        args.outputs,
    )
    options = _report_options(spark, args, None)
    _print_json(
        report_totals(report_applicants(*inputs, options, args.threshold, args.top_k))
    )


@command("requests model explanations output overwrite threshold")
def answer_requests(spark, args):
    """Process a log of score, explanation and report requests."""
    request_log = spark.read.parquet(args.requests)
    explanations = read_explanations(spark, args.explanations)
    _print_json(
        _collect_records(
            process_request_log(
                request_log,
                _load_model(spark, args),
                explanations,
                args.outputs,
                args.threshold,
            )
        )
    )


@command("requests reports output overwrite")
def serve_stored_reports(spark, args):
    """Serve a log of report requests from the report store."""
    responses = serve_reports(
        spark.read.parquet(args.requests),
        ReportStore(spark, args.reports),
        args.outputs,
    )
    _print_json(
        _collect_records(responses.filter("position <= 1").groupBy("outcome").count())
    )


@command("reports output overwrite")
def render_report_documents(spark, args):
    """Render each stored report and its evidence as Markdown. The reports must already exist."""
    _print_json(
        {
            "documents": write_documents(
                read_finished_reports(spark, args.reports), args.outputs
            ).count()
        }
    )


@command("reports shards")
def build_report_index(spark, args):
    """Build or refresh the index of stored reports by applicant, so serving scans less data."""
    _print_json({"indexed_files": ReportStore(spark, args.reports).index(args.shards)})


@command("explanations output overwrite shards")
def build_explanation_index(spark, args):
    """Index each applicant's first stored explanations."""
    _print_json(
        {
            "shards": index_explanations(
                read_explanations(spark, args.explanations), args.outputs, args.shards
            ).shards
        }
    )


@command("requests index output overwrite")
def serve_stored_explanations(spark, args):
    """Serve a log of explanation requests from an index."""
    responses = serve_explanations(
        spark.read.parquet(args.requests),
        KeyedTable.open(spark, args.index),
        args.outputs,
    )
    _print_json(_collect_records(responses.groupBy("outcome").count()))


@command("input")
def show_published(spark, args):
    """Show the directory of a destination's latest published version and the directories eligible for expiry."""
    destination = PublishDestination(spark, args.input)
    _print_json(vars(destination.current()) | {"expirable": destination.expirable()})


@command("requests explanations reports output overwrite")
def backfill_missing_reports(spark, args):
    """Backfill reports that were requested but are missing from the report store."""
    request_log = spark.read.parquet(args.requests)
    explanations = read_explanations(spark, args.explanations)
    _print_json(
        {
            "added_reports": backfill_reports(
                request_log,
                explanations,
                ReportStore(spark, args.reports),
                args.outputs,
            )
        }
    )


@command("input output follow")
def stream_installment_features(spark, args):
    """Update repayment features as payment files arrive."""
    _run_stream(InstallmentFeatureStream(spark, args.input, args.output), args)


@command("input output follow model threshold")
def stream_score_requests(spark, args):
    """Score requests as their files arrive."""
    _run_stream(
        ScoreRequestStream(
            spark, args.input, args.output, _load_model(spark, args), args.threshold
        ),
        args,
    )


@command("input output follow model")
def stream_score_histogram(spark, args):
    """Maintain a daily histogram of served probabilities."""
    _run_stream(
        ScoreHistogramStream(spark, args.input, args.output, _load_model(spark, args)),
        args,
    )


@command("input output follow explanations")
def stream_explain_requests(spark, args):
    """Serve explanation requests as their files arrive."""
    lookup = explanation_lookup(read_explanations(spark, args.explanations))
    _run_stream(ExplainRequestStream(spark, args.input, args.output, lookup), args)


@command("input output follow")
def stream_explanation_index(spark, args):
    """Maintain an index of each applicant's first explanation."""
    _run_stream(ExplanationIndexStream(spark, args.input, args.output), args)


@command("input output follow model explanations threshold horizon-days")
def stream_request_service(spark, args):
    """Serve all three endpoints as request files arrive, tracking request ids only within a retention window."""
    service = RequestService.of(
        _load_model(spark, args),
        read_explanations(spark, args.explanations),
        args.threshold,
    )
    _run_stream(
        RequestServiceStream(
            spark, args.input, args.output, service, args.horizon_days
        ),
        args,
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Credit-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        spark = get_session()
        with _open_outputs(spark, args) as args.outputs:
            result = COMMANDS[args.command][0](spark, args)
    except (OSError, ValueError, RuntimeError, AnalysisException) as exc:
        print(f"{args.command} failed: {exc}", file=sys.stderr)
        return 1
    return 1 if result is False else 0


def _open_outputs(spark: SparkSession, args) -> AbstractContextManager[Outputs | None]:
    """Return a context manager that yields the command's ``Outputs``, or yields None if it has no publish option."""
    if "publish" not in args:
        return nullcontext()
    if args.publish:
        return PublishDestination(spark, args.output).publishing(args.overwrite)
    return nullcontext(Outputs(spark, args.output, args.overwrite))


def _load_model(spark: SparkSession, args) -> Model:
    return Model.load(spark, args.model)


def _load_model_or_pipeline(spark: SparkSession, args) -> Model | SavedPipeline:
    return (
        SavedPipeline.load(spark, args.model)
        if holds_pipeline(spark, args.model)
        else _load_model(spark, args)
    )


def _read_applicants(spark: SparkSession, args, split: str) -> DataFrame:
    """Read the applicants table, filtering to ``split`` if it has a split column."""
    df = spark.read.parquet(args.applicants)
    return df.filter(f"{SPLIT_COL} = '{split}'") if SPLIT_COL in df.columns else df


def _explanation_options(args) -> ExplanationOptions:
    size_overrides = {cohort: getattr(args, f"{cohort}_cases") for cohort in COHORTS}
    cohort_sizes = {
        cohort: args.cohort_size if size is None else size
        for cohort, size in size_overrides.items()
    }
    return ExplanationOptions(
        args.methods, args.sample_size, args.top_k, args.seed, cohort_sizes
    )


def _report_options(spark: SparkSession, args, source: str | None) -> ReportOptions:
    url = args.language_model_url
    model = (
        LanguageModel(
            url,
            args.language_model,
            args.timeout,
            args.retries,
            concurrency=args.concurrency,
        )
        if url
        else None
    )
    if args.reply_store:
        if model is None:
            raise ValueError("A reply store needs the address of a language model")
        policy = CallPolicy(args.timeout, args.retries, concurrency=args.concurrency)
        model = RememberingModel(model, ReplyStore(spark, args.reply_store), policy)
    return ReportOptions(
        args.report_types,
        source,
        args.limit,
        model,
        allow_fallback=not args.no_fallback,
    )


def _run_stream(job: StreamJob, args) -> None:
    if args.follow:
        job.attend(job.start())
    else:
        job.catch_up()
    _print_json({"stored_rows": job.result().count()})


def _collect_records(summary_df: DataFrame) -> list[dict]:
    return [
        row.asDict(recursive=True) for row in collect_summary(summary_df, "result rows")
    ]


def _print_json(result) -> None:
    print(json.dumps(result, indent=2, ensure_ascii=False))
