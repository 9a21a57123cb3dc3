"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import get_origin

from pyspark.sql import DataFrame

from riskloom.plans import (
    assessment,
    audits,
    calibration,
    dataset,
    drift,
    ingestion,
    monitoring,
    releases,
    risk_engine,
    scoring,
    systems,
    training,
)
from riskloom.session import build_session, staging_scope
from riskloom.streaming import feed, live, score_log
from riskloom.streaming.runner import StreamJob

JOBS: dict[str, Callable[..., object]] = {
    "ingest": ingestion.ingest_extracts,
    "upsert": ingestion.upsert_extracts,
    "import-csv": ingestion.import_csv,
    "export-histories": ingestion.export_histories,
    "export-csv": ingestion.export_csv,
    "audit-time-structure": audits.audit_time_structure,
    "audit-leakage": audits.audit_leakage,
    "crosstab": audits.cross_tabulate,
    "build-development": dataset.build_development,
    "build-dataset": dataset.build_dataset,
    "prepare": dataset.prepare_snapshots,
    "encode": dataset.encode_categories,
    "impute": dataset.impute_feed,
    "stress": dataset.build_stressed_cohort,
    "train": training.train_model,
    "train-future-outcomes": training.train_future_outcomes,
    "train-challenger": training.train_challenger,
    "ablate": training.run_ablation,
    "cross-validate": training.run_cross_validation,
    "release": releases.release_models,
    "recalibrate": releases.recalibrate_models,
    "compare-models": releases.compare_models,
    "list-versions": releases.list_versions,
    "roll-back": releases.roll_back,
    "calibrate": calibration.calibrate_model,
    "calibrate-log": calibration.calibrate_score_log,
    "predict": calibration.publish_predictions,
    "score": scoring.score_feed,
    "score-snapshots": assessment.score_snapshots,
    "evaluate": scoring.evaluate_model,
    "explain": scoring.explain_models,
    "profile": risk_engine.profile_risks,
    "monitor": monitoring.monitor,
    "assess": assessment.assess_cohort,
    "update-baseline": monitoring.update_baseline,
    "check-drift": drift.check_drift,
    "explain-drift": drift.explain_drift,
    "run-current": systems.run_current_system,
    "run-future": systems.run_future_system,
    "stream-scores": feed.score_stream,
    "stream-outliers": feed.alert_on_outliers,
    "stream-drift": feed.track_feature_drift,
    "stream-spikes": score_log.maintain_spike_alerts,
    "stream-weekly-counts": score_log.count_weekly_alerts,
    "stream-registry": score_log.maintain_registry,
    "stream-quality": score_log.track_model_quality,
    "stream-monitor": live.monitor_live,
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if dataclasses.is_dataclass(default):

        def settings(overrides: str) -> object:
            return dataclasses.replace(default, **json.loads(overrides))

        defaults = json.dumps(dataclasses.asdict(default))
        subparser.add_argument(
            flag,
            type=settings,
            default=default,
            metavar="JSON",
            help=f"changes to {defaults}",
        )
        return
    is_required = default is inspect.Parameter.empty
    subparser.add_argument(
        flag,
        type=int if parameter.annotation is int else str,
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        required=is_required,
        default=None if is_required else default,
        help=None if is_required else "default: %(default)s",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Patient risk modelling and monitoring."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print the first rows of the result",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and clean up its staging tables. Streaming jobs block until they terminate."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = build_session()
    with staging_scope(spark):
        result = job(spark, **options)
        if isinstance(result, StreamJob):
            result = result.result()
        for output in result if isinstance(result, tuple) else [result]:
            if rows_to_show and isinstance(output, DataFrame):
                output.show(rows_to_show, truncate=False)
