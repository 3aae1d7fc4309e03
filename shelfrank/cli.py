"""Command-line interface: ``python -m shelfrank <job> --option value``.

Each job's options are generated from its function signature, so the two always stay in sync.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from typing import Literal, get_args, get_origin

from shelfrank.jobs import (
    evaluation,
    feedback,
    imports,
    ingestion,
    recommendations,
    serving,
    training,
)
from shelfrank.operators.cleaning import TimeRange
from shelfrank.session import session_builder
from shelfrank.streaming import categories, events, refresh, reranking, traffic

JOBS = [
    recommendations.recommend_collaborative,
    recommendations.recommend_hybrid,
    recommendations.recommend_for_all_visitors,
    feedback.build_feedback_matrix,
    feedback.recommend_by_neighbours,
    training.train_collaborative,
    training.train_hybrid,
    training.train_least_squares,
    evaluation.evaluate_collaborative,
    evaluation.compare_with_hybrid,
    evaluation.search_grid,
    serving.answer_lookups,
    serving.attribute_lookups,
    serving.load_lists,
    serving.export_lists,
    serving.roll_out_lists,
    imports.import_shop,
    ingestion.ingest_deliveries,
    ingestion.merge_deliveries,
    ingestion.add_interactions,
    ingestion.update_property_snapshot,
    events.follow_deliveries,
    events.follow_daily_counts,
    events.follow_feedback,
    events.follow_baskets,
    categories.follow_categories,
    categories.follow_categorised_events,
    traffic.follow_lookups,
    refresh.follow_model,
    reranking.follow_lists,
]


def time_range(text: str) -> TimeRange | None:
    """Parse ``FIRST_MS..LAST_MS``, or ``none``."""
    return None if text == "none" else TimeRange(*map(int, text.split("..")))


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(arg_type) is Literal:
        kwargs = {"choices": get_args(arg_type)}
    elif get_origin(arg_type) is tuple:
        kwargs = {"type": get_args(arg_type)[0], "nargs": "+"}
    elif TimeRange in get_args(arg_type):
        kwargs = {"type": time_range, "metavar": "FIRST_MS..LAST_MS|none"}
    else:
        kwargs = {"type": arg_type}
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs.update(default=default, help="default: %(default)s")
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job. Dataclass parameters expand to one option per field."""
    parser = argparse.ArgumentParser(
        "shelfrank", description="Recommendation jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if is_dataclass(parameter.annotation):
                for field in fields(parameter.annotation):
                    default = getattr(parameter.default, field.name)
                    _add_option(subparser, field.name, field.type, default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _resolve_argument(parameter: inspect.Parameter, args: argparse.Namespace) -> object:
    if not is_dataclass(parameter.annotation):
        return getattr(args, parameter.name)
    field_names = (field.name for field in fields(parameter.annotation))
    return replace(
        parameter.default, **{name: getattr(args, name) for name in field_names}
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    spark = session_builder(f"shelfrank {args.job.__name__}").getOrCreate()
    args.job(
        spark,
        *(
            _resolve_argument(parameter, args)
            for parameter in _get_job_parameters(args.job)
        ),
    )
