"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from pathlib import Path
from typing import get_args

from ledgerhound.jobs import (
    commentary,
    estimates,
    evaluation,
    features,
    ingestion,
    network,
    preparation,
    risk_lists,
    runs,
    scoring,
    training,
)
from ledgerhound.session import build_session
from ledgerhound.settings import DEFAULT_SETTINGS, FeatureSettings
from ledgerhound.sources.language_model import ChatEndpoint
from ledgerhound.streaming import alerts, intake, transactions
from ledgerhound.streaming.runner import Pace

log = logging.getLogger(__name__)

DESCRIPTION = "Find fraudulent bank accounts with Apache Spark."
_DEFAULT_HELP = "default: %(default)s"

# Every public function defined in these modules with a ``spark`` parameter is registered as a job.
_BATCH_MODULES = (
    runs,
    ingestion,
    preparation,
    features,
    training,
    scoring,
    risk_lists,
    evaluation,
    estimates,
    network,
)
JOBS: dict[str, Callable] = {
    name: job
    for module in (*_BATCH_MODULES, commentary, transactions, alerts, intake)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    and "spark" in inspect.signature(job).parameters
}


def _option_name(parameter_name: str) -> str:
    return f"--{parameter_name.replace('_', '-')}"


def _chat_endpoint(path: str) -> ChatEndpoint:
    return ChatEndpoint(**json.loads(Path(path).read_text("utf-8")))


def _optional_converter(converter: type) -> Callable[[str], object]:
    def optional(text: str) -> object:
        return None if text == "none" else converter(text)

    return optional


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    default = parameter.default
    if annotation is FeatureSettings:
        for name, value in asdict(default).items():
            type_kwargs = (
                {"type": int, "nargs": "*"}
                if isinstance(value, tuple)
                else {"type": type(value)}
            )
            subparser.add_argument(
                _option_name(name), default=value, help=_DEFAULT_HELP, **type_kwargs
            )
    elif annotation is Pace:
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            help="by default, batches are limited by size",
        )
        subparser.add_argument(
            "--every", help="keep running, with a batch this often, such as '1 minute'"
        )
    elif annotation is bool:
        subparser.add_argument(_option_name(parameter.name), action="store_true")
    elif parameter.name == "ask":
        help_text = (
            "JSON file with the model's url and, as needed, headers and request_fields"
        )
        subparser.add_argument(
            "--endpoint", dest="ask", type=_chat_endpoint, required=True, help=help_text
        )
    else:
        converter = (
            _optional_converter(get_args(annotation)[0])
            if get_args(annotation)
            else annotation
        )
        option_kwargs = (
            {"required": True}
            if default is parameter.empty
            else {"default": default, "help": _DEFAULT_HELP}
        )
        subparser.add_argument(
            _option_name(parameter.name), type=converter, **option_kwargs
        )


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, purpose: str = DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("ledgerhound", description=purpose)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="new folder for the returned table as Parquet; shown in part otherwise",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    purpose: str = DESCRIPTION,
) -> int:
    """Run the selected job and return its exit code: 0 on success, 1 on failure."""
    options = vars(build_parser(jobs, purpose).parse_args(argv))
    name = options.pop("job")
    result_path = options.pop("result")
    if "night_hours" in options:
        options["settings"] = FeatureSettings.of(
            {key: options.pop(key) for key in asdict(DEFAULT_SETTINGS)}
        )
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerhound").setLevel(logging.INFO)
    try:
        result = jobs[name](build_session(f"ledgerhound {name}"), **options)
        if result_path:
            result.write.parquet(result_path)
        else:
            result.show()
    except Exception:
        log.exception("Job %s failed", name)
        return 1
    return 0
