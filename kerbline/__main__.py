"""Command-line interface: ``python -m kerbline <command> --data FOLDER --output FOLDER``."""

import argparse
import importlib
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from kerbline.errors import MissingColumnsError, MissingInputError
from kerbline.models.inspection import importance_table
from kerbline.operators.crashes import DEFAULT_RULES, CleaningRules
from kerbline.plans.cleaning import run_cleaning_stage
from kerbline.plans.maps import mapping_stage
from kerbline.plans.modelling import score_export, train_and_save
from kerbline.plans.stages import modelling_stage, run_all_stages
from kerbline.session import build_session
from kerbline.sources.warehouse import CSV, PARQUET, Warehouse


def _clean(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Turn raw CSV exports and borough outlines into the three clean CSV tables."""
    return run_cleaning_stage(
        warehouse.spark, options.data, warehouse.folder, options.rules
    )


def _model(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Sample the stored merged table and compare the three severity models on it."""
    return modelling_stage(warehouse, sampled=options.sampled)


def _map(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Build the hotspot map from the tables that the cleaning stage stored."""
    return mapping_stage(warehouse, options.sampled)


def _all(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run the three stages on the Parquet tables, or else the CSV exports, skipping those that are up to date."""
    return run_all_stages(
        warehouse.spark, options.data, warehouse.folder, options.format, options.rules
    )


def _train(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Fit the severity forest to the Parquet tables and save it in the output folder."""
    return importance_table(
        warehouse.spark, train_and_save(warehouse, options.data).forest
    )


def _score(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Score raw CSV exports with the model saved in the output folder."""
    return score_export(warehouse, options.data)


def _job(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run any one job and store its result below results/."""
    takes_output_dir = "output_dir" in inspect.signature(options.job).parameters
    result = options.job(
        warehouse.spark,
        options.data,
        **({"output_dir": warehouse.folder} if takes_output_dir else {}),
    )
    return warehouse.replace_and_read(f"results/{options.job.__name__}", result)


def _find_job(path: str) -> Callable[..., DataFrame]:
    module, _, name = path.rpartition(".")
    try:
        return getattr(importlib.import_module(f"kerbline.{module}"), name)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"there is no job {path}; the README lists them"
        ) from None


def _read_rules(path: str) -> CleaningRules:
    try:
        return CleaningRules(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{path} holds no cleaning rules: {error}"
        ) from None


_COMMANDS = {
    "clean": _clean,
    "model": _model,
    "map": _map,
    "all": _all,
    "train": _train,
    "score": _score,
    "job": _job,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbline", description="Road-crash analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--output", required=True, help="folder for the stored tables and reports"
        )
        if name in ("model", "map"):
            subparser.add_argument(
                "--sampled",
                action="store_true",
                help="use only 50,000 rows of each borough",
            )
        else:
            subparser.add_argument(
                "--data", required=True, help="folder with the input tables"
            )
        if name in ("clean", "all"):
            rules_help = "JSON file with any of box (south, north, west, east), junk_factors and spellings"
            subparser.add_argument(
                "--rules", type=_read_rules, default=DEFAULT_RULES, help=rules_help
            )
    subparsers.choices["all"].add_argument(
        "--format", choices=[PARQUET, CSV], default=PARQUET
    )
    subparsers.choices["job"].add_argument(
        "job", type=_find_job, help="for example plans.hotspots.density_clusters"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbline").setLevel(logging.INFO)
    try:
        options.handler(Warehouse(build_session(), options.output), options).show()
    except (MissingInputError, MissingColumnsError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
