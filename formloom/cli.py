"""Command-line interface. Run ``python -m formloom``, or call ``main`` under spark-submit."""

from __future__ import annotations

import argparse
import inspect
import tomllib
from collections.abc import Sequence
from pathlib import Path

from formloom.config import Product
from formloom.jobs.registry import JOBS
from formloom.plans.build import build_models, run_report
from formloom.plans.staging_layer import install_staging_layer
from formloom.session import get_session
from formloom.sources.tables import as_deliveries
from formloom.sources.warehouse import Warehouse


def _product(options: argparse.Namespace) -> Product:
    settings = tomllib.loads(options.config.read_text()) if options.config else {}
    return Product.from_config({"name": options.product, **settings})


def _build(options: argparse.Namespace) -> None:
    spark, product = get_session(), _product(options)
    raw_df = (
        spark.table(options.table)
        if options.table
        else spark.read.parquet(options.source)
    )
    warehouse = Warehouse(spark, options.warehouse)
    loads = build_models(
        as_deliveries(raw_df),
        warehouse,
        product,
        strict=options.strict,
        key_mode=options.key_mode,
        split=options.split,
        serve=options.register,
        progress=lambda step, tenant_schema: print(f"{step} {tenant_schema}\n", end=""),
    )
    run_report(warehouse, loads, product).orderBy("tenant_schema").show(
        1000, truncate=False
    )


def _deploy(options: argparse.Namespace) -> None:
    install_staging_layer(
        get_session(), options.table, options.database, _product(options)
    )


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    if options.store and "store" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.job} writes no tables, so it takes no --store")
    result = job(
        get_session(),
        options.data,
        **({"store": options.store} if options.store else {}),
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _list_unused(options: argparse.Namespace) -> None:
    for folder in Warehouse(get_session(), options.warehouse).unused_folders():
        print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "formloom", description="Star schemas from JSON form documents."
    )
    subparsers = parser.add_subparsers(required=True)

    build = subparsers.add_parser("build", help="build or refresh every tenant's model")
    source = build.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--source", help="Parquet path with a column raw: all versions, as JSON"
    )
    source.add_argument("--table", help="the same as a table of Spark's catalog")
    build.add_argument(
        "--warehouse", required=True, help="root folder of the environment"
    )
    build.add_argument(
        "--strict", action="store_true", help="fail rather than set anything aside"
    )
    build.add_argument("--key-mode", choices=["name", "value"], default="name")
    build.add_argument("--split", choices=["text", "json"], default="text")
    build.add_argument(
        "--register",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="serve the tables under lasting names in Spark's catalog",
    )
    build.set_defaults(command=_build)

    deploy = subparsers.add_parser(
        "deploy", help="install the staging views and helpers for good"
    )
    deploy.add_argument(
        "--table", required=True, help="raw table with columns load_id and raw"
    )
    deploy.add_argument(
        "--database", required=True, help="existing database to install them in"
    )
    deploy.set_defaults(command=_deploy)

    for subparser in (build, deploy):
        subparser.add_argument("--product", default="award")
        subparser.add_argument(
            "--config", type=Path, help="TOML file with the product's settings"
        )

    run = subparsers.add_parser("run", help="run one job over a folder of input tables")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--store", help="warehouse for a job that writes tables")
    run.add_argument(
        "--output", help="new folder for the result; without it, some rows are shown"
    )
    run.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    unused = subparsers.add_parser(
        "unused", help="list the folders that no table uses any more"
    )
    unused.add_argument("--warehouse", required=True)
    unused.set_defaults(command=_list_unused)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    options.command(options)
