"""``python -m formloom.llm JOB --data DIR``: run one operator on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from formloom.llm.jobs import JOBS
from formloom.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "formloom.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        command.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the tables"
        )
        command.add_argument(
            "--output", help="new folder for the result; else some rows are shown"
        )
        if "store" in inspect.signature(job).parameters:
            command.add_argument(
                "--store", help="new folder for the files; else they are not kept"
            )
        command.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    result = job(get_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
