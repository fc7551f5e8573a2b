"""Registry of batch jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from formloom.jobs import fields, history, models, raw_store

JOBS: Mapping[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        models,
        raw_store,
        fields,
        history,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
