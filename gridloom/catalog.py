"""Registry of jobs and queries: the public functions whose first parameters are `spark` and `data_dir`."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridloom.analytics import queries as analytics
from gridloom.models import queries as models
from gridloom.plans import (
    audits,
    catch_up,
    fact_store,
    feed_tables,
    ingest_state,
    rebuild,
    report_tables,
)
from gridloom.streaming import appended_rows, downloads, publications

_MODULES = (
    catch_up,
    report_tables,
    feed_tables,
    fact_store,
    rebuild,
    ingest_state,
    downloads,
    publications,
    appended_rows,
    audits,
    analytics,
    models,
)


def get_required_options(job: Callable[..., DataFrame]) -> set[str]:
    """Return the names of a job's required parameters, excluding `spark` and `data_dir`."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    }


COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

# Commands that require no options other than the data directory.
JOBS = {name: job for name, job in COMMANDS.items() if not get_required_options(job)}
