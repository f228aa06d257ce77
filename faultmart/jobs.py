"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame

from faultmart.plans import (
    dimension,
    estimates,
    history,
    loads,
    marts,
    models,
    quality,
    readings,
    reliability,
    reports,
)
from faultmart.streaming import jobs as streams

_MODULES = (
    loads,
    dimension,
    marts,
    reports,
    history,
    quality,
    reliability,
    readings,
    estimates,
    models,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions; each takes a session and an input directory."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def render_job_docs() -> str:
    """Render the docstrings of all jobs as a single Markdown page."""
    parts = [
        "# Jobs",
        "Made from the docstrings by `python -m faultmart jobs --markdown`.",
    ]
    for module, jobs in groupby(all_jobs().values(), key=inspect.getmodule):
        parts += [f"## {module.__name__}", inspect.getdoc(module)]
        for job in jobs:
            parts += [f"### {job.__name__}", inspect.getdoc(job)]
    return "\n\n".join(parts)
