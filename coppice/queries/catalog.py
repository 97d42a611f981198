"""Lookup of built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from coppice.queries import (
    files,
    labelled,
    logs,
    requests,
    saved_models,
    streams,
    training,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in (files, labelled, training, saved_models, requests, logs, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
