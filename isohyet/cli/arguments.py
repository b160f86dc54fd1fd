"""Map the CLI request and settings to the arguments of a named query."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, time
from typing import Any

from isohyet.analytics.cells import Variable
from isohyet.plans.requests import RequestError, RunRequest

# Parsers for setting values, keyed by the type of the parameter's default.
_PARSERS: dict[type, Callable[[str], Any]] = {
    Variable: lambda text: Variable(*text.split("/")),
    date: date.fromisoformat,
    time: time.fromisoformat,
    int: int,
    float: float,
    str: str,
}


def build_query_arguments(
    query: Callable, request: RunRequest, settings: Mapping[str, str]
) -> dict[str, Any]:
    """Build the query's keyword arguments from the request and any explicit ``settings``."""
    parameters = inspect.signature(query).parameters
    request_arguments = {
        "request": request,
        "as_of": request.as_of,
        "day": request.final_day or request.as_of,
    }
    if {"variable", "variables"} & parameters.keys() and (
        request.dataset_id or request.variables
    ):
        if (
            not request.dataset_id
            or not request.variables
            or ("variable" in parameters and len(request.variables) > 1)
        ):
            raise RequestError(f"name a dataset and a variable for {query.__name__}")
        variables = tuple(
            Variable(request.dataset_id, name) for name in request.variables
        )
        request_arguments |= {"variable": variables[0], "variables": variables}
    arguments = {
        name: value for name, value in request_arguments.items() if name in parameters
    }

    for name, text in settings.items():
        parser = name in parameters and (
            str if name == "out_dir" else _PARSERS.get(type(parameters[name].default))
        )
        if not parser:
            raise RequestError(f"{query.__name__} has no setting {name}")
        try:
            arguments[name] = parser(text)
        except (TypeError, ValueError) as error:
            raise RequestError(f"cannot read {name}={text}") from error
    return arguments
