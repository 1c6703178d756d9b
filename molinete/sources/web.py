"""HTTP requests sent from executor tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from http.client import HTTPException
from urllib import error, request

import pandas as pd
from pyspark import cloudpickle

HttpResponse = tuple[int | None, str | None]
Transport = Callable[[str, float], HttpResponse]


def get(url: str, timeout: float) -> HttpResponse:
    """Send a GET request and return its status and body; both None if no complete response arrives."""
    try:
        try:
            response = request.urlopen(url, timeout=timeout)
        except error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", "replace")
    except (OSError, HTTPException):
        return None, None


def answer_all(
    batches: Iterator[pd.DataFrame], transport: Transport, timeout: float
) -> Iterator[pd.DataFrame]:
    """Fetch each row's `url` and add `http_status` and `body`, with one body in memory at a time."""
    for batch in batches:
        for position, url in enumerate(batch["url"]):
            status, body = transport(url, timeout)
            yield batch.iloc[[position]].assign(http_status=status, body=body)


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
