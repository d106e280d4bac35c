"""Parallel HTTP download of listings and log files.

Each URL is downloaded by its own task with a timeout, which reports one result row: status and body on success, the error text when the
request fails, so one bad feed never stops the others.
"""

from __future__ import annotations

import datetime as _dt
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = "station string, url string, fetched_at timestamp_ntz, status int, body string, error string"


def _download(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            data = resp.read()
            status = getattr(resp, "status", None) or 200
            return int(status), data.decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp else None
        return int(e.code), body, f"HTTP {e.code}"
    except Exception as e:  # timeouts, DNS and connection failures, bad URLs
        return None, None, f"{type(e).__name__}: {e}"


def fetch_urls(urls: DataFrame, timeout: float = 30.0) -> DataFrame:
    """Download every ``(station, url)`` row; one result row per input row.

    Each URL is a task of its own, so slow servers hold up no others and a lost executor costs
    only its own downloads. A failed request gives a NULL status (timeout, connection error)
    or its HTTP status, plus an ``error`` text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for station, url in zip(batch["station"], batch["url"]):
                status, body, error = _download(url, timeout)
                row = (station, url, _dt.datetime.now(), status, body, error)
                yield pd.DataFrame([row], columns=["station", "url", "fetched_at", "status", "body", "error"])

    urls = urls.select("station", "url")
    return urls.repartition(max(urls.count(), 1)).mapInPandas(run, FETCH_SCHEMA)
