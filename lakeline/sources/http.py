"""Distributed HTTP GET: a table of requests is fetched on the executors, one pool per task.

The transport and the clock are arguments, so the same job runs against the real service or a
stand-in.  A transport is built once per task by ``transport_factory()`` and called with each
request row (a dict); it returns a ``Response``.  The clock is called with the row as well and
gives the fetch time.  The per-row Python here is only the network call itself; parsing,
classification and stamping of the responses run as Spark expressions afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from lakeline.config import ship_package

RESPONSE_FIELDS = [
    StructField("status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
    StructField("location", StringType()),
    StructField("fetched_at", TimestampNTZType()),
]


@dataclass
class Response:
    """What one request produced: an HTTP status and body, or a transport error.

    ``location`` is the full URL that a redirect names, if the transport did not follow it.
    """

    status: int | None = None
    body: str | None = None
    error: str | None = None
    location: str | None = None


class HttpTransport:
    """GET with urllib3: bounded connection pool, time limit, retries of failed connections, redirects.

    An HTTP error status is an answer and is not retried.  With ``retries`` and ``redirects`` of 0 every
    call is one attempt, for callers that count attempts themselves.
    """

    def __init__(self, timeout: float = 10.0, headers: dict[str, str] | None = None, maxsize: int = 4,
                 retries: int = 3, redirects: int = 5):
        import urllib3

        self._pool = urllib3.PoolManager(maxsize=maxsize, headers=headers or {})
        self._timeout = urllib3.Timeout(total=timeout)
        self._retries = urllib3.Retry(total=retries + redirects, connect=retries, read=retries, other=retries,
                                      redirect=redirects, status=0, backoff_factor=0.2, raise_on_redirect=False)

    def __call__(self, request: dict) -> Response:
        try:
            r = self._pool.request("GET", request["url"], timeout=self._timeout, retries=self._retries)
            target = r.headers.get("Location") if 300 <= r.status < 400 else None
            return Response(int(r.status), r.data.decode("utf-8", errors="replace"), None, target and urljoin(request["url"], target))
        except Exception as e:
            return Response(None, None, f"{type(e).__name__}: {e}")


def utc_clock(_request: dict) -> datetime:
    """Wall-clock fetch time in UTC, without zone."""
    return datetime.now(UTC).replace(tzinfo=None)


def fetch(requests: DataFrame, transport_factory: Callable[[], Callable[[dict], Response]],
          clock: Callable[[dict], datetime] = utc_clock, partitions: int | None = None) -> DataFrame:
    """Issue one GET per request row; returns the request columns plus status, body, error, location, fetched_at.

    The requests are spread over ``partitions`` tasks, by default one per core of the cluster; this
    bounds the load on the service.  The
    result is lazy: every action on it repeats the requests, so materialise it once (for example
    with ``checkpoint``) before using it twice.
    """
    ship_package(requests.sparkSession)
    schema = StructType(list(requests.schema.fields) + RESPONSE_FIELDS)
    names = [f.name for f in requests.schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            rows = pdf[names].to_dict("records")
            out = [(transport(r), clock(r)) for r in rows]
            res = pdf[names].copy()
            res["status"] = pd.array([o.status for o, _ in out], dtype="Int32")
            res["body"] = [o.body for o, _ in out]
            res["error"] = [o.error for o, _ in out]
            res["location"] = [o.location for o, _ in out]
            res["fetched_at"] = pd.to_datetime(pd.Series([t for _, t in out], dtype="object"))
            yield res

    tasks = partitions or requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(tasks).mapInPandas(run, schema)
