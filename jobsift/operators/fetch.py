"""Live page fetching with an injected fetcher.

A fetcher is any callable ``url -> (status, body)``; a factory builds one per
task, so HTTP sessions, headers and timeouts belong to the caller.  A fetch
gives HTML only for status 200 with a non-empty body; anything else,
including an exception, is a failed fetch (null HTML).  There is no retry.

Rows are hash-partitioned by ``(host, slot)``.  One task owns all URLs of a
host slot and waits ``min_interval_s * slots_per_host`` between requests to
that host, so the host as a whole is asked at most once per
``min_interval_s`` however many slots share it.  Rows of different hosts stay
interleaved inside a task, so one host's pause is filled by requests to the
others.  A host holding a large share of the batch is split over
``slots_per_host`` tasks instead of queueing in one.

A host that fails several times in a row can be given up for the rest of the
run.  What counts as a row is then well defined only if the host is asked one
URL at a time, so each host belongs to one task.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import text
from jobsift.operators.spreading import parse_width

Fetcher = Callable[[str], tuple[int, str | None]]
PAGES_SCHEMA = "url string, html string, fetched_at timestamp, elapsed_s double"


def fetch_pages(batch: DataFrame, fetcher_factory: Callable[[], Fetcher],
                min_interval_s: float = 0.0, slots_per_host: int = 4,
                partitions: int | None = None, stop_after: int | None = None,
                order: list[Column] | None = None) -> DataFrame:
    """One fetch per row of ``batch`` (column ``url``): ``url, html,
    fetched_at, elapsed_s``.

    With ``stop_after``, a host's URLs are requested in ``order`` (by url if
    not given), and after that many failed fetches in a row the host is asked
    for nothing more: its other URLs have no row in the result.

    The result has side effects (requests): write it once and read the
    written rows rather than evaluating the plan twice.
    """
    spark = batch.sparkSession
    if stop_after:
        slots_per_host = 1
    host = F.lower(text.url_authority("url"))
    slot = F.pmod(F.xxhash64("url"), F.lit(slots_per_host))
    keyed = batch.withColumns({"_host": host, "_slot": slot}).repartition(
        partitions or parse_width(spark), "_host", "_slot")
    if stop_after:
        keyed = keyed.sortWithinPartitions(*(order or [F.col("url")]))
    keyed = keyed.select("url", "_host")
    gap = min_interval_s * slots_per_host

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetcher = fetcher_factory()
        last_call: dict = {}
        failed: Counter = Counter()     # in a row, by host
        for pdf in batches:
            out = []
            for url, host_name in zip(pdf["url"], pdf["_host"]):
                if stop_after and failed[host_name] >= stop_after:
                    continue
                wait = last_call.get(host_name, float("-inf")) + gap - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                last_call[host_name] = time.monotonic()
                started = time.perf_counter()
                try:
                    status, body = fetcher(url)
                    html = body if status == 200 and body else None
                except Exception:  # a failed request is a failed fetch
                    html = None
                failed[host_name] = 0 if html else failed[host_name] + 1
                out.append((url, html, pd.Timestamp.now(tz="UTC").tz_localize(None),
                            time.perf_counter() - started))
            yield pd.DataFrame(out, columns=["url", "html", "fetched_at", "elapsed_s"])

    return keyed.mapInPandas(run, PAGES_SCHEMA)
