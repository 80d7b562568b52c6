"""Live extraction with a caller-supplied fetch function.

The functions here hand the network work to executors: each scan (a chain of
pages followed through ``links.next``) or each lookup key is processed inside
a ``mapInPandas`` task, so scans and keys run in parallel across the cluster
while the pages of one scan are fetched in order, as paging requires.  Results
are yielded page by page, never held whole.  What they return is exactly the
stored-response shape the rest of the library reads, so a run can land it and
then reuse the landed copy instead of fetching again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

PAGE_SCHEMA = "scan_id bigint, feed string, chain string, page int, fetched_at timestamp, body string"
LOOKUP_SCHEMA = "gtin_key bigint, status string, attempts int, record string"


def _next_link(body: str | None) -> str | None:
    try:
        env = json.loads(body) if body is not None else None
    except ValueError:
        return None
    links = env.get("links") if isinstance(env, dict) else None
    nxt = links.get("next") if isinstance(links, dict) else None
    return nxt if isinstance(nxt, str) else None


def fetch_scans(starts: DataFrame, fetch: Callable[[str], str | None]) -> DataFrame:
    """Follow each scan's page chain from its start URL.

    ``starts`` has ``scan_id, feed, chain, url``.  ``fetch(url)`` returns the
    response body, or None (or raises) for a failed request; a failure is
    recorded as a page with a NULL body and ends that scan only.  Returns one
    row per fetched page in the stored-response shape.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                url, page = row.url, 1
                while url is not None:
                    try:
                        body = fetch(url)
                    except Exception:
                        body = None
                    yield pd.DataFrame({
                        "scan_id": [row.scan_id], "feed": [row.feed], "chain": [row.chain],
                        "page": [page], "fetched_at": [pd.Timestamp(dt.datetime.now(dt.timezone.utc))],
                        "body": [body]})
                    url = _next_link(body)
                    page += 1

    return starts.mapInPandas(run, PAGE_SCHEMA)


def lookup_records(keys: DataFrame, lookup: Callable[[int], list | None], attempts: int = 5,
                   backoff: Callable[[int], float] = lambda n: min(10.0, 4.0 * 2 ** (n - 1)),
                   parallelism: int | None = None) -> DataFrame:
    """Look each key up and return its records as JSON text.

    ``lookup(key)`` returns a list of record dicts (possibly empty), or None
    for a failed request.  Exceptions are retried up to ``attempts`` times with
    ``backoff(n)`` seconds between tries.  Each key gives one row per record
    (``status`` 'found'), one row with NULL record when nothing was found
    ('none'), or one row when every attempt failed ('failed').
    ``parallelism`` spreads the keys over that many tasks, which bounds the
    number of concurrent requests.
    """
    source = keys.repartition(parallelism) if parallelism else keys

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {"gtin_key": [], "status": [], "attempts": [], "record": []}
            for key in batch["gtin_key"]:
                result, tries = None, 0
                while tries < attempts:
                    tries += 1
                    try:
                        result = lookup(int(key))
                        break
                    except Exception:
                        if tries < attempts:
                            time.sleep(backoff(tries))
                records = [json.dumps(r, ensure_ascii=False) for r in result] if result else []
                status = "failed" if result is None else ("found" if records else "none")
                for rec in records or [None]:
                    out["gtin_key"].append(int(key))
                    out["status"].append(status)
                    out["attempts"].append(tries)
                    out["record"].append(rec)
            yield pd.DataFrame(out)

    return source.select("gtin_key").mapInPandas(run, LOOKUP_SCHEMA)
