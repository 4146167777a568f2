"""The search service as a source: request result pages for every active term.

Terms are spread over tasks and fetched in parallel; one term's pages are
requested in order inside one task, stopping at the first page that ends the
term (a failed request, a non-200 status, an unreadable body, a short page, or
the offset limit).  Every response becomes a ``result_pages`` row.  Spark may
run a task again, so callers save the pages (``fetch_and_store``) before
using them.

The transport is an argument: ``HttpTransport`` calls the service with a key
taken from configuration.  ``replay_pages`` takes the responses from stored
pages instead, as a join without any request.
"""

from __future__ import annotations

import json
import sys
import urllib.parse
import urllib.request
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.schema import OFFSET_LIMIT, RESULT_PAGES_SCHEMA
from shelfmark.sources.pages import FAILED, REFUSED, judge_pages, page_summary, walk_pages

# Task code ships to executors by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Configuration key holding the service's API key (never stored in code).
API_KEY_CONF = "spark.shelfmark.search.apiKey"
SERVICE_URL_CONF = "spark.shelfmark.search.url"


class HttpTransport:
    """Requests one page from the volume-search service over HTTPS."""

    def __init__(self, url: str, api_key: str | None, timeout_s: float = 30.0):
        self.url, self.api_key, self.timeout_s = url, api_key, timeout_s

    def __call__(self, term: str, start: int, size: int, lang: str | None):
        params = {"q": term, "startIndex": start, "maxResults": size}
        if lang:
            params["langRestrict"] = lang
        if self.api_key:
            params["key"] = self.api_key
        req = f"{self.url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace"), None
        except Exception as e:
            # the request itself failed; report the error type only, as the URL holds the key
            return None, None, type(e).__name__


def _ends(status, body, size: int) -> bool:
    if status is None or body is None or status != 200:
        return True
    try:
        parsed = json.loads(body)
    except ValueError:
        return True
    items = parsed.get("items") if isinstance(parsed, dict) else None
    return not isinstance(items, list) or len(items) < size


def _fetcher(transport, batch_id: int, offset_limit: int):
    def fetch(frames):
        for terms in frames:
            for t in terms.itertuples(index=False):
                out = []
                size = int(t.max_results)
                for start in range(0, offset_limit, size):
                    status, body, error = transport(t.search_key, start, size, t.lang_restrict)
                    out.append((batch_id, t.search_key, start, size, status, body, error,
                                datetime.now(timezone.utc)))
                    if _ends(status, body, size):
                        break
                yield pd.DataFrame(
                    out,
                    columns=["batch_id", "search_key", "start_index", "max_results", "status", "body", "error",
                             "fetched_at"],
                )

    return fetch


def fetch_search_pages(
    search_terms: DataFrame, transport, batch_id: int, offset_limit: int = OFFSET_LIMIT, tasks: int | None = None
) -> DataFrame:
    """Result pages for every active term with a page size of at least 1.

    Terms are spread over ``tasks`` tasks, by default as many as run at once;
    a task holds one term's responses at a time.
    """
    active = search_terms.filter(F.col("active") & (F.col("max_results") >= 1)).select(
        "term_id", "search_key", "max_results", "lang_restrict"
    )
    tasks = tasks or search_terms.sparkSession.sparkContext.defaultParallelism
    active = active.repartition(tasks, "term_id")
    fetched_schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in RESULT_PAGES_SCHEMA.fields if f.name != "page_id"
    )
    return _with_page_id(active.mapInPandas(_fetcher(transport, batch_id, offset_limit), fetched_schema))


def _with_page_id(pages: DataFrame) -> DataFrame:
    page_id = F.xxhash64("batch_id", "search_key", "start_index").alias("page_id")
    return pages.select(page_id, *[c for c in RESULT_PAGES_SCHEMA.names if c != "page_id"])


def replay_pages(
    search_terms: DataFrame, result_pages: DataFrame, batch_id: int, offset_limit: int = OFFSET_LIMIT
) -> DataFrame:
    """The responses of each active term's latest stored load, as pages of the load ``batch_id``.

    A term's pages end with the first that ends it, as when they are fetched;
    pages stored after that one, and copies, are left out.  A term without
    stored pages has none here.  Bodies are shuffled once, by term and offset;
    the stop rules run on a small summary of each page.
    """
    active = search_terms.filter(F.col("active") & (F.col("max_results") >= 1)).select("search_key").distinct()
    latest = result_pages.groupBy("search_key").agg(F.max("batch_id").alias("batch_id")).join(active, "search_key")
    recorded = result_pages.join(latest, ["search_key", "batch_id"], "left_semi")
    walks = (
        judge_pages(recorded)
        .groupBy("search_key")
        .agg(walk_pages(F.collect_list(page_summary()), offset_limit).alias("walk"))
    )
    last = F.when(F.col("walk.reason").isin(FAILED, REFUSED), F.array("walk.next")).otherwise(F.array().cast("array<int>"))
    asked = walks.select("search_key", F.explode(F.concat("walk.kept", last)).alias("start_index"))
    replayed = recorded.join(asked, ["search_key", "start_index"], "left_semi").dropDuplicates(["search_key", "start_index"])
    return _with_page_id(replayed.withColumn("batch_id", F.lit(batch_id).cast("bigint")))


def replay_and_store(search_terms: DataFrame, result_pages: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Replay stored pages and save them to ``path``; returns the saved pages."""
    replay_pages(search_terms, result_pages, batch_id).write.mode("errorifexists").parquet(path)
    return search_terms.sparkSession.read.schema(RESULT_PAGES_SCHEMA).parquet(path)


def fetch_and_store(search_terms: DataFrame, transport, batch_id: int, path: str, **kw) -> DataFrame:
    """Fetch pages and save them to ``path`` before anything reads them; returns the saved pages."""
    fetch_search_pages(search_terms, transport, batch_id, **kw).write.mode("errorifexists").parquet(path)
    return search_terms.sparkSession.read.schema(RESULT_PAGES_SCHEMA).parquet(path)


def http_transport_from(spark) -> HttpTransport:
    """An HTTP transport configured from the session (service URL and API key)."""
    url = spark.conf.get(SERVICE_URL_CONF, None)
    if not url:
        raise ValueError(f"set {SERVICE_URL_CONF} to the search service's volumes endpoint")
    return HttpTransport(url, spark.conf.get(API_KEY_CONF, None))
