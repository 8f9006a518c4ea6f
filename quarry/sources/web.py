"""Fetching web pages and mirroring remote files as Spark jobs with caller-supplied clients.

Fetching runs in ``mapInPandas`` over URL rows dealt over all tasks, so that a host
with most of the pages doesn't hold up the job; each task can limit its own request rate. A failed fetch gives status 0
and an error text instead of failing the job. Results should be stored (``write``) before they
are reused: a retried task fetches again.
"""

from __future__ import annotations

import datetime
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Fetcher = Callable[[str], tuple[int, str | None]]


def fetch_pages(urls: DataFrame, fetcher_factory: Callable[[], Fetcher], partitions: int | None = None, min_interval: float = 0.0) -> DataFrame:
    """(url, status, html, error, fetched_at) for every URL row, fetched on the executors.

    ``fetcher_factory`` is called once per task and returns ``fetch(url) -> (status, html)``.
    ``min_interval`` seconds are left between two requests of a task.
    """
    n = partitions or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = urls.select("url").repartition(n, "url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = fetcher_factory()
        for pdf in batches:
            rows = []
            for url in pdf["url"]:
                try:
                    status, html = fetch(url)
                    error = None
                except Exception as exc:
                    status, html, error = 0, None, f"{type(exc).__name__}: {exc}"
                rows.append((url, int(status), html, error, datetime.datetime.now(datetime.UTC).replace(tzinfo=None)))
                if min_interval:
                    time.sleep(min_interval)
            yield pd.DataFrame(rows, columns=["url", "status", "html", "error", "fetched_at"])

    return spread.mapInPandas(run, "url string, status int, html string, error string, fetched_at timestamp_ntz")


def mirror_tables(
    spark: SparkSession,
    sources: DataFrame,
    dest: str,
    opener: Callable[[str], bytes] | None = None,
    encoding: str = "utf-8",
) -> dict[str, str]:
    """Copy remote text files (rows of name, url) to ``dest/name=<name>`` on shared storage.

    Each file is downloaded by one task with ``opener(url) -> bytes`` (default: ``urllib``, which
    also reads file:// URLs) and written through Spark's committer, so a rerun overwrites cleanly.
    Returns the folder of each name, to be read with ``quarry.sources.csv_io.read_csv``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if opener is None:
            import urllib.request

            def fetch(u: str) -> bytes:
                with urllib.request.urlopen(u) as r:
                    return r.read()

        else:
            fetch = opener
        for pdf in batches:
            yield pd.DataFrame(
                {"name": pdf["name"], "value": [fetch(u).decode(encoding).rstrip("\n") for u in pdf["url"]]}
            )

    files = sources.select("name", "url").repartition(sources.select("name").distinct().count() or 1, "name")
    copied = files.mapInPandas(run, "name string, value string")
    copied.write.mode("overwrite").partitionBy("name").text(dest)
    names = [r.name for r in sources.select("name").distinct().collect()]
    return {name: f"{dest.rstrip('/')}/name={name}" for name in names}
