"""Download files in parallel across executors."""

from __future__ import annotations

import http.client
import string
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from stagelake.functions.names import landing_path, url_file_name
from stagelake.operators.partitioning import target_task_count
from stagelake.sources.file_io import FileRow, iter_chunks, publish_file, stage_file
from stagelake.sources.files import map_files
from stagelake.sources.locations import qualify_path
from stagelake.sources.scratch import materialize, temporary_folder

# Some download sites reject requests without a browser-like User-Agent.
USER_AGENT = "Mozilla/5.0 (compatible; stagelake)"


class FetchError(Exception):
    """Raised when a download fails on the remote side. Carries the ``status`` to report."""

    def __init__(self, status: str, reason: str):
        super().__init__(status, reason)
        self.status = status
        self.reason = reason


@dataclass(frozen=True)
class Web:
    """Configuration for fetching URLs.

    By default, live requests are sent with ``headers`` and a User-Agent. If ``responses`` is given (a table
    of ``url``, ``http_status`` and ``body`` with one row per URL), those recorded responses are replayed instead.
    """

    responses: DataFrame | None = None
    headers: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 60


LIVE_WEB = Web()


def _request(
    url: str, headers: Mapping[str, str], timeout_seconds: float
) -> Iterator[bytes]:
    # Percent-encode spaces and non-ASCII characters as a browser would, preserving existing escapes.
    encoded_url = urllib.parse.quote(url, safe=string.punctuation)
    try:
        request = urllib.request.Request(
            encoded_url, headers={"User-Agent": USER_AGENT, **headers}
        )
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            if response.status not in (200, None):
                raise FetchError("http_error", f"HTTP status {response.status}")
            bytes_received = 0
            for chunk in iter_chunks(response):
                bytes_received += len(chunk)
                yield chunk
            # Check for truncation, since a connection that closes early looks like a normal EOF.
            if bytes_received < int(response.headers.get("Content-Length", 0)):
                raise FetchError(
                    "unreachable", f"connection closed after {bytes_received} bytes"
                )
    except urllib.error.HTTPError as error:
        raise FetchError("http_error", f"HTTP status {error.code}") from error
    except (OSError, ValueError, http.client.HTTPException) as error:
        raise FetchError("unreachable", str(error)) from error


def _replay_response(response: FileRow) -> Iterator[bytes]:
    if response["http_status"] is None:
        raise FetchError("unreachable", "no recorded response")
    if response["http_status"] != 200:
        raise FetchError("http_error", f"HTTP status {response['http_status']}")
    yield response["body"] or b""


def _download(
    source: FileRow, staging: str, headers: Mapping[str, str], timeout_seconds: float
) -> Iterator[FileRow]:
    is_recorded = "http_status" in source
    content = (
        _replay_response(source)
        if is_recorded
        else _request(source["url"], headers, timeout_seconds)
    )
    try:
        staged_file = stage_file(content, staging)
    except FetchError as error:
        yield {"status": error.status, "error": error.reason}
    else:
        publish_file(staged_file["staged"], source["target"])
        yield {"status": "ok", "path": source["target"], **staged_file}


def fetch_files(urls: DataFrame, destination: str, web: Web = LIVE_WEB) -> DataFrame:
    """Download each distinct, non-null ``url`` once and store its raw bytes under ``destination``.

    Returns one row per URL with a ``status`` of ``ok``, ``unreachable`` or ``http_error``. Successful
    downloads have ``path``, ``size_bytes`` and ``sha256``; failed ones store no file and have an ``error``.
    """
    destination = qualify_path(urls.sparkSession, destination)
    requests_df = urls.select("url").dropna().distinct()
    if web.responses is None:
        requests_df = requests_df.repartition(target_task_count(urls.sparkSession))
    else:
        # Use a sort-merge join, never a broadcast: bodies can be far larger than their compressed size suggests.
        responses_df = web.responses.select("url", "http_status", "body").hint("merge")
        requests_df = requests_df.join(responses_df, "url", "left")
    requests_df = requests_df.withColumn(
        "target", landing_path(destination, "url", url_file_name("url"))
    )

    result_schema = (
        "status string, path string, size_bytes bigint, sha256 string, error string"
    )
    with temporary_folder(urls.sparkSession, destination) as staging:
        download = partial(
            _download,
            staging=staging,
            headers=dict(web.headers),
            timeout_seconds=web.timeout_seconds,
        )
        return materialize(
            map_files(requests_df, download, result_schema, keep=["url"])
        )
