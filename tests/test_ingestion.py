import io
import urllib.error
import zipfile
from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from stagelake.plans import extract
from stagelake.sources import archives, file_io, web
from stagelake.sources.scratch import temporary_folder
from tests.helpers import (
    to_multiset,
    read_data_files,
    make_df,
    to_local_path,
    make_mock_web,
    make_zip,
)


class FakeResponse(io.BytesIO):
    def __init__(self, body, status=200, length=None):
        super().__init__(body)
        self.status = status
        self.headers = {"Content-Length": length or len(body)}


def request_with_mock_response(monkeypatch, mock_urlopen, headers=None):
    monkeypatch.setattr("urllib.request.urlopen", mock_urlopen)
    return b"".join(
        web._request("https://files.example/é a%2B.zip?x=1", headers or {}, 5)
    )


def list_all_files(location):
    return [path for path in to_local_path(location).rglob("*") if path.is_file()]


def test_request_sets_user_agent_headers_and_timeout(monkeypatch):
    def mock_urlopen(request, timeout):
        assert request.full_url == "https://files.example/%C3%A9%20a%2B.zip?x=1"
        assert request.get_header("User-agent") == web.USER_AGENT
        assert (request.get_header("Accept"), timeout) == ("*/*", 5)
        return FakeResponse(b"body")

    assert (
        request_with_mock_response(monkeypatch, mock_urlopen, {"Accept": "*/*"})
        == b"body"
    )


@pytest.mark.parametrize(
    "outcome, status",
    [
        (FakeResponse(b"bo", length=4), "unreachable"),
        (FakeResponse(b"part", status=206), "http_error"),
        (urllib.error.HTTPError("", 404, "", {}, None), "http_error"),
        (TimeoutError(), "unreachable"),
    ],
)
def test_failed_request_raises_fetch_error_with_status(monkeypatch, outcome, status):
    def mock_urlopen(request, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    with pytest.raises(web.FetchError, match=status):
        request_with_mock_response(monkeypatch, mock_urlopen)


def test_fetch_files_downloads_on_executors_and_deduplicates_urls(
    spark, lake, tmp_path
):
    for folder in "ab":
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "export.gz").write_bytes(folder.encode())
    urls = [(tmp_path / folder / "export.gz").as_uri() for folder in "aabc"] + [
        "not a url",
        None,
    ]

    downloads_df = web.fetch_files(make_df(spark, zip(urls), "url string"), lake.raw)

    assert to_multiset(downloads_df.select("status")) == to_multiset(
        [("ok",)] * 2 + [("unreachable",)] * 2
    )
    stored_files = sorted(
        (path.name, path.read_bytes()) for path in list_all_files(lake.raw)
    )
    assert stored_files == [("export.gz", b"a"), ("export.gz", b"b")]


def test_interrupted_download_keeps_existing_file_and_leaves_no_partial_files(
    spark, monkeypatch, tmp_path
):
    source = {"url": "https://files.example/a.zip", "target": f"{tmp_path}/a/file"}
    for response, status in [
        (FakeResponse(b"whole"), "ok"),
        (FakeResponse(b"half", length=9), "unreachable"),
    ]:
        monkeypatch.setattr("urllib.request.urlopen", Mock(return_value=response))
        with temporary_folder(spark, str(tmp_path)) as staging_dir:
            assert [
                result["status"] for result in web._download(source, staging_dir, {}, 5)
            ] == [status]
            assert read_data_files(tmp_path) == {"a/file": b"whole"}
    assert [path.read_bytes() for path in list_all_files(str(tmp_path))] == [b"whole"]


def test_publish_file_is_idempotent_but_raises_on_missing_file(tmp_path):
    staged_path = file_io.stage_file([b"wh", b"ole"], str(tmp_path))["staged"]
    for _ in range(2):
        file_io.publish_file(staged_path, f"{tmp_path}/a/file")
    assert read_data_files(tmp_path) == {"a/file": b"whole"}
    with pytest.raises(file_io.StorageError):
        file_io.publish_file(staged_path, f"{tmp_path}/a/other")


def test_write_failure_is_not_reported_as_corrupt_archive(tmp_path):
    pack = {
        "body": make_zip({"a.csv": "x"}),
        "members": [{"position": 1, "selected": True}],
    }
    (tmp_path / "no folder").touch()
    with pytest.raises(file_io.StorageError):
        list(archives._extract_members(pack, f"{tmp_path}/no folder"))


def test_read_failure_is_not_reported_as_corrupt_archive(spark, lake):
    missing_archive_df = make_df(
        spark, [("u", f"{lake.raw}/missing.zip")], "url string, path string"
    )
    with pytest.raises(Exception, match="StorageError"):
        archives.list_members(missing_archive_df).collect()


def test_archive_split_across_tasks_is_extracted_all_or_nothing(spark, lake):
    members = {f"../dir/part {n}.csv": f"content {n}" for n in range(7)}
    valid_zip = make_zip(members, zipfile.ZIP_STORED)
    # The second archive is corrupted on purpose: its last member no longer matches its checksum.
    urls, mock_web = make_mock_web(
        spark,
        {
            "h://sound": valid_zip,
            "h://damaged": valid_zip.replace(b"content 6", b"content X"),
        },
    )
    downloads_df = web.fetch_files(urls, f"{lake.raw}/archives", mock_web)
    assert (
        archives.list_members(downloads_df.select("url", "path"), 100_000)
        .select("pack")
        .distinct()
        .count()
        > 2
    )

    result_df = archives.unzip_archives(
        downloads_df, f"{lake.raw}/csv", pack_bytes=100_000
    )

    assert to_multiset(result_df.select("url", "status")) == to_multiset(
        [("h://sound", "landed")] * 7 + [("h://damaged", "bad_archive")]
    )
    extracted_files = sorted(
        (path.name, path.read_text()) for path in list_all_files(f"{lake.raw}/csv")
    )
    assert extracted_files == [(f"part-{n}.csv", f"content {n}") for n in range(7)]
    assert len(list_all_files(lake.root)) == len(extracted_files) + 2


def test_ingest_raw_is_idempotent(spark, lake):
    archive = make_zip({"a b.csv": "x"})
    urls, mock_web = make_mock_web(
        spark,
        {
            "h://one/a.zip": archive,
            "h://two/a.zip": archive,
            "h://page": b"<html>",
            "h://gone": None,
        },
    )

    def ingest_and_read_files():
        extract.ingest_raw(urls, lake.raw, mock_web)
        return read_data_files(f"{lake.raw}/archives"), read_data_files(
            f"{lake.raw}/csv"
        )

    downloads, extracted_files = ingest_and_read_files()
    assert sorted(downloads.values()) == sorted([archive, archive, b"<html>"])
    assert [path.split("/")[-1] for path in extracted_files] == ["a-b.csv"] * 2
    assert ingest_and_read_files() == (downloads, extracted_files)


def test_task_retry_after_write_does_not_duplicate_files(spark, lake, monkeypatch):
    def fail_on_first_attempt(write_fn):
        def write_then_fail(*args):
            result = write_fn(*args)
            if TaskContext.get().attemptNumber() == 0:
                raise LookupError("made-up loss of the executor")
            return result

        return write_then_fail

    for module, name in [
        (web, "publish_file"),
        (archives, "stage_file"),
        (archives, "publish_file"),
    ]:
        monkeypatch.setattr(module, name, fail_on_first_attempt(getattr(module, name)))
    urls, mock_web = make_mock_web(
        spark,
        {f"h://{n}": make_zip({"a.csv": f"a{n}", "b.csv": f"b{n}"}) for n in range(5)},
    )

    results = extract.ingest_raw(urls, lake.raw, mock_web).collect()

    expected = [f"{name}{n}" for name in "ab" for n in range(5)]
    assert sorted(to_local_path(row.path).read_text() for row in results) == expected
    assert (
        len(list_all_files(f"{lake.raw}/archives")),
        len(list_all_files(f"{lake.raw}/csv")),
    ) == (5, 10)


def test_incremental_ingestion_fetches_only_new_and_failed_urls(spark, lake):
    urls, mock_web = make_mock_web(
        spark, {"h://landed": make_zip({"a.csv": "first"}), "h://late": None}
    )
    extract.ingest_new_sources(urls, lake.raw, mock_web)

    updated_zip = make_zip({"a.csv": "second"})
    urls, mock_web = make_mock_web(
        spark,
        {"h://landed": updated_zip, "h://late": updated_zip, "h://new": updated_zip},
    )
    result_df = extract.ingest_new_sources(urls, lake.raw, mock_web)

    contents = {
        row.url: to_local_path(row.path).read_text() for row in result_df.collect()
    }
    assert contents == {
        "h://landed": "first",
        "h://late": "second",
        "h://new": "second",
    }
    assert to_multiset(extract.source_history(spark, lake.raw)) == to_multiset(
        [
            ("h://landed", 1, 1, "landed", 1),
            ("h://late", 1, 2, "landed", 1),
            ("h://new", 2, 1, "landed", 1),
        ]
    )
