"""Tests for the file store jobs against a sequential, dict-based reference implementation."""

from collections import defaultdict
from itertools import pairwise
from tallyhouse.jobs import uploads
from tallyhouse.sources.catalog import table_path
from tallyhouse.sources.tables import read_table
from tests.definitions import (
    accepted,
    clean_name,
    digest,
    expected_store,
    get_ordered_requests,
    upload_status,
)
from tests.support import assert_rows, frame, read_records


def expected_download_reply(request: dict, store: dict) -> tuple:
    name = clean_name(request["file_name"])
    if name not in store:
        return request["request_id"], name, "not_found", None, None
    return (
        request["request_id"],
        name,
        "found",
        store[name]["request_id"],
        digest(store[name]),
    )


def test_upload_validation_statuses(spark, data_dir):
    expected = [
        (upload["request_id"], upload_status(upload), clean_name(upload["file_name"]))
        for upload in get_ordered_requests(
            read_records(data_dir, "web_requests"), "upload"
        )
    ]
    assert_rows(uploads.upload_validation(spark, data_dir), expected)


def latest_accepted_upload_ids(
    records: list[dict], extensions: tuple[str, ...], max_bytes: int
) -> dict[str, int]:
    return {
        clean_name(upload["file_name"]): upload["request_id"]
        for upload in get_ordered_requests(records, "upload")
        if upload["file_bytes"] is not None
        and (upload["file_name"] or "").lower().endswith(extensions)
        for content_length in [upload["content_length"]]
        if (len(upload["file_bytes"]) if content_length is None else content_length)
        <= max_bytes
    }


def test_upload_policy_impact(spark, data_dir):
    records = read_records(data_dir, "web_requests")
    old_ids = {
        name: upload["request_id"] for name, upload in expected_store(records).items()
    }
    new_ids = latest_accepted_upload_ids(
        records, (".txt", ".json", ".csv", ".pdf"), 1_000
    )

    def classify_change(name: str) -> str:
        if name in old_ids and name in new_ids:
            return "same" if old_ids[name] == new_ids[name] else "replaced"
        return "removed" if name in old_ids else "added"

    expected = [
        (name, old_ids.get(name), new_ids.get(name), classify_change(name))
        for name in old_ids | new_ids
    ]
    assert_rows(uploads.upload_policy_impact(spark, data_dir), expected)


def test_upsert_outcomes(spark, data_dir):
    records = read_records(data_dir, "web_requests")
    first_batch = expected_store(
        [r for r in records if r["received_at"] < uploads.SECOND_BATCH_START]
    )
    second_batch = expected_store(
        [r for r in records if r["received_at"] >= uploads.SECOND_BATCH_START]
    )
    outcomes = {
        (True, False): "kept",
        (False, True): "inserted",
        (True, True): "replaced",
    }
    expected = [
        (
            name,
            upload["request_id"],
            digest(upload),
            outcomes[name in first_batch, name in second_batch],
        )
        for name, upload in (first_batch | second_batch).items()
    ]
    assert {row[-1] for row in expected} == set(outcomes.values())
    assert_rows(uploads.file_store_upsert(spark, data_dir), expected)


def test_download_lookup_uses_final_store_state(spark, data_dir):
    records = read_records(data_dir, "web_requests")
    store = expected_store(records)
    expected = [
        expected_download_reply(request, store)
        for request in get_ordered_requests(records, "download")
    ]
    assert_rows(uploads.file_download_lookup(spark, data_dir), expected)


def test_folder_listing(spark, data_dir):
    store = expected_store(read_records(data_dir, "web_requests"))
    sizes = {
        name: len(upload["file_bytes"])
        for name, upload in store.items()
        if len(name) <= 255
    }
    expected = [(name, size, len(sizes)) for name, size in sizes.items()]
    assert_rows(uploads.file_folder_listing(spark, data_dir), expected)


def test_exported_files_match_latest_accepted_uploads(spark, odd_folder, tmp_path):
    uploads.run_folder_export(
        spark, table_path(odd_folder, "web_requests"), str(tmp_path)
    )
    store = expected_store(read_records(odd_folder, "web_requests"))
    expected = {
        name: upload["file_bytes"] for name, upload in store.items() if len(name) <= 255
    }
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == expected


def test_replays_use_point_in_time_store_state(spark, data_dir):
    store, downloads, listings = {}, [], []
    for request in get_ordered_requests(read_records(data_dir, "web_requests")):
        if request["route"] == "upload" and upload_status(request) == "accepted":
            store[clean_name(request["file_name"])] = request
        elif request["route"] == "download":
            downloads.append(expected_download_reply(request, store))
        elif request["route"] == "list":
            total_bytes = sum(len(upload["file_bytes"]) for upload in store.values())
            listings.append((request["request_id"], len(store), total_bytes))
    assert_rows(uploads.download_replay(spark, data_dir), downloads)
    assert_rows(uploads.listing_replay(spark, data_dir), listings)


def test_overwrite_audit(spark, data_dir):
    versions_by_name = defaultdict(list)
    for upload in accepted(read_records(data_dir, "web_requests")):
        versions_by_name[clean_name(upload["file_name"])].append(
            (upload["file_name"], upload["file_bytes"])
        )
    expected = []
    for name, versions in versions_by_name.items():
        raw_names, contents = zip(*versions, strict=True)
        change_count = sum(before != after for before, after in pairwise(contents))
        if len(versions) > 1:
            expected.append(
                (
                    name,
                    len(versions),
                    len(set(raw_names)),
                    len(set(contents)),
                    change_count,
                )
            )
    assert_rows(uploads.file_overwrite_audit(spark, data_dir), expected)


def test_empty_request_log_produces_empty_store(spark, empty_folder):
    for query in (
        uploads.file_store_upsert,
        uploads.file_folder_listing,
        uploads.listing_replay,
    ):
        assert_rows(query(spark, empty_folder), [])
