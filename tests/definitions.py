"""Naive reference implementations of the upload and request rules, used to verify the jobs."""

import json
import math
import string
import unicodedata
from hashlib import sha256

SAFE_CHARACTERS = set(string.ascii_letters + string.digits + "_.-")


def clean_name(name: str | None) -> str | None:
    if name is None:
        return None
    ascii_name = "".join(c for c in unicodedata.normalize("NFKD", name) if c.isascii())
    joined = "_".join(ascii_name.replace("/", " ").split())
    return "".join(c for c in joined if c in SAFE_CHARACTERS).strip("._")


def upload_status(request: dict) -> str:
    content_length = request["content_length"]
    content = request["file_bytes"]
    name = request["file_name"]
    if (len(content or b"") if content_length is None else content_length) > 16_000_000:
        return "too_large"
    if content is None:
        return "no_file"
    if not name:
        return "no_name"
    has_allowed_extension = name.lower().endswith(
        (".txt", ".json", ".png", ".jpg", ".jpeg", ".pdf")
    )
    return "accepted" if has_allowed_extension else "bad_type"


def get_ordered_requests(records: list[dict], route: str | None = None) -> list[dict]:
    """Return requests deduplicated by ID, oldest first, optionally filtered by route."""
    requests_by_id = {
        r["request_id"]: r for r in records if route in (None, r["route"])
    }
    return sorted(
        requests_by_id.values(), key=lambda r: (r["received_at"], r["request_id"])
    )


def accepted(records: list[dict]) -> list[dict]:
    return [
        r
        for r in get_ordered_requests(records, "upload")
        if upload_status(r) == "accepted"
    ]


def expected_store(records: list[dict]) -> dict[str, dict]:
    return {clean_name(upload["file_name"]): upload for upload in accepted(records)}


def digest(upload: dict) -> str:
    return sha256(upload["file_bytes"]).hexdigest()


def expected_catalogue(records: list[dict]) -> list[tuple]:
    return [
        (
            name,
            upload["request_id"],
            upload["received_at"],
            len(upload["file_bytes"]),
            digest(upload),
        )
        for name, upload in expected_store(records).items()
    ]


def expected_rejections(records: list[dict]) -> list[tuple]:
    return [
        (
            upload["request_id"],
            upload["received_at"],
            upload["file_name"],
            upload_status(upload),
        )
        for upload in get_ordered_requests(records, "upload")
        if upload_status(upload) != "accepted"
    ]


def parse_request_features(
    body: str | None, count: int = 9
) -> tuple[float, ...] | None:
    try:
        parsed = json.loads(body or "", parse_int=float)
    except ValueError:
        return None
    values = parsed.get("data") if isinstance(parsed, dict) else None
    if not isinstance(values, list) or len(values) != count:
        return None
    return (
        tuple(values)
        if all(type(v) is float and math.isfinite(v) for v in values)
        else None
    )
