"""Made-up archive rows for tests: captured messages, fetched bodies, stored manifests."""

from __future__ import annotations

import base64
import datetime as dt
import json

from maillake.sources.tables import ATTACHMENT_BLOBS, MAIL_MESSAGES, STORED_MANIFESTS


def at(day: int, hour: int = 12) -> dt.datetime:
    """An instant in April 2026, in UTC."""
    return dt.datetime(2026, 4, day, hour, tzinfo=dt.timezone.utc)


def capture(message_id, received, captured, files, mailbox="box", labels=(), payload=None):
    """A captured message whose attachments ``files`` have their own names as body ids."""
    parts = [{"mimeType": "application/pdf", "filename": f, "body": {"attachmentId": f}} for f in files]
    headers = [{"name": "Subject", "value": f"about {message_id}"}, {"name": "From", "value": "a@b.test"}]
    doc = json.dumps({"mimeType": "multipart/mixed", "headers": headers, "parts": parts})
    ms = str(int(received.timestamp() * 1000))
    return (message_id, mailbox, message_id, ms, list(labels), 10, doc if payload is None else payload, captured)


def body(message_id, name, text="data"):
    return (message_id, name, base64.urlsafe_b64encode(text.encode()).decode().rstrip("="), at(30))


def manifest_at(root, day, message_id):
    return f"{root}/dt=2026-04-{day:02d}/{message_id}/_manifest.json"


def manifest(path, run_id="old", content=None):
    """A stored manifest without files, or with the given bytes."""
    doc = {"source": "s", "message_id": path.split("/")[-2], "internal_date": "2026-04-01T00:00:00+00:00",
           "subject": "", "from": "", "run_id": run_id, "files": []}
    data = json.dumps(doc).encode() if content is None else content
    return (path, data, at(29), len(data))


def frames(spark, captures=(), bodies=(), manifests=()):
    """(mail_messages, attachment_blobs, stored_manifests)"""
    return (
        spark.createDataFrame(list(captures), MAIL_MESSAGES),
        spark.createDataFrame(list(bodies), ATTACHMENT_BLOBS),
        spark.createDataFrame(list(manifests), STORED_MANIFESTS),
    )
