"""From mail to each consumer's list of paths, and attachments that a pattern just misses."""

from __future__ import annotations

import json
import os

import pytest
from archive_rows import at, capture, frames, manifest

from maillake.operators import search
from maillake.sources.archive import latest_captures, with_instant
from maillake.spec import ExportSpec, specs_frame

PDF = {"mailbox": "box", "attachment_pattern": r"\.pdf$", "timezone": "UTC"}


def rows(df) -> list:
    return sorted(tuple(r) for r in df.collect())


def _with(row, **values):
    """A stored manifest with some values replaced."""
    doc = json.dumps({**json.loads(row[1]), **values}).encode()
    return (row[0], doc, row[2], len(doc))


@pytest.mark.parametrize("name, cause", [
    ("=?utf-8?B?UsOpc3Vtw6kucGRm?=", "encoded"), ("Re\u0301sume\u0301.pdf", "unicode"),
    ("Résumé.pdf ", "space"), ("RÉSUMÉ.PDF", "case"),
    (" RE\u0301SUME\u0301.PDF ", "combined"), ("Résumé.pdf", None), ("other.pdf", None),
])
def test_attachments_missed_for_their_spelling(spark, name, cause):
    export = ExportSpec("e", "s", destination="s3://a/b", **{**PDF, "attachment_pattern": "^R\u00e9sum\u00e9\\.pdf$"})
    captures = frames(spark, [capture("m", at(1), at(1), ["first.txt", name])])[0]
    found = search.near_miss_attachments(with_instant(latest_captures(captures)), specs_frame(spark, [export]))
    assert rows(found) == ([("e", "m", 1, name, cause)] if cause else [])
