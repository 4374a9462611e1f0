"""Encoded-word decoding and envelope extraction."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from maillake.functions.encoded_words import decode_name, decode_words
from maillake.operators import attachments as att
from maillake.sources.archive import with_doc


def test_decode_words_rules():
    # Made-up header values for the test.
    # Adjacent words in one charset are joined as bytes before decoding.
    assert decode_words("=?UTF-8?B?0J7RgtGH0ZHRgiDQtw==?= =?UTF-8?Q?=D0=B0_01=2E03?=")[0] == "Отчёт за 01.03"
    assert decode_words("Re: =?windows-1251?B?7/Du4uXw6uA=?= x")[0] == "Re: проверка x"
    text, found, unknown = decode_words("=?x-unknown?Q?abc=FF?=")
    assert (text, found, unknown) == ("abc�", True, True)
    assert decode_words("plain\r\n folded") == ("plain\r\n folded", False, False)
    assert decode_words("=?utf-8?q?a?=\r\n =?utf-8?q?b?=")[0] == "ab"
    assert decode_words("=?utf-8?q?a?= x =?utf-8?q?b?=")[0] == "a x b"
    assert decode_words("=?koi8-r?B?8NLJ18XU?=")[0] == "Привет"
    assert decode_name("plain.pdf") == "plain.pdf"
    assert decode_name("=??B?QQ==?=") == "=??B?QQ==?="


def test_broken_words_stay_as_written():
    # Made-up header: the middle word's base64 has one character too few.
    raw = "=?utf-8?b?YQ==?= =?utf-8?b?YWJjZ?= =?utf-8?q?b?="
    assert decode_words(raw) == ("a =?utf-8?b?YWJjZ?= b", True, False)


def test_envelopes(spark):
    # Made-up payloads: header names in any case, a repeated one, and none at all.
    payloads = {
        "a": {"headers": [{"name": "SUBJECT", "value": "=?utf-8?q?Caf=C3=A9?="}, {"name": "from", "value": "x@y"}]},
        "b": {"headers": [{"name": "Subject", "value": "first"}, {"name": "subject", "value": "second"}]},
        "c": {},
    }
    df = spark.createDataFrame([(k, json.dumps(v)) for k, v in payloads.items()], "message_id string, payload string")
    got = {r["message_id"]: (r["subject"], r["sender"]) for r in att.with_envelope(with_doc(df)).collect()}
    assert got == {"a": ("Café", "x@y"), "b": ("first", ""), "c": ("", "")}


def test_sender_address(spark):
    df = spark.createDataFrame(
        [('"A B" <A.B@X.example>',), ("plain@x.example ",), ("<a@x> and <B@Y>",), ("",)], "s string"
    )
    got = [r["a"] for r in df.select(att.sender_address(F.col("s")).alias("a")).collect()]
    assert got == ["a.b@x.example", "plain@x.example", "b@y", ""]
