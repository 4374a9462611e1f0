"""Safe names and unique names: every sanitizing step, the byte cap and collision suffixes."""

from __future__ import annotations

from pyspark.sql import functions as F

from maillake.functions import names
from maillake.operators import attachments as att
from maillake.sources.archive import load_messages

# Made-up attachment names for the test, one per sanitizing rule.
CASES = {
    "report.xlsx": "report.xlsx",
    "../../etc/passwd": "passwd",
    "a\\b\\c.xlsx": "c.xlsx",
    "dir/sub/..hidden..txt": "hiddentxt",
    "bad\x00name\x1f\x7f.pdf": "badname.pdf",
    "   spaced name.pdf ": "spaced name.pdf",
    "...": "attachment_7",
    "..": "attachment_8",
    "": "attachment_9",
    "a?b#c%d{e}f^g[h]i<j>k~l|m\"n`o.csv": "a_b_c_d_e_f_g_h_i_j_k_l_m_n_o.csv",
    "???": "___",
    "x" * 300 + ".xlsx": "x" * 242 + ".xlsx",
    "я" * 200 + ".pdf": "я" * 121 + ".pdf",
    "名" * 100 + ".xlsx": "名" * 80 + ".xlsx",
    "report." + "e" * 300: "report." + "e" * 240,
    ".bashrc": ".bashrc",
    "Übersicht März.zip": "Übersicht März.zip",
    "😀" * 70 + ".txt": "😀" * 60 + ".txt",
}


def test_safe_name_matches_rules(spark):
    df = spark.createDataFrame(list(enumerate(CASES)), "i int, name string")
    rows = df.select("name", names.safe_name(F.col("name"), F.col("i") + 1).alias("safe")).collect()
    assert {r["name"]: r["safe"] for r in rows} == CASES


def test_unique_names_examples(spark):
    cases = [
        ["report.xlsx", "report.xlsx", "report_1.xlsx"],
        [".bashrc", ".bashrc"],
        ["_manifest.json", "a", "a", "a"],
        ["Report.pdf", "report.pdf"],
        ["noext", "noext", "noext_1"],
    ]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i int, names array<string>")
    rows = df.select("i", names.unique_names(F.col("names")).alias("u")).collect()
    got = {r["i"]: r["u"] for r in rows}
    assert got[0] == ["report.xlsx", "report_1.xlsx", "report_1_1.xlsx"]
    assert got[1] == [".bashrc", ".bashrc_1"]
    assert got[2] == ["_manifest_1.json", "a", "a_1", "a_2"]
    assert got[3] == ["Report.pdf", "report.pdf"]
    assert got[4] == ["noext", "noext_1", "noext_1_1"]


def test_names_in_the_archive_are_safe_and_unique(spark, odd_tables, tables):
    for folder in (odd_tables, tables):
        msgs = load_messages(spark, folder, ["payload"])
        rows = att.resolve_name_collisions(msgs).collect()
        assert rows and len({(r["message_id"], r["unique_name"]) for r in rows}) == len(rows)
        for r in rows:
            assert r["unique_name"] != "_manifest.json" and len(r["unique_name"].encode()) <= 255
            assert not set(r["unique_name"]) & set('/\\?#%{}^[]<>~|"`') and ".." not in r["unique_name"]


def test_extension_split(spark):
    df = spark.createDataFrame([(n,) for n in ["a.b.c", ".bashrc", "..x.y", "noext", "a."]], "n string")
    stem, ext = names.split_extension(F.col("n"))
    got = {r["n"]: (r["s"], r["e"]) for r in df.select("n", stem.alias("s"), ext.alias("e")).collect()}
    assert got == {"a.b.c": ("a.b", ".c"), ".bashrc": (".bashrc", ""), "..x.y": ("..x", ".y"), "noext": ("noext", ""), "a.": ("a", ".")}
