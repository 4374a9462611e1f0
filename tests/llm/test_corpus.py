"""Corpus operators on small made-up tables with odd rows, against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from maillake.llm import (exact_dedup, licenses, mixing, near_dedup, packing, quality, quality_rules,
                          simple8b, toxicity, url_filter)
from maillake.llm.token_files import token_file_index
from maillake.llm.tokens import ChunkEncoder, tokenizer_file
from maillake.session import scratch_dir

WORDS = [f"w{i}" for i in range(400)]
#: Made-up documents: repeated rows and ids, nulls, blanks, odd white space and one long text.
ODD = [
    (1, "the quick brown fox jumps over the lazy dog again and again", "a"),
    (1, "the quick brown fox jumps over the lazy dog again and again", "a"),
    (2, "the quick brown fox jumps over the lazy dog again and again", "b"),
    (3, None, "a"), (4, "", None), (5, " \n\t ", "b"), (None, "no id at all", "a"), (None, None, None),
    (6, "one", "c"), (7, "ONE", "c"), (8, "tail é x y\x1cz <|endoftext|> İ! don't", "c"),
    (9, " ".join(WORDS * 20), "a"), (10, "same line\nsame line\n\n\nsame line # $", "a"),
    (11, " ".join(WORDS[:100]), "a"), (12, " ".join(WORDS[:97] + ["x", "y", "z"]), "b"),
    (13, " ".join(WORDS[3:103]), "b"), (14, " ".join(WORDS[10:110]), "b"),
]
SCHEMA = "doc_id long, text string, source string, row string, digest int, class int, slot int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "extra", 1, 2, 3) for row in ODD], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def end(row) -> tuple:
    return tuple((x is not None, x or 0) for x in row)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_ids_equal_direct_ids(name):
    texts = [t or "" for _, t, _ in ODD]
    ids, sizes = ChunkEncoder(tokenizer_file(name)).encode(texts)
    direct = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert [p.tolist() for p in np.split(ids, np.cumsum(sizes)[:-1])] == [
        direct.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_holds_every_token_once_without_gaps(docs, empty):
    definition = tokenizer_file("byte_bpe_50k.json")
    direct = Tokenizer.from_str(definition)
    packed = packing.pack_documents(docs, definition, capacity=64).collect()
    want = Counter()
    for doc_id, text, _ in ODD:
        ids = np.array([*direct.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        edges = [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        for piece, (a, b) in enumerate(zip(edges, edges[1:])):
            want[doc_id, piece, a, b - a, zlib.crc32(ids[a:b])] += 1
    assert Counter(tuple(r)[:5] for r in packed) == want
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(empty, definition).count() == 0


def test_sequences_follow_a_given_order(spark):
    table = [(i, "a " * (40 if i % 3 else 20), i * 37 % 1200) for i in range(1200)]
    docs = spark.createDataFrame(table, "doc_id long, text string, turn long")
    packed = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=64, order="turn")
    found = packed.join(docs.select("doc_id", "turn"), "doc_id").orderBy("sequence_id", "offset").toPandas()
    assert len(found) == 1200 and set(found["sequence_id"]) == set(range(found["sequence_id"].max() + 1))
    longest = found[found["length"] == found["length"].max()]
    assert longest["turn"].is_monotonic_increasing
    assert (found["turn"] / 1200 - found["sequence_id"] / found["sequence_id"].max()).abs().max() < 0.2


def test_plans_use_few_sequences():
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, 65, 3000), np.full(300, 21), rng.integers(18, 40, 2000)):
        counts, placed = Counter(lengths.tolist()), Counter()
        layouts = packing.plan_sequences(counts, 64)
        for runs, sequences in layouts:
            assert sum(size * times for size, times in runs) <= 64
            placed.update({size: 0 for size, _ in runs})
            for size, times in runs:
                placed[size] += times * sequences
        assert placed == counts
        assert sum(x.sequences for x in layouts) <= 1.12 * lengths.sum() / 64 + 1


def test_simple8b_round_trips(monkeypatch):
    monkeypatch.setattr(simple8b, "PIECE", 2 * simple8b.BLOCK)
    rng = np.random.default_rng(2)
    for values in ([], [2**63, 5, 2**60 - 1], rng.integers(0, 50_000, 5000), [0] * 1025):
        content = simple8b.to_bytes([np.arange(3)], simple8b.pack(np.array(values, np.uint64)))
        (other,), packed = simple8b.from_bytes(content)
        assert other.tolist() == [0, 1, 2]
        assert simple8b.unpack(packed).tolist() == [int(v) for v in values]


def test_token_files_keep_document_order(spark, docs, empty):
    definition = tokenizer_file("word_bpe_49k.json")
    direct, want, at = Tokenizer.from_str(definition), Counter(), 0
    found = token_file_index(docs, definition, scratch_dir(spark, "tokens")).collect()
    ids = {(d, t): [*direct.encode(t or "", add_special_tokens=False).ids, 2] for d, t, _ in ODD}
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in found) == Counter(
        (d, zlib.crc32(np.array(ids[d, t], "<u4"))) for d, t, _ in ODD)
    for r in sorted(found, key=lambda r: r["start"]):
        assert r["start"] == at
        at += r["n_tokens"]
    in_order = [end((r["doc_id"],)) for r in sorted(found, key=lambda r: r["start"])]
    assert in_order == sorted(in_order)
    assert token_file_index(empty, definition, scratch_dir(spark, "tokens")).count() == 0


def test_exact_duplicates(docs, empty):
    groups, want = defaultdict(list), Counter()
    for doc_id, text, _ in ODD:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        keep, digest = max((i for i in ids if i is not None), default=None), hashlib.sha256(text.encode())
        for n, doc_id in enumerate(ids):
            first = doc_id == keep and doc_id not in ids[:n]
            want[doc_id, keep, len(ids), first, digest.hexdigest()] += 1
    assert rows(exact_dedup.duplicate_report(docs)) == want
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter((r["doc_id"], r["text"] or "") for r in kept.collect()) == Counter(
        (max((i for i in ids if i is not None), default=None), text) for text, ids in groups.items())
    assert exact_dedup.duplicate_report(empty).count() == exact_dedup.drop_duplicates(empty).count() == 0


def test_copies_are_found_wherever_the_filter_puts_them(spark):
    twice = spark.range(200_000).selectExpr("id AS doc_id", "concat('text ', id % 100000) AS text")
    assert exact_dedup.duplicate_report(twice).filter("group_size != 2").count() == 0
    assert exact_dedup.drop_duplicates(twice).count() == 100_000


def test_unique_texts_pass_the_filter(spark):
    digests = spark.range(200_000).selectExpr("sha2(cast(greatest(id, 1000) AS string), 256) AS digest")
    marked = exact_dedup.mark_repeated(digests, exact_dedup.repeated_filter(digests))
    assert 1001 <= marked.filter("repeated").count() < 1001 + 0.05 * 200_000


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(docs, empty, width, monkeypatch):
    sets = []
    for _, text, _ in ODD:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
        n = min(width, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    want = Counter()
    for i, (doc_id, _, _) in enumerate(ODD):
        ids = [ODD[j][0] for j in range(len(ODD)) if group[j] == group[i] and ODD[j][0] is not None]
        least = min(ids, default=None) if sets[i] else doc_id
        want[doc_id, len(sets[i]), least, doc_id == least] += 1
    assert rows(near_dedup.near_duplicate_report(docs, width)) == want
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 2)  # clusters larger than a block
    assert rows(near_dedup.near_duplicate_report(docs, width)) == want
    kept = near_dedup.drop_near_duplicates(docs, width)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k[0] for k in want if k[3]}
    assert near_dedup.near_duplicate_report(empty).count() == 0


def test_near_duplicates_are_dropped_by_row(spark):
    def text(start: int, last: str = "end") -> str:
        return " ".join([*WORDS[start:start + 60], last])

    table = [(1, text(0)), (None, text(0, "copy")), (None, text(70)), (None, text(140)),
             (None, text(140, "copy")), (4, text(210)), (5, text(210, "copy")), (5, text(280)),
             (6, text(330)), (6, text(330)), (7, None), (7, "")]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(table, "doc_id long, text string")).collect()
    found = Counter((r["doc_id"], (r["text"] or "").split(" ")[0]) for r in kept)
    assert found == Counter([(1, "w0"), (None, "w70"), (None, "w140"), (4, "w210"), (5, "w280"), (6, "w330"),
                             (7, ""), (7, "")])


@pytest.mark.parametrize("weights", [
    {"a": 0.61, "b": 0.2, "c": 0.1, "d": 0.05, "e": 0.04},
    {"big": 0.3} | {f"s{i}": 0.7 / 1200 for i in range(1200)}])
def test_sources_stay_within_one_block_of_their_weights(spark, weights):
    slots = 3000
    table = [(i, "x", s) for s, w in weights.items() for i in range(int(w * slots) + 3)]
    docs = spark.createDataFrame(table, "doc_id long, text string, source string")
    order = mixing.mix_report(docs, weights, block_chars=4).filter(f"slot < {slots}").toPandas()
    assert sorted(order["slot"]) == list(range(slots))  # a row fills half a block
    for source, at in order.groupby("source")["slot"]:
        served = np.cumsum(np.bincount(at, minlength=slots)) / 2
        assert np.abs(served - np.arange(1, slots + 1) / 2 * weights[source]).max() < 1


def test_mix_keeps_every_row(docs, empty):
    mix = mixing.mixed(docs, {"a": 2, "b": 1}, block_chars=50)
    assert mix.columns == docs.columns and rows(mix) == rows(docs)
    order = mixing.mix_report(docs, {"a": 2, "b": 1}, block_chars=50).collect()
    sources = defaultdict(set)
    for r in order:
        sources[r["slot"]].add(r["source"] or "")
    assert len(order) == len(ODD) and all(len(s) == 1 for s in sources.values())
    assert mixing.mixed(empty).count() == 0


def test_quality_rules(docs, empty):
    found, want = quality_rules.quality_rules_report(docs), Counter()
    for doc_id, text, _ in ODD:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
        want[doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
             len(lines) - len(set(lines)), len(inside), failed] += 1
    assert rows(found.drop("kept")) == want
    assert found.filter("kept and base_failed").count() == 0
    assert quality_rules.quality_rules_report(empty).count() == 0


def test_hosts_that_differ_by_chance_share_a_verdict(spark):
    rng = np.random.default_rng(7)
    table = [(f"h{i % 3000}", bool(bad)) for i, bad in enumerate(rng.random(9000) < 0.3)]
    rules = spark.createDataFrame(table, "host string, base_failed boolean")
    assert quality_rules.host_verdicts(rules).filter("not host_ok").count() == 0


def test_a_failing_host_is_rejected_whole(spark):
    good = " ".join(WORDS[:50])
    table = [(i, "bad" if i % 20 else good, "spam") for i in range(200)]
    table += [(1000 + i, good, f"h{i % 9}") for i in range(200)]
    kept = quality_rules.quality_rules_report(
        spark.createDataFrame(table, "doc_id long, text string, source string")).filter("kept")
    assert {r["doc_id"] for r in kept.collect()} == set(range(1000, 1200))


def test_url_rules(spark):
    urls = {1: "http://A.Example.org/es/1", 2: "https://example.org/en/12?x=1", 3: "http://x.org",
            4: None, 5: "no scheme", 6: "http://b.com/fr/#top", 7: "http://notexample.org/es/", 8: ""}
    pages = spark.createDataFrame([(k, v, "h") for k, v in urls.items()], "page_id long, url string, host string")
    rules = [url_filter.UrlRule("org", "/", "allow"), url_filter.UrlRule("example.org", "/es/", "block")]
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.filter_urls(pages, rules).collect()}
    assert found[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[2] == ("example.org", "/en/12", "org/", "allow")
    assert found[3][:3] == ("x.org", "", None) and found[7][2:] == ("org/", "allow")
    assert found[4][:3] == found[5][:3] == found[8][:3] == ("", "", None)
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_url_trees_judge_what_no_rule_decides(spark):
    # Made-up URLs: blocked ones in the folders ads and win, one of them repeated more often than all others.
    listed = [f"http://shop.net/{folder}/item{i}" for i in range(60) for folder in ("ads", "win", "news", "help")]
    other = {f"http://new{i}.net/{folder}/item{i}": folder in ("ads", "win")
             for i in range(9) for folder in ("ads", "win", "news", "help")}
    urls = [*listed, *["http://shop.net/ads/item1"] * 900, *other]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [url_filter.UrlRule("shop.net", "/", "allow"), url_filter.UrlRule("shop.net", "/ads/", "block"),
             url_filter.UrlRule("shop.net", "/win/", "block")]
    found = url_filter.filter_urls(pages, rules, max_training=200).filter("rule is null").collect()
    assert {urls[r["page_id"]]: r["verdict"] == "block" for r in found} == other


def test_license_notices(docs, spark, empty):
    table = spark.createDataFrame([
        (1, "text of a story\nReleased under the MIT licence\nmore"),
        (2, "Licensed under the Apache\nLicense, version 2.0!"), (3, "under the bridge")],
        "doc_id long, text string")
    assert [(r["doc_id"], r["license"], r["line"]) for r in licenses.license_report(
        table, least=0.6).orderBy("doc_id").collect()] == [(1, "MIT", 1), (2, "Apache-2.0", 0)]
    assert licenses.license_report(docs).count() == licenses.license_report(empty).count() == 0


def test_license_notices_inside_lines(spark):
    story = "It was a long walk home and nobody said a word."
    table = spark.createDataFrame([
        (1, "Copyright 2020 Foo Bar. Released under the MIT License."),
        (2, f"{story} Licensed under CC BY-NC 4.0. {story} Released under the MIT License. {story}"),
        (3, f"{story}\n{story} Licensed under CC\nBY 4.0. {story}"), (4, f"{story} {story}")],
        "doc_id long, text string")
    assert rows(licenses.license_report(table)) == Counter(
        [(1, "MIT", 0, 1.0), (2, "CC-BY-NC-4.0", 0, 1.0), (2, "MIT", 0, 1.0), (3, "CC-BY-4.0", 1, 1.0)])


@pytest.mark.parametrize("report, label, good", [
    (quality.quality_report, "quality", 1), (toxicity.toxicity_report, "toxic", 0)])
def test_classifiers_on_held_out_documents(spark, data_root, docs, empty, report, label, good):
    folder = os.path.join(data_root, "sf0.1")
    table, labels = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("documents", "labels"))
    held = report(table, labels).filter("held_out").join(labels, "doc_id")
    share = {r[label]: r["avg(predicted)"] for r in held.groupBy(label).avg("predicted").collect()}
    assert abs(share[good] - good) < 0.02 and abs(share[1 - good] - (1 - good)) < 0.25
    odd = report(docs, labels.limit(0)).collect()
    assert len(odd) == len(ODD) and all(0 <= r["score"] <= 1 for r in odd)
    assert report(empty, labels).count() == 0
