"""Fingerprints and their search against plain Python. All texts are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from scorelake.llm import fingerprints

ODD = [None, "", " ", "one", "one two", "one  two\n", "é" * 5000, "😀 漢字 " * 3]


def number(high, low):
    return (high % 2**64) << 64 | low % 2**64


def test_bits_are_the_majority_of_word_pairs(spark):
    rng = random.Random(5)
    texts = ODD + [" ".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 400))) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    found = {row.k: number(row.high, row.low) for row in fingerprints.fingerprints(docs, ["k"]).collect()}
    pairs = [(k, *pair) for k, text in enumerate(texts) for words in [(text or "").split()] for pair in (zip(words, words[1:] + [None]) if words else [(None, None)])]
    hashed = spark.createDataFrame(pairs, "k int, a string, b string").select("k", F.xxhash64("a", "b").alias("h"), F.xxhash64(F.lit(1), "a", "b").alias("l")).collect()
    for k in range(len(texts)):
        votes = [number(row.h, row.l) for row in hashed if row.k == k]
        assert found[k] == sum(1 << bit for bit in range(128) if 2 * sum(vote >> bit & 1 for vote in votes) > len(votes))


@pytest.mark.parametrize("radius, blocks", [(0, 2), (3, None), (4, 8)])
def test_search_finds_all_pairs(spark, radius, blocks):
    rng = random.Random(radius)
    prints = [rng.getrandbits(128) for _ in range(25)]
    for _ in range(120):
        prints.append(rng.choice(prints) ^ sum(1 << bit for bit in rng.sample(range(128), rng.randint(0, 3))))
    signed = lambda value: value - 2**64 if value >> 63 else value
    table = spark.createDataFrame([(signed(value >> 64), signed(value % 2**64)) for value in prints], "high bigint, low bigint")
    found = [(number(*row.query), number(*row.found), row.distance) for row in fingerprints.near_fingerprints(table.limit(40), table, radius, blocks).collect()]
    wanted = {(a, b, (a ^ b).bit_count()) for a in prints[:40] for b in prints if (a ^ b).bit_count() <= radius}
    assert len(found) == len(wanted) and set(found) == wanted


def test_edited_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_IDS", 3)
    texts = ODD + ["one two three four five six seven eight nine ten"] * 12 + ["eleven twelve thirteen fourteen fifteen"]
    rows = [(7 * k - 20, text, "x") for k, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, block string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: row for row in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    ordered = sorted(rows, reverse=True)
    for (doc, text, _), (after, other, _) in zip(ordered, ordered[1:] + ordered[:1]):
        text, other = text or "", other or ""
        half = len(text) // 2
        assert found[doc].edited_sha256 == hashlib.sha256((text[:len(text) - half] + other[:half]).encode()).hexdigest()
        differ = (int(found[doc].fingerprint, 16) ^ int(found[after].fingerprint, 16)).bit_count()
        assert found[doc].near_next == 1 - differ / 128
    assert {row.near_docs for doc, row in found.items() if doc % 20} == {None}
    assert found[120].near_docs == 0 and found[-20].near_docs == 2


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b"), (None, "c d"), (4, "e f"), (4, "e f"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(str(row.doc_id) for row in fingerprints.edited_fingerprints(docs).collect()) == ["4", "4", "4", "None", "None"]
    assert fingerprints.edited_fingerprints(docs.limit(0)).count() == 0
