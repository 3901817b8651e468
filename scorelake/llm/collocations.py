"""Collocations: phrases whose words meet far more often than chance.

Tasks sort the phrases of their texts and count them in runs. The counts are then
streams of phrases, sorted once by first part and once by last part. Merge joins
walk through them in step, and find the counts of left parts, right parts and
longer phrases. No task holds a table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import tables, words
from scorelake.operators.topk import top_k_per_group
from scorelake.workspace import ensure_checkpoint_dir

# Bytes of text whose pairs are counted at once, bytes in which longer phrases are
# sought at once, and longer phrases that are counted at once.
SLICE_BYTES = 3_000_000
LONG_SLICE_BYTES = 500_000
RUN = 500_000
# Rows that a task hands over at once.
ROWS = 100_000
# Bits of the filter of frequent pairs, as a power of two. It has this size however large the corpus is.
FILTER_BITS = 26

# What each byte is: 0 part of a word, 1 between words, 2 end of a piece.
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[[ord(mark) for mark in ".,;:!?\n\v\f\r"]] = 2

COUNTS_SCHEMA = "lang string, phrase string, n bigint"


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
    """For about ``size`` bytes of one language: the language, the text with spaces
    between words, starts and ends of words, the words, and the piece of each."""
    for batch in batches:
        for lang in batch.column("lang").unique():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
            for _, _, data, offsets in tables.slices(texts, size):
                kinds = _KIND[data]
                spaced = np.where(kinds == 0, words.lower_ascii(data), 32).astype(np.uint8)
                starts, ends, first = words.word_spans(spaced, offsets)
                piece = np.searchsorted(np.flatnonzero(kinds == 2), starts) + np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                bounds = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
                found = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(spaced[kinds == 0]))
                yield lang.as_py(), spaced, starts, ends, found, piece


def _counted(lang: str, names: pa.Array, size: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of phrases of ``size`` words, whose places in ``names`` are the digits
    of their keys."""
    for start in range(0, len(keys), ROWS):
        own, n = keys[start:start + ROWS], pa.array(counts[start:start + ROWS], pa.int64())
        parts = [names.take(pa.array(own // len(names) ** k % len(names))) for k in reversed(range(size))]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrases.cast(pa.string()), n], names=["lang", "phrase", "n"])


def _count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all words (without a phrase), of each word, and of pairs."""
    for lang, *_, found, piece in _slices(batches, SLICE_BYTES):
        if len(found):
            encoded = found.dictionary_encode()
            word, names = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
            yield pa.RecordBatch.from_pydict({"lang": [lang], "phrase": pa.nulls(1, pa.string()), "n": [len(word)]})
            yield from _counted(lang, names, 1, np.arange(len(names)), np.bincount(word))
            pairs, counts = np.unique((word[:-1] * len(names) + word[1:])[piece[:-1] == piece[1:]], return_counts=True)
            yield from _counted(lang, names, 2, pairs, counts)


def _pair_slots(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bit of the filter for each word and the one after it."""
    return (words.window_hashes(words.word_hashes(data, starts, ends), 2) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _slots_of_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in tables.slices(batch.column("phrase")):
            starts, ends, first = words.word_spans(data, offsets)
            yield pa.RecordBatch.from_arrays([pa.array(_pair_slots(data, starts, ends)[first[:-1]])], names=["slot"])


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bits that are set for every phrase of ``pairs``, and for few others."""
    slot = F.col("slot") + 1
    rows = (pairs.select("phrase").mapInArrow(_slots_of_pairs, "slot bigint").groupBy(F.bitmap_bucket_number(slot).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())  # 2^FILTER_BITS bits at most
    bits = np.zeros((1 << FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in rows:
        bits[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def _count_long(shared):
    """Counts of phrases of three words whose pairs pass the filter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for lang, data, starts, ends, found, piece in _slices(batches, LONG_SLICE_BYTES):
            if len(found) > 2:
                slots = _pair_slots(data, starts, ends)
                frequent = (bits[slots >> 3] >> (slots & 7) & 1).astype(bool)
                at = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[:-2] == piece[2:]))
                for start in range(0, len(at), RUN):
                    own = at[start:start + RUN]
                    encoded = found.take(pa.array(np.concatenate([own, own + 1, own + 2]))).dictionary_encode()
                    first, second, third = encoded.indices.to_numpy().astype(np.int64).reshape(3, -1)
                    size = len(encoded.dictionary)
                    phrases, counts = np.unique((first * size + second) * size + third, return_counts=True)
                    yield from _counted(lang, encoded.dictionary, 3, phrases, counts)
    return count


def _words(phrase: str) -> Column:
    return F.length(phrase) - F.length(F.replace(F.col(phrase), F.lit(" "), F.lit(""))) + 1


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``n`` for phrases of one to three words that occur
    at least ``least`` times, and one row per language without a phrase, whose
    ``n`` counts all words.

    A phrase of three words is no more frequent than its pairs, so only those are
    counted whose pairs may both be frequent."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))

    def frequent(counts: DataFrame) -> DataFrame:
        return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("phrase").isNull())

    short = frequent(texts.mapInArrow(_count_short, COUNTS_SCHEMA)).checkpoint()
    shared = docs.sparkSession.sparkContext.broadcast(_pair_filter(short.where(_words("phrase") == 2)))
    return short.union(frequent(texts.mapInArrow(_count_long(shared), COUNTS_SCHEMA)))


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words per language, by score.

    Reads ``lang`` (null: ``und``) and ``text`` (null: empty). Texts are cut into
    pieces at ``. , ; : ! ?`` and line breaks, pieces into words at spaces and tabs;
    A-Z become lower-case. A phrase needs ``least`` occurrences (``a``). It is cut
    after each of its words but the last: with ``l`` and ``r`` occurrences of both
    parts, the score is floor(1000000 * a * a / (l * r)). The lowest score counts,
    of equal ones that of the shorter first part. A phrase is dropped if a longer
    one that contains it has ``covered`` percent of its occurrences. Ties go to the
    more frequent phrase, then by bytes. ``n`` counts the words of the language.
    Counts are exact up to 10^15. No texts give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = phrase_counts(docs, least).checkpoint()
    totals = counts.where("phrase is null").select("lang", F.col("n").alias("total"))
    known = counts.where("phrase is not null")
    phrases = known.withColumn("words", _words("phrase")).where("words > 1").withColumnRenamed("n", "a")
    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)")))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)).hint("merge"), ["lang", part])
    exact = {name: F.col(name).cast("decimal(15)").alias(name) for name in ("a", "l", "r")}
    scored = cuts.select("lang", "phrase", "words", "cut", F.struct(*exact.values()).alias("x")).withColumn("score", F.expr("x.a * x.a * 1000000 div (x.l * x.r)"))
    best = scored.groupBy("lang", "phrase", "words").agg(F.min(F.struct("score", "cut", "x")).alias("best"))
    longer = (phrases.where("words = 3").withColumn("phrase", F.explode(F.array(*[F.substring_index("phrase", " ", side) for side in (2, -2)])))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    open_ = (best.join(longer.hint("merge"), ["lang", "phrase"], "left")
             .where((F.col("words") == 3) | F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("best.x.a")))
             .select("lang", "phrase", *[F.col(f"best.x.{name}").cast("bigint").alias(name) for name in exact], F.col("best.score").alias("score")))
    ranked = top_k_per_group(open_, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, bucket_cols=["phrase"])
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which words form fixed phrases, in each language of the corpus?"""
    return collocations(tables.read(spark, base_dir, "documents"))
