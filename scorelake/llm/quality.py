"""Document quality: plain rules first, then boosted trees over text statistics.

The trees learn from labelled documents. More symbols, repeated words or
repeated lines can only lower a document's chance to be kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import boosting, tables, words

# Labelled rows that the trees are fitted on, at most.
FITTED_ROWS = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = ("log_words", "word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "digits", "stops", "non_ascii")
FALLING = {RATIOS.index(name): -1 for name in ("symbols", "repeated_lines", "repeated_words")}

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_STOPS = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur twice or more under their owner, and which of them
    are not the first there."""
    order = np.lexsort((np.arange(len(keys)), keys, owner))
    same = (keys[order[1:]] == keys[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return twice, later


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` and ``RATIOS`` of texts laid end to end, a row per text."""
    def total(mask: np.ndarray, cuts: np.ndarray = offsets) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(mask)))[cuts])

    starts, ends, first = words.word_spans(data, offsets)
    count = np.diff(first)
    letters = (data & 0xC0) != 0x80
    filled = ~((data == 32) | ((data >= 9) & (data <= 13)))
    hashes = words.word_hashes(data, starts, ends)
    owner = np.repeat(np.arange(len(count)), count)

    windows = words.window_hashes(hashes, 3)
    whole = owner[:len(windows)] == owner[len(owner) - len(windows):]
    twice = np.zeros(len(hashes), bool)
    at = np.flatnonzero(whole)
    twice[at] = _repeats(windows[at], owner[at])[0]
    covered = twice.copy()
    covered[1:] |= twice[:-1]
    covered[2:] |= twice[:-2]

    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)],
                           offsets[np.searchsorted(offsets, line_starts, "right")] if len(line_starts) else line_starts)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_owner = np.searchsorted(offsets, line_starts, "right") - 1
    later = _repeats(words.word_hashes(data, line_starts, line_ends), line_owner)[1]

    chars = total(letters & filled)
    symbols = total(_SYMBOLS[data])
    dup_lines = np.bincount(line_owner[later], minlength=len(count))
    repeated = total(covered, first)
    per_word, per_char = np.maximum(count, 1), np.maximum(chars, 1)
    counts = np.stack([count, chars, symbols, dup_lines, repeated], 1)
    ratios = np.stack([
        np.log1p(count), chars / per_word, symbols / per_word, dup_lines / np.maximum(np.bincount(line_owner, minlength=len(count)), 1),
        repeated / per_word, total((data >= 65) & (data <= 90)) / per_char, total((data >= 48) & (data <= 57)) / per_char,
        total(_STOPS[data]) / per_word, total(letters & (data >= 128)) / per_char], 1)
    return counts, ratios


def _measure(forest: boosting.Forest | None):
    """Adds the statistics; with ``forest`` the quality instead of the ratios."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in tables.slices(batch.column("text")):
                counts, ratios = text_statistics(data, offsets)
                columns = {"doc_id": batch.column("doc_id").slice(start, end - start)}
                columns |= {name: pa.array(counts[:, k], pa.int64()) for k, name in enumerate(COUNTS)}
                if forest is None:
                    columns["ratios"] = pa.array(list(ratios), pa.list_(pa.float64()))
                else:
                    columns["quality"] = pa.array(forest.probability(ratios))
                yield pa.RecordBatch.from_pydict(columns)
    return run


_SCHEMA = "doc_id bigint, " + ", ".join(f"{name} bigint" for name in COUNTS)


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = FITTED_ROWS) -> boosting.Forest:
    """Learn ``labels.quality`` (1: good) from at most ``limit`` labelled
    documents, chosen by a hash of their id."""
    sample = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(F.broadcast(sample.select("doc_id").distinct()), "doc_id")
    found = texts.mapInArrow(_measure(None), _SCHEMA + ", ratios array<double>").join(sample, "doc_id").select("ratios", "quality").toPandas()
    rows = np.array(found["ratios"].tolist(), float).reshape(len(found), len(RATIOS))
    return boosting.fit(rows, found["quality"].to_numpy(float), FALLING)


def judge_quality(docs: DataFrame, forest: boosting.Forest, least: float = 0.5) -> DataFrame:
    """Statistics and verdict for each row of ``docs`` (``doc_id``, ``text``;
    other columns are ignored).

    ``base_failed``: fewer than 50 words, or over half of the words lie in
    three-word windows found twice or more. ``kept``: passed that, and the trees
    give a ``quality`` of at least ``least``. Null texts count as empty."""
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_measure(forest), _SCHEMA + ", quality double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= least))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are good enough to train on?"""
    docs = tables.read(spark, base_dir, "documents")
    return judge_quality(docs, fit_quality(docs, tables.read(spark, base_dir, "labels")))
