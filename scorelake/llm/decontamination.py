"""Documents that contain benchmark questions, also with other numbers or names.

Texts are turned into templates: numbers, units and names become typed
placeholders. A name is a capitalised word, wherever it stands in a sentence, unless
it is a word of the benchmark that the corpus often writes in lower case. Windows of template words are joined by hash with those of the
benchmark. A question counts as found when most of its windows occur in a
document and its placeholders are filled consistently: one value of the question
always stands for the same value in one occurrence of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import tables, words
from scorelake.workspace import ensure_checkpoint_dir

# Text of questions that one pass over the documents looks for, at most.
BLOCK_BYTES = 16 << 20

UNITS = ("mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms ounce ounces pound pounds ton tons "
         "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
         "cent cents dollar dollars euro euros percent degree degrees mph km/h meter meters metre metres").split()

NUMBER, UNIT, NAME = (np.uint64(k) for k in (1, 2, 3))
_DIGIT = np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))
_NUMERIC = _DIGIT | np.isin(np.arange(256), np.frombuffer(b".,:/%$+-", np.uint8))
_TRAILING = np.isin(np.arange(256), np.frombuffer(b".,;:!?)\"'", np.uint8))
_NO_WORDS = np.zeros(0, np.uint64)
# A word is no name if at least this share of its uses is in lower case.
ORDINARY_SHARE = 0.1
# Words that a question needs to be looked for, and words besides names, numbers
# and units that it needs to be recognised with other values.
PLAIN_WORDS = 3


def _hash_words(texts: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(texts).encode(), np.uint8)
    starts, ends, _ = words.word_spans(data, np.array([0, len(data)]))
    return words.word_hashes(data, starts, ends)


_UNIT_HASHES = np.sort(_hash_words(UNITS))


def _contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted."""
    return known[np.searchsorted(known, values) % len(known)] == values if len(known) else np.zeros(len(values), bool)


def _plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case words without the marks that follow them, whether each is
    capitalised, its first and end byte, and for each text the index of its
    first word."""
    starts, ends, first = words.word_spans(data, offsets)
    cores = ends.copy()
    for _ in range(3):
        cores -= (cores - starts > 1) & _TRAILING[data[cores - 1]]
    plain = words.word_hashes(words.lower_ascii(data), starts, cores)
    return plain, (data[starts] >= 65) & (data[starts] <= 90), starts, cores, first


def template(data: np.ndarray, offsets: np.ndarray, ordinary: np.ndarray = _NO_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words of texts laid end to end, the plain words behind them,
    and for each text the index of its first word. ``ordinary`` has the sorted
    hashes of words that are no names when capitalised."""
    plain, capital, starts, cores, first = _plain_words(data, offsets)
    if not len(starts):
        return _NO_WORDS, _NO_WORDS, first
    digits, numeric = (np.concatenate(([0], np.cumsum(kind[data]))) for kind in (_DIGIT, _NUMERIC))
    number = (digits[cores] > digits[starts]) & (numeric[cores] - numeric[starts] == cores - starts)
    name = capital & ~_contains(ordinary, plain)
    unit = _contains(_UNIT_HASHES, plain)
    return np.select([number, unit, name], [NUMBER, UNIT, NAME], plain), plain, first


def _word_counter(shared: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        large, total = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        for batch in batches:
            for _, _, data, offsets in tables.slices(batch.column("text")):
                plain, capital, *_ = _plain_words(data, offsets)
                wanted = _contains(known, plain)
                place = np.searchsorted(known, plain[wanted])
                large += np.bincount(place, capital[wanted], len(known)).astype(np.int64)
                total += np.bincount(place, minlength=len(known))
        seen = total > 0
        yield pa.RecordBatch.from_arrays([pa.array(values[seen]) for values in (known.view(np.int64), large, total)], names=["word", "capital", "n"])
    return count


def ordinary_words(docs: DataFrame, questions: list[str]) -> np.ndarray:
    """Sorted hashes of the words of ``questions`` that ``text`` has capitalised,
    but at least ``ORDINARY_SHARE`` of the times in lower case. All documents are
    counted; what is returned depends on the questions' length only."""
    data = np.frombuffer("\n".join(questions).encode(), np.uint8)
    known = docs.sparkSession.sparkContext.broadcast(np.unique(_plain_words(data, np.array([0, len(data)]))[0]))
    counts = (docs.select("text").mapInArrow(_word_counter(known), "word bigint, capital bigint, n bigint")
              .groupBy("word").agg(F.sum("capital").alias("capital"), F.sum("n").alias("n")))
    found = counts.where((F.col("capital") > 0) & (F.col("n") - F.col("capital") >= ORDINARY_SHARE * F.col("n"))).select("word").toArrow()
    return np.sort(found["word"].to_numpy().view(np.uint64))


@dataclass
class Questions:
    """Windows of benchmark questions, sorted by hash: ``item`` and ``place``
    say where a window stands; ``plain`` and ``slots`` hold its words and which
    of them are placeholders. ``literal`` questions are found with their own
    names and numbers only. ``ordinary``: see ``template``."""

    ids: list[int]
    n_windows: np.ndarray
    literal: np.ndarray
    sizes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    ordinary: np.ndarray


def index_questions(ids: list[int], texts: list[str | None], size: int, ordinary: np.ndarray = _NO_WORDS, least: int = PLAIN_WORDS) -> Questions:
    """Questions shorter than ``size`` words are one window of their length.
    Those with fewer than ``least`` words have none; those with fewer than
    ``least`` besides placeholders are ``literal``, for too many texts are alike."""
    data = [(text or "").encode() for text in texts]
    offsets = np.concatenate(([0], np.cumsum([len(d) for d in data]))).astype(np.int64)
    typed, plain, first = template(np.frombuffer(b"".join(data), np.uint8), offsets, ordinary)
    found: dict[int, list] = {}
    n_windows, literal = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    for item, (start, end) in enumerate(zip(first[:-1], first[1:])):
        literal[item] = np.count_nonzero(typed[start:end] > NAME) < least
        if end - start >= max(least, 1):
            width = min(size, end - start)
            windows = words.window_hashes(typed[start:end], width)
            n_windows[item] = len(windows)
            inside = start + np.arange(len(windows))[:, None] + np.arange(width)
            found.setdefault(int(width), []).append(
                (windows, np.full(len(windows), item), np.arange(len(windows)), plain[inside], typed[inside] <= NAME))
    joined = {width: [np.concatenate(part) for part in zip(*parts)] for width, parts in found.items()}
    return Questions(ids, n_windows, literal, {width: tuple(part[np.argsort(parts[0], kind="stable")] for part in parts) for width, parts in joined.items()}, ordinary)


def _consistent(asked: np.ndarray, given: np.ndarray) -> np.ndarray:
    """Which pairs give a value of the question its most frequent meaning."""
    pairs, inverse, counts = np.unique(np.stack([asked, given], 1), axis=0, return_inverse=True, return_counts=True)
    order = np.lexsort((-counts, pairs[:, 0]))
    leads = np.ones(len(order), bool)
    leads[1:] = pairs[order[1:], 0] != pairs[order[:-1], 0]
    chosen = np.zeros(len(pairs), bool)
    chosen[order[leads]] = True
    return chosen[inverse.ravel()]


def _occurrences(shift: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Groups of matches that may be one occurrence of a question of ``length``
    words. ``shift`` is how far a match lies from its place in the question.

    First all matches, for text put in between may be of any length; then equal
    shifts, which neighbouring occurrences can't disturb; then shifts up to half
    a length apart, as words left out or put in cause."""
    yield np.arange(len(shift))
    order = np.argsort(shift, kind="stable")
    half = max(1, length // 2)
    for group in (shift, shift // (2 * half), (shift + half) // (2 * half)):
        yield from np.split(order, np.flatnonzero(np.diff(group[order])) + 1)


def _filled_alike(places: np.ndarray, slots: np.ndarray, asked: np.ndarray, given: np.ndarray) -> int:
    """How many windows of a question are matched with consistent values."""
    fits = np.ones(len(places), bool)
    if slots.any():
        fits[np.nonzero(slots)[0][~_consistent(asked[slots], given[slots])]] = False
    return len(np.unique(places[fits]))


def find_questions(questions: Questions, texts: pa.Array, percent: int) -> Iterator[list[int]]:
    """For each text, the ids of the questions it contains."""
    for start, end, data, offsets in tables.slices(texts):
        typed, plain, first = template(data, offsets, questions.ordinary)
        hits: dict[tuple[int, int], list] = {}
        for width, (known, items, places, asked, slots) in questions.sizes.items():
            windows = words.window_hashes(typed, width)
            low = np.searchsorted(known, windows)
            at = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == windows)
            text = np.searchsorted(first, at, "right") - 1
            inside = at + width <= first[text + 1]
            at, text = at[inside], text[inside]
            low = low[at]
            count = np.searchsorted(known, windows[at], "right") - low
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            at, text = np.repeat(at, count), np.repeat(text, count)
            order = np.lexsort((items[entry], text))
            at, text, entry = at[order], text[order], entry[order]
            cuts = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(items[entry], prepend=-1))
            for a, b in zip(cuts, np.append(cuts[1:], len(at))):
                e, item = entry[a:b], int(items[entry[a]])
                needed = percent * questions.n_windows[item]
                if 100 * len(np.unique(places[e])) < needed:
                    continue
                given = plain[at[a:b, None] + np.arange(width)]
                if questions.literal[item] and 100 * len(np.unique(places[e][(given == asked[e]).all(1)])) < needed:
                    continue
                groups = _occurrences(at[a:b] - places[e], int(questions.n_windows[item]) + width - 1)
                if any(100 * len(g) >= needed and 100 * _filled_alike(places[e[g]], slots[e[g]], asked[e[g]], given[g]) >= needed for g in groups):
                    hits.setdefault(int(text[a]), []).append(questions.ids[item])
        yield from (sorted(set(hits.get(k, ()))) for k in range(end - start))


def _searcher(shared: Broadcast, percent: int):
    @F.pandas_udf("array<bigint>")
    def search(texts: pd.Series) -> pd.Series:
        found = find_questions(shared.value, pa.array(texts, pa.string(), from_pandas=True), percent)
        return pd.Series(list(found), dtype=object)
    return search


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 80, name: str = "benchmark_items",
                         least: int = PLAIN_WORDS) -> DataFrame:
    """``docs`` with the sorted ids of the questions in ``text`` in column ``name``.

    ``benchmark`` has ``item_id`` and ``text``. A question is found when
    ``percent`` % of its ``size``-word template windows are. Questions without
    id or with fewer than ``least`` words are never found, those with fewer besides
    names, numbers and units only with the same values; empty and null texts contain none. A benchmark above
    ``BLOCK_BYTES`` is searched in several passes, one after another.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    texts, found = docs.select("text"), docs.withColumn(name, F.array().cast("array<bigint>"))
    if blocks > 1:
        ensure_checkpoint_dir(docs.sparkSession)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        asked = [r.text for r in rows]
        questions = index_questions([r.item_id for r in rows], asked, size, ordinary_words(texts, asked), least)
        search = _searcher(docs.sparkSession.sparkContext.broadcast(questions), percent)
        found = found.withColumn(name, F.array_sort(F.array_union(name, search("text"))))
        if blocks > 1:  # ends the pass, so that no task holds two blocks
            found = found.checkpoint()
    return found


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents contain benchmark questions and must not be trained on?"""
    docs = tables.read(spark, base_dir, "documents").select("doc_id", "text")
    found = with_benchmark_items(docs, tables.read(spark, base_dir, "benchmark"))
    return found.select("doc_id", (F.size("benchmark_items") == 0).alias("kept"), "benchmark_items")
