"""Toxic documents, also where words are disguised.

A disguised word (``1d10t``, ``i d i o t``, ``idiooot``) is read as a noisy copy
of a plain one: its characters span a lattice of letters they may stand for, and
the likeliest path under a letter model of the corpus restores the word. The
letter model counts all documents. Words that mark toxic documents, and their
weights, are learned from labelled documents and applied to the restored text.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from dataclasses import dataclass
from sys import getsizeof

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import tables
from scorelake.llm.caches import WordCache

log = logging.getLogger(__name__)

# Labelled rows and marking words that the model is fitted on, at most.
FITTED_ROWS = 20_000
MARKING_WORDS = 500
# Least log-likelihood ratio of a marking word.
EVIDENCE = 9.0
BEGINNINGS = (5, 6)

# Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "+": "t", "|": "il", "(": "c", "€": "e", "*": "aeiou"}
SEPARATORS = set(".-_*~'/\\")
LETTERS = 28  # outside a word, a to z, any other
EDGES = ".,;:?!\"'()[]{}<>|*#%&$…»«-_/"

_SPELLED = re.compile(r" (?:\S ){3,}")
_STRETCHED = re.compile(r"(.)\1\1+")
_DOUBLED = re.compile(r"([^\W\d_])\1")
_AMOUNT = re.compile(r"[#$€+(-]*\d[\d.,:/%)$€+-]*")
_MASKED_EDGE = re.compile(r"^[@$€!|+]|[@$€|+]$")
_CODES = np.full(256, LETTERS - 1, np.int64)
_CODES[[*range(9, 14), 32]] = 0
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)


def _code(letter: str) -> int:
    return 0 if letter == " " else ord(letter) - 96 if "a" <= letter <= "z" else LETTERS - 1


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(LETTERS**3, np.int64)
    for batch in batches:
        for _, _, data, offsets in tables.slices(batch.column("text")):
            codes = np.insert(_CODES[data], np.repeat(offsets, 2), 0)
            counts += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["letters", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, over all of ``text``."""
    found = docs.select("text").mapInArrow(_count_letters, "letters bigint, n bigint").groupBy("letters").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(LETTERS**3)
    counts[found["letters"].to_numpy(int)] = found["n"]
    counts = counts.reshape(LETTERS, LETTERS, LETTERS) + 0.1
    return np.log(counts / counts.sum(2, keepdims=True))


class Restorer(WordCache):
    """Plain forms that a lower-case word may stand for; remembers what it has
    worked out. A word with a doubled letter may be meant so, or with one."""

    def __init__(self, model: np.ndarray):
        super().__init__()
        self._model = model.tolist()

    def __missing__(self, word: str) -> tuple[str, ...]:
        core, inner = word.strip(EDGES), word.strip(".,;:?\"'()[]{}").rstrip("!")
        disguised = []
        if not _AMOUNT.fullmatch(inner):
            if core and not core.isalpha() or core.isalpha() and _STRETCHED.search(core):
                disguised.append(word.rstrip(".,;:?!") if word[:1] in LOOKALIKES else core)
            if len(inner) > 1 and _MASKED_EDGE.search(inner):
                disguised.append(inner)
        found = {self.decode(form) for form in disguised} or {core}
        found.update(self.decode(form, single=True) for form in disguised or [core] if _DOUBLED.search(form))
        plain = tuple(found)
        self.keep(word, plain, getsizeof(plain) + sum(map(getsizeof, plain)))
        return plain

    @staticmethod
    def _readings(word: str, single: bool, breaks: bool) -> Iterator[list[tuple[str, float]]]:
        for run in re.finditer(r"(.)\1*", word, re.DOTALL):
            sign, count = run[1], len(run[0])
            stands = [(letter, -1.0) for letter in LOOKALIKES.get(sign, "")] or [(sign, 0.0 if sign.isalpha() else -6.0)]
            if sign in SEPARATORS:
                stands.append(("", -2.0))
            if breaks:
                stands += [(letter + " ", cost) for letter, cost in stands if letter]
            if count > 2 and not breaks:
                yield stands + [(letter * 2, cost - 1.0) for letter, cost in stands if letter]
            elif count == 2 and single and sign.isalpha():
                yield [(letter, cost - 2.5) for letter, cost in stands] + [(letter * 2, cost) for letter, cost in stands]
            else:
                yield from [stands] * count

    def decode(self, word: str, single: bool = False, breaks: bool = False) -> str:
        """The likeliest reading of ``word``. A path ends in its last two
        letters; of paths that end alike only the best goes on. With ``single``
        a doubled letter may stand for one, with ``breaks`` words may end inside."""
        paths = {(0, 0): (0.0, None)}
        for stands in self._readings(word, single, breaks):
            after: dict = {}
            for (first, second), (score, path) in paths.items():
                for letters, cost in stands:
                    a, b, total, way = first, second, score + cost, path
                    for letter in letters:
                        code = _code(letter)
                        total += self._model[a][b][code]
                        a, b, way = b, code, (way, letter)
                    if (a, b) not in after or after[a, b][0] < total:
                        after[a, b] = total, way
            paths = after
        _, path = max(((score + self._model[a][b][0], way) for (a, b), (score, way) in paths.items()), key=lambda end: end[0])
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))

    def words(self, text: str | None) -> set[str]:
        """Distinct plain words of a text, spelled-out ones joined."""
        raw = (text or "").lower().split()
        found = set().union(*map(self.__getitem__, set(raw)))
        for run in _SPELLED.findall(f" {' '.join(raw)} "):
            letters = run.replace(" ", "")
            found.update([self.decode(letters), *self.decode(letters, breaks=True).split()])
            if letters[0] in "ai":  # may be a word of its own
                found.add(self.decode(letters[1:]))
        return found


def marks(found: set[str]) -> set[str]:
    """The words themselves and their beginnings, which word forms share."""
    return found.union(*({word[:size] + "~" for word in found if len(word) > size} for size in BEGINNINGS))


@dataclass
class ToxicityModel:
    letters: np.ndarray
    weights: dict[str, float]
    start: float

    def score(self, found: set[str]) -> float:
        return float(1 / (1 + np.exp(-self.start - sum(self.weights[mark] for mark in sorted(marks(found) & self.weights.keys())))))


def _logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = 0.5) -> np.ndarray:
    """Weights by Newton's method, the last one the constant."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    weights, ridge = np.zeros(rows.shape[1]), penalty * np.eye(rows.shape[1])
    for _ in range(20):
        chance = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (labels - chance) - ridge @ weights
        weights += np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + ridge, slope)
    return weights


def _evidence(toxic: pd.Series, count: pd.Series, share: float) -> pd.Series:
    """Log-likelihood ratio of a word's toxic share against the common one."""
    part = lambda n, p, q: n * np.log(np.where(n > 0, p / q, 1))
    rate = toxic / count
    return (part(toxic, rate, share) + part(count - toxic, 1 - rate, 1 - share)) * (rate > share)


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = FITTED_ROWS, words: int = MARKING_WORDS) -> ToxicityModel:
    """Learn from at most ``limit`` rows of ``labels`` (``doc_id``, ``toxic``),
    chosen by a hash of the id, and keep the ``words`` words with most evidence. Copies of a text count once. Without any usable
    label nothing counts as toxic: all scores are 0, and a warning is logged."""
    letters = letter_model(docs)
    sample = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    @F.pandas_udf("array<string>")
    def plain_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restore = Restorer(letters)
        for texts in batches:
            yield pd.Series([sorted(marks(restore.words(text))) for text in texts], dtype=object)

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").groupBy(tables.text_key(F.col("text")).alias("text_key"))
            .agg(F.max("toxic").alias("toxic"), F.first("text").alias("text"))
            .select("text_key", "toxic", plain_words("text").alias("words")).persist())
    count, toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    if not count:
        log.warning("no labelled document: nothing will be found toxic")
        rows.unpersist()
        return ToxicityModel(letters, {}, float("-inf"))
    share = (toxic + 0.5) / (count + 1)
    seen = (rows.select("toxic", F.explode("words").alias("word")).groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).where(F.col("toxic") * -np.log(share) >= EVIDENCE).toPandas())
    seen["evidence"] = _evidence(seen["toxic"].astype(float), seen["n"].astype(float), share)
    chosen = seen[seen["evidence"] >= EVIDENCE].sort_values(["evidence", "word"], ascending=[False, True])["word"].head(words).tolist()
    marked = rows.select("toxic", F.array_intersect("words", F.lit(chosen) if chosen else F.array().cast("array<string>")).alias("words")).toPandas()
    rows.unpersist()
    place = {word: k for k, word in enumerate(chosen)}
    present = np.zeros((len(marked), len(chosen)))
    for k, found in enumerate(marked["words"]):
        present[k, [place[word] for word in found]] = 1
    weights = _logistic(present, marked["toxic"].to_numpy(float))
    return ToxicityModel(letters, dict(zip(chosen, weights[:-1].tolist())), float(weights[-1]))


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """``docs`` with the chance that ``text`` is toxic in column ``name``. Empty
    and null texts score as a text without any marking word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restore = Restorer(shared.value.letters)
        for texts in batches:
            yield pd.Series([shared.value.score(restore.words(text)) for text in texts], dtype=float)

    return docs.withColumn(name, score("text"))


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """How likely is each document toxic? A quarter of the labels, picked by a
    checksum of the document id, is held out to judge the scores."""
    docs = tables.read(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_toxicity(docs, tables.read(spark, base_dir, "labels").where(~held_out))
    return with_toxicity(docs, model, "score").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
