"""Token counts by looking words up instead of encoding whole texts.

No piece of the model reaches across the start of a word, so a text has as many
tokens as its words have together. A first pass finds words that are frequent
in any part of the corpus; their counts travel to every task as one small
table. Other words are encoded once and remembered by the worker. Only the
frequent words of each part are ever shuffled, never the words of the texts.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import tables
from scorelake.llm.caches import WordCache

# Bounds of what one part reports and counts, and of the shared table.
FREQUENT_OF_PART = 4_096
COUNTED_WORDS = 500_000
FREQUENT_WORDS = 65_536

_RUN = re.compile(" +[^ ]*")


def load_model(path: str) -> bytes:
    """The model's bytes, checked to have no piece across the start of a word."""
    with open(path, "rb") as file:
        model = file.read()
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (encoder.id_to_piece(k) for k in range(encoder.get_piece_size()))
    if any("▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError(f"{path}: pieces reach across words, so counts of words don't add up")
    return model


class WordLengths(WordCache):
    """Tokens of a word that follows one space; unknown words are encoded."""

    def __init__(self, model: bytes, frequent: dict[str, int] | None = None):
        self._encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self._frequent = dict(frequent or {})
        self._frequent[""] = len(self._encode("\n ")) - len(self._encode("\n"))
        super().__init__()

    def __missing__(self, word: str) -> int:
        count = self._frequent.get(word)
        if count is None:
            count = len(self._encode(word))
        self.keep(word, count)
        return count

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace("▁", " ")
        if text[0] != " " and "  " not in text:
            return sum(map(self.__getitem__, text.split(" ")))
        return sum(self[run[1:]] for run in _RUN.findall(" " + text))


def _frequent_of_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column("text"):
            seen.update((text.as_py() or "").split(" "))
            if len(seen) > COUNTED_WORDS:
                seen = Counter(dict(seen.most_common(COUNTED_WORDS // 2)))
    top = [(word, n) for word, n in seen.most_common(FREQUENT_OF_PART) if n > 1 and len(word) <= 64]
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], names=["word", "n"])


def frequent_words(texts: DataFrame) -> list[str]:
    """At most ``FREQUENT_WORDS`` words that are frequent in ``text``."""
    counted = texts.select("text").mapInArrow(_frequent_of_part, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [row.word for row in counted.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()]


def with_token_counts(docs: DataFrame, model_path: str, name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in column ``name``, as the
    sentencepiece library gives it without begin or end tokens. Empty and null
    texts have 0. All other columns and rows stay as they are."""
    model = load_model(model_path)
    lengths = WordLengths(model)
    frequent = {word: lengths[word] for word in frequent_words(docs)}
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent))

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordLengths(*shared.value)
        for texts in batches:
            yield pd.Series([known.of_text(text) for text in texts], dtype="int64")

    return docs.withColumn(name, count("text"))


def document_token_counts(spark: SparkSession, base_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """How many tokens does each document take, and which exceed the context
    length ``limit``?"""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = tables.read(spark, base_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
