"""SentencePiece encoding by suffix arrays, and decoding.

The words of a batch that are not known yet are laid end to end and their
suffixes sorted, so that a binary search finds every occurrence of a piece. Each
occurrence is an edge from its start to its end. Edges are sorted by position
and relaxed: a prefix of a word ends in one certain piece, which is the one that
does not merge across its border with the piece that ends where it starts. That
gives the pieces that merging pairs by score gives, without merging whole words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.llm import tables
from scorelake.llm.caches import WordCache
from scorelake.llm.token_counts import load_model

# Characters of text that are cut into words at once, and characters whose suffixes
# are sorted at once.
TEXT_CHARS = 2_000_000
CHUNK_CHARS = 200_000
# Slots, as a power of two, for pairs of pieces a worker has compared.
PAIR_BITS = 20


class Decoder:
    """Texts of piece ids: a table of what each piece stands for."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [library.id_to_piece(k) for k in range(library.get_piece_size())]
        self._parts = [b"" if library.is_control(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)]
        for value in range(256):
            self._parts[library.piece_to_id(f"<0x{value:02X}>")] = bytes([value])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._parts.__getitem__, ids.tolist())).decode(errors="replace")[1:]


class Codec(Decoder):
    """Encodes and decodes texts with a byte-pair model of the sentencepiece
    library that has byte pieces, as the library does by default."""

    def __init__(self, model: bytes):
        super().__init__(model)
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = library.get_piece_size()
        names = [library.id_to_piece(k) for k in range(count)]
        plain = [k for k in range(count) if not (library.is_control(k) or library.is_unknown(k) or library.is_unused(k) or library.is_byte(k))]
        self._ids = {names[k]: k for k in plain}
        self._bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        letters = sorted({letter for name in self._ids for letter in name})
        self._alphabet = np.array([ord(letter) for letter in letters], np.uint32)
        self._span = max(map(len, self._ids))
        pieces = sorted(self._ids)
        self._piece_ids = np.array([self._ids[piece] for piece in pieces])
        self._lengths = np.zeros(count + 1, np.int64)
        self._lengths[self._piece_ids] = [len(piece) for piece in pieces]
        self._lengths[count] = 1
        self._unknown = count
        ends = np.cumsum(self._lengths[self._piece_ids])
        self._keys = self._suffixes(self._codes("\0".join(pieces)))[np.arange(len(pieces)) + ends - self._lengths[self._piece_ids]]
        cut = np.arange(self._span) < self._lengths[self._piece_ids][:, None]
        self._low = self._text_keys(np.where(cut, self._keys, 0))
        self._high = self._text_keys(np.where(cut, self._keys, 0xFFFF))
        self._learn_merges({k: -library.get_score(k) for k in plain})
        self._compared = np.full(1 << PAIR_BITS, -1)
        self._words = WordCache()

    def _codes(self, text: str) -> np.ndarray:
        """Places of characters in the model's alphabet from 2; 0 between words,
        1 for a character that no piece has."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        at = np.minimum(np.searchsorted(self._alphabet, points), len(self._alphabet) - 1)
        return np.where(points == 0, 0, np.where(self._alphabet[at] == points, at + 2, 1)).astype(np.uint16)

    def _suffixes(self, codes: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(np.append(codes, np.zeros(self._span - 1, np.uint16)), self._span)

    def _text_keys(self, rows: np.ndarray) -> np.ndarray:
        """Rows of codes as byte strings that sort alike."""
        return np.ascontiguousarray(rows.astype(">u2")).view(f"S{2 * self._span}").ravel()

    def _order(self, codes: np.ndarray) -> np.ndarray:
        """Starts of all suffixes, sorted by as many codes as a piece can have.
        Each sort doubles the codes that the ranks stand for."""
        ranks, width = codes.astype(np.int64), 1
        while True:
            after = np.zeros_like(ranks)
            after[:-width] = ranks[width:]
            pairs = ranks << 32 | after
            order = np.argsort(pairs)
            width *= 2
            if width >= self._span:
                return order
            pairs = pairs[order]
            ranks[order] = np.cumsum(np.diff(pairs, prepend=pairs[:1]) != 0) + 1

    def _learn_merges(self, turns: dict[int, float]) -> None:
        """Which pairs merge, in which turn, and the last merge of each piece.
        Pieces that merging never makes are not ``_whole``."""
        size = self._unknown + 1
        joins = {}
        for piece, k in self._ids.items():
            for cut in range(1, len(piece)):
                left, right = self._ids.get(piece[:cut]), self._ids.get(piece[cut:])
                if left is not None and right is not None:
                    joins[left * size + right] = k
        self._joins = np.array(sorted(joins), np.int64)
        made = np.array([joins[pair] for pair in self._joins.tolist()], np.int64)
        self._turn = np.full(size, -np.inf)
        for k, turn in turns.items():
            if self._lengths[k] > 1:
                self._turn[k] = turn
        self._join_turn = self._turn[made]
        self._whole = self._lengths == 1
        self._first, self._second = np.arange(size), np.arange(size)
        left, right = np.divmod(self._joins, size)
        for length in range(2, self._span + 1):
            at = np.flatnonzero((self._lengths[made] == length) & self._whole[left] & self._whole[right])
            at = at[self._apart(left[at], right[at], self._join_turn[at])]
            self._whole[made[at]] = True
            self._first[made[at]], self._second[made[at]] = left[at], right[at]

    def _apart(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Whether nothing merges across the border of two pieces before turn
        ``limit``. Undoes merges from the last one back, and looks each time
        whether the pieces at the border would have merged sooner. In one turn,
        pairs merge from left to right."""
        apart, at, tied = np.ones(len(left), bool), np.arange(len(left)), np.zeros(len(left), bool)
        while len(at):
            pairs = left * (self._unknown + 1) + right
            found = np.minimum(np.searchsorted(self._joins, pairs), len(self._joins) - 1)
            turn = np.where(self._joins[found] == pairs, self._join_turn[found], np.inf)
            crossed = (turn < limit) | tied & (turn == limit)
            apart[at[crossed]] = False
            tied = self._turn[right] >= self._turn[left]
            limit = np.maximum(self._turn[left], self._turn[right])
            left, right = np.where(tied, left, self._second[left]), np.where(tied, self._first[right], right)
            more = ~crossed & (limit > -np.inf)
            left, right, limit, tied, at = left[more], right[more], limit[more], tied[more], at[more]
        return apart

    def _stands(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether a piece stays whole beside the one before it."""
        pairs = before * (self._unknown + 1) + piece
        slots = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PAIR_BITS)).astype(np.intp)
        known = self._compared[slots]
        answers = (known & 1).astype(bool)
        new = np.flatnonzero(known >> 1 != pairs)
        if len(new):
            answers[new] = self._whole[piece[new]] & self._apart(before[new], piece[new], np.full(len(new), np.inf))
            self._compared[slots[new]] = pairs[new] << 1 | answers[new]
        return answers

    def _encode_words(self, found: list[str]) -> dict[str, bytes]:
        text = "\0".join(found) + "\0"
        codes = self._codes(text)
        # A zero byte inside a word is a character without a piece.
        lengths = np.array([len(word) for word in found])
        ends = np.cumsum(lengths + 1) - 1
        inner = codes == 0
        inner[ends] = False
        codes[inner] = 1
        order = self._order(codes)
        keys = self._text_keys(self._suffixes(codes)[order])
        low, high = np.searchsorted(keys, self._low, "left"), np.searchsorted(keys, self._high, "right")
        count = high - low
        start = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        piece = np.repeat(self._piece_ids, count)
        strange = np.flatnonzero(codes == 1)
        start, piece = np.append(start, strange), np.append(piece, np.full(len(strange), self._unknown))

        begin = np.repeat(ends - lengths, lengths + 1)
        end = start + self._lengths[piece]
        depth = end - begin[start]
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable")
        start, piece, end, depth = start[order], piece[order], end[order], depth[order]
        last = np.full(len(codes) + 1, -1)
        cuts = np.append(np.flatnonzero(np.diff(depth, prepend=-1)), len(depth))
        for a, b in zip(cuts[:-1], cuts[1:]):
            before = np.where(start[a:b] == begin[start[a:b]], self._unknown, last[start[a:b]])
            good = self._stands(before, piece[a:b])
            last[end[a:b][good]] = piece[a:b][good]

        used = np.zeros(len(last), bool)
        at, first = ends[lengths > 0], (ends - lengths)[lengths > 0]
        while len(at):
            used[at] = True
            at = at - self._lengths[last[at]]
            at, first = at[at > first], first[at > first]
        places = np.flatnonzero(used)
        ids = last[places].astype(np.int32)
        groups = np.append(0, np.searchsorted(places, ends, "right"))
        data, cuts = ids.tobytes(), (ids.itemsize * groups).tolist()
        encoded = dict(zip(found, [data[a:b] for a, b in zip(cuts, cuts[1:])]))
        for k in np.unique(np.searchsorted(ends, places[ids == self._unknown])).tolist():
            own = range(groups[k], groups[k + 1])
            encoded[found[k]] = np.concatenate([self._bytes[list(text[places[p] - 1].encode())] if ids[p] == self._unknown else ids[p:p + 1]
                                                for p in own]).tobytes()
        return encoded

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for an empty or null one."""
        out, start, size = [], 0, 0
        for k, text in enumerate(texts):
            size += len(text or "")
            if size >= TEXT_CHARS or k == len(texts) - 1:
                out += self._encode_texts(texts[start:k + 1])
                start, size = k + 1, 0
        return out

    def _encode_texts(self, texts: list[str | None]) -> list[np.ndarray]:
        # A word begins with all spaces before it; the text itself with one more.
        cut = [f"▁{text}".replace(" ", "▁").replace("▁", " ▁").replace("▁ ▁", "▁▁").replace("▁ ▁", "▁▁").split(" ") if text else [] for text in texts]
        words = set().union(*cut) - {""}
        known = {word: self._words[word] for word in words if word in self._words} | {"": b""}
        chunk, size = [], 0
        for word in words.difference(known):
            chunk.append(word)
            size += len(word) + 1
            if size >= CHUNK_CHARS:
                known.update(self._learn(chunk))
                chunk, size = [], 0
        if chunk:
            known.update(self._learn(chunk))
        return [np.frombuffer(b"".join(map(known.__getitem__, own)), np.int32) for own in cut]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        encoded = self._encode_words(words)
        for word, ids in encoded.items():
            self._words.keep(word, ids, len(ids))
        return encoded


def _encoding(model: bytes, name: str, checked: str | None = None):
    """Adds piece ids to batches, in smaller batches of about ``TEXT_CHARS``; and
    whether they decode to ``text``, if ``checked`` names a column for that."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in batches:
            for start, end, _, _ in tables.slices(batch.column("text"), TEXT_CHARS):
                part = batch.slice(start, end - start)
                texts = part.column("text").to_pylist()
                ids = codec.encode(texts)
                bounds = np.append(0, np.cumsum([len(found) for found in ids])).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids), pa.int32()))
                columns, names = [*part.columns, found], [*part.schema.names, name]
                if checked:
                    columns.append(pa.array([codec.decode(own) == (text or "") for own, text in zip(ids, texts)]))
                    names.append(checked)
                yield pa.RecordBatch.from_arrays(columns, names=names)
    return encode


def decoder(model: bytes):
    """A column function from piece ids to the text."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Decoder(model)
        for rows in batches:
            yield pd.Series([None if ids is None else codec.decode(np.asarray(ids)) for ids in rows], dtype=object)
    return decode


def with_piece_ids(docs: DataFrame, model_path: str, name: str = "piece_ids", checked: str | None = None) -> DataFrame:
    """``docs`` with the ids of the pieces of ``text`` in column ``name``; an
    empty array for empty and null texts. With ``checked``, a column of that name
    says whether the ids decode to the text (null: empty)."""
    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.ArrayType(T.IntegerType()))])
    if checked:
        schema = schema.add(checked, T.BooleanType())
    return docs.mapInArrow(_encoding(load_model(model_path), name, checked), schema)


def document_pieces(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of each document, and whether they decode to its text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = tables.read(spark, base_dir, "documents").select("doc_id", "text")
    found = with_piece_ids(docs, path, checked="restored")
    return found.select("doc_id", F.size("piece_ids").cast("bigint").alias("n_pieces"), "piece_ids", "restored")
