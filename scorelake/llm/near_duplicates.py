"""Near-duplicate documents by similarity sketches and exact checks.

Each document's word windows are placed into the coordinates of a sketch in
rounds: a round puts every window into one hashed coordinate, and an earlier
round always wins. A few rounds fill all coordinates, and coordinates still
empty after as many rounds as there are coordinates are filled directly, so
none stays empty. Bands of equal coordinates bring likely duplicates together;
links are then confirmed on the full window sets.

Documents with equal window sets count once. Large groups are compared in
blocks: a task holds two blocks at most and returns only links that join
something, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import tables, words
from scorelake.llm.components import connected_components
from scorelake.workspace import ensure_checkpoint_dir

COORDINATES = 256
BAND = 8
# What one side of a comparison may hold.
BLOCK_WINDOWS = 300_000
BLOCK_SETS = 1_000

_EMPTY = np.uint64(2**64 - 1)
_SEEDS = words.mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))
_WEIGHTS = words.mix(np.arange(1001, 1001 + BAND, dtype=np.uint64)) | np.uint64(1)
_ROUND_SHIFT, _VALUE_SHIFT = np.uint64(54), np.uint64(10)


def similarity_sketch(windows: np.ndarray) -> np.ndarray:
    """Sketch of a non-empty set: two sets agree on a coordinate with a
    probability close to their Jaccard similarity."""
    out = np.full(COORDINATES, _EMPTY)
    step = max(1, -(-6 * COORDINATES // len(windows)))
    for start in range(0, COORDINATES, step):
        rounds = np.arange(start, min(start + step, COORDINATES), dtype=np.uint64)
        hashed = words.mix(windows[None, :] ^ _SEEDS[rounds.astype(int)][:, None])
        values = (hashed >> _VALUE_SHIFT) | (rounds[:, None] << _ROUND_SHIFT)
        np.minimum.at(out, (hashed % np.uint64(COORDINATES)).ravel().astype(np.intp), values.ravel())
        if (out != _EMPTY).all():
            return out
    for k in np.flatnonzero(out == _EMPTY):
        out[k] = words.mix(windows ^ _SEEDS[COORDINATES + k]).min()
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    bands = (sketch.reshape(-1, BAND) * _WEIGHTS).sum(1, dtype=np.uint64)
    return words.mix(bands + _SEEDS[:len(bands)]).view(np.int64)


def _text_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in tables.slices(texts):
        data = words.lower_ascii(data)
        starts, ends, first = words.word_spans(data, offsets)
        yield from words.shingle_sets(words.word_hashes(data, starts, ends), first, size)


SKETCH_SCHEMA = "doc_id bigint, text_key bigint, n_shingles bigint, set_id binary, node bigint, bands array<bigint>"


def _sketcher(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, names, nodes, bands = [], [], [], []
            for found in _text_sets(batch.column("text"), size):
                counts.append(len(found))
                if len(found):
                    name = np.array([words.mix(found).sum(dtype=np.uint64), words.mix(~found).sum(dtype=np.uint64)])
                    names.append(name.tobytes())
                    nodes.append(int(name.view(np.int64)[0]))
                    bands.append(band_keys(similarity_sketch(found)))
                else:
                    names.append(None)
                    nodes.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()),
                 pa.array(names, pa.binary()), pa.array(nodes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "set_id", "node", "bands"])
    return sketch


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have 100 * intersection >= percent * union, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    np.fill_diagonal(shared, np.bincount(owner[counts[column] == 1], minlength=len(sets)))
    rank = np.cumsum(counts > 1) - 1
    common = counts[column] > 1
    owner, column = owner[common], rank[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[low:high], column[low:high] - start] = 1
        shared += present @ present.T
    sizes = shared.diagonal()
    return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links enough to keep together what ``linked`` joins."""
    open_ = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if open_[root]:
            open_[root] = False
            front = np.array([root])
            while len(front):
                front = np.flatnonzero(linked[front].any(0) & open_)
                open_[front] = False
                yield from ((root, int(k)) for k in front)


def _linker(size: int, percent: int):
    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("root")
        roots = table["root"].to_numpy()
        names = table["set_id"].to_pylist()
        sets = [s for chunk in table["text"].chunks for s in _text_sets(chunk, size)]
        edges = []
        cuts = [0, *(np.flatnonzero(np.diff(roots)) + 1).tolist(), len(roots)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end - start > 1:
                found = similar_pairs(sets[start:end], percent)
                edges += [(names[start + a], names[start + b]) for a, b in _forest(found)]
        return pa.table({"a": pa.array([a for a, _ in edges], pa.binary()), "b": pa.array([b for _, b in edges], pa.binary())})
    return link


def _candidates(sets: DataFrame) -> DataFrame:
    """``node``, ``root`` of the sets that share a band with others, directly
    or through others. Each band links its sets to one of them only."""
    keys = sets.select("node", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    return connected_components(keys.join(hubs, "key").select("node", "hub"))


def _blocks(members: DataFrame) -> DataFrame:
    """Deal groups out to tasks: small groups many to a task, a large group
    as pairs of its blocks, so that any two of its sets meet."""
    sizes = members.groupBy("root").agg(F.sum("n_shingles").alias("windows"), F.count("*").alias("sets"))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    parts = F.ceil(F.greatest(F.col("windows") / BLOCK_WINDOWS, F.col("sets") / BLOCK_SETS))
    return (members.join(sizes.select("root", parts.cast("int").alias("parts")), "root")
            .withColumn("part", F.pmod(F.xxhash64("set_id"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("source", "set_id", "root", "parts", F.least("part", "other").alias("low"),
                    F.greatest("part", "other").alias("high"),
                    F.when(F.col("parts") > 1, F.col("root"))
                    .otherwise(F.pmod(F.xxhash64("root"), F.lit(total // BLOCK_WINDOWS + 1))).alias("task")))


def _place() -> Column:
    """Order of documents, those without an id last."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word windows (A-Z lower-cased)
    have a Jaccard similarity of at least ``percent`` / 100, directly or
    through others.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    document: ``doc_id``, ``text_key`` (tells texts under one id apart),
    ``n_shingles``, ``component_id``, the smallest id of its group, and ``kept``:
    whether it is the group's first text by id and key, null ids last. A text
    with fewer words than a window is one window. Empty and null texts have no
    window, are linked with nothing and kept. Null ids are allowed; a group of null
    ids only has a null ``component_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), tables.text_key(F.col("text")).alias("text_key"), "text")
    sketches = texts.mapInArrow(_sketcher(size), SKETCH_SCHEMA).checkpoint()
    sets = (sketches.where("n_shingles > 0").groupBy("set_id")
            .agg(F.min(_place()).alias("source"),
                 F.first("node").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    members = sets.drop("bands").join(_candidates(sets), "node").checkpoint()
    work = _blocks(members)
    links = (texts.join(work, texts.doc_id.eqNullSafe(work.source.doc_id) & (texts.text_key == work.source.text_key))
             .select("task", "parts", "low", "high", "root", "set_id", "text")
             .groupBy("task", "parts", "low", "high").applyInArrow(_linker(size, percent), "a binary, b binary"))
    found = connected_components(links).toDF("set_id", "group")
    grouped = (sets.select("set_id", "source").join(found, "set_id", "left")
               .withColumn("group", F.coalesce("group", "set_id")))
    lowest = grouped.groupBy("group").agg(F.min("source").alias("first"))
    alone = F.col("n_shingles") == 0
    return (sketches.join(grouped.join(lowest, "group").select("set_id", "first"), "set_id", "left")
            .select("doc_id", "text_key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
                    (alone | _place().eqNullSafe(F.col("first"))).alias("kept")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents nearly repeat another one? Three-word windows, 85 %;
    the document with the smallest id of a group is kept."""
    found = near_duplicates(tables.read(spark, base_dir, "documents"), size=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one
    with the smallest id. Rows repeated with id and text stay once."""
    kept = near_duplicates(docs, size, percent).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), tables.text_key(F.col("text")).alias("key"))
    return rows.join(kept, rows.id.eqNullSafe(kept["_id"]) & (rows.key == kept["_key"])).dropDuplicates(["_id", "_key"]).select("row.*")
