"""Fingerprints of texts that stay close when texts change little.

Each pair of neighbouring words casts its weight, the number of times it occurs,
on 128 bits: for a bit that is set in the pair's hash, against one that isn't. A
fingerprint has the bits that won. Fingerprints within a few bits of each other
are found through tables keyed by some of their blocks: where few bits differ,
some blocks are equal.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.llm import tables
from scorelake.operators.joins import join_small
from scorelake.workspace import ensure_checkpoint_dir

BITS = 128
# Least ids in a block of neighbouring documents, and most blocks.
BLOCK_IDS = 256
BLOCKS = 65_536

# Two 32-bit counters in one number, and where half of all votes is made visible.
_ONES = (1 << 32) + 1
_TOP = 30


def _terms(text: Column) -> Column:
    """Words of a text: runs without ASCII white space."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\v\f\r", "     "), " "), lambda word: word != "")


def fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Columns ``keys``, ``high`` and ``low``: the fingerprint of ``text`` in two
    halves. Rows that agree in ``keys`` must have equal texts, and give one row.

    A text's last word also counts by itself. All texts without words, empty and
    null ones too, have one fingerprint. Each text has fewer than 2^30 words.
    """
    terms = rows.select(*keys, _terms(F.col("text")).alias("words")).select(*keys, "words", F.posexplode_outer("words").alias("at", "word"))
    after = F.get("words", F.col("at") + 1)
    hashed = terms.select(*keys, F.xxhash64("word", after).alias("high"), F.xxhash64(F.lit(1), "word", after).alias("low"))
    votes = hashed.groupBy(*keys).agg(F.count("*").alias("n"), *[
        F.sum(F.shiftrightunsigned(half, bit).bitwiseAND(F.lit(_ONES))).alias(f"{half}{bit}") for half in ("high", "low") for bit in range(32)])
    lift = (F.lit((1 << _TOP) - 1) - F.floor(F.col("n") / 2)) * F.lit(_ONES)
    won = {half: [F.shiftleft(F.shiftrightunsigned(F.col(f"{half}{bit}") + F.col("lift"), _TOP).bitwiseAND(F.lit(_ONES)), bit) for bit in range(32)]
           for half in ("high", "low")}
    return votes.withColumn("lift", lift).select(*keys, *[reduce(Column.bitwiseOR, bits).alias(half) for half, bits in won.items()])


def distance(one: tuple[Column, Column], other: tuple[Column, Column]) -> Column:
    """Number of bits in which two fingerprints, given in halves, differ."""
    return F.bit_count(one[0].bitwiseXOR(other[0])) + F.bit_count(one[1].bitwiseXOR(other[1]))


def near_fingerprints(queries: DataFrame, known: DataFrame, radius: int = 3, blocks: int | None = None) -> DataFrame:
    """All pairs of a fingerprint of ``queries`` and one of ``known`` (columns
    ``high``, ``low``) that differ in ``radius`` bits at most: ``query``, ``found``
    (structs of the halves) and ``distance``, each pair once.

    A fingerprint is cut into ``blocks`` (``radius`` + 1 by default; a power of two
    that is greater than ``radius``). At least ``blocks - radius`` of them are equal
    in such a pair, so there is a table for each choice of that many blocks.
    """
    blocks = blocks or 1 << radius.bit_length()
    if blocks <= radius or blocks & (blocks - 1) or not 2 <= blocks <= 64:
        raise ValueError(f"{blocks} blocks can't find fingerprints {radius} bits apart")
    width = BITS // blocks
    chosen = list(combinations(range(blocks), blocks - radius))

    def cut(side: str) -> Column:
        return F.array(*[F.shiftrightunsigned(f"{side}.{half}", at).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
                         for half in ("high", "low") for at in range(0, 64, width)])

    def keyed(prints: DataFrame, side: str) -> DataFrame:
        cuts = prints.select(F.struct("high", "low").alias(side)).distinct().withColumn(f"{side}_cuts", cut(side))
        keys = F.array(*[F.array(*[F.get(f"{side}_cuts", F.lit(k)) for k in choice]) for choice in chosen])
        return cuts.select(side, f"{side}_cuts", F.posexplode(keys).alias("table", "key"))

    pairs = keyed(queries, "query").join(keyed(known, "found"), ["table", "key"])
    apart = distance((F.col("query.high"), F.col("query.low")), (F.col("found.high"), F.col("found.low")))
    # A pair that meets in several tables counts in the first: that of its first equal blocks.
    equal = F.filter(F.transform(F.arrays_zip("query_cuts", "found_cuts"), lambda pair, k: F.when(pair["query_cuts"] == pair["found_cuts"], k)), F.isnotnull)
    first = F.array(*[F.array(*[F.lit(k) for k in choice]) for choice in chosen])
    return (pairs.withColumn("distance", apart).where(F.col("distance") <= radius)
            .where(F.slice(equal, 1, blocks - radius) == F.get(first, F.col("table"))).select("query", "found", "distance"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Each document beside the next one by descending ``doc_id``; after the last
    comes the first. Columns ``block``, ``slot`` (place in it), ``extra``,
    ``doc_id``, ``text``, ``next_text``.

    Null ids come last. Documents with one id, or none, are ordered by a hash of
    the text. Documents are dealt out in blocks of neighbouring ids. Each block also
    has the first document of the next one, marked ``extra``.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), tables.text_key(F.col("text")).alias("text_key"), F.coalesce("text", F.lit("")).alias("text")).withColumn("id", F.coalesce("doc_id", F.lit(0)))
    width = max(BLOCK_IDS, rows.count() // BLOCKS)
    nameless = F.lit(-(1 << 62)) - F.pmod("text_key", F.lit(BLOCKS))
    rows = rows.withColumn("block", F.coalesce(F.floor(F.col("doc_id") / width), nameless))
    order = [F.desc_nulls_last("doc_id"), F.asc("text_key")]
    firsts = rows.groupBy("block").agg(F.min(F.struct(F.bitwise_not("id").alias("id"), "text_key")).alias("first"))
    everything = Window.orderBy(F.desc("block"))
    before = F.coalesce(F.lag("block").over(everything), F.min("block").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    firsts = firsts.select("block", F.bitwise_not("first.id").alias("id"), F.col("first.text_key").alias("text_key"), before.alias("before"))
    extra = join_small(rows, firsts, ["block", "id", "text_key"]).select("doc_id", "text_key", "text", F.col("before").alias("block"), F.lit(True).alias("extra"))
    inside = Window.partitionBy("block").orderBy("extra", *order)
    return (rows.withColumn("extra", F.lit(False)).drop("id").unionByName(extra)
            .select("block", F.row_number().over(inside).alias("slot"), "extra", "doc_id", "text", F.lead("text").over(inside).alias("next_text")))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Compares each document with two others: its own text with the latter half of
    its characters taken from the start of the next document, and that document.

    Columns ``doc_id``, ``n_chars``, ``edited_sha256``, ``high`` and ``low``, and
    the structs ``edited`` and ``next`` of the other two fingerprints. Null texts
    are empty. Equal rows stay as many as they are.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.coalesce(F.substring("next_text", F.lit(1), half), F.lit("")))
    about = ["block", "slot", "extra", "doc_id", "n_chars", "edited_sha256"]
    both = (with_next_text(docs).withColumn("edited", edited)
            .withColumns({"n_chars": F.length("text").cast("bigint"), "edited_sha256": F.sha2(F.col("edited").cast("binary"), 256)})
            .select(*about, F.posexplode(F.array("text", "edited")).alias("version", "text")))
    found = fingerprints(both, [*about, "version"]).groupBy(*about).agg(*[
        F.max(F.when(F.col("version") == version, F.struct("high", "low"))).alias(name) for version, name in enumerate(("own", "edited"))])
    following = F.lead("own").over(Window.partitionBy("block").orderBy("slot"))
    return found.withColumn("next", following).where(~F.col("extra")).select("doc_id", "n_chars", "edited_sha256", "own.*", "edited", "next")


def _text_of(high: str, low: str) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in (high, low)]))


def document_fingerprints(spark: SparkSession, base_dir: str, radius: int = 3, step: int = 20) -> DataFrame:
    """How well do fingerprints tell edited texts from other ones? ``near_docs``
    is, for ids divisible by ``step``, the number of other documents whose
    fingerprint is ``radius`` bits away at most."""
    ensure_checkpoint_dir(spark)
    found = edited_fingerprints(tables.read(spark, base_dir, "documents")).checkpoint()
    queries = found.where(F.col("doc_id") % step == 0)
    copies = found.groupBy(F.struct("high", "low").alias("found")).agg(F.count("*").alias("copies"))
    near = (near_fingerprints(queries, found, radius).join(copies, "found").groupBy("query.high", "query.low")
            .agg((F.sum("copies") - 1).alias("near_docs")))
    own = (F.col("high"), F.col("low"))
    likeness = [(1 - distance(own, (F.col(f"{other}.high"), F.col(f"{other}.low"))) / BITS).alias(f"near_{other}") for other in ("edited", "next")]
    return (found.join(near, ["high", "low"], "left")
            .select("doc_id", "n_chars", "edited_sha256", _text_of("high", "low").alias("fingerprint"),
                    _text_of("edited.high", "edited.low").alias("edited_fingerprint"), *likeness,
                    F.when(F.col("doc_id") % step == 0, F.col("near_docs")).alias("near_docs")))
