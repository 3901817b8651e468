"""Lines that repeat across documents, equal or one edit apart.

A line is cut into one segment more than edits are allowed, so two: if two lines
are one edit apart, one segment is the same in both. Each line is indexed by its
segments as cut for its own length, and probes the index as a line one character
shorter would be cut. Only lines that share a segment with others go on; their
differing segment is cut again, which leaves short pieces to compare with a
banded bit-parallel edit distance. All steps are DataFrame expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import tables
from scorelake.workspace import ensure_checkpoint_dir

MIN_CHARS = 20
# Pieces that the lines sharing a segment are cut into.
PIECES = 16
# Share of its text that a copy of a whole document has from that document.
COPY_SHARE = 0.5


def edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Edits between two strings whose lengths differ by ``limit`` at most;
    right up to ``limit``, above it only known to be above.

    A band of 2 * limit + 1 cells moves down the table of distances by one row a
    column. Its steps up and down are bits of a number, so one addition carries
    a match along the whole band."""
    width = 2 * limit + 1
    full, top = (1 << width) - 1, 1 << (width - 1)
    end = F.lit("~" * (limit + 1))
    left, right = F.concat(left, end), F.concat(right, end)
    inverse = lambda bits: F.lit(full) - bits
    either = lambda a, b: a.bitwiseOR(b)
    both = lambda a, b: a.bitwiseAND(b)

    def column(done: Column, at: Column) -> Column:
        sign = F.substring(right, at + 1, 1)
        equal = [F.when((at + k >= limit) & (F.substring(left, F.greatest(at + (k - limit + 1), F.lit(1)), 1) == sign), 1 << k).otherwise(0)
                 for k in range(width)]
        return F.struct(done["up"].alias("up"), done["down"].alias("down"), done["edits"].alias("edits"), done["edge"].alias("edge"),
                        sum(equal[1:], equal[0]).alias("equal"), (at < F.length(left) - limit).alias("inside"))

    def carried(s: Column) -> Column:
        total = both(s["equal"], s["up"]) + s["up"]
        return both(either(either(total.bitwiseXOR(s["up"]), s["equal"]), s["down"]), F.lit(full))

    def step(done: Column, at: Column) -> Column:
        def advance(s: Column) -> Column:
            same = s["same"]
            rise, fall = both(either(s["down"], inverse(either(same, s["up"]))), F.lit(full)), both(same, s["up"])
            lower = F.shiftright(same, 1)
            change = F.when(s["inside"], F.when(both(same, F.lit(top)) == 0, 1).otherwise(0)).otherwise(
                F.when(both(rise, s["edge"]) != 0, 1).otherwise(0) - F.when(both(fall, s["edge"]) != 0, 1).otherwise(0))
            return F.struct(either(fall, inverse(either(lower, rise))).alias("up"), both(lower, rise).alias("down"),
                            (s["edits"] + change).alias("edits"), F.when(s["inside"], s["edge"]).otherwise(F.shiftright(s["edge"], 1)).alias("edge"))

        # One-element arrays name a value that several expressions use.
        read = F.transform(F.array(column(done, at)), lambda s: s.withField("same", carried(s)))
        return F.transform(read, advance)[0]

    start = F.struct(F.lit((full << limit) & full).alias("up"), F.lit(0).alias("down"), F.lit(limit).alias("edits"), F.lit(top >> 1).alias("edge"))
    return F.aggregate(F.sequence(F.lit(0), F.length(right) - 1), start, step, lambda done: done["edits"])


def _cut(line: Column, shorter: Column | int, k: Column | int, parts: int) -> tuple[Column, Column]:
    """Segment ``k`` of ``parts`` of a line, and a key of all that lies outside
    it. With ``shorter`` 1, the line is cut as one of a character less would be,
    and the segment is longer by that character."""
    size = F.length(line) - shorter
    before, after = F.floor(size * k / parts).cast("int"), (size - F.floor(size * (k + 1) / parts)).cast("int")
    return (F.substring(line, before + 1, F.length(line) - before - after),
            F.xxhash64(size, F.lit(k), F.left(line, before), F.right(line, after)))


def _one_edit(left: Column, right: Column) -> Column:
    """Whether two strings are one edit apart at most. One edit leaves the first
    or the last half alone, which is checked first; null if neither is equal."""
    half = F.floor(F.least(F.length(left), F.length(right)) / 2).cast("int")
    alike = (F.left(left, half) == F.left(right, half)) | (F.right(left, half) == F.right(right, half))
    return F.when(alike, edit_distance(left, right, 1) <= 1)


def similar_lines(lines: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ids of lines that are one edit apart, both ways.
    ``lines`` has ``line_id`` and ``line`` and may repeat lines."""
    keys = lines.select("line_id", F.explode(F.array(*[_cut(F.col("line"), shorter, k, 2)[1] for shorter in (0, 1) for k in (0, 1)])).alias("key"))
    shared = keys.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high")).where("low <> high").select("key")
    likely = keys.join(shared, "key", "left_semi").select("line_id").distinct()
    texts = lines.join(likely, "line_id", "left_semi").groupBy("line_id").agg(F.first("line").alias("line")).checkpoint()
    places = texts.withColumn("shorter", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))))
    piece, key = _cut(F.col("line"), F.col("shorter"), F.col("k"), PIECES)
    pieces = places.select("line_id", key.alias("key"), (F.col("shorter") == 0).alias("own"), piece.alias("piece"))
    owners = pieces.where("own").select("key", F.col("line_id").alias("a"), F.col("piece").alias("piece_a"))
    others = pieces.select("key", "own", F.col("line_id").alias("b"), F.col("piece").alias("piece_b"))
    other = F.when(F.col("own"), F.col("a") < F.col("b")).otherwise(F.col("a") != F.col("b"))
    near = (owners.join(others, "key").where(F.when(other, _one_edit(F.col("piece_a"), F.col("piece_b"))))
            .select("a", "b").distinct().checkpoint())
    return near.union(near.select("b", "a")).distinct()


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Where documents repeat a line: ``_id`` and ``_key`` of the document,
    ``_inner``: places of lines that an earlier line of it repeats, ``_copied``:
    first places of lines that an earlier document has, with lengths and the
    first document that has them, ``_owner``: the one that has most of them."""
    found = docs.select("doc_id", tables.text_key(F.col("text")).alias("text_key"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    found = found.where(F.length("line") >= min_chars).withColumn("line_id", F.xxhash64("line"))
    places = found.select("line_id", F.struct("doc_id", "text_key", "at").alias("place"), F.length("line").alias("length"))
    first = places.groupBy("line_id").agg(F.min("place").alias("place"), F.count("*").alias("n"))
    links = similar_lines(found.select("line_id", "line"))
    near = links.join(first.select(F.col("line_id").alias("b"), F.col("place").alias("near")), "b").checkpoint()
    # A line goes only for the sake of one that stays: one without an earlier line like it.
    going = (near.groupBy(F.col("a").alias("line_id")).agg(F.min("near").alias("near")).join(first, "line_id").where("near < place")
             .select(F.col("line_id").alias("b")))
    through = near.join(going, "b", "left_anti").groupBy(F.col("a").alias("line_id")).agg(F.min("near").alias("other"))
    lead = (first.join(through, "line_id", "left").where("n > 1 or other is not null")
            .select("line_id", F.least("place", F.coalesce("other", "place")).alias("lead")))
    repeats = places.join(lead, "line_id").where(~F.col("place").eqNullSafe(F.col("lead")))
    owner = F.struct("lead.doc_id", "lead.text_key")
    inside = owner.eqNullSafe(F.struct("place.doc_id", "place.text_key"))
    by_line = (repeats.groupBy("place.doc_id", "place.text_key", "line_id")
               .agg(F.array_sort(F.collect_set("place.at")).alias("at"), F.first("length").alias("length"), F.first(inside).alias("inside"),
                    F.first(owner).alias("owner")))
    later = F.when(F.col("inside"), F.col("at")).otherwise(F.slice("at", 2, F.size("at")))
    return by_line.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.flatten(F.collect_list(later)).alias("_inner"),
        F.collect_list(F.when(~F.col("inside"), F.struct(F.col("at")[0].alias("at"), "length", "owner"))).alias("_copied"),
        F.mode(F.when(~F.col("inside"), F.col("owner")), True).alias("_owner"))


def _places(lines: Column) -> Column:
    return F.transform(lines, lambda line: line["at"])


def _without(text: Column, places: Column) -> Column:
    kept = F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains(places, at))
    return F.when(F.size(places) > 0, F.array_join(kept, "\n")).otherwise(text)


def _windows(text: Column, size: int) -> Column:
    """Distinct windows of ``size`` words, hashed, with A-Z lower-cased."""
    words = F.filter(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), r"[\x20\x09-\x0D]+"), lambda word: word != "")
    last = lambda found: F.greatest(F.size(found) - size + 1, F.lit(1))
    return F.array_distinct(F.transform(F.array(words), lambda found: F.transform(
        F.sequence(F.lit(1), last(found)), lambda at: F.xxhash64(F.slice(found, at, size))))[0])


def _same(docs: DataFrame, found: DataFrame) -> Column:
    return docs.doc_id.eqNullSafe(found["_id"]) & (tables.text_key(docs.text) == found["_key"])


def whole_copies(docs: DataFrame, found: DataFrame, size: int, percent: int) -> DataFrame:
    """``_id`` and ``_key`` of documents that nearly equal their ``_owner``, both
    without the lines that others had before. ``found`` is of ``repeated_lines``."""
    owned = F.filter("_copied", lambda line: line["owner"] == F.col("_owner"))
    length = F.aggregate(owned, F.lit(0), lambda total, line: total + line["length"])
    others = F.filter("_copied", lambda line: line["owner"] != F.col("_owner"))
    copies = (docs.join(found, _same(docs, found)).where(F.col("_owner").isNotNull() & (length >= COPY_SHARE * F.length("text")))
              .select("_id", "_key", "_owner", _windows(_without(F.col("text"), F.concat("_inner", _places(others))), size).alias("_copy"))
              .dropDuplicates(["_id", "_key"]).checkpoint())
    owners = (copies.select("_owner").distinct()
              .join(copies.select(F.struct(F.col("_id").alias("doc_id"), F.col("_key").alias("text_key")).alias("_owner")), "_owner", "left_anti")
              .select("_owner", F.col("_owner.doc_id").alias("_id"), F.col("_owner.text_key").alias("_key")))
    lost = found.select(F.struct(F.col("_id").alias("doc_id"), F.col("_key").alias("text_key")).alias("_owner"),
                        F.concat("_inner", _places(F.col("_copied"))).alias("_lost"))
    originals = (docs.join(owners, _same(docs, owners)).select("_owner", "text").dropDuplicates(["_owner"]).join(lost, "_owner", "left")
                 .select("_owner", _windows(_without(F.col("text"), F.col("_lost")), size).alias("_original")))
    shared = F.size(F.array_intersect("_copy", "_original"))
    return (copies.join(originals, "_owner").where(100 * shared >= percent * (F.size("_copy") + F.size("_original") - shared))
            .select("_id", "_key", F.lit(True).alias("_whole")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, keep_copies: tuple[int, int] | None = None) -> DataFrame:
    """``docs`` with each line that an earlier line repeats taken out of ``text``.

    A line repeats another one if they are equal or one edit apart. Earlier means a
    smaller ``doc_id`` (null first), or a smaller place in one text. No line goes
    without one like it that stays. Lines under ``min_chars`` characters stay. Adds ``n_repeated_lines``. Null and
    empty texts stay as they are; rows that repeat id and text are treated alike.

    A later search for near duplicates can't recognise a copy that has lost its
    lines. With ``keep_copies``, the window size and least similarity (percent)
    of that search, a copy that it will find keeps the lines of its original.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows, docs = docs.select(F.struct("*").alias("row"), "doc_id", "text"), docs.select("doc_id", "text")
    found = repeated_lines(docs, min_chars)
    dropped = F.concat("_inner", _places(F.col("_copied")))
    if keep_copies:
        found = found.checkpoint()
        whole = whole_copies(docs, found, *keep_copies).withColumnsRenamed({"_id": "_copy_id", "_key": "_copy_key"})
        others = F.filter("_copied", lambda line: line["owner"] != F.col("_owner"))
        found = found.join(whole, found["_id"].eqNullSafe(whole["_copy_id"]) & (found["_key"] == whole["_copy_key"]), "left")
        dropped = F.when(F.col("_whole"), F.concat("_inner", _places(others))).otherwise(dropped)
    found = found.select("_id", "_key", dropped.alias("_dropped"))
    text = _without(F.col("text"), F.col("_dropped"))
    return (rows.join(found, _same(rows, found), "left")
            .select(F.col("row").withField("text", text).alias("row"), F.greatest(F.coalesce(F.size("_dropped"), F.lit(0)), F.lit(0)).cast("bigint").alias("count"))
            .select("row.*", F.col("count").alias("n_repeated_lines")))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without lines that others have already?"""
    docs = tables.read(spark, base_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_repeated_lines", "text")
