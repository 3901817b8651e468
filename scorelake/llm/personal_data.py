"""Personal data: patterns first, then the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern. How
strongly a word of the same text reveals such a value is estimated from the
corpus: the pointwise mutual information of word and value, against the
information the value itself carries. A word that exceeds the disclosure threshold
is marked wherever a text with the value has it. Sanitising replaces values by their kind and removes those words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import tables
from scorelake.workspace import ensure_checkpoint_dir

# Possessive quantifiers keep matching linear: a run of characters is read once,
# and a match may only begin where a run or the text after a match begins.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

# Least distinct texts that show a word with a value.
SUPPORT = 3
SPAN = "struct<kind:string,start:bigint,end:bigint,value:string>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=.)", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) < 3) | (F.length(part(p)) == 3) & (part(p) <= "255"))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def spans(text: Column, pattern: str, kind: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Matches of ``pattern`` with their places in code points, end exclusive;
    with ``wanted``, only those whose value it accepts.

    The text between matches, which a split gives, and the matches themselves
    add up to the places."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        longer = F.concat(done["found"], F.array(span))
        return F.struct(end.alias("at"), (F.when(wanted(pair["value"]), longer).otherwise(done["found"]) if wanted else longer).alias("found"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pairs, start, step, lambda done: done["found"])).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def _patterns(text: Column) -> Column:
    def found(kind: str, pattern: str) -> Column:
        return F.filter(spans(text, pattern, kind), lambda s: _valid(kind, s["value"]))

    return F.concat(*[found(kind, pattern) for kind, pattern in PATTERNS.items()])


def revealing_terms(texts: DataFrame, found: DataFrame, threshold: float, support: int = SUPPORT) -> DataFrame:
    """``value`` and ``terms``, the lower-case words that carry at least
    ``threshold`` of the value's information and stand with it in ``support``
    texts or more. All counts are of distinct texts.

    ``texts`` has each ``text_key`` once, with its ``text``; ``found`` has
    ``text_key`` and ``spans``."""
    n = found.select("text_key").distinct().count()
    held = found.select("text_key", F.explode(F.transform("spans", lambda s: s["value"])).alias("value")).distinct()
    # A value that every text has carries no information.
    values = held.groupBy("value").agg(F.count("*").alias("n_value")).where((F.col("n_value") >= support) & (F.col("n_value") < n))
    holders = held.join(values, "value").groupBy("text_key").agg(F.collect_list(F.struct("value", "n_value")).alias("values")).checkpoint()
    words = F.explode(F.array_distinct(F.split(F.lower("text"), SPACE))).alias("term")
    counts = texts.select(words).where("term <> ''").groupBy("term").agg(F.count("*").alias("n_term")).where(F.col("n_term") >= support)
    information = lambda n_value: F.log2(n / n_value)
    reveals = lambda n_both, n_value: F.log2(n * n_both / (n_value * F.col("n_term"))) >= threshold * information(n_value) - 1e-9
    # A word can't reveal a value if it wouldn't in the best case, when it stands in as many texts with it as there can be.
    able = F.filter("values", lambda v: reveals(F.least(v["n_value"], F.col("n_term")), v["n_value"]))
    together = (texts.join(holders, "text_key").select("values", words).join(counts, "term")
                .select("term", "n_term", F.explode(able).alias("v")).groupBy("v.value", "v.n_value", "term", "n_term").agg(F.count("*").alias("n_both")))
    return (together.where((F.col("n_both") >= support) & reveals(F.col("n_both"), F.col("n_value")))
            .groupBy("value").agg(F.collect_list("term").alias("terms")))


def find_personal_data(docs: DataFrame, threshold: float = 0.8, support: int = SUPPORT) -> DataFrame:
    """A row per row of ``docs`` (``doc_id``, ``text``; other columns are
    ignored): ``doc_id``, ``text_key``, ``spans`` by pattern and ``terms``, all
    places of words that reveal one of the values and overlap none. Both are
    arrays of kind, start, end and value. Null and empty texts have none.

    A word must stand with a value in ``support`` distinct texts. With 1, words are
    also taken from values that a single text has: nearly all its rare words."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", tables.text_key(F.col("text")).alias("text_key"))
    found = docs.select("doc_id", "text_key", _patterns(F.coalesce("text", F.lit(""))).alias("spans")).checkpoint()
    # All steps on texts deal them out by their key, so they are shuffled once.
    texts = docs.where("text is not null").select("text_key", "text").dropDuplicates(["text_key"])
    held = (found.where(F.size("spans") > 0).dropDuplicates(["text_key"])
            .select("text_key", "spans", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("value")))
    revealing = (held.join(revealing_terms(texts, found, threshold, support), "value").groupBy("text_key")
                 .agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("revealing"), F.first("spans").alias("spans")))
    places = spans(F.col("text"), WORD, "term", lambda word: F.array_contains("revealing", F.lower(word)))
    apart = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (t["start"] < s["end"]) & (s["start"] < t["end"])))
    terms = (texts.join(revealing, "text_key").withColumn("terms", places)
             .select("text_key", F.transform(apart, lambda t: t.withField("value", F.lower(t["value"]))).alias("terms")))
    return (found.join(terms, "text_key", "left")
            .select("doc_id", "text_key", "spans", F.coalesce("terms", F.array().cast(f"array<{SPAN}>")).alias("terms")))


def sanitise(text: Column, found: Column, terms: Column) -> Column:
    """``text`` with values replaced by their kind, as ``<email>``, and revealing
    words removed. Where spans overlap, the first one counts."""
    ordered = F.array_sort(F.transform(F.concat(found, terms), lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        kept = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        put = F.when(s["kind"] == "term", F.lit("")).otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
        return F.when(s["start"] < done["at"], done).otherwise(F.struct(s["end"].alias("at"), F.concat(done["out"], kept, put).alias("out")))

    return F.aggregate(ordered, start, step, lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))


def _written(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where does each document hold personal data, and which words reveal it?"""
    found = find_personal_data(tables.read(spark, base_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("spans")), 256).alias("base_sha256"),
                        _written(F.concat("spans", "terms")).alias("spans"))
