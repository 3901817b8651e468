"""Operators on texts against plain Python. All texts here are made up."""

import collections
import os
import random
import re

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from scorelake.llm import decontamination, html_text, near_duplicates, personal_data, quality, sharding, subwords, token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "  ", "\n \n", "a  b ", " a", "x   y\n z  ", "▁a▁▁b", "é " * 70, "a" * 3000, "<s> </s> \x00 😀 漢字", "Word one.\nWord one.\n" * 20]


def rows(spark, texts):
    """Documents with odd texts, a null id, and a column named like a result."""
    data = [(None if k == 3 else k, text, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(data, "doc_id bigint, text string, text_key string")


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    return ODD + ["".join(rng.choice("ab  the\n▁é😀1") for _ in range(rng.randint(1, 90))) for _ in range(300)]


def test_pieces_equal_the_library_and_decode(texts, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    codec = subwords.Codec(token_counts.load_model(model_path))
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.tolist() == (library.encode(text) if text else [])
        if text and "▁" not in text:
            assert codec.decode(ids) == text


def test_token_counts_equal_the_library(spark, texts, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    found = token_counts.with_token_counts(rows(spark, texts), model_path).select("text", "n_tokens").collect()
    assert len(found) == len(texts)
    assert all(row.n_tokens == len(library.encode(row.text or "")) for row in found)
    assert token_counts.with_token_counts(rows(spark, []), model_path).count() == 0


def statistics(text):
    words = WORD.findall(text or "")
    windows = collections.Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
    repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for d in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_statistics_and_rules(spark, texts):
    docs = rows(spark, texts)
    labels = spark.createDataFrame([(0, 1), (5, 0), (9, None)], "doc_id bigint, quality int")
    found = quality.judge_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert collections.Counter(tuple(row)[1:6] for row in found) == collections.Counter(map(statistics, texts))
    assert all(row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words) for row in found)
    assert not any(row.kept and row.base_failed for row in found)


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return {"email": True, "ip": all(int(part) <= 255 for part in value.split(".") if kind == "ip"), "phone": 9 <= len(digits) <= 15,
            "card": 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0}[kind]


def test_personal_data_spans(spark, texts):
    # Made-up addresses and numbers.
    texts = texts + ["a@b.c_d@e.f x@y.z.. 1.2.3.4.5.6.7.8 999.1.1.1 +1 (017) 555-7713, 4111-1111 1111 1111", "é ü@x a@b.de +49 30 1234567 " + "9" * 9000]
    found = {row.text_key: row for row in personal_data.find_personal_data(rows(spark, texts)).collect()}
    keys = rows(spark, texts).select("text", personal_data.tables.text_key(F.col("text")).alias("k")).collect()
    for row in keys:
        expected = [(kind, m.start(), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, row.text or "") if valid(kind, m[0])]
        assert [(s.kind, s.start, s.end) for s in found[row.k].spans] == expected


def test_revealing_words_are_removed(spark):
    # Made-up person: "zorro" stands with the address only, "and" everywhere.
    texts = [f"text {k} zorro wrote {k * k} from me@zorro.org and {k} more" for k in range(5)] + ["this and that and more " * 9]
    docs = rows(spark, texts)
    found = personal_data.find_personal_data(docs)
    clean = found.join(docs.select("text", personal_data.tables.text_key(F.col("text")).alias("text_key")), "text_key")
    out = [row.t for row in clean.select(personal_data.sanitise(F.col("text"), F.col("spans"), F.col("terms")).alias("t")).collect()]
    assert sum("<email>" in text for text in out) == 5 and not any("zorro" in text for text in out)
    assert sum(" and " in text for text in out) == 6


def test_revealing_words_are_removed_far_from_the_value(spark):
    # Made-up person, named at the start of texts that end with the address.
    filler = "this and that and more of it goes on for a while and then some "
    texts = [f"Zorro wrote {filler * 3} number {k} me@example.org" for k in range(5)] + [f"number wrote {filler} {k}" for k in range(9)]
    docs = rows(spark, texts).select(F.explode(F.array_repeat(F.struct("*"), 20)).alias("row")).select("row.*")
    found = personal_data.find_personal_data(docs).where(F.size("spans") > 0).collect()
    assert len(found) == 100 and all([(t.start, t.end, t.value) for t in row.terms] == [(0, 5, "zorro")] for row in found)


def test_shards_are_even_and_whole(spark, texts):
    for data in (texts, texts[:5], []):
        mixed = sharding.shuffle_into_shards(rows(spark, data), 16, [F.col("text")], sharding.text_size(F.col("text")), bucket_bytes=2_000).collect()
        slots = collections.defaultdict(list)
        for row in mixed:
            slots[row.shard].append(row.slot)
        assert collections.Counter(row.row.text for row in mixed) == collections.Counter(data)
        assert all(sorted(own) == list(range(len(own))) for own in slots.values())
        sizes = [len(slots[k]) for k in range(16)]
        assert max(sizes) - min(sizes) <= 1


def test_shards_keep_their_order_when_shuffled_again(spark, texts):
    docs = rows(spark, texts).withColumn("shard", F.lit("own"))
    shuffled = lambda parts: {(row.shard, row.slot): row.row for row in sharding.shuffle_into_shards(
        docs.repartition(parts), 4, [F.col("doc_id"), F.col("text")], sharding.text_size(F.col("text")), bucket_bytes=2_000).collect()}
    assert shuffled(3) == shuffled(5)


def test_written_shards_hold_all_documents(spark, sf001):
    found = sharding.shuffled_shards(spark, sf001).collect()
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.crc32(F.col("text").cast("binary")).alias("c")).collect()
    assert sorted((row.doc_id, row.text_crc32) for row in found) == sorted(map(tuple, docs))
    assert len({(row.shard, row.slot) for row in found}) == len(docs)


def test_disguised_words_are_restored(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    restore = toxicity.Restorer(toxicity.letter_model(docs))
    for text in ("such an 1d10t", "an i d i o t here", "idiooooot", "i.d.i.o.t"):
        assert "idiot" in restore.words(text)
    # Made-up disguises.
    for text, word in (("what a m o r o n he is", "moron"), ("I m o r o n", "moron"), ("1d107", "idiot"), ("@$$", "ass"), ("iddioot", "idiot"), ("a$$", "ass")):
        assert word in restore.words(text), (text, restore.words(text))
    assert "letter" in restore.words("a letter") and restore.words("455 2019") == {"455", "2019"}
    assert restore.words(None) == set()


def test_toxicity_on_held_out_labels(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {row.doc_id: row.toxic for row in spark.read.parquet(f"{data}/labels.parquet").collect()}
    found = [(row.predicted, labels[row.doc_id]) for row in toxicity.document_toxicity(spark, data).collect() if row.held_out and row.doc_id in labels]
    right = sum(p and t for p, t in found)
    assert right >= 0.85 * sum(t for _, t in found) and right >= 0.9 * sum(p for p, _ in found)


def test_questions_with_other_values_are_found():
    # Made-up benchmark questions.
    asked = ["What is the cost of 5 apples if Anna pays 3 dollars for each apple and gets 2 free?", "short one here", None, "",
             "Bob has 7 cows and Bob sells 7 of them to the farmer near the old river."]
    index = decontamination.index_questions(list(range(5)), asked, 5)
    given = {"intro. What is the cost of 9 apples if Maria pays 4 dollars for each apple and gets 8 free? more": [0], "a short one here b": [1],
             "Tim has 9 cows and Tim sells 9 of them to the farmer near the old river.": [4],
             "Tim has 9 cows and Joe sells 4 of them to the farmer near the old river.": [], "What is the cost of apples": [], "": []}
    assert list(decontamination.find_questions(index, pa.array([*given, None]), 80)) == [*given.values(), []]


def test_one_of_several_variants_is_enough():
    # Made-up question, and documents with several variants of it.
    ask = "{0} has {1} apples. {0} buys {2} more apples. How many apples does {0} have now?".format
    index = decontamination.index_questions([0], [ask("Tom", 5, 3)], 5)
    names = ["Ann", "Bea", "Cleo", "Dora", "Eve", "Fay"]
    texts = [" ".join(ask(name, 10 + k, 20 + j) for k, name in enumerate(names[:n])) for n in range(1, 7) for j in range(6)]
    assert list(decontamination.find_questions(index, pa.array(texts), 80)) == [[0]] * len(texts)


def test_names_are_names_wherever_they_stand(spark):
    # Made-up questions and documents.
    asked = ["Tom has 5 apples. Tom buys 3 more apples. How many apples does Tom have now?", "Name the longest river in Asia"]
    texts = ["Ann has 6 apples. Ann buys 2 more apples. How many apples does Ann have now?", "Question 1) Name the longest river in Asia",
             "Quiz\nName the longest river in Asia", "they name it and say how many name the thing", None]
    benchmark = spark.createDataFrame(list(enumerate(asked)), "item_id bigint, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = decontamination.with_benchmark_items(docs, benchmark).orderBy("doc_id").collect()
    assert [row.benchmark_items for row in found] == [[0], [1], [1], [], []]
    assert decontamination.with_benchmark_items(docs.limit(0), benchmark).count() == 0


def test_short_questions_are_found_with_their_own_values_only():
    # Made-up questions.
    index = decontamination.index_questions([0, 1, 2], ["Paris", "42", "Who was Paris of Troy?"], 5)
    given = pa.array(["He went to Rome in 42", "Who was Paris of Troy?", "Who was Anna of Rome?"])
    assert list(decontamination.find_questions(index, given, 80)) == [[], [2], []]


def test_a_benchmark_in_blocks_gives_the_same(spark, monkeypatch):
    # Made-up questions and documents.
    asked = [f"Which of the {word} boxes did Tom open before he had {k} coins left?" for k, word in enumerate("red blue green small large old".split())]
    texts = [f"Intro. {asked[0]} {asked[4]} End.", asked[3].replace("Tom", "Ann"), "nothing of the kind", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(asked)), "item_id bigint, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    search = lambda: [row.benchmark_items for row in decontamination.with_benchmark_items(docs, benchmark).orderBy("doc_id").collect()]
    whole = search()
    assert whole == [[0, 4], [3], [], [], []]
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 150)
    assert search() == whole


@pytest.mark.parametrize("html, blocks", [  # made-up pages
    ("<head><title>t</title><p>Text in a head that never ends", ["Text in a head that never ends"]),
    ("<div><button>Share</div><p>Rest", ["Rest"]),
    ("<article><button>Share<p>one</p><button>Like<p>two</p></article>", ["one", "two"]),
    ("<button><div>Ok</div></button><p>after", ["after"]),
    ("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds</p>", ["so x=2 holds"]),
    ("<select><option>a<option>b</select>c</button>d", ["cd"]),
    ("<div><svg>" * 500 + "<p>x", ["x"]),
])
def test_unclosed_elements_hide_no_text(html, blocks):
    assert [text for _, text, _ in html_text.Page(html).blocks] == blocks


def test_main_text_of_built_pages(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    forest = html_text.fit_extractor(pages)
    read = lambda html: (page := html_text.Page(html)).text(forest.probability(page.features()))
    # Made-up page.
    page = ("<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><a href=/>Home</a></nav><article><h1>A title &amp; more</h1>"
            "<p>First  paragraph,\n with <b>bold</b> words and some length to it.<p>Second one, unclosed, which also goes on for a while.</article>"
            "<div class=comments><p>I disagree with this article.</p></div><footer>&copy; us</footer></body></html>")
    assert read(page) == ("A title & more\nFirst paragraph, with bold words and some length to it.\n"
                          "Second one, unclosed, which also goes on for a while.")
    assert read(None) == read("") == ""


def similar_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghij") + rng.choice("klmnop") for _ in range(60)) for _ in range(6)]
    texts = ["", None, " ", "one two", "One two"]
    for text in base:
        for _ in range(8):
            words = text.split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(60)] = "new"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    expected = similar_groups(texts, 3, 85)
    for sets in (1_000, 4):  # as one block, and as many
        monkeypatch.setattr(near_duplicates, "BLOCK_SETS", sets)
        found = {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(docs, 3, 85).collect()}
        assert [found[k] for k in range(len(texts))] == expected
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_stay(spark):
    texts = [(None, "one two three"), (None, "four five six"), (None, "One two three"), (7, "seven eight"), (7, "nine ten"), (7, "Nine ten"),
             (8, "four five six"), (None, ""), (7, " "), (7, "")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = collections.Counter((row.doc_id, row.text.lower()) for row in near_duplicates.drop_near_duplicates(docs).collect())
    assert found == collections.Counter([(None, "one two three"), (8, "four five six"), (7, "seven eight"), (7, "nine ten"), (None, ""), (7, " "), (7, "")])


def test_without_labels_nothing_is_toxic(spark):
    docs = rows(spark, ODD)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert {row.toxicity for row in toxicity.with_toxicity(docs, model).collect()} == {0.0}


def test_caches_forget_by_bytes():
    from scorelake.llm.caches import WordCache
    cache = WordCache(10_000)
    for k in range(200):
        cache.keep(f"{k:>1000}", k, 50)
        assert len(cache) < 10 and cache[f"{k:>1000}"] == k


def test_pieces_of_a_table_decode(spark, model_path):
    docs = rows(spark, ODD).repartition(2)
    found = subwords.with_piece_ids(docs, model_path, "ids", checked="same")
    decode = subwords.decoder(token_counts.load_model(model_path))
    # The sign that stands for a space comes back as one.
    for row in found.select("*", decode("ids").alias("back")).collect():
        assert row.text_key == "x" and row.same == (row.back == (row.text or ""))
        assert row.same or "▁" in row.text
    assert subwords.with_piece_ids(docs.limit(0), model_path).count() == 0
