"""Collocations against plain Python. All texts are made up."""

import collections
import random
import re

import numpy as np

from scorelake.llm import collocations


def expected(rows, least, covered, top):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda letter: letter.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        longer = collections.Counter()
        for phrase, n in found.items():
            if len(phrase) == 3 and n >= least:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], n)
        ranked = []
        for phrase, a in found.items():
            if len(phrase) > 1 and a >= least and not (longer[phrase] and 100 * longer[phrase] >= covered * a):
                score, cut = min((1000000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_python(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(["New ", "york  ", "é", "é ", "of\tthe ", "a", "A ", ". ", ",", "\n", "漢字 "]) for _ in range(rng.randint(0, 300))) for _ in range(60)]
    rows = [(rng.choice(["en", "en", None, ""]), text, 1) for text in [*texts, None, "", " . ", "word " * 5000, texts[0]]]
    docs = spark.createDataFrame(rows, "lang string, text string, n int").repartition(3)
    for options in ((10, 50, 2000), (2, 80, 7)):
        found = sorted(tuple(row) for row in collocations.collocations(docs, *options).collect())
        assert found == expected([row[:2] for row in rows], *options)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_runs_and_a_full_filter_change_nothing(spark, monkeypatch):
    docs = spark.createDataFrame([("en", "one two three four " * 40), ("en", "one two five")], "lang string, text string")
    whole = {tuple(row) for row in collocations.phrase_counts(docs, 2).collect()}
    monkeypatch.setattr(collocations, "_pair_filter", lambda pairs: np.full(1 << collocations.FILTER_BITS >> 3, 255, np.uint8))
    assert {tuple(row) for row in collocations.phrase_counts(docs, 2).collect()} == whole
    batches = docs.select("lang", "text").toArrow().to_batches()
    everything = type("Shared", (), {"value": np.full(1 << collocations.FILTER_BITS >> 3, 255, np.uint8)})
    monkeypatch.setattr(collocations, "RUN", 7)
    counts = collections.Counter()
    for batch in collocations._count_long(everything)(iter(batches)):
        for row in batch.to_pylist():
            counts[row["phrase"]] += row["n"]
    assert {(phrase, n) for _, phrase, n in whole if phrase and phrase.count(" ") == 2} == {(p, n) for p, n in counts.items() if n > 1}
