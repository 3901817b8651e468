"""Repeated lines against plain Python. All lines are made up."""

import random

from scorelake.llm import line_dedup, near_duplicates


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j + 1] + 1, new[j] + 1, row[j] + (x != y)))
        row = new
    return row[-1]


def changed(rng, text, count):
    letters = list(text)
    for _ in range(count):
        at, how = rng.randrange(len(letters)), rng.random()
        letters[at:at + (how > 0.3)] = [] if how > 0.65 else ["z"]
    return "".join(letters)


def test_similar_lines_equal_all_pairs(spark):
    rng = random.Random(1)
    lines = ["".join(rng.choice("abcdéf ") for _ in range(rng.randint(20, 30))) for _ in range(40)]
    lines += [changed(rng, line, rng.randint(1, 2)) for line in lines]
    found = line_dedup.similar_lines(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string"))
    expected = {(a, b) for a in range(80) for b in range(80) if lines[a] != lines[b] and edits(lines[a], lines[b]) == 1}
    assert {(row.a, row.b) for row in found.collect() if lines[row.a] != lines[row.b]} == expected


def test_repeated_lines_go(spark):
    notice = "All rights are reserved by page 1."
    own = ["This is the first long text, with enough words of its own to count.", "The second text is just as long and says other things.",
           "And a third one, which is not like the others in any way at all."]
    texts = [f"{own[0]}\n{notice}\n{own[0]}", f"{own[1]}\n{notice}", f"{notice[:-2]}2.\n{own[2]}\nshort\nshort", f"{own[1]}\n{notice}", None, ""]
    docs = spark.createDataFrame([(k, text, 0) for k, text in enumerate(texts)], "doc_id bigint, text string, line_id int")
    found = {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {0: f"{own[0]}\n{notice}", 1: own[1], 2: f"{own[2]}\nshort\nshort", 3: "", 4: None, 5: ""}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_only_near_duplicates_keep_the_lines_of_their_original(spark):
    line = lambda name, count: " ".join(f"{name}{k}" for k in range(count))
    texts = [f"{line('a', 60)}\n{line('b', 60)}", f"{line('a', 60)}\n{line('c', 50)}", f"{line('a', 60)}\n{line('b', 60)}\n{line('d', 9)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(docs, keep_copies=(5, 80)).collect()}
    assert found == {0: texts[0], 1: line("c", 50), 2: texts[2]}
    assert [row.text for row in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == [texts[0], line("c", 50), line("d", 9)]


def test_a_line_goes_only_for_one_that_stays(spark):
    lines = ["a line of words that ends in aaaa", "a line of words that ends in aaab", "a line of words that ends in aabb", "a line of words that ends in abbb"]
    docs = spark.createDataFrame([(k, line, k, -k) for k, line in enumerate(lines)], "doc_id bigint, text string, _id int, _key int")
    found = sorted(tuple(row) for row in line_dedup.drop_repeated_lines(docs).collect())
    assert found == [(0, lines[0], 0, 0, 0), (1, "", 1, -1, 1), (2, lines[2], 2, -2, 0), (3, lines[3], 3, -3, 0)]
    kept = sorted(tuple(row) for row in near_duplicates.drop_near_duplicates(docs).collect())
    assert kept == [(k, line, k, -k) for k, line in enumerate(lines)]
