"""The conversation trie against plain Python. All chat turns are made up."""

import collections
import hashlib
import random
import zlib

import pytest

from scorelake.llm import conversation_trie as trie


def expected(rows):
    turns = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {conv: [turn[2:] for turn in sorted(found)] for conv, found in turns.items()}
    members = collections.defaultdict(list)
    rebuilt = {}
    for conv in own:
        shared = zlib.crc32(str(conv).encode()) % 6
        rebuilt[conv] = tuple(own.get(conv - conv % 100, [])[:shared] + own[conv][shared:])
        for depth in range(len(rebuilt[conv]) + 1):
            members[rebuilt[conv][:depth]].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    ends = {node: ",".join(str(conv) for conv in sorted(found) if len(rebuilt[conv]) == len(node)) for node, found in members.items()}
    return sorted(((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), children[node], leaves[node], saved[node],
                    hashlib.sha256(ends[node].encode()).hexdigest()) for node, found in members.items()), key=str)


def made_up(count, rng):
    rows = []
    for conv in rng.sample(range(700), count):
        rows += [(conv, turn if rng.random() < 0.97 else None, rng.choice(["user", None]) if turn % 2 else "assistant", rng.choice(["hello", "é😀", "", None]))
                 for turn in range(rng.choice([1, 2, 3, 5, 9]))]
    rows += [(900, turn, "user", "same") for turn in range(60)] + [(70_000 + k, turn, "user", "same") for k in range(40) for turn in range(7)]
    return rows


@pytest.mark.parametrize("path_turns", [1024, 4])
def test_nodes_equal_plain_python(spark, monkeypatch, path_turns):
    # Short paths put several pieces of a conversation into one trie.
    monkeypatch.setattr(trie, "PATH_TURNS", path_turns)
    rows = made_up(200, random.Random(path_turns))
    turns = spark.createDataFrame([(*row, 1) for row in rows + [(None, 1, "user", "lost")]], "conv_id bigint, turn int, role string, text string, depth int")
    found = sorted((tuple(row) for row in trie.conversation_trie(turns.repartition(5)).collect()), key=str)
    assert found == expected(rows)
    assert trie.conversation_trie(turns.limit(0)).count() == 0


def test_long_lists_of_ids_are_hashed_in_parts(spark):
    ids = [5, 70_000, 200_000, 200_001]
    last = spark.createDataFrame([(1, 2, k) for k in ids] + [(1, 3, 9)], "high bigint, low bigint, conv_id bigint")
    found = {row.low: row.ends_sha256 for row in trie._ends(last).collect()}
    assert found == {2: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), 3: hashlib.sha256(b"9").hexdigest()}
