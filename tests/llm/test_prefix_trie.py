"""The conversation trie against a plain version on made-up chat turns."""

import random
from collections import defaultdict

from starmart.llm.prefix_trie import build_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node int"


def plain_trie(conversations):
    members, ends = defaultdict(list), {}
    for c, seq in sorted(conversations.items()):
        for d in range(len(seq) + 1):
            members[tuple(seq[:d])].append(c)
    sums = defaultdict(lambda: [0, 0, 0])
    for p in sorted(members, key=len, reverse=True):
        sums[p][1] += not sums[p][0]
        if p:
            sums[p][2] += (len(members[p]) - 1) * len(p[-1][1].encode())
            for i, add in enumerate((1, *sums[p][1:])):
                sums[p[:-1]][i] += add
    for c, seq in conversations.items():
        ends[c] = (members[tuple(seq)][0], len(seq))
    return {(m[0], len(p), members[p[:-1]][0] if p else None, len(m), *sums[p]) for p, m in members.items()}, ends


def check(spark, conversations, parts=9):
    rows = [(c, t, *turn, "x", 1) for c, seq in conversations.items() for t, turn in enumerate(seq)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        trie = build_trie(spark.createDataFrame(rows, SCHEMA), ids)
        nodes = [tuple(r) for r in trie.nodes.collect()]
        ends = {r["member"]: (r["conv_id"], r["depth"]) for r in trie.ends.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected_nodes, expected_ends = plain_trie(conversations)
    assert len(nodes) == len(expected_nodes) and set(nodes) == expected_nodes
    assert ends == expected_ends


def test_shared_openings_over_many_ranges(spark):
    rng = random.Random(2)
    turns = [("user", "hi"), ("assistant", "héllo"), ("user", ""), ("system", "hi"), ("", "日本")]
    conversations = {c: [rng.choice(turns[:2 + k % 4]) for k in range(rng.choice([0, 1, 2, 3, 5, 9, 17, 25]))] for c in range(400)}
    same = [("system", "be kind"), ("user", "go on")] + [("assistant", "yes")] * 9
    conversations |= {c: same for c in range(400, 700)} | {c: same + [("user", str(c))] for c in range(700, 750)}
    conversations[750] = [("user", str(k % 7)) for k in range(1000)]
    check(spark, conversations)


def test_one_conversation_without_turns(spark):
    check(spark, {5: []})


def test_no_conversations(spark):
    trie = build_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.collect() == trie.ends.collect() == []


def test_null_and_repeated_turns(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, None), (1, 1, "user", "b"), (2, None, "", ""), (2, 5, "user", "b"), (2, 6, "user", "b")]
    trie = build_trie(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    assert {tuple(r) for r in trie.nodes.collect()} == {
        (1, 0, None, 2, 1, 1, 2), (1, 1, 1, 2, 1, 1, 2), (1, 2, 1, 2, 1, 1, 2), (1, 3, 1, 2, 0, 1, 1)}
