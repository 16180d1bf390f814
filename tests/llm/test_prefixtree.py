"""The tree of conversations against one built in plain Python; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from eventide.llm.prefixtree import SpillingQueue, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node int, top string"


def _expected(conversations):
    """Rows of the tree of ``{id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    totals = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(totals[c][0] for c in children[node]) or 1, own + sum(totals[c][1] for c in children[node]))

    def row(node):
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        return (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                *totals[node], hashlib.sha256(ends.encode()).hexdigest())
    return sorted(map(row, members), key=str)


def _conversations():
    pick = random.Random(6)
    found = {c: [(pick.choice(["user", "assistant"]), pick.choice(["hi", "", "ü", "why"])) for _ in range(pick.randint(0, 6))]
             for c in range(-3, 300)}
    return found | {c: [("user", "hello"), ("assistant", "same")] for c in range(70_000, 70_200, 3)} | {900: [("user", "x" * 9)] * 400}


@pytest.mark.parametrize(("shard", "waiting"), [(1000, 100_000), (20, 3), (1, 1)])
def test_tree_equals_one_built_from_whole_conversations(spark, shard, waiting):
    conversations = _conversations()
    rows = [(c, None if i == 0 else i, role or None, text or None, 1, "t") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, "t")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "id long")
    found = prefix_tree(table.repartition(3), silent=ids, shard=shard, most_waiting=waiting)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(conversations)


def test_turns_that_tie_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, 1, "a", "x"), (1, 1, "a", "x"), (2, 1, "b", "y"), (2, 1, "a", "x"), (3, 1, "a", "x"), (3, 1, "b", "y")],
                                  "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.depth): r.n_convs for r in prefix_tree(table).collect()}
    assert found[1, 0] == 3 and found[2, 2] == 2 and found[1, 2] == 1


def test_roles_and_texts_do_not_run_together(spark):
    table = spark.createDataFrame([(1, 1, "a", "bc"), (2, 1, "ab", "c")], "conv_id long, turn long, role string, text string")
    assert prefix_tree(table).count() == 3


def test_queue_gives_entries_in_order():
    queue, pick = SpillingQueue(most=5), random.Random(2)
    entries = [(pick.randint(0, 9), i) for i in range(100)]
    for entry in entries:
        queue.push(entry)
    assert [sorted(queue.take((k,))) for k in range(10)] == [sorted(e for e in entries if e[0] == k) for k in range(10)]


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
