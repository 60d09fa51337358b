import hashlib
from collections import defaultdict

import numpy as np
import pytest

from wordflow.llm.conversation_trie import DoubleArray, conversation_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for opening in members:
        if opening:
            children[opening[:-1]].add(opening)
    rows = set()
    for top in members:
        below = [o for o in members if o[: len(top)] == top]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].split()) for o in below if o)
        ends = sorted(c for c in members[top] if len(conversations[c]) == len(top))
        rows.add(
            (
                min(members[top]), len(top), min(members[top[:-1]]) if top else None, len(members[top]), len(children[top]),
                sum(not children[o] for o in below), saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return rows


# Chat turns made up for the test.
SYSTEM, HELLO = ("system", "be brief"), ("user", "hello you there")
CONVERSATIONS = {
    7: [SYSTEM, HELLO, ("assistant", "hi")],
    3: [SYSTEM, HELLO, ("assistant", "good day to you")],
    12: [SYSTEM, HELLO],
    5: [SYSTEM, HELLO],
    9: [HELLO, SYSTEM, HELLO, SYSTEM, HELLO],
    10: [HELLO, SYSTEM, HELLO, SYSTEM, ("", "")],
    2500: [],
    **{100 + i: [SYSTEM, ("user", f"question {i % 7}"), *[("user", "go on")] * (i % 5)] for i in range(40)},
}


@pytest.mark.parametrize("shard_turns", [100_000, 12, 1])
def test_openings_match_brute_force_however_the_tree_is_cut(spark, shard_turns):
    rows = [(c, i, *turn, "extra") for c, turns in CONVERSATIONS.items() for i, turn in enumerate(turns)]
    rows = [(c, None if i == 0 else i, role or None, text or None, extra) for c, i, role, text, extra in rows]
    found = conversation_trie(
        spark.createDataFrame(rows[::-1], TURNS), spark.createDataFrame([(c,) for c in CONVERSATIONS], "conv_id long"), shard_turns
    )
    assert found.columns == COLUMNS
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(CONVERSATIONS)


def test_no_conversations_and_rows_without_id(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
    assert conversation_trie(spark.createDataFrame([(None, 1, "user", "x", "")], TURNS)).collect() == []


def test_double_array_keeps_every_child_apart():
    rng = np.random.default_rng(5)
    trie, nodes, expected = DoubleArray(), np.array([0]), {}
    for width in (300, 40, 3, 1, 2):
        edges = sorted({(int(rng.choice(nodes)), int(turn)) for turn in rng.integers(0, 5000, width * 20)})
        parents, turns = map(np.array, zip(*edges))
        cells = trie.add(parents, turns)
        assert len(set(cells)) == len(cells) and cells.min() > 0
        expected |= dict(zip(edges, cells))
        nodes = cells
    parents, turns = map(np.array, zip(*expected))
    assert (trie.step(parents, turns) == list(expected.values())).all()
    assert (trie.step(parents, turns + 5001) == -1).all()
