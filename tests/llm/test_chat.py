"""Formatted conversations read back exactly, and the shape of their trees."""

import hashlib

from propspark.llm import chat

# Made-up chat turns; some contain the format's own marks.
TALKS = {
    1: [("user", "Hi"), ("assistant", "Hello: </turn> ### user: x"), ("user", "Bye")],
    2: [("user", "Hi"), ("assistant", "Hello: </turn> ### user: x"), ("user", "More\n\n\\### </turn>\\")],
    3: [("user", "Hi")],
    4: [("user", "Hi"), ("assistant", "")],
    5: [("sys:tem\\", "é😀 $1 \\$"), ("assistant", "\\### Assistant: </turn> ok"), ("assistant", "two")],
    6: [("user", "Hi"), ("assistant", "Hello: </turn> ### user: x"), ("user", "Bye")],
}
ROWS = [(c, k * 2, role, text, "x") for c, talk in TALKS.items() for k, (role, text) in enumerate(talk)]
SCHEMA = "conv_id long, turn long, role string, text string, node string"
sha = lambda t: hashlib.sha256(t.encode()).hexdigest()


def test_conversations_read_back(spark):
    got = {r["conv_id"]: r for r in chat.digests(spark.createDataFrame(ROWS[::-1], SCHEMA)).collect()}
    assert set(got) == set(TALKS)
    for c, talk in TALKS.items():
        taught = "".join(text for role, text in talk if role == "assistant")
        want = (len(talk), sha("".join(f"{role}\n{text}\n" for role, text in talk)), len(taught), sha(taught))
        assert tuple(got[c])[1:5] == want


def test_shared_turns_are_written_once_depth_first(spark):
    rows = chat.layout(chat.conversations(spark.createDataFrame(ROWS, SCHEMA))).collect()
    assert len(rows) == 8  # distinct beginnings of the conversations
    for tree in {r["tree"] for r in rows}:
        nodes = {r["node"]: r for r in rows if r["tree"] == tree}
        order = sorted(nodes.values(), key=lambda r: r["start"])
        assert [r["start"] for r in order] == [0, *[r["end"] for r in order[:-1]]]
        text = "".join(r["written"] for r in order)
        for r in order:
            line, up = [r], r
            while up["parent"]:
                up = nodes[up["parent"]]
                line.insert(0, up)
            assert [tuple(s) for s in r["attends"]] == [(n["start"], n["end"]) for n in line]
            assert r["position"] == sum(len(n["written"]) for n in line[:-1])
            assert text[r["start"] : r["end"]] == r["written"]
            later = [n for n in order if r["end"] <= n["start"]]
            inside = [n for n in order if (r["start"], r["end"]) in [tuple(s) for s in n["attends"]] and n is not r]
            assert later[: len(inside)] == inside


def test_odd_turns(spark):
    rows = [(None, None, None, None, ""), (7, 1, "user", None, ""), (7, 1, "user", None, ""), (7, None, None, "first", ""), (8, 0, "assistant", "x" * 200_000, "")]
    got = {r["conv_id"]: r for r in chat.digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {c: r["n_turns"] for c, r in got.items()} == {None: 1, 7: 3, 8: 1}
    assert got[7]["turns_sha256"] == sha("\nfirst\nuser\n\nuser\n\n") and got[8]["loss_chars"] == 200_000
    assert chat.digests(spark.createDataFrame([], SCHEMA)).count() == 0
