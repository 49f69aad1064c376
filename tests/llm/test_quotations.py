"""Quotes link messages and disappear. All messages here are invented for the test."""

from churnwise.llm.quotations import link_quotations, passages

SCHEMA = "conv_id long, turn long, role string, text string, thread string"  # a clashing column


def linked(spark, rows, **options):
    messages = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    return {(r.conv_id, r.turn): r for r in link_quotations(messages, **options).collect()}


def test_nested_levels():
    assert passages("Hi\nOn Monday A wrote:\n> one\n>> two\n> > three\nown") == [(0, "Hi"), (1, "one"), (2, "two\nthree"), (0, "own")]
    assert passages("") == [] and passages("> ") == []


def test_reply_order(spark):
    rows = [
        (1, 0, "user", "First message.\nWith two lines."),
        (1, 1, "user", "Another topic"),
        (1, 2, "assistant", "> first   MESSAGE.\n> With two lines.\nAn answer"),
        (1, 3, "user", "> An answer\n>> First message.\n>> With two lines.\nThanks"),
        (1, 4, "user", "> With two lines.\nOnly that line"),
        (1, 5, "user", "> never said\nHm"),
        (2, 0, "user", "> An answer\nElsewhere"),
        (2, None, "user", None),
        (None, 1, None, "> An answer"),
    ]
    got = linked(spark, rows)
    assert len(got) == len(rows)
    threads = {turn: (r.thread, r.depth, r.reply_to) for (conversation, turn), r in got.items() if conversation == 1}
    assert threads == {0: (0, 0, None), 1: (1, 0, None), 2: (0, 1, 0), 3: (0, 2, 2), 4: (0, 1, 0), 5: (5, 0, None)}
    assert got[1, 3].text == "Thanks" and got[2, 0].reply_to is None and not any(">" in r.text for r in got.values())


def test_long_chain_and_empty_table(spark):
    rows = [(7, k, "user", f"> message {k - 1}\nmessage {k}" if k else "message 0") for k in range(40)]
    for block_turns in (4, 100):
        got = linked(spark, rows, block_turns=block_turns)
        assert all((r.thread, r.depth) == (0, turn) for (_, turn), r in got.items())
    assert linked(spark, []) == {}


def test_threads_across_blocks(spark):
    """Each message answers an arbitrary earlier one, or nothing."""
    answers = {k: (k * k + 3) % k if k % 7 else None for k in range(1, 60)} | {0: None}
    rows = [(1, k, "user", f"message {k}" if up is None else f"> message {up}\nmessage {k}") for k, up in answers.items()]
    got = linked(spark, rows, block_turns=5)
    for turn, above in answers.items():
        thread, depth = turn, 0
        while answers[thread] is not None:
            thread, depth = answers[thread], depth + 1
        row = got[1, turn]
        assert (row.thread, row.depth, row.reply_to) == (thread, depth, above)
