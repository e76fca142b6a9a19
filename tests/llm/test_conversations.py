"""Conversation repair against all edits of small conversations, which are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from newsprism.llm.conversations import COLUMNS, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, present string, cost long"


def all_repairs(messages, goes, cut):
    """(cost, letters, repaired text) of every way to edit, with up to one insertion in each gap."""
    inserts = [("", 0, []), ("I", 5, ["user:"]), ("I", 5, ["assistant:"])]
    options = []
    for (role, text), gone, open_end in zip(messages, goes, cut):
        stays = 5 if open_end else 0
        each = [("D", 2, [])]
        if not gone:
            each += [("K", stays, [f"{role}:{text}"]), ("R", 1 + stays, [f"user:{text}"]), ("R", 1 + stays, [f"assistant:{text}"])]
        options += [inserts, each]
    for edits in itertools.product(*options, inserts):
        lines = [line for _, _, found in edits for line in found]
        if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)):
            yield sum(c for _, c, _ in edits), "".join(letter for letter, _, _ in edits), "\n".join(lines)


def expected(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1:]))
    faults, messages = [], [m[1:] for m in rows]
    for i, (role, text) in enumerate(messages):
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in messages[:i] else "" if end in ".!?" else "truncated")
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    cost, audit, text = min(all_repairs(messages, [f in ("blank", "duplicate") for f in faults], [f == "truncated" for f in faults]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_repairs_equal_the_best_of_all_edits(spark):
    rng = random.Random(3)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", "", None], ["Yes.", "No!", "Why?", "well", " \n", "", None, "Ünd."]
    made = {c: [(rng.choice([None, 0, 1, 2, 5]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.choice([1, 2, 3, 3, 4]))] for c in range(60)}
    made[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    rows = [(c, *m, "x", 1) for c, ms in made.items() for m in ms]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert found.columns == COLUMNS
    found = found.collect()
    assert len(found) == len(made)
    for row in found:
        assert tuple(row)[1:] == expected(made[row["conv_id"]]), made[row["conv_id"]]


def test_long_conversations_keep_their_cheapest_repair(spark):
    """Pairs are kept whole; a stray user's message is deleted, and of two the later one stays."""
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Message {i}.", "", 0) for i in range(1000)]
    rows += [(1, 501, "assistant", "Once more.", "", 0)] + [(2, i, "user", "Same." if i else "x. " * 100_000, "", 0) for i in range(300)]
    one, two = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id").collect()
    assert (one["cost"], one["audit"]) == (2, "K" * 501 + "D" + "K" * 499)
    assert (two["duplicate"], two["cost"], two["audit"]) == (298, 1 + 2 * 298, "KR" + "D" * 298)


def test_a_stray_message_is_repaired_alike_at_every_length(spark):
    """Of two assistant messages in a row the first goes, as its letters come first; the turns are made up."""
    rows = [(n, i, "user" if i % 2 == 0 else "assistant", f"Message {i}.", "", 0) for n in range(30, 67) for i in range(2 * n)]
    rows += [(n, 2 * n, "assistant", "Once more.", "", 0) for n in range(30, 67)]
    found = {r["conv_id"]: (r["cost"], r["audit"]) for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {n: (2, "K" * (2 * n - 1) + "DK") for n in range(30, 67)}


def test_empty_tables_and_conversations_without_messages(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_conversations(none).collect() == []
    gone = spark.createDataFrame([(4, 1, "user", "Hi.", False)], "conv_id long, turn long, role string, text string, there boolean")
    assert tuple(repair_conversations(gone, present="there").first()) == (4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
