"""Conversation repair: the cheapest edits that give a conversation the turns of a chat template.

A repaired conversation is empty, or an optional system message followed by pairs of a user and an
assistant message. Edits are edges of a graph whose nodes are the places where a conversation can
stand after each message: before everything, after the system message, after a user's turn, after
an assistant's turn. An edge weighs one big integer: its cost in the high digits and the edit's
letter in a low digit of its own, counted from the left, with zeros where no letter stands yet.
The least sum over a path is therefore the cheapest repair and, among equally cheap ones, the one
whose letters come first in ASCII order, without any other rule.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
#: What edits cost; a truncated message that stays costs extra. All must be positive but Keep.
DELETE, INSERT, KEEP, REROLE, STAYS_TRUNCATED = 2, 5, 0, 1, 5
LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}
#: Places, and where a system, user or assistant message leads from each.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
NAMES = {"u": "user", "a": "assistant"}
#: Messages whose letters share one integer; before the next ones, a path's letters give way to its
#: rank among the four paths, so that very long conversations take linear time.
SPAN = 64
DIGITS = 3 * SPAN + 2


class Repair:
    """Shortest paths to the four places, extended message by message.

    A path is (weight, letters written in this span, hash of the repaired text, earlier letters).
    Paths of one place that differ in their number of letters differ in their insertions. None of
    those lies on a cheapest repair: deleting the partner of an inserted turn, and a system
    message that is then alone, costs less.
    """

    def __init__(self):
        self.paths: list[tuple | None] = [(0, 0, hashlib.sha256(), None), None, None, None]
        self.messages = 0
        self._insert()

    @staticmethod
    def _edge(letter: str, cost: int, at: int) -> int:
        return (cost << 3 * DIGITS + 2) + (LETTERS[letter] << 3 * (DIGITS - 1 - at))

    @staticmethod
    def _extended(place: int, weight: int, path: tuple, line: str) -> tuple:
        text = path[2].copy()
        text.update((line if place == START else "\n" + line).encode("utf-8", "replace"))
        return weight, path[1] + 1, text, path[3]

    def _insert(self) -> None:
        """Insert turns without text wherever that is the cheapest way to a place."""
        for place in range(4):
            path = self.paths[place]
            if path is None:
                continue
            weight = path[0] + self._edge("I", INSERT, path[1])
            for initial, after in NEXT[place].items():
                if initial in NAMES and (self.paths[after] is None or weight < self.paths[after][0]):
                    self.paths[after] = self._extended(place, weight, path, f"{NAMES[initial]}:")

    def add(self, role: str, text: str, must_go: bool, truncated: bool) -> None:
        """Extend all paths by one message: delete it, keep it or give it another role."""
        best: list[tuple | None] = [None] * 4
        stays = STAYS_TRUNCATED if truncated else 0
        for place, path in enumerate(self.paths):
            if path is None:
                continue
            weight, at = path[0], path[1]
            choices = [(weight + self._edge("D", DELETE, at), place, None)]
            if not must_go:
                for initial, after in NEXT[place].items():
                    if role[:1] == initial:
                        choices.append((weight + self._edge("K", KEEP + stays, at), after, role))
                    elif initial in NAMES:
                        choices.append((weight + self._edge("R", REROLE + stays, at), after, NAMES[initial]))
            for choice, after, name in choices:
                if best[after] is None or choice < best[after][0]:
                    best[after] = (choice, place, path, name)
        self.paths = [
            None if b is None else (b[0], b[2][1] + 1, *b[2][2:]) if b[3] is None else self._extended(b[1], b[0], b[2], f"{b[3]}:{text}")
            for b in best
        ]
        self._insert()
        self.messages += 1
        if self.messages % SPAN == 0:
            self._end_span()

    def _end_span(self) -> None:
        """Replace the letters of each path by their rank; costs stay apart, as they can still even out."""
        letters = (1 << 3 * DIGITS + 2) - 1
        ranks = {found: i for i, found in enumerate(sorted({p[0] & letters for p in self.paths if p}))}
        self.paths = [
            p and ((p[0] >> 3 * DIGITS + 2 << 2 | ranks[p[0] & letters]) << 3 * DIGITS, 0, p[2], (p[3], self._letters(p[0]))) for p in self.paths
        ]

    @staticmethod
    def _letters(weight: int) -> str:
        """The letters in a weight's low digits; the zeros after them are padding."""
        digits = f"{weight & (1 << 3 * DIGITS) - 1:0{DIGITS}o}".rstrip("0")
        return digits.translate({ord(str(digit)): letter for letter, digit in LETTERS.items()})

    def result(self) -> tuple[int, str, str]:
        """Cost, letters of the edits and SHA-256 of the repaired text."""
        weight, _, text, earlier = min((self.paths[p] for p in (START, ASSISTANT) if self.paths[p]), key=lambda p: p[0])
        spans = [self._letters(weight)]
        while earlier:
            earlier, letters = earlier
            spans.append(letters)
        return weight >> 3 * DIGITS + 2, "".join(reversed(spans)), text.hexdigest()


class Conversation:
    """Faults and repair of one conversation, fed with its messages in order of their turns."""

    def __init__(self, conv_id):
        self.conv_id, self.repair, self.last_role = conv_id, Repair(), None
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        end = text.rstrip(ASCII_SPACE)[-1:]
        blank, cut = not end, end not in SENTENCE_ENDS
        repeated = repeated and not blank
        cut = cut and not blank and not repeated
        self.blank += blank
        self.duplicate += repeated
        self.truncated += cut
        if self.last_role is not None:
            self.illegal += self.last_role[:1] + role[:1] not in ("su", "ua", "au")
        self.last_role = role
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        self.repair.add(role, text, blank or repeated, cut)

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        cost, audit, digest = self.repair.result()
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit, digest


COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def repair_conversations(messages: DataFrame, present: str | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``messages`` (conv_id, turn, role, text).

    Returns ``COLUMNS``, one row per conversation: missing turns, blank, repeated and cut-off
    messages (each message's first fault counts), neighbouring roles out of order, then the cost,
    letters and result of the repair. Messages without a role or text have one space there; those
    without a turn come first; equal turns are ordered by role and text. ``present`` may name a
    boolean column: where it is false, the row lists its conversation but holds no message. Other
    columns are ignored and an empty table gives no rows.

    Messages of a conversation pass through one task, in order, because its text is hashed in
    order. They are sorted by Spark and streamed, so only the letters of its edits are held.
    """
    rows = messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"), (F.col(present) if present else F.lit(True)).alias("present"),
    ).repartition("conv_id")
    seen = Window.partitionBy("conv_id", "present", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    in_order = rows.withColumn("repeated", F.row_number().over(seen) > 1).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated"
    )

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, found = None, []
        for batch in batches:
            columns = [batch["conv_id"].astype(object).where(batch["conv_id"].notna(), None), batch["turn"].astype(object).where(batch["turn"].notna(), None)]
            for conv_id, turn, role, text, there, repeated in zip(*columns, batch["role"], batch["text"], batch["present"], batch["repeated"]):
                if at is None or conv_id != at.conv_id:
                    if at is not None:
                        found.append(at.row())
                    at = Conversation(conv_id)
                if there:
                    at.add(None if turn is None else int(turn), role, text, bool(repeated))
            yield pd.DataFrame(found, columns=COLUMNS).astype({"conv_id": "Int64"})
            found = []
        if at is not None:
            yield pd.DataFrame([at.row()], columns=COLUMNS).astype({"conv_id": "Int64"})

    counts = ", ".join(f"{name} long" for name in COLUMNS[:7])
    return in_order.mapInPandas(repair, f"{counts}, audit string, repaired_sha256 string")
