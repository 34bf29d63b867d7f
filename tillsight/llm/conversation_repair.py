"""Audit chat conversations and repair their structure with the fewest costly edits.

A sound conversation is an optional system turn, then user and assistant turns in alternation, ending with
the assistant. The cheapest edits are found turn by turn: for each role that the repaired text may have
reached, only the best path of edits is kept. Paths are linked nodes that share their beginnings. Every node
also points to an ancestor further back and carries a rolling hash of its letters, so that two paths of equal
cost are compared at their first difference in logarithmic time. A hash only guides the search: paths that
begin alike share those nodes, so the search ends at a node that both really have.

Turns are read in order as a stream. Edits on which all open paths agree are written at once, so a conversation
of any length takes little memory.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The most that any way to go on can cost more from the better of a user and an assistant turn than from elsewhere.
DETOUR = COSTS[INSERT] + COSTS[DELETE]
PRIME = (1 << 61) - 1
SETTLE_TURNS = 1024


class Path:
    """An edit, linked to the edits before it."""

    __slots__ = ("before", "jump", "depth", "digest", "letter", "state", "cost")

    def __init__(self, before: Path | None = None, letter: str = "", state: int = START, cost: int = 0):
        self.before, self.letter, self.state = before, letter, state
        if before is None:
            self.jump, self.depth, self.digest, self.cost = self, 0, 0, 0
            return
        far = before.jump
        self.jump = far.jump if before.depth - far.depth == far.depth - far.jump.depth else before
        self.depth, self.cost = before.depth + 1, before.cost + cost
        self.digest = (before.digest * 1_000_003 + ord(letter)) % PRIME

    def back_to(self, depth: int) -> Path:
        """The ancestor at a depth."""
        node = self
        while node.depth > depth:
            node = node.jump if node.jump.depth >= depth else node.before
        return node


def parting(a: Path, b: Path) -> tuple[Path, Path]:
    """The first nodes in which two paths differ, or the same node twice if one path begins with the other."""
    depth = min(a.depth, b.depth)
    a, b = a.back_to(depth), b.back_to(depth)
    while a is not b and a.before is not b.before:
        a, b = (a.jump, b.jump) if a.jump.digest != b.jump.digest else (a.before, b.before)
    return a, b


def shared(a: Path, b: Path) -> Path:
    """The last node that two paths have in common."""
    a, b = parting(a, b)
    return a if a is b else a.before


def preferred(a: Path | None, b: Path | None) -> Path:
    """The cheaper path, or at equal cost the one whose letters come first in ASCII order."""
    if a is None or b is None:
        return a or b
    if a.cost == b.cost:
        own, other = parting(a, b)
        return b if other.letter < own.letter else a
    return a if a.cost < b.cost else b


def offer(best: dict[int, Path], before: Path, letter: str, state: int, more: int = 0) -> None:
    """Keep a path with one more edit if no better one leads to its state."""
    cost, known = COSTS[letter] + more, best.get(state)
    if known is None or known.cost >= before.cost + cost:
        best[state] = preferred(known, Path(before, letter, state, cost))


def with_inserts(best: dict[int, Path]) -> dict[int, Path]:
    """The best paths when turns may be inserted here; more than two in a row never pay."""
    out = dict(best)
    for state in (START, SYSTEM, ASSISTANT):
        if state in best:
            offer(out, best[state], INSERT, USER)
    offer(out, out[USER], INSERT, ASSISTANT)
    return out


def with_turn(best: dict[int, Path], role: str, fault: str) -> dict[int, Path]:
    """The best paths after one more turn of the conversation, without those that can't win any more."""
    out: dict[int, Path] = {}
    more = TRUNCATED_COST if fault == "truncated" else 0
    for state, path in best.items():
        offer(out, path, DELETE, state)
        if fault in ("blank", "duplicate"):
            continue
        follows = ASSISTANT if state == USER else USER
        offer(out, path, KEEP if role[:1] == ROLES[follows][0] else REROLE, follows, more)
        if state == START and role[:1] == "s":
            offer(out, path, KEEP, SYSTEM, more)
    limit = min(out[s].cost for s in ROLES if s in out) + DETOUR
    return {state: path for state, path in out.items() if path.cost <= limit}


def repairs(turns: Iterable[tuple[str, str, str]]) -> Iterator[tuple[str, int, str, str]]:
    """The cheapest edits of a conversation in order: letter, cost, and the role and text of the turn.

    ``turns`` are (role, text, fault). A deleted turn comes as it was.
    """
    root = Path()
    best, waiting = {START: root}, deque()

    def settled(last: Path) -> Iterator[tuple[str, int, str, str]]:
        path, node, cost = [], last, root.cost
        while node is not root:
            path.append(node)
            node = node.before
        for node in reversed(path):
            role, text = ("", "") if node.letter == INSERT else waiting.popleft()
            yield node.letter, node.cost - cost, role if node.letter in (KEEP, DELETE) else ROLES[node.state], text
            cost = node.cost
            node.before = None  # what is written need not be remembered

    for n, (role, text, fault) in enumerate(turns, 1):
        waiting.append((role, text))
        best = with_turn(with_inserts(best), role, fault)
        if n % SETTLE_TURNS == 0:
            last = reduce(shared, best.values())
            yield from settled(last)
            root = last
    best = with_inserts(best)
    yield from settled(preferred(best.get(START), best[ASSISTANT]))


def fault_of(text: str, repeated: bool) -> str:
    """The first fault of a turn, or an empty string."""
    last = text.rstrip(" \t\n\r\x0b\f")[-1:]
    if not last:
        return "blank"
    return "duplicate" if repeated else "" if last in ".!?" else "truncated"


def _in_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """All turns, sorted by conversation and turn, and before them an empty row for each listed conversation."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    # Dealt out by conversation first, which serves the window and the order alike.
    return (rows.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
            .sortWithinPartitions("conv_id", F.col("role").isNotNull(), "turn", "role", "text", "repeated"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id and an iterator of its turns."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    for conv_id, own in groupby(rows, itemgetter(0)):
        yield conv_id, (row[1:] for row in own if row[2] is not None)


def _written(rows: Iterator[tuple], schema: pa.Schema, at_once: int = 4096) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, at_once)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Count each conversation's faults and find its cheapest repair.

    ``turns`` holds ``conv_id`` (a long), ``turn``, ``role`` and ``text``. Returns ``conv_id``; ``gaps``, the turn numbers missing
    between the first and the last; ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (no
    closing mark) turns, each counted by its first fault; ``illegal`` neighbours; ``cost`` and ``audit``,
    the repair's edits by their initials; and ``repaired_sha256``, the digest of the repaired ``role:text`` lines.

    Edits keep a turn, give it another role (1), delete it (2) or insert an empty one (5); a truncated turn
    that stays adds 5, and blank and duplicate turns must go. Of equally cheap repairs the first in
    ASCII order counts. Turns without a number come first, equal numbers are ordered by role and text. A null role
    or text counts as one space. Turns without ``conv_id`` form one conversation, and other columns are ignored.
    Every id in ``conversations`` gets a row, though it may have no turns; without it, no turns give no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def audited(own: Iterator[tuple]) -> tuple:
        counts = dict.fromkeys(("", "blank", "duplicate", "truncated"), 0)
        first = last = before = None
        numbers = illegal = cost = 0

        def judged() -> Iterator[tuple[str, str, str]]:
            nonlocal first, last, before, numbers, illegal
            for turn, role, text, repeated in own:
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
                illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
                fault = fault_of(text, repeated)
                counts[fault] += 1
                yield role, text, fault

        letters, digest, between = [], sha256(), ""
        for letter, more, role, text in repairs(judged()):
            letters.append(letter)
            cost += more
            if letter != DELETE:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        gaps = last - first + 1 - numbers if numbers else 0
        return (gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, "".join(letters),
                digest.hexdigest())

    def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _written(((conv_id, *audited(own)) for conv_id, own in _conversations(batches)), schema)

    return _in_order(turns, conversations).mapInArrow(
        audits, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                "audit string, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` (from 0 without gaps), ``role``, ``text`` and the ``edit`` behind it.

    Repairs are those of :func:`audit_conversations`. A conversation without a turn worth keeping has no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                        ("edit", pa.string())])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, n, role, text, letter) for conv_id, own in _conversations(batches)
                for n, (letter, _, role, text) in enumerate(e for e in repairs(
                    (role, text, fault_of(text, repeated)) for _, role, text, repeated in own) if e[0] != DELETE))
        return _written(rows, schema)

    return _in_order(turns, None).mapInArrow(repaired, "conv_id long, turn long, role string, text string, edit string")
