"""Repair of conversations whose turns don't alternate, by iterative-deepening A*.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn.  Turns may be kept (free), given the role that is due (3), deleted (4) or
inserted without text (3); a truncated turn that stays costs 3 more.  Blank and repeated
turns must go.  The cheapest edits win, and of equally cheap ones the first in the order
of their initials D, I, K, R.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from orderlake.llm.common import prepare, stored

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
# What has been said last: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# Least cost of a turn, by its letter: its role's initial or x, a capital if truncated; d if it must go.
LEAST = {"s": 0, "u": 0, "a": 0, "x": REROLE, "S": TRUNCATED, "U": TRUNCATED, "A": TRUNCATED, "X": DELETE, "d": DELETE}
IMPOSSIBLE = 1 << 40
# Longer conversations are searched in parts of so many turns, for each state between two parts.
PART = 8
TURN_KEY = ["turn", "role", "opening", "digest"]
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


@lru_cache(maxsize=100_000)
def search(turns: str, start: int, goal: int | None) -> tuple[int, str]:
    """Cost and edits that take ``turns`` from ``start`` to the state ``goal`` with no
    insertion after the last turn, or, without a goal, to the end of a sound conversation.

    Each pass goes depth first through the edits in the order of their initials and turns
    back where a state needs more than is left of the bound; what the first state needs is
    the next bound.  States that failed are remembered with the cost they need at least.
    """
    needs = {(len(turns), state): 0 for state in DUE}
    for at in range(len(turns), 0, -1):
        needs.update({(at - 1, state): needs[at, state] + LEAST[turns[at - 1]] for state in DUE})
    n, edits = len(turns), []

    def visit(at: int, state: int, left: int) -> int:
        """What the state needs at least, or -1 if its edits have been found."""
        if needs[at, state] > left:
            return needs[at, state]
        if at == n and (state == goal or goal is None and state in (NOTHING, ASSISTANT)):
            return -1
        steps = []
        if at < n:
            steps.append(("D", at + 1, state, DELETE))
        if at < n or goal is None:
            steps.append(("I", at, DUE[state], INSERT))
        if at < n and turns[at] != "d":
            extra = TRUNCATED if turns[at].isupper() else 0
            role = ROLES.get(turns[at].lower())
            if role == DUE[state] or role == SYSTEM and state == NOTHING:
                steps.append(("K", at + 1, role, extra))
            steps.append(("R", at + 1, DUE[state], REROLE + extra))
        least = IMPOSSIBLE
        for edit, then, becomes, cost in steps:
            edits.append(edit)
            need = visit(then, becomes, left - cost)
            if need < 0:
                return need
            edits.pop()
            least = min(least, need + cost)
        needs[at, state] = least
        return least

    bound = 0
    while (need := visit(0, start, bound)) >= 0:
        bound = need
    return bound, "".join(edits)


def reachable(turns: str, start: int, goal: int) -> bool:
    """Whether edits of ``turns`` can lead from ``start`` to ``goal``."""
    return goal in (USER, ASSISTANT) or goal == start or goal == SYSTEM and start == NOTHING and "s" in turns.lower()


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that make a conversation sound.

    ``turns`` has one letter a turn, as in ``LEAST``.  Parts of a long conversation are
    searched apart, from the last to the first, for each state that may lie between them;
    no such state is reached by the same edits as another, so ties are settled within a part.
    """
    parts = [turns[at:at + PART] for at in range(0, len(turns), PART)] or [""]
    paths = [{state: (*search(parts[-1], state, None), None) for state in DUE}]
    for part in reversed(parts[:-1]):
        after, best = paths[-1], {}
        for start in DUE:
            ways = [(search(part, start, goal), goal) for goal in DUE if reachable(part, start, goal)]
            best[start] = min((cost + after[goal][0], edits, goal) for (cost, edits), goal in ways)
        paths.append(best)
    state, edits = NOTHING, []
    for best in reversed(paths):
        edits.append(best[state][1])
        state = best[state][2]
    return paths[-1][NOTHING][0], "".join(edits)


def keyed_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, with what settles the order of turns under one number."""
    return conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"opening": F.substring("text", 1, 40), "digest": F.md5("text")})


def each_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, whether it is new, other values) of rows that come sorted by conv_id."""
    before = object()
    for batch in batches:
        for conv, *row in zip(*(column.to_pylist() for column in batch.columns)):
            yield conv, conv != before, row
            before = conv


def as_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    """``rows`` in record batches of ``size``."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_plans(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation (conv_id, turn, role, text) and the cheapest edits.

    Turns are taken by turn, nulls first, and under one number by role and text.  A turn
    counts by its first fault: blank, duplicate (role and text seen before) or truncated
    (ends without ``.``, ``!`` or ``?``).  Columns: conv_id; gaps (numbers missing between
    the least and greatest turn); blank, duplicate, truncated; illegal (neighbours that
    may not follow each other); cost; audit (one initial an edit).  Null texts and roles
    count as empty, null turns in no gap.  Only roles, digests and letters are moved, and a
    task holds one letter a turn, however long a conversation is.
    """
    prepare(conversations.sparkSession)
    space = r"\x20\x09-\x0D"
    turns = keyed_turns(conversations).select(
        "conv_id", *TURN_KEY, F.substring("role", 1, 1).alias("initial"),
        F.when(~F.col("text").rlike(f"[^{space}]"), "b").when(~F.col("text").rlike(rf"[.!?][{space}]*\z"), "t").alias("fault"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    turns = turns.withColumn("copy", seen).withColumn("fault", F.when(
        (F.col("copy") > 1) & ~F.col("fault").eqNullSafe("b"), "d").otherwise(F.col("fault")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
            "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])

        def report(conv: int | None, letters: bytearray, faults: dict, numbers: list, illegal: int) -> tuple:
            least, most, different = numbers
            gaps = most - least + 1 - different if different else 0
            return (conv, gaps, faults["b"], faults["d"], faults["t"], illegal, *cheapest_edits(letters.decode()))

        def reports() -> Iterator[tuple]:
            state = None
            for conv, new, (turn, initial, fault) in each_conversation(batches):
                if new:
                    if state:
                        yield report(*state)
                    letters, faults, numbers, illegal, last = bytearray(), {"b": 0, "d": 0, "t": 0, None: 0}, [0, 0, 0], 0, None
                faults[fault] += 1
                if turn is not None and (not numbers[2] or turn != numbers[1]):
                    numbers = [numbers[0] if numbers[2] else turn, turn, numbers[2] + 1]
                illegal += last is not None and last + initial not in ("su", "ua", "au")
                last = initial
                letter = initial if initial in ROLES else "x"
                letters += ("d" if fault in ("b", "d") else letter.upper() if fault else letter).encode()
                state = (conv, letters, faults, numbers, illegal)
            if state:
                yield report(*state)

        yield from as_batches(reports(), schema)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", *TURN_KEY, "copy")
            .select("conv_id", "turn", "initial", "fault").mapInArrow(run, REPORT))


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place, edit, role, text.

    ``plans`` comes from ``repair_plans``.  Each conversation lies in one partition with its
    turns in order, and its rows pass through one by one.  Inserted turns have no text;
    deleted ones are left out.
    """
    turns = keyed_turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    plans = plans.select("conv_id", "audit").withColumn("plan", F.lit(0))
    rows = turns.withColumn("plan", F.lit(1)).unionByName(plans, allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                            ("role", pa.string()), ("text", pa.string())])

        def repaired() -> Iterator[tuple]:
            for conv, new, (audit, role, text) in each_conversation(batches):
                if new:
                    edits, at, place, state = audit, 0, 0, NOTHING
                    given = None
                else:
                    given = edits[at]
                    at += 1
                if given in ("K", "R"):
                    state = DUE[state] if given == "R" else ROLES[role[0]]
                    yield conv, place, given, role if given == "K" else NAMES[state], text
                    place += 1
                while edits[at:at + 1] == "I":
                    state = DUE[state]
                    yield conv, place, "I", NAMES[state], ""
                    place, at = place + 1, at + 1

        yield from as_batches(repaired(), schema)

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "plan", *TURN_KEY)
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(run, "conv_id long, place long, edit string, role string, text string"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """``repair_plans`` with ``repaired_sha256``, a digest of the repaired conversation's lines ``role:text``.

    An empty table gives no rows; columns other than conv_id, turn, role and text are ignored."""
    plans = stored(repair_plans(conversations), "dialogue")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            digest = None
            for conv, new, (role, text) in each_conversation(batches):
                if new:
                    if digest:
                        yield of, digest.hexdigest()
                    digest, of = hashlib.sha256(), conv
                digest.update(f"{'' if new else chr(10)}{role}:{text}".encode("utf-8", "surrogatepass"))
            if digest:
                yield of, digest.hexdigest()

        yield from as_batches(digests(), pa.schema([("of", pa.int64()), ("repaired_sha256", pa.string())]))

    digests = repaired_turns(conversations, plans).select("conv_id", "role", "text").mapInArrow(run, "of long, repaired_sha256 string")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
