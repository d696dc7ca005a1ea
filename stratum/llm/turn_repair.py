"""Mending the structure of chat logs with the cheapest edits.

A sound conversation has an optional system message and then pairs of a user's
and an assistant's message.  Each row of a log is kept, deleted or given another
role, and empty messages may be inserted.  Blank rows, and rows that repeat an
earlier role and text, must go; keeping a text that breaks off costs extra.  Of
all cheapest edits those are chosen whose initials come first in ASCII order.

What the rest of a conversation costs depends only on what the last message was.
These costs are worked out backwards, but stored only at about the square root
of the number of rows.  The walk forward, which chooses the edits, works out the
costs of one block between two such places again at a time.  Conversations are
streamed in order, so a task holds two bytes a row of the longest one, and its
texts never together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, BROKEN_OFF = 4, 3, 3, 3
BLANKS = " \t\n\x0b\x0c\r"

# What came last: nothing, a system, a user's or an assistant's message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The message to put next where one is inserted or gets another role.
NEXT = (USER, USER, ASSISTANT, USER)
#: Messages that may follow each other as they are, and those that may follow in a log.
KEPT = {(NOTHING, SYSTEM), (NOTHING, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
LEGAL = KEPT - {(NOTHING, SYSTEM), (NOTHING, USER)}
#: Cost of ending here.
AT_END = (0, 2 * INSERT, INSERT, 0)

# A row's code is its message (0 for another role) plus four times its fault.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)


def options(code: int, last: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """Ways to deal with a row: initial, cost with all that follows, and what is last then; in ASCII order."""
    yield "D", DELETE + after[last], last
    fault, message = code >> 2, code & 3
    if fault not in (BLANK, DUPLICATE):
        extra = BROKEN_OFF if fault == TRUNCATED else 0
        if (last, message) in KEPT:
            yield "K", extra + after[message], message
        yield "R", REROLE + extra + after[NEXT[last]], NEXT[last]


def costs_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from a row on, by what came last, given those behind it."""
    costs = [min(cost for _, cost, _ in options(code, last, after)) for last in range(4)]
    for _ in range(2):  # two messages at most are inserted in a row
        costs = [min(cost, INSERT + costs[NEXT[last]]) for last, cost in enumerate(costs)]
    return tuple(costs)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The cost of mending a conversation, and the edits' initials: Delete, Insert, Keep, Rerole."""
    size = isqrt(len(codes)) + 1
    stored = {len(codes): AT_END}
    costs = AT_END
    for at in range(len(codes) - 1, -1, -1):
        costs = costs_before(codes[at], costs)
        if at % size == 0:
            stored[at] = costs
    total, last, edits = costs[NOTHING], NOTHING, bytearray()
    for start in range(0, len(codes), size):
        end = min(start + size, len(codes))
        block = [stored[end]]
        for at in range(end - 1, start - 1, -1):
            block.append(costs_before(codes[at], block[-1]))
        for at in range(start, end):
            here, after = block[end - at], block[end - at - 1]
            while True:
                ways = [*options(codes[at], last, after), ("I", INSERT + here[NEXT[last]], NEXT[last])]
                initial, _, last = min(way for way in ways if way[1] == here[last])
                edits += initial.encode()
                if initial != "I":
                    break
    while AT_END[last]:
        edits += b"I"
        last = NEXT[last]
    return total, edits.decode()


def _told(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("role", "text")))


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored, a null role or text is empty.  Rows are taken by turn, null first,
    those of one turn by role and text.  A role counts by its first letter.

    Columns: ``conv_id``; ``gaps``, the turns missing between the first and the
    last; ``blank``, ``duplicate`` and ``truncated``, rows by their first fault;
    ``illegal``, neighbours whose roles may not follow each other; ``cost``;
    ``audit``, the edits' initials.
    """
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    text = F.btrim("text", F.lit(BLANKS))
    fault = (
        F.when(text == "", BLANK).when(F.row_number().over(earlier) > 1, DUPLICATE)
        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    )
    first = F.substring("role", 1, 1)
    message = F.when(first == "s", SYSTEM).when(first == "u", USER).when(first == "a", ASSISTANT).otherwise(NOTHING)
    coded = _told(turns).repartition("conv_id").withColumn("code", (4 * fault + message).cast("int"))
    ordered = coded.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").select("conv_id", "turn", "code")

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        codes, now, numbers = bytearray(), None, None  # numbers: first and last turn, and how many there are

        def finished() -> None:
            cost, audit = cheapest_edits(bytes(codes))
            faults = [code >> 2 for code in codes]
            illegal = sum((a & 3, b & 3) not in LEGAL for a, b in zip(codes, codes[1:]))
            gaps = min(numbers[1] - numbers[0] + 1 - numbers[2], 2**63 - 1) if numbers else 0
            found.append((now, gaps, *(faults.count(x) for x in (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, audit))

        def rows() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*found), kinds)], names=names)
            found.clear()
            return batch

        kinds, names = None, ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        for batch in batches:
            kinds = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string()]
            for conversation, turn, code in zip(*(batch[x].to_pylist() for x in ("conv_id", "turn", "code"))):
                if codes and conversation != now:
                    finished()
                    codes, numbers = bytearray(), None
                now = conversation
                codes.append(code)
                if turn is not None:
                    numbers = (turn, turn, 1) if numbers is None else (numbers[0], turn, numbers[2] + (turn != numbers[1]))
            if found:
                yield rows()
        if codes:
            finished()
            yield rows()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(mend, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_messages(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The mended conversations: ``conv_id``, ``position`` from 0, ``role`` and ``text``; in this order within partitions.

    ``repairs`` is what ``find_repairs`` says of the same ``turns``.
    """
    edits = repairs.select("conv_id", F.lit(True).alias("edits"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    both = edits.unionByName(_told(turns).withColumn("edits", F.lit(False)))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("edits"), F.asc_nulls_first("turn"), "role", "text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, last, position = "", 0, NOTHING, 0
        for batch in batches:
            found: list[tuple] = []
            for conversation, edits, role, text in zip(*(batch[x].to_pylist() for x in ("conv_id", "edits", "role", "text"))):
                if edits:
                    audit, at, last, position = text, 0, NOTHING, 0
                else:
                    initial, at = audit[at], at + 1
                    if initial == "K":
                        last = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                    elif initial == "R":
                        last = NEXT[last]
                        role = ROLES[last]
                    if initial != "D":
                        found.append((conversation, position, role, text))
                        position += 1
                while audit[at : at + 1] == "I":
                    last, at = NEXT[last], at + 1
                    found.append((conversation, position, ROLES[last], ""))
                    position += 1
            kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            columns = zip(*found) if found else [[]] * 4
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["conv_id", "position", "role", "text"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(apply, f"conv_id {kind}, position long, role string, text string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """``find_repairs`` with ``repaired_sha256``, the digest of the mended rows as lines ``role:text``.

    A conversation of which nothing is left has the digest of an empty string.
    """
    repairs = find_repairs(turns).checkpoint()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, now = None, None
        for batch in batches:
            found: list[tuple] = []
            for conversation, position, role, text in zip(*(batch[x].to_pylist() for x in batch.schema.names)):
                if position == 0:
                    if state:
                        found.append((now, state.hexdigest()))
                    state, now = hashlib.sha256(), conversation
                state.update(f"{'' if position == 0 else chr(10)}{role}:{text}".encode())
            kind = batch.schema.field("conv_id").type
            yield pa.record_batch([pa.array([x for x, _ in found], kind), pa.array([x for _, x in found], pa.string())], names=["found_id", "repaired_sha256"])
        if state:
            yield pa.record_batch([pa.array([now], kind), pa.array([state.hexdigest()])], names=["found_id", "repaired_sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = repaired_messages(turns, repairs).mapInArrow(digest, f"found_id {kind}, repaired_sha256 string")
    rows = repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").drop("found_id")
    return rows.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
