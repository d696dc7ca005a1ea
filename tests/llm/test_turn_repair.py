import heapq
import random
import re

from stratum.llm.turn_repair import BLANK, DUPLICATE, TRUNCATED, cheapest_edits, find_repairs, repair_digests, repaired_messages
from stratum.session import checkpoint_root

INITIALS = " sua"


def plain_search(codes):
    """Cheapest edits, ASCII-least among equals, by trying edits in order of cost and text."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        last = roles[-1:]
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        ways = [("I", 3, role, at) for role in "ua"]
        if at < len(codes):
            fault, role = codes[at] >> 2, INITIALS[codes[at] & 3]
            ways.append(("D", 4, "", at + 1))
            if fault not in (BLANK, DUPLICATE):
                extra = 3 * (fault == TRUNCATED)
                ways += [("K", extra, role, at + 1), *(("R", 3 + extra, other, at + 1) for other in "ua")]
        for initial, more, role, to in ways:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, edits + initial, to, roles + role))


def test_edits_equal_a_plain_search():
    random.seed(2)
    for n in [*range(12)] * 120:
        codes = bytes(random.choice([0, 0, 0, BLANK, DUPLICATE, TRUNCATED]) * 4 + random.choice([1, 2, 2, 3, 3, 0]) for _ in range(n))
        assert cheapest_edits(codes) == plain_search(codes), codes


def test_long_conversations_are_mended():
    cost, edits = cheapest_edits(bytes([2, 3] * 50_000 + [2]))
    assert cost == 3 and edits == "K" * 100_001 + "I"


def test_conversations_are_mended_row_by_row(spark):
    # Invented chats with deliberate faults.
    rows = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "assistant", "More"),
        (2, None, "assistant", "First."), (2, 7, "system", " \n"), (3, 1, "user", None), (4, 1, "tool", "x."), (4, 2, None, "y."),
        (5, 1, "system", "Be kind."), (5, 2, "user", "Yes?"), (5, 3, "user", "Yes?!"),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id int, turn int, role string, text string, edits string")
    checkpoint_root(spark)
    repairs = find_repairs(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in repairs.collect()}
    assert found == {
        1: (2, 0, 1, 1, 2, 8, "KKDD"), 2: (0, 1, 0, 0, 1, 7, "IKD"), 3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 1, 6, "RR"), 5: (0, 0, 0, 0, 1, 3, "KKR"),
    }
    messages = sorted(tuple(r) for r in repaired_messages(turns, repairs).collect())
    assert messages == [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (2, 0, "user", ""), (2, 1, "assistant", "First."),
        (4, 0, "user", "x."), (4, 1, "assistant", "y."), (5, 0, "system", "Be kind."), (5, 1, "user", "Yes?"), (5, 2, "assistant", "Yes?!"),
    ]
    assert repair_digests(turns.limit(0)).collect() == []
