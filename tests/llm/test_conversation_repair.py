import hashlib
import heapq
import random
import re

import pytest

from kwlake.llm import conversation_repair as repair
from kwlake.llm.jobs import repair_summary

NAMES = {"s": "system", "u": "user", "a": "assistant"}
REGULAR = re.compile("(s?(ua)+)?")


def searched_repair(turns):
    """Cheapest (cost, edits) and roles by a search over single edits; turns are (role initial, must go, truncated)."""
    waiting = [(0, "", 0, "")]
    done = set()
    while waiting:
        cost, edits, at, roles = heapq.heappop(waiting)
        if at == len(turns) and REGULAR.fullmatch(roles):
            return cost, edits, roles
        state = at, roles[-1:], len(roles) if len(roles) < 2 else 2
        if (state, edits) in done or len(edits) > 2 * len(turns) + 2:
            continue
        done.add((state, edits))
        steps = [(2, "I", at, role) for role in "ua"]
        if at < len(turns):
            role, must_go, truncated = turns[at]
            steps.append((3, "D", at + 1, ""))
            if not must_go:
                steps += [(truncated, "K", at + 1, role)] + [(2 + truncated, "R", at + 1, new) for new in "ua"]
        for more, edit, after, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + more, edits + edit, after, roles + role))


def letter(turn):
    role, must_go, truncated = turn
    return repair.MUST_GO if must_go else role.upper() if truncated else role


def some_turns(dice, most):
    return [(dice.choice("uaauxs"), dice.random() < 0.2, dice.random() < 0.2) for _ in range(dice.randint(0, most))]


def test_cells_give_the_cheapest_edits():
    dice = random.Random(1)
    for _ in range(300):
        turns = some_turns(dice, 6)
        assert repair.cheapest_repair(repair.parse_span("".join(map(letter, turns)))) == searched_repair(turns)[:2]


def test_every_cut_of_a_span_gives_the_same_cell():
    dice = random.Random(2)
    for _ in range(40):
        letters = "".join(letter(turn) for turn in some_turns(dice, 30))
        whole = repair.parse_span(letters)
        for cut in range(len(letters) + 1):
            assert repair.join_spans(repair.parse_span(letters[:cut]), repair.parse_span(letters[cut:])) == whole


def plain_summary(turns):
    """All results of one conversation from its (turn, role, text) rows."""
    # The rows' order is defined by turn and role; texts of the same turn and role are equal or blank here.
    rows = sorted(((turn is not None, turn or 0, role or " ", text or " ") for turn, role, text in turns), key=lambda r: (*r[:3], r[3].strip() != "", r[3]))
    seen, marked, counts = set(), [], dict(blank=0, duplicate=0, truncated=0)
    for _, _, role, text in rows:
        content = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not content else "duplicate" if (role, text) in seen else "truncated" if content[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        marked.append((role[0], fault in ("blank", "duplicate"), fault == "truncated"))
    cost, edits, roles = searched_repair(marked)
    lines, at = [], 0
    for edit in edits:
        if edit != "D":
            role = NAMES[roles[len(lines)]]
            lines.append(f"{role}:" if edit == "I" else f"{role}:{rows[at][3]}")
        at += edit != "I"
    numbers = {row[1] for row in rows if row[0]}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [a[0] + b[0] for a, b in zip(marked, marked[1:])]
    illegal = sum(pair not in ("su", "ua", "au") for pair in pairs)
    return gaps, *counts.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("batch", [3, 1000])
def test_summaries_of_made_up_conversations(spark, batch):
    # Invented turns: some blank, cut, repeated, or without role, text or number.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    dice = random.Random(3)
    conversations = {}
    for conv_id in [None, *range(60)]:
        turns = []
        for turn in range(dice.randint(1, 7)):
            role = dice.choice(["user", "assistant"] * 3 + ["system", "tool", None])
            turns.append((dice.choice([turn, turn, turn, turn + 9, None]), role, dice.choice(["Yes.", "Why?", "and then", "", " \n", None, "Good! \t", f"ñ {turn}."])))
        turns = list({turn[:2]: turn for turn in turns}.values())
        conversations[conv_id] = turns + turns[: dice.choice([0, 0, 1])]
    rows = [(conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns]
    dice.shuffle(rows)
    found = repair_summary(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {row.conv_id: tuple(row)[1:] for row in found} == {conv_id: plain_summary(turns) for conv_id, turns in conversations.items()}
    assert len(found) == len(conversations)


def test_a_long_conversation_and_an_empty_table(spark):
    schema = "turn long, role string, text string, audit string, conv_id string"
    rows = [(turn, "user" if turn % 2 else "assistant", f"{turn}.", "x", "long") for turn in range(5000)]
    (found,) = repair_summary(spark.createDataFrame(rows, schema)).collect()
    assert (found.cost, found.audit) == (4, "I" + 5000 * "K" + "I")
    assert repair_summary(spark.createDataFrame([], schema)).count() == 0
