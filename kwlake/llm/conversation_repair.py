"""The cheapest edits that turn damaged conversations into regular ones.

A regular conversation is an optional system turn and then pairs of a user's
and an assistant's turn. Turns may be kept, given another role or deleted, and
empty turns may be inserted, each at a cost. The repair grammar is in Chomsky
normal form: a symbol (p, q) stands for turns that lead from state p of a
regular conversation to state q, and is made of (p, r) and (r, q). A span of
turns has a cell with the cheapest edits for each symbol, closed under
insertions. Cells are combined bottom-up, neighbours in pairs, so that spans
double in length. One cut per span is enough: whatever edits a span gets, they
lead through some state at any cut.

Conversations have no length limit. Their turns, without texts, are sorted over
all tasks, each of which parses the spans it holds; only those cells, whose
edits the result shows anyway, come together per conversation. Texts pass by
once more to be edited, and no task keeps them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwlake.llm.storage import stored

SPACE = " \t\n\v\f\r"
# Costs of the edits, by their initials: keep, give another role, delete, insert. A truncated turn that stays costs one more.
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1
# States of a regular conversation: at its start, after the system, a user, an assistant. It may end at the start or after an assistant.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
ROLES = {"s": "system", "u": "user", "a": "assistant"}
REGULAR_PAIRS = ("su", "ua", "au")
# The turn's role by its initial; in capitals if truncated. Turns that must be deleted have a letter of their own.
OTHER_ROLE, MUST_GO = "x", "d"
SHORT_SPAN = 8
# Repaired turns that a task hands on at a time.
ROWS_AT_A_TIME = 1000

Cell = dict[tuple[int, int], tuple[int, str]]
FAULTS = ("blank", "duplicate", "truncated")


def _least(found: list[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for symbol, edits in found:
        if symbol not in cell or edits < cell[symbol]:
            cell[symbol] = edits
    return cell


def join_spans(left: Cell, right: Cell) -> Cell:
    """The cheapest edits of two neighbouring spans together; of equally cheap ones the least by letters.

    Least parts make a least whole: no span's edits begin with other, equally
    cheap ones, as these would differ by insertions, which cost something.
    """
    return _least([((p, q), (a + b, edits + more)) for (p, r), (a, edits) in left.items() for (s, q), (b, more) in right.items() if r == s])


def _insertions() -> Cell:
    """No edit, or as many inserted user's and assistant's turns as lead to each state."""
    once = _least([((p, p), (0, "")) for p in range(4)] + [((p, q), (COSTS["I"], "I")) for (p, role), q in STEPS.items() if role != "s"])
    return join_spans(join_spans(once, once), join_spans(once, once))


INSERTIONS = _insertions()


def _turn_cell(turn: str) -> Cell:
    found = [((p, p), (COSTS["D"], "D")) for p in range(4)]
    if turn != MUST_GO:
        more = TRUNCATED_COST if turn.isupper() else 0
        for (p, role), q in STEPS.items():
            if role == turn.lower():
                found.append(((p, q), (COSTS["K"] + more, "K")))
            elif role != "s":
                found.append(((p, q), (COSTS["R"] + more, "R")))
    return join_spans(join_spans(INSERTIONS, _least(found)), INSERTIONS)


def combine_spans(cells: list[Cell]) -> Cell:
    """The cell of consecutive spans, from pairs of neighbours upwards."""
    while len(cells) > 1:
        pairs = [join_spans(*cells[i : i + 2]) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[2 * len(pairs) :]
    return cells[0] if cells else INSERTIONS


@lru_cache(maxsize=1 << 14)
def _short_span(turns: str) -> Cell:
    return combine_spans([_turn_cell(turn) for turn in turns])


def parse_span(turns: str) -> Cell:
    """The cell of a span of turns, each written as its letter."""
    return combine_spans([_short_span(turns[i : i + SHORT_SPAN]) for i in range(0, len(turns), SHORT_SPAN)])


def cheapest_repair(cell: Cell) -> tuple[int, str]:
    """Cost and edits that make a whole conversation regular."""
    return min(cell[0, end] for end in ENDS)


def _described(turns: DataFrame) -> DataFrame:
    """Each turn with what its order in the conversation and its faults depend on.

    Turns with the same number stand in order of role, blank ones first, then by
    the digest of what was said. Nulls count as one space.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    content = F.rtrim(text, F.lit(SPACE))
    return turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        (content != "").alias("filled"),
        F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("said"),
        F.right(content, F.lit(1)).isin(*".!?").alias("ended"),
        text.alias("text"),
    )


ORDER = ("conv_id", "turn", "role", "filled", "said")


def _with_faults(turns: DataFrame) -> DataFrame:
    """The distinct turns, how often each stands there, and the first fault it has.

    Where a turn says what an earlier one said is found from the first turn of
    everything said twice, so the repeats of one phrase never meet in one task.
    """
    described = turns.groupBy(*ORDER, "ended").agg(F.count(F.lit(1)).alias("copies"))
    distinct = stored(described, "conversation-turns")
    said = distinct.groupBy(F.col("conv_id").alias("in_conv"), F.col("said").alias("same")).agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("times"))
    again = (F.col("said") == F.col("same")) & F.col("conv_id").eqNullSafe(F.col("in_conv"))
    later = F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))
    fault = F.when(~F.col("filled"), "blank").when(later, "duplicate").when(~F.col("ended"), "truncated")
    return distinct.join(said.filter("times > 1"), again, "left").select(*ORDER, "copies", fault.alias("fault"))


_CELL = pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
_CELL_SPARK = "array<struct<p: int, q: int, cost: long, edits: string>>"
_COUNTS = ("blank", "duplicate", "truncated", "turns")


def _parse_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse what each batch of sorted turns holds of every conversation."""
    task, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        found: dict[str, list] = {name: [] for name in ("conv_id", "task", "number", "cell", "roles", "first_turn", "last_turn", *_COUNTS)}
        rows = zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "fault", "copies")))
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            letters, roles, numbers, counts = [], [], [], dict.fromkeys(_COUNTS, 0)
            for _, turn, role, fault, copies in turns:
                initial = role[:1] if role[:1] in ROLES else OTHER_ROLE
                letter = initial if fault is None else initial.upper() if fault == "truncated" else MUST_GO
                letters.append(letter + MUST_GO * (copies - 1))
                roles.append(initial * copies)
                if fault:
                    counts[fault] += 1
                counts["blank" if fault == "blank" else "duplicate"] += copies - 1
                if turn is not None:
                    numbers.append(turn)
            counts["turns"] = len(set(numbers))
            cell = parse_span("".join(letters))
            found["cell"].append([{"p": p, "q": q, "cost": cost, "edits": edits} for (p, q), (cost, edits) in cell.items()])
            values = {"conv_id": conv_id, "task": task, "number": number, "roles": "".join(roles), **counts}
            values |= {"first_turn": numbers[0] if numbers else None, "last_turn": numbers[-1] if numbers else None}
            for name, value in values.items():
                found[name].append(value)
            number += 1
        types = {"conv_id": batch.schema.field("conv_id").type, "cell": _CELL, "roles": pa.string()}
        yield pa.RecordBatch.from_arrays([pa.array(values, types.get(name, pa.int64())) for name, values in found.items()], names=list(found))


_REPAIR = pa.struct([(name, pa.int64()) for name in ("gaps", *FAULTS, "illegal", "cost")] + [("audit", pa.string())])
_REPAIR_SPARK = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _repair(spans: list[dict]) -> dict:
    """Put the spans of a conversation together."""
    cost, audit = cheapest_repair(combine_spans([{(c["p"], c["q"]): (c["cost"], c["edits"]) for c in span["cell"]} for span in spans]))
    roles = "".join(span["roles"] for span in spans)
    numbered = [span for span in spans if span["turns"]]
    gaps = 0
    if numbered:
        shared = sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
        gaps = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - sum(span["turns"] for span in numbered) + shared
    illegal = sum(a + b not in REGULAR_PAIRS for a, b in zip(roles, roles[1:]))
    return {"gaps": gaps, **{name: sum(span[name] for span in spans) for name in FAULTS}, "illegal": illegal, "cost": cost, "audit": audit}


def find_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation its faults and its cheapest repair.

    ``turns`` has conv_id, turn (a number), role and text. A turn without text is
    blank, one that repeats an earlier role and text a duplicate, and one whose
    last character is none of ``.!?`` truncated; only its first fault counts.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't
    follow each other. ``audit`` has the initials of the edits in order: Keep,
    Rerole, Delete, Insert. Turns without a number come first; those without a
    conversation form one together. An empty table gives no rows.
    """
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in ("first_turn", "last_turn", *_COUNTS))
    ordered = _with_faults(_described(turns)).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    spans = ordered.mapInArrow(_parse_turns, f"conv_id {conv_id}, task long, number long, cell {_CELL_SPARK}, roles string, {counts}")
    whole = spans.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*spans.columns[1:]))).alias("spans"))
    repair = F.arrow_udf(lambda rows: pa.array([_repair(spans) for spans in rows.to_pylist()], _REPAIR), _REPAIR_SPARK).asNondeterministic()
    return whole.select("conv_id", repair("spans").alias("repair")).select("conv_id", "repair.*")


def _edit(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply each conversation's edits to the turns that follow them."""
    edits, at, place, roles = "", 0, 0, ""
    for conv_id, audit, role, text in rows:
        if audit is not None:
            edits, at, place = audit, 0, 0
            # An odd number of turns stay only if the first is the system's.
            roles = "ua" if (len(edits) - edits.count("D")) % 2 == 0 else "au"
            last = len(edits.rstrip("I"))
            continue
        waits = True
        while at < len(edits) and (waits or at >= last):
            edit = edits[at]
            at += 1
            waits = waits and edit == "I"
            if edit != "D":
                new_role = role if edit == "K" else ROLES[roles[place % 2]]
                yield conv_id, place, new_role, "" if edit == "I" else text
                place += 1


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role and text of every turn.

    ``repairs`` are those of the same turns. A conversation's turns come one
    after another and in order; they pass through one task, which keeps none.
    """
    texts = _described(turns).select(*ORDER, "text", F.lit(None).cast("string").alias("audit"))
    both = texts.unionByName(repairs.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = None

        def rows() -> Iterator[tuple]:
            nonlocal key
            for batch in batches:
                key = batch.schema.field("conv_id").type
                yield from zip(*(batch.column(name).to_pylist() for name in ("conv_id", "audit", "role", "text")))

        for part in batched(_edit(rows()), ROWS_AT_A_TIME):
            columns = [pa.array(values, kind) for values, kind in zip(zip(*part), (key, pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "role", "text"])

    conv_id = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(edit, f"conv_id {conv_id}, place long, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation of ``apply_repairs``, its turns written as ``role:text`` lines."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            done: list[tuple] = []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if place == 0:
                    if state:
                        done.append((state[0], state[1].hexdigest()))
                    state = conv_id, hashlib.sha256()
                state[1].update(f"{chr(10) if place else ''}{role}:{text}".encode())
            key = batch.schema.field(0).type
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], key), pa.array([d[1] for d in done], pa.string())], names=["conv_id", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([state[0]], key), pa.array([state[1].hexdigest()])], names=["conv_id", "sha256"])

    return repaired.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
