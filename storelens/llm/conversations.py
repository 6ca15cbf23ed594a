"""Repairing the turn structure of conversations at least cost.

A repaired conversation is an optional system turn and then pairs of a user and an
assistant turn. A generalised LR parser reads the turns: it follows all edits side by
side, keeps their stacks as links that share their lower parts, and merges stacks with
the same top into the one of least cost, ties by the edits' letters.

Edits are Keep (K, free), Rerole to user or assistant (R, 1), Delete (D, 2) and Insert an
empty user or assistant turn (I, 5). Blank turns and turns said before must be deleted; a
truncated turn that stays costs 5 more.

Turns are range-partitioned by conversation and time, so a long conversation spreads over
many tasks. Each task parses its stretches from every stack top that the turns before
could leave, and the stretches' results are then composed in order. Texts take no part in
this: they meet the chosen edits at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: The LR automaton of talk -> nothing | turns | system turns; turns -> turns pair | pair;
#: pair -> user assistant. Roles are known by their initials.
START, SYSTEM, USER, TURNS, PAIR_END, FIRST_PAIR, NEXT_PAIR = range(7)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (TURNS, "u"): USER, (USER, "a"): PAIR_END}
REDUCE = {PAIR_END: ("pair", 2), FIRST_PAIR: ("turns", 1), NEXT_PAIR: ("turns", 2)}
GOTO = {(START, "pair"): FIRST_PAIR, (SYSTEM, "pair"): FIRST_PAIR, (TURNS, "pair"): NEXT_PAIR, (START, "turns"): TURNS, (SYSTEM, "turns"): TURNS}
ACCEPTED = (START, TURNS)
LEGAL = ("su", "ua", "au")

#: A stack is its top state and the stack below. What may follow depends on the top alone.
Stack = tuple[int, "Stack | None"]
BOTTOM: Stack = (START, None)
ENTRIES: dict[int, Stack] = {START: BOTTOM, SYSTEM: (SYSTEM, BOTTOM), USER: (USER, BOTTOM), TURNS: (TURNS, BOTTOM)}
#: Merged stacks by their top: cost, letters of the edits, stack.
Tops = dict[int, tuple[int, str, Stack]]

#: Rows that are parsed as one stretch at most.
STRETCH = 1000
#: Stands for a missing turn number, which comes first.
NO_TURN = -(1 << 63)


@cache
def push(stack: Stack, initial: str) -> Stack | None:
    """The stack after a turn of the role with this initial, all reductions done; None if it can't follow."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        symbol, length = REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], symbol], stack)
    return stack


def merge(tops: Tops, cost: int, audit: str, stack: Stack | None) -> bool:
    """Keep the better of two stacks with the same top; whether ``stack`` was it."""
    if stack is None or stack[0] in tops and tops[stack[0]][:2] <= (cost, audit):
        return False
    tops[stack[0]] = cost, audit, stack
    return True


def with_inserts(tops: Tops) -> Tops:
    """The stacks after any number of inserted turns."""
    out, fresh = dict(tops), list(tops.values())
    while fresh:
        cost, audit, stack = fresh.pop()
        for initial in "ua":
            longer = push(stack, initial)
            if merge(out, cost + INSERT, audit + "I", longer):
                fresh.append(out[longer[0]])
    return out


def read_turn(tops: Tops, initial: str, truncated: bool) -> Tops:
    """The stacks after one turn that may stay."""
    out: Tops = {}
    for cost, audit, stack in tops.values():
        merge(out, cost + DELETE, audit + "D", stack)
    extra = TRUNCATED * truncated
    for cost, audit, stack in with_inserts(tops).values():
        merge(out, cost + KEEP + extra, audit + "K", push(stack, initial))
        for other in "ua":
            merge(out, cost + REROLE + extra, audit + "R", push(stack, other))
    return out


def delete_turns(tops: Tops, n: int) -> Tops:
    """The stacks after ``n`` turns that must go. Inserts between them are never better than after them."""
    return {top: (cost + DELETE * n, audit + "D" * n, stack) for top, (cost, audit, stack) in tops.items()} if n else tops


STRETCHES = (
    "segment long, first string, last string, low long, high long, turns long, blank long, duplicate long, truncated long, illegal long, "
    "paths array<struct<entry: int, exit: int, cost: long, audit: string>>, rows array<struct<row: string, initial: string, copies: long>>"
)


def parse_stretch(rows: list[tuple], begins: bool) -> tuple:
    """Faults of a stretch of turns, and its cheapest edits from each stack top before it to each after it.

    A row is (turn, initial, blank, truncated, copies, row key, said before). ``begins``
    tells that the conversation starts here.
    """
    runs: dict[int, Tops] = {top: {top: (0, "", stack)} for top, stack in ENTRIES.items() if top == START or not begins}
    blanks = duplicates = truncations = illegal = 0
    before = None
    for _, initial, blank, truncated, copies, _, repeated in rows:
        illegal += copies - 1 + (before is not None and before + initial not in LEGAL)
        before = initial
        if blank or repeated:
            blanks, duplicates = blanks + copies * blank, duplicates + copies * (not blank)
            runs = {entry: delete_turns(tops, copies) for entry, tops in runs.items()}
        else:
            truncations, duplicates = truncations + truncated, duplicates + copies - 1
            runs = {entry: delete_turns(read_turn(tops, initial, truncated), copies - 1) for entry, tops in runs.items()}
    known = [r[0] for r in rows if r[0] != NO_TURN]
    paths = [{"entry": e, "exit": x, "cost": c, "audit": a} for e, tops in runs.items() for x, (c, a, _) in tops.items()]
    kept = [{"row": r[5], "initial": r[1], "copies": r[4]} for r in rows]
    return (
        rows[0][1], before, min(known, default=None), max(known, default=None), len(set(known)),
        blanks, duplicates, truncations, illegal, paths, kept,
    )


def _record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _in_order(df: DataFrame, work, kind: str, schema: str) -> DataFrame:
    """``work`` over a partition's rows, as tuples in order, giving tuples of the conversation and ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    full = f"conversation {kind}, {schema}"
    arrow = to_arrow_schema(StructType.fromDDL(full))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        yield from _record_batches(work(rows), arrow)

    return df.mapInArrow(run, full)


def _parse(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Stretches of each conversation in a range partition. Rows with no copies mark the first saying of a turn."""
    segment = (TaskContext.get().partitionId() << 32) - 1
    marked = None
    begins = False  # the first conversation may have begun in an earlier partition
    for conversation, group in groupby(rows, key=lambda r: r[0]):
        held = []
        for _, turn, _, _, said, initial, blank, truncated, row, copies in group:
            if not copies:
                marked = turn, said
                continue
            if len(held) == STRETCH:
                yield conversation, (segment := segment + 1), *parse_stretch(held, begins)
                held, begins = [], False
            held.append((turn, initial, blank, truncated, copies, row, marked != (turn, said)))
            marked = None
        if held:
            yield conversation, (segment := segment + 1), *parse_stretch(held, begins)
        begins = True


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _choose(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The cheapest edits of each conversation from those of its stretches, cut at the stretches' ends."""
    for conversation, group in groupby(rows, key=lambda r: r[0]):
        tops: Tops = {START: (0, "", BOTTOM)}
        trails: dict[int, tuple | None] = {START: None}
        faults = [0, 0, 0, 0]
        last = low = high = None
        turns = 0
        for _, segment, first, final, least, most, n, *counts, paths in group:
            faults = [a + b for a, b in zip(faults, counts)]
            faults[3] += last is not None and last + first not in LEGAL
            last = final
            if least is not None:
                turns += n - (high == least)
                low, high = least if low is None else low, most
            longer: Tops = {}
            further = {}
            for p in paths:
                if p["entry"] in tops:
                    cost, audit, _ = tops[p["entry"]]
                    if merge(longer, cost + p["cost"], audit + p["audit"], ENTRIES[p["exit"]]):
                        further[p["exit"]] = trails[p["entry"]], segment, p["entry"], p["audit"]
            tops, trails = longer, further
        ends = []
        for top, (cost, audit, stack) in tops.items():
            for end, (total, whole, _) in with_inserts({top: (cost, audit, stack)}).items():
                if end in ACCEPTED:
                    ends.append((total, whole, top, whole[len(audit) :]))
        cost, audit, top, added = min(ends)
        report = dict(zip(("gaps", "blank", "duplicate", "truncated", "illegal"), (0 if low is None else high - low + 1 - turns, *faults)))
        report |= {"cost": cost, "audit": audit}
        trail = trails[top]
        while trail:
            trail, segment, entry, part = trail
            yield conversation, segment, entry, part + added, report
            report, added = None, ""


def _apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that stay and those inserted, in order, with new roles where they change."""
    for conversation, segment, entry, audit, turns in rows:
        queue = ((t["row"], t["initial"], t["copies"]) for t in turns)
        row = initial = None
        copies, stack = 0, ENTRIES[entry]
        for place, letter in enumerate(audit):
            if letter != "I":
                if not copies:
                    row, initial, copies = next(queue)
                copies -= 1
            if letter == "D":
                continue
            wanted = "assistant" if stack[0] == USER else "user"
            kept = letter == "K"
            yield conversation, segment, place, None if letter == "I" else row, None if kept else wanted
            stack = push(stack, initial if kept else wanted[0])


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, group in groupby(rows, key=lambda r: r[0]):
        total = hashlib.sha256()
        for i, (*_, role, text) in enumerate(group):
            total.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
        yield conversation, total.hexdigest()


def repair_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the turns of all repaired ones.

    The report has ``gaps`` (missing turn numbers), the numbers of ``blank``, ``duplicate``
    and ``truncated`` turns, of ``illegal`` successions of roles, and the ``cost`` and the
    letters (``audit``) of the cheapest edits. The turns have ``role`` and ``text``, in order
    of ``segment`` and ``place``; a conversation without any is not among them.

    Turns are read in order of their number, missing ones first, then of role and text. A
    null role or text counts as one space; a null id is a conversation like any other.
    Repeated rows are duplicates. An empty table gives two empty ones. Texts of any length
    are compared by their hashes and never leave Spark's rows. Other columns are not read.
    """
    space = lambda c: F.coalesce(turns[c], F.lit(" "))
    rows = turns.select(
        turns[id_column].alias("conversation"), F.coalesce(turns[turn_column].cast("long"), F.lit(NO_TURN)).alias("turn"), space(role_column).alias("role"), space(text_column).alias("text")
    )
    said = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"))
    rows = rows.withColumn("said", said).withColumn("row", F.md5(F.to_json(F.struct("conversation", "turn", "said")).cast("binary")))
    last: Column = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    facts = {"head": F.left("text", F.lit(32)), "initial": F.left("role", F.lit(1)), "blank": last == "", "truncated": ~last.isin("", ".", "!", "?")}
    order = ["conversation", "turn", "role", "head", "said"]
    distinct = rows.withColumns(facts).groupBy(*order, "initial", "blank", "truncated", "row").agg(F.count("*").alias("copies"))
    first = distinct.groupBy("conversation", "said").agg(F.min("turn").alias("turn"), F.min("role").alias("role"), F.min("head").alias("head"), F.lit(0).cast("long").alias("copies"))
    marked = distinct.unionByName(first, allowMissingColumns=True)
    ordered = marked.repartitionByRange(*order).sortWithinPartitions(*order, "copies")

    kind = rows.schema["conversation"].dataType.simpleString()
    stretches = stored(_in_order(ordered, _parse, kind, STRETCHES), "conversations")
    paths = stretches.drop("rows").repartition("conversation").sortWithinPartitions("conversation", "segment")
    chosen = stored(_in_order(paths, _choose, kind, f"segment long, entry int, audit string, report struct<{REPORT}>"), "conversations")

    edited = chosen.join(stretches.select("segment", "rows"), "segment").select("conversation", "segment", "entry", "audit", "rows")
    edited = _in_order(edited, _apply, kind, "segment long, place long, row string, new_role string")
    texts = rows.groupBy("row").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    repaired = edited.join(texts, "row", "left").select(
        F.col("conversation").alias(id_column), "segment", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return chosen.where("report is not null").select(F.col("conversation").alias(id_column), "report.*"), repaired


def conversation_digests(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, in lowercase hex, as ``repaired_sha256``.

    A hash needs its text in order, so one task reads a conversation, a turn at a time.
    """
    rows = repaired.select(F.col(id_column).alias("conversation"), "segment", "place", "role", "text")
    kind = rows.schema["conversation"].dataType.simpleString()
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "segment", "place")
    return _in_order(ordered, _digest, kind, "repaired_sha256 string").withColumnRenamed("conversation", id_column)
