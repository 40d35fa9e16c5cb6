"""Repair of broken conversations by the cheapest edits of their turns.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Each row is kept, given another
role or deleted, and empty turns may be inserted; every edit has a cost
(:data:`COSTS`).  Blank and repeated rows have to go, and a row whose text breaks
off costs more if it stays.  Of equally cheap repairs the one whose edits come
first by their initials is taken.

This is a Viterbi search over all rows of the table in order, with four states:
nothing yet, after a system, a user or an assistant turn.  It runs in parallel on
chunks of consecutive rows, whatever their conversations:

1. Each chunk runs backwards from speculative costs of what follows it: the four
   extreme ones, of which any real one is a minimum with constants added.
2. Where the four results differ only by constants, the costs before the chunk
   are known whatever follows.  The end of a conversation in a chunk ensures
   that, and mostly a few rows do.  Chunks left open are joined with what
   follows in fix-up passes, each over twice the distance, until none is left.
3. With the costs stitched together, each chunk traces its edits forwards from
   every state; the states between chunks are settled by the same passes.

So a conversation may be far larger than a task, and the passes grow with the
logarithm of its length at worst.  Texts take no part in this: they are moved
once, when the edits are applied.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from marketstar.operators.keys import assign_dense_keys

COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}  # delete, insert, keep, give another role
TRUNCATED = 5  # more for a row that stays though its text breaks off
CHUNK = 4096
_SPACE = " \t\n\x0b\x0c\r"

Costs = tuple[int, ...]
# States: 0 nothing yet, 1 system, 2 user, 3 assistant.
_TURN_AFTER = (2, 2, 3, 2)
_ENDING = (0, 2 * COSTS["I"], COSTS["I"], 0)
# Real costs c satisfy c[i] <= c[j] + _EXTREMES[j][i], so c is the minimum over j of c[j] + _EXTREMES[j].
_EXTREMES = ((0, 12, 7, 2), (0, 0, 5, 0), (5, 5, 0, 5), (0, 10, 5, 0))


def _moves(row: str, state: int) -> dict[str, tuple[int, int]]:
    """Cost and next state of each edit of a row: ``x`` has to go, capitals break off."""
    moves = {"D": (COSTS["D"], state)}
    if row != "x":
        more = TRUNCATED if row.isupper() else 0
        own = "?sua".find(row.lower())
        if own == _TURN_AFTER[state] or (own, state) == (1, 0):
            moves["K"] = COSTS["K"] + more, own
        moves["R"] = COSTS["R"] + more, _TURN_AFTER[state]
    return moves


@cache
def _before(row: str, last: str, after: Costs) -> Costs:
    """Costs before a row, from those after it; ``last`` is ``|`` for a conversation's last row."""
    if last == "|":
        after = tuple(after[0] + cost for cost in _ENDING)
    direct = [min(cost + after[to] for cost, to in _moves(row, state).values()) for state in range(4)]
    once = [min(direct[s], COSTS["I"] + direct[_TURN_AFTER[s]]) for s in range(4)]
    return tuple(min(once[s], COSTS["I"] + once[_TURN_AFTER[s]]) for s in range(4))


@cache
def _edit(row: str, last: str, after: Costs, state: int) -> tuple[str, int]:
    """The first cheapest edits at a row, with inserted turns around it, and the state they lead to."""
    before, edits = _before(row, last, after), ""
    if last == "|":
        after = tuple(after[0] + cost for cost in _ENDING)
    while True:
        moves = {edit: to for edit, (cost, to) in _moves(row, state).items() if cost + after[to] == before[state]}
        if "D" not in moves and before[state] == COSTS["I"] + before[_TURN_AFTER[state]]:
            edits, state = edits + "I", _TURN_AFTER[state]
            continue
        edit = min(moves)
        edits, state = edits + edit, moves[edit]
        return (edits + "I" * (_ENDING[state] // COSTS["I"]), 0) if last == "|" else (edits, state)


def _run_back(rows: str, after: Costs) -> tuple[list[Costs], int]:
    """Costs after each row and before the first, less their minimum, and the sum of what was taken off."""
    every, total = [after], 0
    for at in range(len(rows) - 2, -1, -2):
        costs = _before(rows[at], rows[at + 1], every[-1])
        low = min(costs)
        every.append(tuple(cost - low for cost in costs))
        total += low
    return every[::-1], total


def _trace(rows: str, after: Costs, state: int) -> tuple[list[str], int]:
    """The edits at each row, and the state after the last one."""
    every, edits = _run_back(rows, after)[0], []
    for k, costs in enumerate(every[1:]):
        edit, state = _edit(rows[2 * k], rows[2 * k + 1], costs, state)
        edits.append(edit)
    return edits, state


@F.pandas_udf(ArrayType(LongType()))
def _speculate(rows: pd.Series) -> pd.Series:
    """For each extreme the costs before the chunk, one after the other."""

    def run(chunk: str) -> list[int]:
        results = [_run_back(chunk, extreme) for extreme in _EXTREMES]
        return [cost + total for every, total in results for cost in every[0]]

    return rows.map(run)


@F.pandas_udf(ArrayType(LongType()))
def _exits(rows: pd.Series, after: pd.Series) -> pd.Series:
    """The state after the chunk for each state before it."""
    return pd.Series([[_trace(r, tuple(map(int, a)), state)[1] for state in range(4)] for r, a in zip(rows, after)])


@F.pandas_udf(ArrayType(StringType()))
def _edits(rows: pd.Series, after: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([_trace(r, tuple(map(int, a)), int(s))[0] for r, a, s in zip(rows, after, state)])


def _only_constants_apart(costs: Column) -> Column:
    """Whether the four cost vectors held in one array differ only by constants."""
    return F.forall(F.sequence(F.lit(0), F.lit(15)), lambda i: costs[i] - costs[i - i % 4] == costs[i % 4] - costs[0])


def _through(costs: Column, beyond: Column) -> Column:
    """The costs of a chunk and the next one taken as one; constants common to all are left out."""
    least = lambda i: F.array_min(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda j: beyond[i - i % 4 + j] + costs[4 * j + i % 4]))
    joined = F.transform(F.sequence(F.lit(0), F.lit(15)), least)
    return F.transform(joined, lambda cost: cost - F.array_min(joined))


def _settle(
    chunks: DataFrame, value: str, settled: Callable[[Column], Column], join: Callable[[Column, Column], Column], step: int
) -> DataFrame:
    """Fix-up passes: join the value of each open chunk with that of farther and farther ones until all are settled."""
    chunks = chunks.checkpoint()
    while chunks.where(~settled(F.col(value))).limit(1).count():
        beyond = chunks.select((F.col("chunk") - step).alias("chunk"), F.col(value).alias("beyond"))
        fixed = F.when(settled(F.col(value)) | F.col("beyond").isNull(), F.col(value)).otherwise(join(F.col(value), F.col("beyond")))
        chunks = chunks.join(beyond, "chunk", "left").withColumn(value, fixed).drop("beyond").checkpoint()
        step *= 2
    return chunks


def _neighbour(chunks: DataFrame, value: Column, name: str, step: int, missing: Column) -> DataFrame:
    """Add a value of the next (``step`` 1) or the previous (-1) chunk."""
    other = chunks.select((F.col("chunk") - step).alias("chunk"), value.alias(name))
    return chunks.join(other, "chunk", "left").withColumn(name, F.coalesce(name, missing))


def _cheapest_edits(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """``place`` and ``edits`` of each row, from its ``place`` (0, 1, ...) and two-character ``code``."""
    ordered = F.array_sort(F.collect_list(F.struct("place", "code")))
    chunks = rows.groupBy(F.expr(f"place div {chunk_rows}").alias("chunk")).agg(
        F.array_join(F.transform(ordered, lambda r: r["code"]), "").alias("rows")
    )
    chunks = _settle(chunks.withColumn("costs", _speculate("rows")), "costs", _only_constants_apart, _through, 1)
    nothing = F.array(*[F.lit(0).cast("long")] * 4)
    first = F.slice("costs", 1, 4)
    chunks = _neighbour(chunks, F.transform(first, lambda c: c - F.array_min(first)), "after", 1, nothing).drop("costs")
    same = lambda states: F.array_min(states) == F.array_max(states)
    follow = lambda states, earlier: F.transform(earlier, lambda state: F.get(states, state.cast("int")))
    # The first chunk starts with nothing before it, whatever its other states lead to.
    exits = F.when(F.col("chunk") == 0, F.transform("exits", lambda _: F.col("exits")[0])).otherwise(F.col("exits"))
    chunks = chunks.withColumn("exits", _exits("rows", "after")).withColumn("exits", exits)
    chunks = _neighbour(_settle(chunks, "exits", same, follow, -1), F.col("exits")[0], "state", -1, F.lit(0).cast("long"))
    edits = chunks.select("chunk", F.posexplode(_edits("rows", "after", "state")).alias("at", "edits"))
    return edits.select((F.col("chunk") * chunk_rows + F.col("at")).alias("place"), "edits")


_ORDER = ("turn", "role", "opening", "digest")


def _coded(turns: DataFrame) -> DataFrame:
    """Each row without its text, with its ``place`` in the table's order, its ``fault`` and its ``code``."""
    ended = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(F.coalesce(ended, F.lit("")) == "", "blank").when(~F.right(ended, F.lit(1)).isin(*".!?"), "truncated")
    placed = assign_dense_keys(turns.withColumn("fault", fault).drop("text"), ["conv", *_ORDER], "place", start=0)
    first = placed.groupBy("conv", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    last = placed.groupBy("conv").agg(F.max("place").alias("place")).select("place", F.lit(True).alias("last"))
    marked = placed.join(first, "place", "left").join(last, "place", "left")
    fault = F.when(F.col("first").isNull() & ~F.col("fault").eqNullSafe(F.lit("blank")), "duplicate").otherwise(F.col("fault"))
    initial = F.substring("role", 1, 1)
    row = F.when(initial.isin(*"sua"), initial).otherwise("o")
    row = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(row)).otherwise(row)
    marked = marked.withColumn("fault", fault)
    return marked.withColumn("code", F.concat(row, F.when(F.col("last"), "|").otherwise("-"))).drop("first", "last")


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", chunk_rows: int = CHUNK) -> DataFrame:
    """Every edit of every conversation: ``conversation``, ``edit``, ``turn``, ``given_role``, ``fault``, ``role`` and ``text``.

    ``edit`` is K, R, D or I (see :data:`COSTS`).  Rows with another edit than D,
    in the order given, are the repaired conversation.  Each partition holds whole
    conversations, one after the other and in order.  Inserted turns have no
    ``turn``, ``given_role`` or ``fault``, and their text is empty.

    Rows are taken by ``turn``, NULL first, and within a turn by role and text.  A
    row's ``fault`` is its first of: ``blank`` (no text but white space, or NULL),
    ``duplicate`` (role and text seen earlier in the conversation), ``truncated``
    (no full stop, exclamation or question mark at its end).  A NULL, empty or
    unknown role fits nowhere.  NULL is a conversation of its own.  Other columns
    are not read, and an empty table gives an empty result.
    """
    given = turns.select(
        F.col(conversation).alias("conv"),
        "turn",
        "role",
        F.substring("text", 1, 24).alias("opening"),
        F.unhex(F.md5(F.col("text").cast("binary"))).alias("digest"),
        "text",
    )
    coded = _coded(given).checkpoint()
    edited = coded.join(_cheapest_edits(coded, chunk_rows), "place").drop("code")
    # An edit and the text it applies to meet by sorting; rows that agree in all keys have the same text.
    texts = given.withColumns({"fault": F.lit(None).cast("string"), "place": F.lit(None).cast("long"), "edits": F.lit(None).cast("string")})
    edits = edited.withColumn("text", F.lit(None).cast("string"))
    both = texts.unionByName(edits).repartition("conv").sortWithinPartitions("conv", *_ORDER, F.col("place").asc_nulls_last())
    kept = both.select("conv", "turn", "role", "fault", "edits", "text")
    fields = {f.name: f.dataType.simpleString() for f in given.schema}
    schema = f"conv {fields['conv']}, edit string, turn {fields['turn']}, given_role string, fault string, role string, text string"
    return kept.mapInArrow(_apply_edits, schema).withColumnRenamed("conv", conversation)


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair the waiting edits with the texts after them, and give each turn its role."""
    waiting: deque[dict] = deque()
    conv, state = object(), 0
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["edits"] is not None:
                waiting.append(row)
                continue
            edited = waiting.popleft()
            if row["conv"] != conv:
                conv, state = row["conv"], 0
            for edit in edited["edits"]:
                made = {"conv": conv, "edit": edit, "role": None, "text": ""}
                if edit != "I":
                    made |= {"turn": row["turn"], "given_role": row["role"], "fault": edited["fault"], "text": row["text"]}
                if edit == "K":
                    made["role"], state = row["role"], "?sua".index(row["role"][0])
                elif edit != "D":
                    state = _TURN_AFTER[state]
                    made["role"] = ("", "", "user", "assistant")[state]
                out.append(made)
        kinds = {name: batch.schema.field(name).type for name in ("conv", "turn")}
        text = pa.string()
        fields = {"conv": kinds["conv"], "edit": text, "turn": kinds["turn"], "given_role": text, "fault": text, "role": text, "text": text}
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema(list(fields.items())))


class _Summary:
    """Running counts of one conversation's edits."""

    def __init__(self) -> None:
        self.turns, self.low, self.high, self.roles = 0, None, None, None
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.audit: list[str] = []
        self.transcript, self.started = sha256(), False

    def add(self, row: dict) -> None:
        self.audit.append(row["edit"])
        self.counts["cost"] += COSTS[row["edit"]]
        if row["edit"] != "I":
            if row["turn"] is not None and row["turn"] != self.high:
                self.turns, self.high = self.turns + 1, row["turn"]
                self.low = row["turn"] if self.low is None else self.low
            initial = (row["given_role"] or "")[:1]
            if self.roles is not None:
                self.counts["illegal"] += self.roles + initial not in ("su", "ua", "au")
            self.roles = initial
            if row["fault"]:
                self.counts[row["fault"]] += 1
            if row["fault"] == "truncated" and row["edit"] != "D":
                self.counts["cost"] += TRUNCATED
        if row["edit"] != "D":
            self.transcript.update(f"{chr(10) * self.started}{row['role']}:{row['text']}".encode())
            self.started = True

    def row(self, conv: object) -> dict:
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return {"conv": conv, "gaps": gaps, **self.counts, "audit": "".join(self.audit), "repaired_sha256": self.transcript.hexdigest()}


def summarise_repairs(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`, read as it comes, without a shuffle.

    ``gaps`` (missing turn numbers), the number of rows of each fault, ``illegal``
    (neighbours whose roles do not follow each other), ``cost``, ``audit`` (the
    edits' initials) and the digest of the repaired ``role:text`` lines.  Lines
    are digested as they pass, so a long conversation takes no more memory.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, summary, kind = None, None, None
        fields = lambda: [("conv", kind), *((name, pa.int64()) for name in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())]
        for batch in batches:
            done, kind = [], batch.schema.field("conv").type
            for row in batch.to_pylist():
                if summary is None or row["conv"] != conv:
                    if summary is not None:
                        done.append(summary.row(conv))
                    conv, summary = row["conv"], _Summary()
                summary.add(row)
            yield pa.RecordBatch.from_pylist(done, schema=pa.schema(fields()))
        if summary is not None:
            yield pa.RecordBatch.from_pylist([summary.row(conv)], schema=pa.schema(fields()))

    numbers = ", ".join(f"{name} long" for name in counts)
    kind = repaired.schema[conversation].dataType.simpleString()
    summaries = repaired.withColumnRenamed(conversation, "conv").mapInArrow(summarise, f"conv {kind}, {numbers}, audit string, repaired_sha256 string")
    return summaries.withColumnRenamed("conv", conversation)
