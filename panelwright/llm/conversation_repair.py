"""Cheapest repair of conversations whose turns are damaged or out of order.

A conversation should have an optional system turn, then pairs of a user and an assistant
turn.  Each turn is kept, given another role or deleted, and empty turns may be inserted, at the
least total cost.  Finding it is a shortest path through the few states of that pattern,
which turns step through one by one.

Conversations repeat each other's sequences of roles and faults.  So the turns are written as
symbols, and a grammar is learned that replaces the most frequent pairs of symbols by new ones
(Re-Pair).  Each symbol has one transfer matrix: the least cost from every state to every other,
over all turns that it stands for, and the way there.  A rule's matrix is the min-plus product of
its two parts' matrices, so work on a frequent sequence is shared by all conversations.  Sequences
that the grammar does not cover are still handled exactly, by more steps.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from panelwright.llm.storage import numbered_as_written, stored
from panelwright.llm.words import SPACES

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 1, 2, 5, 5
#: Roles by initial; any other initial counts as "x".
ROLES = "suax"
FAULTS = ["none", "blank", "duplicate", "truncated"]
#: One letter for each pair of role and fault.
SYMBOLS = "ABCDEFGHIJKLMNOP"
#: Where each state leads: nothing yet, after a system, user and assistant turn.
STEPS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
COMPLETE = (0, 3)
LEGAL_PAIRS = ("su", "ua", "au")
#: Turns of a conversation that are taken as one sequence of symbols.
BLOCK = 4096
#: Blocks whose edits are laid out together.
BLOCKS_AT_ONCE = 1000
#: The grammar grows in so many passes over the sequences, by so many rules at most in each.
PASSES, RULES_PER_PASS = 6, 16
FIRST_RULE = 0x4E00


@dataclass
class Symbol:
    """What holds for the turns that a symbol stands for, by state before and after them."""

    cost: list          # least cost, or None where there is no way
    part: list          # edits as text, or the state between the two parts of a rule
    order: list         # rank of the edits among those from the same state
    faults: Counter     # turns by fault, and pairs of neighbours that are out of order
    first: str          # initial of the first and of the last role
    last: str
    parts: tuple = ()   # the two symbols of a rule


def _ranked(texts: list) -> list:
    """Ranks of the entries that are not None; those are distinct, and none begins another."""
    places = {x: i for i, x in enumerate(sorted(x for x in texts if x is not None))}
    return [places.get(x, 0) for x in texts]


def turn_symbol(role: str, fault: str) -> Symbol:
    """The matrix of one turn: any inserted turns before it, then the turn's own edit."""
    best: list[list] = [[None] * 4 for _ in STEPS]
    for start in range(4):
        reached = [(start, 0, "")]
        for state, cost, edits in reached:
            if len(edits) < 2:
                reached += [(to, cost + INSERT, edits + "I") for turn, to in STEPS[state].items() if turn != "s"]
            ways = [(state, DELETE, "D")]
            if fault in ("none", "truncated"):
                extra = CUT_SHORT if fault == "truncated" else 0
                ways += [(to, extra + (KEEP if turn == role else REROLE), "K" if turn == role else "R")
                         for turn, to in STEPS[state].items() if turn == role or turn != "s"]
            for to, price, edit in ways:
                found = (cost + price, edits + edit)
                if best[start][to] is None or found < best[start][to]:
                    best[start][to] = found
    texts = [[x and x[1] for x in row] for row in best]
    return Symbol([[x and x[0] for x in row] for row in best], texts, list(map(_ranked, texts)),
                  Counter() if fault == "none" else Counter([fault]), role, role)


def joined(left: Symbol, right: Symbol, parts: tuple) -> Symbol:
    """The min-plus product of two symbols' matrices; of equally cheap edits the least in ASCII order counts."""
    cost, part, order = ([[None] * 4 for _ in STEPS] for _ in range(3))
    for i in range(4):
        for j in range(4):
            ways = [(left.cost[i][k] + right.cost[k][j], left.order[i][k], k) for k in range(4)
                    if left.cost[i][k] is not None and right.cost[k][j] is not None]
            if ways:
                cost[i][j], _, part[i][j] = min(ways)
        order[i] = _ranked([None if k is None else (left.order[i][k], right.order[k][j]) for j, k in enumerate(part[i])])
    faults = left.faults + right.faults + Counter(["illegal"] * (left.last + right.first not in LEGAL_PAIRS))
    return Symbol(cost, part, order, faults, left.first, right.last, parts)


@dataclass
class Grammar:
    """Rules (pair, new symbol) in the order in which they apply, and the matrices of all symbols."""

    rules: list[tuple[str, str]] = field(default_factory=list)
    symbols: dict[str, Symbol] = field(default_factory=lambda: {
        SYMBOLS[4 * i + j]: turn_symbol(role, fault) for i, role in enumerate(ROLES) for j, fault in enumerate(FAULTS)})

    def add(self, pair: str) -> None:
        name = chr(FIRST_RULE + len(self.rules))
        self.symbols[name] = joined(self.symbols[pair[0]], self.symbols[pair[1]], tuple(pair))
        self.rules.append((pair, name))

    def shortened(self, turns: str, since: int = 0) -> str:
        for pair, name in self.rules[since:]:
            turns = turns.replace(pair, name)
        return turns

    def edits(self, symbol: str, start: int, end: int) -> str:
        """The edits that a symbol's matrix stands for, put together from those of its parts."""
        found, waiting = [], [(symbol, start, end)]
        while waiting:
            name, i, j = waiting.pop()
            entry = self.symbols[name]
            if entry.parts:
                k = entry.part[i][j]
                waiting += [(entry.parts[1], k, j), (entry.parts[0], i, k)]
            else:
                found.append(entry.part[i][j])
        return "".join(found)


@dataclass
class Walk:
    """The cheapest edits of one conversation, block by block."""

    grammar: Grammar
    cost: list = field(default_factory=lambda: [0, None, None, None])
    order: list = field(default_factory=lambda: [0] * 4)
    faults: Counter = field(default_factory=Counter)
    last: str = ""
    blocks: list = field(default_factory=list)

    def add(self, turns: str) -> None:
        """Go through a block, noting for each symbol the state from which each state was reached."""
        shortened, came = self.grammar.shortened(turns), bytearray()
        for name in shortened:
            step = self.grammar.symbols[name]
            cost, source = [None] * 4, [0] * 4
            for j in range(4):
                ways = [(self.cost[k] + step.cost[k][j], self.order[k], k) for k in range(4)
                        if self.cost[k] is not None and step.cost[k][j] is not None]
                if ways:
                    cost[j], _, source[j] = min(ways)
            self.order = _ranked([None if c is None else (self.order[k], step.order[k][j]) for j, (c, k) in enumerate(zip(cost, source))])
            self.cost = cost
            came.append(source[0] | source[1] << 2 | source[2] << 4 | source[3] << 6)
            self.faults.update(step.faults)
            self.faults["illegal"] += bool(self.last) and self.last + step.first not in LEGAL_PAIRS
            self.last = step.last
        self.blocks.append((shortened, came))

    def finish(self) -> tuple[int, list[str]]:
        """The least cost and the edits of each block; turns inserted at the very end belong to the last one."""
        ends = []
        for state, cost in enumerate(self.cost):
            more = 0 if state in COMPLETE else 1 if state == 2 else 2
            if cost is not None:
                ends.append((cost + INSERT * more, self.order[state], state, "I" * more))
        cost, _, state, tail = min(ends)
        edits = []
        for shortened, came in reversed(self.blocks):
            found = []
            for name, sources in zip(reversed(shortened), reversed(came)):
                source = sources >> 2 * state & 3
                found.append(self.grammar.edits(name, source, state))
                state = source
            edits.append("".join(reversed(found)) + tail)
            tail = ""
        return cost, edits[::-1]


def _pair_counts(blocks: DataFrame, grammar: Grammar) -> DataFrame:
    """How often each two symbols stand side by side after the grammar's rules have been applied."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for turns, n in Counter(batch.column(0).to_pylist()).items():
                turns = grammar.shortened(turns)
                for a, b in zip(turns, turns[1:]):
                    found[a + b] += n
        yield pa.RecordBatch.from_pydict({"pair": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    return blocks.select("turns").mapInArrow(run, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def learned_grammar(blocks: DataFrame) -> Grammar:
    """Rules for the most frequent pairs of symbols in ``turns``; pairs of one pass share no symbol."""
    grammar = Grammar()
    for _ in range(PASSES):
        pairs = _pair_counts(blocks, grammar).filter("n > 1").orderBy(F.desc("n"), "pair").limit(16 * RULES_PER_PASS).collect()
        used: set[str] = set()
        for pair in (r["pair"] for r in pairs):
            if used.isdisjoint(pair) and len(used) < 2 * RULES_PER_PASS:
                used.update(pair)
                grammar.add(pair)
        if not used:
            break
    return grammar


def ordered_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows in order, with their number ``at``; and, without their texts, each row's ``fault`` and ``symbol``.

    Rows are in order of conv_id, turn, role and text, nulls first.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
                        F.col("text").cast("string").alias("text"))
    # a short part of the text is enough to split many rows of one turn between tasks
    near = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 20))
    placed = numbered_as_written(stored(near.sortWithinPartitions("conv_id", "turn", "role", "text"), "ordered_turns"), "at")
    shown = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES.decode()))
    marked = placed.select("conv_id", "turn", "at", "role", F.sha2("text", 256).alias("digest"), (shown == "").alias("blank"),
                           F.right(shown, F.lit(1)).isin(".", "!", "?").alias("ended"))
    firsts = marked.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(~F.col("ended"), "truncated").otherwise("none"))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    number = 4 * F.instr(F.lit(ROLES), initial) + F.array_position(F.lit(FAULTS), fault) - 4
    symbol = F.substring(F.lit(SYMBOLS), number.cast("int"), F.lit(1))
    return placed, marked.join(firsts, "at", "left").select("conv_id", "turn", "at", fault.alias("fault"), symbol.alias("symbol"))


def _cheapest_edits(blocks: DataFrame, grammar: Grammar) -> DataFrame:
    """Each block's edits, and what holds for its whole conversation."""
    def solve(turns: tuple[str, ...]) -> tuple[int, list[str], Counter]:
        walk = Walk(grammar)
        for block in turns:
            walk.add(block)
        return *walk.finish(), walk.faults

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(100_000)(solve)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple] = []
        for conversation, group in groupby(rows, key=itemgetter(0)):
            _, first, turns = zip(*group)
            cost, edits, faults = (known if len(turns) == 1 and len(turns[0]) <= 64 else solve)(turns)
            kept = [len(x) - x.count("D") for x in edits]
            for at, x, before in zip(first, edits, accumulate(kept, initial=0)):
                out.append((conversation, at, x, before, sum(kept) % 2, cost, *(faults[f] for f in (*FAULTS[1:], "illegal"))))
            if len(out) > 10_000:
                yield batch_of(out)
                out = []
        yield batch_of(out)

    schema = T.StructType([blocks.schema["conv_id"], *T.StructType.fromDDL(
        "first long, edits string, before long, system int, cost long, blank long, duplicate long, truncated long, illegal long").fields])
    kinds = to_arrow_schema(schema)
    batch_of = lambda out: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * len(kinds), kinds.types)],
                                                      schema=kinds)
    placed = blocks.select("conv_id", "first", "turns").repartition("conv_id").sortWithinPartitions("conv_id", "first")
    return placed.mapInArrow(run, schema)


def _edited_turns(edited: DataFrame) -> DataFrame:
    """A row per turn that remains or is inserted; ``at`` is null for inserted ones, ``new_role`` for kept ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), BLOCKS_AT_ONCE):
                ids, first, edits, before, system = batch.slice(lo, BLOCKS_AT_ONCE).columns
                edit = np.frombuffer("".join(edits.to_pylist()).encode(), "S1")
                ends = np.cumsum(pc.binary_length(edits).to_numpy())
                owner = np.repeat(np.arange(len(edits)), np.diff(ends, prepend=0))
                # turns of the same block up to each edit, and those of them that remain
                counted = lambda which: (total := np.concatenate([[0], np.cumsum(which)]))[1:] - total[np.insert(ends, 0, 0)[owner]]
                at = first.to_numpy()[owner] + counted(edit != b"I") - 1
                position = before.to_numpy()[owner] + counted(edit != b"D") - 1
                role = np.where((position - system.to_numpy()[owner]) % 2 == 0, "user", "assistant")
                left = np.flatnonzero(edit != b"D")
                edit = edit[left]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(owner[left])), pa.array(position[left]), pa.array(at[left], mask=edit == b"I"),
                     pa.array(role[left], pa.string(), mask=edit == b"K"), pa.array(edit.astype(str), pa.string())],
                    names=["conv_id", "position", "at", "new_role", "edit"])

    schema = T.StructType([edited.schema["conv_id"], *T.StructType.fromDDL("position long, at long, new_role string, edit string").fields])
    return edited.select("conv_id", "first", "edits", "before", "system").mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the turns of the repaired conversations.

    ``turns`` has conv_id, turn (a number), role and text; other columns are ignored.  A turn has
    the first fault that applies: ``blank`` (no visible character), ``duplicate`` (role and text of an
    earlier turn) or ``truncated`` (not ending in ``.``, ``!`` or ``?``).  Blank and duplicate turns
    are always deleted; a truncated one that stays costs extra.  Null roles are unknown roles, null
    texts are blank, and rows without a conv_id make up one conversation.

    The report has conv_id; ``gaps``, turn numbers missing between the first and the last; the number of turns
    with each fault; ``illegal``, neighbours whose roles do not follow each other; the ``cost``; and ``audit``,
    the initials of the edits in order (keep, rerole, delete, insert).  The repaired turns have conv_id,
    ``position`` from 0, role, text and ``edit``; a conversation that loses all turns has none.
    An empty table gives two empty ones.
    """
    placed, marked = ordered_turns(turns)
    marked = stored(marked, "marked_turns")
    lines = F.array_sort(F.collect_list(F.struct("at", "symbol")))
    blocks = stored(marked.groupBy("conv_id", F.floor(F.col("at") / BLOCK).alias("block"))
                    .agg(F.min("at").alias("first"), F.array_join(F.transform(lines, lambda x: x["symbol"]), "").alias("turns")), "turn_blocks")
    edited = stored(_cheapest_edits(blocks, learned_grammar(blocks)), "turn_edits")

    whole = ["cost", "blank", "duplicate", "truncated", "illegal"]
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("first", "edits"))), lambda x: x["edits"]), "")
    costs = edited.groupBy("conv_id").agg(audit.alias("audit"), *(F.max(c).alias(c) for c in whole))
    numbers = marked.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    numbers = numbers.select(F.col("conv_id").alias("__id"), F.coalesce("gaps", F.lit(0).cast("long")).alias("gaps"))
    report = costs.join(numbers, F.col("conv_id").eqNullSafe(F.col("__id"))).select("conv_id", "gaps", *whole[1:], "cost", "audit")

    texts = placed.select(F.col("at").alias("__at"), "role", "text")
    repaired = (_edited_turns(edited).join(texts, F.col("at") == F.col("__at"), "left")
                .select("conv_id", "position", F.coalesce("new_role", "role").alias("role"),
                        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"), "edit"))
    return report, repaired


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``sha256`` per conversation of its lines ``role:text``, joined by line feeds, in order of ``position``.

    A hash follows its text from start to end, so a conversation is hashed by one task, which
    reads it piece by piece and never holds it whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, kind = None, None, None
        done: list[tuple] = []
        for batch in batches:
            kind = batch.column(0).type
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is None or conversation != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conversation, hashlib.sha256(line)
                else:
                    running.update(b"\n" + line)
        if running is not None:
            done.append((current, running.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], kind), pa.array([x[1] for x in done])], names=["conv_id", "sha256"])

    line = F.encode(F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))), "utf-8")
    rows = turns.select("conv_id", "position", line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return rows.select("conv_id", "line").mapInArrow(run, T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())]))
