"""Repairs conversations so that user and assistant take turns, by the cheapest edits.

A repaired conversation is empty, or reads (system) user assistant user assistant ...
Edits and their letters: K keeps a turn (free), R gives it the role that is due (3), D
deletes it (4), I inserts an empty turn of the role that is due (3). Blank and duplicate
turns must go; a truncated turn that stays costs 3 more. Of equally cheap audits, the strings
of these letters, the one that sorts first wins.

The search keeps the best audit for each of four states after every turn. Audits are linked
nodes that share their beginnings. A tie is settled where two audits first differ, found by
binary lifting over rolling hashes.

Long conversations are cut into blocks of turns. A block is solved for every state in which
it can begin; then the blocks of a conversation are chained by the same search, over a few
numbers a block. So no task needs a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.llm.store import stored

BLOCK_BITS = 14
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
RELABEL = INSERT = TRUNCATED = 3
DELETE = 4
# What must be inserted after the last turn in each state, and what it costs.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1


class Audits:
    """Strings of symbols as linked nodes; node 0 is the empty string."""

    def __init__(self) -> None:
        self.symbols: list = [None]
        self.hashes = [0]
        self.depths = [0]
        self.ancestors: list[list[int]] = [[]]  # 1, 2, 4, ... symbols shorter

    def extended(self, node: int, symbol: int) -> int:
        above, k = [node], 0
        while k < len(self.ancestors[above[k]]):
            above.append(self.ancestors[above[k]][k])
            k += 1
        self.symbols.append(symbol)
        self.hashes.append((self.hashes[node] * HASH_BASE + symbol + 1) % HASH_PRIME)
        self.depths.append(self.depths[node] + 1)
        self.ancestors.append(above)
        return len(self.symbols) - 1

    def _cut(self, node: int, depth: int) -> int:
        while self.depths[node] > depth:
            node = self.ancestors[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def _same(self, a: int, b: int) -> bool:
        """Equal strings. Searches keep one node for a string, so equal hashes of two nodes collide."""
        return self.hashes[a] == self.hashes[b] and a == b

    def before(self, a: int, b: int) -> bool:
        """Whether a's string sorts before b's."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._cut(a, depth), self._cut(b, depth)
        if self._same(x, y):
            return self.depths[a] < self.depths[b]
        for k in reversed(range(len(self.ancestors[x]))):
            if k < len(self.ancestors[x]) and not self._same(self.ancestors[x][k], self.ancestors[y][k]):
                x, y = self.ancestors[x][k], self.ancestors[y][k]
        return self.symbols[x] < self.symbols[y]

    def string(self, node: int) -> list[int]:
        found = []
        while node:
            found.append(self.symbols[node])
            node = self.ancestors[node][0]
        return found[::-1]

    def offer(self, best: dict, state: int, cost: int, parent: int, symbol: int) -> bool:
        """Puts the audit into ``best`` (state: (cost, node)) if it beats the one there."""
        held = best.get(state)
        if held and held[0] < cost:
            return False
        node = self.extended(parent, symbol)
        if held and held[0] == cost and not self.before(node, held[1]):
            return False
        best[state] = cost, node
        return True


@dataclass
class Way:
    """The best audit of a block from one state to another; ``rank`` orders those with one entry."""

    entry: int
    exit: int
    cost: int
    rank: int
    audit: str


def block_ways(turns: str, entries: range = range(4)) -> list[Way]:
    """Best audits of a block; ``turns`` has a letter for each turn.

    s, u, a: its role's initial, o: another one; upper case if truncated; x: it has to go.
    Audits end with the block's last turn, so none is the beginning of another.
    """
    found = []
    for entry in entries:
        audits, best = Audits(), {entry: (0, 0)}
        for turn in turns:
            while any([audits.offer(best, DUE[s], cost + INSERT, node, ord("I")) for s, (cost, node) in list(best.items())]):
                pass
            after: dict = {}
            extra, role = TRUNCATED * turn.isupper(), turn.lower()
            for state, (cost, node) in best.items():
                audits.offer(after, state, cost + DELETE, node, ord("D"))
                if role != "x":
                    if (state, role) in KEPT:
                        audits.offer(after, KEPT[state, role], cost + extra, node, ord("K"))
                    audits.offer(after, DUE[state], cost + extra + RELABEL, node, ord("R"))
            best = after
        strings = {state: "".join(map(chr, audits.string(node))) for state, (_, node) in best.items()}
        for rank, state in enumerate(sorted(strings, key=strings.get)):
            found.append(Way(entry, state, best[state][0], rank, strings[state]))
    return found


def chained(blocks: list[list]) -> tuple[int, list[tuple[int, int]], str]:
    """(cost, (entry, exit) of each block, insertions at the end) of a conversation's best audit.

    ``blocks`` holds for each block its ways as records with entry, exit, cost and rank.
    """
    audits, best = Audits(), {START: (0, 0)}
    for ways in blocks:
        after: dict = {}
        for way in ways:
            if way["entry"] in best:
                cost, node = best[way["entry"]]
                # Ranks compare only where all before is equal, and then the entries are equal too.
                audits.offer(after, way["exit"], cost + way["cost"], node, way["rank"] * 16 + way["entry"] * 4 + way["exit"])
        best = after
    end = None
    for state, (cost, node) in best.items():
        total = cost + INSERT * len(ENDINGS[state])
        if end is None or total < end[0] or total == end[0] and audits.before(node, end[1]):
            end = total, node, state
    return end[0], [(symbol >> 2 & 3, symbol & 3) for symbol in audits.string(end[1])], ENDINGS[end[2]]


def turn_edits(turns: str, audit: str, entry: int, ending: str) -> list[tuple]:
    """(letter, roles inserted before the turn, its new role, roles inserted after it) for a block's turns."""
    state, at, before, found = entry, 0, [], []
    for letter in audit:
        if letter == "I":
            state = DUE[state]
            before.append(ROLES[state])
            continue
        role = None
        if letter == "K":
            state = KEPT[state, turns[at].lower()]
        elif letter == "R":
            state = DUE[state]
            role = ROLES[state]
        found.append((letter, before, role, []))
        at, before = at + 1, []
    for _ in ending:
        state = DUE[state]
        found[-1][3].append(ROLES[state])
    return found


WAYS = "array<struct<entry:int,exit:int,cost:long,rank:int,audit:string>>"
CHAIN = "struct<cost:long,path:array<struct<entry:int,exit:int>>,ending:string>"
EDITS = "array<struct<edit:string,before:array<string>,role:string,after:array<string>>>"


def _ways(turns: str, whole: bool) -> list[tuple]:
    """A block's ways as rows; a whole conversation has only one beginning."""
    return [(w.entry, w.exit, w.cost, w.rank, w.audit) for w in block_ways(turns, range(1) if whole else range(4))]


def _faults(turns: DataFrame) -> DataFrame:
    """(conv, place, initial, fault) of each turn, by its first fault: blank, duplicate or truncated."""
    bare = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    light = turns.select(
        "conv", "place", F.left("role", F.lit(1)).alias("initial"), (bare == "").alias("blank"),
        (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated"), F.sha2(F.concat_ws("\n", "role", "text"), 256).alias("said"),
    )
    # Stored, so that Spark knows its size and can split a turn that is repeated very often.
    repeated = stored(
        light.groupBy("conv", "said").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated-turns"
    )
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("truncated"), "truncated")
    return light.join(repeated, ["conv", "said"], "left").select("conv", "place", "initial", fault.alias("fault"))


def repaired_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs ``turns`` (conv_id, turn, role, text); returns a report and the repaired turns.

    The report has a row per conversation: conv_id, gaps (turn numbers missing between its
    first and last), blank, duplicate, truncated (turns by their first fault), illegal
    (neighbours out of order), cost and audit. The repaired turns are (conv_id, place, step,
    edit, role, text), in the order of place and step.

    Turns are read by number, then role, then text; those without a number come first. Null
    roles and texts are empty. Roles count by their first letter (s, u, a). A repeated row is
    a duplicate turn. Rows without a conv_id are one conversation. Other columns are left out,
    and an empty table gives two empty ones.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ordered = stored(
        rows.repartitionByRange("conv", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions("conv", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id()),
        "ordered-turns",
    )
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    said = _faults(ordered).select("conv", "place", "fault", known.alias("initial"), letter.alias("letter"))
    blocks = stored(
        said.groupBy("conv", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
            F.min("place").alias("first_place"), F.sort_array(F.collect_list(F.struct("place", "initial", "letter"))).alias("turns"),
            *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        )
        .withColumn("initials", F.array_join("turns.initial", "")).withColumn("turns", F.array_join("turns.letter", "")),
        "turn-blocks",
    )
    cut = blocks.groupBy("conv").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    solved = stored(blocks.join(cut, "conv", "left").withColumn("ways", F.udf(_ways, WAYS, useArrow=True)("turns", F.col("n").isNull())).drop("n"), "block-audits")

    legal = F.lit("s(?=u)|u(?=a)|a(?=u)")
    summary = F.struct(
        "block", F.transform("ways", lambda w: w.dropFields("audit")).alias("ways"),
        F.concat(F.left("initials", F.lit(1)), F.lit("|"), F.right("initials", F.lit(1))).alias("ends"),
    )
    chains = stored(
        solved.groupBy("conv").agg(
            F.sort_array(F.collect_list(summary)).alias("blocks"), *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")],
            F.sum(F.length("initials") - F.regexp_count("initials", legal)).alias("unlike"),
        )
        .withColumn("illegal", F.col("unlike") - 1 - F.regexp_count(F.array_join("blocks.ends", ""), legal))
        .withColumn("chain", F.udf(chained, CHAIN, useArrow=True)("blocks.ways")),
        "conversation-audits",
    )
    last = F.col("at") == F.size("blocks") - 1
    path = chains.select("conv", "blocks", "chain.ending", F.posexplode("chain.path").alias("at", "way")).select(
        "conv", F.expr("blocks[at].block").alias("block"), "way", F.when(last, F.col("ending")).otherwise("").alias("ending")
    )
    chosen = stored(
        solved.join(path, ["conv", "block"]).select(
            "conv", "block", "first_place", "turns", "way.entry", "ending",
            F.expr("filter(ways, w -> w.entry = way.entry and w.exit = way.exit)[0].audit").alias("audit"),
        ),
        "chosen-audits",
    )
    audits = chosen.groupBy("conv").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("block", F.concat("audit", "ending").alias("audit")))).getField("audit"), "").alias("audit")
    )
    gaps = ordered.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps")
    )
    report = chains.join(audits, "conv").join(gaps, "conv").select(
        "conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "chain.cost", "audit"
    )

    edits = chosen.select("first_place", F.posexplode(F.udf(turn_edits, EDITS, useArrow=True)("turns", "audit", "entry", "ending")).alias("at", "e"))
    edits = edits.select((F.col("first_place") + F.col("at")).alias("place"), "e.*")
    inserted = lambda roles: F.transform(roles, lambda r: F.struct(F.lit("I").alias("edit"), r.alias("role"), F.lit("").alias("text")))
    own = F.struct(F.col("edit"), F.coalesce("new_role", "role").alias("role"), F.col("text"))
    repaired = ordered.join(edits.withColumnRenamed("role", "new_role"), "place").select(
        "conv.conv_id", "place",
        F.posexplode(F.concat(inserted("before"), F.when(F.col("edit") != "D", F.array(own)).otherwise(F.array().cast("array<struct<edit:string,role:string,text:string>>")), inserted("after"))).alias("step", "t"),
    )
    return report, repaired.select("conv_id", "place", "step", "t.*")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, joined by line breaks.

    The lines are hashed as they stream by, so a conversation of any length takes no memory.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(ids: list, digests: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(digests, pa.string())], ["conv_id", "sha256"])

        held, running = None, None
        for batch in batches:
            id_type, ids, digests = batch.column(0).type, [], []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is None or conv != held:
                    if running is not None:
                        ids.append(held)
                        digests.append(running.hexdigest())
                    held, running = conv, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield found(ids, digests)
        if running is not None:
            yield found([held], [running.hexdigest()])

    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return lines.select("conv_id", F.concat("role", F.lit(":"), "text")).mapInArrow(digest, f"conv_id {kind}, sha256 string")
