"""Repair the turn order of conversations with the fewest changes, and say which changes.

A sound conversation is empty or has an optional system turn and then user and assistant turns in
alternation, ending with an assistant turn. Dynamic programming from the end gives the least cost of every
rest of a conversation. Cheapest repairs are then paths in the graph of edits that lie on one, and each
spells its edits as letters. Nodes are ranked by the first 1, 2, 4, 8, ... letters of the least path from
them: twice the length joins the ranks of two nodes, the second found by a pointer that doubles as well.
The last ranks choose where the least path starts, and the pointers lead along it.

Only a letter for each turn comes together for a conversation, as it does in the result. Texts are joined
to their edits in parts of conversations, so that a very long one is shared by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.batches import add_columns
from quarry.llm.components import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5  # costs; the last is that of an unfinished turn that stays
NO_TURN = -(2**63)  # place of turns without a number
PART_BITS = 12  # so many last bits of a turn number don't part turns
ORDER = ["place", "role", "head", "key_1", "key_2"]

SPACE = r"\x20\x09-\x0D"

# Codes of turns: the initial of the role, in capitals if the text breaks off, a digit if the turn has to go.
WHOLE, BROKEN, GONE = "suao", "SUAO", "0123"
CODES = WHOLE + BROKEN + GONE
END = 0  # in place of a letter

# States of a repair: nothing is kept, the system turn comes, the first user turn comes, an assistant turn
# comes, a user turn or the end comes.
NOTHING, SYSTEM, FIRST, ANSWER, NEXT = range(5)
STARTS = [NOTHING, SYSTEM, FIRST]
WANTED = np.array([-1, 0, 1, 2, 1])  # role that a state waits for, as a place in WHOLE
THEN = np.array([NOTHING, FIRST, ANSWER, NEXT, ANSWER])
FREE = np.array([False, False, True, True, True])  # whether another turn can be changed or made to fit
NEVER = 2**60


@dataclass
class Repair:
    """``audit`` spells the edits. ``fates`` has a letter for each turn: ``-`` deleted, ``k`` kept, ``u`` or
    ``a`` given that role; in capitals if a turn is inserted before it. ``closing``: roles added at the end."""

    cost: int
    audit: str
    fates: str
    closing: str


def after_inserts(cost: np.ndarray) -> np.ndarray:
    """Least costs when turns may be inserted first; two of them lead through all states."""
    for _ in range(2):
        cost = np.minimum(cost, np.where(FREE, INSERT + cost[:, THEN], NEVER))
    return cost


def repair_all(codes: Sequence[str]) -> list[Repair]:
    """The cheapest repair of each conversation; of equally cheap ones, that whose letters come first.

    Conversations are worked on together, from their last turn to the first: layer t of the nodes has the
    states before the last t turns of all conversations with as many.
    """
    if not codes:
        return []
    order = sorted(range(len(codes)), key=lambda i: -len(codes[i]))
    lengths = np.array([len(codes[i]) for i in order])
    turns = [np.array(list(map(CODES.index, reversed(codes[i]))), np.int64) for i in order]

    end = np.full((len(codes), len(WANTED)), NEVER)
    end[:, [NOTHING, NEXT]] = 0
    costs = after_inserts(end)
    here = np.arange(end.size).reshape(end.shape)
    letters, targets = [np.where(costs == end, END, ord("I"))], [np.where(costs == end, here, here[:, THEN])]
    layers, layer_costs = [0], [costs]
    for t in range(1, lengths[0] + 1):
        active = np.searchsorted(-lengths, -t, "right")
        code = np.array([turn[t - 1] for turn in turns[:active]])[:, None]
        role, state = code % len(WHOLE), code // len(WHOLE)
        below, here = here[:active], here.max() + 1 + np.arange(active * len(WANTED)).reshape(active, -1)
        stays = np.choose(state, [KEEP, TRUNCATED, NEVER])
        delete, keep = DELETE + costs[:active], stays + costs[:active, THEN]
        change = np.where(FREE, REROLE + keep, NEVER)
        keep = np.where(role == WANTED, keep, NEVER)
        costs = after_inserts(np.minimum(np.minimum(delete, keep), change))
        choices = [costs == delete, costs == np.where(FREE, INSERT + costs[:, THEN], NEVER), costs == keep]
        letters.append(np.select(choices, [ord("D"), ord("I"), ord("K")], ord("R")))  # the least letter of a node
        targets.append(np.select(choices[:2], [below, here[:, THEN]], below[:, THEN]))
        layers.append(here[0, 0])
        layer_costs.append(costs)
    letter, target = (np.concatenate([a.ravel() for a in parts]) for parts in (letters, targets))

    rank, pointers = letter, [target]
    while letter[pointers[-1]].any():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])

    repairs = [Repair(0, "", "", "")] * len(codes)
    for k, (i, length) in enumerate(zip(order, lengths)):
        start_costs = layer_costs[length][k, STARTS]
        starts = layers[length] + k * len(WANTED) + np.flatnonzero(start_costs == start_costs.min())
        path = starts[[rank[starts].argmin()]]
        for pointer in pointers:  # from the first 1, 2, 4, ... nodes to as many more
            path = np.append(path, pointer[path])
        path = path[letter[path] != END]
        states = (path - np.array(layers)[np.searchsorted(layers, path, "right") - 1]) % len(WANTED)
        repairs[i] = spelled(int(start_costs.min()), letter[path].tolist(), WANTED[states].tolist())
    return repairs


def spelled(cost: int, letters: list[int], roles: list[int]) -> Repair:
    fates, waiting = [], []
    for letter, role in zip(letters, roles):
        if letter == ord("I"):
            waiting.append(WHOLE[role])
            continue
        fate = {ord("D"): "-", ord("K"): "k"}.get(letter) or WHOLE[role]
        fates.append(fate.upper() if waiting else fate)
        waiting = []
    return Repair(cost, bytes(letters).decode(), "".join(fates), "".join(waiting))


def misplaced(codes: str) -> int:
    """Neighbouring turns whose roles don't follow each other."""
    roles = [WHOLE[CODES.index(code) % len(WHOLE)] for code in codes]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def ordered(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns with a key for their conversation, and the columns ``ORDER`` that put them in order."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in (role_col, text_col))
    place = F.coalesce(F.col(turn_col).cast("long"), F.lit(NO_TURN))
    rows = turns.select(F.struct(F.col(conv_col).alias("id")).alias("conv"), place.alias("place"), role.alias("role"), text.alias("text"))
    keys = [F.substring("text", 1, 64).alias("head"), F.xxhash64("text").alias("key_1"), F.xxhash64("text", F.lit(1)).alias("key_2")]
    return rows.select("*", F.shiftright("place", PART_BITS).alias("part"), *keys)


def plan_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    Returns conv (a struct with the id), the counts gaps, blank, duplicate, truncated and illegal, the cost
    and audit of the repair, and what ``repaired_turns`` needs. Turns are taken by number, those without one
    first; turns that share a number go by role and text. A null role or text is a space. Conversations
    without an id count as one. No turns give no rows.
    """
    rows = ordered(turns, conv_col, turn_col, role_col, text_col)
    ends_well = F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    rows = rows.select("conv", "part", *ORDER, (~F.col("text").rlike(rf"[^{SPACE}]")).alias("is_blank"), (~ends_well).alias("is_broken"))
    different = rows.groupBy(*rows.columns).agg(F.count("*").cast("int").alias("n"))
    said = ["conv", "role", "key_1", "key_2"]
    again = different.groupBy(*said).agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    different = different.join(again, said, "left").withColumn("is_known", F.coalesce(F.col("place") > F.col("first"), F.lit(False)))

    role = F.when(F.substring("role", 1, 1).isin(*WHOLE[:3]), F.substring("role", 1, 1)).otherwise(WHOLE[3])
    gone = F.translate(role, WHOLE, GONE)
    code = F.when(F.col("is_blank") | F.col("is_known"), gone).when(F.col("is_broken"), F.upper(role)).otherwise(role)
    codes = F.concat(code, F.repeat(gone, F.col("n") - 1))
    copies = F.when(F.col("is_known"), F.col("n")).otherwise(F.col("n") - 1)
    number = F.when(F.col("place") != NO_TURN, F.col("place"))
    parts = different.groupBy("conv", "part").agg(
        F.sort_array(F.collect_list(F.struct(*ORDER, codes.alias("codes")))).codes.alias("codes"),
        F.min(number).alias("low"),
        F.max(number).alias("high"),
        F.size(F.collect_set(number)).alias("numbers"),
        F.sum(F.when(F.col("is_blank"), F.col("n")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("is_blank"), 0).otherwise(copies)).alias("duplicate"),
        F.sum((F.col("is_broken") & ~F.col("is_blank") & ~F.col("is_known")).cast("int")).alias("truncated"),
    )
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0))
    counts = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    part = F.struct("part", F.array_join("codes", "").alias("codes"))
    whole = parts.groupBy("conv").agg(gaps.alias("gaps"), *counts, F.sort_array(F.collect_list(part)).alias("parts"))

    def repairs(conversations: list[list[str]]) -> list:
        joined = ["".join(parts) for parts in conversations]
        found = repair_all(joined)
        fates = []
        for repair, parts in zip(found, conversations):
            ends = np.cumsum([0, *map(len, parts)])
            fates.append([repair.fates[a:b] for a, b in zip(ends, ends[1:])])
        return [list(map(misplaced, joined)), [r.cost for r in found], [r.audit for r in found], fates, [r.closing for r in found]]

    fields = "illegal long, cost long, audit string, fates array<string>, closing string"
    return stored(add_columns(whole, F.col("parts.codes"), fields, lambda: repairs), "repairs")


def repaired_turns(
    turns: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns of every repaired conversation: conv, place (orders them), role and text.

    ``plans`` come from ``plan_repairs`` of the same turns. Inserted turns have an empty text.
    """
    fates = plans.select("conv", F.explode(F.arrays_zip(F.col("parts.part").alias("part"), F.col("fates").alias("fates"))).alias("p")).select("conv", "p.*")
    number = F.row_number().over(Window.partitionBy("conv", "part").orderBy(*ORDER))
    rows = ordered(turns, conv_col, turn_col, role_col, text_col).withColumn("number", number).join(fates, ["conv", "part"])
    rows = rows.withColumn("fate", F.substr("fates", F.col("number"), F.lit(1))).where("fate <> '-'")
    given = F.when(F.lower("fate") == "u", "user").when(F.lower("fate") == "a", "assistant").otherwise(F.col("role"))
    missing = F.when(F.substring(given, 1, 1) == "u", "assistant").otherwise("user")

    def turn(after: int, role: Column, text: Column) -> Column:
        return F.struct(F.struct("part", "number", F.lit(after).alias("after")).alias("place"), role.alias("role"), text.alias("text"))

    own = turn(1, given, F.col("text"))
    both = F.when(F.lower("fate") == F.col("fate"), F.array(own)).otherwise(F.array(turn(0, missing, F.lit("")), own))
    last = F.struct(F.lit(2**63 - 1).alias("part"), F.col("pos").alias("number"), F.lit(1).alias("after"))
    added = plans.where("closing <> ''").select("conv", F.posexplode(F.split("closing", "")).alias("pos", "role")).where("role <> ''")
    added = added.select("conv", last.alias("place"), F.when(F.col("role") == "u", "user").otherwise("assistant").alias("role"), F.lit("").alias("text"))
    return rows.select("conv", F.explode(both).alias("t")).select("conv", "t.*").union(added)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in order: conv and sha256.

    A task reads its conversations line by line and holds one Arrow batch at a time.
    """
    lines = turns.select("conv", "place", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conv").sortWithinPartitions("conv", "place").select("conv", "line")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None

        def found(finished: list[tuple[object, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([c for c, _ in finished], kind), pa.array([d for _, d in finished], pa.string())], ["conv", "sha256"])

        for batch in batches:
            kind, finished = batch["conv"].type, []
            for conv, line in zip(batch["conv"].to_pylist(), batch["line"].to_pylist()):
                if digest is None or conv != current:
                    if digest is not None:
                        finished.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield found(finished)
        if digest is not None:
            yield found([(current, digest.hexdigest())])

    return lines.mapInArrow(run, T.StructType([lines.schema["conv"]]).add("sha256", "string"))
