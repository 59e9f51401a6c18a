"""Repair of the turn structure of conversations at least cost.

A training conversation has an optional system turn, then user and assistant
turns in alternation, ending with the assistant. Damaged ones are repaired by
edits, one letter each: K keeps a turn (cost 0), R gives it the role that fits
(1), D deletes it (2), and I inserts an empty turn (5). Blank and repeated turns
must go; a truncated turn costs 5 more if it stays.

The cheapest edits follow from the costs to go, which are computed backwards.
Only the vectors at checkpoints, one for about every square root of the turns,
are stored; walking forward, each block between two checkpoints is computed
again and the least letter that keeps to the cheapest cost is taken. Spark
finds each turn's faults and packs them into one character, so that a
conversation is planned from a short text, whatever the length of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmworks.session import cut_lineage

ROLES = ("system", "user", "assistant")

#: Faults of a turn; the first that applies counts.
FAULTS = ("none", "blank", "duplicate", "truncated")

#: Number of turns packed by one task at a time.
RUN_TURNS = 4_096

KEEP, RELABEL, DELETE, INSERT = "KRDI"

#: What a conversation ends with so far: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)

#: The role that fits after each of these, and what follows then. It is the only one that can be inserted or given.
FITS = (USER, USER, ASSISTANT, USER)


def choices(code: int, costs, after: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn with their cost to go and what the conversation ends with then, least letter first.

    `code` is the turn's packed role and fault, `costs` are the costs to go after it.
    """
    role, fault = divmod(code, 4)
    yield DELETE, 2 + costs[after], after
    if fault in (1, 2):
        return
    extra = 5 if fault == 3 else 0
    fits = FITS[after]
    if role == fits or (role == SYSTEM and after == NOTHING):
        yield KEEP, extra + costs[role], role
    yield RELABEL, 1 + extra + costs[fits], fits


def with_inserts(costs: list[int]) -> list[int]:
    """Costs to go when turns may be inserted first; two in a row never pay more than once around."""
    for _ in range(2):
        costs = [min(cost, 5 + costs[FITS[state]]) for state, cost in enumerate(costs)]
    return costs


def before(code: int, costs) -> list[int]:
    """Costs to go before a turn, from those after it."""
    return with_inserts([min(cost for _, cost, _ in choices(code, costs, state)) for state in range(4)])


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Least cost of repairing a conversation, and the ASCII-least edits that reach it.

    `codes` has one hexadecimal digit for each turn: 4 x role + fault.
    """
    turns = [int(c, 16) for c in codes]
    block = max(1, isqrt(len(turns)))
    end = with_inserts([0, 1 << 60, 1 << 60, 0])  # a conversation may be empty or end with the assistant
    checkpoints, costs = {len(turns): end}, end
    for i in range(len(turns) - 1, -1, -1):
        costs = before(turns[i], costs)
        if i % block == 0:
            checkpoints[i] = costs
    total, state, edits = costs[NOTHING], NOTHING, []
    for start in range(0, len(turns), block):
        stop = min(start + block, len(turns))
        to_go = [checkpoints[stop]]
        for i in range(stop - 1, start, -1):
            to_go.append(before(turns[i], to_go[-1]))
        current = checkpoints[start]
        for i in range(start, stop):
            rest = to_go.pop()
            while True:
                found = {edit: after for edit, cost, after in choices(turns[i], rest, state) if cost == current[state]}
                if 5 + current[FITS[state]] == current[state]:
                    found[INSERT] = FITS[state]
                edit = min(found)
                edits.append(edit)
                state = found[edit]
                if edit != INSERT:
                    break
            current = rest
    while end[state]:
        edits.append(INSERT)
        state = FITS[state]
    return total, "".join(edits)


def _turn_order() -> list[Column]:
    """Order of the turns of a conversation: by turn, NULL first; equal ones by role and text."""
    return [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _with_digest(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation.

    `turns` has conv_id, turn, role and text; other columns are ignored. Returns
    conv_id, gaps (missing turn numbers), blank, duplicate, truncated (turns by
    their first fault), illegal (neighbours whose roles cannot follow each
    other), cost and edits. NULL roles and texts count as empty, a NULL conv_id
    is a conversation. An empty table gives no rows.

    Turns are numbered and packed in key ranges, so a very long conversation is
    spread over tasks until one character is left of each turn.
    """
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    initial = F.substring("role", 1, 1)
    narrow = _with_digest(turns).select(
        "conv_id", "turn", "role", "digest", last.alias("last"), F.monotonically_increasing_id().alias("row"))
    placed = cut_lineage(narrow.repartitionByRange(n, *_turn_order(), "row").sortWithinPartitions(*_turn_order(), "row")
                         .withColumn("place", F.monotonically_increasing_id()).drop("row"))
    firsts = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first_place")).select("first_place")
    fault = (F.when(F.col("last") == "", 1).when(F.col("first_place").isNull(), 2)
             .when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
    coded = placed.join(firsts, F.col("place") == F.col("first_place"), "left").select(
        "conv_id", "place", F.lower(F.hex(role * 4 + fault)).alias("code"))

    def packed(group: DataFrame, order: str, text: str) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct(order, text)))
        return group.agg(F.array_join(F.transform(parts, lambda p: p[text]), "").alias("codes"))

    runs = packed(coded.groupBy("conv_id", F.floor(F.col("place") / RUN_TURNS).alias("run")), "place", "code")
    codes = packed(runs.groupBy("conv_id"), "run", "codes")
    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))

    def plan(batches):
        import pyarrow as pa

        for batch in batches:
            rows = []
            for text in batch.column("codes").to_pylist():
                faults = text.translate(FAULT_OF)
                roles = text.translate(ROLE_OF)
                legal = sum(roles.count(pair) for pair in ("su", "ua", "au"))
                rows.append((*(faults.count(str(i)) for i in (1, 2, 3)), len(text) - 1 - legal, *cheapest_edits(text)))
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *columns],
                                             ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits"])

    same = codes.withColumnRenamed("conv_id", "of_conv")
    return numbers.join(same, F.col("conv_id").eqNullSafe(F.col("of_conv"))).select("conv_id", "gaps", "codes").mapInArrow(
        plan, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string")


#: Fault digit and role letter of every packed turn.
FAULT_OF = {ord(f"{code:x}"): str(code % 4) for code in range(16)}
ROLE_OF = {ord(f"{code:x}"): "xsua"[code // 4] for code in range(16)}


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 0), role, text and the edit of every turn that stays.

    The turns of a conversation follow each other in one partition, in order.
    They are streamed, so memory holds one plan and no texts.
    """
    rows = _with_digest(turns).withColumn("edits", F.lit(None).cast("string")).unionByName(
        plans.select("conv_id", "edits"), allowMissingColumns=True)
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("conv_id"), F.col("edits").isNull(), *_turn_order()[1:]]

    def apply(batches):
        import pyarrow as pa

        edits, at, state, position = "", 0, NOTHING, 0
        for batch in batches:
            out = []

            def add(conv, role, text, edit):
                nonlocal position, state
                out.append((conv, position, role, text, edit))
                position += 1
                state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]

            def inserted(conv):
                nonlocal at
                while at < len(edits) and edits[at] == INSERT:
                    add(conv, ROLES[FITS[state] - 1], "", INSERT)
                    at += 1

            for conv, role, text, plan in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "edits"))):
                if plan is not None:
                    edits, at, state, position = plan, 0, NOTHING, 0
                    inserted(conv)
                    continue
                edit = edits[at]
                at += 1
                if edit == KEEP:
                    add(conv, role, text, edit)
                elif edit == RELABEL:
                    add(conv, ROLES[FITS[state] - 1], text, edit)
                inserted(conv)
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("conv_id", "position", "role", "text", "edit"), r)) for r in out],
                schema=pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()),
                                  ("text", pa.string()), ("edit", pa.string())]))

    return (rows.repartition(n, "conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text", "edits")
            .mapInArrow(apply, "conv_id long, position long, role string, text string, edit string"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, of its turns as `role:text` joined by line feeds.

    Reads the output of `repaired_turns` as it is partitioned. A digest covers
    its conversation from the first to the last turn, so one task follows a
    conversation, holding one turn at a time. Conversations without turns have
    no row.
    """
    def digests(batches):
        import pyarrow as pa

        current, running, done = None, None, []
        for batch in batches:
            for conv, position, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if position == 0:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], pa.int64()), pa.array([d for _, d in done])],
                                                 ["conv_id", "sha256"])
                done = []
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([running.hexdigest()])],
                                             ["conv_id", "sha256"])

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(digests, "conv_id long, sha256 string")
