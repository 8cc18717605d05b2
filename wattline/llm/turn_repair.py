"""Repairing the turn order of conversations with the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and
an assistant turn.  Turns can be kept, given another role, deleted, or
inserted empty.  The repair is the cheapest derivation under a grammar in
Chomsky normal form: a nonterminal (p, q) stands for edits that lead from
state p to state q of the turn order, and (p, q) -> (p, r) (r, q) joins two
neighbouring spans.  The cell of a span holds, for every (p, q), the least
cost and, among equal ones, the first audit in code point order.

Cells are worked out from single turns upwards, by span length.  A conversation
may pass through any state between two turns, so every derivation of a span can
be split at any turn: one split in the middle finds the best, and n turns need
about n cells.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Costs of the edits, whose initials form the audit, and of a truncated turn that stays.
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: From state and role initial to the next state: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
ORDER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FINAL = (0, 3)
#: Spans of up to this many turns are remembered from one conversation to the next.
SHORT_SPAN = 16
BLANKS = " \t\n\x0b\x0c\r"

Cells = dict[tuple[int, int], tuple[int, str]]


class Repair(NamedTuple):
    cost: int
    audit: str
    opens_with_system: bool


def _joined(left: Cells, right: Cells) -> Cells:
    found: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            if more := right.get((r, q)):
                found[p, q] = min(found.get((p, q), (1 << 62, "")), (cost + more[0], audit + more[1]))
    return found


def _insertions() -> Cells:
    """Between two turns any number of turns can be inserted; more than one round of the states never pays."""
    once: Cells = {(p, p): (0, "") for p in range(4)}
    once |= {(p, q): (INSERT, "I") for (p, role), q in ORDER.items() if role != "s"}
    return _joined(_joined(once, once), once)


INSERTIONS = _insertions()


@lru_cache(maxsize=1 << 16)
def _short_span(codes: str) -> Cells:
    return _span(codes)


def _span(codes: str) -> Cells:
    if len(codes) > 1:
        half = 1 << (len(codes) - 1).bit_length() - 1
        cells = _short_span if half <= SHORT_SPAN else _span
        return _joined(cells(codes[:half]), cells(codes[half:]))
    turn: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if codes != "x":
        extra = TRUNCATED if codes.isupper() else 0
        for (p, role), q in ORDER.items():
            if role == codes.lower():
                turn[p, q] = (extra, "K")
            elif role != "s":
                turn[p, q] = min(turn.get((p, q), (1 << 62, "")), (RELABEL + extra, "R"))
    return _joined(_joined(INSERTIONS, turn), INSERTIONS)


def cheapest_repair(codes: str) -> Repair:
    """The repair of a conversation given as one letter a turn (see ``marked_turns``)."""
    if not codes:
        return Repair(0, "", False)
    cells = _span(codes)
    cost, audit = min(cells[0, q] for q in FINAL if (0, q) in cells)
    deleted = len(audit) - len(audit.lstrip("D"))
    return Repair(cost, audit, audit[deleted:deleted + 1] == "K" and codes[deleted].lower() == "s")


def marked_turns(rows: DataFrame) -> DataFrame:
    """Turns (``conv_id``, ``turn``, ``role``, ``text``) with their ``position``, first ``fault`` and one-letter ``code``.

    Turns stand in the order of ``turn``, nulls first; of equal ones by role and
    a digest of the text.  Faults: ``blank`` without any character but white
    space, ``duplicate`` when role and text stood earlier, ``truncated`` when the
    text does not end in a full stop, exclamation or question mark.  A null role
    or text is an empty one.  Codes: x for turns that must go, else the role's
    initial (o for other roles), in upper case for truncated turns.
    ``illegal`` marks turns that may not follow the one before.  A conversation
    is sorted in one task, which spills what does not fit.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    end = F.rtrim(text, F.lit(BLANKS))
    rows = rows.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.substring(role, 1, 1).alias("initial"),
        F.when(end == "", "blank").when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated").alias("flaw"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest")).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "digest", "copy")
    rows = rows.withColumn("copy", F.row_number().over(copies)).withColumns({
        "position": F.row_number().over(order), "before": F.lag("initial").over(order)})
    fault = F.when(F.col("flaw") == "blank", "blank").when(F.col("copy") > 1, "duplicate").otherwise(F.col("flaw"))
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(letter)).otherwise(letter)
    illegal = F.col("before").isNotNull() & ~F.concat("before", "initial").isin("su", "ua", "au")
    return rows.select("conv_id", "turn", "position", "role", "text", fault.alias("fault"), code.alias("code"), illegal.alias("illegal"))


def fault_counts(turns: DataFrame) -> DataFrame:
    """Per conversation of ``marked_turns``: missing turn numbers (``gaps``), turns by fault, and ``illegal`` ones."""
    counted = {name: F.count_if(F.col("fault") == name) for name in ("blank", "duplicate", "truncated")}
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    return turns.groupBy("conv_id").agg(gaps.cast("long").alias("gaps"), *[n.alias(name) for name, n in counted.items()],
                                        F.count_if("illegal").alias("illegal"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str]]:
    """Each conversation's id and codes; its rows follow one another, in any number of batches."""
    current, held = None, []
    for batch in batches:
        runs, start = pc.run_end_encode(batch.column("conv_id")), 0
        codes = "".join(batch.column("code").to_pylist())
        for conv_id, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if held and conv_id != current:
                yield current, "".join(held)
                held = []
            current, start = conv_id, held.append(codes[start:end]) or end
    if held:
        yield current, "".join(held)


def repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of ``marked_turns``: ``cost``, ``audit`` and ``opens_with_system``.

    A conversation comes as a stream of one letter a turn.
    """
    kind = turns.schema["conv_id"].dataType
    id_type = to_arrow_type(kind)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for several in batched(_conversations(batches), 1000):
            ids, costs, audits, systems = zip(*[(conv_id, *cheapest_repair(codes)) for conv_id, codes in several])
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(costs, pa.int64()), pa.array(audits, pa.string()),
                                              pa.array(systems, pa.bool_())], ["conv_id", "cost", "audit", "opens_with_system"])

    ordered = turns.select("conv_id", "position", "code").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(parse, f"conv_id {kind.simpleString()}, cost long, audit string, opens_with_system boolean")


def repaired_turns(turns: DataFrame, repaired: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` from 1, ``edit`` (K, R or I), ``role`` and ``text``.

    The edits are dealt out to the turns by conversation and position, so a
    conversation of any length is spread over many tasks.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (audit, system) in enumerate(zip(batch.column("audit").to_pylist(), batch.column("opens_with_system").to_pylist())):
                letters = np.frombuffer(audit.encode(), np.uint8)
                stays = letters != ord("D")
                letters, position = letters[stays], np.cumsum(letters != ord("I"))[stays]
                place = np.arange(1, len(letters) + 1)
                roles = np.where((place - system) % 2 == 1, "user", "assistant").astype(object)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("conv_id")[k].as_py()] * len(place), batch.schema.field("conv_id").type), pa.array(place),
                     pa.array(position, mask=letters == ord("I")), pa.array([chr(x) for x in letters], pa.string()),
                     pa.array(roles, pa.string(), mask=letters == ord("K"))], ["_conv_id", "place", "_position", "edit", "_role"])

    made = repaired.mapInArrow(edits, f"_conv_id {kind}, place long, _position long, edit string, _role string")
    same = F.col("_conv_id").eqNullSafe(F.col("conv_id")) & (F.col("_position") == F.col("position"))
    found = made.join(turns.select("conv_id", "position", "role", "text"), same, "left")
    return found.select(F.col("_conv_id").alias("conv_id"), "place", "edit", F.coalesce("_role", "role").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
