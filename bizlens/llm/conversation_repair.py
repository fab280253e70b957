"""Cheapest repair of the turn structure of conversations, with an audit of every edit.

A sound conversation is an optional system turn and then pairs of a user and an assistant
turn. Faulty ones are repaired by keeping, re-labelling, deleting or inserting turns at the
least total cost.

What a repair costs depends only on each turn's role and fault, one letter per turn, so a
conversation is reduced to a short signature. Signatures are sorted by their ends and read
from there. Those that end alike share the nodes of one automaton, and nodes from which every
continuation costs the same are one. A node holds, for each place in the grammar, the
cost to finish and the next edit of the best audit, worked out once for all conversations.
Turns with their texts are shuffled once, to apply the edits; no conversation is held in
memory as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import cut_lineage

BLANKS = " \t\n\x0b\f\r"
DELETE_COST, RELABEL_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1

#: Places in the grammar: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEEP = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (ASSISTANT, "u"): USER}
#: The place after the turn that an inserted or re-labelled turn can be.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE_AT = {USER: "user", ASSISTANT: "assistant"}
_NEVER = 1 << 60

_FAULTS = ("blank", "duplicate", "truncated")
_LETTER = {"": str.lower, "truncated": str.upper}
_FLUSH_ROWS = 2000


# --- signatures ------------------------------------------------------------------------

def _turns(conversations: DataFrame, conversation: str) -> DataFrame:
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return conversations.select(F.col(conversation).alias("conv"), F.col("turn").cast("long").alias("turn"),
                                role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _signed(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order."""
    done, current, state = [], object(), None

    def finished() -> tuple:
        first, last, distinct, faults, illegal, letters = state
        gaps = last - first + 1 - distinct if distinct else 0
        return (current, gaps, *faults, illegal, letters.decode())

    for batch in batches:
        for conv, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if state is None or conv != current:
                if state is not None:
                    done.append(finished())
                current, state, before = conv, [None, None, 0, [0, 0, 0], 0, bytearray()], ""
            if turn is not None and turn != state[1]:
                state[0], state[1], state[2] = turn if state[0] is None else state[0], turn, state[2] + 1
            if fault:
                state[3][_FAULTS.index(fault)] += 1
            state[4] += bool(before) and before + initial not in ("su", "ua", "au")
            letter = initial if initial in ("s", "u", "a") else "o"
            state[5] += (_LETTER[fault](letter) if fault in _LETTER else "x").encode()
            before = initial or " "
        if len(done) >= _FLUSH_ROWS:
            yield _batch(done, schema)
            done = []
    if state is not None:
        done.append(finished())
    yield _batch(done, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _streamed(df: DataFrame, function, fields: str) -> DataFrame:
    """``df`` through a function of Arrow batches; ``conv`` keeps its type."""
    from pyspark.sql.pandas.types import to_arrow_schema
    target = df.sparkSession.createDataFrame([], f"conv {df.schema['conv'].dataType.simpleString()}, {fields}").schema
    arrow = to_arrow_schema(target)
    return df.mapInArrow(lambda batches: function(batches, arrow), target)


def conversation_signatures(conversations: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Faults and signature of every conversation; one row each, its id as ``conv``.

    Turns are read by ``turn`` (null first); ties by role, then by a digest of the text.
    Only the digest of a text is shuffled.
    """
    turns = _turns(conversations, conversation)
    ending = F.rtrim(F.col("text"), F.lit(BLANKS))
    marks = turns.select("conv", "turn", "role", "digest", (ending == "").alias("blank"),
                         (~F.substring(ending, -1, 1).isin(".", "!", "?")).alias("truncated"))
    seen = Window.partitionBy("conv", "role", "digest").orderBy("turn")
    fault = (F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate")
              .when(F.col("truncated"), "truncated").otherwise(""))
    ordered = (marks.repartition("conv").withColumn("copy", F.row_number().over(seen))
                    .sortWithinPartitions("conv", "turn", "role", "digest", "copy"))
    return _streamed(ordered.select("conv", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")),
                     _signed, "gaps long, blank long, duplicate long, truncated long, illegal long, signature string")


# --- automaton -------------------------------------------------------------------------

def _with_inserts(options: list[tuple]) -> tuple:
    """Best (cost, edit, next place) per place when turns may be inserted first.

    Each edit leads to one next place, so the audit with the least first letter is the least.
    """
    best = list(options)
    for _ in range(len(options)):
        best = [min(options[at], (INSERT_COST + best[_NEXT[at]][0], "I", _NEXT[at])) for at in range(4)]
    return tuple(best)


@cache
def _end() -> tuple:
    accepted = {START, ASSISTANT}
    return _with_inserts([(0, "", at) if at in accepted else (_NEVER, "", at) for at in range(4)])


@cache
def _node(letter: str, costs: tuple[int, ...]) -> tuple[int, tuple]:
    """The node before ``letter`` when finishing costs ``costs`` after it: least cost and options.

    Costs are relative to the least one, so the number of different nodes is small however
    long the conversations are.
    """
    options = []
    for at in range(4):
        edits = [(DELETE_COST + costs[at], "D", at)]
        if letter != "x":
            extra = TRUNCATED_COST * letter.isupper()
            kept = _KEEP.get((at, letter.lower()))
            if kept is not None:
                edits.append((extra + costs[kept], "K", kept))
            edits.append((extra + RELABEL_COST + costs[_NEXT[at]], "R", _NEXT[at]))
        options.append(min(edits))
    best = _with_inserts(options)
    least = min(cost for cost, _, _ in best)
    return least, tuple((cost - least, edit, after) for cost, edit, after in best)


def _audit(nodes: list[tuple]) -> str:
    """Edits along the path from the last node (the whole signature) to the first (its end)."""
    edits, at, depth = [], START, len(nodes) - 1
    while True:
        _, edit, after = nodes[depth][at]
        if not edit:
            return "".join(edits)
        edits.append(edit)
        depth -= edit != "I"
        at = after


def _repaired(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Cost and audit of each signature; they arrive sorted by their reversed letters.

    ``nodes`` is the path of the signature at hand from its end. The next one keeps the part
    it shares and adds only its own nodes.
    """
    path, nodes, bases, audit = "", [_end()], [0], ""
    for batch in batches:
        rows = []
        for values in zip(*(c.to_pylist() for c in batch.columns)):
            letters = values[-1]
            if letters != path or not audit:
                shared = _shared_length(path, letters)
                del nodes[shared + 1:], bases[shared + 1:]
                for letter in letters[shared:]:
                    least, node = _node(letter, tuple(cost for cost, _, _ in nodes[-1]))
                    nodes.append(node)
                    bases.append(bases[-1] + least)
                path, audit = letters, _audit(nodes)
            rows.append((*values[:-1], bases[-1] + nodes[-1][START][0], audit))
        yield _batch(rows, schema)


def _shared_length(a: str, b: str) -> int:
    if b.startswith(a):
        return len(a)
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def cheapest_repairs(signatures: DataFrame) -> DataFrame:
    """The signatures' rows with ``cost`` and ``audit`` of the cheapest repair.

    ``audit`` has one letter per edit in order: K keep, R re-label, D delete, I insert; of
    equally cheap ones it is the first in ASCII order. Conversations with one signature may
    lie in several partitions, so a frequent one is no hot spot.
    """
    info = [c for c in signatures.columns if c != "signature"]
    ordered = (signatures.withColumn("reversed", F.reverse("signature"))
                         .repartitionByRange("reversed", "conv").sortWithinPartitions("reversed", "conv"))
    fields = ", ".join(f"{c} long" for c in info if c != "conv")
    return _streamed(ordered.select(*info, "reversed"), _repaired, f"{fields}, cost long, audit string")


# --- applying the edits ----------------------------------------------------------------

def _edited(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Turns after repair; each conversation's audit arrives before its turns."""
    edits, at, place, conv, rows = iter(""), START, 0, None, []

    def emit(edit: str, role: str, text: str) -> None:
        nonlocal at, place
        if edit == "K":
            at = _KEEP[at, role[:1]]
        else:
            at = _NEXT[at]
            role = _ROLE_AT[at]
        rows.append((conv, place, role, text, edit))
        place += 1

    def insert_until_turn() -> str:
        for edit in edits:
            if edit != "I":
                return edit
            emit(edit, "", "")
        return ""

    for batch in batches:
        for key, role, text, audit in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is not None:
                insert_until_turn()
                edits, at, place, conv = iter(audit), START, 0, key
                continue
            edit = insert_until_turn()
            if edit != "D":
                emit(edit, role, text)
        yield _batch(rows, schema)
        rows.clear()
    insert_until_turn()
    yield _batch(rows, schema)


def repaired_turns(conversations: DataFrame, repairs: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """The turns after repair: ``conv``, ``place`` (from 0), ``role``, ``text``, ``edit``.

    A conversation's rows lie in one partition, one after the other and in order.
    """
    turns = _turns(conversations, conversation).withColumn("audit", F.lit(None).cast("string"))
    audits = repairs.select("conv", *[F.lit(None).cast(turns.schema[c].dataType).alias(c)
                                      for c in ("turn", "role", "text", "digest")], "audit")
    ordered = turns.unionByName(audits).repartition("conv").sortWithinPartitions(
        "conv", F.col("audit").isNull(), "turn", "role", "digest")
    return _streamed(ordered.select("conv", "role", "text", "audit"), _edited,
                     "place long, role string, text string, edit string")


def _digests(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    for batch in batches:
        rows = []
        for key, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                if digest:
                    rows.append((conv, digest.hexdigest()))
                conv, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _batch(rows, schema)
    if digest:
        yield _batch([(conv, digest.hexdigest())], schema)


def repair_report(conversations: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: faults found, cost and audit of its repair, digest of the result.

    Columns: the id, ``gaps`` (turn numbers missing between the first and the last), turns
    that are ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (the last
    character that is not blank ends no sentence), each turn counted once in that order;
    ``illegal`` (neighbours whose roles don't follow each other), ``cost``, ``audit`` and
    ``repaired_sha256`` (of the lines ``role:text`` after repair).

    Blank and duplicate turns are always deleted. A null role or text counts as one blank, a
    null turn number comes first, a null id is one conversation, and other columns are
    ignored. A conversation that loses every turn has the digest of an empty text. An empty
    table gives an empty report.
    """
    repairs = cut_lineage(cheapest_repairs(conversation_signatures(conversations, conversation)))
    digests = _streamed(repaired_turns(conversations, repairs, conversation).select("conv", "place", "role", "text"),
                        _digests, "repaired_sha256 string").withColumnRenamed("conv", "of")
    return repairs.join(digests, F.col("conv").eqNullSafe(F.col("of")), "left").select(
        F.col("conv").alias(conversation), "gaps", *_FAULTS, "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
