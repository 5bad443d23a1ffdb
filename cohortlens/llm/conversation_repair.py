"""Repair of damaged conversations by the cheapest edits.

A whole conversation opens with at most one system turn and then alternates between user and assistant,
ending with the assistant.  Each turn may be kept, given another role or deleted, and empty turns may be inserted.
Iterative-deepening A* finds the edits: a depth-first search in alphabetical order of the edits' initials, under a cost
bound that grows until a path is accepted.  States that failed keep the lowest cost that could still succeed from them,
so they are not searched again under a bound below it.

Turns stay spread over the tasks.  Only one letter for the role and one for the fault of each turn are gathered per
conversation, as many as the list of its edits has.  The texts then stream past these edits in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.frames import materialize, text_key
from cohortlens.operators.ranking import numbered_rows

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: Where a conversation stands: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: What completes a conversation after its last turn, and its cost.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
#: Turns per search.  Longer conversations are searched from the back, stretch by stretch.
STRETCH = 16
#: Turns whose letters are gathered first; the groups of a conversation are joined afterwards.
GROUP = 4096

ORDER = ["turn", "role", "text_key"]


def next_role(state: int) -> str:
    """The only role, besides an opening system turn, that may follow."""
    return "assistant" if state == USER else "user"


def _moves(place: int, state: int, role: str, fault: str) -> Iterator[tuple[str, int, int, int]]:
    """Edits in alphabetical order: initial, cost, next place, next state."""
    spoken = FOLLOWS[state, next_role(state)[0]]
    yield "D", DELETE, place + 1, state
    yield "I", INSERT, place, spoken
    if fault not in "bd":
        extra = TRUNCATED * (fault == "t")
        if (state, role) in FOLLOWS:
            yield "K", extra, place + 1, FOLLOWS[state, role]
        yield "R", REROLE + extra, place + 1, spoken


def _search_stretch(roles: str, faults: str, after: dict[int, int]) -> dict[int, tuple[int, str, int]]:
    """For each state before the stretch: the least cost to the conversation's end, the edits and the state behind them.

    ``after`` holds the least cost that remains in each state behind the stretch.
    """
    size, failed = len(roles), {}
    due = [min(after.values())] * (size + 1)
    for place in reversed(range(size)):
        due[place] = due[place + 1] + {"b": DELETE, "d": DELETE, "t": TRUNCATED}.get(faults[place], 0)

    def least(place: int, state: int) -> int:
        return after[state] if place == size else failed.get((place, state), due[place])

    def search(place: int, state: int, left: int) -> tuple[str, int] | None:
        if least(place, state) > left:
            return None
        if place == size:
            return "", state
        beyond = []
        for letter, cost, at, then in _moves(place, state, roles[place], faults[place]):
            found = search(at, then, left - cost) if cost <= left else None
            if found:
                return letter + found[0], found[1]
            beyond.append(cost + least(at, then))
        failed[place, state] = min(beyond)
        return None

    routes = {}
    for state in ENDINGS:
        while not (found := search(0, state, bound := least(0, state))):
            pass
        routes[state] = bound, *found
    return routes


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; among equally cheap ones, those first in ASCII order.

    ``roles`` has the initial of each turn's role, ``faults`` a letter per turn: b(lank), d(uplicate), t(runcated) or ``-``.
    """
    after = {state: INSERT * len(ending) for state, ending in ENDINGS.items()}
    stretches = []
    for begin in reversed(range(0, len(roles), STRETCH)):
        routes = _search_stretch(roles[begin : begin + STRETCH], faults[begin : begin + STRETCH], after)
        after = {state: cost for state, (cost, _, _) in routes.items()}
        stretches.append(routes)
    state, edits = START, []
    for routes in reversed(stretches):
        _, letters, state = routes[state]
        edits.append(letters)
    return after[START], "".join(edits) + ENDINGS[state]


@F.pandas_udf(T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())]))
def _plan(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(r, f) for r, f in zip(roles, faults)], columns=["cost", "audit"])


def _tidy(turns: DataFrame) -> DataFrame:
    """The four columns with NULL roles and texts as one space, ``text_key`` and ``conv``, a key that is never NULL."""
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    return rows.withColumns({"text_key": text_key(F.col("text")), "conv": F.struct("conv_id")})


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  A conversation's turns are taken by
    ``turn``, NULL first, and equal ones by role and a hash of the text.  A turn's first fault counts: blank, duplicate
    (role and text were there earlier) or truncated (the text doesn't end with ``.``, ``!`` or ``?``).

    Columns: ``gaps`` (numbers missing between the first and the last turn), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours
    whose roles may not follow each other), ``cost`` and ``audit``, the initials of the edits Keep, Rerole, Delete and Insert.
    A NULL role or text is one space, and rows without a ``conv_id`` are one conversation.  A long text or conversation is no special case.  An empty table gives an empty result.
    """
    text = F.rtrim("text", F.lit(BLANKS))
    ends = F.right(text, F.lit(1))
    initial = F.left("role", F.lit(1))
    keys = _tidy(turns).select(
        "conv", *ORDER, (text == "").alias("blank"), (~ends.isin(".", "!", "?")).alias("truncated"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
    )
    placed = numbered_rows(keys, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text_key")], ["conv"], rank="place")
    firsts = placed.groupBy("conv", "role", "text_key").agg(F.min("place").alias("place")).select("conv", "place", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(F.col("truncated"), "t").otherwise("-")
    letters = placed.join(firsts, ["conv", "place"], "left").select("conv", "turn", "place", "initial", fault.alias("fault"))

    def joined(column: str, by: str) -> F.Column:
        listed = F.array_sort(F.collect_list(F.struct(by, column)))
        return F.array_join(listed.getField(column), "").alias(column)

    groups = letters.groupBy("conv", F.expr(f"place div {GROUP}").alias("group")).agg(joined("initial", "place"), joined("fault", "place"))
    words = groups.groupBy("conv").agg(joined("initial", "group"), joined("fault", "group"))
    spans = placed.groupBy("conv", "turn").agg(F.lit(1).alias("one")).groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    legal = F.lit(0)
    for pair in ("su", "ua", "au"):
        legal = legal + (F.length("initial") - F.length(F.replace("initial", F.lit(pair), F.lit(pair[0]))))
    counts = [(F.length("fault") - F.length(F.replace("fault", F.lit(x[0])))).cast("long").alias(x) for x in ("blank", "duplicate", "truncated")]
    return words.join(spans, "conv").withColumn("plan", _plan("initial", "fault")).select(
        "conv.conv_id", "gaps", *counts, (F.length("initial") - 1 - legal).cast("long").alias("illegal"), "plan.cost", "plan.audit"
    )


def _batch(rows: list[tuple], *fields: pa.Field) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def _replay(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns of each conversation after its edits; the row with the edits comes before its turns."""
    conv, edits, state = None, iter(()), START

    def written(until_next_turn: bool, role: str = "", text: str = "") -> Iterator[tuple]:
        """Inserted turns up to the next edit of a given turn, and that turn unless it is deleted."""
        nonlocal state
        for edit in edits:
            if edit != "D":
                new = role if edit == "K" else next_role(state)
                state = FOLLOWS[state, new[0]]
                yield conv, new, text if edit != "I" else ""
            if until_next_turn and edit != "I":
                return

    fields = None
    for batch in parts:
        fields, rows = [batch.schema.field(c) for c in ("conv_id", "role", "text")], []
        for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is None:
                rows += written(True, role, text)
            else:
                rows += written(False)
                conv, edits, state = conv_id, iter(audit), START
        yield _batch(rows, *fields)
    if fields:
        yield _batch(list(written(False)), *fields)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``role`` and ``text`` of every turn after the edits of :func:`plan_repairs`.

    The turns of a conversation lie in one partition, one after the other in their order.  They stream through the
    task, so a conversation of any length takes no more memory than its list of edits.
    """
    rows = _tidy(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), *ORDER, "text")
    heads = plans.select("conv_id", "audit").withColumns({c: F.lit(None).cast(rows.schema[c].dataType) for c in [*ORDER, "text"]})
    both = heads.unionByName(rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text_key"
    )
    schema = T.StructType([rows.schema["conv_id"], T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return both.select("conv_id", "audit", "role", "text").mapInArrow(_replay, schema)


def _hash_turns(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, state, fields = None, None, None
    for batch in parts:
        fields, done = [batch.schema.field("conv_id"), pa.field("sha256", pa.string())], []
        for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            line = f"{role}:{text}".encode("utf-8", "surrogatepass")
            if state and conv_id == conv:
                state.update(b"\n" + line)
                continue
            if state:
                done.append((conv, state.hexdigest()))
            conv, state = conv_id, hashlib.sha256(line)
        yield _batch(done, *fields)
    if state:
        yield _batch([(conv, state.hexdigest())], *fields)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines, for turns as :func:`repaired_turns` gives them.

    The digest is fed turn by turn.  A conversation without turns has no row.
    """
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())])
    return repaired.select("conv_id", "role", "text").mapInArrow(_hash_turns, schema)


def summarize_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text for every ``conv_id`` of ``conversations``.

    Columns are those of :func:`plan_repairs` and ``repaired_sha256``.  A conversation without ``turns`` has no faults, no edits and an empty text.
    """
    plans = materialize(plan_repairs(turns))
    digests = conversation_digests(repaired_turns(turns, plans))
    key = F.struct("conv_id").alias("conv")
    every = conversations.select(key).distinct()
    found = plans.select(key, *plans.columns[1:]).join(digests.select(key, "sha256"), "conv", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return every.join(found, "conv", "left").select(
        "conv.conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
