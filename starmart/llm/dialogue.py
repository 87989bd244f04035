"""Repair the structure of conversations at the lowest cost.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's
turn, or nothing.  Turns can be kept, given another role, deleted or inserted, each at a cost.
A batch of conversations is repaired at once:

1. going backwards, find the lowest cost to complete each conversation from each of its turns
   and each state of the grammar;
2. keep the edits (arcs between these nodes) that lie on cheapest completions, and rank them by the
   letters of the next 1, 2, 4, ... edits.  An arc's rank of twice the length follows from its own
   and that of the best arc where it leads, so pointers double with the ranks;
3. each node's arc of the lowest rank is on the least of the cheapest paths; read that path
   off the doubled pointers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)  # the role a conversation has reached
#: The state that a kept turn leads to, by state and role (other, system, user, assistant); -1 where it can't stay.
KEPT = np.array([[-1, SYSTEM, USER, -1], [-1, -1, USER, -1], [-1, -1, -1, ASSISTANT], [-1, -1, USER, -1]])
#: The state that an inserted or renamed turn leads to.
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: What it costs to complete a conversation that has no turns left.
CLOSING = np.array([0, 4, 2, 0])
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Edits in the order of their letters, the end of the conversation first.
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
END, D, I, K, R = range(5)
_NEVER = 1 << 40

_RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role:string,text:string>>"
)


def _completion(first: np.ndarray, role: np.ndarray, dead: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Lowest cost to complete each conversation, by place and state.  Each has one place more than turns."""
    sizes = np.diff(first)
    ends = first[1:] + np.arange(len(sizes))
    togo = np.empty((first[-1] + len(sizes), 4), np.int64)
    togo[ends] = CLOSING
    by_size = np.argsort(-sizes, kind="stable")
    ends, ascending = ends[by_size], np.sort(sizes)
    for back in range(1, int(sizes.max(initial=0)) + 1):
        at = ends[: len(sizes) - np.searchsorted(ascending, back)] - back
        after = togo[at + 1]
        target = KEPT[:, role[at]].T
        kept = np.where(target >= 0, np.take_along_axis(after, np.maximum(target, 0), 1), _NEVER)
        stays = np.minimum(kept, after[:, NEXT] + RENAME) + cut[at, None]
        best = np.minimum(after + DELETE, np.where(dead[at, None], _NEVER, stays))
        for _ in range(2):  # more than two insertions in a row never pay
            best = np.minimum(best, best[:, NEXT] + INSERT)
        togo[at] = best
    return togo


def _arcs(togo: np.ndarray, last: np.ndarray, role: np.ndarray, dead: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edits on cheapest completions: source node, letter and target node, by source."""
    place, state = np.divmod(np.arange(togo.size), 4)
    after = np.minimum(place + 1, len(togo) - 1)
    flat, open_end = togo.ravel(), ~last[place]
    kept = KEPT[state, role[place]]
    renamed = 4 * after + NEXT[state]
    stays = open_end & ~dead[place]
    edits = [
        (END, ~open_end & (flat == 0), np.arange(togo.size), np.zeros(togo.size, np.int64)),
        (D, open_end, 4 * after + state, DELETE),
        (I, flat > 0, 4 * place + NEXT[state], INSERT),
        (K, stays & (kept >= 0), 4 * after + np.maximum(kept, 0), cut[place]),
        (R, stays, renamed, RENAME + cut[place]),
    ]
    found = []
    for letter, possible, target, price in edits:
        source = np.flatnonzero(possible & (flat[target] + price == flat))
        found.append(np.stack([source, np.full(len(source), letter), target[source]]))
    source, letter, target = np.concatenate(found, axis=1)
    order = np.argsort(source, kind="stable")
    return source[order], letter[order], target[order]


def _least_paths(source: np.ndarray, letter: np.ndarray, target: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The arcs of the least path from each start, and each path's first place among them, with their number at the end."""
    first = np.flatnonzero(np.diff(source, prepend=-1))
    number = np.cumsum(np.diff(source, prepend=-1) != 0) - 1

    def least(rank: np.ndarray) -> np.ndarray:
        """The arc of the lowest rank of each node."""
        return np.lexsort((rank, number))[first]

    node = np.full(int(source[-1]) + 1, -1)
    node[source[first]] = np.arange(len(first))
    rank, ahead, steps = letter, node[target], (letter != END).astype(np.int64)
    best = least(rank)
    pointers = [ahead[best]]
    while steps[best[ahead]].any():
        follow = best[ahead]
        _, rank = np.unique(rank * (int(rank.max()) + 1) + rank[follow], return_inverse=True)
        ahead, steps = ahead[follow], steps + steps[follow]
        best = least(rank)
        pointers.append(ahead[best])
    begin = node[starts]
    lengths = steps[best[begin]]
    borders = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(begin, lengths)
    offset = np.arange(borders[-1]) - np.repeat(borders[:-1], lengths)
    for k, pointer in enumerate(pointers):
        jump = (offset >> k & 1) > 0
        at[jump] = pointer[at[jump]]
    return best[at], borders


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch["rows"]
        rows = lists.flatten()
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
        sizes, roles, texts = np.diff(first), rows.field("role"), rows.field("text")
        conversation = np.repeat(np.arange(len(sizes)), sizes)

        is_true = lambda flags: flags.to_numpy(zero_copy_only=False).astype(bool)
        initial = np.zeros(len(rows), np.int64)
        for state, start in ((SYSTEM, "s"), (USER, "u"), (ASSISTANT, "a")):
            initial[is_true(pc.starts_with(roles, start))] = state
        blank = ~is_true(pc.match_substring_regex(texts, r"[^\t-\r ]"))
        codes = [pc.dictionary_encode(x).indices.to_numpy(zero_copy_only=False).astype(np.int64) for x in (roles, texts)]
        keys = (conversation * (len(rows) + 1) + codes[1]) if len(rows) else conversation
        _, keys = np.unique(keys, return_inverse=True)
        _, earliest = np.unique(keys * (len(rows) + 1) + codes[0], return_index=True)
        duplicate = ~blank
        duplicate[earliest] = False
        dead = blank | duplicate
        truncated = ~dead & ~is_true(pc.match_substring_regex(texts, r"[.!?][\t-\r ]*\z"))

        # From here on, each conversation has one more place, its end.
        places = np.arange(len(rows)) + conversation
        ends = first[1:] + np.arange(len(sizes))
        last = np.zeros(len(rows) + len(sizes), bool)
        last[ends] = True
        role, gone, cut = (np.zeros(len(last), kind) for kind in (np.int64, bool, np.int64))
        role[places], gone[places], cut[places] = initial, dead, truncated
        togo = _completion(first, role, gone, cut)
        source, letter, target = _arcs(togo, last, role, gone, cut)
        starts = 4 * (first[:-1] + np.arange(len(sizes)))
        path, borders = _least_paths(source, letter, target, starts)
        edit, reached = letter[path], target[path] % 4
        audit = LETTERS[edit].tobytes().decode()

        stay = edit != D
        of_row = np.full(len(last), -1)
        of_row[places] = np.arange(len(rows))
        row = of_row[source[path] // 4][stay]
        inserted, renamed = edit[stay] == I, edit[stay] != K
        names = pa.concat_arrays([roles, pa.array(["user", "assistant"])])
        new_roles = names.take(pa.array(np.where(renamed, len(rows) + reached[stay] - USER, row)))
        new_texts = pc.fill_null(texts.take(pa.array(row, mask=inserted)), "")
        kept = np.concatenate([[0], np.cumsum(stay)])[borders]
        turns = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), pa.StructArray.from_arrays([new_roles, new_texts], ["role", "text"]))

        count = lambda flags: pa.array(np.bincount(conversation[flags], minlength=len(sizes)), pa.int64())
        pair = np.flatnonzero(np.diff(conversation) == 0)
        legal = np.isin(4 * initial[pair] + initial[pair + 1], [4 * SYSTEM + USER, 4 * USER + ASSISTANT, 4 * ASSISTANT + USER])
        illegal = np.zeros(len(rows), bool)
        illegal[pair[~legal]] = True
        yield pa.RecordBatch.from_arrays(
            [
                batch["conv_id"], batch["gaps"], count(blank), count(duplicate), count(truncated), count(illegal),
                pa.array(togo.ravel()[starts]), pa.array([audit[a:b] for a, b in zip(borders, borders[1:])], pa.string()), turns,
            ],
            ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"],
        )


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Find the faults of each conversation and repair it by the cheapest edits.

    ``rows`` needs ``conv_id``, ``turn`` (long), ``role`` and ``text``; other columns are ignored.  A
    missing role or text counts as one space.  A conversation is read by turn, those without a number
    first; equal ones by role, then text.  Rows without a ``conv_id`` are one conversation.

    One row per ``conv_id``: ``gaps`` (turn numbers missing between the first and the last), the
    number of ``blank``, ``duplicate`` (same role and text as an earlier turn) and ``truncated`` turns
    (without a final ``.``, ``!`` or ``?``; each turn counts for its first fault), ``illegal``
    neighbours, the ``cost`` of the repair, its ``audit`` and the repaired ``turns``.  The audit
    names each edit in order: D(elete), 3, required for blank and duplicate turns; I(nsert) an empty
    user's or assistant's turn, 2; K(eep); R(ename) to user or assistant, 2.  A truncated turn that
    stays costs 1 more.  Of equally cheap audits, the first in ASCII order is taken.

    A conversation is one row of the result, so its texts have to fit a task's memory, as any text has to.
    """
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("rows"))
    turns = F.filter("rows.turn", lambda t: t.isNotNull())
    gaps = F.coalesce(F.array_max(turns) - F.array_min(turns) + 1 - F.size(F.array_distinct(turns)), F.lit(0)).cast("long")
    key = rows.schema["conv_id"].dataType.simpleString()
    return grouped.select("conv_id", gaps.alias("gaps"), "rows").mapInArrow(_repair, f"conv_id {key}, {_RESULT}")
