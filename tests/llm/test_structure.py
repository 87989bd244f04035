"""Packing, periodic runs and repair of conversations against brute force, on rows made up here."""

from __future__ import annotations

import random
import time
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import dialogue, packing, periodic_runs, words

SPACE = " \t\n\r\x0b\x0c"


# -- packing ------------------------------------------------------------------------------


def test_each_id_is_packed_once(spark):
    texts = [None, "", " ", "one", "漢字 word " * 900, *(f"w{i} " * (i % 300) for i in range(400)), "same", "same"]
    # The last columns clash with the result's names.
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, start long, tokens string")
    rows = packing.pack_documents(docs.repartition(3), longest=256, end_id=1).collect()
    sequences, documents = defaultdict(int), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id] and len(r.tokens) == 4 * r.length > 0
        sequences[r.sequence_id] += r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())
    tokenizer = Tokenizer.from_file(packing.os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(documents[r.doc_id])
        documents[r.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
    for i, text in enumerate(texts):
        assert documents[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert all(r.doc_tokens == len(documents[r.doc_id]) for r in rows)
    assert packing.pack_documents(docs.limit(0)).count() == 0
    repeated = packing.pack_documents(docs.selectExpr("if(doc_id < 9, null, 1L) doc_id", "text"), longest=256).collect()
    assert sum(r.length for r in repeated) == sum(map(len, documents.values()))


def test_sequences_cost_alike():
    lengths = np.random.default_rng(5).integers(1, 900, 3_000)
    pieces = packing.pack(lengths, 2048, 4096.0)
    costs = np.bincount(pieces[:, 3], packing.cost(pieces[:, 2], 4096.0))[: lengths.sum() // 2048]
    in_turn = np.bincount(np.minimum(np.cumsum(lengths) // 2048, len(costs)), packing.cost(lengths, 4096.0))[: len(costs)]
    assert costs.std() < in_turn.std() / 5
    # Few documents are cut.
    assert len(pieces) < len(lengths) + 2 * len(costs)


# -- periodic runs -----------------------------------------------------------------------------


def runs_of(text: list[str], least: int) -> list[tuple[int, int, int]]:
    """All runs, period by period; the smallest period of a stretch comes first."""
    found = {}
    for period in range(1, len(text) // 2 + 1):
        at = 0
        while at + period < len(text):
            start = at
            while at + period < len(text) and text[at] == text[at + period]:
                at += 1
            if at - start + period >= max(least, 2 * period) and at > start:
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic_texts(rng: random.Random) -> list[list[str]]:
    texts = []
    for _ in range(rng.randrange(1, 60)):
        text = [rng.choice("abcdefg"[: rng.choice([1, 2, 3, 7])]) for _ in range(rng.randrange(70))]
        start, period = rng.randrange(len(text) + 1), rng.randrange(1, 20)
        for i in range(start + period, min(len(text), start + 5 * period)):
            text[i] = text[i - period]
        texts.append(text)
    return texts


@pytest.mark.parametrize("least", [2, 7, 12])
def test_runs_match_brute_force(least):
    rng = random.Random(least)
    for _ in range(40):
        texts = periodic_texts(rng)
        split = words.split_words(pa.array([" ".join(t) for t in texts]))
        want = [[int(a) + s, n, q] for t, a in zip(texts, split.first) for s, n, q in runs_of(t, least)]
        assert periodic_runs.find_runs(split, least).tolist() == want


def test_collapsed_texts_keep_the_first_period(spark):
    texts = [None, "", "\t\n", "one", *(" \n".join(t) for t in periodic_texts(random.Random(0))), "x y  z " * 9, "x y  z " * 9]
    docs = spark.createDataFrame([(max(i, 5), t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = periodic_runs.collapse_runs(docs.coalesce(1)).collect()
    for row, text in zip(got, texts):
        split = (text or "").split()
        runs = runs_of(split, 12)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert (row.n_words, row.text) == (len(split), " ".join(w for i, w in enumerate(split) if i not in gone))
        assert [tuple(r) for r in row.runs] == runs
    assert len(got) == len(texts) and got[-1].text == "x y z"
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["same " * 300_000, "a b " * 100_000 + "c " + "a b " * 100_000, " ".join(f"the next few words follow again {i}" for i in range(40_000))])
def test_long_texts_take_seconds(text):
    begin = time.monotonic()
    periodic_runs.find_runs(words.split_words(pa.array([text])), 12)
    assert time.monotonic() - begin < 30


# -- conversations -----------------------------------------------------------------------------


def repaired(rows: list[tuple]) -> tuple:
    """Faults, cost, least audit and repaired turns of one conversation, by trying every edit."""
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        blank = not text.strip(SPACE)
        faults.append("blank" if blank else "duplicate" if (role, text) in seen else "" if text.rstrip(SPACE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    due = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    @lru_cache(None)
    def best(at: int, reached: str, inserted: int) -> tuple:
        role = due[reached]
        choices = [(0, "", ())] if at == len(rows) and reached in ("", "a") else []
        step = lambda price, letter, after, turn=(): choices.append((price + after[0], letter + after[1], turn + after[2]))
        if inserted < 3:
            step(2, "I", best(at, role[0], inserted + 1), (f"{role}:",))
        if at < len(rows):
            step(3, "D", best(at + 1, reached, 0))
            if faults[at] in ("", "truncated"):
                price, (_, own, text) = int(faults[at] == "truncated"), rows[at]
                step(2 + price, "R", best(at + 1, role[0], 0), (f"{role}:{text}",))
                if own[0] == role[0] or own[0] == "s" and not reached:
                    step(price, "K", best(at + 1, own[0], 0), (f"{own}:{text}",))
        return min(choices, default=(99, "~", ()))

    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *best(0, "", 0)


def test_repairs_match_brute_force(spark):
    rng = random.Random(6)
    # Made-up turns, faulty ones included.
    roles, texts = ["user", "assistant"] * 3 + ["system", "tool", "USER", None], ["a.", "b!", "c", "é?", "d. ", "", " \n", None]
    conversations = {c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 13))] for c in [None, *range(300)]}
    rows = [(c, *turn, 1) for c, turns in conversations.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    got = dialogue.repair_conversations(table).collect()
    assert len(got) == len(conversations)
    for r in got:
        turns = tuple(f"{t.role}:{t.text}" for t in r.turns)
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, turns) == repaired(conversations[r.conv_id])
    assert dialogue.repair_conversations(table.limit(0)).count() == 0


def test_long_conversation_is_repaired(spark):
    rows = spark.range(60_000).selectExpr("1L conv_id", "id turn", "if(id % 7 < 4, 'user', 'assistant') role", "concat('made up ', id, '.') text")
    row = dialogue.repair_conversations(rows).first()
    pairs = ["uuuuaaa"[i % 7] + "uuuuaaa"[(i + 1) % 7] for i in range(59_999)]
    assert row.illegal == pairs.count("uu") + pairs.count("aa")
    assert len(row.turns) == row.audit.count("K") + row.audit.count("I") + row.audit.count("R")
