"""Conversation repair against an exhaustive search.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from railcheck.llm import conversations


def faults(rows: list[tuple[str, str]]) -> list[str | None]:
    seen, out = set(), []
    for role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def best_repair(rows: list[tuple[str, str]]) -> tuple[int, str, tuple[str, ...]]:
    """Least cost, then least edits, over all ways to reach a pattern of (system) (user assistant)+ or nothing."""
    found = faults(rows)

    @lru_cache(maxsize=None)
    def go(k: int, last: str, inserted: int):
        ways = [(0, "", ())] if k == len(rows) and last in " a" else []
        due, name = ("a", "assistant") if last == "u" else ("u", "user")
        if inserted < 3:
            cost, edits, lines = go(k, due, inserted + 1)
            ways.append((cost + 5, "I" + edits, (name + ":",) + lines))
        if k < len(rows):
            role, text = rows[k]
            cost, edits, lines = go(k + 1, last, 0)
            ways.append((cost + 2, "D" + edits, lines))
            if found[k] in (None, "truncated"):
                extra = 5 * (found[k] == "truncated")
                cost, edits, lines = go(k + 1, due, 0)
                ways.append((cost + 1 + extra, "R" + edits, (f"{name}:{text}",) + lines))
                if role[:1] == due or (role[:1] == "s" and last == " "):
                    cost, edits, lines = go(k + 1, role[0], 0)
                    ways.append((cost + extra, "K" + edits, (f"{role}:{text}",) + lines))
        return min(ways, default=(10 ** 9, "", ()))

    return go(0, " ", 0)


def made_up(seed: int, count: int, longest: int) -> list[tuple[int, int | None, str | None, str | None]]:
    rng = random.Random(seed)
    rows = []
    for conversation in range(count):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice([f"Line {turn}.", f"Line {turn}", "Yes!", "", " \n", None, "No? \t"])
            rows += [(conversation, None if rng.random() < 0.05 else turn + turn // 7, role, text)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_rows, longest", [(1024, 12), (5, 40)])
def test_repairs_match_an_exhaustive_search(spark, monkeypatch, block_rows, longest):
    monkeypatch.setattr(conversations, "BLOCK_ROWS", block_rows)
    table = made_up(block_rows, 60, longest) + [(None, 1, "user", "Hello."), (None, 2, "assistant", "Hello.")]
    by_id: dict = {}
    for conversation, turn, role, text in table:
        by_id.setdefault(conversation, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    got = conversations.repair_report(spark.createDataFrame(table, "conv_id long, turn long, role string, text string")).collect()
    assert len(got) == len(by_id)
    for r in got:
        own = sorted(by_id[r.conv_id])
        rows = [(role, text) for _, _, role, text in own]
        turns = {turn for known, turn, _, _ in own if known}
        cost, audit, lines = best_repair(rows)
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [faults(rows).count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_edits_keep_the_rows(spark):
    rows = [("x", 1, "user", "Why?", 9), ("x", 2, "user", "Because.", 9), ("x", 3, "user", "", 9), ("x", 4, "user", "And now?", 9)]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, number int")
    steps = conversations.repair_conversations(table).orderBy("number", "step").collect()
    assert [(r.turn, r.edit, r.new_role, r.text, r.fault) for r in steps] == [
        (1, "D", None, "Why?", None), (2, "K", "user", "Because.", None), (3, "D", None, "", "blank"), (4, "R", "assistant", "And now?", None)]
    assert conversations.repair_report(table.limit(0)).count() == 0
