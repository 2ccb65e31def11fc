"""Repairs against a plain search over all edits; the conversations are made up."""

import random
import re
from functools import cache

import pytest

from touchline.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, fault string"


def plain_repair(rows):
    """Faults, edits, cost and repaired turns of one conversation, by trying every edit."""
    rows = sorted(((turn, role if role is not None else " ", text if text is not None else " ") for _, turn, role, text, *_ in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(i, before, inserts=0):
        options = []
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", before):
            options.append((0, "", ()))
        if inserts < 3:
            for role in ("user", "assistant"):
                if re.match("s?(ua)*u?$", before + role[0]):
                    cost, edits, kept = best(i, shorter(before + role[0]), inserts + 1)
                    options.append((cost + 2, "I" + edits, ((role, ""), *kept)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, edits, kept = best(i + 1, before)
            options.append((cost + 3, "D" + edits, kept))
            for letter, new, price in (("K", role, 0), ("R", "user", 2), ("R", "assistant", 2)):
                if faults[i] not in ("blank", "duplicate") and new[:1] in set("sua") and re.match("s?(ua)*u?$", before + new[0]):
                    cost, edits, kept = best(i + 1, shorter(before + new[0]))
                    options.append((cost + price + (faults[i] == "truncated"), letter + edits, ((new, text), *kept)))
        return min(options, default=(10 ** 9, "", ()))

    def shorter(before):
        return re.sub("(ua)+", "ua", before)

    return faults, *best(0, "")


def made_up(seed, turns):
    pick = random.Random(seed)
    texts = ["Yes.", "No!", "Why?  ", "It is \n", "", " \t", "cut", None, "so it goes.\x0b", "\xa0"]
    return [(seed, pick.choice([None, *range(9)]), pick.choice(["user", "assistant", "system", "user", "assistant", "tool", None]),
             f"{pick.random()}." if pick.random() < 0.6 else pick.choice(texts), "mine") for _ in range(turns)]


@pytest.mark.parametrize("block", [4096, 3])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    talks = {seed: made_up(seed, seed % 12 + 1) for seed in range(120)}
    talks[None] = [(None, 0, "user", "Hello.", None), (None, 1, "assistant", "Hello.", None)]
    rows = spark.createDataFrame([r for rows in talks.values() for r in rows], SCHEMA)
    found = {r.conv_id: r for r in conversations.summarize_repairs(conversations.repair_turns(rows)).collect()}
    assert found.keys() == talks.keys()
    for conv, turns in talks.items():
        faults, cost, edits, kept = plain_repair(turns)
        got = found[conv]
        assert (got.cost, got.audit, got.text) == (cost, edits, "\n".join(f"{r}:{t}" for r, t in kept)), turns
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        numbers = {t[1] for t in turns} - {None}
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_turns_keep_their_own_values_and_a_long_conversation_stays_whole(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "x") for i in range(20_001)]
    found = conversations.repair_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
    assert [r.text for r in found] == [r[3] for r in rows]
    assert {r.edits for r in found[:-1]} == {"K"} and found[-1].edits == "KI"
    assert sum(r.cost for r in found) == 2 and not any(r.illegal or r.fault for r in found)
    assert found[-1].repaired[-1].asDict() == {"role": "assistant", "text": ""}


def test_no_conversations(spark):
    repaired = conversations.repair_turns(spark.createDataFrame([], SCHEMA))
    assert repaired.count() == 0 and conversations.summarize_repairs(repaired).count() == 0
