"""Boilerplate lines against the same rules in plain Python."""

import random
import re
from collections import defaultdict

import pytest

from vitalis.llm.line_templates import drop_recurring_lines
from vitalis.operators import joins


def plain_drop(texts, least=5, least_tokens=3):
    """The texts without lines whose template stands in many texts and many surroundings."""

    def templates(tokens):
        for k in range(4):
            kept = [t for i, t in enumerate(tokens) if i < 3 or i % 4 not in (k, (k + 1) % 4)]
            if len(kept) > 3 or len(tokens) <= 4:
                yield k, len(tokens), tuple(kept)

    parsed, holders = [], defaultdict(set)
    for text in texts:
        lines = [(at, re.sub("[0-9]+", "0", line).split()) for at, line in enumerate((text or "").split("\n"))]
        long = [(at, tokens, set(templates(tokens))) for at, tokens in lines if len(tokens) >= least_tokens]
        parsed.append((sum(len(tokens) for _, tokens in lines), long))
        for _, _, found in long:
            for template in found:
                holders[template].add(text)
    surroundings = defaultdict(set)
    for total, long in parsed:
        shared = [any(len(holders[t]) >= least for t in found) for _, _, found in long]
        if 100 * (total - sum(len(tokens) for (_, tokens, _), yes in zip(long, shared) if yes)) < 20 * total:
            continue
        path = [None, *((len(tokens), *tokens[:3]) for _, tokens, _ in long), None]
        for n in (n for n, yes in enumerate(shared) if yes):
            first = last = n
            while first and shared[first - 1]:
                first -= 1
            while last + 1 < len(long) and shared[last + 1]:
                last += 1
            for template in long[n][2]:
                if len(holders[template]) >= least:
                    surroundings[template].add((path[first], path[last + 2]))
    for text, (_, long) in zip(texts, parsed):
        gone = {at for at, _, found in long if any(len(surroundings[t]) >= least for t in found)}
        yield text if text is None else "\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone)


@pytest.mark.parametrize("seed", range(3))
def test_lines_equal_those_of_the_plain_version(table, seed):
    draw = random.Random(seed)
    words = [f"w{chr(97 + i)}" for i in range(20)]
    fixed = [" ".join(draw.choices(words, k=draw.randint(2, 9))) for _ in range(6)]

    def line():
        if draw.random() < 0.6:
            return " ".join(draw.choices(words, k=draw.randint(0, 12)))
        tokens = draw.choice(fixed).split()
        for _ in range(draw.randint(0, 2)):
            tokens[draw.randrange(len(tokens))] = f"name{draw.choice('abcdefgh')}"
        return " ".join(tokens)

    texts = [None, "", *("\n".join(line() for _ in range(draw.randint(1, 12))) for _ in range(60))]
    texts += texts[2:5] * 3
    rows = drop_recurring_lines(table(texts)).orderBy("doc_id").collect()
    expected = list(plain_drop(texts))
    assert [r.text for r in rows] == expected
    assert expected != texts


def test_a_field_of_two_words_is_left_out_together(table):
    draw = random.Random(9)

    def own(n):
        return " ".join("".join(draw.choices("abcdefghij", k=7)) for _ in range(n))

    around = [(own(9), own(9)) for _ in range(12)]
    texts = [f"{a}\nThis report was filed by {own(2)} at noon\n{b}" for a, b in around]
    rows = drop_recurring_lines(table(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [f"{a}\n{b}" for a, b in around]


def test_lines_that_share_only_their_beginning_stay(table):
    draw = random.Random(10)
    texts = ["\n".join(f"It was the {' '.join(''.join(draw.choices('abcdefghij', k=7)) for _ in range(2))}" for _ in range(4)) for _ in range(12)]
    rows = drop_recurring_lines(table(texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == texts


@pytest.mark.parametrize("limit, shuffled", [(joins.DEFAULT_BROADCAST_BYTES, False), (0, True)])
def test_texts_are_shuffled_only_if_the_dropped_lines_are_too_many_to_send(spark, table, monkeypatch, capsys, limit, shuffled):
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_BYTES", limit)
    texts = [f"{chr(97 + i) * 5} {chr(98 + i) * 6}\nall rights reserved by us\n{chr(99 + i) * 7} {chr(97 + i) * 8} end" for i in range(9)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = drop_recurring_lines(table(texts))
        rows.explain()
        assert ("Exchange hashpartitioning" in capsys.readouterr().out) == shuffled
        assert [r.n_dropped_lines for r in rows.orderBy("doc_id").collect()] == [1] * 9
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
