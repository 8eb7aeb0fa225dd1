"""Collocations against plain counting, and exact round trips of the counters, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docflow.llm import collocations
from docflow.llm.collocations import from_filter, pack, permute, to_filter, unpack


@settings(deadline=None, max_examples=60)
@given(st.integers(2, 64), st.data())
def test_filters_keep_every_number_and_count(bits, data):
    numbers = data.draw(st.lists(st.integers(0, (1 << bits) - 1), unique=True, max_size=80))
    values = np.array(numbers, np.uint64)
    mixed = permute(values.copy(), bits)
    assert len(set(mixed.tolist())) == len(values) and all(m < 1 << bits for m in mixed.tolist())
    assert permute(mixed.copy(), bits, back=True).tolist() == numbers
    mixed.sort()
    counts = np.arange(1, len(mixed) + 1) * 300
    slots, remainders, held = to_filter(mixed, counts, bits)
    assert from_filter(slots, remainders, bits).tolist() == mixed.tolist() and unpack(held).tolist() == counts.tolist()
    assert unpack(pack(values)).tolist() == numbers


def plain(rows, least, longest, share, most):
    """The same result by counting in one dictionary per language."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i:i + k]] = max(around[p[i:i + k]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * around[p] >= share * a:
                continue
            score, _, left, right = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return result


@pytest.fixture
def small_parts(monkeypatch):
    """Several shards and ranges, even for few rows."""
    monkeypatch.setattr(collocations, "SHARD_WORDS", 3000)
    monkeypatch.setattr(collocations, "RANGE_WORDS", 2000)
    monkeypatch.setattr(collocations, "TEXT_BLOCK", 5000)


@pytest.mark.parametrize("share", [100, 60])
def test_phrases_match_plain_counting(spark, small_parts, share):
    rng = random.Random(5)
    words = ["The", "of", "a", "É", "é", "new york", "in the end of", "x=y", "😀", "\x00", "nb sp", *"bcdefg"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n"]) for _ in range(rng.randint(0, 120))), rng.choice(["en", "en", "de", None])) for _ in range(300)]
    rows += [(None, "en"), ("", "fr"), ("a b " * 8000, "en"), ("so so so so so so so so", "es")] + [("of course it is so", "de")] * 30
    docs = spark.createDataFrame([(i, t, lang, "w", 1) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string, words string, n long")
    found = [tuple(r) for r in collocations.collocations(docs.repartition(3), 20, 5, share, 150).collect()]
    assert sorted(found) == sorted(plain(rows, 20, 5, share, 150))
    assert len(found) > 150


def test_empty_table_and_rare_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert collocations.collocations(empty).collect() == []
    assert collocations.collocations(spark.createDataFrame([(1, "once only", "en")], "doc_id long, text string, lang string")).collect() == []
