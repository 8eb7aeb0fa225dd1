"""Documents that contain benchmark items, in any order of their passages.

Documents and items that share a seed of consecutive words are compared by greedy string
tiling (Wise, "Running Karp-Rabin matching and greedy string tiling", 1993): the longest
matches of unmarked words are marked first, then shorter ones, so that every word is used
once. An item counts as leaked if enough of its words are covered, wherever they stand.
"""

from __future__ import annotations

import re
from collections import defaultdict
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.llm.common import documents
from docflow.sources.tables import read_table

MIN_TILE = 5
MIN_COVERAGE = 0.5
FIRST_LENGTH = 32
# Items are broadcast in blocks of about this many bytes of text.
BLOCK_BYTES = 16 << 20
_WORD = re.compile(r"\w+")
_BASE, _PRIME = 1_000_003, (1 << 61) - 1


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _runs(marked: bytearray, length: int):
    """Stretches of at least ``length`` unmarked words."""
    start = 0
    while (start := marked.find(0, start)) >= 0:
        end = marked.find(1, start)
        end = len(marked) if end < 0 else end
        if end - start >= length:
            yield start, end
        start = end


def _rolling(codes: list[int], marked: bytearray, length: int):
    """Karp-Rabin hashes of all windows of ``length`` unmarked words, with their places."""
    top = pow(_BASE, length, _PRIME)
    for start, end in _runs(marked, length):
        value = 0
        for i in range(start, end):
            value = (value * _BASE + codes[i]) % _PRIME
            if i - start >= length:
                value = (value - codes[i - length] * top) % _PRIME
            if i - start >= length - 1:
                yield value, i - length + 1


def covered_words(text: list[str], item: list[str], least: int = MIN_TILE) -> int:
    """How many words of ``item`` greedy tiles of at least ``least`` words cover in ``text``."""
    codes = {w: i + 1 for i, w in enumerate(dict.fromkeys(item))}
    a, b = [codes.get(w, 0) for w in text], [codes[w] for w in item]
    used_a, used_b = bytearray(not c for c in a), bytearray(len(b))
    length = min(max(FIRST_LENGTH, least), len(b))
    while length >= least:
        places = defaultdict(list)
        for value, j in _rolling(b, used_b, length):
            places[value].append(j)
        found = []
        for value, i in _rolling(a, used_a, length):
            for j in places.get(value, ()):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and not used_a[i + n] and not used_b[j + n]:
                    n += 1
                if n >= length:
                    found.append((-n, i, j))
        again = False
        for n, i, j in sorted(found):
            if not any(used_a[i:i - n]) and not any(used_b[j:j - n]):
                used_a[i:i - n] = used_b[j:j - n] = b"\x01" * -n
            else:  # what is left of it may still be long enough
                again = True
        if not again or not found:
            length = length - 1 if length <= 2 * least else max(length // 2, least)
    return sum(used_b)


def _finder(items: list[tuple], least: int, coverage: float):
    """A function from a text to its leaked items: ``(item_id, covered, words)``. Items may share
    an id or have none; repeated rows are one item."""
    items = list(dict.fromkeys(items))
    texts = [words_of(t) for _, t in items]
    seeds: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for i, words in enumerate(texts):
        n = min(least, len(words))
        for j in range(len(words) - n + 1 if n else 0):
            seeds[n][tuple(words[j:j + n])].add(i)

    def find(text: str | None) -> list[tuple]:
        words = words_of(text)
        shared = set()
        for n, known in seeds.items():
            for seed in known.keys() & zip(*[words[k:] for k in range(n)]):
                shared |= known[seed]
        found = ((items[i][0], covered_words(words, texts[i], min(least, len(texts[i]))), len(texts[i])) for i in sorted(shared))
        return sorted((f for f in found if f[1] >= coverage * f[2]), key=lambda f: (f[0] is None, f[0]))
    return find


def _blocks(benchmark: DataFrame):
    """The items in blocks of bounded size, each collected in its turn."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text is not null")
    blocks = max(1, ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES))
    for b in range(blocks):
        yield [tuple(r) for r in items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()]


def leaked_items(docs: DataFrame, benchmark: DataFrame, least: int = MIN_TILE, coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, item_id, covered, item_words, coverage`` for every document and benchmark item
    of which it holds at least the share ``coverage``, in tiles of ``least`` words or more.

    Items shorter than a tile must occur whole. Texts without words match nothing."""
    schema = "doc_id long, item_id long, covered int, item_words int, coverage double"
    result = None
    for items in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches, shared=shared):
            find = _finder(shared.value, least, coverage)
            for batch in batches:
                rows = [(d.as_py(), i, c, n, c / n) for d, t in zip(batch.column(0), batch.column(1)) for i, c, n in find(t.as_py())]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64()))],
                                      names=["doc_id", "item_id", "covered", "item_words", "coverage"])
        part = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
        result = part if result is None else result.union(part)
    return result


def clean_documents(docs: DataFrame, benchmark: DataFrame, least: int = MIN_TILE, coverage: float = MIN_COVERAGE) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    at = docs.columns.index("text")
    for items in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches, shared=shared):
            find = _finder(shared.value, least, coverage)
            for batch in batches:
                yield batch.filter(pa.array([not find(t.as_py()) for t in batch.column(at)], pa.bool_()))
        docs = docs.mapInArrow(run, docs.schema)
    return docs


def document_leaks(spark, folder: str) -> DataFrame:
    """Benchmark items found in all documents in ``folder``."""
    return leaked_items(documents(spark, folder), read_table(spark, folder, "benchmark"))
