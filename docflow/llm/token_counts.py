"""Token counts of a unigram tokenizer without building tokens.

A unigram tokenizer cuts a word into the pieces with the highest sum of scores. To count
them, the Viterbi algorithm needs no way back: for every place in the word it carries the best
score, the number of pieces that gave it, and whether the last one was unknown. The pieces that
end at a place come from one pass of an Aho-Corasick automaton over the word. Rules follow the
``Unigram`` model of the ``tokenizers`` library: of equal scores the earliest start wins; a
character that is no piece costs ten less than the lowest score; unknown neighbours are one token.
"""

from __future__ import annotations

import uuid
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.llm.common import documents
from docflow.llm.pieces import automaton, built_once, default_model, load_pieces, words_of

UNKNOWN_PENALTY = 10.0
# Counts of this many words are remembered in each worker.
REMEMBERED = 1 << 20


def counter(pieces: list[tuple[str, float]]):
    """A function from a word to its number of tokens."""
    found = automaton({p: (len(p), s) for p, s in pieces})
    unknown = min(s for _, s in pieces) - UNKNOWN_PENALTY

    def count(word: str) -> int:
        best: list[tuple | None] = [(0.0, 0, False)] + [None] * len(word)
        single = bytearray(len(word))
        reached = 0  # places up to here are final

        def settle(end: int) -> None:
            """Consider an unknown character for every place before ``end``."""
            nonlocal reached
            while reached < end:
                if not single[reached]:
                    score, n, was_unknown = best[reached]
                    if best[reached + 1] is None or score + unknown > best[reached + 1][0]:
                        best[reached + 1] = (score + unknown, n + (not was_unknown), True)
                reached += 1

        for last, (length, score) in found.iter(word):
            settle(last)
            start = last + 1 - length
            total = score + best[start][0]
            single[last] |= length == 1
            if best[last + 1] is None or total > best[last + 1][0]:
                best[last + 1] = (total, best[start][1] + 1, False)
        settle(len(word))
        return best[-1][1]
    return count


def count_tokens(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, n_words, n_tokens``, one row per row of ``docs``; a null text has no tokens.

    ``model_file`` is a sentencepiece model; its pieces and scores are the vocabulary."""
    pieces = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file or default_model()))
    name = uuid.uuid4().hex

    def run(batches):
        count = built_once(name, lambda: lru_cache(REMEMBERED)(counter(pieces.value)))
        for batch in batches:
            words = [words_of(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([len(w) for w in words], pa.int64()),
                                   pa.array([sum(map(count, w)) for w in words], pa.int64())], names=["doc_id", "n_words", "n_tokens"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_tokens(spark, folder: str) -> DataFrame:
    """Token counts of all documents in ``folder``."""
    return count_tokens(documents(spark, folder))
