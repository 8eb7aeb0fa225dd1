"""Language identification by unigram pieces, summed over all segmentations.

Every language has its own probabilities for the pieces of one fixed public vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, which the forward
algorithm computes in one pass; that of a text is the product over its words. Probabilities are
fitted by expectation-maximisation on a bounded sample of labelled documents.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter, defaultdict
from contextlib import nullcontext
from decimal import MAX_EMAX, MIN_EMIN, Context, Decimal, localcontext
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.llm.common import documents, sampled, stored
from docflow.llm.pieces import WORD_START, automaton, built_once, default_model, load_pieces, words_of

# About this many labelled documents of each language are fitted on.
SAMPLE = 1_000
ROUNDS = 2
# Probability of a character that no piece covers.
UNKNOWN = 1e-9
# Words whose probabilities a worker keeps for later texts.
REMEMBERED = 1 << 20
# Texts are scored together up to this many characters, and new words up to this many.
TEXT_BLOCK = 1 << 20
WORD_BLOCK = 1 << 14
# Products over words of up to this many characters stay above the smallest float; those over
# longer ones are decimals, whose exponents have room for any word.
FLOAT_LENGTH = 30
_WIDE = Context(prec=17, Emin=MIN_EMIN, Emax=MAX_EMAX)


def held_out() -> Column:
    """Documents never learned from: the CRC-32 of the id leaves 2 when divided by four."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


@lru_cache(REMEMBERED)
def _wide(chance: float) -> Decimal:
    return _WIDE.create_decimal_from_float(chance)


def _forward(found, word: str, n: int, reach: int | None = None) -> tuple[list, list]:
    """For every place, the summed probability of all segmentations up to it, by language; and
    the pieces used: ``(start, end, piece, probabilities)``. Given the length of the longest piece
    as ``reach``, only sums that later ones need are held, and no pieces.

    The numbers of long words are decimals, to be used under ``_WIDE``."""
    long = len(word) > FLOAT_LENGTH
    one, unknown = (Decimal(1), _wide(UNKNOWN)) if long else (1.0, UNKNOWN)
    sums, used = [[one] * n], []
    for last, match in chain(found.iter(word), [(len(word) - 1, None)]):
        while len(sums) <= last + 1:
            sums.append([unknown * s for s in sums[-1]])
            if reach and len(sums) > reach + 1:
                sums[-reach - 2] = None
        if match:
            length, piece, chances = match
            if long:
                chances = [_wide(p) for p in chances]
            start = last + 1 - length
            if not reach:
                used.append((start, last + 1, piece, chances))
            sums[-1] = [t + s * p for t, s, p in zip(sums[-1], sums[start], chances)]
    return sums, used


def log_probabilities(found, word: str, n: int, reach: int) -> tuple[float, ...]:
    """The logarithm of a word's summed probability in each of ``n`` languages."""
    if len(word) <= FLOAT_LENGTH:
        return tuple(map(math.log, _forward(found, word, n, reach)[0][-1]))
    with localcontext(_WIDE):
        return tuple(float(s.ln()) for s in _forward(found, word, n, reach)[0][-1])


class WordLogs:
    """The logarithms of words' summed probabilities in each of ``n`` languages, given the
    probabilities of all pieces. What was computed for a word is kept for later texts."""

    def __init__(self, chances: dict[str, list[float]], n: int):
        self.n = n
        self.reach = max(map(len, chances))
        self.lengths = np.array([len(p) for p in chances])
        self.chances = np.array(list(chances.values()))
        self.numbered = automaton({p: i for i, p in enumerate(chances)})
        self.found = automaton({p: (len(p), p, c) for p, c in chances.items()})
        self.forget()

    def forget(self) -> None:
        self.logs = np.zeros((self.n, 0))
        # A new word gets the next number.
        self.numbers = defaultdict()
        self.numbers.default_factory = self.numbers.__len__

    def totals(self, texts: list[str]) -> np.ndarray:
        """For each language a row with the sums over the words of every text; each has a word."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        known = len(self.numbers)
        numbers, starts = [], [0]
        for text in texts:
            words = text.encode("utf-8", "replace").split()
            numbers.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            starts.append(starts[-1] + len(words))
        count = len(self.numbers)
        if count > self.logs.shape[1]:
            self.logs = np.concatenate([self.logs, np.empty((self.n, 2 * count - self.logs.shape[1]))], axis=1)
        new = [WORD_START + w.decode() for w in islice(reversed(self.numbers), count - known)][::-1]
        for start in range(0, len(new), WORD_BLOCK):
            block = new[start:start + WORD_BLOCK]
            self.logs[:, known + start:known + start + len(block)] = self.of_words(block).T
        return np.add.reduceat(self.logs[:, np.concatenate(numbers)], starts[:-1], axis=1)

    def of_words(self, words: list[str]) -> np.ndarray:
        """A row of logarithms for every word."""
        logs = np.empty((len(words), self.n))
        long = np.array([len(w) > FLOAT_LENGTH for w in words])
        for i in np.flatnonzero(long):
            logs[i] = log_probabilities(self.found, words[i], self.n, self.reach)
        if not long.all():
            logs[~long] = self.of_short_words([w for w in words if len(w) <= FLOAT_LENGTH])
        return logs

    def of_short_words(self, words: list[str]) -> np.ndarray:
        """The forward algorithm over many words at once, one place in all of them after the other."""
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes + 1) - sizes - 1
        # No piece holds a space, so none reaches from one word into the next.
        matches = np.fromiter(chain.from_iterable(self.numbered.iter(" ".join(words))), np.int64).reshape(-1, 2)
        ends, pieces = matches[:, 0] + 1, matches[:, 1]
        lengths = self.lengths[pieces]
        places = np.arange(len(words) + sizes.sum()) - np.repeat(starts, sizes + 1)
        # By place in the word, longer pieces first; those of one length end in different words.
        width = FLOAT_LENGTH + 1
        keys = (places[ends] * width + FLOAT_LENGTH - lengths).astype(np.int16)
        order = np.argsort(keys, kind="stable")
        ends, pieces, lengths = ends[order], pieces[order], lengths[order]
        edges = np.searchsorted(keys[order], np.arange(width * width + 1))

        sums = np.ones((len(places), self.n))
        for place in range(1, sizes.max() + 1):
            at = starts[sizes >= place] + place
            sums[at] = UNKNOWN * sums[at - 1]
            for key in range(place * width, (place + 1) * width):
                group = slice(edges[key], edges[key + 1])
                if group.start < group.stop:
                    sums[ends[group]] += sums[ends[group] - lengths[group]] * self.chances[pieces[group]]
        return np.log(sums[starts + sizes])


def _blocks(texts: list[str]):
    """The texts in order, in lists of about ``TEXT_BLOCK`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= TEXT_BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def expected_pieces(found, word: str) -> Counter:
    """How often each piece is expected in the segmentations of a word, for one language."""
    with localcontext(_WIDE) if len(word) > FLOAT_LENGTH else nullcontext():
        sums, used = _forward(found, word, 1)
        total = sums[-1][0]
        unknown = type(total)(UNKNOWN)
        after = [type(total)(0)] * len(word) + [type(total)(1)]
        counts: Counter = Counter()
        place = len(word)
        # Pieces come in order of their ends, so all that follows an end is summed when it is reached.
        for start, end, piece, (p,) in reversed(used):
            while place > end:
                after[place - 1] += unknown * after[place]
                place -= 1
            share = p * after[end]
            after[start] += share
            counts[piece] += float(sums[start][0] * share / total)
    return counts


def fit_languages(labelled: DataFrame, vocabulary: list[str], rounds: int = ROUNDS) -> tuple[list[str], dict[str, list[float]]]:
    """The languages in order, and for each piece its probability in each of them. ``labelled`` has
    ``text`` and ``lang``; each round is one Spark job over its distinct words."""
    spark = labelled.sparkSession
    words = stored(labelled.select("lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word"))
                   .filter("word != ''").groupBy("lang", "word").count(), "words")
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    chances = {p: [1 / len(vocabulary)] * len(languages) for p in vocabulary}
    for _ in range(rounds if languages else 0):
        shared = spark.sparkContext.broadcast(chances)

        def run(batches, shared=shared):
            found, totals = {}, defaultdict(float)
            for batch in batches:
                for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                    if lang not in found:
                        k = languages.index(lang)
                        found[lang] = automaton({p: (len(p), p, (c[k],)) for p, c in shared.value.items()})
                    for text in words_of(word):
                        for piece, share in expected_pieces(found[lang], text).items():
                            totals[lang, piece] += n * share
            rows = [(lang, piece, n) for (lang, piece), n in totals.items()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 3, (pa.string(), pa.string(), pa.float64()))],
                                  names=["lang", "piece", "n"])
        counts = {(r["lang"], r["piece"]): r["n"] for r in words.mapInArrow(run, "lang string, piece string, n double")
                  .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()}
        totals = [sum(n for (lang, _), n in counts.items() if lang == own) for own in languages]
        smooth = 0.1
        chances = {p: [(counts.get((lang, p), 0.0) + smooth) / (total + smooth * len(vocabulary)) for lang, total in zip(languages, totals)]
                   for p in vocabulary}
    return languages, chances


def identify_languages(docs: DataFrame, labelled: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, lang_pred, score``, one row per row of ``docs``.

    ``score`` is the language's share of the summed probabilities, all languages being equally
    likely beforehand; ties go to the first by name. A text that is null or has no letter is
    ``und`` with score 0, and so is every text if nothing is labelled."""
    vocabulary = [p for p, _ in load_pieces(model_file or default_model())]
    known = labelled.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    model = docs.sparkSession.sparkContext.broadcast(fit_languages(sampled(known, "lang", SAMPLE), vocabulary))

    name = uuid.uuid4().hex

    def run(batches):
        languages, chances = model.value
        words = built_once(name, lambda: WordLogs(chances, len(languages))) if languages else None
        for batch in batches:
            texts = batch.column(1).to_pylist()
            judged = [i for i, text in enumerate(texts) if languages and text and any(map(str.isalpha, text))]
            found, scores = ["und"] * len(texts), np.zeros(len(texts))
            if judged:
                totals = np.concatenate([words.totals(block) for block in _blocks([texts[i] for i in judged])], axis=1)
                best = totals.argmax(axis=0)
                scores[judged] = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
                for i, k in zip(judged, best):
                    found[i] = languages[k]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark, folder: str) -> DataFrame:
    """Languages of all documents in ``folder``, learned from those that are not held out."""
    docs = documents(spark, folder)
    return identify_languages(docs, docs.filter(~held_out())).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
