"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

A logistic classifier sees which n-grams a text contains, each scaled by the log ratio of its
frequency in toxic and in clean documents (Wang and Manning, "Baselines and bigrams", 2012).
N-grams with weak evidence are left out, so that long clean texts gather no noise. The model
is fitted in one task on a bounded sample of labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.llm.common import documents, sampled
from docflow.sources.tables import read_table

SIZES = (5, 6, 8, 10)
# N-grams are numbered by the highest bits of a product with an odd constant.
HASH_BITS = 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# About this many labelled documents of each kind are fitted on.
SAMPLE = 4_000
MIN_DOCUMENTS = 5
MIN_RATIO = 2.0
STEPS, RATE, DECAY = 200, 0.02, 1e-4


def held_out() -> Column:
    """Documents whose labels are never learned from: the CRC-32 of the id divides by five."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    both = first * _FACTOR + second
    return (both ^ (both >> np.uint64(32))) * _FACTOR


def ngrams(text: bytes | None) -> np.ndarray:
    """Numbers of the character n-grams of a text in lower case, white space as single spaces."""
    body = " " + " ".join((text or b"").decode("utf-8", "replace").lower().split()) + " " * 12
    one = np.frombuffer(body.encode("utf-32-le"), np.uint32).astype(np.uint64)
    two = _mixed(one[:-1], one[1:])
    four = _mixed(two[:-2], two[2:])
    eight = _mixed(four[:-4], four[4:])
    longer = _mixed(four[:-1], one[4:]), _mixed(four[:-2], two[4:]), eight, _mixed(eight[:-2], two[8:])
    return np.concatenate([((g + np.uint64(n)) * _FACTOR >> np.uint64(64 - HASH_BITS)).astype(np.int32) for n, g in zip(SIZES, longer)])


def fit(texts: list[bytes], toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights by n-gram number, and the intercept; all zero without both kinds of label."""
    weights = np.zeros(1 << HASH_BITS, np.float32)
    if not len(toxic) or toxic.all() or not toxic.any():
        return weights, 0.0
    counts = np.zeros((2, 1 << HASH_BITS))
    for text, kind in zip(texts, toxic):
        counts[int(kind), np.unique(ngrams(text))] += 1
    share = (counts + 0.5) / (np.bincount(toxic.astype(int), minlength=2)[:, None] + 1)
    ratio = np.log(share[1] / share[0])
    ratio[(counts.sum(axis=0) < MIN_DOCUMENTS) | (np.abs(ratio) < MIN_RATIO)] = 0
    own = [np.unique(g[ratio[g] != 0]) for g in map(ngrams, texts)]
    used = np.flatnonzero(ratio)
    rows, grams = np.repeat(np.arange(len(own)), [len(g) for g in own]), np.searchsorted(used, np.concatenate(own))
    values, size = ratio[used][grams], len(used)
    state = np.zeros((3, size + 1))  # slopes, then means of gradients and of their squares; the intercept last
    for step in range(1, STEPS + 1):
        z = np.bincount(rows, values * state[0, grams], minlength=len(own)) + state[0, size]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic
        gradient = np.r_[np.bincount(grams, values * error[rows], minlength=size), error.sum()] / len(own)
        gradient[:size] += DECAY * state[0, :size]
        state[1] = 0.9 * state[1] + 0.1 * gradient
        state[2] = 0.999 * state[2] + 0.001 * gradient ** 2
        state[0] -= RATE * state[1] / (1 - 0.9 ** step) / (np.sqrt(state[2] / (1 - 0.999 ** step)) + 1e-8)
    weights[used] = state[0, :size] * ratio[used]
    return weights, float(state[0, size])


def train(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """The model of the documents in ``labelled`` (``text, toxic``)."""
    def run(batches):
        texts, kinds = [], []
        for batch in batches:
            texts += batch.column(0).cast(pa.binary()).to_pylist()
            kinds += batch.column(1).to_pylist()
        weights, intercept = fit(texts, np.array(kinds, dtype=float))
        used = np.flatnonzero(weights)
        yield pa.record_batch([pa.array(np.r_[-1, used]), pa.array(np.r_[intercept, weights[used]].astype(float))], names=["gram", "weight"])
    rows = labelled.select("text", F.col("toxic").cast("int")).repartition(1).mapInArrow(run, "gram long, weight double").collect()
    weights = np.zeros(1 << HASH_BITS, np.float32)
    weights[[r["gram"] for r in rows if r["gram"] >= 0]] = [r["weight"] for r in rows if r["gram"] >= 0]
    return weights, sum(r["weight"] for r in rows if r["gram"] < 0)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of a sample of the documents in ``labels`` (``doc_id, toxic``), bounded for each kind.
    The few labels are chosen first and sent to the documents, whose texts stay where they are."""
    chosen = sampled(labels.filter("toxic in (0, 1)"), "toxic", SAMPLE).select("doc_id", "toxic")
    return docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, predicted``, one row per row of ``docs``: the probability that the text is
    toxic, and 1 if it is a half or more. Null and empty texts get the score of no n-grams at all.
    ``labels`` has ``doc_id, toxic``; rows without a text or a label teach nothing."""
    model = docs.sparkSession.sparkContext.broadcast(train(labelled_sample(docs, labels)))

    def run(batches):
        weights, intercept = model.value

        def score(text: bytes | None) -> float:
            grams = ngrams(text)
            return 1 / (1 + np.exp(-np.clip(weights[np.unique(grams[weights[grams] != 0])].sum() + intercept, -30, 30)))
        for batch in batches:
            scores = np.array([score(t.as_py()) for t in batch.column(1).cast(pa.binary())], dtype=float)
            yield pa.record_batch([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, predicted int")


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of all documents in ``folder``, learned from labels that are not held out."""
    docs = documents(spark, folder)
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return score_toxicity(docs, labels).select("doc_id", held_out().alias("held_out"), "score", "predicted")
