"""How two tokenizers cut the same texts, aligned at the places where both end a token.

Equal texts are cut alike, so each text is worked on once:

1. Rows are shuffled by their full text, which leaves every distinct text once, with its number.
2. Both tokenizers encode it. Their tokens fall into groups, each ending where a token of either
   ends; the last two tokens of a group are linked. The result is stored.
3. Links are counted per pair of token ids, each as often as its text occurs.
4. Every distinct text is measured against those counts, and the measures join all of its rows.

Of two tokens that end together the shorter one ends the longer one, so the vocabularies alone
say which pairs can ever be linked: some 324,000 for the two public ones. Links are stored as
places in that list, and the counts, one number per place, stay this small for any input.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.llm.common import dealt_out, documents, stored, text_or_empty
from docflow.llm.pieces import built_once

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
# How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text that are encoded at once; a longer text ends its block.
BLOCK = 2_000_000
MEASURES = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Tokenizers:
    """A byte-level and a piece tokenizer, the bytes of their tokens, and the pairs they can link."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, BYTE_RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))
        a_bytes = sorted(ranks, key=ranks.get)
        b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.bytes = [np.array(tokens, object) for tokens in (a_bytes, b_bytes)]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (a_bytes, b_bytes)]
        self.pairs = self._linkable(a_bytes, b_bytes)
        # Every id in decimal with each mark that can follow it.
        self.marked = np.array([f"{i}{mark}" for i in range(max(len(a_bytes), len(b_bytes))) for mark in ",|;"], object)

    def _piece(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    @staticmethod
    def _linkable(a_bytes: list[bytes], b_bytes: list[bytes]) -> np.ndarray:
        """Sorted numbers ``a * len(b_bytes) + b`` of the pairs of which one token ends the other."""
        with_bytes = defaultdict(list)
        for b, token in enumerate(b_bytes):
            with_bytes[token].append(b)
        a_with = {token: a for a, token in enumerate(a_bytes)}
        found = {a * len(b_bytes) + b for a, token in enumerate(a_bytes) for at in range(len(token)) for b in with_bytes.get(token[at:], ())}
        found |= {a_with[token[at:]] * len(b_bytes) + b for b, token in enumerate(b_bytes) for at in range(len(token)) if token[at:] in a_with}
        return np.array(sorted(found), np.int64)

    def encode(self, bodies: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of every text; none where the tokens of either don't spell it with a space before it."""
        texts = [body.decode("utf-8", "replace") for body in bodies]
        a_ids = [self.a.encode_to_numpy(" " + t, disallowed_special=()) for t in texts]
        b_ids = [np.array(ids, np.int64) for ids in self.b.encode(texts, num_threads=1)]
        none = np.empty(0, np.int64)
        for i, body in enumerate(bodies):
            whole = b" " + body
            if not body or any(b"".join(tokens[ids[i]]) != whole for tokens, ids in zip(self.bytes, (a_ids, b_ids))):
                a_ids[i] = b_ids[i] = none
        return a_ids, b_ids


def align(texts: list[bytes], known: Tokenizers) -> list[tuple]:
    """``(n_a, n_b, groups_sha256, links)`` of each text, ``links`` as places in ``known.pairs``."""
    a_each, b_each = known.encode(texts)
    a, b = np.concatenate(a_each).astype(np.int64), np.concatenate(b_each)
    a_end, b_end = np.cumsum(known.sizes[0][a]), np.cumsum(known.sizes[1][b])
    ends = np.zeros((2, (int(a_end[-1]) if len(a) else 0) + 1), bool)
    ends[0, a_end] = ends[1, b_end] = True
    a_last, b_last = ends[1, a_end], ends[0, b_end]  # the last token of its group
    links = np.searchsorted(known.pairs, a[a_last] * len(known.bytes[1]) + b[b_last]).astype(np.int32)
    # Write the groups one after the other, in each the ids of a, then those of b.
    b_before = np.r_[0, np.flatnonzero(b_last) + 1][np.cumsum(a_last) - a_last]
    a_before = (np.flatnonzero(a_last) + 1)[np.cumsum(b_last) - b_last]
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + b_before] = 3 * a + a_last
    written[np.arange(len(b)) + a_before] = 3 * b + 2 * b_last
    link_ends = np.r_[0, np.cumsum(a_last)]
    rows, a_at, b_at = [], 0, 0
    for a_own, b_own in zip(a_each, b_each):
        a_to, b_to = a_at + len(a_own), b_at + len(b_own)
        groups = "".join(known.marked[written[a_at + b_at:a_to + b_to]])[:-1]
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        rows.append((len(a_own), len(b_own), digest, links[link_ends[a_at]:link_ends[a_to]]))
        a_at, b_at = a_to, b_to
    return rows


def blocks(texts: list[bytes], most: int = BLOCK):
    """Slices of ``texts`` with about ``most`` bytes each."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield texts[at:i + 1]
            at, size = i + 1, 0
    yield texts[at:]


def aligned_texts(docs: DataFrame, folder: str) -> DataFrame:
    """``key, copies, n_a, n_b, groups_sha256, links`` of every distinct text."""
    def run(batches):
        known = built_once(f"alignment {folder}", lambda: Tokenizers(folder))
        for batch in batches:
            copies, at = batch.column(1), 0
            for texts in blocks(batch.column(0).cast(pa.binary()).to_pylist()):
                if not texts:
                    continue
                n_a, n_b, digests, links = zip(*align(texts, known))
                offsets = np.r_[0, np.cumsum([len(own) for own in links])].astype(np.int32)
                yield pa.record_batch(
                    [pa.array([hashlib.sha256(t).hexdigest() for t in texts]), copies.slice(at, len(texts)), pa.array(n_a, pa.int64()),
                     pa.array(n_b, pa.int64()), pa.array(digests), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(links)))],
                    names=["key", "copies", "n_a", "n_b", "groups_sha256", "links"])
                at += len(texts)
    distinct = docs.groupBy(text_or_empty().alias("text")).agg(F.count("*").alias("copies"))
    return distinct.mapInArrow(run, "key string, copies long, n_a long, n_b long, groups_sha256 string, links array<int>")


def count_links(aligned: DataFrame, folder: str) -> np.ndarray:
    """How many links of the whole corpus hold each pair that can be linked."""
    def run(batches):
        counts = np.zeros(len(built_once(f"alignment {folder}", lambda: Tokenizers(folder)).pairs), np.int64)
        for batch in batches:
            links = batch.column(1)
            copies = np.repeat(batch.column(0).to_numpy(), links.value_lengths().to_numpy())
            once = copies == 1
            places = links.flatten().to_numpy()
            counts += np.bincount(places[once], minlength=len(counts))
            np.add.at(counts, places[~once], copies[~once])
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["pair", "n"])
    found = aligned.select("copies", "links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(int(max(found["pair"].to_pylist(), default=-1)) + 1, np.int64)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts


def align_tokenizers(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id`` and the measures, one row per row of ``docs``, whatever its other columns.

    ``folder`` holds the vocabularies and defaults to ``TOKENIZER_DIR``. ``n_best`` counts the links
    whose pair is the most frequent one of its piece, ``count_sum`` adds up the counts of all links.
    A text that is null or empty, or that its tokens don't spell, has no tokens: its measures are zero."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = stored(aligned_texts(docs, folder), "aligned")
    counts = docs.sparkSession.sparkContext.broadcast(count_links(aligned, folder))

    def measure(batches):
        known = built_once(f"alignment {folder}", lambda: Tokenizers(folder))
        pieces = known.pairs[:len(counts.value)] % len(known.bytes[1])
        highest = np.zeros(len(known.bytes[1]), np.int64)
        np.maximum.at(highest, pieces, counts.value)
        best = counts.value == highest[pieces]
        for batch in batches:
            links = batch.column("links")
            places, sizes = links.flatten().to_numpy(), links.value_lengths().to_numpy()
            ends = np.cumsum(sizes)
            sums = [np.r_[0, np.cumsum(values[places])] for values in (best, counts.value)]
            n_best, count_sum = (pa.array((total[ends] - total[ends - sizes]).astype(np.int64)) for total in sums)
            n_links = pa.array(sizes.astype(np.int64))  # each group ends with the one link it has
            yield pa.record_batch([batch.column("key"), batch.column("n_a"), batch.column("n_b"), n_links, n_links, n_best, count_sum, batch.column("groups_sha256")],
                                  names=["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])
    measures = aligned.mapInArrow(measure, "key string, " + MEASURES)
    rows = docs.select(F.col("doc_id").cast("long"), F.sha2(text_or_empty(), 256).alias("key"))
    return rows.join(dealt_out(measures), "key").drop("key")


def document_alignment(spark, folder: str) -> DataFrame:
    """Alignment of the two public tokenizers over all documents in ``folder``."""
    return align_tokenizers(documents(spark, folder))
