"""Tokenizer alignment against a plain version, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from docflow.llm.token_alignment import align_tokenizers

TEXTS = ["Plain words, twice.", "Plain words, twice.", None, "", " ", "  two  spaces \n\n\tand tabs", "ñandú 😀 naïve 梦", "<|endoftext|> and <s> are plain",
         "with▁mark", "ﬁne ligature and​more", "don't it's we'll 12345 x=y;", "x" * 3000, "Plain words, once more. " * 200, "\x00nul", "a\r\nb"]
COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


@pytest.fixture(scope="module")
def plain():
    """Tokens with their bytes from the tokenizer files themselves."""
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in a byte-level vocabulary
    byte_of = {chr(n): n for n in shown} | {chr(256 + i): n for i, n in enumerate(n for n in range(256) if n not in shown)}

    def tokens(text):
        first = [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        second = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        return first, second
    return tokens


def ends_of(tokens):
    at, ends = 0, []
    for i, token in tokens:
        at += len(token)
        ends.append((at, i))
    return ends


def test_measures_match_a_plain_alignment(spark, plain):
    links, groups = [], []
    for text in TEXTS:
        a, b = plain(text) if text else ([], [])
        if any(b"".join(t for _, t in own) != (" " + (text or "")).encode() for own in (a, b)):
            a = b = []
        a, b = ends_of(a), ends_of(b)
        links.append([(i, j) for at, i in a for to, j in b if at == to] if len(a) < 2000 else [(i, dict(b)[at]) for at, i in a if at in dict(b)])
        cuts = sorted({at for at, _ in a} & {at for at, _ in b})
        written = [",".join(str(i) for at, i in a if low < at <= high) + "|" + ",".join(str(i) for at, i in b if low < at <= high) for low, high in zip([0, *cuts], cuts)]
        groups.append((len(a), len(b), len(cuts), ";".join(written)))
    counts = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    expected = {i: (n_a, n_b, n_groups, len(own), sum(counts[p] == highest[p[1]] for p in own), sum(counts[p] for p in own),
                    hashlib.sha256(written.encode()).hexdigest() if written else "")
                for i, ((n_a, n_b, n_groups, written), own) in enumerate(zip(groups, links))}
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, key string, copies long")
    found = {r["doc_id"]: tuple(r[c] for c in COLUMNS) for r in align_tokenizers(docs).collect()}
    assert found == expected
    assert found[0][0] > 0 and found[8] == (0, 0, 0, 0, 0, 0, "")


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(None, "one text"), (None, "one text"), (3, "one text"), (3, "one text")], "doc_id long, text string")
    rows = align_tokenizers(docs).collect()
    assert len(rows) == 4 and len({tuple(r)[1:] for r in rows}) == 1


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string")).collect() == []
