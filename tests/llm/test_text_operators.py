"""The text operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from docflow.llm import (decontamination, language_id, license_scan, near_duplicates, quality_rules,
                         secret_scan, source_mix, token_counts, toxicity)
from docflow.llm.components import connected_components
from docflow.llm.pieces import automaton, default_model, load_pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, spans string, count long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def make_docs(spark, texts):
    """Documents with columns that clash with names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", None if i is None or i % 5 == 0 else f"s{i % 3}", len(t or ""), "r", "s", 1) for i, t in texts], SCHEMA)


def invented(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, repeated, non-Latin and long texts, a null id and a repeated row."""
    long = invented(1, 3000)
    return [(0, None), (1, ""), (2, " \n\t "), (3, invented(2, 80)), (4, invented(2, 80)), (4, invented(2, 80)), (5, "ñandú 😀 " * 40),
            (6, long), (7, long + " end"), (8, "a a a a a a\na a a a a a\n" * 9), (None, invented(3, 60)), (9, "x" * 400), (10, invented(4, 5) + " " + long[:300])]


def test_statistics_match_plain_counts(spark, odd_texts):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = Counter(tuple(r) for r in quality_rules.text_statistics(make_docs(spark, odd_texts)).select(*names).collect())
    expected = Counter()
    for _, text in odd_texts:
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected[len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)] += 1
    assert found == expected


def test_windows_of_long_texts_differ_by_their_whole_hash(spark):
    # The hashes of the first and the last window agree in 45 bits.
    text = " ".join(["a b c1093266", *(f"w{i}" for i in range(140_000)), "a b c15179973"])
    assert quality_rules.text_statistics(make_docs(spark, [(1, text)])).first().n_repeat_words == 0


def test_rules_are_learned_from_labels(spark):
    texts = [(i, invented(i, 60) + (" #$ #$ #$ #$" * 5 if i % 4 == 0 else "")) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i, _ in texts if i % 3], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge_quality(make_docs(spark, texts), labels).filter("kept").collect()}
    assert kept == {i for i, _ in texts if i % 4}
    assert quality_rules.judge_quality(make_docs(spark, texts), labels.limit(0)).filter("kept").count() == 200


def test_rows_that_share_an_id_are_judged_alone(spark):
    good = [(None, invented(1, 60)), (None, invented(2, 60)), (5, invented(3, 60))]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality_rules.good_documents(make_docs(spark, [*good, (None, "too short"), (None, None), (5, "short")]), labels).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(good)


def test_secrets_and_their_places(spark):
    # Made-up credentials.
    key, number = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    noise = "tG7kQ2xVb9LmZ4wRc8JpY1sNd6HfX3aUe5Kq0ToWi"
    text = f"😀 password: 'hunter22' token=abc {key} {number} and {noise} thisisjustalongwordwithoutanymeaning"
    row = secret_scan.scan_secrets(make_docs(spark, [(1, text), (2, None)])).orderBy("doc_id").collect()
    place = lambda kind, s: f"{kind}:{text.index(s)}:{text.index(s) + len(s)}"
    base = [place("assign", "password: 'hunter22"), place("access", key), place("hex", number)]
    assert row[0].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
    assert row[0].spans == ",".join([*base, place("random", noise)])
    assert (row[1].n_assign, row[1].spans, row[1].base_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    masked = secret_scan.masked_documents(make_docs(spark, [(1, text), (2, None)])).orderBy("doc_id").collect()
    assert masked[0].text == f"😀 [secret]' token=abc [secret] [secret] and [secret] thisisjustalongwordwithoutanymeaning"
    assert masked[1].text is None


def test_running_totals_span_blocks(spark):
    numbers = [(i * 7) % 11 for i in range(200)]
    found = spark.createDataFrame([(numbers,)], "n array<int>").select(secret_scan.running_totals(F.col("n"))).first()[0]
    assert found == np.cumsum(numbers).tolist()


def test_license_notices(spark):
    texts = [(1, invented(1, 30) + "\nLicensed under the Apache License, Version 2.0.\n" + invented(2, 30)), (2, "released under the MIT licence"),
             (3, "Released under the\nMIT License"), (4, None), (5, invented(3, 50))]
    found = license_scan.match_licenses(make_docs(spark, texts), license_scan.notices(spark)).collect()
    assert {(r.doc_id, r.license, round(r.similarity, 2)) for r in found} == {(1, "Apache-2.0", 1.0), (3, "MIT", 1.0)}


def test_license_passages_of_rows_that_share_an_id(spark):
    texts = [(1, "Released under the MIT License."), (1, "Released under the MIT License."), (None, "released under the law"), (None, "see the MIT License")]
    found = license_scan.match_licenses(make_docs(spark, texts), license_scan.notices(spark)).collect()
    assert [tuple(r) for r in found] == [(1, "MIT", 1.0, 1)]


def test_license_notices_amid_prose(spark):
    mit = "Copyright 2024 Foo. Released under the MIT License. See LICENSE for details."
    cc = "Texts are licensed under CC BY-SA 4.0, code is released under the MIT License, and so is the rest: released under the MIT License."
    texts = [(1, mit), (2, cc), (3, "It was released under the old license of MIT."), (4, invented(5, 900) + " " + mit + " " + invented(6, 900))]
    found = license_scan.match_licenses(make_docs(spark, texts), license_scan.notices(spark)).collect()
    assert {tuple(r) for r in found} == {(1, "MIT", 1.0, 1), (2, "CC-BY-SA-4.0", 1.0, 1), (2, "MIT", 1.0, 2), (4, "MIT", 1.0, 1)}


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    base = invented(9, 400).split()
    near = [(100 + i, " ".join(base[:i] + ["changed"] + base[i + 1:])) for i in range(60)]
    texts = [t for t in odd_texts if t[0] is not None] + near
    docs = make_docs(spark, texts)
    rows = near_duplicates.group_near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    least = {i: i for i in prints}
    for _ in prints:
        least = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {r.doc_id: r.component_id for r in rows} == least and len(rows) == len(texts)
    kept = near_duplicates.distinct_documents(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values())) and kept.columns == docs.columns


def test_every_group_keeps_a_row_whatever_the_ids(spark):
    a, b, c, d = (invented(90 + i, 80) for i in range(4))
    docs = make_docs(spark, [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (8, c)])
    kept = Counter((r.doc_id, r.text) for r in near_duplicates.distinct_documents(docs).collect())
    assert kept == Counter([(None, a), (None, b), (7, c), (7, d)])


def test_large_keys_are_compared_in_blocks(spark):
    rng = random.Random(5)
    prints = {sum(1 << b for b in rng.sample(range(20), 3)) for _ in range(300)}
    links = near_duplicates.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4, block=50)
    assert connected_components(links).count() == len(prints) - 1


def test_token_counts_match_the_tokenizer(spark, odd_texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    reference = Tokenizer(models.Unigram([("<unk>", 0.0), *load_pieces(default_model())], 0))
    reference.pre_tokenizer = pre_tokenizers.Metaspace()
    found = Counter(tuple(r) for r in token_counts.count_tokens(make_docs(spark, odd_texts)).collect())
    assert found == Counter((i, len(WORD.findall(t or "")), len(reference.encode(" ".join(WORD.findall(t or ""))).ids)) for i, t in odd_texts)


def test_languages_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    known = language_id.document_languages(spark, sf001).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert known.filter("lang = lang_pred").count() >= 0.97 * known.count()


def test_long_words_are_summed_whole(spark):
    chances = {"a": 0.01, "ab": 0.02, "ba": 0.005}
    found = automaton({p: (len(p), p, (c,)) for p, c in chances.items()})
    for word in ("ab" * 6, "ab" * 300, "abx" * 150):
        sums = [Fraction(1)]
        for end in range(1, len(word) + 1):
            sums.append(Fraction(language_id.UNKNOWN) * sums[-1] + sum(
                Fraction(c) * sums[end - len(p)] for p, c in chances.items() if word[:end].endswith(p)))
        expected = math.log(sums[-1].numerator) - math.log(sums[-1].denominator)
        assert language_id.log_probabilities(found, word, 1, 2)[0] == pytest.approx(expected, rel=1e-12)
        counts = language_id.expected_pieces(found, word)
        assert counts["ab"] == pytest.approx(word.count("ab"), rel=1e-3)
    # Made-up texts with an encoded word of several hundred characters.
    code = "".join(random.Random(6).choice("ABCDEFabcdef0123456789+/") for _ in range(700))
    texts = spark.createDataFrame([(1, f"the house and the garden {code}", "en"), (2, f"das Haus und der Garten {code}", "de")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify_languages(texts, texts).collect()} == {1: "en", 2: "de"}


def test_words_scored_together_are_summed_as_alone():
    dice = random.Random(8)
    chances = {p: [dice.random() / 9 for _ in range(3)] for p in ("▁", "a", "b", "é", "ab", "ba", "aba", "▁a", "▁ab", "bbbb")}
    found = automaton({p: (len(p), p, c) for p, c in chances.items()})
    # Made-up words, some longer than a float allows, some with characters that no piece has.
    texts = [" ".join("".join(dice.choices("abéx", k=dice.choice((1, 2, 5, 28, 29, 30, 90)))) for _ in range(n)) for n in (1, 40, 7, 300)]
    scorer = language_id.WordLogs(chances, 3)
    for block in (texts, texts[::-1] + ["\t ab\n", "ab " * 1000]):
        for text, totals in zip(block, scorer.totals(block).T):
            expected = zip(*[language_id.log_probabilities(found, f"▁{w}", 3, 4) for w in text.split()])
            assert totals == pytest.approx([math.fsum(e) for e in expected], rel=1e-12)


def test_toxicity_on_held_out_rows(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = toxicity.document_toxicity(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = {r["toxic"]: r["right"] for r in scores.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")).alias("right")).collect()}
    # Some languages have only a few dozen toxic rows to learn from here.
    assert right[0] >= 0.97 and right[1] >= 0.7


def test_reordered_benchmark_passages_are_found(spark):
    items = [(1, invented(1, 30)), (2, invented(2, 12)), (3, "too short"), (4, None), (5, "")]
    a, b = items[0][1].split(), items[1][1].split()
    texts = [(1, invented(8, 40) + " " + " ".join(a[15:] + ["and"] + a[:15]) + "."), (2, " ".join(b[:5])), (3, "far too short, here"), (4, None), (5, invented(9, 90))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaked_items(make_docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in found} == {(1, 1, 1.0), (3, 3, 1.0)}
    assert {r.doc_id for r in decontamination.clean_documents(make_docs(spark, texts), benchmark).collect()} == {2, 4, 5}


def test_items_that_share_an_id_are_all_searched(spark):
    items = [(1, invented(1, 30)), (1, invented(2, 20)), (None, invented(3, 20)), (None, invented(4, 20)), (None, invented(4, 20))]
    docs = make_docs(spark, [(i, f"{invented(50 + i, 30)} {text}") for i, (_, text) in enumerate(items[:4])] + [(9, invented(9, 40))])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = Counter((r.doc_id, r.item_id) for r in decontamination.leaked_items(docs, benchmark).collect())
    assert found == Counter([(0, 1), (1, 1), (2, None), (3, None)])
    assert [r.doc_id for r in decontamination.clean_documents(docs, benchmark).collect()] == [9]


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    docs = make_docs(spark, [(i, " ".join(["w"] * rng.randint(0, 60))) for i in range(900)])
    rows = source_mix.mix_sources(docs).toPandas()
    assert rows["taken"].le(2 * rows["size"]).all() and (rows["taken"] % rows["size"].clip(1) == 0).all()
    per = rows.groupby(rows["source"].fillna("")).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(per["target"].sum() - 1.5 * per["size"].sum()) < 1e-6 and per["target"].le(2 * per["size"] + 1e-6).all()
    assert (per["taken"] - per["target"]).abs().max() <= 60
    again = source_mix.mix_sources(docs.repartition(5)).toPandas()
    assert again.sort_values("doc_id")["taken"].tolist() == rows.sort_values("doc_id")["taken"].tolist()


def test_pipeline_keeps_columns_and_takes_empty_tables(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for stage_docs in (docs.limit(0), docs):
        for _, stage in corpus_pipeline.STAGES:
            result = stage(spark, stage_docs, odd)
            assert result.columns == docs.columns
        if stage_docs is not docs:
            assert result.count() == 0


def test_chances_favour_short_documents_and_keep_the_expected_words(spark):
    sizes = [3, 10, 10, 50, 400, 7, 1000, 120]
    docs = make_docs(spark, [(5 * i, " ".join(["w"] * n)) for i, n in enumerate(sizes)]).withColumn("source", F.lit("one"))
    sized = source_mix.sized_documents(docs)
    plan = source_mix.source_targets(sized).withColumn("chance", F.lit(0.5)).drop("source")
    rows = sized.crossJoin(plan).select("size", source_mix.inclusion_chance().alias("own")).collect()
    chances = {r["size"]: r["own"] for r in rows}
    assert all(0 <= c <= 1 for c in chances.values()) and sorted(chances, key=chances.get, reverse=True) == sorted(chances)
    assert math.isclose(sum(r["size"] * r["own"] for r in rows), 0.5 * sum(sizes))
