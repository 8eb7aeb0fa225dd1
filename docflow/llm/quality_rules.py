"""Quality filter: fixed rules plus a decision list learned from labelled documents.

Every document is described by a few counts over its whole text. Two fixed rules reject
short and repetitive texts. Beyond them a decision list is learned by sequential covering
(Cohen, "Fast effective rule induction", 1995): a conjunction of thresholds is grown
until it covers no good document, pruned on labelled documents set aside for that, kept if
it is precise enough, and the documents it covers are removed before the next one. The list
becomes one ordered Spark conditional expression.

Learning needs all labelled documents only as counts: their ratios are cut at a fixed number
of thresholds, so the table of counts has at most ``(thresholds + 1) ** ratios`` cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.llm.common import SPACE, documents, stored, text_hash, text_or_empty, word_array
from docflow.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Thresholds lie half-way between these quantiles of the good and of the bad documents' ratios.
GOOD_QUANTILES = (0.001, 0.01, 0.05, 0.95, 0.99, 0.999)
BAD_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
MIN_PRECISION = 0.95
MIN_COVERED = 5
MAX_RULES = 16


def _after(array: str, n: int) -> Column:
    """The array without its first ``n`` elements."""
    return F.slice(array, n + 1, F.greatest(F.size(array) - n, F.lit(0)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and counts over the whole text (null: no words).

    ``n_repeat_words`` counts the words that lie in a window of three words found twice or
    more. Sorting the windows' 64-bit hashes, each beside its place, brings equal windows
    together. Words are hashed where they are split, so that no step carries the words themselves."""
    text = F.col("text")
    words = F.transform(F.array(word_array(text)), lambda words: F.struct(
        F.transform(words, lambda w: F.xxhash64(w)).alias("hashes"),
        F.char_length(F.array_join(words, "")).alias("chars")))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    rows = docs.select("doc_id", text_hash().alias("text_hash"), text_or_empty().alias("text")).select(
        "doc_id", "text_hash", F.element_at(words, 1).alias("words"), lines.alias("lines"),
        F.regexp_replace(text, f"[^{SYMBOLS}A-Z]+", "").alias("marks"))
    symbols = F.char_length(F.translate("marks", CAPITALS, ""))
    rows = rows.select(
        "doc_id", "text_hash", F.col("words.hashes").alias("hashes"),
        F.size("words.hashes").cast("long").alias("n_words"),
        F.col("words.chars").cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        (F.char_length("marks") - symbols).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"))
    counts = [c for c in rows.columns if c != "hashes"]
    both = lambda a, b: F.xxhash64(a, b)
    rows = (rows.withColumn("pairs", F.zip_with("hashes", _after("hashes", 1), both))
            .withColumn("windows", F.slice(F.zip_with("pairs", _after("hashes", 2), both), 1, F.greatest(F.size("hashes") - 2, F.lit(0))))
            .select(*counts, F.sort_array(F.transform(
                "windows", lambda w, i: F.struct(w.alias("hash"), i.alias("place")))).alias("windows")))
    same = F.zip_with("windows", _after("windows", 1), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"])))
    rows = rows.select(*counts, F.array_sort(F.array_distinct(F.flatten(F.filter(same, lambda pair: pair.isNotNull())))).alias("found"))
    gaps = F.zip_with("found", _after("found", 1), lambda at, after: F.least(F.lit(3), F.coalesce(after - at, F.lit(3))))
    return rows.select(*counts, F.aggregate(gaps, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_repeat_words"))


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def ratios() -> dict[str, Column]:
    """What rules may test, by name."""
    return {"symbols_per_word": _ratio("n_symbols", "n_words"),
            "repeated_words": _ratio("n_repeat_words", "n_words"),
            "capitals": _ratio("n_capitals", "word_chars"),
            "word_length": _ratio("word_chars", "n_words"),
            "repeated_lines": _ratio("n_dup_lines", "n_lines")}


def _labelled_cells(labelled: DataFrame, names: list[str]) -> tuple[list[list[float]], list[tuple]]:
    """Thresholds of every ratio, and counts of labelled documents per cell between them:
    ``(bins, [good, bad] to grow on, [good, bad] to prune on)``."""
    good = F.col("quality") == 1
    quantiles = lambda which, n, parts: F.percentile_approx(F.when(which, F.col(n)), list(parts), 10_000)
    cuts = labelled.agg(*[F.array(quantiles(good, n, GOOD_QUANTILES), quantiles(~good, n, BAD_QUANTILES)).alias(n) for n in names]).first()
    values = [sorted({v for part in cuts[n] for v in part or []}) for n in names]
    thresholds = [[(low + high) / 2 for low, high in zip(v, v[1:])] for v in values]
    bins = [sum([(F.col(n) > t).cast("int") for t in cut], F.lit(0)).alias(n) for n, cut in zip(names, thresholds)]
    grow = F.pmod(F.xxhash64(F.lit("grow"), "doc_id"), F.lit(3)) > 0
    count = lambda which: F.count(F.when(which, 1))
    rows = (labelled.select(*bins, good.alias("good"), grow.alias("grow")).groupBy(*names)
            .agg(count(F.col("grow") & F.col("good")), count(F.col("grow") & ~F.col("good")),
                 count(~F.col("grow") & F.col("good")), count(~F.col("grow") & ~F.col("good"))).collect())
    k = len(names)
    return thresholds, sorted((tuple(r[:k]), tuple(r[k:k + 2]), tuple(r[k + 2:])) for r in rows)


def _covers(rule, bins) -> bool:
    return all(bins[f] > t if above else bins[f] <= t for f, above, t in rule)


def _counts(rule, cells, fold: int) -> tuple[int, int]:
    held = [c[fold] for c in cells if _covers(rule, c[0])]
    return sum(g for g, _ in held), sum(b for _, b in held)


def _grow(cells, thresholds) -> list[tuple]:
    """Add the condition that keeps most bad documents per good one, until none is good."""
    rule: list[tuple] = []
    good, bad = _counts(rule, cells, 1)
    while good:
        choices = []
        for f, cut in enumerate(thresholds):
            for t in range(len(cut)):
                for above in (True, False):
                    g, b = _counts([*rule, (f, above, t)], cells, 1)
                    if b and g < good:
                        choices.append((b * ((b / (b + g)) - (bad / (bad + good))), -g, (f, above, t), g, b))
        if not choices or (best := max(choices))[0] <= 0:
            break
        rule.append(best[2])
        good, bad = best[3], best[4]
    return rule


def _prune(rule, cells) -> list[tuple]:
    """The shortest beginning of the rule that does best on the documents set aside."""
    def worth(n: int) -> float:
        good, bad = _counts(rule[:n], cells, 2)
        return (bad - good) / (bad + good) if bad + good else -1.0
    return rule[:max(range(1, len(rule) + 1), key=lambda n: (round(worth(n), 3), -n))]


def learn_rules(labelled: DataFrame) -> list[list[tuple[str, str, float]]]:
    """The decision list: conjunctions of ``(ratio, '>' or '<=', threshold)``, in order, each
    describing documents to reject. ``labelled`` has the statistics and ``quality`` (1: good,
    0: bad; null labels are left out). Without both kinds of label the list is empty."""
    tests = ratios()
    names = list(tests)
    thresholds, cells = _labelled_cells(labelled.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality", *[c.alias(n) for n, c in tests.items()]), names)
    rules = []
    while len(rules) < MAX_RULES and _counts([], cells, 1)[1] >= MIN_COVERED:
        rule = _grow(cells, thresholds)
        if not rule:
            break
        rule = _prune(rule, cells)
        good, bad = (a + b for a, b in zip(_counts(rule, cells, 1), _counts(rule, cells, 2)))
        if bad < MIN_COVERED or bad < MIN_PRECISION * (good + bad):
            break
        rules.append([(names[f], ">" if above else "<=", thresholds[f][t]) for f, above, t in rule])
        cells = [c for c in cells if not _covers(rule, c[0])]
    return rules


def decision(rules: list[list[tuple[str, str, float]]]) -> Column:
    """The list as one conditional expression: false for the first rule that holds, else true."""
    tests = ratios()
    verdict = None
    for rule in rules:
        holds = F.lit(True)
        for name, sign, threshold in rule:
            holds = holds & (tests[name] > threshold if sign == ">" else tests[name] <= threshold)
        verdict = F.when(holds, False) if verdict is None else verdict.when(holds, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def _judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All statistics of every row, ``base_failed`` and ``kept``."""
    statistics = stored(text_statistics(docs), "statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rules = learn_rules(statistics.filter(~failed).join(labels.select("doc_id", "quality"), "doc_id"))
    return statistics.select("*", failed.alias("base_failed"), (~failed & decision(rules)).alias("kept"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every document, ``base_failed`` and ``kept``, one row per row of ``docs``.

    Repeated rows get equal verdicts, and a label given more than once counts as often."""
    return _judged(docs, labels).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, each judged by its own text."""
    rejected = _judged(docs, labels).filter(~F.col("kept")).select(F.col("doc_id").alias("rejected_id"), F.col("text_hash").alias("rejected_hash"))
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["rejected_id"]) & (text_hash(docs["text"]) == rejected["rejected_hash"]), "left_anti")


def document_quality(spark, folder: str) -> DataFrame:
    """Quality verdicts on all documents in ``folder``, learned from its labels."""
    return judge_quality(documents(spark, folder), read_table(spark, folder, "labels"))
