"""Secrets in text: known forms, and strings that look random.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal numbers. Other long tokens go through a battery of randomness tests. The
alphabet of the token's likely encoding says how its characters would be spread if it were
random, and three tests compare: chi-squared for even use of the alphabet, the number of runs
above and below the mean, and the correlation of neighbours. A token counts as a secret if
no test rejects randomness and written text is rejected. How far text strays from even use
grows with length, so short tokens seldom reject it, and the Benjamini-Hochberg procedure
over all tokens of the document bounds the share of false finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.llm.common import documents, text_or_empty

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
MIN_ASSIGNED = 6
KINDS = ("assign", "access", "hex", "random")

# Encodings in order of preference: pattern, characters in their order, and how often two
# characters drawn from written text in that alphabet agree.
ENCODINGS = (
    (r"^[0-9a-f]+$|^[0-9A-F]+$", "0123456789abcdef", 0.20),
    (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz", 0.066),
    (r".", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.060),
)
FALSE_FINDS = 0.01
MIN_RANDOM = 0.001
_BLOCK = 64


def _once(value: Column, use) -> Column:
    """``use(value)``, the value computed once however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(numbers: Column, combine) -> Column:
    """What ``combine`` makes of the numbers up to each one, starting from 0, in blocks so that long
    arrays stay cheap."""
    def along(start: Column, block: Column) -> Column:
        return F.aggregate(block, F.array(start), lambda made, n: F.array_append(made, combine(F.element_at(made, -1), n)))

    def cut(values: Column) -> Column:
        last = F.floor((F.size(values) - 1) / _BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda b: F.slice(values, b * _BLOCK + 1, _BLOCK))

    def joined(blocks: Column) -> Column:
        whole = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
        return _once(along(F.lit(0), whole), lambda starts: F.flatten(F.transform(blocks, lambda block, i: F.slice(along(F.get(starts, i), block), 2, _BLOCK))))
    return _once(numbers, lambda values: _once(cut(values), joined))


def running_totals(numbers: Column) -> Column:
    """Sums of the numbers up to each one."""
    return running(numbers, lambda total, n: total + n)


def _spans(found: str, pattern: str, kind: int) -> Column:
    """``start, kind, end, match`` of every match, given the matches' own column."""
    gaps = F.transform(F.split("text", pattern, -1), lambda gap: F.char_length(gap))
    steps = F.zip_with(F.slice(gaps, 1, F.size(found)), F.col(found), lambda gap, match: gap + F.char_length(match))
    spans = F.zip_with(running_totals(steps), F.col(found), lambda end, match: F.struct(
        (end - F.char_length(match)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match.alias("match")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")
    return F.when(F.size(found) > 0, spans).otherwise(none)


def _normal(z: Column) -> Column:
    """The normal distribution function, within 0.0002."""
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), 1.5976 * z + 0.07056 * z * z * z))))


def _tests(token: Column) -> Column:
    """``random``: the least p-value of the battery if the token were random, times the number of
    tests; ``text``: the p-value of so even a use of the alphabet if it were written text."""
    clean = F.regexp_replace(F.translate(token, "-_", "+/"), "=+$", "")
    choice = lambda part: F.coalesce(*[F.when(clean.rlike(p), F.lit(v)) for p, v in part], F.lit(part[-1][1]))
    alphabet = choice([(p, a) for p, a, _ in ENCODINGS])
    agree = choice([(p, c) for p, _, c in ENCODINGS])
    folded = F.when(clean.rlike("^[0-9A-F]+$"), F.lower(clean)).otherwise(clean)
    codes = lambda s, a: F.transform(F.split(s, ""), lambda ch: F.instr(a, ch).cast("double"))

    def measured(x: Column) -> Column:
        n, k, c = F.size(x["codes"]).cast("double"), F.length(x["alphabet"]).cast("double"), x["codes"]
        total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, v: s + v)
        mean = total(c) / n
        counts = F.transform(F.array_distinct(c), lambda v: F.size(F.filter(c, lambda w: w == v)).cast("double"))
        chi = k / n * total(F.transform(counts, lambda v: v * v)) - n
        stray = (n - 1) * (k * x["agree"] - 1)
        high = total(F.transform(c, lambda v: (v > mean).cast("double")))
        runs = 1 + total(F.transform(c, lambda v, i: F.coalesce(((F.get(c, i + 1) > mean) != (v > mean)).cast("double"), F.lit(0.0))))
        expected = 2 * high * (n - high) / n + 1
        spread = F.greatest(total(F.transform(c, lambda v: (v - mean) * (v - mean))), F.lit(1e-9))
        serial = total(F.transform(c, lambda v, i: F.coalesce((v - mean) * (F.get(c, i + 1) - mean), F.lit(0.0)))) / spread
        both = lambda z: 2 * _normal(-F.abs(z))
        uneven = _normal(-(chi - (k - 1)) / F.sqrt(2 * (k - 1)))
        runs_z = (runs - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))
        return F.struct((3 * F.least(uneven, both(runs_z), both(serial * F.sqrt(n)))).alias("random"),
                        _normal((chi - (k - 1) - stray) / F.sqrt(2 * (k - 1 + 2 * stray))).alias("text"))

    inputs = F.array(F.struct(codes(folded, alphabet).alias("codes"), alphabet.alias("alphabet"), agree.alias("agree")))
    return F.element_at(F.transform(inputs, measured), 1)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``row, spans``: every row of ``docs`` as a struct, and the secrets in its text as
    ``start, kind, end`` in code points (end exclusive), in order of start, then of ``KINDS``.

    Matches of one kind are leftmost and do not overlap; random tokens are those that touch no
    known form. A null text has no secrets."""
    patterns = (ASSIGN, ACCESS, HEX, TOKEN)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_or_empty().alias("text"))
    rows = rows.withColumns({k: F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in zip(KINDS, patterns)})
    rows = rows.withColumns({f"{k}_spans": _spans(k, p, i) for i, (k, p) in enumerate(zip(KINDS, patterns))})
    assigned = F.filter("assign_spans", lambda s: F.char_length(F.regexp_extract(s["match"], ASSIGN, 2)) >= MIN_ASSIGNED)
    rows = rows.withColumn("known", F.concat(assigned, "access_spans", "hex_spans"))
    fresh = F.filter("random_spans", lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    rows = rows.withColumn("tested", F.transform(fresh, lambda s: F.struct(s.alias("span"), _tests(s["match"]).alias("p"))))
    ordered = F.sort_array(F.transform("tested", lambda t: t["p"]["text"]))
    rows = rows.withColumn("bound", F.array_max(F.transform(
        ordered, lambda p, i: F.when(p <= FALSE_FINDS * (i + 1) / F.size("tested"), p))))
    random = F.transform(F.filter("tested", lambda t: (t["p"]["text"] <= F.col("bound")) & (t["p"]["random"] >= MIN_RANDOM)), lambda t: t["span"])
    place = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return rows.select("row", "text", F.sort_array(place(F.concat("known", random))).alias("spans"))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per document: its id, the number of secrets of each known form, ``base_sha256`` (digest of
    their ``kind:start:end`` list), ``spans`` (the list with random tokens) and ``n_random``."""
    found = find_secrets(docs)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(F.col("row.doc_id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"), count(3).alias("n_random"))


def masked_documents(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``; overlapping secrets by one.
    ``n_chars``, where present, follows the new text."""
    found = find_secrets(docs)
    # What is kept lies between the furthest end so far and the next start.
    ends = F.concat(F.array(F.lit(0)), running(F.transform("spans", lambda s: s["end"]), lambda most, end: F.greatest(most, end)))
    found = found.withColumn("ends", F.when(F.size("spans") > 0, ends))
    kept = F.transform("ends", lambda end, i: F.struct(end.alias("end"), F.coalesce(F.get("spans", i)["start"], F.char_length("text")).alias("next")))
    pieces = F.transform(F.filter(kept, lambda k: k["next"] >= k["end"]), lambda k: F.substring(F.col("text"), k["end"] + 1, k["next"] - k["end"]))
    found = found.withColumn("masked", F.when(F.size("spans") > 0, F.array_join(pieces, mask)).otherwise(F.col("row.text")))
    changed = {"text": F.col("masked"), "n_chars": F.when(F.size("spans") > 0, F.char_length("masked")).otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    types = dict(docs.dtypes)
    return found.select(*[(changed[c].cast(types[c]) if c in changed else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def document_secrets(spark, folder: str) -> DataFrame:
    """Secrets in all documents in ``folder``."""
    return scan_secrets(documents(spark, folder))
