"""Phrases whose words occur together more often than chance, per language.

All counts are exact. Only phrases found ``least`` times matter, and every part of such a phrase is
found as often, so phrases grow by one word per round out of the frequent ones of the round before:

1. Texts are cut into words once. They are kept as shards of bounded size: the numbers of their
   words, and the distinct words with their counts. Words of all shards meet by ranges of their
   hashes, where the frequent ones get numbers that are valid everywhere.
2. In each round a shard packs the phrases it holds, each as the number of all its words but the
   last and the number of the last one, and counts them in quotient filters. An invertible
   permutation spreads the packed phrases evenly; the high bits of the result say in which slot
   (quotient) a phrase is counted, the others (remainder) are kept in full, so nothing is lost and
   a phrase takes a few bytes.
3. Filters for the same range of quotients are merged from all shards, as sorted runs. Undoing the
   permutation gives the frequent phrases; the shards learn the numbers of those they hold.
4. The phrases found, few beside the texts, are cut in two, scored, and ranked.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docflow.llm.common import documents, stored, text_or_empty

LEAST, LONGEST, SHARE, MOST = 100, 5, 100, 2000
NO_LANGUAGE = "und"
# Words of one language in a shard, and words per range of quotients that one task merges.
SHARD_WORDS = 1 << 20
RANGE_WORDS = 1 << 20
TEXT_BLOCK = 4 << 20
# Marks that end a piece become full stops, tabs become spaces.
_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")
_FACTORS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest one needs, compressed plane by plane."""
    small = np.ascontiguousarray(values, np.uint64)
    size = np.min_scalar_type(int(small.max(initial=0))).itemsize
    planes = small.view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()
    return np.array([len(small), size]).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n, size = np.frombuffer(data, np.int64, 2).tolist()
    values = np.zeros((n, 8), np.uint8)
    values[:, :size] = np.frombuffer(pa.decompress(data[16:], n * size, "zstd", asbytes=True), np.uint8).reshape(size, n).T
    return values.view(np.uint64).reshape(-1)


def pack_words(words: list[bytes]) -> bytes:
    """Words as one compressed text; no word holds a line feed."""
    text = b"\n".join(words)
    return np.array([len(text)]).tobytes() + pa.compress(text, "zstd", asbytes=True)


def unpack_words(data: bytes) -> list[bytes]:
    text = pa.decompress(data[8:], np.frombuffer(data, np.int64, 1)[0], "zstd", asbytes=True)
    return text.split(b"\n") if text else []


def permute(values: np.ndarray, bits: int, back: bool = False) -> np.ndarray:
    """A fixed permutation of the numbers below ``2 ** bits``, or its inverse."""
    mask, half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
    for factor in reversed(_FACTORS) if back else _FACTORS:
        if back:
            values = ((values ^ (values >> half)) * np.uint64(pow(factor, -1, 1 << 64))) & mask
        else:
            values = (values * np.uint64(factor)) & mask
            values ^= values >> half
    return values


def to_filter(values: np.ndarray, counts: np.ndarray, bits: int) -> tuple[bytes, bytes, bytes]:
    """A counting quotient filter of sorted, distinct numbers below ``2 ** bits``: how many there are
    per slot, their remainders, their counts."""
    rest = bits - min(bits, max(len(values), 1).bit_length() - 1)
    slots = np.bincount((values >> np.uint64(rest)).astype(np.int64), minlength=1 << (bits - rest))
    return pack(slots), pack(values & np.uint64((1 << rest) - 1)), pack(counts)


def from_filter(slots: bytes, remainders: bytes, bits: int) -> np.ndarray:
    """The sorted numbers in a filter."""
    sizes = unpack(slots).astype(np.int64)
    rest = bits - (len(sizes).bit_length() - 1)
    return (np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) << np.uint64(rest)) | unpack(remainders)


def summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, with the sums of their counts. Sorted runs are merged, not sorted again."""
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def by_count(places: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent first: they get the smallest numbers, which compress best."""
    return places[np.argsort(-counts[places], kind="stable")]


def shards(docs: DataFrame) -> DataFrame:
    """``shard, lang, body, words, counts, n``: ``body`` has the place in ``words`` of each word, from 1, and 0 between pieces."""
    def run(batches):
        held = defaultdict(lambda: ({b".": 0}, []))
        task, made = TaskContext.get().partitionId(), 0

        def close(lang):
            nonlocal made
            places, bodies = held.pop(lang)
            body = np.concatenate(bodies)
            counts = np.bincount(body, minlength=len(places))[1:]
            made += 1
            return pa.record_batch([pa.array([(task << 32) + made]), pa.array([lang]), pa.array([pack(body)]), pa.array([pack_words(list(places)[1:])]),
                                    pa.array([pack(counts)]), pa.array([int(counts.sum())])], names=["shard", "lang", "body", "words", "counts", "n"])

        def add(lang, texts):
            places, bodies = held[lang]
            words = b".".join(texts).lower().translate(_BREAKS).replace(b".", b" . ").split()
            bodies.append(np.array([places.setdefault(w, len(places)) for w in [*words, b"."]], np.int32))
            return sum(map(len, bodies)) >= SHARD_WORDS

        for batch in batches:
            by_lang = defaultdict(lambda: [[], 0])
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                waiting = by_lang[lang]
                waiting[0].append(text)
                waiting[1] += len(text)
                if waiting[1] >= TEXT_BLOCK and add(lang, by_lang.pop(lang)[0]):
                    yield close(lang)
            for lang, (texts, _) in by_lang.items():
                if add(lang, texts):
                    yield close(lang)
        for lang in list(held):
            yield close(lang)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)), text_or_empty())
    return texts.mapInArrow(run, "shard long, lang string, body binary, words binary, counts binary, n long")


def count_words(cut: DataFrame, least: int, range_bits: int) -> DataFrame:
    """The frequent words. A row without a shard has those of one range of hashes: ``words`` (each after
    its language and a line feed), ``ids``, ``counts``; the others say at which places a shard holds them."""
    def deal(batches):
        for batch in batches:
            for shard, lang, words, counts in zip(*(c.to_pylist() for c in batch.columns)):
                words, counts, prefix = unpack_words(words), unpack(counts), lang.encode() + b"\n"
                ranges = (np.fromiter((xxhash.xxh64_intdigest(prefix + w) for w in words), np.uint64, len(words)) >> np.uint64(32) >> np.uint64(32 - range_bits)).astype(np.int64)
                order = np.argsort(ranges, kind="stable")
                names, starts = np.unique(ranges[order], return_index=True)
                parts = np.split(order, starts[1:]) if len(order) else []
                yield pa.record_batch([pa.array(names), pa.array([shard] * len(names), pa.int64()), pa.array([lang] * len(names), pa.string()), pa.array([pack(p) for p in parts], pa.binary()),
                                       pa.array([pack(counts[p]) for p in parts], pa.binary()), pa.array([pack_words([words[i] for i in p]) for p in parts], pa.binary())],
                                      names=["range", "shard", "lang", "places", "counts", "words"])

    def merge(key, table):
        words = [[lang.encode() + b"\n" + w for w in unpack_words(own)] for lang, own in zip(table["lang"].to_pylist(), table["words"].to_pylist())]
        each = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode()
        number = each.indices.to_numpy()
        counts = np.zeros(len(each.dictionary), np.int64)
        np.add.at(counts, number, np.concatenate([unpack(c) for c in table["counts"].to_pylist()]).astype(np.int64))
        often = by_count(np.flatnonzero(counts >= least), counts)
        ids = np.zeros(len(counts), np.int64)
        ids[often] = (np.arange(len(often)) << range_bits) + key[0].as_py() + 1
        rows = [(None, None, pack(ids[often]), pack(counts[often]), each.dictionary.take(pa.array(often)).to_pylist())]
        for shard, places, own in zip(table["shard"].to_pylist(), table["places"].to_pylist(), np.split(ids[number], np.cumsum([len(own) for own in words])[:-1])):
            if own.any():
                rows.append((shard, pack(unpack(places)[own > 0]), pack(own[own > 0]), None, None))
        types = (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.binary()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["shard", "values", "ids", "counts", "words"])
    dealt = cut.select("shard", "lang", "words", "counts").mapInArrow(deal, "range long, shard long, lang string, places binary, counts binary, words binary")
    return dealt.groupBy("range").applyInArrow(merge, "shard long, values binary, ids binary, counts binary, words array<binary>")


def named_words(found: DataFrame) -> DataFrame:
    """``id, lang, text, n`` of the frequent words."""
    def run(batches):
        for batch in batches:
            for ids, counts, words in zip(*(c.to_pylist() for c in batch.columns)):
                langs, texts = zip(*(w.rsplit(b"\n", 1) for w in words)) if words else ((), ())
                yield pa.record_batch([pa.array(unpack(ids).astype(np.int64)), pa.array(langs, pa.binary()), pa.array(texts, pa.binary()), pa.array(unpack(counts).astype(np.int64))],
                                      names=["id", "lang", "text", "n"])
    named = found.filter("shard is null").select("ids", "counts", "words").mapInArrow(run, "id long, lang binary, text binary, n long")
    return named.select("id", F.col("lang").cast("string"), F.col("text").cast("string"), "n")


def held_by_shard(found: DataFrame) -> DataFrame:
    """``shard, known``: what each shard holds of the frequent words or phrases in ``found``."""
    return found.filter("shard is not null").groupBy("shard").agg(F.collect_list(F.struct("values", "ids")).alias("known"))


def numbered(cut: DataFrame, found: DataFrame) -> DataFrame:
    """``shard, heads, tails``: the shards with the numbers of frequent words, 0 for all else. Phrases of
    one word start and end alike, so ``tails`` is null."""
    def run(batches):
        for batch in batches:
            for shard, body, known in zip(*(c.to_pylist() for c in batch.columns)):
                body = unpack(body).astype(np.int64)
                ids = np.zeros(body.max(initial=0) + 1, np.uint64)
                for own in known:
                    ids[unpack(own["values"]).astype(np.int64) + 1] = unpack(own["ids"])
                yield pa.record_batch([pa.array([shard]), pa.array([pack(joined(ids[body]))]), pa.array([None], pa.binary())], names=["shard", "heads", "tails"])
    return cut.select("shard", "body").join(held_by_shard(found), "shard").mapInArrow(run, "shard long, heads binary, tails binary")


def heads_and_tails(heads: bytes, tails: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    first = unpack(heads)
    return first, first if tails is None else unpack(tails)


def joined(heads: np.ndarray, *others: np.ndarray):
    """Only what a longer phrase can be made of: runs of two or more numbers, each run ended by a zero."""
    used = heads > 0
    paired = used & (np.r_[False, used[:-1]] | np.r_[used[1:], False])
    keep = paired | np.r_[False, paired[:-1]]
    kept = [np.where(paired, values, 0)[keep] for values in (heads, *others)]
    return kept if others else kept[0]


def packed_phrases(heads: np.ndarray, tails: np.ndarray, word_bits: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases with one more word start, and these phrases, packed and permuted."""
    at = np.flatnonzero((heads[:-1] > 0) & (heads[1:] > 0))
    return at, permute((heads[at] << np.uint64(word_bits)) | tails[at + 1], bits)


def count_phrases(state: DataFrame, least: int, word_bits: int, bits: int, range_bits: int) -> DataFrame:
    """Phrases one word longer than those in ``state``. A row without a shard has the frequent phrases of
    a range: ``values`` (packed and permuted), ``ids``, ``counts``; the others say which of them a shard holds."""
    low = bits - range_bits

    def count(batches):
        for batch in batches:
            for shard, heads, tails in zip(*(c.to_pylist() for c in batch.columns)):
                _, values = packed_phrases(*heads_and_tails(heads, tails), word_bits, bits)
                values.sort()
                values, counts = summed(values, np.ones(len(values), np.int64))
                ranges = (values >> np.uint64(low)).astype(np.int64)
                names, starts = np.unique(ranges, return_index=True)
                mask = np.uint64((1 << low) - 1)
                filters = [to_filter(values[a:b] & mask, counts[a:b], low) for a, b in zip(starts, [*starts[1:], len(values)])]
                columns = [pa.array(c, pa.binary()) for c in (zip(*filters) if filters else ((), (), ()))]
                yield pa.record_batch([pa.array(names, pa.int64()), pa.array([shard] * len(names), pa.int64()), *columns], names=["range", "shard", "slots", "remainders", "counts"])

    def merge(key, table):
        at = key[0].as_py()
        own = [from_filter(s, r, low) for s, r in zip(table["slots"].to_pylist(), table["remainders"].to_pylist())]
        values, counts = summed(np.concatenate(own), np.concatenate([unpack(c) for c in table["counts"].to_pylist()]).astype(np.int64))
        often = counts >= least
        values, counts = values[often], counts[often]
        ids = np.empty(len(values), np.uint64)
        ids[by_count(np.arange(len(values)), counts)] = (np.arange(len(values), dtype=np.uint64) << np.uint64(range_bits)) + np.uint64(at + 1)
        top = np.uint64(at << low)
        rows = [(None, pack(values | top), pack(ids), pack(counts))]
        for shard, held in zip(table["shard"].to_pylist(), own):
            place = np.searchsorted(values, held)
            found = place[(values[np.minimum(place, len(values) - 1)] == held)] if len(values) else place[:0]
            if len(found):
                rows.append((shard, pack(values[found] | top), pack(ids[found]), None))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary(), pa.binary()))], names=["shard", "values", "ids", "counts"])
    filters = state.mapInArrow(count, "range long, shard long, slots binary, remainders binary, counts binary")
    return filters.groupBy("range").applyInArrow(merge, "shard long, values binary, ids binary, counts binary")


def lengthened(state: DataFrame, found: DataFrame, word_bits: int, bits: int) -> DataFrame:
    """The shards with the numbers of frequent phrases one word longer, where there are any."""
    def run(batches):
        for batch in batches:
            for shard, heads, tails, own in zip(*(c.to_pylist() for c in batch.columns)):
                heads, tails = heads_and_tails(heads, tails)
                at, phrases = packed_phrases(heads, tails, word_bits, bits)
                values, ids = (np.concatenate([unpack(k[name]) for k in own]) for name in ("values", "ids"))
                order = np.argsort(values)
                place = np.minimum(np.searchsorted(values, phrases, sorter=order), len(values) - 1)
                place = order[place]
                longer = np.zeros(len(heads), np.uint64)
                longer[at] = np.where(values[place] == phrases, ids[place], 0)
                heads, tails = joined(longer, np.r_[tails[1:], np.zeros(1, np.uint64)])
                yield pa.record_batch([pa.array([shard]), pa.array([pack(heads)]), pa.array([pack(tails)])], names=["shard", "heads", "tails"])
    return state.join(held_by_shard(found), "shard").mapInArrow(run, "shard long, heads binary, tails binary")


def unpacked_phrases(found: DataFrame, word_bits: int, bits: int) -> DataFrame:
    """``id, head, tail, n`` of the frequent phrases."""
    def run(batches):
        for batch in batches:
            for values, ids, counts in zip(*(c.to_pylist() for c in batch.columns)):
                phrases = permute(unpack(values), bits, back=True)
                columns = (unpack(ids), phrases >> np.uint64(word_bits), phrases & np.uint64((1 << word_bits) - 1), unpack(counts))
                yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], names=["id", "head", "tail", "n"])
    return found.filter("shard is null").select("values", "ids", "counts").mapInArrow(run, "id long, head long, tail long, n long")


def frequent_phrases(cut: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """``lang, size, text, n``: phrases of up to ``longest`` words found ``least`` times in ``cut`` (see ``shards``)."""
    n_words = cut.agg(F.sum("n")).first()[0] or 0
    range_bits = max(n_words // RANGE_WORDS, 1).bit_length() - 1
    found = stored(count_words(cut, least, range_bits), "words")
    words = stored(named_words(found), "names")

    def id_bits(ids: DataFrame) -> int:
        return (ids.agg(F.max("id")).first()[0] or 1).bit_length()
    state, texts, word_bits = stored(numbered(cut, found), "shards"), words, id_bits(words)
    result = [words.select("lang", F.lit(1).alias("size"), "text", "n")]
    for size in range(2, longest + 1):
        bits = id_bits(texts) + word_bits
        found = stored(count_phrases(state, least, word_bits, bits, min(range_bits, bits)), "phrases")
        heads = texts.select(F.col("id").alias("head"), "lang", F.col("text").alias("start"))
        tails = words.select(F.col("id").alias("tail"), F.col("text").alias("end"))
        named = unpacked_phrases(found, word_bits, bits).join(heads, "head").join(tails, "tail")
        texts = stored(named.select("id", "lang", F.concat_ws(" ", "start", "end").alias("text"), "n"), "texts")
        result.append(texts.select("lang", F.lit(size).alias("size"), "text", "n"))
        if size < longest:
            state = stored(lengthened(state, found, word_bits, bits), "shards")
    phrases = result[0]
    for more in result[1:]:
        phrases = phrases.unionByName(more)
    return phrases


def _part(first, size):
    return F.array_join(F.slice("words", first, size), " ")


def scored_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of all phrases of two words or more, by their lowest-scoring cut."""
    counts = phrases.select("lang", F.col("text").alias("part"), F.col("n").alias("found"))
    cuts = (phrases.filter("size > 1").withColumn("words", F.split("text", " "))
            .select("lang", F.col("text").alias("phrase"), F.col("n").alias("a"), "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("part").alias(part), F.col("found").alias(name)), ["lang", part])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["n"], exact["l"] * exact["r"])
    lowest = cuts.join(F.broadcast(totals), "lang").groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def parts_of_longer(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, longer``: the count of the most frequent longer phrase around each phrase."""
    def parts(words, size):
        ends = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.array_join(F.slice(words, at, n), " "))))
        return F.array_distinct(ends)
    inner = phrases.filter("size > 2").select("lang", "n", F.explode(parts(F.split("text", " "), F.col("size"))).alias("phrase"))
    return inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, share: int = SHARE, most: int = MOST) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` best phrases of each language.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` the same for its two parts, ``n`` the number
    of words. Phrases of which ``share`` percent lie inside one longer phrase are left out. Null texts
    are empty, a missing language is ``und``, and an empty table gives no rows."""
    cut = stored(shards(docs), "cut")
    totals = cut.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = stored(frequent_phrases(cut, least, longest), "counts")
    own = scored_phrases(phrases, totals).join(parts_of_longer(phrases), ["lang", "phrase"], "left")
    kept = own.filter(F.col("longer").isNull() | (F.lit(100) * F.col("longer") < F.lit(share) * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, folder: str) -> DataFrame:
    """The best phrases of each language in all documents in ``folder``."""
    return collocations(documents(spark, folder))
