"""Licence notices in documents, by the Dice coefficient over word bigrams.

Lines, paragraphs and whole texts are normalised and compared with templates. A passage of
``a`` bigrams can only reach a coefficient of t with a template of ``b`` if
``t / (2 - t) <= a / b <= (2 - t) / t``, so most passages and templates are never paired. It must
also share so many of a template's bigrams that it holds one of a few words of the template,
which one pattern looks for first. The rest meet on shared bigrams: the bigrams of the templates are a small broadcast index, and
only passages that share some of them reach the one shuffle, already counted.

A notice may also stand amid other prose. So every stretch of a text that starts and ends with a
template's bigrams is compared too, as if it had at least the template's length; of stretches that
overlap, the most similar one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.llm.common import documents, text_or_empty

SIMILARITY = 0.8
MAX_TEMPLATES = 10_000

# Common notices, each as one passage.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)


def word_pairs(text: Column) -> Column:
    """The word bigrams of a text in lower case, without punctuation, in order."""
    words = F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")
    both = lambda w: F.slice(F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)), 1, F.greatest(F.size(w) - 1, F.lit(0)))
    return F.element_at(F.transform(F.array(words), both), 1)


def bigrams(text: Column) -> Column:
    """The distinct word bigrams of a text."""
    return F.array_distinct(word_pairs(text))


def notices(spark) -> DataFrame:
    """The built-in templates: ``license, text``."""
    return spark.createDataFrame(list(NOTICES), "license string, text string")


def telling_words(templates: list[list[str]], similarity: float) -> set[str]:
    """Words of which every passage similar enough to one of the templates holds at least one.

    Such a passage shares at least ``similarity / (2 - similarity)`` of a template's bigrams, so
    words that touch more than the rest of them will do; long words are taken first."""
    chosen: set[str] = set()
    for own in templates:
        spare = len(own) * (1 - similarity / (2 - similarity))
        words = sorted({w for pair in own for w in pair.split(" ")}, key=lambda w: (len(w), w))
        taken: set[str] = set()
        while sum(bool(taken & set(pair.split(" "))) for pair in own) <= spare:
            taken.add(words.pop())
        chosen |= taken
    return chosen


def _stretches(similarity: float) -> Column:
    """``rank, license, start, end`` of stretches similar enough to a template, the best one from
    each start. Works on ``places``, the template's bigrams in the text: ``at``, and ``before``, the
    place where the same bigram stood last."""
    needed = F.ceil(F.col("size") * (similarity / (2 - similarity)) - 1e-9).cast("int")

    def best(first: Column, i: Column) -> Column:
        none = F.struct(F.lit(0).alias("all"), F.lit(0).alias("own"), F.lit(0.0).alias("dice"), F.lit(0).alias("end"))

        def longer(seen: Column, place: Column) -> Column:
            every, own = seen["all"] + 1, seen["own"] + F.when(place["before"] < first["at"], 1).otherwise(0)
            n = F.greatest(place["at"] - first["at"] + 1 - every + own, F.col("size"))
            dice = 2.0 * own / (n + F.col("size"))
            better = (place["at"] - first["at"] < F.col("reach")) & (dice > seen["dice"])
            return F.struct(every.alias("all"), own.alias("own"), F.when(better, dice).otherwise(seen["dice"]).alias("dice"),
                            F.when(better, place["at"]).otherwise(seen["end"]).alias("end"))
        return F.aggregate(F.slice("places", i + 1, F.col("reach")), none, longer, lambda seen: F.struct(
            (-seen["dice"]).alias("rank"), F.col("license").alias("license"), first["at"].alias("start"), seen["end"].alias("end")))
    near = lambda first, i: F.get("places", i + needed - 1)["at"] - first["at"] < F.col("reach")
    return F.filter(F.transform("places", lambda first, i: F.when(near(first, i), best(first, i))), lambda found: found["rank"] <= -similarity)


def _notices_in_prose(texts: DataFrame, index: DataFrame, similarity: float) -> DataFrame:
    """``doc_id, license, rank`` of every notice in ``texts``, wherever it starts and ends."""
    own = (texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(word_pairs(F.col("text"))).alias("at", "bigram"))
           .join(F.broadcast(index), "bigram").groupBy("doc_id", "text_hash", "template", "license", "size", "reach")
           .agg(F.array_sort(F.collect_set(F.struct(F.xxhash64("bigram").alias("bigram"), "at"))).alias("places"))
           .filter(F.size("places") >= F.col("size") * (similarity / (2 - similarity)) - 1e-9))
    last = lambda place, i: F.when(F.get("places", i - 1)["bigram"] == place["bigram"], F.get("places", i - 1)["at"])
    own = own.withColumn("places", F.array_sort(F.transform("places", lambda place, i: F.struct(
        place["at"].alias("at"), F.coalesce(last(place, i), F.lit(-1)).alias("before")))))
    found = (own.select("doc_id", "text_hash", _stretches(similarity).alias("found")).filter(F.size("found") > 0)
             .groupBy("doc_id", "text_hash").agg(F.array_sort(F.flatten(F.collect_list("found"))).alias("found")))
    apart = lambda kept, new: F.when(F.exists(kept, lambda k: (k["start"] <= new["end"]) & (new["start"] <= k["end"])), kept).otherwise(F.concat(kept, F.array(new)))
    return (found.select("doc_id", F.explode(F.aggregate("found", F.slice("found", 1, 0), apart)).alias("notice"))
            .select("doc_id", "notice.license", "notice.rank"))


def match_licenses(docs: DataFrame, templates: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, license, similarity, passages``: the licences whose template some passage of the
    document matches, the best coefficient, and how many passages match.

    Passages are lines, paragraphs, whole texts and notices amid prose; where a licence has both
    kinds, the larger of the two numbers is given. A passage counts for its most similar licence, ties for the first by name. Templates of fewer
    than two words match nothing. Rows that share a ``doc_id`` are one document, in which equal passages
    count once."""
    room = (2 - similarity) / similarity
    index = (templates.select("license", word_pairs(F.col("text")).alias("pairs")).filter(F.size("pairs") > 0)
             .select("license", F.array_distinct("pairs").alias("own"), F.floor(F.size("pairs") * room).cast("int").alias("reach"))
             .withColumn("template", F.xxhash64("license", "own")).dropDuplicates(["template"])
             .select("template", "license", F.size("own").alias("size"), "reach", F.explode("own").alias("bigram")))
    found = index.groupBy("template").agg(F.collect_list("bigram").alias("own")).limit(MAX_TEMPLATES + 1).collect()
    if len(found) > MAX_TEMPLATES:
        raise ValueError(f"more than {MAX_TEMPLATES} templates; match them in parts")
    sizes = [len(r["own"]) for r in found] or [0]
    words = "|".join(sorted(telling_words([r["own"] for r in found], similarity))) or "(?!)"
    telling = lambda text: F.lower(text).rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{words})(?![\p{{L}}\p{{N}}])")

    text = F.col("text")
    passages = F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, r"\n\s*\n"), F.array(text)))
    texts = docs.select("doc_id", text_or_empty().alias("text")).filter(telling(text))
    rows = (texts.select("doc_id", F.explode(F.filter(passages, telling)).alias("passage"))
            .select("doc_id", F.xxhash64("passage").alias("passage"), bigrams(F.col("passage")).alias("bigrams"))
            .withColumn("n", F.size("bigrams")).filter(F.col("n").between(min(sizes) / room, max(sizes) * room))
            .select("doc_id", "passage", "n", F.explode("bigrams").alias("bigram")))
    shared = rows.join(F.broadcast(index), "bigram").filter((F.col("n") <= F.col("size") * room) & (F.col("size") <= F.col("n") * room))
    # Rows may share an id and a passage, whose bigrams then count once.
    dice = 2 * F.size(F.collect_set("bigram")) / (F.col("n") + F.col("size"))
    alike = shared.groupBy("doc_id", "passage", "n", "template", "license", "size").agg(dice.alias("dice")).filter(F.col("dice") >= similarity)
    best = alike.groupBy("doc_id", "passage").agg(F.min(F.struct((-F.col("dice")).alias("rank"), "license")).alias("best"))
    alone = best.select("doc_id", "best.license", "best.rank", F.lit(1).alias("alone"))
    amid = _notices_in_prose(texts, index, similarity).withColumn("alone", F.lit(0))
    return (alone.unionByName(amid).groupBy("doc_id", "license")
            .agg((-F.min("rank")).alias("similarity"), F.greatest(F.sum("alone"), F.sum(1 - F.col("alone"))).alias("passages")))


def document_licenses(spark, folder: str) -> DataFrame:
    """Licence notices in all documents in ``folder``."""
    return match_licenses(documents(spark, folder), notices(spark))
