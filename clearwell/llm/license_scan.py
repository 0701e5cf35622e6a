"""Find licence notices in documents by exact set containment.

Every line of a document is a block of distinct words, and so is every run of
words as long as a notice, since notices are often wrapped over lines.  A block
matches a notice when it holds at least a given share of its distinct words.
The search is a set-similarity join: words are ordered by their frequency in
all documents, the rarest first; a match must share one of the notice's
first words (prefix filter), have enough words (length filter) and have
enough left from the shared word on (position filter).  No match is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.words import positions, split_words
from clearwell.sources.tables import read_table

#: Phrases that name a licence by themselves, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Openings of common licence notices, with their labels.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("creative-commons", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("all-rights-reserved", "All rights reserved"),
)
CONTAINMENT = 0.9
MATCHES = "array<struct<label:string,containment:double>>"




def _notice_words(notice: str) -> list[str]:
    return list(dict.fromkeys("".join(c if c.isalnum() else " " for c in notice.lower()).split()))


def order_by_frequency(documents: DataFrame, vocabulary: list[str]) -> list[str]:
    """The vocabulary, the word of the fewest documents first."""
    known = F.array(*[F.lit(w) for w in sorted(vocabulary)])
    words = documents.select(F.explode(F.array_intersect(known, split_words(F.col("text")))).alias("word"))
    count = {r["word"]: r["n"] for r in words.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return sorted(vocabulary, key=lambda w: (count.get(w, 0), w))


def _prefix_index(spark: SparkSession, notices, order: list[str], containment: float) -> DataFrame:
    """(word, after, needed, notice_size, notice_words, label): the words a matching block must share one of.

    ``after`` counts the notice's words behind this one; with this one they
    must be enough when no earlier word is shared.
    """
    rank = {w: i for i, w in enumerate(order)}
    rows = []
    for label, notice in notices:
        words = sorted(_notice_words(notice), key=rank.__getitem__)
        needed = -int(-containment * len(words) // 1)
        rows += [(w, len(words) - i - 1, needed, len(words), words, label) for i, w in enumerate(words[: len(words) - needed + 1])]
    return spark.createDataFrame(rows, "word string, after int, needed int, notice_size int, notice_words array<string>, label string")


def phrase_places(words: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """Array of (start, label) for each place where a phrase's words stand together."""
    places = []
    for last in sorted({phrase.split()[-1] for phrase in phrases}):
        ends = _ends(words, last)
        places += [_phrase_at(words, ends, p.split(), label) for p, label in phrases.items() if p.split()[-1] == last]
    return F.concat(*places).cast("array<struct<start:int,label:string>>")


def _ends(words: Column, last: str) -> Column:
    return F.when(F.array_contains(words, last), positions(words, lambda w: w == last)).otherwise(F.array().cast("array<int>"))


def _phrase_at(words: Column, ends: Column, parts: list[str], label: str) -> Column:
    n, phrase = len(parts), F.array(*[F.lit(w) for w in parts])
    found = F.filter(ends, lambda i: (i >= n - 1) & (F.slice(words, F.greatest(i - n + 2, F.lit(1)), n) == phrase))
    return F.transform(found, lambda i: F.struct((i - n + 1).alias("start"), F.lit(label).alias("label")))


def _wrapped_notices(words: Column, notices, index: list) -> Column:
    """Array of (label, containment) of each notice that a run of as many words matches.

    Only runs around one of the notice's first words are looked at.
    """
    lengths = {tuple(sorted(_notice_words(n))): len("".join(c if c.isalnum() else " " for c in n).split()) for _, n in notices}
    known = F.array(*[
        F.struct(F.lit(r["word"]).alias("word"), F.lit(r["label"]).alias("label"), F.lit(r["needed"]).alias("needed"),
                 F.lit(lengths[tuple(sorted(r["notice_words"]))]).alias("length"), F.array(*map(F.lit, r["notice_words"])).alias("words"))
        for r in index])

    def matches(i: Column) -> Column:
        def held(notice: Column, start: Column, length: Column) -> Column:
            return F.size(F.array_intersect(notice["words"], F.slice(words, F.greatest(start, F.lit(0)) + 1, length)))

        def most(notice: Column) -> Column:
            starts = F.sequence(F.greatest(i - notice["length"] + 1, F.lit(0)), i)
            return F.array_max(F.transform(starts, lambda start: held(notice, start, notice["length"])))

        near = F.filter(known, lambda n: (n["word"] == F.get(words, i)) & (held(n, i - n["length"] + 1, 2 * n["length"] - 1) >= n["needed"]))
        found = F.transform(near, lambda n: F.struct(n["label"], most(n), n["needed"], F.size(n["words"]))).cast("array<struct<label:string,held:int,needed:int,size:int>>")
        found = F.filter(found, lambda f: f["held"] >= f["needed"])
        return F.transform(found, lambda f: F.struct(f["label"], f["held"] / f["size"])).cast(MATCHES)

    first = sorted({r["word"] for r in index})
    return F.array_distinct(F.flatten(F.transform(positions(words, lambda w: w.isin(first)), matches)))


def scan_licenses(documents: DataFrame, notices=NOTICES, phrases: dict[str, str] = PHRASES, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document: (doc_id, n_words, places, notices).

    ``places`` holds (start, label) of each phrase, ``notices`` holds (label,
    containment) of each notice that some line or run of words matches.  Both are empty for
    a text without a licence, an empty text and NULL.  Repeated rows each
    give their own row, and other columns are ignored.  The notices are a
    short list that every task holds.
    """
    spark = documents.sparkSession
    vocabulary = sorted({w for _, notice in notices for w in _notice_words(notice)})
    order = order_by_frequency(documents, vocabulary)
    index = _prefix_index(spark, notices, order, containment)
    fewest = min(-int(-containment * len(_notice_words(n)) // 1) for _, n in notices)
    known = F.array(*[F.lit(w) for w in order])
    firsts = index.collect()
    rare = F.array(*[F.lit(w) for w in sorted({r["word"] for r in firsts})])
    none = F.array().cast(MATCHES)

    words = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text", split_words(F.col("text")).alias("w"))
    shared = F.transform(F.split("text", "\n"), lambda line: F.array_intersect(known, split_words(line)))
    shared = F.filter(shared, lambda block: (F.size(block) >= fewest) & F.arrays_overlap(block, rare))
    blocks = words.select(
        "doc_id", "row", F.size("w").alias("total"), phrase_places(F.col("w"), phrases).alias("places"),
        F.when(F.arrays_overlap("w", rare), _wrapped_notices(F.col("w"), notices, firsts)).otherwise(none).alias("wrapped"),
        F.explode_outer(F.when(F.arrays_overlap("w", rare), shared)).alias("block"))
    tokens = blocks.select("*", F.posexplode_outer("block").alias("at", "word"))
    candidates = tokens.join(F.broadcast(index), "word", "left")
    overlap = F.size(F.array_intersect("block", "notice_words"))
    possible = (F.size("block") >= F.col("needed")) & (F.least(F.size("block") - F.col("at"), F.col("after") + 1) + F.col("at") >= F.col("needed"))
    match = F.when(possible & (overlap >= F.col("needed")), F.struct("label", (overlap / F.col("notice_size")).alias("containment")))
    found = candidates.groupBy("row", "doc_id", F.col("total").alias("n_words"), "places", "wrapped").agg(F.collect_set(match).cast(MATCHES).alias("notices"))
    return found.select("doc_id", "n_words", "places", F.array_union("notices", "wrapped").alias("notices"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each document, by phrase and by notice."""
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    starts = F.transform("places", lambda p: p["start"])
    by_phrase = F.transform("places", lambda p: p["label"])
    by_notice = F.transform("notices", lambda n: n["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.coalesce(F.array_max(F.transform("notices", lambda n: n["containment"])), F.lit(0.0))
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(by_phrase).alias("base_labels"), joined(F.concat(by_phrase, by_notice)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"))
