"""License scans: every rolling word n-gram of a text votes for a template at an offset, and the offsets are settled.

Short phrases name a license; notices are the longer wordings that grant one. The hashes of all word runs of a text are
joined to the positions they have in a template. Hits of one copy share the offset between text and template (their
diagonal), so counting by offset gathers the votes for each copy. A few words put in or left out move the offset a
little, so neighbouring offsets are merged. Last, the words of each span are compared with the template. Where notices
overlap, as those of related licenses do, the one that matches best stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuespark.llm.common import add_columns, let, packed, saved, small_side, text_key, whole_text, word_list

# Phrases that name a license, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening words of the notices that grant common licenses, with their labels.
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general "
    "public license": "agpl",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license": "boost",
    "this work is licensed under a creative commons attribution": "cc-by",
    "this work is licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "this work is licensed under a creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "this work is licensed under a creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "this work is licensed under a creative commons attribution noderivatives": "cc-by-nd",
    "this work is licensed under a creative commons attribution sharealike": "cc-by-sa",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license": "gpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license": "lgpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
GRAM = 4
MERGE_SHIFT = 3
MIN_SHARE = 0.7


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = [(i, t.split(), label, exact) for i, (t, label, exact) in enumerate(
        [(t, x, True) for t, x in phrases.items()] + [(t, x, False) for t, x in notices.items()])]
    schema = "template int, template_words array<string>, label string, exact boolean"
    return spark.createDataFrame(rows, schema).withColumn("k", F.least(F.size("template_words"), F.lit(GRAM)))


def _runs(words: Column, sizes: list[int], vocabulary: list[str]) -> Column:
    """The place and hash of every run of k words; runs that start with a word of no template are left out."""
    starts = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(vocabulary), i)))
    run = lambda i, k: F.struct(i.alias("place"), F.xxhash64(F.slice(words, i + 1, F.lit(k))).alias("gram"))
    return let(starts, lambda at: F.flatten(F.array(*[_each(at, k, run) for k in sizes])))


def _each(places: Column, k: int, run) -> Column:
    return F.transform(places, lambda i: run(i, k))


def find_licenses(docs: DataFrame, text_column: str = "text", phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """License spans of each distinct text: ``key``, ``label``, ``exact``, ``start``, ``end``, ``share``, ``size``.

    ``key`` is ``text_key`` of the text; ``start`` and ``end`` (exclusive) count words from 0. ``exact`` spans are
    phrases word for word, each place on its own. Others are notices of which at least ``MIN_SHARE`` is there; they may
    overlap. ``size`` is the number of words of the template.
    """
    phrases, notices = phrases or PHRASES, NOTICES if notices is None else notices
    templates = _templates(docs.sparkSession, phrases, notices)
    sizes = sorted({min(len(t.split()), GRAM) for t in [*phrases, *notices]})
    grams = templates.select("template", "exact", "k", F.expr(
        "posexplode(transform(sequence(1, size(template_words) - k + 1), i -> xxhash64(slice(template_words, i, k))))"
    ).alias("at", "gram"))
    text = whole_text(text_column)
    vocabulary = sorted({w for t in [*phrases, *notices] for w in t.split()})
    hashed = docs.select(text_key(text).alias("key"),
                         let(word_list(text), lambda w: _runs(w, sizes, vocabulary)).alias("runs"))
    votes = (hashed.select("key", F.explode("runs").alias("r")).select("key", "r.*").join(F.broadcast(grams), "gram")
             .groupBy("key", "template", "exact", (F.col("place") - F.col("at")).alias("shift"))
             .agg(F.min("place").alias("first"), F.max(F.col("place") + F.col("k")).alias("last")))
    order = Window.partitionBy("key", "template").orderBy("shift")
    starts_span = F.coalesce(F.col("exact") | (F.col("shift") - F.lag("shift").over(order) > MERGE_SHIFT), F.lit(True))
    spans = saved(votes.withColumn("new", starts_span.cast("int")).withColumn("span", F.sum("new").over(order))
                  .groupBy("key", "template", "span").agg(F.min("first").alias("start"), F.max("last").alias("end")))

    keys = saved(spans.select("key").distinct())
    texts = (docs.select(text_key(text).alias("key"), text.alias("text"))
             .join(small_side(keys), "key", "left_semi").dropDuplicates(["key"])
             .select("key", word_list(F.col("text")).alias("w")))
    words = F.slice("w", F.col("start") + 1, F.col("end") - F.col("start"))
    share = F.size(F.array_intersect(words, "template_words")) / F.size(F.array_distinct("template_words"))
    return (texts.join(spans, "key").join(F.broadcast(templates), "template")
            .select("key", "label", "exact", "start", "end", F.when(words == F.col("template_words"), 1.0).when(
                ~F.col("exact"), share).otherwise(0.0).alias("share"), F.size("template_words").alias("size"))
            .where(F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(MIN_SHARE)))


def _best_notices(spans: Column) -> Column:
    """The spans by start, without notices that overlap a better one: more of its words there, or as much of a longer one."""
    def settle(kept: Column, span: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        better = F.struct(span["share"], span["size"]) > F.struct(last["share"], last["size"])
        return (F.when(last.isNull() | (last["end"] <= span["start"]), F.array_append(kept, span))
                .when(better, F.array_append(F.slice(kept, 1, F.size(kept) - 1), span)).otherwise(kept))

    notices = F.array_sort(F.filter(spans, lambda s: ~s["exact"]))
    none = F.filter(spans, lambda s: F.lit(False))
    return F.array_sort(F.concat(F.filter(spans, lambda s: s["exact"]), F.aggregate(notices, none, settle)))


def mark_licenses(docs: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """Every row of ``docs`` with ``n_words``, ``licenses`` (spans by start) and ``score``.

    ``score`` is the largest share of a template found, 0 for texts without a license, empty and null texts included.
    Input columns of these names are replaced.
    """
    text = whole_text(text_column)
    span = F.struct("start", "end", "label", "exact", "share", "size")
    found = saved(find_licenses(docs, text_column, **options).groupBy("key")
                  .agg(F.collect_list(span).alias("spans"), F.max("share").alias("score"))
                  .select("key", _best_notices(F.col("spans")).alias("licenses"), "score"))
    rows = packed(docs, key=text_key(text), n_words=F.size(word_list(text)).cast("long"))
    rows = rows.join(small_side(found), "key", "left")
    none = F.expr("cast(array() as array<struct<start:int,end:int,label:string,exact:boolean,share:double,size:int>>)")
    return add_columns(rows, "row", n_words=F.col("n_words"), licenses=F.coalesce("licenses", none),
                       score=F.coalesce("score", F.lit(0.0)))
