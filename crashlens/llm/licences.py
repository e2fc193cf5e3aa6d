"""Licence notices in documents, found by diagonal voting.

Every run of three words of a document is joined to the same runs of known notices. Runs
that belong to one copy of a notice have the same offset between document and notice, so
they vote for one diagonal; an added or missing word moves the rest to a neighbouring one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import read
from crashlens.llm.words import gram_hashes, word_list

GRAM = 3
#: Phrases that name a licence wherever all their words stand in a row.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: The opening words of notices, which may be slightly altered; a licence may have several.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
    "compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-3", "gnu general public license version 3 29 june 2007"),
    ("gpl-3", "gnu general public license version 3 as published by the free software foundation"),
    ("gpl-3", "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
    "the free software foundation either version 3 of the license or at your option any later version"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
]
#: Runs that tell a licence from its kin, such as other versions: a notice that has one is not found without it.
TELLING = ["gnu general public", "license version 3", "version 3 of"]


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: list[tuple[str, str]], telling: list[str]) -> DataFrame:
    """``gram, template, at`` for each three-word run of a phrase or notice, with its label and length.

    ``tells`` is whether the run is one of ``telling``, ``telling`` how many of those the template has.
    """
    texts = [(k, v, True) for k, v in phrases.items()] + [(k, v, False) for k, v in notices]
    rows = [F.struct(*[F.lit(x).alias(n) for n, x in zip(("template", "label", "text", "exact"), (i, *t))]) for i, t in enumerate(texts)]
    grams = gram_hashes(word_list(F.col("text")), GRAM)
    known = spark.range(1).select(F.inline(F.array(*rows))).withColumn("grams", grams)
    runs = F.flatten(F.array(F.array().cast("array<bigint>"), *[gram_hashes(word_list(F.lit(x)), GRAM) for x in telling]))
    known = known.withColumn("runs", runs).withColumn("telling", F.size(F.array_intersect("grams", "runs")))
    known = known.select("template", "label", "exact", "telling", "runs", F.size("grams").alias("length"), F.posexplode("grams").alias("at", "gram"))
    return known.withColumn("tells", F.expr("array_contains(runs, gram)")).drop("runs")


def licence_notices(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    telling: list[str] = TELLING,
    coverage: float = 0.7,
    shift: int = 3,
) -> DataFrame:
    """One row for each row of ``docs``: its words and the notices in them.

    ``n_words``; ``places``, the first word of every place where a phrase stands;
    ``phrase_labels``; and ``notices``, the label, first and last word and covered share of
    each notice found. A notice counts when at least ``coverage`` of its runs stand within
    ``shift`` diagonals of each other, in order, with all its runs that are in ``telling``. A
    run that a text repeats counts once.
    Phrases need three words or more. Null texts have no words. Repeated rows and null ids
    keep a row each; other columns are ignored.
    """
    words = word_list(F.col(text))
    source = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id).alias("id"), words.alias("words"))
    runs = source.select("doc", "id", F.size("words").alias("n_words"), F.posexplode_outer(gram_hashes(F.col("words"), GRAM)).alias("pos", "gram"))
    # The phrases and notices are arguments of the call, a few hundred runs in all.
    known = F.broadcast(template_grams(docs.sparkSession, phrases, notices, telling))
    votes = runs.join(known, "gram", "left").where(F.col("template").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
    votes = votes.withColumn("diagonal", F.col("pos") - F.col("at")).repartition("doc")
    lines = votes.groupBy("doc", "template", "diagonal").agg(
        F.first("id").alias("id"),
        F.first("n_words").alias("n_words"),
        F.first("label").alias("label"),
        F.first("exact").alias("exact"),
        F.first("length").alias("length"),
        F.first("telling").alias("telling"),
        F.collect_set(F.when(F.col("tells"), F.col("gram"))).alias("told"),
        F.count("template").alias("votes"),
        F.collect_set("at").alias("matched"),
        F.min("pos").alias("start"),
        F.max("pos").alias("end"),
    )
    ordered = Window.partitionBy("doc", "template").orderBy("start", "diagonal")
    apart = (F.abs(F.col("diagonal") - F.lag("diagonal").over(ordered)) > shift) | (
        F.col("start") > F.lag("end").over(ordered) + GRAM + shift
    )
    lines = lines.withColumn("span", F.sum(F.coalesce(apart.cast("int"), F.lit(0))).over(ordered))
    whole = F.col("exact") & (F.col("votes") == F.col("length"))
    spans = lines.groupBy("doc", "template", "span").agg(
        F.first("id").alias("id"),
        F.first("n_words").alias("n_words"),
        F.first("label").alias("label"),
        F.first("exact").alias("exact"),
        F.collect_list(F.when(whole, F.col("diagonal"))).alias("places"),
        F.min("start").alias("first"),
        (F.max("end") + GRAM - 1).alias("last"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("matched")))) / F.first("length")).alias("share"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("told")))) == F.first("telling")).alias("told"),
    )
    found = ~F.col("exact") & F.col("told") & (F.col("share") >= coverage)
    notice = F.struct("label", "first", "last", "share")
    return spans.groupBy("doc").agg(
        F.first("id").alias(id),
        F.first("n_words").alias("n_words"),
        F.flatten(F.collect_list("places")).alias("places"),
        F.array_sort(F.collect_set(F.when(F.size("places") > 0, F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_list(F.when(found, notice))).alias("notices"),
    ).drop("doc")


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of each document, with the best covered share as score."""
    found = licence_notices(read(spark, folder, "documents"))
    labels = F.array_sort(F.array_union("phrase_labels", F.col("notices.label")))
    best = F.greatest(F.when(F.size("places") > 0, 1.0).otherwise(0.0), F.array_max(F.col("notices.share")))
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").cast("bigint").alias("first_word"),
        F.array_max("places").cast("bigint").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        best.alias("score"),
    )
