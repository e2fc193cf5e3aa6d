"""Documents that hold passages of benchmark items, by a prefix-filtered set join.

A window of an item occurs in a document only if all its word shingles do. It is enough to
look for the one that is rarest in the corpus; where it stands, the shingles around it are
compared with the item's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import kept, read
from crashlens.llm.words import gram_hashes, word_list

SHINGLE = 3


def item_shingles(items: DataFrame, window: int) -> DataFrame:
    """``item, shingle, at``: the shingles of each window, with the window's start and length.

    Items of fewer words than ``SHINGLE`` are one shingle.
    """
    grams = F.lit(None).cast("array<bigint>")
    for n in range(1, SHINGLE + 1):
        fits = F.size("words") >= n if n == SHINGLE else F.size("words") == n
        grams = F.when(fits, gram_hashes(F.col("words"), n)).otherwise(grams)
    length = F.least(F.size("words"), F.lit(window))
    shingles = items.select("item", length.alias("length"), F.size("words").alias("n"), F.posexplode(grams).alias("at", "shingle"))
    width = F.least(F.col("length"), F.lit(SHINGLE))
    first = F.greatest(F.lit(0), F.col("at") + width - F.col("length"))
    last = F.least(F.col("at"), F.col("n") - F.col("length"))
    return shingles.withColumn("start", F.explode(F.sequence(first, last)))


def shingles_found(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """Where a document has a shingle of the benchmark: ``doc, id, n_words, pos, shingle``.

    ``docs`` has ``id`` and ``words``; ``doc`` numbers its rows. Each document also has a row
    without a shingle.
    """
    widths = sorted(r[0] for r in shingles.select(F.least("length", F.lit(SHINGLE))).distinct().collect())
    no_place = F.array(F.struct(F.lit(None).cast("bigint").alias("shingle"), F.lit(None).cast("int").alias("pos")))
    grams = [
        F.transform(gram_hashes(F.col("words"), n), lambda gram, pos: F.struct(gram.alias("shingle"), pos.alias("pos")))
        for n in widths
    ]
    numbered = docs.select(F.monotonically_increasing_id().alias("doc"), "id", F.size("words").alias("n_words"), "words")
    rows = numbered.select("doc", "id", "n_words", F.inline(F.concat(no_place, *grams)))
    known = shingles.select("shingle", F.lit(True).alias("known")).distinct()
    return kept(rows.join(known, "shingle", "left").where("known or shingle is null").drop("known"), "benchmark-hits")


def passages(found: DataFrame, shingles: DataFrame) -> DataFrame:
    """``doc, item, start, end``: the words of a document that windows of an item cover."""
    found = found.where("shingle is not null").select("doc", "n_words", "pos", "shingle")
    counts = found.groupBy("shingle").agg(F.count("*").alias("n_found"))
    rarest = Window.partitionBy("item", "start").orderBy("n_found", "shingle", "at")
    # A shingle that no document has rules out its windows.
    ranked = shingles.join(counts, "shingle", "left").fillna(0, ["n_found"]).withColumn("rank", F.row_number().over(rarest))
    prefixes = ranked.where("rank = 1 and n_found > 0").groupBy("shingle", "item", "at", "length")
    prefixes = kept(prefixes.agg(F.min("start").alias("first"), F.max("start").alias("last")), "benchmark-prefixes")
    shift = F.col("pos") - F.col("at")
    inside = (shift + F.col("last") >= 0) & (shift + F.col("first") + F.col("length") <= F.col("n_words"))
    places = found.join(prefixes, "shingle").where(inside).select("doc", "item", shift.alias("shift")).distinct()

    # The item's other shingles must stand around the rare one. Where enough of them stand in
    # a row to fill a window, all the words of the row lie in windows.
    parts = kept(shingles.select("item", "at", "shingle", "length").distinct(), "benchmark-parts")
    needed = places.join(parts, "item").withColumn("pos", F.col("shift") + F.col("at"))
    same = needed.join(found.select("doc", "pos", "shingle"), ["doc", "pos", "shingle"])
    ordered = Window.partitionBy("doc", "item", "shift").orderBy("pos")
    rows = same.withColumn("row", F.col("pos") - F.row_number().over(ordered)).groupBy("doc", "item", "shift", "row")
    width = F.least("length", F.lit(SHINGLE))
    rows = rows.agg(F.min("pos").alias("start"), (F.max("pos") + F.first(width)).alias("end"), F.first("length").alias("length"))
    return rows.where(F.col("end") - F.col("start") >= F.col("length")).select("doc", "item", "start", "end")


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``id, n_words, n_hit, item_ids`` for each row of ``docs``.

    A window is any ``window`` words in a row of an item; an item of fewer words is one
    window. ``n_hit`` counts the words that lie in an occurrence of a window, ``item_ids`` are
    the items with one, as sorted strings. Null and wordless texts hold nothing and occur
    nowhere. An item without an id marks words but isn't named. Repeated rows keep a row each,
    and other columns are ignored. Shingles are compared by their 64-bit hashes.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), word_list(F.col("text")).alias("words"))
    items = items.distinct().where(F.size("words") > 0)
    items = kept(items.withColumn("item", F.monotonically_increasing_id()), "benchmark-items")
    shingles = kept(item_shingles(items, window), "benchmark-shingles")
    found = shingles_found(docs.select(F.col(id).alias("id"), word_list(F.col(text)).alias("words")), shingles)
    hits = passages(found, shingles).join(items.select("item", "name"), "item")
    covered = F.flatten(F.collect_list(F.sequence(F.col("start"), F.col("end") - 1)))
    hits = hits.groupBy("doc").agg(
        F.size(F.array_distinct(covered)).alias("n_hit"), F.array_sort(F.collect_set("name")).alias("item_ids")
    )
    return found.where("shingle is null").join(hits, "doc", "left").select(
        F.col("id").alias(id),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that hold a window of a benchmark item.

    Documents are told apart by id and text, as ids may be null or repeated.
    """
    key = F.xxhash64("doc_id", "text")
    found = contamination(docs.select(key.alias("_doc"), "text"), benchmark, window, id="_doc")
    bad = kept(found.where("n_hit > 0").select("_doc").distinct(), "benchmark-documents")
    return docs.join(bad, key == F.col("_doc"), "left_anti")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document are passages of ten words that benchmark items have too."""
    found = contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.col("n_hit").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
