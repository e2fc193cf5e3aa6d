"""Moving a corpus to new shards with the fewest bytes moved.

Which shard gives how much to which is a minimum-cost flow from the sizes of the old shards
to the capacities of the new ones, solved for the shards as a whole. Each old shard then
cuts its documents, largest first, at the byte counts of that plan: the first piece stays,
the others move. A cut is a document's size and hash, so every row finds its new shard by
itself, without a join. Shards lie in folders; only those that gain or lose a document are
read and written again, and the others keep their files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crashlens.llm.tables import part_starts, placed, read
from crashlens.session import job_folder


def cheapest_transfers(
    sizes: dict[int, int], capacities: dict[int, int], cost: Callable[[int, int], int]
) -> dict[tuple[int, int], int]:
    """``{(old shard, new shard): bytes}`` that fills the new shards at the least total cost.

    ``cost`` is that of one byte. Flow is added along a cheapest path of the residual
    network until every old shard is empty; the capacities must hold the sizes.
    """
    if sum(sizes.values()) > sum(capacities.values()):
        raise ValueError("the new shards are too small for the old ones")
    flow: dict[tuple[int, int], int] = {}
    left, room = dict(sizes), dict(capacities)
    while any(left.values()):
        far = {("old", i): 0 for i, size in left.items() if size}
        via: dict = {}
        changed = True
        while changed:  # Bellman-Ford: taking back a transfer has a negative cost
            changed = False
            for i in sizes:
                for j in capacities:
                    steps = [(("old", i), ("new", j), cost(i, j))]
                    if flow.get((i, j)):
                        steps.append((("new", j), ("old", i), -cost(i, j)))
                    for a, b, c in steps:
                        if a in far and far[a] + c < far.get(b, float("inf")):
                            far[b], via[b], changed = far[a] + c, a, True
        end = min((("new", j) for j in capacities if room[j] and ("new", j) in far), key=far.get)
        path = [end]
        while path[-1] in via:
            path.append(via[path[-1]])
        steps = list(zip(path[1:], path))
        back = [flow[b[1], a[1]] for a, b in steps if a[0] == "new"]
        amount = min([left[path[-1][1]], room[end[1]], *back])
        for a, b in steps:
            edge = (a[1], b[1]) if a[0] == "old" else (b[1], a[1])
            flow[edge] = flow.get(edge, 0) + (amount if a[0] == "old" else -amount)
        left[path[-1][1]] -= amount
        room[end[1]] -= amount
    return {edge: amount for edge, amount in flow.items() if amount}


def even_capacities(total: int, shards: int) -> dict[int, int]:
    """``total`` split over shards 0, 1, ... as evenly as whole bytes allow."""
    return {i: total * (i + 1) // shards - total * i // shards for i in range(shards)}


def resharded(docs: DataFrame, old: Column, size: Column, id: str, shards: int, slack: float = 0.0) -> DataFrame:
    """``docs`` with ``old_shard`` and its new ``shard`` from 0 to ``shards`` - 1.

    ``old`` tells where a row lies now (null: shard 0) and ``size`` its bytes (null: none).
    The new shards hold equal bytes, up to about the size of a document; with ``slack``, up to
    that share more than equal ones, so that less has to move. Rows with the same ``id`` and
    size go to the same shard. Columns of ``docs`` with these names are replaced.
    """
    old, size = F.coalesce(old.cast("int"), F.lit(0)), F.coalesce(size.cast("bigint"), F.lit(0))
    tie = F.xxhash64(id)
    narrow = docs.select(old.alias("old"), size.alias("size"), tie.alias("tie"))
    rows = placed(narrow, [F.col("old"), F.col("size").desc(), F.col("tie")], "shard-order")
    sizes = {r["old"]: r["bytes"] for r in rows.groupBy("old").agg(F.sum("size").alias("bytes")).collect()}
    capacities = {j: n + int(n * slack) for j, n in even_capacities(sum(sizes.values()), shards).items()}
    flow = cheapest_transfers(sizes, capacities, lambda i, j: int(i != j))

    # The plan's pieces as byte ranges of the global order.
    ends, targets, at = [], [], 0
    for i in sorted(sizes):
        for _, j in sorted((j != i, j) for k, j in flow if k == i):
            at += flow[i, j]
            ends.append(at)
            targets.append((i, j))
    if not ends:  # no rows, or none with bytes
        return docs.withColumns({"old_shard": old, "shard": old % shards})
    so_far = F.sum("size").over(Window.partitionBy("part").orderBy("row"))
    middle = F.col("before") + so_far - F.col("size") / 2
    starts = part_starts(rows, before=F.sum("size"))
    piece = F.least(F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end < middle)), F.lit(len(ends) - 1))
    pieces = rows.join(F.broadcast(starts), "part").select("old", "size", "tie", piece.alias("piece"))
    last = pieces.groupBy("old", "piece").agg(F.min(F.struct("size", F.bitwise_not("tie").alias("tie"))).alias("last"))
    cuts = sorted((r["old"], r["piece"], r["last"]["size"], ~r["last"]["tie"]) for r in last.collect())

    # Each row belongs to the first piece of its old shard that ends at or after it.
    options = F.array(
        *[
            F.struct(
                F.lit(i).alias("old"), F.lit(s).cast("bigint").alias("size"), F.lit(t).cast("bigint").alias("tie"),
                F.lit(targets[p][1]).alias("shard"),
            )
            for i, p, s, t in cuts
        ]
    )
    reaches = lambda c: (c["old"] == old) & ((c["size"] < size) | ((c["size"] == size) & (c["tie"] >= tie)))
    return docs.withColumns({"old_shard": old, "shard": F.filter(options, reaches)[0]["shard"]})


def write_shards(docs: DataFrame, folder: str, id: str) -> None:
    """Write ``docs`` to ``folder``, one subfolder for each value of ``shard``.

    Rows lie in the order of a hash of ``id``; no shard has to fit into one task.
    """
    order = ["shard", F.xxhash64(id)]
    _write(docs.repartitionByRange(*order).sortWithinPartitions(*order), folder)


def _write(ordered: DataFrame, folder: str) -> None:
    """Write rows that each task has in the order of ``shard``, with their place in the task."""
    numbered = ordered.withColumn("at", F.monotonically_increasing_id())
    numbered.write.partitionBy("shard").option("compression", "zstd").parquet(folder)


def _stored(spark: SparkSession, files: dict[int, str], schema: StructType) -> DataFrame:
    """The rows of the shards in ``files``, with ``at`` as written."""
    stored = StructType([*schema.fields, StructField("at", LongType())])
    folders = {folder: [i for i, f in files.items() if f == folder] for folder in files.values()}
    return reduce(
        DataFrame.unionByName,
        [spark.read.schema(stored).parquet(folder).where(F.col("shard").isin(held)) for folder, held in folders.items()],
    )


def reshard_files(
    spark: SparkSession, files: dict[int, str], schema: StructType, folder: str, size: Column, id: str, shards: int, slack: float = 0.0
) -> dict[int, str]:
    """Move the rows of stored shards to ``shards`` shards, writing only the shards that change.

    ``files`` maps each shard to the folder that ``write_shards`` wrote it to, and ``schema`` is
    that of the rows written. Shards that gain or lose a row are written to ``folder``; returns
    where each shard lies then. Old files stay as they are, so a failed run changes nothing.
    ``size`` and ``slack`` are those of ``resharded``; without slack nearly every shard changes.
    """
    rows = _stored(spark, files, schema).drop("at")
    moved = resharded(rows, F.col("shard"), size, id, shards, slack)
    steps = moved.where("shard <> old_shard").select("old_shard", "shard").distinct().collect()
    changed = sorted({i for step in steps for i in step})
    if changed:
        # An old shard's rows go to few new ones, so tasks write few files without a shuffle.
        again = moved.where(F.col("old_shard").isin(changed)).drop("old_shard")
        _write(again.sortWithinPartitions("shard"), folder)
    kept_files = {i: f for i, f in files.items() if i < shards}
    return kept_files | {i: folder for i in changed if i < shards}


def read_shards(spark: SparkSession, files: dict[int, str], schema: StructType) -> DataFrame:
    """The rows of the shards in ``files``, with ``slot``, their place in the shard from 0.

    ``files`` maps shards to folders and ``schema`` is that of the rows written; a table
    without rows leaves no file to tell it.
    """
    rows, part = _stored(spark, files, schema), F.shiftright("at", 33)
    pieces = rows.groupBy("shard", part.alias("part")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(
        F.col("shard").alias("of"), "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")
    )
    # One row for each shard and task of the write, whatever the number of documents.
    found = rows.join(F.broadcast(starts), (rows["shard"] == starts["of"]) & (part == starts["part"]))
    return found.withColumn("slot", F.col("at") + F.col("shift")).drop("of", "part", "shift", "at")


def source_shard(source: Column, shards: int) -> Column:
    """Where documents lie at first: each source whole in one shard."""
    return F.coalesce(F.crc32(source.cast("binary")) % shards, F.lit(0)).cast("int")


def documents_in_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` written to ``shards`` shards of equal bytes and read again.

    At first, each source lies whole in one shard. Adds ``old_shard``, ``shard`` and ``slot``,
    in place of columns with these names; others may have any.
    """
    size = F.coalesce(F.octet_length("doc.text"), F.lit(0)) + 1
    old = source_shard(F.col("doc.source"), shards)
    moved = resharded(docs.select(F.struct("*").alias("doc")), old, size, "doc.doc_id", shards)
    folder = job_folder(docs.sparkSession, "llm/shards")
    write_shards(moved, folder, "doc.doc_id")
    added = ["old_shard", "shard", "slot"]
    own = [F.col(f"doc.`{c}`") for c in docs.columns if c not in added]
    return read_shards(docs.sparkSession, dict.fromkeys(range(shards), folder), moved.schema).select(*own, *added)


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Where each document lies after shards by source were made ones of equal bytes."""
    docs = read(spark, folder, "documents").select("doc_id", "text", source_shard(F.col("source"), shards).alias("shard"))
    docs = docs.withColumn("first_shard", F.col("shard"))
    first, second = job_folder(spark, "llm/shards"), job_folder(spark, "llm/shards")
    write_shards(docs, first, "doc_id")
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text) + 1
    files = reshard_files(spark, dict.fromkeys(range(shards), first), docs.schema, second, size, "doc_id", shards)
    return read_shards(spark, files, docs.schema).select(
        "doc_id",
        size.cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("first_shard").alias("old_shard"),
    )
