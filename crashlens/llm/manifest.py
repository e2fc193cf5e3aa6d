"""A Merkle manifest of a dataset: one root hash, and for each row a proof that leads to it.

Rows are the leaves of hash trees. A node is labelled with the interval of leaf ranks that it
covers. A parent's interval contains those of its children, so an interval join finds the
ancestors of a node one level after the other, and what a parent covers beside the node
itself belongs to the node's siblings. No join key has more rows than a node has children.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import kept, part_starts, placed, read
from crashlens.llm.words import ascii_lower

#: What a row of a proof says: the siblings' digests before and after a node.
STEP = "struct<before:string,after:string>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts in a row, in lower-case hex; digests go in as hex text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[Column]) -> Column:
    """The digest of a row: each value with its length in bytes before it, ``-`` for null.

    The lengths keep apart rows whose values only differ in where one ends.
    """
    texts = [column.cast("string") for column in columns]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return digest(*[F.coalesce(text, F.lit("-")) for text in sized])


def ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``tree_id``, their rank ``first`` = ``last`` in their tree, and its ``size``.

    They have ``tree``, ``order``, ``digest`` and ``entry``. Trees are numbered in the order of
    ``tree``, null first. Ranks come from a range-partitioned sort, so one tree may hold any
    share of the leaves.
    """
    in_order = placed(leaves, [F.col("tree").asc_nulls_first(), "order", "digest"], "manifest-leaves")
    starts = kept(part_starts(in_order, before=F.count("*")), "manifest-starts")
    at = in_order.join(starts, "part").withColumn("place", F.col("before") + F.col("row"))
    trees = at.groupBy(F.col("tree").alias("of")).agg(F.min("place").alias("tree_id"), F.count("*").alias("size"))
    rank = (F.col("place") - F.col("tree_id")).alias("first")
    numbered = at.join(kept(trees, "manifest-trees"), F.col("tree").eqNullSafe(F.col("of")))
    return numbered.select("tree_id", "size", rank, rank.alias("last"), "digest", "entry")


def tree_levels(leaves: DataFrame, children: int) -> list[DataFrame]:
    """The nodes of all trees, level by level, from the ranked ``leaves`` up to the roots.

    Each run of ``children`` neighbours (the last run may be shorter) gets a parent with the
    digest of theirs in order. A tree ends at the level where one node covers it.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, width = [leaves], 1
    while width < largest:
        below = levels[-1].where(F.col("size") > width)
        width *= children
        runs = below.groupBy("tree_id", "size", F.expr(f"first div {width}").alias("run"))
        members = runs.agg(F.array_sort(F.collect_list(F.struct("first", "last", "digest"))).alias("members"))
        parents = members.select(
            "tree_id",
            "size",
            F.element_at("members", 1)["first"].alias("first"),
            F.element_at("members", -1)["last"].alias("last"),
            digest(F.array_join("members.digest", "")).alias("digest"),
            "members",
        )
        levels.append(kept(parents, "manifest-level"))
    return levels


def tree_roots(levels: list[DataFrame], children: int) -> DataFrame:
    """``tree_id`` and ``digest`` of the root of each tree."""
    tops = [nodes.where(F.col("size") <= children**k).select("tree_id", "digest") for k, nodes in enumerate(levels)]
    return kept(reduce(DataFrame.union, tops), "manifest-roots")


def with_proofs(levels: list[DataFrame], children: int) -> DataFrame:
    """The leaves' ``tree_id`` and ``entry`` with their ``digest``, ``root`` and ``proof``.

    Goes down from the roots. At each level a node meets the one parent whose interval holds
    its own, and that parent's other members are its siblings.
    """
    above = None
    for level in reversed(range(len(levels))):
        nodes, width = levels[level], children**level
        known = nodes.where(F.col("size") <= width).withColumns(
            {"root": F.col("digest"), "proof": F.array().cast(f"array<{STEP}>")}
        )
        if above is not None:
            inside = (
                (F.col("tree_id") == F.col("up.tree_id"))
                & (F.expr(f"first div {width * children}") == F.expr(f"up.first div {width * children}"))
                & (F.col("first") >= F.col("up.first"))
                & (F.col("last") <= F.col("up.last"))
            )
            nodes = nodes.where(F.col("size") > width)
            met = nodes.join(above.select(F.struct("*").alias("up")), inside)
            before = F.filter("up.members", lambda m: m["last"] < F.col("first"))
            after = F.filter("up.members", lambda m: m["first"] > F.col("last"))
            step = F.struct(*[F.array_join(side["digest"], "").alias(n) for side, n in ((before, "before"), (after, "after"))])
            proof = F.concat(F.array(step), "up.proof")
            known = known.unionByName(met.select(*nodes.columns, F.col("up.root").alias("root"), proof.alias("proof")))
        above = known
    return above.select("tree_id", "entry", "digest", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that the digest ``leaf`` and the siblings in ``proof`` lead to."""
    return F.aggregate(proof, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def siblings_digest(proof: Column) -> Column:
    """One digest of all siblings in ``proof``, from the leaf's level upwards."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def manifest(
    rows: DataFrame, columns: Sequence[str], tree: str, order: str, entry: Mapping[str, Column], children: int = 8
) -> DataFrame:
    """For each row its ``leaf``, ``subroot``, ``root``, ``proof``, and ``entry`` with the columns asked for.

    The values of ``columns`` make a row's digest. There is a tree for each value of ``tree``,
    whose leaves follow ``order`` and then their digests, null first. The roots of these
    trees, in the order of ``tree``, are the leaves of one more tree, whose root stands for
    the whole dataset. Repeated rows are leaves of their own, a tree with a single leaf has
    that leaf as root, and a table without rows gives none. ``entry`` is a struct, so its
    names may be any.
    """
    leaves = rows.select(
        F.col(tree).alias("tree"),
        F.struct(order).alias("order"),
        row_digest([F.col(c) for c in columns]).alias("digest"),
        F.struct(*[value.alias(name) for name, value in entry.items()]).alias("entry"),
    )
    levels = tree_levels(ranked(kept(leaves, "manifest-digests")), children)
    subroots = tree_roots(levels, children).select(
        F.lit(0).alias("tree"), F.struct("tree_id").alias("order"), "digest", F.struct("tree_id").alias("entry")
    )
    crown = with_proofs(tree_levels(ranked(subroots), children), children)
    top = kept(crown.select(F.col("entry.tree_id").alias("tree_id"), F.struct("root", "proof").alias("top")), "manifest-top")
    return with_proofs(levels, children).join(top, "tree_id").select(
        "entry",
        F.col("digest").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("top.root").alias("root"),
        F.concat("proof", "top.proof").alias("proof"),
    )


def check_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the documents by language, checked against a copy that was tampered with.

    In the copy, texts of about a third of the documents are in lower case. ``verified`` says
    whether a copy's digest still leads to the root of the originals.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    copy = row_digest([F.when(tampered, ascii_lower(F.col(c))).otherwise(F.col(c)) if c == "text" else F.col(c) for c in columns])
    docs = read(spark, folder, "documents")
    found = manifest(docs, columns, "lang", "doc_id", {"doc_id": F.col("doc_id"), "copy": copy})
    root = folded(F.col("entry.copy"), F.col("proof"))
    checked = found.select(
        "entry.doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"), root.alias("folded_root")
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
