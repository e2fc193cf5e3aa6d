"""Drawing a corpus whose domains, languages and sources have set shares of the tokens.

The shares form a tree: domains of the corpus, languages of a domain, sources of a language.
A token budget flows from the root to the leaves by weight. No leaf takes more than its
tokens times the allowed epochs; what it can't take goes to its siblings, and only what a
whole branch can't take goes to the branches beside it. Each leaf then repeats its documents
for whole epochs and fills the rest with a prefix of one more, in an order seeded by epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import kept, read

LEVELS = ("domain", "language", "origin")
#: Bits of a document's place in an epoch, and how many each search step looks at.
ORDER_BITS, STEP_BITS, STEPS = 62, 8, 2


def budgets(leaves: DataFrame, weights: dict[str, float], budget: int | None, epochs: int) -> DataFrame:
    """``leaves`` with ``share``, the tokens that each is to give.

    ``leaves`` has the three levels and ``tokens``. ``weights`` maps a path such as ``web``,
    ``web/en`` or ``web/en/news`` to its weight among its siblings; others weigh 1, and a
    weight of 0 leaves a branch out.
    """
    known = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else None

    def weight(levels: tuple[str, ...]) -> Column:
        path = F.concat_ws("/", *[F.coalesce(x, F.lit("")) for x in levels])
        return F.coalesce(F.try_element_at(known, path), F.lit(1.0)).cast("double") if weights else F.lit(1.0)

    for depth in (1, 2, 3):
        leaves = leaves.where(weight(LEVELS[:depth]) > 0)
    room = leaves.withColumn("room", F.col("tokens").cast("double") * epochs)
    total = F.sum("tokens").over(Window.partitionBy(F.lit(0))) if budget is None else F.lit(budget)
    shared = room.withColumn("share", total.cast("double"))
    for depth in (1, 2, 3):
        parent, node = list(LEVELS[: depth - 1]) or [F.lit(0)], LEVELS[:depth]
        # Among siblings, those with the least room for their weight are filled first.
        nodes = shared.groupBy(*node).agg(F.sum("room").alias("room"), F.first("share").alias("given"))
        nodes = nodes.withColumn("weight", weight(node)).withColumn("ratio", F.col("room") / F.col("weight"))
        siblings = Window.partitionBy(*parent)
        earlier = siblings.orderBy("ratio", *node).rowsBetween(Window.unboundedPreceding, -1)
        room_before = F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
        weight_left = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
        nodes = nodes.withColumn("full", room_before + F.col("ratio") * weight_left <= F.col("given"))
        rest = F.col("given") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0)).over(siblings)
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0)).over(siblings)
        part = F.when(F.col("full"), F.col("room")).otherwise(rest * F.col("weight") / open_weight)
        nodes = nodes.select(*[F.col(x).alias(f"_{x}") for x in node], part.alias("_share"))
        same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in node]
        shared = shared.join(nodes, same).withColumn("share", F.col("_share")).drop(*nodes.columns)
    return shared.drop("room")


def draws(docs: DataFrame, weights: dict[str, float], budget: int | None, epochs: int, seed: int) -> DataFrame:
    """For each leaf, how often its documents are taken.

    ``docs`` has ``id``, the levels and ``tokens``. The result has the levels, ``repeats``
    (whole epochs) and ``last``: documents up to that place in epoch ``repeats`` come once more.
    """
    leaves = docs.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    shares = budgets(leaves, weights, budget, epochs)
    repeats = F.floor(F.col("share") / F.col("tokens") + 1e-9)
    need = F.greatest(F.floor(F.col("share") - F.col("tokens") * F.col("repeats")), F.lit(0))
    plan = kept(
        shares.withColumn("repeats", repeats).select(*LEVELS, "repeats", need.alias("need"), F.lit(0).cast("bigint").alias("piece")),
        "mix-shares",
    )
    # Look for the place where each leaf's need is met: first in coarse pieces of the order,
    # then in finer ones of the piece found, and last among the documents of that piece.
    shift = ORDER_BITS
    for _ in range(STEPS):
        inside = with_leaf(docs, plan).withColumn("place", place(F.col("id"), F.col("repeats"), seed))
        inside = inside.where(F.shiftright("place", shift) == F.col("piece"))
        shift -= STEP_BITS
        pieces = inside.groupBy(*LEVELS, "repeats", "need", F.shiftright("place", shift).alias("piece"))
        ordered = Window.partitionBy(*LEVELS).orderBy("piece")
        pieces = pieces.agg(F.sum("tokens").alias("tokens")).withColumn("sum", F.sum("tokens").over(ordered))
        found = pieces.where(F.col("sum") > F.col("need")).groupBy(*LEVELS, "repeats").agg(
            F.min(F.struct("piece", (F.col("need") - F.col("sum") + F.col("tokens")).alias("need"))).alias("at")
        )
        plan = kept(found.select(*LEVELS, "repeats", "at.need", "at.piece"), "mix-pieces")
    inside = with_leaf(docs, plan).withColumn("place", place(F.col("id"), F.col("repeats"), seed))
    inside = inside.where(F.shiftright("place", shift) == F.col("piece"))
    ordered = Window.partitionBy(*LEVELS).orderBy("place")
    inside = inside.withColumn("sum", F.sum("tokens").over(ordered))
    last = F.max(F.when(F.col("sum") <= F.col("need"), F.col("place")))
    before = F.shiftleft(F.col("piece"), shift) - 1
    cuts = inside.groupBy(*LEVELS, "repeats", "piece").agg(last.alias("last"))
    return kept(cuts.select(*LEVELS, "repeats", F.coalesce("last", before).alias("last")), "mix-draws")


def place(id: Column, epoch: Column, seed: int) -> Column:
    """The place of a document in the order of an epoch."""
    return F.shiftrightunsigned(F.xxhash64(id, epoch, F.lit(seed)), 64 - ORDER_BITS)


def with_leaf(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` with the columns that ``plan`` has for their leaf."""
    renamed = plan.select(*[F.col(x).alias(f"_{x}") for x in LEVELS], *[x for x in plan.columns if x not in LEVELS])
    same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in LEVELS]
    return docs.join(renamed, same).drop(*[f"_{x}" for x in LEVELS])


def mixed(
    docs: DataFrame,
    domain: Column,
    weights: dict[str, float],
    budget: int | None = None,
    epochs: int = 4,
    seed: int = 7,
    id: str = "doc_id",
) -> DataFrame:
    """The drawn rows: ``row`` (a struct of all columns), the levels, ``tokens`` and ``epoch`` from 0.

    Tokens are runs of characters without white space. ``budget`` counts tokens; by default
    it is the corpus's own number. A leaf gives its share up to less than one document; a
    budget that no repeating can fill gives all documents ``epochs`` times. Texts without
    tokens carry none and are never drawn. A null language or source is a leaf of its own.
    Rows with the same ``id`` are drawn together.
    """
    leaf = dict(zip(LEVELS, (domain, F.col("lang"), F.col("source")), strict=True))
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x09-\x0D\x20]+")), F.lit(0)).cast("bigint")
    levels = [c.cast("string").alias(name) for name, c in leaf.items()]
    counted = kept(docs.select(F.col(id).alias("id"), *levels, tokens.alias("tokens")), "mix-tokens")
    plan = draws(counted, weights, budget, epochs, seed)
    rows = with_leaf(docs.select(F.struct("*").alias("row"), *levels, tokens.alias("tokens")), plan)
    more = place(F.col(f"row.{id}"), F.col("repeats"), seed) <= F.col("last")
    times = F.when(F.col("tokens") > 0, F.col("repeats") + more.cast("bigint")).otherwise(0)
    rows = rows.withColumn("times", times).where("times > 0")
    return rows.select("row", *LEVELS, "tokens", F.explode(F.sequence(F.lit(0), F.col("times").cast("int") - 1)).alias("epoch"))


def source_family(source: Column) -> Column:
    """The domain of a source where none is recorded: one of four families of sources."""
    return F.concat(F.lit("family"), (F.crc32(F.coalesce(source, F.lit("")).cast("binary")) % 4).cast("string"))


#: Languages weigh so much within each domain; domains and sources count alike.
LANGUAGE_WEIGHTS = {f"family{i}/{language}": w for i in range(4) for language, w in {"en": 4.0, "de": 2.0, "fr": 2.0}.items()}


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix of the documents: one row each time that a document is drawn."""
    docs = read(spark, folder, "documents")
    drawn = mixed(docs, source_family(F.col("source")), LANGUAGE_WEIGHTS)
    return drawn.select("row.doc_id", "epoch", *LEVELS, "tokens")
