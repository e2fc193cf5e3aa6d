"""From raw documents to the shards of a training corpus.

Each stage takes all that the one before it kept, and its result is written before the next
one begins, so a failed run loses one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontamination import without_benchmark_passages
from crashlens.llm.language import in_known_language, learn_languages, least_known_share
from crashlens.llm.mixing import LANGUAGE_WEIGHTS, mixed, source_family
from crashlens.llm.samples import held_out
from crashlens.llm.sharding import documents_in_shards
from crashlens.llm.simhash import without_near_copies
from crashlens.llm.tables import kept, read


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in none of the languages that the corpus names."""
    apart = held_out(F.col("doc_id"))
    model = learn_languages(docs.where(~apart))
    return in_known_language(docs, model, least_known_share(docs.where(apart), model))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs, shingle=3, most_bits=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return without_benchmark_passages(docs, read(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents to the target shares; one drawn in several epochs comes several times."""
    return mixed(docs, source_family(F.col("source")), LANGUAGE_WEIGHTS).select("row.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Move the documents to eight shards of equal bytes."""
    return documents_in_shards(docs, shards=8)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the ``documents`` of ``folder``; the result has ``shard`` and ``slot``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '-')}")
    return docs
