"""From raw documents to training shards: the operators of ``reelstats.llm`` in sequence.

Each stage takes what the one before kept, written as Parquet in between, so
a failed stage can start again from the last table. Every stage takes rows with
a missing or repeated ``doc_id`` as documents of their own, other columns pass
through under any name, and no rows give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import decontamination, language_id, mixing, sharding, simhash
from reelstats.session import load, scratch_dir

#: The column that carries the training order from one stage to the next.
ORDER = "training_order"


#: Languages that the corpus keeps; None keeps every language that labelled documents have.
LANGUAGES: tuple[str, ...] | None = None


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mostly in ``LANGUAGES``, with a missing ``lang`` filled in. NULL texts and those without a letter go."""
    return language_id.in_languages(docs, language_id.train(docs.filter(~language_id.held_out())), LANGUAGES)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, copies included; a shared or missing id makes no duplicate."""
    return simhash.one_of_each_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table, each judged by its own text, whatever its id."""
    return decontamination.decontaminated(docs, load(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as the curriculum takes it, with a number that rises in this order.

    Every language keeps its share of the words, and its sources are mixed within it. Documents without words are
    never taken; those that share an id are taken each.
    """
    return mixing.training_order(docs, within="lang").withColumn(ORDER, F.monotonically_increasing_id())


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their ``shard`` and ``slot``; within a shard they stay in training order, repeats included."""
    return sharding.ring_shards(docs, order=ORDER).drop(ORDER)


STAGES = [
    ("language_id", known_language),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs, root = load(spark, sf_dir, "documents"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{root}/{name}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
