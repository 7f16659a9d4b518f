"""A training mix whose source weights change over the course of training.

Every source has a schedule of weights, one for each of several equal phases
of training. The integral of a schedule sets the source's share of the mix,
and the integral up to a moment is what training has asked of the source by
then. Documents of a source line up in a fixed shuffled order; the moment at
which the demand reaches a document's first word is its training position.
Sorting by position gives the order in which to train.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.text import row_key, word_count
from reelstats.operators.numbering import number_rows, running_total
from reelstats.operators.ranking import free_column_name
from reelstats.session import checkpoint_root, load

#: Weights per phase: a strong start that fades, a late rise, and an even one. Their means are 5, 2 and 1.
SCHEDULES = ((6.0, 5.0, 4.0), (1.0, 2.0, 3.0), (1.0, 1.0, 1.0))
MAX_EPOCHS = 3
#: Sources up to which their table, a few hundred bytes for each, is sent to all tasks.
SMALL_TABLE = 100_000


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sources`` with ``target``, the words the mix wants of each.

    ``sources`` has ``source_size`` and ``weight``. The targets add up to all
    sizes and follow the weights, but stop at ``max_epochs`` times a source's
    size; what is beyond goes to the others by weight until none is above.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, before = 0.0, -1.0
    while per_weight > before:
        full = cap <= F.lit(per_weight) * F.col("weight")
        taken, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        before, per_weight = per_weight, (total - (taken or 0.0)) / free if free else per_weight
    return sources.withColumn("target", F.least(cap, F.lit(per_weight) * F.col("weight")))


def _moment(share: Column, phases: int) -> Column:
    """When, from 0 to 1, demand has covered ``share`` of its total: the inverse of the schedule's integral."""
    reached = F.lit(0.0)
    done = F.lit(0.0)
    for i in range(phases):
        part = F.element_at("schedule", i + 1) / (F.col("mean") * phases)
        within = F.when(part > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (share - done) / part)))
        reached = reached + F.coalesce(within, (share >= done).cast("double")) / phases
        done = done + part
    return reached


def _with_group_shares(sources: DataFrame) -> DataFrame:
    """``sources`` with each ``weight`` scaled so that those of a ``of_group`` add up to the group's words."""
    groups = sources.groupBy(F.col("of_group").alias("_group")).agg(F.sum("source_size").alias("_words"), F.sum("weight").alias("_weights"))
    joined = sources.join(groups, F.col("of_group").eqNullSafe(F.col("_group")))
    return joined.withColumn("weight", F.col("weight") * F.col("_words") / F.col("_weights")).drop("_group", "_words", "_weights")


def curriculum(
    docs: DataFrame,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 7,
    within: str | None = None,
) -> DataFrame:
    """How much of every document the mix takes, and when.

    Sources, in code point order with NULL last, take ``schedules`` in turn.
    A document's size is its number of words, 0 for NULL. It can be taken up
    to ``max_epochs`` times; the one at which a source's target ends is taken
    in part. Returns a row per row of ``docs``: ``doc_id``, ``source``,
    ``size``, ``source_size``, ``target``, ``taken`` (words) and
    ``positions``, an array with the moment from 0 to 1 of each time that most
    of the document is taken. Documents without words are never taken. Rows
    with the same id are documents of their own. Other columns play no part.

    ``within`` names a column, such as the language, whose values keep their
    shares of all words: the sources are mixed inside each of them, and only
    what these can't give goes to others. ``source_size`` and ``target`` are
    then those of the source within the document's value.
    """
    checkpoint_root(docs.sparkSession)
    phases = len(schedules[0])
    group = F.col(within) if within else F.lit(None).cast("string")
    sizes = docs.select("doc_id", "source", group.alias("group"), word_count("text").alias("size")).checkpoint()
    totals = sizes.groupBy(F.col("source").alias("of"), F.col("group").alias("of_group")).agg(F.sum("size").alias("source_size"))
    if within:
        names = number_rows(totals.select(F.col("of").alias("name")).distinct(), [F.col("name").asc_nulls_last()], "rank")
        ranked = totals.join(names, F.col("of").eqNullSafe(F.col("name"))).drop("name")
    else:
        ranked = number_rows(totals, [F.col("of").asc_nulls_last()], "rank")
    all_schedules = F.array(*[F.array(*[F.lit(float(w)) for w in s]) for s in schedules])
    ranked = ranked.withColumn("schedule", F.get(all_schedules, F.col("rank") % len(schedules)))
    mean = F.aggregate("schedule", F.lit(0.0), lambda a, w: a + w) / phases
    weighted = ranked.withColumn("mean", mean).withColumn("weight", F.col("mean"))
    targets = source_targets((_with_group_shares(weighted) if within else weighted).checkpoint(), max_epochs)

    order = [F.col("group").asc_nulls_last(), F.col("source").asc_nulls_last(), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("size")]
    lined_up = running_total(sizes, order, "size", "end").withColumn("start", F.col("end") - F.col("size"))
    first = lined_up.groupBy(F.col("source").alias("at"), F.col("group").alias("at_group")).agg(F.min("start").alias("source_start"))
    targets = targets.join(first, F.col("of").eqNullSafe(F.col("at")) & F.col("of_group").eqNullSafe(F.col("at_group"))).checkpoint()
    if targets.count() <= SMALL_TABLE:
        targets = F.broadcast(targets)  # else a join that adaptive execution splits where a source is large
    rows = lined_up.join(targets, F.col("source").eqNullSafe(F.col("of")) & F.col("group").eqNullSafe(F.col("of_group")))

    wanted = F.round("target").cast("long")
    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    begins = F.transform(epochs, lambda e: F.col("start") - F.col("source_start") + e * F.col("source_size"))
    taken = F.transform(begins, lambda b: F.greatest(F.lit(0), F.least(F.col("size"), wanted - b)))
    mostly = F.filter("begins", lambda b: (F.col("size") > 0) & ((wanted - b) * 2 >= F.col("size")))
    return rows.withColumn("begins", begins).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.aggregate(taken, F.lit(0).cast("long"), lambda a, x: a + x).alias("taken"),
        F.transform(mostly, lambda b: _moment(b / F.col("target"), phases)).alias("positions"),
    )


def training_order(docs: DataFrame, **settings) -> DataFrame:
    """The documents as often as the mix takes them, in training order.

    Range-partitioned and sorted by training position, so the files of a
    written table follow one another. Rows that share an id or have none are
    documents of their own. Settings are those of ``curriculum``.
    """
    key, of, position = (free_column_name(docs, name) for name in ("_key", "_of", "_position"))
    rows = docs.withColumn(key, row_key(docs))
    when = curriculum(rows.drop("doc_id").withColumnRenamed(key, "doc_id"), **settings)
    when = when.select(F.col("doc_id").alias(of), F.explode("positions").alias(position))
    # Copies take their places together: a row is joined once for each place.
    placed = rows.dropDuplicates([key]).join(when, F.col(key) == F.col(of))
    order = [F.col(position), F.col(of)]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the curriculum takes of each row of ``documents``, in the order of first use."""
    rows = curriculum(load(spark, tables_dir, "documents"))
    rows = rows.withColumn("position", F.get("positions", F.lit(0)))
    return rows.select("doc_id", "size", "source_size", "target", "taken", "position").orderBy(
        F.col("position").asc_nulls_last(), "doc_id"
    )
