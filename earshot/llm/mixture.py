"""Mix sources to target weights by nested thresholds on a hash of each document.

Every document draws a fixed ticket, a hash of its id. A source that owes part
of itself gives the documents whose tickets lie below a threshold. A histogram
of words by source and leading ticket bits finds the one bucket in which the
budget runs out; only that bucket is then cut finer. So no source is sorted,
and a rerun takes the same documents. Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.common import WORD
from earshot.session import staged

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
LEVELS, LEVEL_BITS = 5, 8


def words(text: str = "text") -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ticket(key: str) -> Column:
    """A number of LEVELS * LEVEL_BITS bits that depends on the key alone."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - LEVELS * LEVEL_BITS)


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], total_share: float, most_repeats: int
) -> DataFrame:
    """``(source, source_size, target)``: the total shared by weight, none above its cap.

    Sources take the weights in turn, by code point, null last. What a source
    cannot take goes to the others by weight. So each gets its weight times one
    common level, or its cap; sorted by cap per unit of weight, that level is
    the largest that any position in the order gives. The windows see one row
    per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    capped = sources.withColumn("weight", weight).withColumn("cap", F.lit(float(most_repeats)) * F.col("source_size"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = total_share * F.sum("source_size").over(everything)
    level = capped.withColumn("total", total).withColumn("level", (F.col("total") - before) / left)
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return level.select("source", "source_size", target.alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the whole ``repeats`` of each source and the ticket below which one more is due.

    ``sizes`` has ``source``, ``size`` and ``ticket``. Each level sums the
    words of the bucket left open by 256 finer buckets. Where the budget runs
    out among the documents of a single ticket, they are all taken if that
    comes nearer to the target.
    """
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = staged(
        targets.withColumn("repeats", repeats)
        .withColumn("due", F.col("target") - F.col("repeats") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("long")),
        "mixture-budgets",
    )
    upto = Window.partitionBy("source").orderBy("bucket")
    for level in range(1, LEVELS + 1):
        rest = (LEVELS - level) * LEVEL_BITS
        bucket = F.shiftright("ticket", rest)
        open_bucket = (F.col("s.source").eqNullSafe(F.col("t.source"))) & (
            F.shiftright("s.ticket", rest + LEVEL_BITS) == F.col("t.prefix")
        )
        sums = (
            sizes.alias("s").join(state.select("source", "prefix").alias("t"), open_bucket)
            .groupBy("s.source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(upto) - F.col("words"))
        )
        joined = state.alias("t").join(
            sums.alias("b"),
            F.col("t.source").eqNullSafe(F.col("b.source"))
            & (F.col("b.before") <= F.col("t.due"))
            & (F.col("t.due") < F.col("b.before") + F.col("b.words")),
            "left",
        )
        state = staged(
            joined.select(
                *[f"t.{name}" for name in (*targets.columns, "repeats")],
                (F.col("t.due") - F.coalesce("b.before", F.lit(0))).alias("due"),
                F.coalesce("b.bucket", F.shiftleft("t.prefix", LEVEL_BITS)).alias("prefix"),
                F.coalesce("b.words", F.lit(0)).alias("words"),
            ),
            "mixture-budgets",
        )
        columns = [name for name in state.columns if name != "words"]
        last, state = state, state.select(columns)
    nearer = F.when((2 * F.col("due") >= F.col("words")) & (F.col("words") > 0), 1).otherwise(0)
    more_due = F.col("target") > F.col("repeats") * F.col("source_size")
    below = F.when(more_due, F.col("prefix") + nearer).otherwise(0)
    return last.select(*targets.columns, "repeats", below.alias("below"))


def plan_mixture(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_repeats: int = MOST_REPEATS,
) -> DataFrame:
    """Per source of ``docs(doc_id, text, source)``: its target and which of its documents to take how often.

    The mix holds ``total_share`` times all words; no document is taken more
    than ``most_repeats`` times, so ``total_share`` must not exceed it.
    """
    if not 0 <= total_share <= most_repeats:
        raise ValueError("the total must not exceed every document taken most_repeats times")
    sizes = staged(docs.select("source", words().alias("size"), ticket("doc_id").alias("ticket")), "mixture-sizes")
    targets = staged(source_targets(sizes, weights, total_share, most_repeats), "mixture-targets")
    return staged(thresholds(sizes, targets), "mixture-thresholds")


def _placed(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs(source, ticket, ...)`` with their source's plan and the ``copies`` the mix takes."""
    own = plan.withColumnRenamed("source", "plan_source")
    extra = (F.col("ticket") < F.col("below")).cast("long")
    return docs.join(own, F.col("source").eqNullSafe(F.col("plan_source")), "left").withColumn(
        "copies", F.col("repeats") + extra
    )


def taken(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs``.

    Rows that share an id are taken or left together. A null source is a
    source of its own; a null text has size 0.
    """
    rows = docs.select("doc_id", "source", words().alias("size"), ticket("doc_id").alias("ticket"))
    return _placed(rows, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``plan`` takes it. No text is shuffled."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", ticket("doc_id").alias("ticket"))
    repeated = _placed(rows, plan).where(F.col("copies") > 0)
    return repeated.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
