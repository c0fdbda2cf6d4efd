"""Quality rules per document, and a verdict on the host that documents come from.

Each text is measured once. Failures are then summed per host. A host with few
documents says little, so its failure rate is drawn towards that of all hosts
by a beta prior fitted to them. Documents of a host whose rate stays high are
rejected too. Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.decode import rows_where
from earshot.llm.common import WORD
from earshot.session import staged

SYMBOLS = "#*$%&|<>"
MAX_HOST_FAILURES = 0.5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _without(text: str, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` and with its measures.

    ``n_repeat_words`` counts the words that lie in a three-word window found
    at least twice in the text. Windows are compared by 64-bit hashes. Only a
    text that has a repeated window pays for the sort that locates them.
    """
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    hashes = F.transform("words", lambda word, k: F.xxhash64(word, F.get("words", k + 1), F.get("words", k + 2)))
    windows = F.slice("hashes", 1, F.greatest(F.size("words") - 2, F.lit(0)))
    numbered = F.sort_array(F.transform("windows", lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
    some = F.size(F.array_distinct("windows")) < F.size("windows")

    def same(window: Column, k: Column) -> Column:
        return F.coalesce(window.h == F.get("sorted", k).h, F.lit(False))

    places = F.sort_array(
        F.transform(F.filter("sorted", lambda s, k: same(s, k - 1) | same(s, k + 1)), lambda s: s.k)
    )
    covered = F.aggregate(
        F.transform("places", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("places", k + 1) - p, F.lit(3)))),
        F.lit(0),
        lambda total, step: total + step,
    )
    own = [column for column in docs.columns if column != text]
    return (
        docs.select(*own, F.coalesce(F.col(text), F.lit("")).alias("text"))
        .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
        .withColumn("lines", lines)
        .withColumn("hashes", hashes)
        .withColumn("windows", windows)
        .withColumn("sorted", F.when(some, numbered))
        .withColumn("places", places)
        .select(
            *own,
            F.size("words").cast("long").alias("n_words"),
            _without("text", " \t\n\x0b\f\r").cast("long").alias("word_chars"),
            (F.length("text") - _without("text", SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        )
    )


def failed_rules() -> Column:
    """Whether a measured document is too short or mostly repeats itself."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """``(host, rate)``: each host's failure rate, shrunk by a beta prior fitted to all hosts.

    The prior has the hosts' pooled rate as its mean, and its weight, in
    documents, follows from how much the hosts' own rates differ. Documents
    without a host form none.
    """
    hosts = staged(
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("base_failed").alias("failed")),
        "hosts",
    )
    pooled, spread = hosts.agg(
        F.sum("failed") / F.sum("n"), F.coalesce(F.var_pop(F.col("failed") / F.col("n")), F.lit(0.0))
    ).first()
    mean = pooled or 0.0
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0) if spread else 1000.0
    return hosts.select("host", ((F.col("failed") + mean * weight) / (F.col("n") + weight)).alias("rate"))


def judge(docs: DataFrame, host: str = "source", max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """``(doc_id, <measures>, base_failed, host_rate, kept)`` for every row of ``docs(doc_id, text, <host>)``.

    A document is kept when it passes the rules and its host's rate is at most
    ``max_host_failures``. One without a host is judged by the rules alone. A
    null text has no words and fails. Repeated rows and null ids each get a row.
    """
    measured = measure(docs.select("doc_id", "text", F.col(host).alias("host"))).withColumn("base_failed", failed_rules())
    measured = staged(measured, "measures")
    rates = staged(host_rates(measured, "host"), "host-rates")
    return measured.join(rates, "host", "left").select(
        "doc_id",
        *MEASURES,
        "base_failed",
        F.col("rate").alias("host_rate"),
        (~F.col("base_failed") & (F.coalesce("rate", F.lit(0.0)) <= max_host_failures)).alias("kept"),
    )


def keep_good(docs: DataFrame, host: str = "source", max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns.

    The second pass over the texts repeats the rules in place and looks up the
    few hosts that are rejected, so no text is shuffled. Poor documents leave
    through a generator: a filter would be pushed below the measures and would
    repeat them for every word.
    """
    measured = measure(docs.select("text", F.col(host).alias("host"))).withColumn("base_failed", failed_rules())
    rates = host_rates(staged(measured.select("host", "base_failed"), "measures"), "host")
    rejected = staged(rates.where(F.col("rate") > max_host_failures), "rejected-hosts")
    row = F.struct(*docs.columns).alias("row")
    again = measure(docs.select(row, "text", F.col(host).alias("host"))).withColumn("base_failed", failed_rules())
    good = rows_where(again, ~F.col("base_failed"), ["host", "row"])
    return good.join(rejected, "host", "left_anti").select("row.*")
