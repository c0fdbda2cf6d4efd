"""Incremental secret scan of every version of every text, kept in a ledger of blobs.

Each version is addressed by the hash of its content. The ledger records which
rule versions have seen which blob and what they found. A run scans only the
blobs and rules that the ledger lacks, once each, however many paths and
versions hold the same content, and then joins the findings back to all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.session import staged

SPANS = "array<struct<kind string, start int, end int>>"
# Blobs that are few enough to be broadcast: under 100 bytes each.
FEW_BLOBS = 100_000
LEDGER = f"blob binary, rules array<string>, findings {SPANS}"


@dataclass(frozen=True)
class Rule:
    """Leftmost, non-overlapping matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    A text with none of ``hints`` cannot match and is not searched. Raise
    ``version`` with every change, so that known blobs are scanned again.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    hints: tuple[str, ...] = ("",)
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        if not any(hint in text for hint in self.hints):
            return []
        found = re.finditer(self.pattern, text, re.ASCII)
        return [m.span() for m in found if m.end(self.group) - m.start(self.group) >= self.least]


ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

RULES = (
    Rule("assign", ASSIGNED, least=12, group=2, hints=(":", "=")),
    Rule("access", r"AKIA[A-Z0-9]+", least=18, hints=("AKIA",)),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hints=("PRIVATE KEY-----",)),
)


def _scan(rules: tuple[Rule, ...]):
    order = {rule.kind: k for k, rule in enumerate(rules)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            findings = []
            for text, missing in zip(batch["text"], batch["missing"]):
                found = [(s, order[r.kind], e, r.kind) for r in rules if r.name in missing for s, e in r.spans(text)]
                findings.append([{"kind": kind, "start": s, "end": e} for s, _, e, kind in sorted(found)])
            yield pd.DataFrame({"blob": batch["blob"], "rules": batch["missing"], "findings": findings})

    return run


def scan_versions(
    versions: DataFrame, ledger: str, keys: list[str], text: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``keys`` and ``findings`` for every row of ``versions``; the ledger folder gains what was missing.

    Findings are spans in code points, end exclusive, by start and then by the
    order of ``rules``. A null text counts as empty. Repeated rows each get a
    row; null keys are kept; other columns are ignored.
    """
    spark = versions.sparkSession
    names = [rule.name for rule in rules]
    content = F.coalesce(F.col(text), F.lit(""))
    rows = versions.select(
        *keys, content.alias("text"), F.unhex(F.sha2(content, 256)).alias("blob"), F.xxhash64(*keys).alias("place")
    )
    addressed = staged(rows.drop("text"), "blobs")
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    seen = (
        spark.read.schema(LEDGER).parquet(ledger)
        .groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    )
    wanted = F.array(*map(F.lit, names))
    unseen = (
        addressed.groupBy("blob").agg(F.min("place").alias("place"))
        .join(seen, "blob", "left")
        .select("blob", "place", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("missing"))
        .where(F.size("missing") > 0)
    )
    unseen = staged(unseen, "unseen-blobs")
    if unseen.count() > FEW_BLOBS:
        # Too many to broadcast. Building on the small side at least avoids sorting texts.
        unseen = unseen.hint("shuffle_hash")
    # One row per blob carries its text on.
    texts = rows.join(unseen, ["blob", "place"]).select("blob", "text", "missing")
    texts.mapInPandas(_scan(rules), LEDGER).write.mode("append").parquet(ledger)

    current = F.array(*[F.lit(rule.kind) for rule in rules])
    found = (
        spark.read.schema(LEDGER).parquet(ledger)
        .where(F.size("findings") > 0)
        .withColumn("finding", F.explode("findings"))
        .where(F.exists("rules", lambda name: name.isin(names) & (F.substring_index(name, "@", 1) == F.col("finding.kind"))))
        .select("blob", F.struct(F.col("finding.start").alias("start"), F.array_position(current, F.col("finding.kind")).alias("rank"), F.col("finding.end").alias("end"), F.col("finding.kind").alias("kind")).alias("span"))
        .groupBy("blob").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    )
    spans = F.transform("spans", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    return addressed.join(staged(found, "findings"), "blob", "left").select(
        *keys, F.coalesce(spans, F.array().cast(SPANS)).alias("findings")
    )
