"""Secret scans over content-addressed texts, with a ledger of what was scanned.

Every version of every file is a blob named by the SHA-256 of its content.  The
ledger holds the findings for each pair of blob and rule version.  A scan looks
only at pairs that the ledger lacks, appends them, and joins the findings back
to all paths that hold the blob: copies cost one scan, and a later run over a
longer history costs only what is new.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.llm.texts import read
from rulescore.session import table_dir


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


# An assignment names its kind of secret, then has a value.  Short matches are
# matched too, since they use up the text that a later match would start in.
# The other two kinds match whole runs, so there the length is in the pattern.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
)


def rule_version(rules: tuple[Rule, ...]) -> str:
    """A name for exactly these rules."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, kind, end) of a rule's findings, in code points.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.  Adding to an array copies it, so the
    lengths are taken in slices: as many as each slice is long.
    """
    pattern = F.lit(rule.pattern)
    lengths = F.zip_with(
        F.transform(F.split(text, rule.pattern, -1), F.length),
        F.zip_with(
            F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length),
            F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length),
            lambda whole, value: F.struct(whole.alias("whole"), value.alias("value")),
        ),
        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")),
    )
    span = "struct<start:int,order:int,kind:string,end:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found"))

    def add(so_far: Column, part: Column) -> Column:
        begin = so_far["at"] + part["gap"]
        end = begin + F.coalesce(part["match"]["whole"], F.lit(0))
        one = F.array(F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end")))
        found = F.when(part["match"]["value"] >= rule.least, F.concat(so_far["found"], one)).otherwise(so_far["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def within_slices(every: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(every))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(every), size), lambda first: F.reduce(F.slice(every, first, size), start, add))

    def follow(so_far: Column, part: Column) -> Column:
        moved = F.transform(
            part["found"], lambda s: s.withField("start", s["start"] + so_far["at"]).withField("end", s["end"] + so_far["at"])
        )
        return F.struct((so_far["at"] + part["at"]).alias("at"), F.concat(so_far["found"], F.array(moved)).alias("found"))

    # The array of one names the lengths, which each slice would compute again.
    slices = F.transform(F.array(lengths), within_slices)[0]
    before = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{span}>>").alias("found"))
    found = F.reduce(slices, before, follow, lambda total: F.flatten(total["found"]))
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(f"array<{span}>"))


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings of every rule in each blob, ordered by start, then by rule."""
    spans = F.array_sort(F.concat(*[rule_spans(F.col("text"), rule, i) for i, rule in enumerate(rules)]))
    return blobs.select("blob", F.lit(rule_version(rules)).alias("rules"), spans.alias("spans"))


def scan_history(versions: DataFrame, ledger: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings for every version (row) of ``versions``.

    ``ledger`` is the folder of the ledger table; it is created by the first
    scan and grows with each one.  NULL counts as an empty text.  Returns the
    other columns of ``versions`` with blob (hex digest) and spans; columns of
    the same names are replaced.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    contents = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    schema = "blob string, rules string, spans array<struct<start:int,order:int,kind:string,end:int>>"
    # An empty ledger, unless there is one.
    scan_blobs(contents, rules).limit(0).write.mode("ignore").parquet(ledger)
    seen = spark.read.schema(schema).parquet(ledger).filter(F.col("rules") == rule_version(rules))
    # Grouping by digest and text combines copies before the shuffle.
    unseen = contents.join(seen.select("blob"), "blob", "left_anti").distinct()
    scan_blobs(unseen, rules).write.mode("append").parquet(ledger)
    findings = spark.read.schema(schema).parquet(ledger).filter((F.col("rules") == rule_version(rules)) & (F.size("spans") > 0))
    others = [c for c in versions.columns if c not in (text_col, "blob", "spans")]
    paths = versions.select(*others, F.sha2(text, 256).alias("blob"))
    # A run that died after its append may have left a pair twice.  Grouping by
    # both columns leaves the join a shuffle of its own, so that Spark can split
    # a blob that very many paths hold.
    return paths.join(findings.dropDuplicates(["blob", "rules"]).drop("rules"), "blob", "left").select(
        *others, "blob", F.coalesce("spans", F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")).alias("spans")
    )


def document_secrets(spark: SparkSession, base_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document, counted by kind and listed as kind:start:end.

    With the ``ledger`` of an earlier run, only texts that it hasn't seen are
    scanned; by default the run starts one of its own.
    """
    ledger = ledger or f"{table_dir(spark, 'secret_ledger')}/{uuid.uuid4().hex}"
    found = scan_history(read(spark, base_dir, "documents").select("doc_id", "text"), ledger)
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.array_size(F.filter("spans.kind", F.lit(rule.kind).__eq__)).cast("long").alias(f"n_{rule.kind}") for rule in RULES]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
