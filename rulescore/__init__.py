"""rulescore: screen whole populations against catalogs of benefit rules on Spark.

The library reads household, worker and sectioned survey intake, cleans and
reshapes it, derives household features (family roles, a parent's status,
sibling rank, fuzzy name matches) and evaluates every rule of a catalog for
every person in one projection, in batch or on a stream.  For each person and
rule it reports which criteria hold, whether the person qualifies, and a
proximity score that separates "ruled out" from "might qualify once the
missing answers are known".

Layout:
    sources    explicit schemas, readers and sinks
    functions  Column helpers (text, tri-state answers, dates, similarity)
    operators  DataFrame-to-DataFrame building blocks
    catalogs   the three built-in rule catalogs as data
    plans      end-to-end jobs that take table paths
    streaming  Structured Streaming jobs
"""

from rulescore.operators.scoring import score, criterion_statuses
from rulescore.operators.rules import Rule, Criterion, load_rules

__all__ = ["score", "criterion_statuses", "Rule", "Criterion", "load_rules"]
