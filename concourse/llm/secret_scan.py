"""Secret scans over all versions of a text, with a ledger of what was scanned.

A text is stored under the hash of its content, whatever path or version it came from. The
ledger notes for each content which rules have searched it, in which version, and what they
found. A run searches only contents with a rule version that the ledger lacks, and only
with those rules. Findings are then joined back to every path that holds the content.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from concourse.llm.common import documents, saved, whole_text
from concourse.llm.exact_dedup import one_of_each
from concourse.session import bounded_broadcast, new_run_id


class Rule(NamedTuple):
    """A pattern and the least length of one of its groups. A changed rule needs a new version."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES
SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def matches_of(rule: Rule, order: int, text: str = "text") -> Column:
    """The leftmost matches that do not overlap, each with its length and that of the gap before it."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.zip_with(F.zip_with(found, F.split(text, rule.pattern), lambda m, gap: F.struct(
        F.char_length(m).alias("m"), F.char_length(gap).alias("gap"))), value, lambda step, v: F.struct(
            F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), step["m"].alias("length"), step["gap"].alias("gap"),
            (F.char_length(v) >= rule.least).alias("sound")))
    return F.when(F.col(text).rlike(rule.pattern), F.filter(steps, lambda step: step["length"].isNotNull()))


def scan_new_contents(versions: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES,
                      text_column: str = "text") -> DataFrame:
    """New ledger rows: ``blob``, ``rules`` that searched it just now, and their ``spans``.

    Null texts are the empty content. Only hashes are compared with the ledger; texts that it
    knows stay where they are. Matches and the gaps between them alternate, so running sums
    of their lengths are the positions in code points. Only the text is read.
    """
    text = whole_text(f"`{text_column}`")
    contents = versions.select(text.alias("text"), F.sha2(text, 256).alias("blob"))
    names = F.array(*(F.lit(rule.name) for rule in rules))
    if ledger is None:
        due = one_of_each(contents, "blob", F.col("blob")).withColumn("rules", names)
    else:
        done = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
        lacking = saved(contents.select("blob").distinct().join(done, "blob", "left")
                        .select("blob", F.array_except(names, F.coalesce("done", F.array().cast("array<string>"))).alias("rules"))
                        .filter(F.size("rules") > 0), "unscanned_contents")
        due = one_of_each(contents.join(bounded_broadcast(lacking), "blob"), "blob", F.col("blob"))
    none = F.array().cast("array<struct<order:int,kind:string,length:int,gap:int,sound:boolean>>")
    matches = F.concat(*(F.coalesce(F.when(F.array_contains("rules", rule.name), matches_of(rule, order)), none)
                         for order, rule in enumerate(rules)))
    rows = due.select("blob", "rules", F.posexplode_outer(matches).alias("at", "match")).repartition("blob")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(Window.partitionBy("blob", "match.order").orderBy("at")).cast("int")
    span = F.when(F.col("match.sound"), F.struct((end - F.col("match.length")).alias("start"), "match.order", end.alias("end"), "match.kind"))
    return rows.select("blob", "rules", span.alias("span")).groupBy("blob", "rules") \
        .agg(F.collect_list("span").cast(SPANS).alias("spans"))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    """The ledger rows of all runs so far, or None before the first.

    Each run adds a folder of its own, so runs side by side do not disturb each other.
    """
    try:
        return spark.read.schema(f"blob string, rules array<string>, spans {SPANS}") \
            .option("recursiveFileLookup", "true").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def findings(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """``id_column`` and the ``spans`` that the current rules found, for every version."""
    kinds = [rule.name for rule in rules]
    rows = ledger.select("blob", F.explode("rules").alias("rule"), "spans").filter(F.col("rule").isin(kinds)) \
        .select("blob", F.filter("spans", lambda s: s["kind"] == F.substring_index("rule", "@", 1)).alias("spans"))
    known = rows.groupBy("blob").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    paths = versions.select(F.col(f"`{id_column}`").alias(id_column),
                            F.sha2(whole_text(f"`{text_column}`"), 256).alias("blob"))
    return paths.join(known, "blob").select(id_column, "spans")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, path: str, ledger: str | None = None) -> DataFrame:
    """Counts and positions of secrets in every document.

    ``ledger`` is the folder of a ledger to go on with: only texts new to it are searched, and
    they are added to it. Without one, every text is searched.
    """
    docs = documents(spark, path).select("doc_id", "text")
    earlier = None if ledger is None else read_ledger(spark, ledger)
    new = scan_new_contents(docs, earlier)
    if ledger is None:
        added = saved(new, "secret_ledger")
    else:
        folder = f"{ledger.rstrip('/')}/{new_run_id()}"
        new.write.parquet(folder)
        added = read_ledger(spark, folder)
    found = findings(docs, added if earlier is None else earlier.unionByName(added))
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(rule.kind) for rule in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
