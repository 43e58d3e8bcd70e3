"""Secrets in all historical versions of texts, with an incremental ledger of blobs.

A version's text is a blob, addressed by its SHA-256.  The ledger records which
rules have been run over which blob, and what they found.  A rule is known by
its kind and a checksum of its definition, so a changed rule is a new one.
Only pairs of blob and rule that the ledger lacks are scanned, each once,
however many paths and versions hold the same text; the findings are then
joined back to all of them.

Everything here is a DataFrame expression.  A null text counts as empty.
Starts and ends are code points, the end exclusive.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rule:int,end:int>>"
MARKER = "[secret]"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the pattern, and how long the group has to be for a match to count.

    ``hint``, if given, is in every match; texts without it aren't searched.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hint: str = ""

    @property
    def key(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


#: A private key from its first line to its last, or as far as there is key text if the last line is missing: header lines,
#: lines of base64 alone, and long runs of base64 with marks around them, as in quoted or escaped keys.
KEY_BLOCK = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:\\[nr]|[\s\p{Punct}&&[^-]]){1,80}+(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID): (?:[^\r\n\\-]|-(?!-)){0,200}+[A-Za-z0-9+/=]*+"
    r"|\s*+(?<=\n)\s*+[A-Za-z0-9+/=]++[ \t\r]*+(?=\n|\z)"
    r"|(?:\\[nr]|[\s\p{Punct}&&[^-]]){0,80}+[A-Za-z0-9+/=]{20,}+)*+"
    r"(?:[^-]{0,100}+-{5,}+END [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----)?+")

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "AKIA[A-Z0-9]{12,}", hint="AKIA"),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("keyblock", KEY_BLOCK, hint="PRIVATE KEY"),
)


def blob(text: str) -> Column:
    """The address of a text."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def spans(text: Column, rule: Rule, place: int) -> Column:
    """The matches of a rule from left to right, none overlapping, with the rule's place among its kind of rules.

    The text between matches and the matches themselves give the positions.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    tested = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    between = F.slice(F.split(text, rule.pattern, -1), 1, F.size(whole))
    hits = F.arrays_zip(F.transform(between, F.length).alias("gap"), F.transform(whole, F.length).alias("size"),
                        F.transform(tested, F.length).alias("tested"))

    def step(state: Column, hit: Column) -> Column:
        start = state["at"] + hit["gap"]
        end = start + hit["size"]
        new = F.array(F.struct(start.alias("start"), F.lit(place).alias("rule"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(hit["tested"] >= rule.least, F.concat(state["found"], new)).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
    found = F.aggregate(hits, start, step, lambda state: state["found"])
    likely = text.contains(rule.hint) if rule.hint else text.rlike(rule.pattern)
    return F.when(likely, found).otherwise(F.array().cast(SPANS))


def scan(versions: DataFrame, text: str, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New rows for the ledger: ``(blob, rules, by, starts, ends)``.

    ``rules`` are the keys of the rules run over the blob just now; the three
    arrays hold what they found: the rule's key, start and end of each match.  Blobs for which the ledger has all rules are
    left out.
    """
    texts = versions.select(blob(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("body")).dropDuplicates(["blob"])
    missing = F.array(*[F.lit(r.key) for r in rules])
    if ledger is not None:
        known = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known"))
        texts = texts.join(known, "blob", "left")
        missing = F.array_except(missing, F.coalesce("known", F.array().cast("array<string>")))
    new = texts.select("blob", "body", missing.alias("rules")).where(F.size("rules") > 0)
    each = [F.when(F.array_contains("rules", r.key), spans(F.col("body"), r, k)).otherwise(F.array().cast(SPANS))
            for k, r in enumerate(rules)]
    found = new.select("blob", "rules", F.concat(*each).alias("spans"))
    keys = F.array(*[F.lit(r.key) for r in rules])
    return found.select(
        "blob", "rules",
        F.transform("spans", lambda s: F.get(keys, s["rule"])).alias("by"),
        F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))


def findings(versions: DataFrame, text: str, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with a column ``secrets``: ``(start, rule, end)`` by start, then by the rules' order.

    Only what the given rules found counts; rows that older rules left in the
    ledger stay out.  A column already called ``secrets`` is replaced.
    """
    current = F.array(*[F.lit(r.key) for r in rules])
    found = F.transform(F.arrays_zip("starts", "by", "ends"), lambda x: F.struct(
        x["starts"].alias("start"), (F.array_position(current, x["by"]) - 1).cast("int").alias("rule"), x["ends"].alias("end")))
    rows = ledger.select("blob", F.filter(found, lambda s: s["rule"] >= 0).alias("spans")).where(F.size("spans") > 0)
    known = rows.groupBy(F.col("blob").alias("_blob")).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("_spans"))
    keyed = versions.withColumn("_blob", blob(text))
    return (keyed.join(known, "_blob", "left")
            .withColumn("secrets", F.coalesce("_spans", F.array().cast(SPANS))).drop("_blob", "_spans"))


def redacted(text: str, secrets: str) -> Column:
    """The text with a marker in place of each stretch covered by secrets."""
    body = F.coalesce(F.col(text), F.lit(""))

    def step(state: Column, s: Column) -> Column:
        apart = s["start"] >= state["at"]
        more = F.concat(state["text"], F.substring(body, state["at"] + 1, s["start"] - state["at"]), F.lit(MARKER))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(apart, more).otherwise(state["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    kept = F.aggregate(F.col(secrets), start, step, lambda s: F.concat(s["text"], F.substring(body, s["at"] + 1, F.length(body))))
    return F.when(F.size(secrets) > 0, kept).otherwise(F.col(text))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets of every document: how many of each kind, and where."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = findings(documents, "text", scan(documents, "text"))

    def listed(some: Column) -> Column:
        kinds = F.array(*[F.lit(r.kind) for r in RULES])
        return F.concat_ws(",", F.transform(some, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rule"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["rule"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
