"""Incremental secret scanning across all file revisions, deduplicated by content hash.

A ledger records which blobs (contents identified by SHA-256) have been scanned with which rule
versions, along with the matches. Each run scans only the missing (blob, rule version) pairs,
appends the results, and joins the findings back to every row containing the blob. Only built-in
DataFrame functions are used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highstreet.llm.columns import text_or_empty, temp_column_name
from highstreet.operators.skew import skew_join
from highstreet.sources import files

_LEDGER_SCHEMA = (
    "blob_id string, rule_versions array<string>, "
    "matches array<struct<rule_version: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The pattern must not match the empty string. A match whose capture `group` is shorter than
    `min_length` is discarded, but still consumes the matched text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """A hash of the matching criteria, so editing a rule triggers a rescan for it alone."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return hashlib.sha256(definition.encode()).hexdigest()[:16]


# Assignments to a sensitive name, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# Credentials with a documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("stripe", r"sk_live_[A-Za-z0-9]{20,}"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{24,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{6,128}@"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    revisions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_column: str = "text",
) -> DataFrame:
    """Update the Parquet ledger at `ledger_path` and attach findings to every input row.

    `revisions` has one row per path and revision, with any column names. All rows are returned,
    including duplicates, with `blob_id` and `findings` added or replaced. Each finding has a `kind`
    and the `start` and exclusive `end` of the full match in code points. Findings are sorted by
    start, with ties broken by the order of `rules`. Texts are never truncated, null is treated as
    empty, and empty input adds nothing to the ledger. The ledger never stores secret values.
    """
    update_ledger(revisions, ledger_path, rules, text_column)
    join_key = temp_column_name()
    findings = (
        read_ledger(revisions.sparkSession, ledger_path)
        .select(F.col("blob_id").alias(join_key), F.explode("matches").alias("match"))
        .groupBy(join_key)
        .agg(F.collect_set("match").alias("matches"))
        .select(
            join_key, _matches_to_findings(F.col("matches"), rules).alias("findings")
        )
    )
    keyed_df = revisions.withColumn(join_key, _blob_id(text_column)).drop(
        "blob_id", "findings"
    )
    return (
        skew_join(keyed_df, findings, join_key, "left")
        .withColumn("findings", F.coalesce("findings", F.array()))
        .withColumnRenamed(join_key, "blob_id")
    )


def update_ledger(
    revisions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule],
    text_column: str = "text",
) -> None:
    """Scan the (blob, rule version) pairs missing from the ledger and append one row per blob.

    Texts are deduplicated map-side and shuffled only once. Each row records both the rules applied
    and their matches, so the ledger stays consistent even if a run is only partially written.
    """
    rules_by_version = {rule.version: rule for rule in rules}
    if not rules_by_version:
        raise ValueError("A scan needs at least one rule")
    scanned_blobs = (
        read_ledger(revisions.sparkSession, ledger_path)
        .groupBy("blob_id")
        .agg(F.flatten(F.collect_list("rule_versions")).alias("scanned"))
    )
    missing_versions = F.array_except(
        F.lit(list(rules_by_version)), F.coalesce("scanned", F.array())
    )
    pending_blobs = (
        revisions.select(
            _blob_id(text_column).alias("blob_id"),
            text_or_empty(text_column).alias("text"),
        )
        .dropDuplicates(["blob_id"])
        .join(scanned_blobs, "blob_id", "left")
        .select("blob_id", "text", missing_versions.alias("rule_versions"))
        .filter(F.size("rule_versions") > 0)
    )
    relative_spans = F.flatten(
        F.array(*map(_match_gaps_and_lengths, rules_by_version.values()))
    )
    running_window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
    match = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    (
        pending_blobs.select("blob_id", "rule_versions", F.inline_outer(relative_spans))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(running_window))
        .groupBy("blob_id", "rule_versions")
        .agg(F.collect_list(F.when(F.col("passes"), match)).alias("matches"))
        .write.parquet(ledger_path, mode="append")
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read one row per blob and run: `blob_id`, the applied `rule_versions`, and `matches`."""
    paths = [ledger_path] if files.exists(spark, ledger_path) else []
    return spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)


def _blob_id(text_column: str) -> Column:
    return F.sha2(text_or_empty(text_column), 256)


def _match_gaps_and_lengths(rule: SecretRule) -> Column:
    """Return each match's length and `gap` from the previous match, if the rule is pending.

    Spark has no function that returns all match offsets, so they are derived from the running sum
    of these gaps and lengths.
    """
    pattern = F.lit(rule.pattern)
    raw_matches = F.arrays_zip(
        F.split("text", rule.pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("group"),
    )

    def to_relative_span(raw_match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            F.length(raw_match["before"]).alias("gap"),
            F.length(raw_match["match"]).alias("length"),
            (F.length(raw_match["group"]) >= rule.min_length).alias("passes"),
        )

    should_extract = F.array_contains("rule_versions", rule.version) & F.rlike(
        "text", pattern
    )
    return F.when(should_extract, F.transform(raw_matches, to_relative_span)).otherwise(
        F.array()
    )


def _matches_to_findings(matches: Column, rules: Sequence[SecretRule]) -> Column:
    """Label matches of the current rules with their kind, sorted by start and then rule order."""

    def build_rule_findings(rule_index: int, rule: SecretRule) -> Column:
        return F.transform(
            F.filter(matches, lambda match: match["rule_version"] == rule.version),
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(rule_index).alias("position"),
                match["end"].alias("end"),
                F.lit(rule.kind).alias("kind"),
            ),
        )

    findings = F.sort_array(
        F.concat(*(build_rule_findings(*item) for item in enumerate(rules)))
    )
    return F.transform(findings, lambda finding: finding.dropFields("position"))
