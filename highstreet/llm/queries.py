"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang), `pages` (page_id, url, html) and `benchmark`
(item_id, text). Every report covers all rows and replaces large outputs with digests so that runs
are cheap to compare. Files are written to the application's scratch directory by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from highstreet.llm import language_id, packing, secret_scan, token_files, warc
from highstreet.llm.columns import text_or_empty
from highstreet.llm.decontamination import find_contamination
from highstreet.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from highstreet.llm.license_scan import scan_licenses
from highstreet.llm.repeated_passages import remove_repeated_passages
from highstreet.llm.simhash import find_near_duplicates
from highstreet.llm.tokenizing import resolve_tokenizer_path
from highstreet.operators.skew import repartition_small_scan
from highstreet.sources import files
from highstreet.workspace import new_scratch_path

SEQUENCE_TOKENS = 2048
_FOLDS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<table_name>.parquet``, which may be a file or directory."""
    return spark.read.parquet(files.join_path(data_dir, f"{table_name}.parquet"))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report each document's secrets as counts per generic kind and ``kind:start:end`` spans.

    `base_sha256` hashes the span list for the generic kinds only. Pass a `ledger` path to persist
    the ledger, so that later runs scan only new content.
    """
    findings_df = secret_scan.scan_secrets(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        ledger or new_scratch_path(spark, "secret-ledger"),
    )
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return findings_df.select(
        "doc_id",
        *(_count(filter_findings(kind)).alias(f"n_{kind}") for kind in generic_kinds),
        F.sha2(format_spans(filter_findings(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-trigram SimHash and its connected component.

    Documents are linked at a Hamming distance of at most 3. The component ID is its minimum doc ID.
    """
    return find_near_duplicates(_texts(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    output_path = output or new_scratch_path(spark, "warc")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), output_path)
    return warc.read_warc(spark, output_path).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read them back and return each document's position and checksum."""
    output_path = output or new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_token_files(
        read_corpus_table(spark, data_dir), output_path, tokenizer_path, end_id=0
    )
    tokens_df = token_files.read_token_files(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the position of each document piece."""
    return sequence_layout(_texts(spark, data_dir), tokenizer_dir)


def sequence_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute the `packed_sequences` report for any DataFrame of documents."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces_df = packing.tokenize_and_split_documents(
        documents, tokenizer_path, end_id=1, capacity=SEQUENCE_TOKENS
    )
    checksums_df = pieces_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    packed_df = packing.pack_pieces(checksums_df, SEQUENCE_TOKENS)
    return packed_df.select(*checksums_df.columns, "sequence_id", "offset")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. `held_out` marks the 20% excluded from training."""
    model = train_language_model_with_holdout(read_corpus_table(spark, data_dir))
    return language_id.identify_languages(_texts(spark, data_dir), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def train_language_model_with_holdout(
    documents: DataFrame,
) -> language_id.LanguageModel:
    """Train on labelled documents outside the 20% holdout set. Null IDs are always held out."""
    return language_id.train_language_model(documents.filter(~_is_held_out()))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document.

    The base columns cover every occurrence of the four licence names in the "phrase" tier, even if
    suppressed by a more specific rule. `labels` also includes all unsuppressed detections.
    """
    phrase_detections = F.filter(
        "detections", lambda detection: detection["tier"] == "phrase"
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count(phrase_detections).alias("n_base"),
        F.array_min(phrase_detections["start"]).alias("first_word"),
        F.array_max(phrase_detections["start"]).alias("last_word"),
        format_labels(phrase_detections["label"]).alias("base_labels"),
        format_labels(F.concat(phrase_detections["label"], "licenses")).alias("labels"),
        "score",
    )


def repeated_passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining bytes."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _count(F.col("spans")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_texts(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(F.col("item_ids")).alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    digest_columns = {
        "text_sha256": F.sha2(remove_whitespace(text_or_empty("text")), 256)
    }
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir), carry=digest_columns
    ).drop("row_key")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return F.zeroifnull(F.crc32(F.col("doc_id").cast("string"))) % _FOLDS == 0


def _count(values: Column) -> Column:
    return F.size(values).cast("long")
