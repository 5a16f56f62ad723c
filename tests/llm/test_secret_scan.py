"""Tests for secret scanning. All credentials in this file are fake."""

from pyspark.sql import functions as F

from highstreet.llm import queries
from highstreet.llm.secret_scan import SecretRule, read_ledger, scan_secrets
from tests.llm import brute_force
from tests.llm.corpus import sort_nulls_first, make_edge_case_documents
from tests.support.comparing import get_physical_plan, rows

HEX = "0123456789abcdef"
PIN = SecretRule("pin", "pin[0-9]+")
CODE = SecretRule("code", "[A-Z]{3}")


def make_revisions_df(spark, *revisions):
    return spark.createDataFrame(
        list(revisions), "path string, revision int, text string"
    )


def spans(findings_df):
    spans_col = F.transform(
        "findings", lambda f: F.concat_ws(":", f.kind, f.start, f.end)
    )
    return rows(findings_df.withColumn("spans", spans_col), "path", "revision", "spans")


def test_generic_rules_match_brute_force(spark, corpus, without_broadcasts):
    texts = [
        f'😀é PassWord = "{HEX}" and API_KEY:{HEX[:11]} apikey=\'{HEX[:12]}',
        f"token: secret: {HEX[:13]}",
        f"AKIA{'X' * 13} AKIA{'X' * 14} AKIAAKIA{'7' * 16}",
        f"{HEX[:15]} x{HEX}x {HEX.upper()} toKen={'z' * 12} secret\t={'z' * 12}",
        f"{HEX} é " * 20_000,
        "a" * 300_000,
    ]
    documents = [*make_edge_case_documents(), *enumerate(texts, 500)]
    findings_df = queries.secret_findings(spark, corpus(documents))
    assert rows(findings_df.drop("spans")) == sort_nulls_first(
        (doc_id, *brute_force.secrets(text)) for doc_id, text, *_ in documents
    )
    assert "Python" not in get_physical_plan(findings_df)


def test_known_formats_add_spans_in_order(spark, corpus):
    text = f"ghp_{'Z' * 36} token={HEX} https://me:madeup99@example.org"
    result = queries.secret_findings(spark, corpus([(1, text)])).first()
    assert result.spans == "github:0:40,assign:41:63,hex:47:63,url_password:69:84"
    assert result.base_sha256 == brute_force.sha256("assign:41:63,hex:47:63")


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    initial_revisions = [("a", 1, "pin1 ABC"), ("b", 1, "pin1 ABC"), ("a", 2, None)]

    def count_scanned_pairs():
        return (
            read_ledger(spark, ledger_path)
            .agg(F.sum(F.size("rule_versions")))
            .first()[0]
        )

    assert spans(
        scan_secrets(make_revisions_df(spark, *initial_revisions), ledger_path, [PIN])
    ) == [
        ("a", 1, ["pin:0:4"]),
        ("a", 2, []),
        ("b", 1, ["pin:0:4"]),
    ]
    assert count_scanned_pairs() == 2

    updated_df = make_revisions_df(
        spark, *initial_revisions, ("c", 1, "pin1 ABC"), ("c", 2, "XYZ")
    )
    assert spans(scan_secrets(updated_df, ledger_path, [PIN, CODE]))[-2:] == [
        ("c", 1, ["pin:0:4", "code:5:8"]),
        ("c", 2, ["code:0:3"]),
    ]
    assert count_scanned_pairs() == 6

    stricter_rule = SecretRule("pin", "pin[0-9]{4}")
    assert spans(scan_secrets(updated_df, ledger_path, [stricter_rule, CODE]))[0] == (
        "a",
        1,
        ["code:5:8"],
    )
    assert count_scanned_pairs() == 9
