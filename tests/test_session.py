"""Tests for SparkSession setup."""

from highstreet.session import get_session


def test_get_session_warns_about_skew_when_aqe_is_disabled(spark, configure, caplog):
    assert get_session() is spark
    assert "hot key" not in caplog.text
    configure("spark.sql.adaptive.enabled", "false")
    get_session()
    assert "spark.sql.adaptive.enabled is off" in caplog.text
