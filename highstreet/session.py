"""SparkSession creation and utilities. Other modules take the session as an argument."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

_SKEW_JOIN_CONFIG_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)


def get_session(
    app_name: str = "highstreet", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resources are left to spark-submit.

    The Spark UI is disabled for a new session unless `settings` enables it. Logs a warning if
    adaptive query execution (AQE) or its skew join optimisation is disabled.
    """
    active_session = SparkSession.getActiveSession()
    defaults = (
        {}
        if active_session
        else {"spark.app.name": app_name, "spark.ui.enabled": "false"}
    )
    spark = SparkSession.builder.config(
        map=defaults | dict(settings or {})
    ).getOrCreate()
    for key in _SKEW_JOIN_CONFIG_KEYS:
        if spark.conf.get(key).lower() != "true":
            logger.warning(
                "%s is off, so one task will join all rows of a hot key.", key
            )
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in a thread pool, so concurrent Spark jobs can use idle cores."""
    with ThreadPoolExecutor() as pool:
        # Wrap once per item so each thread gets its own copy of the caller's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
