"""Licence detection using ordered signature rules.

A single Aho-Corasick keyword pass over each text selects the candidate rules from
``license_rules.txt``, and only those are evaluated. Overlapping detections are then resolved by
priority and containment. The scan requires no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from importlib.resources import files
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from highstreet.llm.columns import text_or_empty, with_struct_fields
from highstreet.llm.words import CASE_FOLD_TABLE
from highstreet.llm.workers import make_text_udf

_RESULT_SCHEMA = (
    "n_words long, licenses array<string>, score double, detections array<struct<"
    "start: long, end: long, label: string, tier: string, priority: int, suppressed: boolean>>"
)
_MAX_PRIORITY = 100
_GAP_PATTERN = "(?: [^ ]+){0,12}? "


@dataclass(frozen=True)
class LicenseRule:
    """A regex `pattern` over whole, lowercase, single-spaced words. Matches contain `keyword`."""

    label: str
    tier: str
    priority: int
    keyword: str
    pattern: str


class _Match(NamedTuple):
    start: int
    end: int
    rule: LicenseRule


def parse_rules(text: str) -> tuple[LicenseRule, ...]:
    """Parse rules in the format documented in ``license_rules.txt``."""
    rules, tier = [], None
    for line in (line.strip() for line in text.splitlines()):
        if header_match := re.fullmatch(r"\[(\w+) (\d+)]", line):
            tier = header_match[1], int(header_match[2])
        elif tier and (
            rule_match := re.fullmatch(r"([\w.+-]+): +(.*)<([a-z0-9 ]+)>(.*)", line)
        ):
            label, prefix, keyword, suffix = rule_match.groups()
            pattern = f"{prefix}{keyword}{suffix}".replace(" ~ ", _GAP_PATTERN)
            rules.append(LicenseRule(label, *tier, keyword, pattern))
        elif line and not line.startswith("#"):
            raise ValueError(f"Not a licence rule: {line}")
    return tuple(rules)


@cache
def default_rules() -> tuple[LicenseRule, ...]:
    """Load the rules bundled with the library."""
    return parse_rules((files(__package__) / "license_rules.txt").read_text("utf-8"))


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[LicenseRule] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace `n_words`, `detections`, `licenses` and `score` on every row.

    A detection is a rule match from word `start` to word `end` (exclusive). It is `suppressed` if
    it overlaps an accepted detection of higher priority or is contained in any accepted one. For
    equal priority and span, the earlier rule takes precedence. `licenses` holds the sorted distinct
    labels of accepted detections, and `score` is their highest priority divided by 100 (capped at
    1), or 0 if there are none. Texts are never truncated. Null is treated as empty, and duplicate
    rows get the same result.
    """
    active_rules = default_rules() if rules is None else tuple(rules)
    result_type = to_arrow_type(StructType.fromDDL(_RESULT_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_get_scanner(active_rules).scan, texts.to_pylist())), result_type
        )

    text_bytes = text_or_empty(text_column).cast("binary")
    return with_struct_fields(
        documents, make_text_udf(scan_batch, _RESULT_SCHEMA)(text_bytes)
    )


class _Scanner:
    def __init__(self, rules: tuple[LicenseRule, ...]) -> None:
        self._rules = [
            (rule, re.compile(f" (?:{rule.pattern})(?= )")) for rule in rules
        ]
        indices_by_keyword = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            indices_by_keyword[rule.keyword].append(rule_index)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_indices in indices_by_keyword.items():
            self._keywords.add_word(keyword, rule_indices)
        self._keywords.make_automaton()

    def scan(self, text: bytes) -> tuple:
        """Scan one text and return a tuple matching `_RESULT_SCHEMA`."""
        words = text.translate(CASE_FOLD_TABLE).split()
        # Rules are ASCII, so decoding one character per byte (Latin-1) is sufficient.
        matches = self._matches(b" ".join([b"", *words, b""]).decode("latin-1"))
        accepted = _resolve_overlaps(matches)
        detections = [
            (
                start,
                end,
                rule.label,
                rule.tier,
                rule.priority,
                (start, end, rule) not in accepted,
            )
            for start, end, rule in matches
        ]
        labels = sorted({match.rule.label for match in accepted})
        top_priority = max((match.rule.priority for match in accepted), default=0)
        return (
            len(words),
            labels,
            min(top_priority / _MAX_PRIORITY, 1.0),
            sorted(detections),
        )

    def _matches(self, normalized_text: str) -> list[_Match]:
        """Return all matches in rule order, evaluating only rules whose keyword is present."""
        keyword_hits = self._keywords.iter(normalized_text) if self._rules else ()
        matches = []
        for rule_index in sorted(
            {index for _, indices in keyword_hits for index in indices}
        ):
            (rule, pattern), word_index, position = self._rules[rule_index], 0, 0
            for match in pattern.finditer(normalized_text):
                word_index = word_index + normalized_text.count(
                    " ", position, match.start()
                )
                position = match.start()
                matches.append(
                    _Match(word_index, word_index + match[0].count(" "), rule)
                )
        return matches


@lru_cache(maxsize=2)
def _get_scanner(rules: tuple[LicenseRule, ...]) -> _Scanner:
    return _Scanner(rules)


def _resolve_overlaps(matches: list[_Match]) -> set[_Match]:
    """Greedily accept matches by descending priority and length, tracking coverage per word."""
    accepted = set()
    priority_by_word = {}
    max_end_by_word = {}
    for match in sorted(
        matches, key=lambda match: (-match.rule.priority, match.start - match.end)
    ):
        word_indices, priority = range(match.start, match.end), match.rule.priority
        is_contained = max_end_by_word.get(match.start, 0) >= match.end
        if not is_contained and all(
            priority_by_word.get(i, priority) == priority for i in word_indices
        ):
            accepted.add(match)
            for i in word_indices:
                priority_by_word[i], max_end_by_word[i] = priority, max(
                    max_end_by_word.get(i, 0), match.end
                )
    return accepted
