"""Brute-force reference implementations of the corpus reports, computed from (id, text) rows."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from highstreet.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import sort_nulls_first

SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
LICENSE_PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def secrets(text: str | None) -> tuple:
    """Return the match count for each secret kind, followed by the SHA-256 of the spans."""
    findings = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    counts = Counter(rule_index for _, rule_index, _ in findings)
    spans = ",".join(span for *_, span in sorted(findings))
    return *(counts[rule_index] for rule_index in range(len(SECRET_RULES))), sha256(
        spans
    )


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        words[pos : pos + 3] for pos in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def hamming_components(fingerprints: Iterable[int], distance: int) -> dict[int, int]:
    nodes = set(fingerprints)
    edges = (
        (a, b)
        for a in nodes
        for b in nodes
        if ((a ^ b) % 2**64).bit_count() <= distance
    )
    return components(nodes, edges)


def near_duplicates(documents: Sequence[tuple]) -> list[tuple]:
    """Return (ID, SimHash fingerprint, component ID) for each document."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in documents]
    labels = hamming_components((fp for _, fp in fingerprints), 3)
    members = defaultdict(set)
    for doc_id, fp in fingerprints:
        members[labels[fp]] |= {doc_id} - {None}
    return [
        (i, f"{fp:016x}", min(members[labels[fp]], default=None))
        for i, fp in fingerprints
    ]


def build_archive_records(pages: Sequence[tuple]) -> list[tuple]:
    """Return (ID, payload size, payload digest, record type, referenced ID) for each page."""
    records, response_ids = [], {}
    for page_id, _, html in reversed(sort_nulls_first(pages)):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", response_ids[payload])
            if payload in response_ids
            else ("response", None)
        )
        response_ids.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records.append((page_id, len(payload), digest, *type_and_ref))
    return records


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def encode_text(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def id_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_crc32(ids: Sequence[int]) -> int:
    return zlib.crc32(id_bytes(ids))


def scan_license_phrases(text: str | None) -> tuple:
    """Return the word count, match count, first and last match positions, and matched labels."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )
    phrases = [(label, phrase.split()) for label, phrase in LICENSE_PHRASES.items()]
    matches = [
        (pos, label)
        for pos in range(len(words))
        for label, phrase in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]
    positions = [pos for pos, _ in matches] or [None]
    labels = sorted({label for _, label in matches})
    return len(words), len(matches), positions[0], positions[-1], ",".join(labels)


def find_repeated_spans(
    texts: Sequence[bytes], window: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by windows that occur more than once."""
    starts_by_text = [range(len(text) - window + 1) for text in texts]
    counts = Counter(
        text[pos : pos + window]
        for text, starts in zip(texts, starts_by_text)
        for pos in starts
    )
    spans = []
    for text, starts in zip(texts, starts_by_text):
        coverage_mask = bytearray(len(text))
        for pos in (pos for pos in starts if counts[text[pos : pos + window]] > 1):
            coverage_mask[pos : pos + window] = b"x" * window
        spans.append([match.span() for match in re.finditer(b"x+", coverage_mask)])
    return spans


def summarise_removed_spans(documents: Sequence[tuple], window: int) -> list[tuple]:
    """Return (ID, total bytes, removed bytes, span count, remaining text digest) per document."""
    texts = [(text or "").encode() for _, text, *_ in documents]
    result = []
    for (doc_id, *_), text, spans in zip(
        documents, texts, find_repeated_spans(texts, window)
    ):
        remaining = bytearray(text)
        for start, end in reversed(spans):
            del remaining[start:end]
        result.append(
            (
                doc_id,
                len(text),
                len(text) - len(remaining),
                len(spans),
                sha256(remaining),
            )
        )
    return result
