"""Keyword-based tagging of text with mood labels ("vibes")."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from highstreet.functions.lists import evaluate_once

Taxonomy = Mapping[str, Sequence[str]]

# Default vibe labels and their keywords, in output order.
VIBES: Taxonomy = {
    "adventure": (
        "thrilling",
        "daring",
        "unpredictable",
        "memorable",
        "transformative",
        "adventure",
    ),
    "peaceful": ("tranquil", "serene", "placid", "quiet", "calming"),
    "mindful": ("attentive", "conscious", "present", "thoughtful", "intentional"),
    "playful": ("fun", "silly", "goofy", "cheeky", "happy"),
    "chill": ("relaxed", "easygoing", "cool", "mellow", "chill"),
    "romantic": ("lovely", "sweet", "passionate", "tender", "romantic"),
    "nostalgic": ("sentimental", "yearning", "old time", "dreamy", "nostalgic"),
}
NO_VIBE = "undefined"


def mentioned_vibes(text: Column | str, taxonomy: Taxonomy = VIBES) -> Column:
    """Return the labels with a keyword in the text, using case-insensitive substring matching."""

    def match_labels(lower_text: Column) -> Column:
        matches = (
            F.when(
                reduce(or_, (lower_text.contains(kw.lower()) for kw in keywords)), label
            )
            for label, keywords in taxonomy.items()
            if keywords
        )
        return F.array_compact(F.array(*matches))

    return evaluate_once(F.lower(text), match_labels)


def vibe_keywords(text: Column | str, taxonomy: Taxonomy = VIBES) -> Column:
    """Return the vibes mentioned in the text, or ``["undefined"]`` if there are none."""
    return evaluate_once(
        mentioned_vibes(text, taxonomy),
        lambda vibes: F.when(F.size(vibes) > 0, vibes).otherwise(F.lit([NO_VIBE])),
    )
