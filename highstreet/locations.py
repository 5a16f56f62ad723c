"""Input and output path configuration for a deployment."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from highstreet.sources import files, schemas


@dataclass(frozen=True)
class Locations:
    """JSON Lines input paths by entity, and the root directory for all outputs.

    `sentiment_words` is an optional path to a Parquet lexicon that replaces the English scorer.
    """

    inputs: Mapping[str, str]
    output_root: str
    sentiment_words: str | None = None

    def __post_init__(self) -> None:
        unknown = sorted(self.inputs.keys() - schemas.SCHEMA_BY_ENTITY.keys())
        if unknown:
            raise ValueError(
                f"Unknown inputs {unknown}; the entities are {[*schemas.SCHEMA_BY_ENTITY]}."
            )

    @classmethod
    def from_file(cls, path: str | Path) -> Locations:
        """Read a TOML file whose keys are the fields of this class."""
        try:
            return cls(**tomllib.loads(Path(path).read_text("utf-8")))
        except (OSError, TypeError, tomllib.TOMLDecodeError) as error:
            raise ValueError(f"Cannot use the locations in {path}: {error}") from error

    def source(self, entity: str) -> str:
        """Return the input path for an entity."""
        if entity not in self.inputs:
            raise ValueError(f"No input is configured for: {entity}")
        return self.inputs[entity]

    def output(self, *path_parts: str) -> str:
        """Return a path under the output root."""
        return files.join_path(self.output_root, *path_parts)
