"""Sources and sinks: declared-schema table readers, raw CSV line parsing, JSON documents."""

from countmix.sources.tables import (
    MissingColumnError,
    read_declared,
    read_outcome_codes,
    read_pitch_codes,
    read_pitch_files,
    read_pitches,
    read_players,
)

__all__ = [
    "MissingColumnError",
    "read_declared",
    "read_outcome_codes",
    "read_pitch_codes",
    "read_pitch_files",
    "read_pitches",
    "read_players",
]
