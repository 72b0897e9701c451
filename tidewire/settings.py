"""Defaults of the ingest job: retention windows, tiers and enrichment switches."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Retention:
    """Age windows in days.  Lower bounds are inclusive."""

    hot_days: int = 7
    warm_days: int = 30
    cold_days: int = 365
    analytics_days: int = 365


@dataclass(frozen=True)
class Enrichment:
    """Master switch plus one switch per feature; readability has none of its own."""

    enabled: bool = True
    entities: bool = True
    sentiment: bool = True
    topics: bool = True
    keywords: bool = True
    min_topic_hits: int = 1
    keyword_count: int = 5
    keyword_min_letters: int = 3


@dataclass(frozen=True)
class Settings:
    retention: Retention = field(default_factory=Retention)
    enrichment: Enrichment = field(default_factory=Enrichment)
    check_uuid: bool = True
    validate: bool = True
    fill_ids: bool = False
    normalize_categories: bool = False


DEFAULT = Settings()

# The nine known article categories, in the order the article model lists them.
KNOWN_CATEGORIES = (
    "politics", "sports", "technology", "business", "entertainment",
    "health", "science", "general", "other",
)

# Vowels whose runs count as syllables in the reading-ease score.
VOWELS = "aeiouyàâäáéèêëíîïóôöúùûü"
