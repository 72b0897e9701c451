"""Article text and the regular-expression counts used by enrichment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewire.settings import VOWELS

LETTER_RUN = r"\p{L}+"
SENTENCE_RUN = r"[.!?]+"
VOWEL_RUN = f"[{VOWELS}]+"
# A capitalised word followed by one to three more, each after a single space.
ENTITY = r"\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+){1,3}"


def article_text(title: Column | str = "title", description: Column | str = "description") -> Column:
    """Title, a newline, then description; a null part is left out."""
    return F.concat_ws("\n", F.col(title) if isinstance(title, str) else title,
                       F.col(description) if isinstance(description, str) else description)


def letter_runs(text: Column) -> Column:
    """Tokens: maximal runs of Unicode letters in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(LETTER_RUN), 0)


def entity_matches(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ENTITY), 0)


def regex_count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def vowel_runs(text: Column) -> Column:
    return regex_count(F.lower(text), VOWEL_RUN)
