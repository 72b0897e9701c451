"""Text features of an article: entities, sentiment, topics, keywords, readability.

The text is title, a newline, then description.  Tokens are the maximal runs
of Unicode letters in the lower-cased text, with no Unicode normalisation.

Per-row features are projections.  The sentiment lexicon and the topic
dictionary are joined on the token, so a token costs the same however large
they grow, and Spark broadcasts them while their size allows it.  Keywords need
document frequencies over the whole table, which is one aggregation by token
and one join on token.  Every join back to the articles is on ``key``, which
must identify a row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions import article_text, entity_matches, letter_runs, regex_count, vowel_runs
from tidewire.functions.text import LETTER_RUN, SENTENCE_RUN
from tidewire.settings import DEFAULT, Enrichment

def empty_list() -> Column:
    return F.array().cast("array<string>")


def with_tokens(df: DataFrame, name: str = "_tokens") -> DataFrame:
    return df.withColumn(name, letter_runs(article_text()))


# -- entities -----------------------------------------------------------------

def entities(text: Column) -> Column:
    """Distinct capitalised name phrases, sorted by code point."""
    return F.array_sort(F.array_distinct(entity_matches(text)))


def extract_entities(articles: DataFrame) -> DataFrame:
    return articles.select("id", entities(article_text()).alias("entities"))


# -- readability --------------------------------------------------------------

def readability(text: Column) -> Column:
    """Flesch reading ease; null when the text has no words."""
    lower = F.lower(text)
    words = regex_count(lower, LETTER_RUN)
    sentences = F.greatest(regex_count(lower, SENTENCE_RUN), F.lit(1))
    syllables = vowel_runs(text)
    score = (F.lit(206.835) - F.lit(1.015) * words / sentences
             - F.lit(84.6) * syllables / words)
    return F.when(words > 0, score)


def readability_score(articles: DataFrame) -> DataFrame:
    return articles.select("id", readability(article_text()).alias("readability_score"))


# -- lookups ------------------------------------------------------------------

def _label(score: Column) -> Column:
    return (F.when(score > 0, F.lit("positive")).when(score < 0, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def _token_rows(df: DataFrame, key: Sequence[str], tokens: str = "_tokens") -> DataFrame:
    return df.select(*key, F.explode(tokens).alias("token"))


def score_sentiment(articles: DataFrame, lexicon: DataFrame, key: Sequence[str] = ("id",)) -> DataFrame:
    """Per row: ``score``, the summed lexicon weights of its tokens, and ``sentiment``."""
    key = list(key)
    hits = (_token_rows(with_tokens(articles), key).join(lexicon.select("token", "weight"), "token")
            .groupBy(*key).agg(F.sum("weight").cast("bigint").alias("_s")))
    scored = articles.select(*key).join(hits, key, "left").withColumn(
        "score", F.coalesce("_s", F.lit(0)).cast("bigint"))
    return scored.select(*key, "score", _label(F.col("score")).alias("sentiment"))


def assign_topics(articles: DataFrame, dictionary: DataFrame, min_hits: int = 1,
                  key: Sequence[str] = ("id",)) -> DataFrame:
    """Per row: the sorted topics hit by at least ``min_hits`` token occurrences."""
    key = list(key)
    pairs = dictionary.select("token", "topic").dropDuplicates()
    counted = (_token_rows(with_tokens(articles), key).join(pairs, "token")
               .groupBy(*key, "topic").count().where(F.col("count") >= min_hits)
               .groupBy(*key).agg(F.array_sort(F.collect_list("topic")).alias("_t")))
    out = articles.select(*key).join(counted, key, "left")
    return out.select(*key, F.coalesce("_t", empty_list()).alias("topics"))


# -- keywords -----------------------------------------------------------------

def term_frequencies(articles: DataFrame, key: Sequence[str], min_letters: int = 3) -> DataFrame:
    """(key..., token, tf) for tokens of at least ``min_letters`` letters.

    Exploding happens where the article lives and the count is combined
    map-side, so only distinct (article, token) pairs are shuffled.
    """
    tokens = with_tokens(articles)
    return (_token_rows(tokens, key).where(F.length("token") >= min_letters)
            .groupBy(*key, "token").agg(F.count(F.lit(1)).alias("tf")))


def document_frequencies(tf: DataFrame) -> DataFrame:
    """(token, df): how many documents contain each token."""
    return tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))


def top_keywords(scored: DataFrame, key: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` best tokens per key by rounded score, ties by token, as an ordered list."""
    w = Window.partitionBy(*key).orderBy(F.col("score").desc(), F.col("token").asc())
    ranked = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return ranked.groupBy(*key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "token"))),
                    lambda s: s["token"]).alias("keywords"))


def tfidf_scores(tf: DataFrame, df_table: DataFrame, n_docs) -> DataFrame:
    """tf * ln((N + 1) / (df + 1)) rounded half up to 6 places; a missing df counts as 0."""
    n = F.lit(n_docs).cast("double") if not isinstance(n_docs, Column) else n_docs
    joined = tf.join(df_table.select("token", "df"), "token", "left")
    score = F.col("tf") * F.ln((n + 1) / (F.coalesce(F.col("df"), F.lit(0)) + 1))
    return joined.withColumn("score", F.round(score, 6))


def extract_keywords(articles: DataFrame, key: Sequence[str] = ("id",), k: int = 5,
                     min_letters: int = 3) -> DataFrame:
    """Each article's ``k`` most distinctive tokens by TF-IDF over the same table."""
    key = list(key)
    tf = term_frequencies(articles, key, min_letters)
    n_docs = articles.count()
    best = top_keywords(tfidf_scores(tf, document_frequencies(tf), n_docs), key, k)
    out = articles.select(*key).join(best, key, "left")
    return out.select(*key, F.coalesce("keywords", empty_list()).alias("keywords"))


def keywords_against(articles: DataFrame, df_table: DataFrame, n_docs: int,
                     key: Sequence[str], k: int = 5, min_letters: int = 3) -> DataFrame:
    """Keywords scored against a fixed document-frequency table, as a stream needs."""
    key = list(key)
    tf = term_frequencies(articles, key, min_letters)
    best = top_keywords(tfidf_scores(tf, df_table, n_docs), key, k)
    out = articles.select(*key).join(best, key, "left")
    return out.select(*key, F.coalesce("keywords", empty_list()).alias("keywords"))


def document_frequency_table(latest_articles: DataFrame, min_letters: int = 3) -> DataFrame:
    """(token, df, n_docs) over one row per document."""
    tf = term_frequencies(latest_articles, ["id"], min_letters)
    n_docs = latest_articles.count()
    return document_frequencies(tf).withColumn("n_docs", F.lit(n_docs).cast("bigint"))


# -- all features ---------------------------------------------------------------

def enrich_articles(articles: DataFrame, lexicon: DataFrame, dictionary: DataFrame,
                    switches: Enrichment = DEFAULT.enrichment, key: Sequence[str] = ("id",),
                    document_frequency: tuple[DataFrame, int] | None = None,
                    keep: Sequence[str] = ()) -> DataFrame:
    """The key, the columns ``keep`` and every feature; one switched off gives [] or null.

    Entities and readability are one projection; sentiment, topics and keywords
    are joined back on the key.  With ``document_frequency`` (a fixed (token, df)
    table and its document count) keywords are scored against it instead of
    against ``articles``.
    """
    key, on = list(key), switches.enabled
    base = articles.select(*key, *keep, "title", "description")
    text = article_text()
    out = base.select(
        *key, *keep,
        (entities(text) if on and switches.entities else empty_list()).alias("entities"),
        (readability(text) if on else F.lit(None).cast("double")).alias("readability_score"))
    if on and switches.sentiment:
        out = out.join(score_sentiment(base, lexicon, key).drop("score"), key, "left")
    else:
        out = out.withColumn("sentiment", F.lit(None).cast("string"))
    if on and switches.topics:
        out = out.join(assign_topics(base, dictionary, switches.min_topic_hits, key), key, "left")
    else:
        out = out.withColumn("topics", empty_list())
    if on and switches.keywords:
        count, letters = switches.keyword_count, switches.keyword_min_letters
        words = (extract_keywords(base, key, count, letters) if document_frequency is None else
                 keywords_against(base, *document_frequency, key, count, letters))
        out = out.join(words, key, "left")
    else:
        out = out.withColumn("keywords", empty_list())
    return out.select(*key, *keep, "entities", "sentiment", "topics", "keywords", "readability_score")


class StreamEnrichment:
    """Enrichment of micro-batches against lookups fixed when the stream starts.

    The lookups' files and the document count are settled once, so every batch
    is scored the same way whatever its boundaries.
    """

    def __init__(self, lexicon: DataFrame, dictionary: DataFrame, document_frequency: DataFrame,
                 switches: Enrichment = DEFAULT.enrichment):
        self.switches = switches
        self.lexicon, self.dictionary = lexicon, dictionary
        first = document_frequency.select("n_docs").limit(1).collect()
        self.document_frequency = (document_frequency.select("token", "df"),
                                   int(first[0]["n_docs"]) if first else 0)

    def __call__(self, rows: DataFrame, key: Sequence[str] = ("partition", "offset")) -> DataFrame:
        return enrich_articles(rows, self.lexicon, self.dictionary, self.switches, key,
                               self.document_frequency, keep=["id"])
