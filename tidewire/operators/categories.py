"""Categories learned from articles that have one.

A naive Bayes classifier over the words of title and description. An article's own label and words are
taken out of the counts before it is judged, so a wrong label can't confirm itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions import article_text, letter_runs
from tidewire.settings import KNOWN_CATEGORIES

#: Occurrences that every word is taken to have in every category beforehand.
PRIOR = 0.1


def infer_categories(articles: DataFrame) -> DataFrame:
    """id, known_category and inferred_category for every article (id, title, description, category), whose ids differ.

    known_category is the stored one if it is among the known ones, else null. inferred_category is one that some other article
    has; null if there is none. An article without words gets the most frequent category of the others.
    """
    label = F.lower(F.trim("category"))
    known = articles.select("id", F.when(label.isin(*KNOWN_CATEGORIES), label).alias("known"), article_text().alias("text"))

    def occurrences(rows: DataFrame) -> DataFrame:
        return rows.select("id", "known", F.explode(letter_runs(F.col("text"))).alias("word"))

    # Articles move by id before they are split, so that their many words needn't.
    words = occurrences(known.repartition("id")).groupBy("id", "known", "word").agg(F.count(F.lit(1)).alias("n"))

    def by_category(value: Column) -> list[Column]:
        return [F.coalesce(F.sum(F.when(F.col("known") == c, value)), F.lit(0)).alias(f"n_{c}") for c in KNOWN_CATEGORIES]

    counts = occurrences(known).groupBy("word").agg(*by_category(F.lit(1)))
    totals = counts.agg(F.count(F.lit(1)).alias("vocabulary"), *[F.sum(f"n_{c}").alias(f"total_{c}") for c in KNOWN_CATEGORIES])
    labelled = known.agg(*[F.count_if(F.col("known") == c).alias(f"with_{c}") for c in KNOWN_CATEGORIES])

    def own(c: str, n: Column) -> Column:
        return F.when(F.col("known") == c, n).otherwise(0)

    logs = [F.sum(F.col("n") * F.log(F.col(f"n_{c}") - own(c, F.col("n")) + PRIOR)).alias(f"log_{c}") for c in KNOWN_CATEGORIES]
    sums = words.join(counts, "word").groupBy("id").agg(F.sum("n").alias("size"), *logs)
    judged = known.drop("text").join(sums, "id", "left").crossJoin(F.broadcast(totals.crossJoin(labelled)))  # one row
    size = F.coalesce("size", F.lit(0))

    def score(c: str) -> Column:
        others = F.col(f"with_{c}") - own(c, F.lit(1))
        total = F.coalesce(f"total_{c}", F.lit(0)) - own(c, size) + PRIOR * F.greatest("vocabulary", F.lit(1))
        value = F.log(others) + F.coalesce(f"log_{c}", F.lit(0.0)) - size * F.log(total)
        return F.when(others > 0, F.struct(F.round(value, 6).alias("score"), F.lit(c).alias("category")))

    return judged.select("id", F.col("known").alias("known_category"), F.greatest(*map(score, KNOWN_CATEGORIES))["category"].alias("inferred_category"))
