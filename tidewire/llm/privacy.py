"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Masking those
is not always enough: a word that stands in the texts with one person's address, and seldom
elsewhere, still tells who is meant. Counts over the whole corpus say how much of an entity's
information content a word reveals; words above a threshold are generalised wherever they
stand, and those that reveal almost everything are removed.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.storage import stored

#: By rank: patterns without needless backtracking, and a text that every match contains.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", ""),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
_WORD = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]++"
_NO_WORD = r"[\x00-\x40\x5B-\x60\x7B-\x7F]++"
GENERALISE, REMOVE = 0.8, 0.95
_SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def matches(text: Column, pattern: str, contains: str = "", wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Arrays of (start, end, value) of a pattern's matches whose value is wanted; code points, end exclusive.

    The texts between the matches give the places: Spark's functions return only what matched.
    """
    nothing = F.array().cast("array<string>")
    found = F.when(text.contains(contains), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(nothing)
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    between = F.split(text, pattern, -1)

    def add(done: Column, one: Column) -> Column:
        start = done["at"] + F.length(one["gap"])
        end = start + F.length(one["value"])
        more = F.concat(done["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), one["value"].alias("value"))))
        return F.struct(end.alias("at"), F.when(wanted(one["value"]), more).otherwise(done["spans"]).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, gap: F.struct(m.alias("value"), gap.alias("gap")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add,
                                                 lambda done: done["spans"])).otherwise(empty)


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255),
        "card": F.length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _of_kind(text: Column, rank: int, kind: str) -> Column:
    found = F.filter(matches(text, *PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
                                                 F.lit(kind).alias("kind"), m["value"].alias("value")))


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, `key` (of id and text) and `base` for every document: spans by start, then kind."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key"))
    kinds = [_of_kind(F.col("text"), rank, kind) for rank, kind in enumerate(PATTERNS)]
    return docs.withColumn("base", F.array_sort(F.concat(*kinds)))


def _entities(found: DataFrame) -> DataFrame:
    """key, entity and context for each entity of each document; context names the text without its personal data."""
    span, text = F.col("span"), F.col("text")
    spans = F.array_sort(F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def add(done: Column, s: Column) -> Column:
        gap = text.substr(done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.xxhash64(done["hash"], gap).alias("hash"))

    around = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("hash")), add,
                         lambda done: F.xxhash64(done["hash"], text.substr(done["at"] + 1, F.length(text))))
    value = F.when(span["kind"].isin("card", "phone"), F.regexp_replace(span["value"], "[^0-9]", "")).otherwise(F.lower(span["value"]))
    return (found.filter(F.size("base") > 0).select("key", around.alias("context"), F.explode("base").alias("span"))
            .select("key", F.concat_ws(":", span["kind"], value).alias("entity"), "context")
            .groupBy("key", "entity").agg(F.min("context").alias("context")))


def _word(value: Column) -> Column:
    return F.xxhash64(F.lower(value))


def _words(text: Column) -> Column:
    """The different words of a text outside e-mail addresses."""
    pattern, contains = PATTERNS["email"]
    text = F.when(text.contains(contains), F.regexp_replace(text, pattern, " ")).otherwise(text)
    return F.array_distinct(F.transform(F.filter(F.split(text, _NO_WORD), lambda w: w != ""), _word))


def disclosures(docs: DataFrame, found: DataFrame, entities: DataFrame) -> DataFrame:
    """entity, word and `share` (0 to 1): how much of an entity's information content a word in the same documents reveals.

    With documents as events, this is the pointwise mutual information of word and entity
    over the information content of the entity. Every word that occurs only once would reveal all
    of what is in its document, so word and entity must meet in two documents that differ in more
    than their personal data: copies of a document prove nothing.
    """
    repeats = F.min("context") < F.max("context")
    known = stored(entities.groupBy("entity").agg(F.count("*").alias("with_entity"), repeats.alias("repeats")).filter("repeats").drop("repeats"))
    inside = entities.join(known, "entity", "left_semi").groupBy("key").agg(F.collect_list(F.struct("entity", "context")).alias("inside"))
    texts = found.filter(F.size("base") > 0).select("key", "text").join(inside, "key").dropDuplicates(["key"])
    together = (texts.select("inside", F.explode(_words(F.col("text"))).alias("word")).select("word", F.explode("inside").alias("one"))
                .select("word", "one.*").groupBy("entity", "word").agg(F.count("*").alias("together"), repeats.alias("repeats"))
                .filter("repeats").drop("repeats"))
    together = stored(together)
    # Written tables have known sizes, so Spark broadcasts the words only if they are few.
    wanted = stored(together.select("word").distinct())
    seen = (docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("with_word"))
            .join(wanted, "word", "left_semi"))
    total = docs.agg(F.count("*").alias("total"))
    content = F.log(F.col("total") / F.col("with_entity"))
    return (together.join(seen, "word").join(known, "entity").join(F.broadcast(total))  # one row
            .withColumn("share", F.when(content > 0, F.log(F.col("together") * F.col("total") / F.col("with_word") / F.col("with_entity")) / content)
                        .otherwise(0.0))
            .select("entity", "word", F.least("share", F.lit(1.0)).alias("share")))


def _telling(docs: DataFrame, shares: DataFrame) -> DataFrame:
    """key and `words`, the spans of all words of (word, share), for each document (key, text) that has some."""
    own = (docs.select("key", F.explode(_words(F.col("text"))).alias("word")).join(shares, "word")
           .groupBy("key").agg(F.map_from_entries(F.collect_set(F.struct("word", "share"))).alias("shares")))
    places = matches(F.col("text"), _WORD, wanted=lambda value: F.map_contains_key("shares", _word(value)))

    def span(m: Column) -> Column:
        kind = F.when(F.element_at("shares", _word(m["value"])) >= REMOVE, "cut").otherwise("term")
        return F.struct(m["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), m["end"].alias("end"), kind.alias("kind"),
                        F.lower(m["value"]).alias("value")).cast(_SPAN)

    return (docs.join(own, "key").dropDuplicates(["key"]).select("key", F.transform(places, span).alias("words")))


def protected_spans(docs: DataFrame) -> DataFrame:
    """doc_id, key, `base` and `spans` for every document (doc_id, text; null text: empty).

    `base` has the personal data by the patterns. `spans` has it too, and besides all words, in any document,
    that give some away: kind `term` for those to be generalised, `cut` for those to be removed.
    """
    found = stored(personal_data(docs).withColumn("text", F.when(F.size("base") > 0, F.col("text"))))
    shares = disclosures(docs.select("text"), found, stored(_entities(found))).filter(F.col("share") >= GENERALISE)
    shares = stored(shares.groupBy("word").agg(F.max("share").alias("share")))
    text = F.coalesce("text", F.lit(""))
    words = _telling(docs.select(F.xxhash64("doc_id", text).alias("key"), text.alias("text")), shares)
    apart = F.filter("words", lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    return (found.drop("text").join(words, "key", "left")
            .select("doc_id", "key", "base", F.array_sort(F.concat("base", F.coalesce(apart, F.array().cast(f"array<{_SPAN}>")))).alias("spans")))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitised(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """docs with personal data replaced by its kind in brackets, telling words by [term] or nothing.

    `spans` comes from protected_spans(). Of overlapping spans the first one counts. Null texts become empty.
    """
    text = F.coalesce("text", F.lit(""))

    def add(done: Column, s: Column) -> Column:
        put = F.when(s["kind"] == "cut", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        more = F.concat(done["out"], F.col("_text").substr(done["at"] + 1, s["start"] - done["at"]), put)
        late = s["start"] >= done["at"]
        return F.struct(F.when(late, s["end"]).otherwise(done["at"]).alias("at"), F.when(late, more).otherwise(done["out"]).alias("out"))

    clean = F.aggregate("_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                        lambda done: F.concat(done["out"], F.col("_text").substr(done["at"] + 1, F.length("_text"))))
    own = spans.select(F.col("key").alias("_key"), F.col("spans").alias("_spans")).filter(F.size("_spans") > 0).dropDuplicates(["_key"])
    return (docs.withColumn("_text", text).withColumn("_key", F.xxhash64("doc_id", "_text")).join(own, "_key", "left")
            .withColumn("text", F.when(F.col("_spans").isNull(), F.col("_text")).otherwise(clean)).select(*docs.columns))
