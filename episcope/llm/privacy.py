"""Finding and removing personal data, and the words that give it away.

Patterns find the protected entities: e-mail and IP addresses, card and phone
numbers.  Co-occurrence over the corpus then estimates how much each word
reveals about an entity: the information it gives about the entity (pointwise
mutual information) as a share of all there is (the entity's self-information).
Words that reveal too much are generalised, or removed, wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.llm.common import key_filter, maybe_in, restored, rows_of, saved, table, text_key

#: Patterns by kind, in the order in which spans at one place are listed.  Possessive
#: groups and look-behinds keep them linear on long runs of letters or digits, and
#: free of recursion.  The card pattern takes maximal runs of 12 to 19 digits only.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
TERM = r"(?<![\p{L}\p{M}\p{N}._%+@-])\p{L}[\p{L}\p{M}]+(?!\.?[\p{L}\p{M}\p{N}_%+@-])"


def _located(text: Column, pattern: Column, matches: Column) -> Column:
    """Place and value of each match: the pieces between matches give the offsets."""
    empty = F.expr("cast(array() AS array<struct<start: int, end: int, value: string>>)")
    pairs = F.zip_with(matches, F.split(text, pattern, -1),
                       lambda value, gap: F.struct(value.alias("value"), F.char_length(gap).alias("gap")))
    steps = F.filter(pairs, lambda pair: pair.value.isNotNull())

    def add(state: Column, step: Column) -> Column:
        start = state.at + step.gap
        end = start + F.char_length(step.value)
        span = F.struct(start.alias("start"), end.alias("end"), step.value.alias("value"))
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state.spans)
    return F.when(F.size(matches) > 0, found).otherwise(empty)


def _valid(kind: str, value: Column) -> Column:
    """The check behind a kind's pattern."""
    digits = F.regexp_replace(value, "[^0-9]+", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), "card": F.call_function("luhn_check", digits),
            "phone": F.char_length(digits).between(9, 15)}[kind]


def find_entities(docs: DataFrame) -> DataFrame:
    """``docs`` with ``entities``: array of (start, kind, end, value), by start, then kind.

    ``kind`` is the index in `KINDS`; offsets count code points, ends are
    exclusive.  Null text is empty.
    """
    whole = docs.withColumn("text", F.coalesce("text", F.lit("")))
    hints = {"email": "@", "phone": "+"}
    none = F.expr("cast(array() AS array<string>)")
    matched = whole.withColumns({
        f"_{kind}": F.when(F.contains("text", F.lit(hints[kind])), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        .otherwise(none) if kind in hints else F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        for kind, pattern in PATTERNS.items()})

    def spans(number: int, kind: str, pattern: str) -> Column:
        located = _located(F.col("text"), F.lit(pattern), F.col(f"_{kind}"))
        return F.transform(F.filter(located, lambda span: _valid(kind, span.value)),
                           lambda span: F.struct(span.start.alias("start"), F.lit(number).alias("kind"),
                                                 span.end.alias("end"), span.value.alias("value")))

    every = F.concat(*(spans(i, kind, pattern) for i, (kind, pattern) in enumerate(PATTERNS.items())))
    return matched.withColumn("entities", F.array_sort(every)).drop(*(f"_{kind}" for kind in PATTERNS))


def revealing_terms(docs: DataFrame, threshold: float, min_contexts: int) -> DataFrame:
    """Words that reveal an entity: ``term`` and ``disclosure``, the highest over entities.

    Disclosure is log(P(entity | term) / P(entity)) / -log P(entity): 1 when
    the word stands only in documents with that entity, 0 when it is independent
    of it.  Probabilities count documents.  Word and entity must meet in
    ``min_contexts`` different texts, so copies of one text prove nothing.
    """
    def terms(text: Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))

    holders = find_entities(docs.select("text")).where(F.size("entities") > 0).select(
        text_key(F.lower("text")).alias("key"), terms(F.col("text")).alias("terms"), F.array_distinct(F.transform(
            "entities", lambda entity: F.xxhash64(entity.kind, F.lower(entity.value)))).alias("entities"))
    texts = saved(holders.groupBy("key").agg(F.count("*").alias("copies"), F.any_value("terms").alias("terms"),
                                             F.any_value("entities").alias("entities")), "texts-with-entities")
    held = texts.select("copies", "terms", F.explode("entities").alias("entity"))
    n_entity = saved(held.groupBy("entity").agg(F.count("*").alias("contexts"), F.sum("copies").alias("n_entity"))
                     .where(F.col("contexts") >= min_contexts).drop("contexts"), "entities")
    pairs = (held.where(maybe_in(F.col("entity"), key_filter(n_entity, "entity")))
             .select("copies", "entity", F.explode("terms").alias("term")))
    together = saved(pairs.groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("copies").alias("n_both"))
                     .where(F.col("contexts") >= min_contexts), "words-with-entities")
    frequent = together.select("term").distinct()
    in_docs = (docs.select(F.explode(terms(F.col("text"))).alias("term"))
               .where(maybe_in(F.col("term"), key_filter(frequent, "term")))
               .groupBy("term").agg(F.count("*").alias("n_term")))
    n_docs = docs.select(F.count("*").alias("n_docs"))
    own = -F.log(F.col("n_entity") / F.greatest(F.col("n_docs"), F.col("n_entity") + 1))
    return (together.join(in_docs, "term").join(n_entity, "entity").withColumn("n_docs", n_docs.scalar())
            .groupBy("term").agg(F.max(1 + F.log(F.least(F.lit(1.0), F.col("n_both") / F.col("n_term"))) / own)
                                 .alias("disclosure"))
            .where(F.col("disclosure") >= threshold))


def find_private(docs: DataFrame, generalise_at: float = 0.85, remove_at: float = 0.95,
                 min_contexts: int = 3) -> DataFrame:
    """``docs`` with every span to hide, and the text without them.

    ``spans`` is an array of (start, kind, end, value, replacement) by start,
    then kind; kinds are indices in `KINDS`.  Entities become ``[EMAIL]`` and so
    on.  A word whose disclosure reaches ``generalise_at`` becomes ``[TERM]``;
    from ``remove_at`` on it is removed.  ``clean`` is the resulting text.
    Null text is empty; equal texts get equal spans; other columns stay.
    """
    terms = saved(revealing_terms(docs, generalise_at, min_contexts), "revealing-terms")
    in_text = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    words = (docs.select(text_key().alias("key"), F.explode(in_text).alias("term"))
             .where(maybe_in(F.col("term"), key_filter(terms, "term"))).join(terms, "term").distinct())
    by_text = saved(words.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("terms")), "texts-with-terms")
    # the whole text stands beside its row, so that nothing carries it on unless it is asked for
    known_in = (find_entities(rows_of(docs, "text", text_key().alias("key"), F.col("text").alias("given")))
                .withColumn("row", F.col("row").withField("text", F.lit(None).cast("string"))))
    # only texts that may hold such a word meet the words; all others stay where they are
    may_hold = maybe_in(F.col("key"), key_filter(by_text, "key"))
    others = known_in.where(~may_hold).withColumns({
        "places": F.lit(None).cast("array<struct<start: int, end: int, value: string>>"),
        "terms": F.lit(None).cast(by_text.schema["terms"].dataType)})
    # words that may be revealing are located first, so that the join exchanges their places, not whole texts
    maybe = (known_in.where(may_hold).withColumn("filter", key_filter(terms, "term"))
             .withColumn("maybe", F.filter(in_text, lambda word: maybe_in(word, F.col("filter")))).drop("filter"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{M}\p{N}._%+@-])(?:"), F.array_join("maybe", "|"),
                       F.lit(r")(?!\.?[\p{L}\p{M}\p{N}_%+@-])"))
    located = (maybe.withColumn("matches", F.when(F.size("maybe") > 0, F.regexp_extract_all("text", pattern, F.lit(0))))
               .withColumn("places", _located(F.col("text"), pattern, F.col("matches"))).drop("maybe", "matches"))
    found = located.join(by_text, "key", "left").unionByName(others)
    one_of_them = F.concat(F.lit("(?iu)^(?:"), F.array_join(F.map_keys("terms"), "|"), F.lit(")$"))
    revealing = F.filter("places", lambda term: F.regexp_like(term.value, one_of_them) & ~F.exists(
        "entities", lambda entity: (entity.start < term.end) & (term.start < entity.end)))
    known = F.transform("entities", lambda e: F.struct(
        e.start.alias("start"), e.kind.alias("kind"), e.end.alias("end"), e.value.alias("value"),
        F.concat(F.lit("["), F.upper(F.element_at(F.array(*map(F.lit, KINDS)), e.kind + 1)), F.lit("]"))
        .alias("replacement")))
    hidden = F.transform(revealing, lambda t: F.struct(
        t.start.alias("start"), F.lit(len(PATTERNS)).alias("kind"), t.end.alias("end"), t.value.alias("value"),
        F.when(F.element_at("terms", F.lower(t.value)) >= remove_at, "").otherwise("[TERM]").alias("replacement")))
    spans = F.when(F.col("terms").isNull(), known).otherwise(F.array_sort(F.concat(known, hidden)))
    return restored(found.withColumn("spans", spans), docs, text=F.col("given"), spans=F.col("spans"),
                    clean=_without("text", "spans"))


def _without(text: str, spans: str) -> Column:
    """The text with each span replaced; of overlapping spans the first names both."""
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state.at + 1, F.greatest(F.lit(0), span.start - state.at))
        return F.struct(F.greatest(state.at, span.end).alias("at"),
                        F.concat(state.out, gap, F.when(span.start >= state.at, span.replacement).otherwise(""))
                        .alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(F.aggregate(
        spans, start, step, lambda state: F.concat(state.out, F.substring(text, state.at + 1, F.char_length(text)))))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start, s.end)),
                        ",")


def private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind and the places of all spans."""
    found = find_private(table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [F.size(F.array_remove(F.transform(kinds, lambda k: k == i), False)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts,
                        F.sha2(_listed(F.filter("spans", lambda s: s.kind < len(PATTERNS))), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
