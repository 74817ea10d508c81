"""Taking personal data out of texts, and the words that give it away.

Email addresses, IP addresses, card and phone numbers are found by pattern.  Other words
may still tell whom a text is about.  How much a word reveals of such an entity is estimated
from the corpus: the information that the word carries about the entity (their pointwise
mutual information) as a share of all there is to know of it.  Words above the disclosure
threshold, and with the entity more often than by chance, are taken out of all texts.  An
entity in few texts is also judged by what it shares with others, like a mail domain.

All of it is column expressions.  No pattern can match across the runs of characters it
reads, and runs are possessive, so long texts do not overflow the stack.  Texts are cut in
blocks where many matches have to be taken out, so that this does not take quadratic time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.functions.plan import compute_once
from stationstats.llm.frames import column
from stationstats.llm.graph import connected_components
from stationstats.operators.joins import broadcast_if_bounded
from stationstats.session import checkpoint_dir

IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# A match begins where its run of characters does, or where the match before it ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?=[0-9])(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A text without this character has no match.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
KINDS = [*PATTERNS, "term"]

DISCLOSURE = 0.9
# What more than this share of all texts has in common, like a large mail domain, tells of nobody.
NOBODY = 0.05
# Chance that any word at all is taken for revealing and is not.
CHANCE = 0.01
# Near copies agree in the first words of one of these orders of all words.
BAND = 6
ORDERS = [0, 0x1E3779B97F4A7C15, 0x3F58476D1CE4E5B9, 0x54D049BB133111EB, 0x66E8FEB86659FD93]
NOT_LETTERS = r"[^\p{L}\p{N}]+"

# Sizes are added up in blocks, and texts cut in others, so that texts with many matches take
# less than quadratic time.
BLOCK = 256
TEXT_BLOCK = 1024
# Revealing terms that are looked up within each text; more are joined with the texts' words.
MAX_LISTED = 10_000


def added(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0), lambda a, x: a + x)


def luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    back = F.reverse(digits)

    def share(total: Column, at: Column) -> Column:
        digit = F.substr(back, at, F.lit(1)).cast("int") * (F.lit(2) - at % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), share) % 10 == 0


def is_real(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "ip": match.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
        "card": luhn(digits),
        "phone": F.length(digits).between(9, 15),
    }.get(kind, F.lit(True))


def with_spans(rows: DataFrame, patterns: dict[str, str | Column]) -> DataFrame:
    """``rows`` with a column per kind: an array of its matches in ``text``, each with
    ``start`` and ``end`` in characters, the number of its kind, and ``value``."""
    none = F.array().cast("array<string>")
    found = {k: F.when(F.contains("text", F.lit(SIGNS[k])), F.regexp_extract_all("text", F.lit(p), F.lit(0))).otherwise(none)
             if k in SIGNS else F.coalesce(F.regexp_extract_all("text", p if isinstance(p, Column) else F.lit(p), F.lit(0)), none)
             for k, p in patterns.items()}
    rows = compute_once(rows, {f"{k}_found": c for k, c in found.items()})
    gaps = {f"{k}_gaps": F.when(F.size(f"{k}_found") > 0, F.transform(F.split("text", p), F.length)) for k, p in patterns.items()}
    rows = compute_once(rows, gaps)
    steps = {f"{k}_steps": F.zip_with(f"{k}_gaps", f"{k}_found", lambda g, m: g + F.coalesce(F.length(m), F.lit(0))) for k in patterns}
    rows = compute_once(rows, steps)

    def blocks(steps: Column) -> Column:
        every = F.sequence(F.lit(0), F.floor(F.size(steps) / BLOCK).cast("int"))
        return F.when(F.size(steps) > 0, F.transform(every, lambda b: added(F.slice(steps, b * BLOCK + 1, F.lit(BLOCK)))))

    rows = compute_once(rows, {f"{k}_blocks": blocks(F.col(f"{k}_steps")) for k in patterns})

    def spans(kind: str) -> Column:
        def span(match: Column, i: Column) -> Column:
            block = F.floor(i / BLOCK).cast("int")
            start = (added(F.slice(f"{kind}_blocks", F.lit(1), block)) + added(F.slice(f"{kind}_steps", block * BLOCK + 1, i % BLOCK))
                     + F.get(f"{kind}_gaps", i))
            return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + F.length(match)).alias("end"),
                            match.alias("value"))

        return F.when(F.size(f"{kind}_found") > 0, F.filter(F.transform(f"{kind}_found", span), lambda s: is_real(kind, s["value"]))
                      ).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>"))

    helpers = [f"{k}_{part}" for k in patterns for part in ("found", "gaps", "steps", "blocks")]
    return compute_once(rows, {k: spans(k) for k in patterns}).drop(*helpers)


def identities(spans: Column) -> Column:
    """What each span tells of someone: the entity itself, marked ``=``, and what it shares
    with few others: mail domain and parts of the name, network, issuer or exchange."""
    def of(span: Column) -> Column:
        value = F.lower(span["value"])
        digits = F.regexp_replace(value, "[^0-9]", "")
        name = F.filter(F.split(F.substring_index(value, "@", 1), "[^a-z]+"), lambda part: part != "")
        return (F.when(span["kind"] == KINDS.index("email"), F.concat(
                    F.array(F.concat(F.lit("="), value), F.concat(F.lit("@"), F.substring_index(value, "@", -1))),
                    F.transform(name, lambda part: F.concat(part, F.lit("@")))))
                .when(span["kind"] == KINDS.index("ip"), F.array(F.concat(F.lit("="), value), F.concat(F.substring_index(value, ".", 3), F.lit("."))))
                .when(span["kind"] == KINDS.index("card"), F.array(F.concat(F.lit("="), digits), F.concat(F.lit("card "), F.left(digits, F.lit(6)))))
                .otherwise(F.array(F.concat(F.lit("=+"), digits), F.concat(F.lit("+"), F.left(digits, F.length(digits) - 4)))))

    return F.array_distinct(F.flatten(F.transform(spans, of)))


def families(texts: DataFrame) -> DataFrame:
    """``id`` and ``family`` of each text: near copies, which share the least of their
    words' hashes in some order, are one family."""
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    texts = compute_once(texts.select("id", "words"), {"hashes": hashes})
    bands = F.array(*(F.xxhash64(F.lit(i), F.slice(F.array_sort(F.transform("hashes", lambda h: h.bitwiseXOR(F.lit(mask)))), 1, BAND))
                      for i, mask in enumerate(ORDERS)))
    banded = texts.select("id", F.explode(bands).alias("band")).checkpoint()
    least = banded.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    roots = connected_components(banded.join(least, "band").select(F.col("id").alias("a"), F.col("least").alias("b")))
    return texts.select("id").join(roots.withColumnRenamed("node", "id"), "id", "left").select("id", F.coalesce("root", "id").alias("family"))


def revealing_terms(rows: DataFrame) -> DataFrame:
    """Each ``term`` that reveals an entity, or a small group of them, beyond the threshold
    and beyond chance.  ``rows`` has ``text`` and ``spans``.

    Texts, entities and words are all counted in distinct texts.  That a word meets an
    entity by chance is judged by the Chernoff bound, over families of near copies and
    corrected for the number of pairs tested.
    """
    rows = rows.withColumn("key", F.xxhash64("text"))
    copies = rows.groupBy("key").agg(F.count("*").alias("copies")).checkpoint()
    total = F.lit(float(copies.count()))

    def worded(some: DataFrame) -> DataFrame:
        return compute_once(with_replaced(some, "bare", F.lit(" ")), {"words": distinct_words("bare")})

    told = (worded(rows.where(F.size("spans") > 0)).select(F.col("key").alias("id"), identities(F.col("spans")).alias("known"), "words")
            .dropDuplicates(["id"]).checkpoint())
    each = told.select("id", F.explode("known").alias("entity"))
    # What one text alone holds is never beyond chance.
    entities = (each.groupBy("entity").agg(F.count("*").alias("known")).where(
        (F.col("known") > 1) & (F.col("entity").startswith("=") | (F.col("known") <= NOBODY * total))).checkpoint())
    if entities.isEmpty():
        return entities.select(F.col("entity").alias("term")).limit(0)
    each = each.join(entities.select("entity"), "entity").select("id", "entity").checkpoint()
    sharing = told.join(broadcast_if_bounded(each.select("id").distinct()), "id", "left_semi")
    one = each.join(families(sharing), "id").groupBy("entity", "family").agg(F.min("id").alias("id")).select("entity", "id", F.lit(1).alias("one"))
    met = each.join(one, ["entity", "id"], "left").groupBy("id").agg(F.collect_list(F.struct("entity", "one")).alias("met"))
    pairs = (told.join(met, "id").select("words", F.explode("met").alias("at")).select("at.*", F.explode("words").alias("term"))
             .groupBy("entity", "term").agg(F.count("*").alias("together"), F.count("one").alias("apart")).checkpoint())
    tested = F.lit(float(pairs.count()))
    # Only texts with copies are brought together; of the others no word leaves its task uncounted.
    copied = broadcast_if_bounded(copies.where("copies > 1").select("key"))
    single = worded(rows.join(copied, "key", "left_anti")).select("words")
    several = worded(rows.join(copied, "key", "left_semi")).select("key", "words").dropDuplicates(["key"]).select("words")
    held = single.union(several).select(F.explode("words").alias("term")).groupBy("term").agg(F.count("*").alias("texts"))
    chance, share = F.col("known") / total, F.col("together") / F.col("texts")
    disclosed = 1 - F.try_divide(F.log(share), F.log(chance))
    surprise = share * F.log(share / chance) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - chance))).otherwise(0.0)
    beyond = F.col("apart") / share * surprise >= F.log(tested / CHANCE)
    return (pairs.where("apart > 1").join(held, "term").join(entities, "entity")
            .where((share > chance) & (disclosed >= DISCLOSURE) & beyond).select("term").distinct())


def distinct_words(text: str) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), NOT_LETTERS), lambda w: w != ""))


def with_replaced(rows: DataFrame, name: str, put: Column | Callable[[Column], Column]) -> DataFrame:
    """``rows`` with a column ``name``: ``text`` with ``put``, or what it gives for a span, in
    place of each of ``spans``.  They are in order; one that begins within another is part of
    it."""
    some = F.size("spans") > 0
    rows = compute_once(rows, {"_blocks": F.when(some, F.regexp_extract_all("text", F.lit(f"(?s).{{1,{TEXT_BLOCK}}}"), F.lit(0))),
                               "_ends": F.when(some, F.transform("spans", lambda s: s["end"]))})
    every = F.sequence(F.lit(0), F.floor(F.size("_ends") / BLOCK).cast("int"))
    rows = compute_once(rows, {"_tops": F.when(some, F.transform(every, lambda b: F.array_max(F.slice("_ends", b * BLOCK + 1, F.lit(BLOCK)))))})

    def characters(start: Column, end: Column) -> Column:
        first, last = F.floor(start / TEXT_BLOCK).cast("int"), F.floor(end / TEXT_BLOCK).cast("int")
        head = F.substr(F.get("_blocks", first), start % TEXT_BLOCK + 1, F.when(first == last, end - start).otherwise(TEXT_BLOCK))
        rest = F.concat(F.array_join(F.slice("_blocks", first + 2, last - first - 1), ""),
                        F.coalesce(F.substr(F.get("_blocks", last), F.lit(1), end % TEXT_BLOCK), F.lit("")))
        return F.concat(head, F.when(first == last, "").otherwise(rest))

    def piece(span: Column, i: Column) -> Column:
        block = F.floor(i / BLOCK).cast("int")
        before = F.greatest(F.lit(0), F.array_max(F.slice("_tops", F.lit(1), block)), F.array_max(F.slice("_ends", block * BLOCK + 1, i % BLOCK)))
        return F.when(span["start"] >= before, F.concat(characters(before, span["start"]), put(span) if callable(put) else put)).otherwise("")

    replaced = F.concat(F.array_join(F.transform("spans", piece), ""), F.substr("text", F.array_max("_tops") + 1))
    return compute_once(rows, {name: F.when(some, replaced).otherwise(F.col("text"))}).drop("_blocks", "_ends", "_tops")


def with_terms(rows: DataFrame, revealing: DataFrame) -> DataFrame:
    """``rows`` with the places of revealing terms added to ``spans``.  A word gives its
    entity away in any text."""
    if revealing.count() <= MAX_LISTED:
        terms = [r["term"] for r in revealing.collect()]
        words = F.filter(distinct_words("text"), lambda w: w.isin(terms))
        rows = compute_once(rows, {"terms": F.when(F.size(words) > 0, F.array_join(F.array_sort(words), "|"))})
    else:
        # Equal texts share one entry.
        key = F.sha2("text", 256)
        held = rows.select(key.alias("key"), F.explode(distinct_words("text")).alias("term")).join(revealing, "term")
        held = held.groupBy("key").agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("terms"))
        rows = rows.withColumn("key", key).join(held, "key", "left").drop("key")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), "terms", F.lit(r")(?![\p{L}\p{N}])"))
    # Terms are looked for in what the other spans leave.
    rows = with_replaced(compute_once(rows, {"pattern": pattern}), "left", lambda s: F.repeat(F.lit(" "), s["end"] - s["start"]))
    rows = with_spans(rows.withColumnsRenamed({"text": "whole", "left": "text"}), {"term": F.col("pattern")})
    return compute_once(rows.drop("text").withColumnRenamed("whole", "text"), {"every": F.array_sort(F.concat("spans", "term"))}
                        ).drop("spans", "terms", "pattern", "term").withColumnRenamed("every", "spans")


def remove_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and ``spans``: where it
    stood in the input, as ``start``, ``kind`` (an index of ``KINDS``), ``end`` and ``value``,
    by start and kind.

    Texts without any stay as they are.  Null and empty texts are empty and have no spans;
    repeated rows get the same; an empty table stays empty.  An input column named
    ``spans`` is replaced.
    """
    checkpoint_dir(docs.sparkSession)
    # Plain columns under numbers: names cannot clash, and no struct is in the way of pruning.
    others = {c: f"in{i}" for i, c in enumerate(docs.columns) if c != text}
    texts = docs.select(*(column(c).alias(n) for c, n in others.items()), F.coalesce(column(text), F.lit("")).alias("text"))
    rows = with_spans(texts, PATTERNS)
    rows = compute_once(rows, {"spans": F.array_sort(F.concat(*PATTERNS))}).drop(*PATTERNS)
    revealing = revealing_terms(rows.select("text", "spans")).checkpoint()
    if not revealing.isEmpty():
        rows = with_terms(rows, revealing)
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))
    rows = with_replaced(rows, "clean", lambda s: F.get(names, s["kind"]))
    kept = [F.col("clean").alias(text) if c == text else F.col(others[c]).alias(c) for c in docs.columns if c != "spans" or c == text]
    return rows.select(*kept, "spans")
