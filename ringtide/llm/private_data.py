"""Find personal data, and the words that give it away.

Addresses, card and phone numbers are found by their form. Removing them is not
enough if another word of the text, such as an owner's name, points to the same
entity throughout the corpus. How much of an entity's information a term discloses is
estimated from corpus co-occurrence: their pointwise mutual information, as a share
of the information the entity carries itself. Co-occurrence is counted twice, close by
and per text. A term above the threshold in either count is a span wherever it stands
in a text that holds the entity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringtide.llm.common import broadcast_if_small, stored

KINDS = ["email", "ip", "card", "phone", "term"]

# The quantifiers are possessive where nothing can follow, so long runs need no stack. An
# e-mail address starts where its run of characters does, or right after the last one.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
WORD = r"[\p{L}\p{N}]++"
REACH = 120  # characters on either side of an entity that count as close by
BLOCK = 8192  # characters of a text that are rewritten at a time; more than REACH
RUN = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str, base: Column | int = 0) -> Column:
    """All matches of a pattern, left to right without overlap: ``start``, ``end`` and ``value``.

    Offsets count code points from ``base``. They follow from the lengths of the
    matches and of the text between them.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(values))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    pairs = F.arrays_zip(between.alias("between"), values.alias("value"))

    def total(lengths: Column, start: Column | int, count: Column | int) -> Column:
        return F.aggregate(F.slice(lengths, F.lit(1) + start, F.lit(0) + count), F.lit(0), lambda so_far, length: so_far + length)

    def placed(known: Column) -> Column:
        """The matches, each at the sum of the lengths before it: those of whole runs, then of its own run."""

        def place(pair: Column, i: Column) -> Column:
            run = F.floor(i / RUN).cast("int")
            end = base + total(known["runs"], 0, run) + total(known["lengths"], run * RUN, i % RUN + 1)
            return F.struct((end - F.length(pair["value"])).cast("int").alias("start"), end.cast("int").alias("end"), pair["value"].alias("value"))

        return F.transform(known["pairs"], place)

    def with_runs(known: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(known["lengths"]), F.lit(RUN))
        runs = F.transform(starts, lambda start: total(known["lengths"], start, RUN))
        return once(F.struct(known["pairs"].alias("pairs"), known["lengths"].alias("lengths"), runs.alias("runs")), placed)

    def with_lengths(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda pair: F.length(pair["between"]) + F.length(pair["value"]))
        return once(F.struct(pairs.alias("pairs"), lengths.alias("lengths")), with_runs)

    found = once(pairs, with_lengths)
    return F.when(text.rlike(pattern), found).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
    "card": lambda value: F.length(digits(value)).between(14, 19) & passes_luhn(digits(value)),
    "phone": lambda value: F.length(digits(value)).between(10, 15),
}


def entities(text: Column) -> Column:
    """The addresses and numbers in a text as ``(start, rank, end, kind, value)``, by start, then rank of the kind."""

    def tagged(kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: VALID[kind](m["value"]))
        return F.transform(
            valid,
            lambda m: F.struct(
                m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"),
                F.lit(kind).alias("kind"), m["value"].alias("value"),
            ),
        )

    return F.array_sort(F.concat(*map(tagged, PATTERNS)))


def _rewritten(text: Column, spans: Column, new: Callable[[Column, Column, Column], Column]) -> Column:
    """The text as an array of blocks, with ``new(span, at, length)`` in place of the spans, which are ordered by start.

    ``at`` is where the span begins that is not replaced yet, in this block, and
    ``length`` what is left of it there. Finding a place in a string takes a walk from its
    start, so long texts are worked on in blocks.
    """

    def rewrite(block: Column, i: Column) -> Column:
        base = i * BLOCK
        inside = F.filter(spans, lambda span: (span["start"] < base + BLOCK) & (span["end"] > base))
        first = F.struct(base.alias("at"), F.lit("").alias("out"))

        def add(so_far: Column, span: Column) -> Column:
            end = F.greatest(F.least(span["end"], base + BLOCK), so_far["at"])
            start = F.greatest(span["start"], so_far["at"])
            between = F.substring(block, so_far["at"] - base + 1, start - so_far["at"])
            return F.struct(end.alias("at"), F.concat(so_far["out"], between, new(span, start, end - start)).alias("out"))

        def finish(done: Column) -> Column:
            return F.concat(done["out"], F.substring(block, done["at"] - base + 1, F.lit(BLOCK)))

        return F.when(F.size(inside) == 0, block).otherwise(F.aggregate(inside, first, add, finish))

    return F.transform(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0)), rewrite)


def _neighbours(blocks: Column, entity: Column, words: int) -> Column:
    """The whole words next to an entity, up to ``words`` and ``REACH`` characters on either side.

    ``blocks`` are those of the text without its entities.
    """

    def part(start: Column, length: Column) -> Column:
        i = F.floor(start / BLOCK).cast("int")
        return F.substring(F.concat(F.get(blocks, i), F.coalesce(F.get(blocks, i + 1), F.lit(""))), start - i * BLOCK + 1, length)

    begin, limit = F.greatest(entity["start"] - REACH, F.lit(0)), entity["end"] + REACH
    before = F.filter(
        once(part(begin, entity["start"] - begin), lambda near: matches(near, WORD, begin)), lambda m: (m["start"] > begin) | (begin == 0)
    )
    near_after = F.coalesce(part(entity["end"], F.lit(REACH)), F.lit(""))
    after = F.filter(once(near_after, lambda near: matches(near, WORD, entity["end"])), lambda m: m["end"] < limit)
    return once(before, lambda before: F.concat(F.slice(before, F.greatest(F.size(before) - words, F.lit(0)) + 1, words), F.slice(after, 1, words)))


def _disclosing(documents: DataFrame, beside: DataFrame, n_words: int, disclosure: float, contexts: int) -> DataFrame:
    """The pairs ``entity``, ``term`` in which the term discloses the entity."""
    pairs = beside.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together"), F.count_distinct("context").alias("contexts"))
    pairs = stored(pairs.where(F.col("contexts") >= contexts), "word-entity-pairs")
    wanted = broadcast_if_small(stored(pairs.select("term").distinct(), "terms-beside-entities"))
    terms = (
        documents.select(F.explode(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")).alias("term"))
        .join(wanted, "term")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n_term"))
    )
    seen = beside.select("entity", "row", "at").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    shared = F.log2(F.col("together") * n_words / (F.col("n_term") * F.col("n_entity")))
    own = F.log2(n_words / F.col("n_entity"))
    return pairs.join(terms, "term").join(seen, "entity").where(shared >= disclosure * own).select("entity", "term")


def _disclosing_in_texts(rows: DataFrame, disclosure: float, contexts: int) -> DataFrame:
    """The pairs ``entity``, ``term`` in which the term discloses the entity, counted per text.

    Texts that largely agree count as one surrounding: they mostly share the smallest
    hash of their word pairs.
    """
    found = F.regexp_extract_all("rest", F.lit(WORD), F.lit(0))
    texts = rows.select("row", F.array_distinct(F.transform("around", lambda e: e["entity"])).alias("entities"), found.alias("words"))
    n_texts = rows.count()
    word_pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.xxhash64(a, b))
    held = stored(
        texts.where("entities IS NOT NULL")
        .select("row", F.array_min(word_pairs).alias("context"), "entities")  # once per text, not per entity
        .select("row", "context", F.explode("entities").alias("entity")),
        "entities-in-texts",
    )
    often = held.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"), F.count_distinct("context").alias("n")).where(F.col("n") >= contexts)
    held = stored(held.join(often.drop("n"), "entity"), "entities-in-several-texts")
    words = texts.select("row", F.explode(F.array_distinct(F.transform("words", F.lower))).alias("term"))
    beside = words.join(held.select("row").distinct(), "row", "left_semi")
    wanted = broadcast_if_small(stored(beside.groupBy("term").count().where(F.col("count") >= contexts).select("term"), "terms-in-texts"))
    terms = stored(words.join(wanted, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n_term")), "term-counts")

    def discloses(together: str) -> Column:
        shared = F.log2(F.col(together) * n_texts / (F.col("n_term") * F.col("n_entity")))
        return (shared > 0) & (shared >= disclosure * F.log2(n_texts / F.col("n_entity")))

    return (
        beside.join(broadcast_if_small(terms), "term")
        .join(held, "row")
        .where(discloses("n_entity"))  # else the term is too common, even if it stood in all of the entity's texts
        .groupBy("entity", "term", "n_entity", "n_term")
        .agg(F.count(F.lit(1)).alias("together"), F.count_distinct("context").alias("contexts"))
        .where((F.col("contexts") >= contexts) & discloses("together"))
        .select("entity", "term")
    )


def find_private_data(documents: DataFrame, disclosure: float = 0.9, contexts: int = 3, words: int = 5) -> DataFrame:
    """``doc_id``, ``spans`` (``start``, ``rank``, ``end``, ``kind``, in order) and the ``redacted`` text of every row.

    ``documents`` needs ``doc_id`` and ``text``. A word of a text that holds an entity
    is a span of kind ``term``, wherever it stands, if it discloses at least the share
    ``disclosure`` of the entity's information, as estimated from all texts. It must
    stand with the entity in at least ``contexts`` different surroundings (copies of a
    text count once), either within ``words`` words and ``REACH`` characters or
    anywhere in the text. Null and empty texts have no spans; repeated rows are
    searched one by one. Offsets count code points, ends are exclusive.
    """
    text = F.col("text")

    def around(e: Column, blocks: Column) -> Column:
        value = F.when(e["kind"] == "email", F.lower(e["value"])).otherwise(F.regexp_replace(e["value"], "[^0-9.]", ""))
        return F.struct(F.concat_ws(":", e["kind"], value).alias("entity"), e["start"].alias("at"), _neighbours(blocks, e, words).alias("words"))

    def searched(found: Column) -> Column:
        """What is kept of a text, given its entities; its own words only if it has any."""
        some = F.size(found) > 0
        blank = _rewritten(text, found, lambda span, at, length: F.repeat(F.lit(" "), length))
        beside = once(
            blank,
            lambda blocks: F.struct(F.transform(found, lambda e: around(e, blocks)).alias("around"), F.array_join(blocks, "").alias("rest")),
        )
        return F.struct(
            F.transform(found, lambda e: e.dropFields("value")).alias("spans"), F.when(some, beside).alias("beside"), F.when(some, text).alias("original")
        )

    # As a generator, the search is done once per row, not once per column that it gives.
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = stored(
        texts.select("doc_id", "text", F.inline(F.array(once(entities(text), searched)))).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.size(F.split("text", " ")).alias("n_words"),
            "spans", "beside.around", F.coalesce("beside.rest", "text").alias("rest"), F.col("original").alias("text"),
        ),
        "entities",
    )
    beside = (
        rows.select("row", F.explode("around").alias("e"))
        .select("row", "e.entity", "e.at", F.xxhash64("e.words.value").alias("context"), F.explode("e.words").alias("w"))
        .select("row", "entity", "at", "context", F.lower("w.value").alias("term"))
    )
    n_words = rows.agg(F.sum("n_words")).first()[0] or 1
    close_by = _disclosing(documents, beside, n_words, disclosure, contexts)
    telling = stored(close_by.union(_disclosing_in_texts(rows, disclosure, contexts)).distinct(), "disclosing-terms")
    told = (
        rows.select("row", F.explode(F.array_distinct(F.transform("around", lambda e: e["entity"]))).alias("entity"))
        .join(telling, "entity")
        .groupBy("row")
        .agg(F.collect_set("term").alias("telling"))
    )
    pieces = F.arrays_zip(F.split("rest", WORD, -1).alias("between"), F.regexp_extract_all("rest", F.lit(WORD), F.lit(0)).alias("word"))
    up_to_here = Window.partitionBy("row").orderBy("place")
    terms = (
        rows.join(told, "row")
        .select("row", "telling", F.posexplode(pieces).alias("place", "piece"))
        .select("row", "telling", "place", "piece.word", (F.length("piece.between") + F.length("piece.word")).alias("length"))
        .withColumn("end", F.sum("length").over(up_to_here).cast("int"))
        .withColumn("start", F.col("end") - F.length("word"))
        .where(F.array_contains("telling", F.lower("word")))
        .groupBy("row")
        .agg(
            F.collect_set(
                F.struct("start", F.lit(KINDS.index("term")).alias("rank"), "end", F.lit("term").alias("kind"))
            ).alias("terms")
        )
    )
    every = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "terms")))
    marked = rows.join(terms, "row", "left").select("doc_id", every.alias("spans"), F.coalesce("text", "rest").alias("text"))
    return marked.select("doc_id", "spans", redact(F.col("text"), F.col("spans")).alias("redacted"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each address or number generalised to its kind, as ``[email]``, and each disclosing term removed.

    ``spans`` are those that ``find_private_data`` returns; where they overlap, the
    part not yet replaced is dropped.
    """

    def label(span: Column, at: Column, length: Column) -> Column:
        return F.when((span["kind"] == "term") | (span["start"] < at), "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))

    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(_rewritten(text, spans, label), ""))
