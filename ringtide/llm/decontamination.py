"""Find benchmark passages in training documents with a positional index.

The documents' words are stored by position. Each benchmark item is then looked
up from its rarest terms: the postings of such a term, shifted by the term's
place in the item, say where the item would have to begin, and the other terms
are compared at their own offsets. A phrase of ``window`` words that agrees word
for word is an exact match. A proximity match is an item of which most rare terms,
taken from all along it, stand about where they would in a copy, or whose rarest
terms of all stand close together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringtide.llm.common import broadcast_if_small, stored

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case: runs of digits, a-z and non-ASCII characters.

    Only A-Z may change case, so the UTF-8 bytes are lower-cased as Latin-1
    characters. This maps different words to different words, and it never
    changes where a word ends.
    """
    as_bytes = F.decode(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), "ISO-8859-1")
    return F.array_remove(F.split(F.lower(as_bytes), WORD_BREAK), "")


def _index_terms(store: DataFrame, items: DataFrame, window: int, near_terms: int) -> DataFrame:
    """The terms to look up: per item, the rarest term of each window and the rarest of all.

    Returns ``term``, ``item``, ``place`` (in the item), the item's words ``before``
    and ``after`` it, ``in_window`` (it is the rarest of a window), ``in_rarest`` (it
    is one of the item's ``near_terms`` rarest), ``n_rarest``, ``in_part`` (it
    is one of the ``near_terms`` rarest of its part, where parts are ``window`` words
    long) and ``n_in_parts`` (how many different terms are).
    """
    phrase = F.arrays_zip(
        F.col("phrase").alias("term"),
        F.slice("phrase", 2, F.size("phrase")).alias("after"),
        F.concat(F.array(F.lit(None).cast("string")), "phrase").alias("before"),
    )
    terms = items.select("item", F.size("phrase").alias("n"), F.posexplode(phrase).alias("place", "at")).select(
        "item", "n", "place", "at.*"
    ).where("term IS NOT NULL")
    wanted = broadcast_if_small(stored(terms.select("term").distinct(), "item-terms"))
    counts = store.select(F.explode("words").alias("term")).join(wanted, "term").groupBy("term").count()
    ranked = terms.join(counts, "term", "left").withColumn(
        "rank", F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "place")
    )
    following = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    whole = Window.partitionBy("item")
    part = Window.partitionBy("item", F.floor(F.col("place") / window)).orderBy("rank")
    starts_window = (F.col("place") == 0) | (F.col("place") <= F.col("n") - window)
    return (
        ranked.withColumn("rarest", F.when(starts_window, F.min("rank").over(following)["place"]))
        .withColumn("in_part", F.row_number().over(part) <= near_terms)
        .withColumn("n_in_parts", F.size(F.collect_set(F.when(F.col("in_part"), F.col("term"))).over(whole)))
        .withColumn("window_places", F.collect_set("rarest").over(whole))
        .withColumn("rarest_terms", F.slice(F.array_sort(F.collect_set(F.struct("rank.count", "term")).over(whole)), 1, near_terms))
        .select(
            "term", "item", "place", "before", "after",
            F.array_contains("window_places", F.col("place")).alias("in_window"),
            F.array_contains("rarest_terms.term", F.col("term")).alias("in_rarest"),
            F.size("rarest_terms").alias("n_rarest"), "in_part", "n_in_parts",
        )
        .where("in_window OR in_rarest OR in_part")
    )


def _phrases(store: DataFrame, items: DataFrame, postings: DataFrame, window: int) -> DataFrame:
    """Exact phrases: ``row``, ``item``, ``starts`` (word positions) and ``length``."""
    begins = broadcast_if_small(
        stored(
            postings.where("beside").select("row", "item", (F.col("position") - F.col("place")).alias("begin")).distinct(),
            "begins",
        )
    )
    starts = F.transform(
        F.filter(
            F.sequence(F.lit(0), F.size("phrase") - F.col("length")),
            lambda i: (F.col("begin") + i >= 0)
            & (
                F.slice("words", F.greatest(F.col("begin") + i, F.lit(0)) + 1, F.col("length"))
                == F.slice("phrase", i + 1, F.col("length"))
            ),
        ),
        lambda i: F.col("begin") + i,
    )
    return (
        store.select("row", "words")
        .join(begins, "row")
        .join(items.select("item", "phrase", F.least(F.lit(window), F.size("phrase")).alias("length")), "item")
        .select("row", "item", "length", starts.alias("starts"))
        .where(F.size("starts") > 0)
    )


def find_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, near_terms: int = 3, near_words: int = 20, phrases_only: bool = False
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Search every document for every item.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored. Returns three DataFrames:

    * documents: ``row`` (a number of the input row), ``doc_id``, ``n_words``;
    * exact phrases: ``row``, ``item_ids`` (of the items that share this text),
      ``starts`` (word positions) and ``length`` (in words);
    * proximity matches: ``row`` and ``item_ids`` of the items of which over half of
      the rare terms (the ``near_terms`` rarest of each ``window`` words) stand as far
      apart as in the item, give or take ``near_words`` words, or whose ``near_terms`` rarest terms stand within
      ``near_words`` words.

    With ``phrases_only`` there are no proximity matches, and their terms are not looked up.

    An item shorter than ``window`` words is one phrase. Null or empty texts have
    no words, so they match nothing. Items without an id are searched for but
    add no id. Repeated rows are searched one by one.
    """
    store = stored(
        documents.select("doc_id", words(F.col("text")).alias("words")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").alias("n_words"), "words"
        ),
        "positions",
    )
    items = stored(
        benchmark.select("item_id", words(F.col("text")).alias("phrase"))
        .where(F.size("phrase") > 0)
        .groupBy("phrase")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("item", F.xxhash64("phrase")),
        "items",
    )
    terms = _index_terms(store, items, window, near_terms)
    if phrases_only:
        terms = terms.where("in_window").withColumns({flag: F.lit(False) for flag in ("in_rarest", "in_part")})
    terms = broadcast_if_small(stored(terms, "terms"))
    in_context = F.arrays_zip(
        F.col("words").alias("term"),
        F.slice("words", 2, F.size("words")).alias("next_word"),
        F.concat(F.array(F.lit(None).cast("string")), "words").alias("last_word"),
    )
    # In a phrase of two words or more, a term has a neighbour that belongs to the phrase.
    beside = F.coalesce(F.col("next_word") == F.col("after"), F.lit(False)) | F.coalesce(
        F.col("last_word") == F.col("before"), F.lit(False)
    ) | (F.col("before").isNull() & F.col("after").isNull())
    postings = stored(
        store.select("row", F.posexplode(in_context).alias("position", "at"))
        .select("row", "position", "at.*")
        .join(terms, "term")
        .withColumn("beside", F.col("in_window") & beside)
        .where("beside OR in_rarest OR in_part")
        .select("row", "item", "term", "position", "place", "beside", "in_rarest", "n_rarest", "in_part", "n_in_parts"),
        "postings",
    )
    ids = items.select("item", "item_ids")
    phrases = _phrases(store, items, postings, window).join(ids, "item").select("row", "item_ids", "starts", "length")
    passage = Window.partitionBy("row", "item")

    def together(term: Column, place: Column) -> Column:
        """How many different terms stand within ``near_words`` from here, by ``place``."""
        return F.size(F.collect_set(term).over(passage.orderBy(place).rangeBetween(0, near_words - 1)))

    rarest, in_part = (F.when(F.col(flag), F.col("term")) for flag in ("in_rarest", "in_part"))
    near = (
        postings.where("in_rarest OR in_part")
        .withColumn("n_rarest_found", F.size(F.collect_set(rarest).over(passage)))
        .withColumn("n_found", F.size(F.collect_set(in_part).over(passage)))
        .where("2 * n_found > n_in_parts OR n_rarest_found = n_rarest")
        .withColumn("close", together(rarest, F.col("position")))
        .withColumn("in_place", together(in_part, F.col("position") - F.col("place")))
        .where("2 * in_place > n_in_parts OR close = n_rarest")
        .select("row", "item")
        .distinct()
        .join(ids, "item")
        .select("row", "item_ids")
    )
    return store.select("row", "doc_id", "n_words"), phrases, near


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, phrases_only: bool = False) -> DataFrame:
    """Per document, how much of it stands in the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a shared phrase),
    ``item_ids`` (sorted as strings), ``near_ids`` (items with a proximity
    match, sorted alike; none with ``phrases_only``) and ``contaminated``, one row per
    input row.
    """
    rows, phrases, near = find_passages(documents, benchmark, window, phrases_only=phrases_only)
    found = stored(phrases, "phrases")
    hits = (
        found.select("row", "length", F.explode("starts").alias("start"))
        .select("row", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("position"))
        .groupBy("row")
        .agg(F.count_distinct("position").alias("n_hit"))
    )

    def sorted_ids(matches: DataFrame, name: str) -> DataFrame:
        one_by_one = matches.select("row", F.explode(F.col("item_ids").cast("array<string>")).alias("id"))
        return one_by_one.groupBy("row").agg(F.array_sort(F.collect_set("id")).alias(name))

    none = F.array().cast("array<string>")
    return (
        rows.join(hits, "row", "left")
        .join(sorted_ids(found, "item_ids"), "row", "left")
        .join(sorted_ids(near, "near_ids"), "row", "left")
        .select(
            "doc_id",
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("item_ids", none).alias("item_ids"),
            F.coalesce("near_ids", none).alias("near_ids"),
            F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
        )
    )
