"""Remove runs of lines that already stand in an earlier document or place.

A window is the shortest stretch of lines that holds ``min_words`` words, taken
forwards and backwards from every line. The line with the smallest hash in a window is
its fingerprint, so two places that share the window share the fingerprint. Windows are
looked up by the hash of all their lines, which leads to a true earlier copy even if the
fingerprint alone also stands in unrelated texts. From the joined positions each match is
extended line by line in both directions, and the runs found are deleted where they come
later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringtide.llm.common import stored

DOCUMENT = ["doc_id", "text_hash"]
CUTS = "cuts found by line_dedup"  # a column name that no input has


def _lines(documents: DataFrame) -> DataFrame:
    """The lines that are not blank: their hash, and as ``line`` their place among them, number and words before and through."""
    lines = (
        documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", F.trim(F.regexp_replace("line", r"\s+", " ")))
        .where(F.col("line") != "")
        .select(*DOCUMENT, "line_no", F.xxhash64("line").alias("hash"), F.size(F.split("line", " ")).cast("long").alias("n_words"))
        .dropDuplicates([*DOCUMENT, "line_no"])
    )
    in_order = Window.partitionBy(*DOCUMENT).orderBy("line_no")
    return lines.select(
        *DOCUMENT, "hash",
        F.struct(
            F.row_number().over(in_order).alias("place"), "line_no",
            (F.sum("n_words").over(in_order) - F.col("n_words")).alias("before"), F.sum("n_words").over(in_order).alias("through"),
        ).alias("line"),
    )


def _fingerprints(lines: DataFrame, min_words: int) -> DataFrame:
    """Per window, the ``hash`` of its lines and the ``place`` of its fingerprint."""
    document = Window.partitionBy(*DOCUMENT)

    def window(frame: WindowSpec) -> Column:
        return F.struct(
            F.xxhash64(F.collect_list("hash").over(frame)).alias("hash"),
            F.min(F.struct("hash", "line.place")).over(frame)["place"].alias("place"),
            (F.max("through").over(frame) - F.min("before").over(frame)).alias("n_words"),
        )

    forwards = window(document.orderBy("before").rangeBetween(0, min_words - 1))
    backwards = window(document.orderBy("through").rangeBetween(1 - min_words, 0))
    return (
        lines.select("*", F.col("line.before").alias("before"), F.col("line.through").alias("through"))
        .select(*DOCUMENT, F.array(forwards, backwards).alias("both"))
        .select(*DOCUMENT, F.inline(F.array_distinct("both")))
        .where(F.col("n_words") >= min_words)
        .select(*DOCUMENT, "hash", "place")
    )


def _extended(lines: DataFrame, matches: DataFrame, min_words: int) -> DataFrame:
    """The runs of equal lines through ``matches``, as their ``first`` and ``last`` line.

    A match is a document, the document ``of`` the earlier copy, and the ``shift`` from
    its lines to the copy's, so all matches along one run are compared once.
    """
    candidates = lines.alias("l").join(
        matches.alias("m"), F.expr("l.doc_id <=> m.doc_id AND l.text_hash = m.text_hash")
    ).select("l.*", "of", "shift", (F.col("line.place") + F.col("shift")).alias("there"))
    copies = lines.select(F.struct(*DOCUMENT).alias("copy"), F.col("line.place").alias("copy_place"), F.col("hash").alias("copy_hash"))
    equal = candidates.join(copies, F.expr("of <=> copy AND there = copy_place AND hash = copy_hash"))
    match = [*DOCUMENT, "of", "shift"]
    run = F.col("line.place") - F.row_number().over(Window.partitionBy(*match).orderBy("line.place"))
    runs = equal.withColumn("run", run).groupBy(*match, "run").agg(F.min("line").alias("first"), F.max("line").alias("last"))
    return runs.where(F.col("last.through") - F.col("first.before") >= min_words).select(*DOCUMENT, "first", "last").distinct()


def repeated_runs(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """The runs of lines to delete: ``doc_id``, ``text_hash``, ``first_line``, ``last_line``, ``n_words``.

    Lines are numbered from 0. Documents come in the order of ``doc_id``, those
    without one last; the first place of a run is never deleted.
    """
    lines = stored(_lines(documents), "lines")
    prints = stored(_fingerprints(lines, min_words), "fingerprints")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT, "place")
    first_places = stored(
        prints.groupBy("hash").agg(F.min(place).alias("source"), F.max(place).alias("latest")).where("source < latest").select("hash", "source"),
        "first-places",
    )
    matches = prints.join(first_places, "hash").where(F.col("source") < place).select(
        *DOCUMENT, F.struct("source.doc_id", "source.text_hash").alias("of"), (F.col("source.place") - F.col("place")).alias("shift")
    )
    repeated = _extended(lines, stored(matches.distinct(), "matches"), min_words)
    # Runs that overlap or touch form one run.
    in_order = Window.partitionBy(*DOCUMENT).orderBy("first.place", "last.place")
    reached = F.max("last.place").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeated.withColumn("starts", F.coalesce(F.col("first.place") > reached + 1, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("starts").over(in_order))
        .groupBy(*DOCUMENT, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select(
            *DOCUMENT, F.col("first.line_no").alias("first_line"), F.col("last.line_no").alias("last_line"),
            (F.col("last.through") - F.col("first.before")).alias("n_words"),
        )
    )


def drop_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` with repeated runs of lines cut from ``text``, plus ``lines_removed``.

    All columns are kept; one named ``lines_removed`` is replaced. Rows with a
    null ``text`` stay as they are. Rows that are equal in
    ``doc_id`` and ``text`` count as one document and get the same result. A
    text that repeats earlier lines throughout becomes empty.
    """
    runs = repeated_runs(documents, min_words)
    cuts = runs.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("first_line", "last_line")).alias("cuts"))
    cuts = cuts.select(F.struct("doc_id", "text_hash", "cuts").alias(CUTS))
    found = F.col(f"{CUTS}.cuts")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.exists(found, lambda c: i.between(c["first_line"], c["last_line"])))
    removed = F.aggregate(found, F.lit(0), lambda n, c: n + c["last_line"] - c["first_line"] + 1)
    same = F.col("doc_id").eqNullSafe(F.col(f"{CUTS}.doc_id")) & (F.xxhash64("text") == F.col(f"{CUTS}.text_hash"))
    text = F.when(F.col(CUTS).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return documents.drop("lines_removed").join(cuts, same, "left").select(
        *[text if c == "text" else F.col(f"`{c}`") for c in documents.columns if c != "lines_removed"],
        F.coalesce(removed, F.lit(0)).alias("lines_removed"),
    )
