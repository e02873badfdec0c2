"""Quality rules whose cutoffs are certified to reject few good documents.

Each rule measures something that poor texts have more of and fails documents above
a cutoff. Labelled documents are dealt into two halves. One proposes rule sets from
lenient to strict: a rule's cutoff must catch a larger share of the poor documents
than the share of good ones that it costs, times a price that falls from set to set.
The other half certifies them per stratum: a set may be used only if an exact
binomial test shows that it rejects no more good documents than allowed. The sets of
a stratum are tested in a fixed order up to the first failure, which needs no
correction; the error probability is divided among the strata (Bonferroni).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringtide.llm.common import broadcast_if_small, stored, text_slices

SYMBOLS = r"[#*$%&|<>]"
WORD = r"[^\x20\x09-\x0D]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
# Each grows with what is wrong with a text. Cutoffs lie between steps of a hundredth.
RULES = {
    "symbols per word": "n_symbols / n_words",
    "capitals per character": "n_capitals / word_chars",
    "repeated words": "n_repeat_words / n_words",
    "repeated lines": "n_dup_lines / n_lines",
    "long words": "word_chars / n_words / 10",
    "short words": "n_words / word_chars",
}
STEPS = 100
PRICES = (64.0, 16.0, 4.0)  # of a good document's share, from the lenient set of cutoffs to the strict one


def repeated_windows(words: np.ndarray, owner: np.ndarray, size: int = 3) -> np.ndarray:
    """Which words lie in a window of ``size`` words that its text holds twice or more.

    ``words`` are the coded words of many texts, ``owner`` the text of each.
    """
    covered = np.zeros(len(words), bool)
    if len(words) < size:
        return covered
    last = len(words) - size + 1
    key = owner[:last]
    for at in range(size):
        part = words[at : at + last]
        key = pd.factorize(key * (int(words.max()) + 1) + part)[0]
    inside = owner[:last] == owner[size - 1 :]
    twice = (np.bincount(key[inside], minlength=int(key.max()) + 1) > 1)[key] & inside
    for at in range(size):
        covered[at : at + last] |= twice
    return covered


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``MEASURES`` for every text; null texts count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")

    def per_text(owner: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owner, weights, len(texts)).astype(np.int64)

    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    owner = pc.list_parent_indices(split).to_numpy().astype(np.int64)[real]
    words = words.filter(pa.array(real))
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    lines = pc.split_pattern(texts, "\n")
    with_word = pc.match_substring_regex(lines.flatten(), WORD).to_numpy(zero_copy_only=False)
    line_owner = pc.list_parent_indices(lines).to_numpy().astype(np.int64)[with_word]
    line_codes = lines.flatten().filter(pa.array(with_word)).dictionary_encode().indices.to_numpy(zero_copy_only=False)
    first = ~pd.Series(line_owner * (len(line_codes) + 1) + line_codes).duplicated().to_numpy()
    return {
        "n_words": per_text(owner),
        "word_chars": per_text(owner, pc.utf8_length(words).to_numpy(zero_copy_only=False)),
        "n_symbols": pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": per_text(line_owner[~first]),
        "n_repeat_words": per_text(owner[repeated_windows(codes, owner)]),
        "n_lines": per_text(line_owner),
        "n_capitals": pc.count_substring_regex(texts, r"\p{Lu}").to_numpy(zero_copy_only=False).astype(np.int64),
    }


def measure_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with ``text`` replaced by its measures, all bigint."""
    kept = [c for c in documents.columns if c != "text"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = {name: pa.array(values) for name, values in measure(part.column("text")).items()}
                yield pa.RecordBatch.from_pydict({c: part.column(c) for c in kept} | found)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text"]
    return documents.select(*kept, "text").mapInArrow(measured, ", ".join([*fields, *(f"{m} bigint" for m in MEASURES)]))


def levels() -> Column:
    """A document's value for each rule, in steps; a document without words has 0."""
    values = [F.coalesce(F.try_divide(*map(F.expr, rule.split(" / ", 1))), F.lit(0.0)) for rule in RULES.values()]
    return F.array(*[F.floor(v * STEPS) for v in values])


def rejects(cutoffs: Column) -> Column:
    """Whether any rule's level reaches its cutoff; a null cutoff turns a rule off."""
    return F.exists(F.zip_with("levels", cutoffs, lambda level, cut: F.coalesce(level >= cut, F.lit(False))), lambda failed: failed)


def propose(labelled: DataFrame) -> DataFrame:
    """Per stratum, ``cutoffs``: for each price, an array with the cutoff of each rule.

    ``labelled`` has ``stratum``, ``levels`` and ``good``.
    """
    points = labelled.select("stratum", "good", F.posexplode("levels").alias("rule", "level"))
    counts = points.groupBy("stratum", "rule", "level").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor"))
    rule = Window.partitionBy("stratum", "rule")
    above = rule.orderBy(F.desc("level"))
    shares = counts.select(
        "stratum", "rule", "level",
        F.try_divide(F.sum("good").over(above), F.sum("good").over(rule)).alias("lost"),
        F.try_divide(F.sum("poor").over(above), F.sum("poor").over(rule)).alias("caught"),
    )

    def best(price: float) -> Column:
        gain = F.col("caught") - price * F.col("lost")
        return F.max(F.when(gain > 0, F.struct(gain.alias("gain"), "level")))["level"]

    chosen = shares.groupBy("stratum", "rule").agg(F.array(*[best(price) for price in PRICES]).alias("by_price"))
    in_order = F.sort_array(F.collect_list(F.struct("rule", "by_price")))
    ruled = chosen.groupBy("stratum").agg(in_order["by_price"].alias("by_rule"))

    def at_price(at: int) -> Column:
        return F.transform("by_rule", lambda cutoffs: cutoffs[at])

    return ruled.select("stratum", F.array(*map(at_price, range(len(PRICES)))).alias("cutoffs"))


def chance_of_fewer(rejected: int, total: int, limit: float) -> float:
    """Probability of at most ``rejected`` rejections among ``total`` documents at a true rate of ``limit``."""
    i = np.arange(rejected + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log(total - i[:-1]) - np.log(i[1:]))]) if rejected else np.zeros(1)
    return float(min(1.0, np.exp(logs + i * math.log(limit) + (total - i) * math.log1p(-limit)).sum()))


def certify(held_out: DataFrame, proposed: DataFrame, limit: float, error: float) -> DataFrame:
    """Per stratum, the strictest cutoffs that are certified; strata without any are left out.

    With probability ``1 - error`` or more, no stratum's true share of rejected good
    documents exceeds ``limit``.
    """
    sets = [F.count_if(rejects(F.col("cutoffs")[i])).alias(f"rejected{i}") for i in range(len(PRICES))]
    tried = held_out.where("good").join(proposed, "stratum").groupBy("stratum").agg(F.count(F.lit(1)).alias("total"), *sets)
    tried = stored(tried, "tried-cutoffs")
    strata = max(1, tried.count())

    def strictest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            passed = np.zeros(len(frame), np.int64)
            for row, counts in enumerate(frame.to_dict("records")):
                for i in range(len(PRICES)):
                    if chance_of_fewer(counts[f"rejected{i}"], counts["total"], limit) > error / strata:
                        break
                    passed[row] = i + 1
            yield pd.DataFrame({"stratum": frame["stratum"], "passed": passed})

    certified = tried.mapInPandas(strictest, "stratum string, passed bigint").where("passed > 0")
    return certified.join(proposed, "stratum").select("stratum", F.element_at("cutoffs", F.col("passed").cast("int")).alias("cutoffs"))


def judge(measured: DataFrame, labels: DataFrame, stratum: str, limit: float = 0.05, error: float = 0.05) -> DataFrame:
    """``measured`` plus ``passed``: whether a document passes the certified rules of its stratum.

    ``measured`` has ``doc_id``, the column named ``stratum`` and ``MEASURES``; ``labels``
    has ``doc_id`` and ``quality`` (1 is good; of repeated labels the lowest counts).
    Null strata form one with the empty text. A stratum with too few labelled good
    documents to certify anything (about 90 in the second half at the default limits)
    rejects nothing, and neither does an empty table of labels.
    """
    graded = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    scored = measured.withColumns({"stratum": F.coalesce(F.col(stratum).cast("string"), F.lit("")), "levels": levels()})
    labelled = stored(
        scored.join(graded, "doc_id").select("stratum", "levels", "good", (F.pmod(F.xxhash64("doc_id"), 2) == 0).alias("held_out")),
        "labelled-levels",
    )
    proposed = stored(propose(labelled.where("not held_out")), "proposed-cutoffs")
    rules = broadcast_if_small(stored(certify(labelled.where("held_out"), proposed, limit, error), "certified-cutoffs"))
    judged = scored.join(rules, "stratum", "left").withColumn("passed", ~F.coalesce(rejects(F.col("cutoffs")), F.lit(False)))
    return judged.select(*measured.columns, "passed")
