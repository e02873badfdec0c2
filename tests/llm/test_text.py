"""Scoring, private data, page text, toxicity, decontamination, packing and the whole pipeline."""

from __future__ import annotations

import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ringtide.llm import html_extraction, ngram_lm, toxicity
from ringtide.llm.decontamination import contamination
from ringtide.llm.packing import pack_documents, pack_lengths
from ringtide.llm.page_layouts import Writer
from ringtide.llm.page_nodes import choose, describe, parse, text_of
from ringtide.llm.private_data import find_private_data, redact
from tests.llm.data import documents, odd_rows, sentence

TOKENIZER = os.environ["TOKENIZER_DIR"]


def test_scores_beat_single_tokens_on_held_out_texts(spark):
    order = np.random.default_rng(1)
    phrases = [sentence(i, 4) for i in range(40)]
    rows = [(i, " ".join(order.choice(phrases, 20))) for i in range(200)] + odd_rows()
    got = ngram_lm.score_documents(documents(spark, rows), F.coalesce(F.col("doc_id") % 5 != 1, F.lit(False))).collect()
    assert Counter(r.doc_id for r in got) == Counter(doc for doc, _ in rows)
    tokens = {doc: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None] for doc, text in rows}
    training = Counter(w for doc, text in rows if doc is not None and doc % 5 != 1 for w in tokens[doc])
    size, distinct = sum(training.values()), len(training)
    for r in got:
        words = tokens[r.doc_id]
        base = sum(np.log10((training[w] + 0.5) / (size + 0.5 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(training[w] > 0 for w in words), size)
        assert r.base_score == pytest.approx(base)
    held_out = [r for r in got if r.doc_id is not None and r.doc_id < 200 and r.doc_id % 5 == 1]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)


def test_scores_do_not_depend_on_how_counts_are_spread(spark, monkeypatch):
    rows = documents(spark, [(i, sentence(i % 7, 1 + i % 5)) for i in range(60)])

    def scores(parts: int) -> list:
        return sorted(ngram_lm.score_documents(rows.repartition(parts), F.col("doc_id") % 5 != 1).collect())

    whole = scores(1)
    monkeypatch.setattr(ngram_lm, "BUCKET_KEYS", 2)  # more buckets than a block has keys for
    for got, expected in zip(scores(6), whole, strict=True):
        assert got[:4] == expected[:4]
        assert got[4:] == pytest.approx(expected[4:])


@pytest.mark.parametrize("first", ["Zero", None])
def test_texts_keep_their_words_when_a_batch_is_cut_into_blocks(monkeypatch, first):
    texts = [first, *(f"Word{i} " * i + "É\x0bend" for i in range(40))]
    batch = pa.RecordBatch.from_pydict(
        {"doc_id": [*range(41)], "text": pa.array(texts, pa.string()), "training": [True] * 41}
    )
    monkeypatch.setattr(ngram_lm, "BLOCK_BYTES", 300)
    got = []
    for block in ngram_lm._blocks(iter([batch])):
        row = block.to_pylist()[0]
        keys = ngram_lm.unsqueeze(row["words"], np.uint64)[ngram_lm.unsqueeze(row["tokens"], np.uint32)]
        got += [part.tolist() for part in np.split(keys, np.cumsum(row["n_tokens"])[:-1])]
        assert len(row["doc_ids"]) < 41
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for text in texts]
    assert got == [[ngram_lm.START, *(xxhash.xxh64_intdigest(w) | 1 for w in found), ngram_lm.END] for found in words]


def test_counting_a_full_block_takes_little_memory():
    words = np.char.add("w", np.random.default_rng(1).integers(0, 10**5, 2_000_000).astype(str))
    texts = [" ".join(part) for part in np.array_split(words, 2000)]  # several blocks
    batch = pa.RecordBatch.from_pydict({"doc_id": [*range(2000)], "text": texts, "training": [True] * 2000})
    block = next(ngram_lm._blocks(iter([batch]))).append_column("block", pa.array([0]))
    tracemalloc.start()
    try:
        asked = sum(part.num_rows for part in ngram_lm._ask(2, 4)(iter([block])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert asked == 16
    assert peak < 64 << 20


def test_mixture_weights_follow_the_better_estimate():
    weights = ngram_lm.learn_weights(np.array([3, 3, 5]), np.array([160, ngram_lm.UNSEEN, -160]), np.array([80, 20, 10]))
    assert weights[3] == pytest.approx(0.8, abs=0.01) and weights[5] < 0.01


def test_private_data_and_the_names_beside_it(spark):
    # Made-up addresses and numbers.
    text = "Mail a.b@ex-1.org, call +1 (743) 555-3824; 10.0.0.256 or 10.0.0.7, card 4111 1111 1111 1111 x"
    rows = [(i, f"{sentence(i, 9)} Zorvald zed@mail.example {sentence(100 + i, 9)}") for i in range(1, 9)]
    rows += [(20, text), (21, "1 2 " * 5000), *odd_rows()]
    df = documents(spark, rows)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_private_data(df).collect()}
    places = [("email", "a.b@ex-1.org"), ("phone", "+1 (743) 555-3824"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111")]
    assert found[20] == [(kind, text.index(value), text.index(value) + len(value)) for kind, value in places]
    for doc, text in rows[:8]:
        start = text.index("Zorvald")
        assert found[doc] == [("term", start, start + 7), ("email", start + 8, start + 24)]
    assert all(not found[doc] for doc in (None, 21, 900, 901, 902, 903, 904, 905, 906))
    clean = df.join(find_private_data(df), "doc_id").where("doc_id = 20").select(redact(F.col("text"), F.col("spans"))).first()[0]
    assert clean == "Mail [email], call [phone]; 10.0.0.256 or [ip], card [card] x"


def test_private_data_all_along_a_long_text(spark):
    # Made-up addresses; some of them lie across the blocks in which long texts are rewritten.
    text = " ".join(f"Größe😀 user{i}@mail{i % 97}.example w{'x' * (i % 11)}" for i in range(3000))
    address = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    found = find_private_data(documents(spark, [(1, text), (2, None)])).where("doc_id = 1").first()
    assert [(s.kind, s.start, s.end) for s in found.spans] == [("email", *m.span()) for m in address.finditer(text)]
    assert found.redacted == address.sub("[email]", text)


def test_names_far_from_an_address_are_marked_throughout_its_texts(spark):
    # Made-up names and addresses.
    rows = [(i, f"Zorvald {sentence(i, 60)} zorvald, {sentence(50 + i, 60)} zed@mail.example") for i in range(1, 6)]
    rows += [(i, sentence(i, 60)) for i in range(100, 130)]
    found = {r.doc_id: r.spans for r in find_private_data(documents(spark, rows)).collect()}
    for doc, text in rows[:5]:
        assert {text[s.start : s.end] for s in found[doc]} == {"Zorvald", "zorvald", "zed@mail.example"}
    assert not any(found[doc] for doc, _ in rows[5:])


def test_benchmark_passages_word_for_word(spark):
    item, other = sentence(1, 25), sentence(2, 6)
    words = item.split()
    rows = [
        (1, f"{sentence(3)} {item.upper()} {sentence(4)}"), (2, f"{sentence(5)}, {' - '.join(words[5:16])}!"),
        (3, " ".join(words[:9])), (4, f"{other} {other}"), (5, sentence(6)), (900, None), (901, ""),
    ]
    benchmark = spark.createDataFrame([(7, item), (12, item), (8, other), (9, None), (10, ""), (None, sentence(9))], "item_id int, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in contamination(documents(spark, rows), benchmark).collect()}
    assert got == {
        1: (85, 25, ["12", "7"], True), 2: (41, 11, ["12", "7"], True), 3: (9, 0, [], False), 4: (12, 12, ["8"], True),
        5: (30, 0, [], False), 900: (0, 0, [], False), 901: (0, 0, [], False),
    }
    assert contamination(documents(spark, rows), benchmark.limit(0)).where("contaminated").count() == 0


def test_edited_copies_of_benchmark_items_are_near(spark):
    # The rarest words of the item stand at its ends; the copies lack one of them, or every eighth word.
    words = sentence(1, 48).split()
    common = " ".join(words[2:-2])
    rows = [(1, " ".join(["start", *words, "end"])), (2, " ".join(["start", *("changed" if i % 8 == 3 else w for i, w in enumerate(words)), "end"]))]
    rows += [(3, " ".join(["changed", *words[1:]])), (4, f"{words[0]} {sentence(5)} {words[-1]}"), (5, sentence(6))]
    rows += [(10 + i, common) for i in range(3)]
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id int, text string")
    near = {r.doc_id: r.near_ids for r in contamination(documents(spark, rows), benchmark).collect()}
    assert near[1] == near[2] == near[3] == ["7"] and near[4] == near[5] == []


def test_toxic_sentences_are_learned_from_document_labels(spark):
    at_random = np.random.default_rng(2)
    bad = [". ".join([*(sentence(i * 10 + k, 8) for k in range(5)), f"you vile{at_random.integers(5)} thing"]) for i in range(150)]
    good = [". ".join(sentence(9000 + i * 10 + k, 8) for k in range(5)) for i in range(450)]
    rows = list(enumerate(bad + good)) + odd_rows()
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(600) if i % 4] + [(900, 1), (3, None)], "doc_id bigint, toxic int")
    df = documents(spark, rows)
    model = toxicity.train(df, labels)
    got = {r.doc_id: r for r in toxicity.score_documents(df, model).collect()}
    assert all((got[i].score >= 0.3) == (i < 150) for i in range(0, 600, 4))
    worst = max(got[0].sentences, key=lambda s: s.score)
    assert "vile" in bad[0][worst.start : worst.end] and got[900].score == got[901].score == 0
    kept = toxicity.drop_toxic(df, model)
    assert kept.columns == df.columns and kept.count() == 450 + len(odd_rows())
    assert toxicity.score_documents(df, toxicity.train(df, labels.limit(0))).where("score > 0").count() == 0


def test_page_text_of_unseen_layouts(spark):
    trees = html_extraction.train(spark, pages=600, trees=10)
    right = 0
    for seed in range(100_000, 100_100):
        page = parse(Writer(seed).page())
        whole = text_of(page, np.ones(len(page.tags), bool)).split("\n")
        right += text_of(page, choose(page, trees.probability(describe(page)))) == "\n".join(t for t in whole if Writer.MAIN in t)
    assert right >= 80
    html = (
        "<html><head><title>T</title></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav><article><h1>A &amp; B</h1>"
        "<p>First  line,\n with <b>bold</b>&nbsp;words.<p>Second line.</p><script>x = '<p>';</script></article><footer>&copy; site</footer>"
    )
    rows = [(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<!-- open"), (5, "u", "<div>" * 3000)]
    got = html_extraction.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string"), trees).collect()
    assert [tuple(r) for r in got] == [(1, "u", "A & B\nFirst line, with bold words.\nSecond line."), (2, None, ""), (3, "u", ""), (4, "u", ""), (5, "u", "")]


def test_open_heads_and_closed_svg_tags_hide_no_text():
    def whole(html: str) -> str:
        page = parse(html)
        return text_of(page, np.ones(len(page.tags), bool))

    head = "<head><meta charset=utf-8><title>T</title><script>x = '<p>no</p>'</script><link href=a>"
    for start in (f"{head}<body>", head, f"{head}</head><body>", f"{head}</head>"):
        assert whole(f"<!doctype html><html>{start}<p>One.<p>Two.") == "One.\nTwo."
    assert whole("<p>One <svg class='a>b' /> two <svg><title>no</title></svg>three.<p>Four.") == "One two three.\nFour."


def test_packed_pieces_hold_every_id_once(spark):
    rows = [(i, " ".join(sentence(i * 50 + k) for k in range(i % 40))) for i in range(120)]
    rows += [(200, "a \n b  c   d \n\n  e"), (201, " lead"), (202, "tail "), (203, "x<|endoftext|>y"), *[r for r in odd_rows() if r[0] != 903]]
    got = pack_documents(documents(spark, rows), os.path.join(TOKENIZER, "byte_bpe_50k.tiktoken")).collect()
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZER, "byte_bpe_50k.json"))
    ids = {doc: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for doc, text in rows}
    covered, sequences = Counter(), {}
    for r in got:
        assert r.doc_tokens == len(ids[r.doc_id]) and zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
        covered.update((r.doc_id, r.start + k) for k in range(r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(covered) == sum(map(len, ids.values())) and set(covered.values()) == {1}
    for pieces in sequences.values():
        ends = [offset + length for offset, length in sorted(pieces)]
        assert [0, *ends[:-1]] == [offset for offset, _ in sorted(pieces)]
        assert ends[-1] <= 1024 and ends[-1] & (ends[-1] - 1) == 0


def test_costs_are_balanced():
    placed = pack_lengths(np.array([600, 600, 300, 300, 124, 124]), 1024, 1 / 1024)
    assert sorted(Counter(p[3] for p in placed).values()) == [3, 3]


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    item = sentence(7777, 30)
    clean = [(i, ". ".join(sentence(20 * i + k, 12) for k in range(12))) for i in range(100)]
    toxic = [(200 + i, f"{sentence(50_000 + i, 40)}. vile thing") for i in range(40)]
    rows = [*clean, *toxic, (300, clean[0][1]), (301, f"{sentence(60_000)} {item}"), (302, None), (303, "")]
    df = spark.createDataFrame([(d, t, len(t or "")) for d, t in rows], "doc_id bigint, text string, n_chars bigint")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(d, int(200 <= d < 300)) for d, _ in clean + toxic], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Texts without words are near-duplicates of each other, so one of them stays.
    assert kept == {*range(100), 302}


def test_rows_are_judged_one_by_one_when_ids_are_missing_or_shared(spark, tmp_path):
    item, copied = sentence(1, 30), sentence(2, 60)
    rows = [(1, copied), (1, copied), (None, copied), (2, sentence(3)), (2, f"{sentence(4)} {item}"), (None, item), (None, sentence(5))]
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert Counter(map(tuple, once.collect())) == Counter([rows[0], *rows[3:]])
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert Counter(map(tuple, clean.collect())) == Counter([*rows[:4], rows[6]])
    cut = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    assert Counter(map(tuple, cut.collect())) == Counter([*rows[:2], *rows[3:]])
