"""Classifiers, decontamination, mixing, line removal, token files and rollups on
small invented rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from creditlens.llm.compression_quality import score_quality
from creditlens.llm.decontamination import find_benchmark_passages, greedy_tiles
from creditlens.llm.huffman import Codec, code_lengths
from creditlens.llm.language_id import identify_languages
from creditlens.llm.line_spread import drop_boilerplate
from creditlens.llm.source_mix import mix_sources
from creditlens.llm.token_files import read_token_files, write_token_files
from creditlens.llm.token_rollup import commit_changes, token_totals
from creditlens.llm.tokens import WordTokenizer
from creditlens.session import scratch_path
from tests.llm.conftest import prose


def test_language(spark, docs, no_docs):
    # Two made-up languages with different letters.
    rows = [(k, prose(k, 12) if k % 2 else prose(k, 12).translate(str.maketrans("aeiou", "üyöwq")), "ab"[k % 2])
            for k in range(200)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    new = spark.createDataFrame([(k + 1000, *r[1:]) for k, r in enumerate(rows[:50])] + [(1, None, None), (2, "12 !", None)],
                                known.schema)
    found = identify_languages(spark, new, known.where("doc_id >= 50")).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.lang_score <= 1 for r in found) and len(found) == 52
    assert {r.lang_pred for r in identify_languages(spark, docs, no_docs).collect()} == {"und"}
    assert identify_languages(spark, no_docs, docs).count() == 0


def test_quality(spark, docs, no_docs):
    rows = [(k, prose(k, 80) if k % 3 else " ".join([f"{w}$$" for w in prose(k, 5).split()] * 16)) for k in range(600)]
    table = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0), 0) for k in range(300)] + [(5, None, 1)], "doc_id long, quality int, toxic int")
    found = dict(score_quality(spark, table, labels).collect())
    assert len(found) == 602 and all(0 <= s <= 1 for s in found.values())
    assert np.mean([(found[k] > 0.5) == (k % 3 > 0) for k in range(300, 600)]) > 0.95
    assert {s for _, s in score_quality(spark, docs, labels.where("quality = 1 and doc_id < 30")).collect()} == {1.0}
    assert score_quality(spark, no_docs, labels).count() == 0


def test_tiles_survive_reordering():
    item = list(range(30))
    assert greedy_tiles(item, item[15:] + item[:15], list(range(30)), 5) == [15, 15]
    assert greedy_tiles(item, item, [*range(10), *range(50, 70)], 5) == [20, 10]
    assert greedy_tiles([1, 2, 3, 4, 5] * 2, [1, 2, 3, 4, 5], list(range(5)), 5) == [5]
    assert greedy_tiles(item, [7, 8, 9, 10], list(range(4)), 5) == []


def test_benchmark_passages(spark, docs, texts, no_docs):
    item = texts[15].split()
    turned = "Before. " + " ".join(item[20:]).upper() + ", between; " + " ".join(item[:20]) + "!"
    more = docs.select("doc_id", "text", "size").union(spark.createDataFrame(
        [(70, turned, 0), (71, " ".join(item[:15]), 0)], "doc_id long, text string, size int"))
    items = spark.createDataFrame([(1, texts[15]), (2, None), (3, "ka lo"), (4, prose(999, 30))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_passages(spark, more, items).collect()}
    assert set(found) == {(15, 1), (70, 1)} and found[70, 1].n_tiles >= 2 and found[15, 1].coverage == 1
    assert find_benchmark_passages(spark, no_docs, items).count() == 0
    assert find_benchmark_passages(spark, docs, items.where("false")).count() == 0


def test_source_mix(spark, no_docs):
    rows = [(k, prose(k, 20 + k % 50), ["a", "b", "c", None][min(3, k % 10)]) for k in range(3000)] + [(None, None, "a"), (5, "", "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(spark, table).toPandas()
    again = mix_sources(spark, table.repartition(5)).toPandas()
    order = ["doc_id", "size", "taken"]
    assert found.sort_values(order)[order].values.tolist()[:-1] == again.sort_values(order)[order].values.tolist()[:-1]
    assert len(found) == 3002 and (found["taken"] <= 2 * found["size"]).all()
    sums = found.groupby("source_size").agg(size=("size", "sum"), taken=("taken", "sum"), target=("target", "first"))
    assert (sums.index == sums["size"]).all() and abs(sums["target"].sum() - 1.5 * sums["size"].sum()) < 1e-3
    assert ((sums["taken"] - sums["target"]).abs() < 64 * 5).all()
    assert mix_sources(spark, no_docs).count() == 0


def test_small_sources_reach_their_targets(spark):
    rows = [(k, prose(k, 10 + k % 110), f"small{k}") for k in range(400)] + [(k, prose(k, 300), "large") for k in range(400, 600)]
    found = mix_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    small = found[found["doc_id"] < 400]
    assert (small["taken"] > 0).all() and ((small["taken"] - small["target"]).abs() <= 0.5).all()
    assert abs(found["taken"].sum() - 1.5 * found["size"].sum()) <= 200


def test_boilerplate_lines(spark, docs, no_docs):
    rows = [(k, f"Notice \nonly {k}\n\n" + ("rare" if k < 7 else f"x{k}"), f"s{k}") for k in range(20)] + [(50, None, "s1"), (51, "Notice", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in drop_boilerplate(spark, table).collect()}
    assert found[3].text == "only 3\n\nrare" and (found[3].n_lines, found[3].n_removed) == (4, 1)
    assert found[50].text is None and found[50].n_lines == 0 and found[51].text == ""
    assert drop_boilerplate(spark, table, min_sites=7).where("doc_id = 3").first().text == "only 3\n"
    assert drop_boilerplate(spark, docs).count() == docs.count() and drop_boilerplate(spark, no_docs).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 511, 513, 40_000])
def test_huffman_round_trip(n):
    symbols = (np.random.default_rng(n).pareto(0.7, n) * 3).astype(np.int64) % 3000
    counts = np.bincount(symbols, minlength=1)
    lengths = np.zeros(len(counts), np.int64)
    lengths[counts > 0] = code_lengths(counts[counts > 0], 13)
    assert lengths.max(initial=0) <= 13 and (n == 0 or (0.5 ** lengths[lengths > 0]).sum() <= 1)
    codec = Codec(lengths)
    assert (codec.decode(*codec.encode(symbols), n) == symbols).all()


def test_token_files(spark, docs, texts, no_docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    for table, n in ((docs, docs.count()), (no_docs, 0)):
        folder = scratch_path(spark, "test-tokens")
        write_token_files(spark, table, folder, path, 2)
        rows = read_token_files(spark, folder).orderBy("start").collect()
        assert len(rows) == n and [r.id or -1 for r in rows] == sorted(r.id or -1 for r in rows)
        start = 0
        for r in rows:
            ids = model.encode(texts[r.id or 12] or "", add_special_tokens=False).ids + [2]
            assert np.frombuffer(r.tokens, "<u4").tolist() == ids and r.start == start
            start += len(ids)


def test_tokenizer_encodes_a_word_once():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model, whole = WordTokenizer(path), Tokenizer.from_file(path)
    # Texts made up for the test: signs that look like letters, marks, special tokens, all kinds of white space.
    signs = [*"aIé×÷ÿµªİΣ;.,:!?|*$)\"'“… \n\t\x0b\xa0\u0327-<=0½漢", "'s", "<|endoftext|>", "...", "é,"]
    rng = random.Random(7)
    texts = ["dropped", None, "", *("".join(rng.choices(signs, k=20)) for _ in range(3000))]
    found = model.encode(pa.array(texts).slice(1)).to_pylist()
    for text, ids in zip(texts[1:], found, strict=True):
        assert np.frombuffer(ids, model.dtype).tolist() == whole.encode(text or "", add_special_tokens=False).ids, text

    model = WordTokenizer(path)
    model.encode(pa.array([" Torvel torvel, TORVEL! torvel.", " torvel;\ntorvel"]))
    assert sorted(model._words) == [" torvel", "!", ",", ".", ";"]


def test_token_rollup(spark):
    schema = "source string, lang string, version string, change string, tokens long, old_tokens long"
    first = [("a", "x", "v1", "insert", 10, None), ("a", "x", "v1", "insert", 5, None), (None, "x", "v1", "insert", None, None)]
    second = [("a", "x", "v1", "revise", 7, 10), ("a", "x", "v1", "delete", 5, None), ("b", "y", "v2", "insert", 3, None)]
    ledger = scratch_path(spark, "test-ledger")
    for batch, rows in (("1", first), ("2", second), ("2", second), ("3", [])):
        commit_changes(spark.createDataFrame(rows, schema), ledger, batch)
    found = {tuple(r[:3]): tuple(r[3:]) for r in token_totals(spark, ledger).collect()}
    assert found == {("a", "x", "v1"): (1, 7), ("b", "y", "v2"): (1, 3), (None, "x", "v1"): (1, 0)}
    with pytest.raises(Exception, match="unknown kind"):
        commit_changes(spark.createDataFrame([("a", "x", "v", "move", 1, 1)], schema), ledger, "4")
