"""Near-duplicate and repeated-passage operators against brute force."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from creditlens.llm import repeated_passages as passages
from creditlens.llm.components import connected_components, spanning_links
from creditlens.llm.embedding_duplicates import near_duplicate_vectors
from creditlens.llm.near_duplicates import near_duplicates
from creditlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.conftest import prose


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(70)] + [(100, 101), (5, 5)], "a long, b long")
    found = dict(connected_components(spark, links).collect())
    assert found == {k: 0 for k in range(71)} | {100: 100, 101: 100}


def _sets(texts, n):
    out = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out[key] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    return out


@pytest.mark.parametrize("shingle", [4, 5])
def test_near_duplicates(spark, docs, texts, shingle):
    sets = _sets(texts, shingle)
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    rows = near_duplicates(spark, docs, shingle=shingle).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)
        else:
            assert r.component_id == 12 and not r.kept


@pytest.mark.parametrize("crowd", [0, 3, 20_000])
def test_repeated_passages(spark, docs, texts, crowd):
    seen, expected = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, int)
        for k, part in enumerate(own):
            if part in seen:
                gone[k:k + 50] = 1
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[key] = (len(data), len(data) - len(kept), int((np.diff(gone, prepend=0) == 1).sum()),
                         hashlib.sha256(kept).hexdigest(), kept)
    rows = remove_repeated_passages(spark, docs, crowd=crowd).collect()
    assert len(rows) == docs.count() and expected[9][1] > 0
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) == expected[r.doc_id]
        else:
            assert r.n_removed == r.n_bytes  # document 12 has the same text


def test_anchors_cover_every_string_about_once():
    made_up = [prose(1, 400), "ab" * 200, "x" * 49, "", prose(2, 300)]
    data = np.frombuffer("".join(made_up).encode(), np.uint8)
    ends = np.cumsum([len(t.encode()) for t in made_up])
    hashes, low, high = passages.anchors(data, ends)
    covered = np.zeros(len(data), int)
    for begin, end in zip(low, high):
        covered[begin:end - 49] += 1
    whole = np.concatenate([np.arange(e - len(t.encode()), e) <= e - 50 for t, e in zip(made_up, ends)])
    assert ((covered > 0) == whole).all()
    assert covered[:ends[0]].sum() < 1.05 * whole[:ends[0]].sum()


def test_small_batches_share_a_shard():
    """The number of messages grows with the square of the number of shards."""
    batches = [pa.RecordBatch.from_pydict({"id": [k, k + 1], "text": [f"made up {k}", None]}) for k in range(0, 40, 2)]
    shard, = passages._pack(iter(batches))
    assert shard["ids"][0].as_py() == list(range(40)) and len(shard["ends"][0]) == 40


def test_a_common_phrase_is_dealt_out():
    """No bucket gets more than a small part of the text around a phrase in all documents."""
    made_up = [f"{prose(k, 12)} all rights reserved by the authors {prose(k + 500, 12)}" for k in range(400)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(400)), "text": made_up})
    shard = next(passages._pack(iter([batch]))).append_column("shard", pa.array([0]))
    asked = pa.Table.from_batches(passages._ask(1)(iter([shard])))
    answer = passages._answer(50)(asked)["hashes"].to_pylist()
    shard = shard.append_column("hashes", pa.array([answer], pa.list_(pa.binary())))
    sent = pa.Table.from_batches(passages._send(64)(iter([shard]))).to_pylist()
    sizes = Counter()
    for message in sent:
        sizes[message["bucket"]] += len(zstandard.decompress(message["docs"])) // 8
    assert sum(sizes.values()) > 400 and max(sizes.values()) < 0.1 * sum(sizes.values())


def test_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 24))
    rows = [[float(x) for x in v] for v in np.vstack([base, base[:10] + 0.05 * rng.normal(size=(10, 24)), base[:1], 3 * base[1:2]])]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [1.0] * 5]
    table = spark.createDataFrame([(k, v, "x") for k, v in enumerate(rows + odd)], "vec_id long, embedding array<double>, node string")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in near_duplicate_vectors(spark, table).collect()}
    assert len(found) == len(rows) + len(odd)
    for k in range(len(rows)):
        assert found[k].n_links == close[k].sum() - 1
        assert found[k].component_id == np.flatnonzero(close[k]).min() and found[k].kept == (found[k].component_id == k)
    for k in range(len(rows), len(found)):
        assert (found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True)


def test_empty_tables(spark, no_docs):
    assert near_duplicates(spark, no_docs).count() == 0
    assert remove_repeated_passages(spark, no_docs).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert near_duplicate_vectors(spark, none).count() == 0


def test_a_common_passage_hides_no_link(spark):
    """Many made-up texts share most of their words but are no copies; a few pairs among them are."""
    shared = prose(77, 60)
    texts = {k: f"{shared} {prose(k, 25)}" for k in range(150)}
    texts |= {200 + k: texts[k] + " ende" for k in range(0, 150, 10)}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {k: {tuple(w[i:i + 5]) for i in range(len(w) - 4)} for k, w in ((k, t.split()) for k, t in texts.items())}
    found = {r.doc_id: r.component_id for r in near_duplicates(spark, table).collect()}
    for a in texts:
        linked = [b for b in texts if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
        assert found[a] == min(linked)


def test_spanning_links_connect_the_same_groups():
    rng = np.random.default_rng(8)
    for n, m in ((1, 0), (2, 1), (30, 20), (200, 5000)):
        left, right = rng.integers(0, n, (2, m))
        weight = rng.integers(1, 4, m).astype(float)
        chosen = spanning_links(left, right, weight, n)

        def groups(places):
            name = list(range(n))
            for k in places:
                old, new = name[left[k]], name[right[k]]
                name = [new if g == old else g for g in name]
            return {frozenset(k for k in range(n) if name[k] == g) for g in name}

        assert groups(chosen) == groups(range(m)) and len(chosen) == n - len(groups(range(m)))
