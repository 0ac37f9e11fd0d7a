"""Mixing, packing, token files and top-k search against plain versions."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
import zstandard

from clickpath.llm import mixing, packing, tokenfile, topk
from clickpath.llm.tokens import WordTokenizer, default_tokenizer


def mixture(turns, weights):
    """The source of every slot, and the exact shares."""
    shares = mixing.Shares.of(turns, weights)
    length, total = shares.round_slots(), sum(turns)
    order = np.full(total, -1)
    seen = set()
    for start in range(0, total, length):
        for source, turn, slot, release, deadline in mixing.round_turns(shares, start, min(start + length, total)):
            assert order[slot] == -1 and release <= slot < deadline
            order[slot] = source
            seen.add((source, turn))
    assert seen == {(i, k) for i, n in enumerate(turns) for k in range(n)}
    return order, shares


@pytest.mark.parametrize(
    "weights", [[1, 1, 1], [0.5, 0.4998, 0.0002], [3.0, 1.0, 2.5, 0.7], [2**0.5, 3**0.5, 0.1, 7]], ids=str
)
def test_sources_stay_within_a_block_of_their_weights(weights):
    slots = 450_000
    share = np.array(weights) / sum(weights)
    order, _ = mixture([int(slots * w) + 2 for w in share], weights)
    for i, w in enumerate(share):
        # Two turns are a block.
        off = np.cumsum(order[:slots] == i) - w * np.arange(1, slots + 1)
        assert np.abs(off[: slots - 10_000]).max() < 2


def test_shares_grow_when_a_source_runs_out():
    order, shares = mixture([700, 90, 400, 1], [3.0, 1.0, 2.5, 1.0])
    length = shares.round_slots()
    for slot in range(0, len(order), length):
        assert np.abs(np.bincount(order[:slot], minlength=4) - shares.exact(slot)).max() < 1
    # The second source is gone by then, and the others go on at 3 : 2.5.
    late = np.bincount(order[650:850], minlength=4)
    assert late[1] == late[3] == 0 and abs(late[0] - 200 * 3 / 5.5) < 2


def test_thousands_of_sources_are_mixed(spark):
    docs = spark.range(10_000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "concat('s', id % 2500) AS source")
    got = mixing.mix_positions(docs, block_documents=2).toPandas()
    assert sorted(got.position) == list(range(10_000))
    assert got.sort_values("position").source[:2500].nunique() > 2490


def test_mixture_holds_every_document_once(spark):
    rows = [(i, f"text {i}", None if i % 7 == 0 else f"s{i % 3}") for i in range(500)] + [(1, "text 1", "s1")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix_positions(docs, block_documents=4).collect()
    assert sorted(r.doc_id for r in got) == list(range(500))
    assert len({r.position for r in got}) == 500
    assert all(r.release <= r.slot < r.deadline for r in got)
    assert mixing.mixed(docs).count() == 501
    assert mixing.mixed(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_bounds_have_the_least_padding(seed):
    from itertools import combinations

    rng = random.Random(seed)
    lengths = np.array(sorted(rng.sample(range(1, 60), 9)))
    counts = np.array([rng.randrange(1, 50) for _ in lengths])

    def padding(bounds):
        return sum(int(n) * (min(b for b in bounds if b >= x) - int(x)) for x, n in zip(lengths, counts))

    best = min(padding([*c, lengths[-1]]) for c in combinations(lengths[:-1].tolist(), 2))
    bounds = packing.best_bounds(lengths, counts, 3)
    assert len(bounds) == 3 and padding(bounds) == best


def test_batches_hold_every_token_within_budget(spark):
    rows = [(i, n) for i, n in enumerate([0, 1, 5, 5, 99, 100, 101, 1000, *range(1, 80)])]
    docs = spark.createDataFrame(rows, "doc_id bigint, n_tokens bigint")
    got = packing.pack_batches(docs, context_tokens=100, buckets=4, batch_tokens=300).collect()
    held, batches = {}, {}
    for r in got:
        held.setdefault(r.doc_id, []).append((r.first_token, r.length))
        batches.setdefault((r.padded_length, r.batch), []).append(r.slot)
        assert r.length <= r.padded_length
    for i, n in rows:
        end = 0
        for first, length in sorted(held.get(i, [])):
            assert first == end
            end += length
        assert end == n
    assert all(b * len(s) <= 300 and sorted(s) == list(range(len(s))) for (b, _), s in batches.items())
    assert packing.pack_batches(docs.limit(0)).count() == 0


TEXTS = [None, "", " ", "It's a TEST,\nisn't it?", "a~b ~ don't", "é É 漢字 ½ <|endoftext|>", "word " * 3000, "x" * 200, "same", "same"]


def test_word_memory_gives_the_same_ids():
    words = WordTokenizer(default_tokenizer())
    for _ in range(2):
        for text, ids in zip(TEXTS, words.encode_all(TEXTS)):
            plain = words.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == plain


def test_token_files_round_trip(spark, scratch, monkeypatch):
    import glob

    rows = [(i if i else None, t) for i, t in enumerate(TEXTS)]
    folder = f"{scratch}/tokens"
    tokenfile.write_tokens(spark.createDataFrame(rows, "doc_id bigint, text string"), folder, default_tokenizer())
    plain = WordTokenizer(default_tokenizer()).tokenizer
    want = [(i, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows]
    got = {r.doc_id: r.ids for r in tokenfile.read_tokens(spark, folder).collect()}
    assert got == dict(want)
    assert [r.doc_id for r in tokenfile.read_tokens(spark, folder, [3]).collect()] == [3]
    start = 0
    spans = {r.doc_id: r for r in tokenfile.token_spans(spark, folder).collect()}
    for i, ids in want:
        data = np.array(ids, dtype="<u4").tobytes()
        assert (spans[i].start, spans[i].n_tokens, spans[i].ids_crc32) == (start, len(ids), zlib.crc32(data))
        start += len(ids)
    # Any Zstandard reader sees the ids of a whole file.
    stream = b""
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, "rb") as file:
            stream += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert np.frombuffer(stream, "<u4").tolist() == [x for _, ids in want for x in ids]


def test_damaged_documents_are_noticed():
    content = bytearray(tokenfile.pack(0, [1], [b"\1\0\0\0" * 50]) + tokenfile.END_MAGIC)
    assert tokenfile.TokenFile(bytes(content)).document(0) == b"\1\0\0\0" * 50
    content[10] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        tokenfile.TokenFile(bytes(content)).document(0)


def test_nearest_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(5, 8)), 80, axis=0) + rng.normal(size=(400, 8)) * 0.2
    vectors[50:120] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [float("nan")] * 8), (1040, [None] * 8), (None, [1.0] * 8), (1060, []), rows[20]]
    got = topk.nearest_by_product(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>"), k=7).collect()
    whole = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int)
    want = set()
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:7]
        want |= {(q, n, i, int(scores[i])) for n, i in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
