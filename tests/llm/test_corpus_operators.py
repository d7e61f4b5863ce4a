"""Near duplicates, repeated passages, packing, language-model scores and the pipeline against plain versions."""

import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.functions.components import components
from marketlens.llm.attention import CONTEXT, Attention, train, untrained, windows
from marketlens.llm.jaccard_join import near_duplicates
from marketlens.llm.packing import WordIds, pack_documents, packing_plan
from marketlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.conftest import documents, numbered


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain_components(texts):
    sets, owner = [shingles(x) for x in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and owner[a] != owner[b]:
                low, high = sorted((owner[a], owner[b]))
                owner = [low if x == high else x for x in owner]
    return [(k, len(s), o) for k, (s, o) in enumerate(zip(sets, owner, strict=True))]


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    """Copies with one to nine changed words, a shared passage, exact copies and short texts."""
    random.seed(5)
    base, passage, texts = numbered(90).split(), numbered(40, "p"), []
    for k in range(70):
        words = list(base)
        for at in random.sample(range(90), k % 10):
            words[at] = f"new{random.randint(0, 30)}"
        texts.append(" ".join(words))
    texts += [f"{passage} {numbered(k, 'own', 100 * k)}" for k in range(5, 30)] + ["Same four words here", "same FOUR words\there"]
    texts += [texts[3]] * 5 + ["", None, "w"]
    assert sorted(map(tuple, near_duplicates(documents(spark, texts)).collect())) == plain_components(texts)


def test_near_duplicates_of_odd_rows(odd, empty):
    got = sorted(map(tuple, near_duplicates(odd).collect()), key=str)
    assert got == sorted([(1, 29_996, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 2, 5), (5, 2, 5), (None, 3, None)], key=str)
    assert near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).where("a <> 100")
    assert {tuple(r) for r in components(links).collect()} == {(k, 0) for k in range(1, 100)} | {(k, 100) for k in range(101, 200)}


def plain_removal(texts):
    seen, out = set(), []
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(part)
        out.append((k, len(data), bytes(x for x, y in zip(data, gone, strict=True) if not y)))
    return out


def test_repeated_passages_go_as_by_a_plain_search(spark):
    random.seed(6)
    letters = lambda n: "".join(random.choices("ab é", k=n))
    shared = [letters(n) for n in (99, 100, 101, 160, 400)]
    texts = [letters(random.randint(0, 150)) + random.choice(shared) + letters(random.randint(0, 150)) for _ in range(60)]
    texts += ["a" * 1000, "ab" * 300, "a" * 99, None, "", shared[4] * 3]
    got = remove_repeated_passages(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == plain_removal(texts)
    data = texts[5].encode()
    spans = next(r.removed for r in got if r.doc_id == 5)
    ends, begins = [0, *(x.end for x in spans)], [*(x.begin for x in spans), len(data)]
    assert b"".join(data[x:y] for x, y in zip(ends, begins, strict=True)) == plain_removal(texts)[5][2]


def test_repeated_passages_of_odd_rows(odd, empty):
    assert remove_repeated_passages(odd).count() == odd.count() and remove_repeated_passages(empty).count() == 0


def test_every_piece_has_a_place_and_few_sequences_are_used(spark, odd, empty, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    random.seed(7)
    texts = [numbered(random.choice((3, 40, 200, 900)), start=random.randint(0, 99)) for _ in range(150)] + [None, "", numbered(2500)]
    docs = documents(spark, texts)
    rows = sorted(pack_documents(docs, path).collect(), key=lambda r: (r.sequence_id, r.offset))
    encode, ids = Tokenizer.from_file(path), {}
    for k, text in enumerate(texts):
        ids[k] = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
    end, last = 0, None
    for r in rows:
        assert r.offset == (end if r.sequence_id == last else 0) and r.offset + r.length <= 4096
        end, last = r.offset + r.length, r.sequence_id
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    room: list[int] = []
    for length in sorted((r.length for r in rows), reverse=True):
        k = next((k for k, free in enumerate(room) if free >= length), len(room))
        room[k:] = [room[k] - length, *room[k + 1 :]] if k < len(room) else [4096 - length]
    assert len({r.sequence_id for r in rows}) <= len(room)
    assert pack_documents(odd, path).where("piece = 0").count() == odd.count() and pack_documents(empty, path).count() == 0


def test_plan_places_each_rank_once():
    random.seed(8)
    counts = {n: random.randint(1, 300) for n in random.sample(range(1, 4097), 400)}
    placed, used = {n: [] for n in counts}, {}
    for length, rank, n, first, offset in packing_plan(counts):
        placed[length] += range(rank, rank + n)
        for s in range(first, first + n):
            used.setdefault(s, []).append((offset, length))
    assert all(sorted(placed[n]) == list(range(counts[n])) for n in counts)
    for parts in used.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:], strict=False)) and sum(parts[-1]) <= 4096


@pytest.mark.parametrize("text", ["a\x01b \x01 c", "", "  ", "ΑΣ ΑΣ. É́ x́", "don't, it's!!.,", "a\tb\xa0c\x1cd\r\ne", "１２., ½. İI", "Ab,. ab,."])
def test_cached_words_give_the_ids_of_the_whole_text(tokenizers, text):
    path = f"{tokenizers}/word_bpe_49k.json"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(WordIds(path).document(text), "<u4").tolist() == expected


def test_latin_words_of_many_texts_are_encoded_together(tokenizers, monkeypatch):
    path, encoded = f"{tokenizers}/word_bpe_49k.json", []
    random.seed(11)
    texts = [" ".join("".join(random.choices("aeinrstTÉéüßçÿÞ", k=random.randint(1, 9))) + random.choice(["", ",", ".###"]) for _ in range(50)) for _ in range(300)]
    texts += ["", "H\u0331 J\u030c", "x.y's don't <a>b</a>\n1a,2"]
    expected = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    plain = WordIds._ids
    monkeypatch.setattr(WordIds, "_ids", lambda self, text: encoded.append(text) or plain(self, text))
    assert [np.frombuffer(x, "<u4").tolist() for x in WordIds(path).documents(texts)] == expected
    assert len(encoded) < 10


def small_model():
    random = np.random.default_rng(9)
    sizes = np.array([50, 1, 33])
    ids = random.integers(0, 6, sizes.sum())
    before = np.roll(ids, 1)
    model = untrained(np.bincount(ids, minlength=6), [b" a", b"b", b" c", b"d", b" e", b""])
    train(model, ids, before, sizes, least=3, batch=4)
    return model, ids, before, sizes


def test_gradients_agree_with_differences():
    model, ids, before, sizes = small_model()
    at, there = windows(sizes)
    slots, kinds = model.slot[before][at], model.kind[ids][at[:, CONTEXT:]]
    model.weights = {n: x.astype(np.float64) for n, x in model.weights.items()}

    def loss():
        logits = model._forward(slots, there)["logits"]
        chance = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
        real = there[:, CONTEXT:].reshape(-1)
        return -chance[np.arange(len(chance)), kinds.reshape(-1)][real].mean()

    found = model.gradients(slots, there, kinds)
    for name, weight in model.weights.items():
        place = np.unravel_index(np.abs(found[name]).argmax(), weight.shape)
        weight[place] += 1e-4
        more = loss()
        weight[place] -= 2e-4
        assert abs((more - loss()) / 2e-4 - found[name][place]) < 1e-4
        weight[place] += 1e-4


def test_each_subword_sees_sixteen_before_it():
    at, there = windows(np.array([100]))
    for row, real in zip(at, there, strict=True):
        for k in np.flatnonzero(real[CONTEXT:]) + CONTEXT:
            assert real[:k].sum() >= min(16, row[k])


def test_each_subword_is_scored_once_from_its_own_text():
    model, ids, before, sizes = small_model()
    every, _ = model.class_chances(ids, before, sizes)
    alone, _ = model.class_chances(ids[:50], before[:50], sizes[:1])
    later, _ = model.class_chances(ids[51:], before[51:], sizes[2:])
    assert np.allclose(every[:50], alone, atol=1e-5) and np.allclose(every[51:], later, atol=1e-5) and isinstance(model, Attention)


def test_pipeline_stages_take_effect_and_keep_columns(spark, sf0001, odd, empty):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["language", "boilerplate", "near duplicates", "benchmark", "packing"]
    for docs in (odd, empty):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, sf0001)
            assert name == "packing" or (out.columns == docs.columns and out.count() <= docs.count())
    copies = documents(spark, [numbered(60), numbered(59), numbered(60, "x")])
    kept = corpus_pipeline.without_near_duplicates(spark, copies, sf0001)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
    assert corpus_pipeline.run(spark, sf0001).count() > 100


def test_pipeline_keeps_one_of_repeated_rows_and_of_rows_without_an_id(spark, sf0001):
    copies = documents(spark, [numbered(60), numbered(60, "y")])
    twice = copies.unionByName(copies).unionByName(copies.withColumn("doc_id", F.lit(None).cast("bigint")))
    kept = corpus_pipeline.without_near_duplicates(spark, twice, sf0001).collect()
    assert len(kept) == 2 and {r.text for r in kept} == {numbered(60), numbered(60, "y")}
