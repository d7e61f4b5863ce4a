"""Token alignment against encoding whole texts and comparing all token pairs."""

import random
from collections import Counter
from functools import cache, reduce

import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlens.llm.token_alignment import TwoTokenizers, align_tokens, byte_ranges, fragment, joined
from tests.llm.conftest import documents

LETTERS = {b: chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
for value in range(256):
    LETTERS.setdefault(value, chr(256 + sum(b not in [*range(33, 127), *range(161, 173), *range(174, 256)] for b in range(value))))
BYTES = {letter: value for value, letter in LETTERS.items()}


@pytest.fixture(scope="module")
def paths(tokenizers):
    return f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"


@cache
def whole_tokenizers(paths):
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    return first, second


def plain_tokens(paths, text):
    """(id, end byte) of every token of both, from whole texts; nothing if the bytes differ from the text."""
    first, second = whole_tokenizers(paths)
    encoded = first.encode(" " + text, add_special_tokens=False)
    a = [(k, bytes(BYTES[x] for x in t)) for k, t in zip(encoded.ids, encoded.tokens, strict=True)]
    b = [(k, second.id_to_piece(k)) for k in second.encode(text)]
    b = [(k, bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode()) for k, p in b]
    out = []
    for tokens in (a, b):
        if b"".join(x for _, x in tokens) != (" " + text).encode():
            return [], []
        end, ends = 0, []
        for k, x in tokens:
            end += len(x)
            ends.append((k, end))
        out.append(ends)
    return out


def plain_alignment(paths, texts):
    tokens = [plain_tokens(paths, x) if x else ([], []) for x in texts]
    links = [[(a, b) for a, x in one for b, y in two if x == y] for one, two in tokens]
    counts = Counter(pair for found in links for pair in found)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    rows = []
    for k, ((one, two), found) in enumerate(zip(tokens, links, strict=True)):
        groups, begin = [], 0
        for end in sorted({x for _, x in one} & {x for _, x in two}):
            parts = [",".join(str(t) for t, x in side if begin < x <= end) for side in (one, two)]
            groups.append("|".join(parts))
            begin = end
        best = sum(counts[pair] == highest[pair[1]] for pair in found)
        rows.append((k, len(one), len(two), len(groups), len(found), best, sum(counts[p] for p in found), ";".join(groups)))
    return rows


def odd_texts():
    random.seed(3)
    signs = ["the ", "Extra", "ordinary", " ", "  ", "\n", "\r\n", "\t", "é", "日本語", "👍🏽", "12345", "<s>", "<|endoftext|>", "); ", "　", " ", "\x00", "'s", "ﬁ"]
    made = ["".join(random.choices(signs, k=random.randint(1, 40))) for _ in range(150)]
    return [*made, None, "", " ", "\n\n", "with ▁ in it", "a ", made[0], made[0], "x" * 700, "日本" * 300]


@pytest.mark.parametrize("size", [64, 32_768])
def test_alignment_equals_that_of_whole_texts(spark, paths, size):
    """The same rows whether texts are cut into ranges of 64 bytes or stay whole."""
    texts = odd_texts()
    assert sorted(map(tuple, align_tokens(documents(spark, texts), *paths, size).collect())) == plain_alignment(paths, texts)


def test_fragments_join_in_any_order(paths):
    """Ranges of three bytes, which end inside words and characters, in both directions."""
    both = TwoTokenizers(*paths)
    text = " " + "Unbelievable extraordinary 日本語 tokenisation, isn't it? " * 5
    size = len(text.encode())
    parts = [fragment(both, text, k, min(k + 3, size)) for k in range(0, size, 3)]
    whole = fragment(both, text, 0, size)
    assert any(x.n_a and not x.links for x in parts)
    assert reduce(joined, parts) == whole
    assert reduce(lambda y, x: joined(x, y), reversed(parts)) == whole


def test_byte_ranges_cover_a_text_once():
    text = " one two  three\r\n four " + "x" * 90 + " five" * 9
    owned = b"".join(piece.encode()[begin:end] for piece, begin, end in byte_ranges(text, 20))
    assert owned == text.encode()


def test_alignment_of_odd_rows(odd, empty, paths):
    rows = {r.doc_id: r for r in align_tokens(odd, *paths).collect()}
    assert align_tokens(odd, *paths).count() == odd.count() and align_tokens(empty, *paths).count() == 0
    assert rows[2].groups == rows[3].groups == "" and rows[1].n_links > 30_000
