"""Token alignment against a plain comparison of all token pairs of each text."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
import tokenizers

from stockcast.llm.token_alignment import align_tokens, merge_borders


def plain_tokens(text):
    """Tokens of both vocabularies as (id, start, end) in bytes, from the libraries' own decoders."""
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    letters = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters)}
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(byte[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
        return [], []
    spans = []
    for ids, parts in ((a_ids, a_bytes), (b_ids, b_bytes)):
        ends = np.cumsum([len(p) for p in parts]).tolist()
        spans.append([(i, end - len(p), end) for i, p, end in zip(ids, parts, ends)])
    return spans


def plain_alignment(texts):
    tokens = [plain_tokens(t or "") for t in texts]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in tokens]
    count = Counter(link for own in links for link in own)
    highest = {}
    for (_, j), n in count.items():
        highest[j] = max(n, highest.get(j, 0))
    out = []
    for (a, b), own in zip(tokens, links):
        shared = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b)) for start, end in zip([0, *shared], shared)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((len(a), len(b), len(groups), len(own), sum(count[x] == highest[x[1]] for x in own), sum(count[x] for x in own), digest))
    return out


TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "Überraschend große Häuser, naïve café! 😀😀 中文字符", "  two  spaces\n\n\tand\x00bytes ", None, "", " ",
    "<|endoftext|> and </s><s> [INST] <0x41>", "a▁b", "The quick brown fox jumps over the lazy dog.", "12345678901234567890 aaaaaaaaaaaaaaaaaaaaaaaa",
    "unbelievable internationalization of counterrevolutionaries " * 12,
]


def test_equals_all_pairs_at_any_piece_and_block_size(spark):
    want = plain_alignment(TEXTS)
    assert want[7][0] == 0 and want[6][0] > 0
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, link string")
    for options in ({}, {"work": 7, "block": 50}):
        rows = sorted(align_tokens(docs, **options).collect())
        assert [tuple(r)[1:] for r in rows] == want


def test_long_texts_are_encoded_in_stretches_without_a_difference(spark):
    text = "It's a well-known fact, isn't it?  Größe 3.14 \n " * 6000
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x")], "doc_id long, text string")
    rows = align_tokens(docs).collect()
    a, b = plain_tokens(text)
    assert sorted((str(r.doc_id), r.n_a, r.n_b) for r in rows)[:2] == [("1", len(a), len(b))] * 2
    assert len(rows) == 3 and len({r.groups_sha256 for r in rows}) == 2
    assert align_tokens(docs.limit(0)).count() == 0


def test_merge_borders_divide_the_work_evenly():
    rng = np.random.default_rng(1)
    for _ in range(200):
        size = int(rng.integers(2, 60))
        a, b = (np.unique(np.append(rng.integers(1, size, rng.integers(1, size)), size)) for _ in range(2))
        in_a, in_b = merge_borders(a, b, 5)
        assert (in_a[0], in_b[0], in_a[-1], in_b[-1]) == (0, 0, len(a), len(b))
        for i, j in zip(in_a[1:-1], in_b[1:-1]):
            assert max([*a[:i], *b[:j]]) < min([*a[i:], *b[j:], size + 1])
        assert (np.diff(in_a + in_b) <= 6).all()
