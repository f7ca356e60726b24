"""Piece ids and token alignment against the plain libraries, one text at a time.

All texts are made up for the tests.
"""

import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from registrar.llm.alignment import TokenizerPair, align_texts, count_links
from registrar.llm.pieces import decode_pieces, encode_pieces
from registrar.llm.tokens import tokenizer_file
from registrar.session import materialize_table

SCHEMA = "doc_id long, text string, ids string, row string, word string"


def odd_texts():
    r = random.Random(1)
    fixed = [None, "", " ", "  ", "a ", "▁x ▁", "a\n b\t c  d", "é" * 5, "\x00 　 x", "<|endoftext|> a<s>", "the quechéellement of the"]
    return fixed + fixed[-2:] + ["".join(r.choices("ab  \n ▁é<s>🙂漢\t", k=r.randint(0, 40))) for _ in range(200)] + ["word ab " * 4000]


def frame(spark, texts):
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def test_pieces_are_those_of_the_library_and_decode_alike(spark, files):
    texts, model = odd_texts(), SentencePieceProcessor(model_file=files[1])
    rows = decode_pieces(encode_pieces(frame(spark, texts), files[1]), files[1]).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert r.ids == [*model.encode(texts[r.doc_id] or ""), model.eos_id()]
        assert r.text == model.decode(r.ids)


def test_pieces_keep_repeated_rows_and_rows_without_id(spark, files):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a"), (1, "b")], "doc_id long, text string")
    assert Counter((r.doc_id, len(r.ids)) for r in encode_pieces(docs, files[1]).collect()) == {(None, 3): 2, (1, 2): 2}


def test_empty_tables_give_empty_tables(spark, files):
    docs = frame(spark, [])
    assert decode_pieces(encode_pieces(docs, files[1]), files[1]).isEmpty()
    assert count_links(materialize_table(align_texts(docs, *files), "aligned"), *files).isEmpty()


def groups_of(pair, text):
    """Groups of a text's tokens, by walking along both token lists."""
    a, b = (pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)) if text else ([], [])
    if not b"".join(pair.a_bytes[i] for i in a) == (" " + (text or "")).encode() == b"".join(pair.b_bytes[i] for i in b):
        return []
    groups, a, b = [], a[::-1], b[::-1]
    while a:
        left, right = [a.pop()], [b.pop()]
        while (gap := sum(len(pair.a_bytes[i]) for i in left) - sum(len(pair.b_bytes[i]) for i in right)):
            (left if gap < 0 else right).append((a if gap < 0 else b).pop())
        groups.append((left, right))
    return groups


def test_alignment_matches_a_walk_over_every_text(spark, files):
    texts, pair = odd_texts(), TokenizerPair(*files)
    groups = [groups_of(pair, t) for t in texts]
    links = [[(x, y) for left, right in g for x in left for y in right] for g in groups]
    counts, best = Counter(pair for found in links for pair in set(found)), defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    rows = count_links(materialize_table(align_texts(frame(spark, texts), *files), "aligned"), *files).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        g, found = groups[r.doc_id], links[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(found))
        assert r.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g)
        assert (r.n_best, r.count_sum) == (sum(counts[p] == best[p[0]] for p in found), sum(counts[p] for p in found))
