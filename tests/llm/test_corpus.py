"""Corpus jobs against brute force, round trips and held-out rows.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from registrar.llm import (exact_duplicates, fingerprints, mixing, near_duplicates, packing, repeated_passages, shards,
                           token_counts, token_files, tokens, toxicity)
from registrar.llm.shingles import shingle
from registrar.llm.tokens import tokenizer_file
from registrar.session import ensure_checkpoint_dir, materialize_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, position long, class string"


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(n))


LONG = words(1, 400)
TEXTS = [LONG, LONG.replace(" ", "\n", 3), LONG + " end", words(2, 60) + "\n" + words(3, 30), words(4, 5) + "\n" + words(3, 30),
         None, "", "one  two   three ", "Ünïcode, naïve\tcafé\r\n", words(5, 3000), words(6, 90), words(6, 90)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, 0, 7, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", "en", "s1", 0, 7, "x"), rows[-1]], SCHEMA).repartition(3)


def test_token_files_round_trip(spark, docs):
    folder = f"{ensure_checkpoint_dir(spark)}/round-trip"
    token_files.write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), length=64)
    tokenizer, start = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0
    rows = token_files.read_token_documents(spark, folder).orderBy("start").collect()
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_plain_call(name):
    """Texts with special names and runs of different white space."""
    tokenizer, encoder, r = Tokenizer.from_file(tokenizer_file(name)), tokens.TextEncoder(tokenizer_file(name)), random.Random(2)
    parts = ["a", "b'll", "7x", " ", " ", " ", "\u00a0", "\n", "\t", "é", "<|endoftext|>", "<|startoftext|>", "漢"]
    for text in ["a <|endoftext|> b", "b \u00a0 \u00a0", *("".join(r.choices(parts, k=r.randint(0, 12))) for _ in range(3000))]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_counts_are_greedy():
    pieces = [bytes([b]) for b in b"abcd"] + [b"ab", b"abcd", b"bcd", b"cda"]
    counter, r = token_counts.PieceCounter(pieces), random.Random(1)
    for _ in range(500):
        word, at, count = bytes(r.choices(b"abcd", k=r.randint(0, 12))), 0, 0
        while at < len(word):
            at, count = at + max(len(p) for p in pieces if word.startswith(p, at)), count + 1
        assert counter.count(word) == count


@pytest.mark.parametrize("weights", [
    [5.0, 3.0, 2.0], [0.999, 0.001], [1000.0, *(316.2 + i for i in range(20))], [1.618 ** i for i in range(12)],
    [math.sqrt(n) for n in (3, 50, 700, 8000, 90000, 100001, 1000003)]])
def test_sources_stay_within_a_block_of_their_weight(spark, monkeypatch, weights):
    """Against the given weights, and against one schedule from the first slot to the last."""
    monkeypatch.setattr(mixing, "PERIOD", 700)
    slots, shares = 6000, [w / sum(weights) for w in weights]
    rows = mixing.schedule_blocks(spark, shares, slots).orderBy("slot").collect()
    done, expected = [0] * len(shares), []
    for slot in range(slots):
        chosen = min((math.ceil((k + 1) / w - 1e-6), i) for i, (k, w) in enumerate(zip(done, shares)) if math.floor(k / w + 1e-6) <= slot)[1]
        expected.append((slot, chosen, done[chosen]))
        done[chosen] += 1
    assert [tuple(r) for r in rows] == expected
    for i, share in enumerate(shares):
        taken = np.cumsum([r.number == i for r in rows])
        assert np.abs(taken - np.arange(1, slots + 1) * share).max() < 1


def test_mixed_documents_follow_given_weights(spark):
    rows = [(i, "a" if i < 200 else "b" if i < 260 else None if i < 300 else "unweighted") for i in range(310)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 1.0), ("absent", 5.0), ("unweighted", 0.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, block_docs=2).orderBy("position").collect()
    assert [r.position for r in mixed] == list(range(310)) and {r.doc_id for r in mixed} == set(range(310))
    for end in range(2, 120, 2):
        taken = Counter(r.source for r in mixed[:end])
        assert abs(taken["a"] - end / 4) < 2 and abs(taken["b"] - end / 2) < 2 and abs(taken[None] - end / 4) < 2
    assert {r.source for r in mixed[-10:]} == {"unweighted"} and {r.source for r in mixed[-100:-10]} == {"a"}


def test_mixing_places_every_row_once(docs):
    assert sorted(r.position for r in mixing.mix_sources(docs, block_docs=2).collect()) == list(range(docs.count()))


def test_near_duplicates(docs):
    groups = {r.doc_id: r.group_id for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[10] == groups[11] == 10
    assert groups[3] == 3 and groups[4] == 4 and groups[5] == groups[6] == 5 and groups[9] == 9


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    """Copies of one text with more or fewer words changed, so that many are close to the threshold."""
    monkeypatch.setattr(near_duplicates, "STRIDE", 4)
    monkeypatch.setattr(near_duplicates, "CHUNK_TEXTS", 16)
    r, base, texts = random.Random(3), words(7, 200).split(), []
    for i in range(120):
        changed = r.choice((1, 3, 6, 12, 30))
        texts.append(" ".join(f"w{i}x{at}" if r.random() < changed / 200 else word for at, word in enumerate(base)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = shingle(texts)
    having = Counter(found.hashes.tolist())
    weight = np.array([n * (1 - 0.25 * math.log(having[h]) / math.log(len(texts))) for h, n in zip(found.hashes.tolist(), found.counts)])
    sets = [dict(zip(found.hashes[i:j].tolist(), weight[i:j].tolist())) for i, j in zip(found.starts, found.starts[1:])]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = sum(min(w, sets[b].get(h, 0)) for h, w in sets[a].items())
            if common >= 0.8 * (sum(sets[a].values()) + sum(sets[b].values()) - common):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) > 10
    assert {x.doc_id: x.group_id for x in near_duplicates.find_near_duplicates(table).collect()} == dict(enumerate(group))


def test_shingle_weights_do_not_depend_on_partitions(spark, monkeypatch):
    texts = [words(i, 12) + (" " + words(900, 8) if i % 30 == 0 else "") + (" " + words(901, 6) if i % 3 else "") + (
        " " + words(902 + i // 3, 6) if i % 3 != 1 else "") for i in range(900)]
    having = Counter(shingle for text in texts for shingle in {tuple(text.split()[i: i + 5]) for i in range(len(text.split()) - 4)})
    factors = {" ".join(s): 1 - 0.25 * math.log(n) / math.log(900) for s, n in having.items()}
    assert 0 < sum(1 < n < 4.5 for n in having.values())
    monkeypatch.setattr(near_duplicates, "BLOCK_CHARS", 8000)
    for parts in (1, 40):
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(parts)
        rows = near_duplicates.with_bands(table.withColumn("text_id", F.xxhash64("text")), 900, sum(map(len, texts))).collect()
        assert len(rows) == 900
        for row in rows:
            own = {" ".join(texts[row.doc_id].split()[i: i + 5]) for i in range(len(texts[row.doc_id].split()) - 4)}
            expected = {shingle([s]).hashes[0]: factors[s] for s in own}
            (hashes, weights), = near_duplicates.weigh_texts([texts[row.doc_id]], [row.documents], 900)
            np.testing.assert_allclose(weights, [expected[h] for h in hashes], rtol=1e-5)


def test_units_are_told_apart_by_numbers(docs):
    """Digests make up most of what is shuffled, so they take eight bytes."""
    units = repeated_passages.list_units(docs.select(F.lit(1).cast("long").alias("row_key"), "doc_id", "text"))
    assert dict(units.dtypes)["digest"] == "bigint"
    assert units.where("doc_id in (10, 11)").select("digest").distinct().count() == 1


def test_one_row_of_each_near_group_is_kept(spark):
    near = words(1, 100)
    rows = [(5, near), (5, near), (7, near + " end"), (None, near), (None, words(2, 50)), (None, words(2, 50)), (8, None), (8, "")]
    found = near_duplicates.find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.group_size, r.doc_id or 0, r.group_id or 0) for r in found if r.kept) == [(2, 0, 0), (2, 8, 8), (4, 5, 5)]


def test_line_breaks_part_words_where_white_space_has_no_ids():
    encoder = tokens.TextEncoder(tokenizer_file("word_bpe_49k.json"))
    text = "one\ntwo  two\n\n one's\tend \n"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert set(encoder.parted) == {"one", "two", "", "one's\tend"}
    assert tokens.TextEncoder(tokenizer_file("byte_bpe_50k.json")).parted is None


def test_packing_covers_every_token_once(docs):
    pieces = packing.pack_documents(docs.where("doc_id < 11"), tokenizer_file("word_bpe_49k.json"), length=256).collect()
    for key, at in (("doc_id", "start"), ("sequence_id", "offset")):
        for value in {p[key] for p in pieces}:
            own, end = sorted((p for p in pieces if p[key] == value), key=lambda p: p[at]), 0
            for p in own:
                assert p[at] == end
                end += p.length
            assert end == own[0].doc_tokens if key == "doc_id" else end <= 256


def test_sequences_follow_the_mix(spark, monkeypatch):
    """The rare source has the last ids and the longest texts, yet the first quarter of the sequences has its share."""
    monkeypatch.setattr(packing, "STRETCH", 200)
    rows = [(i, words(i, 40 + i % 50 + 60 * (i >= 1200)), "rare" if i >= 1200 else "common") for i in range(1600)]
    docs = materialize_table(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3), "unmixed")
    mixed = materialize_table(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    order = [r.doc_id for r in mixed.orderBy(corpus_pipeline.written_place()).collect()]
    assert sorted(order) == list(range(1600)) and order != sorted(order)
    pieces = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert sorted({p.doc_id for p in pieces}) == list(range(1600))
    place, last = {doc_id: at for at, doc_id in enumerate(order)}, max(p.sequence_id for p in pieces)
    assert np.corrcoef([p.sequence_id for p in pieces], [place[p.doc_id] for p in pieces])[0, 1] > 0.9
    early = [p.doc_id >= 1200 for p in pieces if p.sequence_id < last / 4]
    assert abs(np.mean(early) - np.mean([doc_id >= 1200 for doc_id in order[:400]])) < 0.1
    for sequence in range(last + 1):
        end = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert 0 < end <= 2048


def test_fingerprints(docs):
    own = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in fingerprints.compare_edited(own, buckets=3).collect()}
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[i - 1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
    assert rows[10].fingerprint == rows[11].fingerprint and rows[11].near_next == 1
    assert abs(rows[9].near_edited - 0.5) < 0.2


def test_repeated_passages_keep_the_first(docs):
    rows = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert rows[3].text == TEXTS[3] and rows[4].text == TEXTS[4].split("\n")[0] and rows[5].text is None
    span = rows[4].removed[0]
    assert TEXTS[4][span.start:span.end] == words(3, 30) and span.first_doc_id == 3


def test_repeated_passages_equal_a_scan_of_all_units(spark):
    """Runs of sentences, clauses and lines that other documents have, wherever the lines break."""
    r, pool, seen, expected, rows = random.Random(5), [[words(50 * i + j, r_words) for j, r_words in enumerate((3, 4, 3, 5, 9, 3))] for i in range(6)], {}, {}, []
    for i in range(-1, 60):
        units = [words(1000 + i, r.randint(3, 9))]
        for k in range(r.randint(1, 3)):
            passage, start = r.choice(pool), r.randint(0, 3)
            units += passage[start: start + r.randint(1, 5)] + [words(2000 + 9 * i + k, r.randint(3, 6))] * r.randint(0, 2)
        copied = [seen.setdefault(unit, (i, at)) != (i, at) for at, unit in enumerate(units)]
        kept, at = [], 0
        while at < len(units):
            end = at + 1
            while end < len(units) and copied[end] == copied[at]:
                end += 1
            if not copied[at] or len(" ".join(units[at:end]).split()) < 8:
                kept += units[at:end]
            at = end
        doc_id = None if i < 0 else i
        expected[doc_id] = " ".join(kept).split()
        rows.append((doc_id, "".join(unit.upper() + r.choice((". ", ",  ", "\n", "!\r\n", "。", ";\u00a0")) for unit in units)))
    table = spark.createDataFrame([*rows, rows[9], rows[0]], "doc_id long, text string").repartition(3)
    found = repeated_passages.remove_repeated_passages(table, 8).collect()
    plain = re.compile("[^a-z]+")
    assert len(found) == len(rows) + 2 and all(plain.sub(" ", x.text.lower()).split() == expected[x.doc_id] for x in found)
    texts = dict(rows)
    for x in found:
        assert x.n_removed == len(x.removed or ())
        for span in x.removed or ():
            own, first = texts[x.doc_id][span.start: span.end], texts[span.first_doc_id][span.first_start:]
            assert plain.split(own.lower())[:3] == plain.split(first.lower())[:3]


def test_repeated_passages_leave_short_units_beside_them(spark):
    """A short unit at the end of a passage goes only if it belongs to the passage in the first document too."""
    passage = f"{words(1, 12)}, {words(2, 12)}. Well."
    rows = [(1, f"Yes. {words(3, 9)}."), (2, passage), (3, f"{words(4, 6)}. Yes. {passage} Yes. {words(5, 6)}."), (4, "Yes. Yes. " * 15)]
    found = {x.doc_id: x for x in repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[3].text == f"{words(4, 6)}. Yes. Yes. {words(5, 6)}." and (found[3].removed[0].first_doc_id, found[3].removed[0].first_start) == (2, 0)
    assert found[1].n_removed == found[2].n_removed == 0


def test_exact_duplicates(docs):
    rows = exact_duplicates.find_exact_duplicates(docs, runs=8, fan_in=2).collect()
    groups = {}
    for r in docs.collect():
        groups.setdefault("".join(c for c in r.text or "" if c not in " \t\n\x0b\f\r"), []).append((-len(r.text or ""), r.doc_id))
    for key, group in groups.items():
        digest = hashlib.sha256(key.encode()).hexdigest()
        found = [r for r in rows if r.text_sha256 == digest]
        assert len(found) == len(group) == found[0].group_size and sum(r.kept for r in found) == 1
        assert {r.keep_id for r in found} == {min(group, key=lambda x: (x[0], x[1] is None, x[1] or 0))[1]}


def test_shards_are_even(spark):
    many = spark.range(4000).selectExpr("id doc_id", "case when id % 3 = 0 then 'copy' else repeat('x', int(id % 50)) end text")
    rows = shards.assign_shards(many, 4).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 4
    for s in range(4):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_toxicity_on_held_out_rows(spark):
    rows = [(i, words(i, 40) + (" vile" if i % 5 == 0 else "") + (" cruel" if i % 10 == 0 else "")) for i in range(600)]
    texts = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0), int(i % 10 == 0)) for i in range(400)], "doc_id long, rude int, threat int")
    chain = toxicity.train_chain(texts, labels, ["rude", "threat"])
    scored = toxicity.score_categories(texts.where("doc_id >= 400"), chain).collect()
    assert all((r.rude_probability > 0.5) == (r.doc_id % 5 == 0) and (r.threat_probability > 0.5) == (r.doc_id % 10 == 0) for r in scored)


def test_empty_tables(docs):
    none = docs.where("false")
    for job in (mixing.mix_sources, near_duplicates.find_near_duplicates, fingerprints.compare_edited, shards.assign_shards,
                repeated_passages.remove_repeated_passages, exact_duplicates.find_exact_duplicates):
        assert job(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_pipeline_with_repeated_ids_and_clashing_columns(spark, tmp_path):
    texts = [words(i, 60) + (" vile cruel" if i % 4 == 0 else "") for i in range(80)]
    rows = [(i, t, f"s{i % 2}") for i, t in enumerate(texts)] + [(201, texts[1], "s1"), (202, texts[1] + " end", "s0"), (3, words(900, 50), "s0"), (None, words(901, 50), None), (None, texts[5], None)]
    docs = spark.createDataFrame([(*r, 7, "x", 0.9, "y") for r in rows], "doc_id long, text string, source string, place long, _known string, toxic_probability double, row string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = [p.doc_id for p in corpus_pipeline.run(spark, str(tmp_path)).collect() if p.start == 0]
    clean = {i for i in range(80) if i % 4}
    assert kept.count(3) == 2 and sum(i in (1, 201, 202) for i in kept) == 1
    assert len(kept) == len(clean) + 2 and clean - {1, 5} <= set(kept) and None in kept
