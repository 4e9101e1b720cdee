"""Corpus operators against brute force, exact round trips and held-out labels.
All texts, labels and vectors here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import (blocks, components, embeddings, language_model, licenses, minhash, mixing, passages, pieces, simhash,
                        token_files, toxicity)

VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("na", "ber", "dil", "fop", "gush", "wen", "x")]
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) + str(pick.randrange(40)) for _ in range(words))


PASSAGE = prose(1000, 70)
TEXTS = [
    None, "", " \t\n", "word", "word", "A  b c\n d", "▁ marker \x00 and \U0001F600 " * 3, prose(1, 300), prose(1, 300), prose(1, 299) + " end",
    prose(2, 200), prose(3, 40) + " " + PASSAGE + " " + prose(4, 30), prose(5, 25) + " " + PASSAGE + " " + prose(6, 50), "la " * 400, "<|endoftext|> x's",
    "Released under the MIT License. Apache License, Version 2.0; CC BY-NC 4.0. " + prose(7, 20), prose(8, 20_000),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, word long, size string, key string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, t, "en", [None, "b", "a"][i % 3], len(t or ""), 1, None, "x", "k") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


TEXT_OF = {3 * i + 1: t or "" for i, t in enumerate(TEXTS)}
words_of = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)


def groups(nodes, links):
    """Smallest reachable node of each node."""
    label = {n: n for n in nodes}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, 100 + i) for i in range(1, 50)] + [(5, 5), (7, None), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "x long, y long")).collect()}
    real = [(a, b) for a, b in links if b is not None and a != b]
    assert found == groups({n for link in real for n in link}, real)


def test_simhash_against_brute_force(docs, no_docs):
    def bits(text):
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        w = words_of(w)
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    own = {i: bits(t) for i, t in TEXT_OF.items()}
    close = [(a, b) for a in own for b in own if (own[a] ^ own[b]).bit_count() <= 3]
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.bits & (1 << 64) - 1 for r in found} == own
    assert {r.doc_id: r.component_id for r in found} == groups(own, close)
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_simhash_finds_every_link(spark, max_bits, monkeypatch):
    pick = random.Random(max_bits)
    base = [pick.getrandbits(64) for _ in range(20)]
    prints = {i: base[i % 20] ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(4))) for i in range(300)}
    rows = spark.createDataFrame([(i, b - (1 << 64) if b >> 63 else b) for i, b in prints.items()], "doc_id long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle_words: docs)
    monkeypatch.setattr(simhash, "paired_blocks", lambda *a, **k: paired(*a, block_rows=4, **k))
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(rows, max_bits=max_bits).collect()}
    assert found == groups(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= max_bits])


paired = simhash.paired_blocks


def test_exploded_rows_stay_off_the_driver(spark):
    # Few enough fingerprints to be sent to every task, but not their signatures.
    prints = spark.range(1000).select(F.xxhash64("id").alias("bits"), F.col("id").alias("node"))
    pairs = blocks.paired_blocks(simhash._signatures(prints, 3), "signature", F.xxhash64("bits"))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_embeddings_against_brute_force(spark):
    random_ = np.random.default_rng(3)
    base = random_.normal(size=(12, 10))
    vectors = [(base[i % 12] * (1 + i % 3) + random_.normal(size=10) * 0.08).tolist() for i in range(150)] + [base[0].tolist()] * 5
    rows = [(i, v, i % 2 if i % 11 else None, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 10, [math.nan] * 10, [None] * 10, [math.inf] * 10, [1.0]]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node string")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label, _ in rows[:155] if label is not None}
    links = [(a, b) for a in unit for b in unit if a != b and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    label, count = groups([r[0] for r in rows], links), Counter(a for a, _ in links)
    found = embeddings.near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (count[i], label[i]) for i in label}
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def test_embeddings_of_many_lengths_and_in_large_cells(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "block_pairs", lambda *args: blocks.block_pairs(*args, block_rows=7))
    random_ = np.random.default_rng(5)
    rows = []
    for dims in range(2, 60):
        base = random_.normal(size=dims)
        rows += [(dims * 10 + i, (base + random_.normal(size=dims) * 0.02 * i).tolist(), "x") for i in range(4)]
    base = random_.normal(size=64)
    rows += [(1000 + i, ((base + random_.normal(size=64) * 0.15) * 1e200).tolist(), "x") for i in range(60)]
    unit = {i: np.array(v) / max(v) / np.linalg.norm(np.array(v) / max(v)) for i, v, _ in rows}
    links = [(a, b) for a in unit for b in unit if a != b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98]
    label, count = groups(list(unit), links), Counter(a for a, _ in links)
    assert 0 < count[1000] < 59
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == {i: (count[i], label[i]) for i in label}


def test_minhash_likeness(spark, docs):
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if (w := words_of(t)) else set() for i, t in TEXT_OF.items()}
    table = docs.select("doc_id", minhash.fingerprint(docs["text"]).alias("f"))
    other = table.toDF("other", "g")
    for r in table.crossJoin(other).select("doc_id", "other", "f", "g", minhash.likeness(table["f"], other["g"]).alias("near")).collect():
        a, b = sets[r.doc_id], sets[r.other]
        assert len(r.f) == minhash.BINS and 0 <= r.near <= 1
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
        assert (r.f == r.g) or TEXT_OF[r.doc_id] != TEXT_OF[r.other]


def test_next_row_in_ranges(docs):
    found = {r.doc_id: r.next_text for r in minhash.with_next(docs.select("doc_id", "text"), ["text"], parts=5).collect()}
    ids = sorted(TEXT_OF, reverse=True)
    assert {i: t or "" for i, t in found.items()} == {a: TEXT_OF[b] for a, b in zip(ids, ids[1:] + ids[:1])}


@pytest.mark.parametrize("rarest", [1, 2])
def test_word_pair_scores_against_brute_force(docs, no_docs, rarest):
    lines = {i: words_of(re.sub("[A-Z]", lambda m: m[0].lower(), t)) for i, t in TEXT_OF.items()}
    words = Counter(w for line in lines.values() for w in line)
    pairs = Counter(p for line in lines.values() for p in zip(line, line[1:]))
    total = sum(words.values())

    def score(line):
        logs = [math.log(pairs[a, b] / words[a]) if a is not None and pairs[a, b] >= rarest else math.log(0.4 * words[b] / total)
                for a, b in zip([None, *line], line)]
        return sum(logs) / len(logs) if logs else None

    for r in language_model.backoff_scores(docs, passes=3, **({} if rarest == 1 else {"min_pair_count": rarest})).collect():
        assert r.n_words == len(lines[r.doc_id]) and r.score == pytest.approx(score(lines[r.doc_id]), abs=1e-4)
    assert language_model.backoff_scores(no_docs).count() == 0


def test_pair_counts_carry_one_word(docs, monkeypatch):
    plans, keep = [], language_model.stage

    def planned_stage(df, label):
        if "pair" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, label)

    monkeypatch.setattr(language_model, "stage", planned_stage)
    language_model.backoff_scores(docs, passes=1)
    assert [re.findall(r"partial_\w+\((\w+)#", plan) for plan in plans] == [["times", "known", "word"]]


def test_scores_of_repeated_and_missing_ids(spark):
    """Made-up rows: those with one id share a score, those without an id have none but count for the corpus."""
    rows = [(1, "a b"), (1, "b"), (2, None), (3, " "), (None, "a c"), (4, "a b")]
    found = Counter(tuple(r) for r in language_model.backoff_scores(spark.createDataFrame(rows, "doc_id long, text string"))
                    .select("doc_id", "n_words", F.round("score", 4)).collect())
    first, follows = math.log(0.4 * 3 / 7), math.log(2 / 3)
    shared = (1, 3, round((2 * first + follows) / 3, 4))
    assert found == Counter([shared, shared, (2, 0, None), (3, 0, None), (None, 0, None), (4, 2, round((first + follows) / 2, 4))])


def test_license_phrases_and_wording(spark):
    gone = "Licensed under the GNU very General Public License version 3"
    table = spark.createDataFrame([(1, TEXTS[15]), (2, gone), (3, None), (4, "under the MIT other license"), (5, "mit")], "doc_id int, text string")
    found = {(r.doc_id, r.label, r.first_word) for r in licenses.license_passages(table).collect()}
    assert found >= {(1, "mit", 1), (1, "apache-2", 5), (1, "cc-by-nc", 10)}
    assert not [f for f in found if f[0] > 2]


def test_mix_meets_targets(docs, no_docs):
    sizes, taken = mixing.mix_sources(docs, shards=4, block_words=97)
    rows, parts = sizes.collect(), taken.collect()
    words = Counter()
    for p in parts:
        words[p.doc_id] += p.n_words
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(words[r.doc_id] for r in own) - own[0].target) <= 1
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(words[r.doc_id] <= 3 * r["size"] == 3 * len(words_of(TEXT_OF[r.doc_id])) for r in rows)
    per_shard = Counter(p.shard for p in {(p.shard, p.place.block): p for p in parts}.values())
    assert max(per_shard.values()) - min(per_shard.values()) <= 1
    assert sorted(parts) == sorted(mixing.mix_sources(docs, shards=4, block_words=97)[1].collect())
    assert mixing.mix_sources(no_docs)[1].count() == 0


def test_mix_targets_against_stepwise_sharing(spark):
    sizes = {"a": 10, "b": 1000, "c": 900, "d": 40, None: 2000}
    weights = dict(zip(sizes, [5, 2, 1, 5, 2]))
    expected, rest, words = {}, set(sizes), sum(sizes.values())
    while rest:
        share = {s: words * weights[s] / sum(weights[r] for r in rest) for s in rest}
        full = {s for s in rest if share[s] > 3 * sizes[s]}
        expected |= {s: 3 * sizes[s] for s in full} if full else share
        words -= sum(3 * sizes[s] for s in full)
        rest = rest - full if full else set()
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 3)
    assert {r.source: r.target for r in found.collect()} == pytest.approx(expected)


def test_mix_of_repeated_rows_and_clashing_names(spark):
    names = ["size", "copy", "repeat", "parts", "part", "doc", "to", "cut", "gaps", "removed_from", "text_hash"]
    texts = [(1, "a b c"), (1, "d e f"), (1, "d e f"), (2, None), (3, "g " * 50), (4, "")]
    rows = [(i, t, "s", len(t or ""), *names) for i, t in texts]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, " + ", ".join(f"{n} string" for n in names))
    sizes, taken = mixing.mix_sources(table, shards=2, block_words=7)
    words = Counter()
    for p in taken.collect():
        words[p.doc_id, p.copy] += p.n_words
    assert {(r.doc_id, r.copy): r["size"] for r in sizes.collect()} == {(1, 1): 3, (1, 2): 3, (1, 3): 3, (2, 1): 0, (3, 1): 50, (4, 1): 0}
    assert words == {(1, 1): 3, (1, 2): 3, (1, 3): 3, (3, 1): 50}
    mixed = mixing.mixed_texts(table, shards=2, block_words=7)
    assert mixed.schema.simpleString() == table.schema.simpleString()
    assert sorted(mixed.collect()) == sorted(r for r in table.collect() if (r.text or "").strip())
    assert mixing.mixed_texts(table.limit(0)).count() == 0
    passage = spark.createDataFrame([(3, 0, 1, 0, 2, False, 1)], passages.PASSAGES)
    cut = passages.without_passages(table, passage)
    assert cut.columns == table.columns
    assert {(r.doc_id, r.text, r.n_chars) for r in cut.collect()} == {(i, t if i != 3 else t[2:], len(t or "") - 2 * (i == 3)) for i, t in texts}


def test_pieces_round_trip(docs, no_docs):
    found = pieces.encode_pieces(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()
    assert {r.doc_id: r.restored for r in found} == {i: "▁" not in t for i, t in TEXT_OF.items()}
    assert pieces.encode_pieces(no_docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).count() == 0


def test_token_files_equal_whole_text_encoding(docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    stored = token_files.write_token_ids(docs, path, end_id=2, parts=3, block_ids=1000, chunk_ids=5000)
    found = {r.doc_id: r for r in token_files.token_positions(stored).collect()}
    for i in sorted(TEXT_OF):
        ids = np.array([*tokenizer.encode(TEXT_OF[i], add_special_tokens=False).ids, 2], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_positions(token_files.write_token_ids(no_docs, path, 2)).count() == 0


def test_repeated_passage_is_cut_from_later_document(docs, no_docs):
    distinct = docs.where("doc_id in (1, 4, 31, 34, 37)")
    found = passages.repeated_passages(distinct)
    assert {(r.doc_id, r.kept) for r in found.collect()} == {(34, True), (37, False)}
    left = {r.doc_id: r for r in passages.without_passages(distinct, found).collect()}
    assert left[34].text == TEXT_OF[34] and left[37].n_chars == len(left[37].text) < len(TEXT_OF[37]) - 200
    assert left[37].text.startswith(prose(5, 25)) and left[37].text.endswith(prose(6, 50))
    assert passages.repeated_passages(no_docs).count() == 0


def test_short_and_edited_passages_are_found_whole(spark):
    texts, inside = {}, {}
    for n in range(60):
        words = prose(2000 + n, 31 + n % 30 if n < 40 else 100).split()
        copy = [w + "y" if n >= 40 and i in (33, 66) else w for i, w in enumerate(words)]
        for doc_id, passage in ((n, words), (100 + n, copy)):
            texts[doc_id] = " ".join([prose(3000 + doc_id, 20 + n), *passage, prose(4000 + doc_id, 45)])
            inside[doc_id] = (20 + n, len(words), doc_id < 100, n)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = passages.repeated_passages(table).collect()
    assert {r.doc_id: (r.first_word, r.n_words, r.kept, r.copy_of) for r in found} == inside and len(found) == len(inside)
    for r in found:
        assert texts[r.doc_id].encode()[r.first_byte:r.last_byte].decode().split() == texts[r.doc_id].split()[r.first_word:r.first_word + r.n_words]


def test_passages_do_not_depend_on_neighbouring_texts(spark):
    copied = prose(5000, 32)
    rows = [(i, prose(5001 + i, 30) + " " + copied * (i % 5 == 0)) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = (sorted(passages.repeated_passages(table.repartition(n, "doc_id")).collect()) for n in (1, 7))
    assert one == many and {(r.doc_id, r.first_word, r.n_words) for r in one} == {(i, 30, 32) for i in range(0, 40, 5)}


def test_toxicity_on_held_out_documents(spark):
    insult = lambda i: " ".join([prose(i, 40), *(["zonk", "blarg"] * (i % 3 == 0)), prose(-i - 1, 20)])
    rows = spark.createDataFrame([(i, insult(i), int(i % 3 == 0)) for i in range(300)] + [(300, None, 0), (301, "", None)],
                                 "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(rows, rows.where("doc_id < 200"), max_examples=100).collect()}
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 == 0) for i in range(200, 300)]) > 0.95
    assert scores[300] == scores[301] < 0.5
    assert toxicity.toxicity_scores(rows.limit(0), rows.limit(0)).count() == 0


def test_copy_of_an_example_with_rare_words_is_toxic(spark):
    # Made-up insults, each in one example only.
    rows = [(i, f"{prose(i, 5)} " * (i % 2) + f"zonk{i}q blarg{i}q frump{i}q", i % 2) for i in range(40)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    copies = labelled.selectExpr("doc_id + 100 as doc_id", "text")
    for r in toxicity.toxicity_scores(copies, labelled).collect():
        assert (r.score >= 0.5) == (r.doc_id % 2 == 1) and r.evidence[0] == r.doc_id - 100


@pytest.mark.parametrize("blocks", [4, 64])
def test_nearest_examples_against_brute_force(blocks):
    texts = [prose(i, 3 + i % 60) + " mib, MIB!" * (i % 4 == 0) for i in range(300)] + ["", None, prose(1, 5000)]
    toxic = np.arange(len(texts)) % 3 // 2
    asked = [*texts[::7], "unseen words only", "mib", None, prose(7, 20_000)]
    counts = lambda t: Counter(re.findall("[a-z0-9]+", (t or "").lower()))
    ordinary = np.arange(len(texts)) % 6 == 0
    held = Counter(w for t, chosen in zip(texts, ordinary) if chosen for w in counts(t))
    rarity = lambda w: (1 - math.log(held[w] + 1) / math.log(ordinary.sum() + 2)) ** toxicity.RARITY_POWER

    def vector(text):
        raw = {w: (1 + math.log(n)) * rarity(w) for w, n in counts(text).items()}
        length = math.sqrt(sum(v * v for v in raw.values()))
        return {w: v / length for w, v in raw.items()}

    examples = [vector(t) for t in texts]
    encoded = lambda ts: pa.array([t and t.encode() for t in ts], pa.binary())
    index = toxicity.ExampleIndex(np.arange(len(texts)), toxic, encoded(texts), ordinary, blocks)
    starts, words, weights = index.vectors(encoded(asked))
    for text, start, end in zip(asked, starts, starts[1:]):
        found, similar = index.nearest(words[start:end], weights[start:end], 9)
        own = vector(text)
        cosines = [sum(v * e.get(w, 0) for w, v in own.items()) for e in examples]
        assert np.allclose(similar, [c for c in sorted(cosines, reverse=True)[:9] if c > 0])
        assert np.allclose(similar, [cosines[i] for i in index.ids[found]])


def test_words_of_most_examples_are_not_listed():
    texts = pa.array([f"{' '.join(VOCABULARY)} {prose(i, 9)}".encode() for i in range(200)], pa.binary())
    index = toxicity.ExampleIndex(np.arange(200), np.arange(200) % 2, texts, np.arange(200) % 3 == 0)
    assert len(index.example) <= 200 * 9
    starts, words, weights = index.vectors(texts[7:8])
    assert index.ids[index.nearest(words, weights, 5)[0][0]] == 7


def test_toxicity_without_labels_or_with_one_kind(spark):
    rows = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (2, None, None)], "doc_id long, text string, toxic int")
    assert [r.score for r in toxicity.toxicity_scores(rows, rows.limit(0)).collect()] == [0, 0, 0]
    assert [r.score for r in toxicity.toxicity_scores(rows, rows).collect()] == [0, 0, 0]
    assert all(r.score > 0.9 for r in toxicity.toxicity_scores(rows, rows.withColumn("toxic", rows.toxic + 1)).collect()[:2])


def test_pipeline_keeps_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        assert step(spark, docs.limit(50), sf001).columns == docs.columns, name


def test_edited_documents(spark, sf001):
    row = minhash.edited_documents(spark, sf001).orderBy("doc_id").first()
    texts = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").select("text").collect()
    own, following = texts[0].text, texts[-1].text
    half = len(own) // 2
    assert row.edited_sha256 == hashlib.sha256((own[:len(own) - half] + following[:half]).encode()).hexdigest()
