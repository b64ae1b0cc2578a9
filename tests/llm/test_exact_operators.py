"""Operators with exact results against plain Python on small texts, odd rows included."""

import hashlib
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, packing, repeated_text, set_join, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, document string, node int, s string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose, copies, near copies, repeated words, and empty, null and very short ones."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)] + ["été", "Straße", "#tag", "a|b"]
    prose = [" ".join(rng.choices(vocabulary, k=rng.choice([12, 60, 250]))) for _ in range(30)]
    near = [" ".join(w if k % 67 else "changed" for k, w in enumerate(t.split())) for t in prose[:10]]
    mixed = [prose[0] + "\n" + prose[1] + "\n" + prose[0], "same line here\n\nsame line here\n", "the " * 40]
    return prose + near + prose[:4] + mixed + ["", None, "One", "one", "a b c d", " ", "x" * 3000, "y " * 1500]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Ids in another order than the rows; the other columns have names that the operators use inside."""
    rows = [((k * 7) % 101, t, "x", 1, None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(documents):
    return sorted((r.doc_id, r.text) for r in documents.collect())


def test_statistics(documents):
    got = {r.doc_id: r for r in documents.select("doc_id", text_statistics.text_statistics(F.col("text")).alias("t"))
           .select("doc_id", "t.*").collect()}
    for doc_id, text in by_id(documents):
        text = text or ""
        words = WORD.findall(text)
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        again = {j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(k, k + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(again))


def test_similar_groups(documents):
    sets = {}
    for doc_id, text in by_id(documents):
        words = WORD.findall(lower(text))
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= 80 * len(x | y):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_groups(documents).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}
    kept = set_join.keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_shared_passage_leaves_few_pairs_to_compare(spark, monkeypatch):
    """Made-up texts with one long passage in common and an ending of their own; two are near copies."""
    rng = random.Random(3)
    passage, *endings = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in [165] + [50] * 60]
    rows = [(k, f"{passage} {ending}") for k, ending in enumerate(endings)]
    rows.append((100, rows[7][1].rsplit(" ", 3)[0]))
    compared = []
    plausible = set_join._plausible
    monkeypatch.setattr(set_join, "_plausible", lambda pairs, sets: compared.append(pairs.count()) or plausible(pairs, sets))
    got = {r.doc_id: r.component_id for r in set_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {k: k for k in range(60)} | {100: 7}
    assert sum(compared) <= 10 * len(rows)


def test_repeated_text(documents):
    seen, want = set(), {}
    for doc_id, text in by_id(documents):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        spans = sum(k - 1 not in gone for k in gone)
        kept = bytes(c for k, c in enumerate(data) if k not in gone)
        want[doc_id] = (len(data), len(gone), spans, hashlib.sha256(kept).hexdigest())
    got = repeated_text.remove_repeated_text(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got} == want


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 40])
def test_benchmark_matches(spark, documents, texts, block_bytes):
    """With one block of items, and with one for nearly every item."""
    items = [("a", " ".join(texts[3].split()[2:17])), ("b", "ONE"), ("c", None), ("d", texts[4]), ("d", texts[4])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    found = decontamination.benchmark_matches(documents, benchmark, block_bytes=block_bytes)
    got = {r.document.doc_id: r.match for r in found.collect()}
    assert found.count() == documents.count()
    for doc_id, text in by_id(documents):
        words, hit, found = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if names := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= names
        assert (got[doc_id].n_words, got[doc_id].n_hit, got[doc_id]["items"]) == (len(words), len(hit), sorted(found))
    clean = decontamination.remove_benchmark_passages(documents, benchmark)
    assert clean.columns == documents.columns
    assert "One" not in {r.text for r in clean.collect()}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of public tokenizers")
def test_packing_round_trip(documents):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts with mixed white space and a spelled-out special token.
    odd = ["a \u00a0 \u00a0 b", "a\n \nb  c \t d ", " <|endoftext|> a<|endoftext|>\n b", "\0 a \0"]
    documents = documents.select("doc_id", "text").union(
        documents.sparkSession.createDataFrame(list(enumerate(odd, 1000)), "doc_id long, text string"))
    pieces = packing.pack_documents(documents).collect()
    for doc_id, text in by_id(documents):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert b"".join(p.tokens for p in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert {p.doc_tokens for p in own} == {len(ids)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + len(p.tokens) // 4
    assert all(n <= 1024 and n & (n - 1) == 0 for n in sequences.values())


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert set_join.keep_one_of_each_group(none).count() == 0
    assert repeated_text.remove_repeated_text(none).count() == 0
    assert decontamination.remove_benchmark_passages(documents, benchmark).count() == documents.count()
