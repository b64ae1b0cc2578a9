"""Top-k search, manifest and source audit against plain Python on rows made up here, odd ones included."""

import hashlib
import math
import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import manifest, source_audit, top_scores

ROWS = "doc_id long, source string, lang string, text string, tree string, position int, value int"


def _vectors(count):
    """Random vectors with equal ones, so that scores tie, and rows that take no part."""
    rng = random.Random(3)
    rows = [(k * 3, [rng.gauss(0, 1) for _ in range(6)], "x") for k in range(count)]
    rows += [(1000 + k, rows[1][1], "copy") for k in range(15)]
    return rows + [(5000, None, ""), (5001, [1.0, None] + [0.0] * 4, ""), (5002, [math.nan] * 6, ""),
                   (5003, [math.inf] + [0.0] * 5, ""), (None, [1.0] * 6, ""), (5004, [2.0, -1.0], "short")]


def test_top_scores(spark, monkeypatch):
    # Smaller blocks, so that the few rows here are dealt into several.
    monkeypatch.setattr(top_scores, "VECTOR_BLOCK", 40)
    monkeypatch.setattr(top_scores, "QUERY_BLOCK", 7)
    rows = _vectors(120)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    vectors = top_scores.whole_vectors(table, "vec_id", "embedding", 1024)
    got = top_scores.top_scores(vectors, vectors.where("vec_id % 5 = 0"), 4).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows
             if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:4], 1)}
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want)


def test_top_scores_of_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (7, [0.5, 0.5])], "vec_id long, embedding array<double>")
    vectors = top_scores.whole_vectors(table, "vec_id", "embedding", 1024)
    assert [tuple(r) for r in top_scores.top_scores(vectors, vectors).orderBy("query_id").collect()] == [
        (0, 1, 7, 512 * 1024), (7, 1, 0, 512 * 1024)]
    nothing = vectors.where("vec_id < 0")
    assert top_scores.top_scores(nothing, nothing).count() == 0
    assert top_scores.top_scores(vectors, nothing).count() == 0
    assert top_scores.top_scores(nothing, vectors).count() == 0


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root, and for each leaf the siblings on its way up as (run, own place)."""
    proofs, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for k, place in enumerate(places):
            first = place // 8 * 8
            proofs[k].append((level[first:first + 8], place - first))
            places[k] = place // 8
        level = [_hash(*level[k:k + 8]) for k in range(0, len(level), 8)]
    return level[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest(spark, levels):
    rows = [(k * 7 % 199, "s", ("en", "de", None, "é")[min(k % 9, 3)], f"Text {k}", "t", 1, 2) for k in range(199)]
    rows += [(500, None, "alone", None, None, None, None), (501, "", "", "", "", 0, 0)]
    table = spark.createDataFrame(rows, ROWS)
    changed = F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text"))
    got = manifest.build_manifest(table, "doc_id", "lang", ["doc_id", "lang", "text"], {"text": changed}, levels)
    got = got.withColumn("again", manifest.fold(F.col("proof"), F.col("leaf"))).collect()

    def leaf(doc_id, lang, text):
        return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text)))

    languages = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    members = [sorted((r[0], r[3]) for r in rows if r[2] == x) for x in languages]
    trees = [_tree([leaf(i, x, text) for i, text in m]) for x, m in zip(languages, members)]
    root, upper = _tree([t[0] for t in trees])
    assert len(got) == len(rows)
    found = {r.doc_id: r for r in got}
    for x, m, (subroot, proofs), above in zip(languages, members, trees, upper):
        for (doc_id, text), proof in zip(m, proofs):
            row = found[doc_id]
            assert (row.leaf, row.subroot, row.root, row.again) == (leaf(doc_id, x, text), subroot, root, root)
            assert row.proof == ["".join(d if k != own else "_" for k, d in enumerate(run)) for run, own in proof + above]
            assert (row.folded_root == root) == (doc_id % 4 != 0 or text in (None, ""))


def test_manifest_of_one_row_and_none(spark):
    table = spark.createDataFrame([(None, None, None, None, None, None, None)], ROWS)
    row, = manifest.build_manifest(table, "doc_id", "lang", ["text"]).collect()
    assert (row.doc_id, row.proof, row.leaf) == (None, [], _hash("-"))
    assert row.root == row.subroot == row.folded_root == row.leaf
    assert manifest.build_manifest(table.limit(0), "doc_id", "lang", ["text"]).count() == 0


def _audit(rows, terms_of_source):
    words = [(lang or "", source or "", Counter(re.findall(r"[a-z\x80-\U0010ffff]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or "")))) for _, source, lang, text, *_ in rows]
    result = set()
    for lang in {w[0] for w in words}:
        spread = Counter(t for x, _, c in words if x == lang for t in c)
        kept = [t for t, n in spread.items() if n >= 3]
        count = {s: Counter() for x, s, _ in words if x == lang}
        for x, s, c in words:
            if x == lang:
                count[s].update(c)

        def smoothed(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: smoothed(c) for s, c in count.items()}
        q = smoothed(sum(count.values(), Counter()))
        for s in p:
            pairs = [(-sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept), o) for o in p if o != s]
            terms = [(-((p[s][t] - q[t])**2 // q[t]), t) for t in kept if count[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:terms_of_source])):
                result |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return result


def test_audit(spark):
    rng = random.Random(11)
    vocabulary = ["Alpha", "beta", "été", "Über", "x", "中文", "don't", "a1b"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = [(k, rng.choice(["s1", "s2", "s3", None]), rng.choice(["en", "de"]), " ".join(rng.choices(vocabulary, k=9)), "t", 1, 2)
            for k in range(80)]
    rows += [(200 + k, f"s{k % 3}", "en", rows[0][3], "t", 1, 2) for k in range(30)]
    rows += [(300, "empty", "en", "", "", 0, 0), (301, "s1", None, None, "", 0, 0), (302, "s2", "", "once", "", 0, 0)]
    table = spark.createDataFrame(rows, ROWS)
    got = [tuple(r) for r in source_audit.audit_sources(table, terms_of_source=5).collect()]
    assert set(got) == _audit(rows, 5)
    assert len(got) == len(set(got))
    con = duckdb.connect()
    con.register("documents", table.toPandas())
    assert set(con.sql(source_audit.AUDIT_SQL).fetchall()) == _audit(rows, 200)
    assert source_audit.audit_sources(table.limit(0)).count() == 0


def test_only_texts_with_copies_are_shuffled(spark):
    rows = spark.range(0, 40, 1, 4).selectExpr("'en' AS lang", "'a' AS source", "concat(spark_partition_id(), ' only ', id) AS text")
    copies = spark.range(6).selectExpr("'en'", "if(id < 4, 'a', 'b')", "'many'")
    found = source_audit.distinct_texts(rows.union(copies)).withColumn("task", F.spark_partition_id()).collect()
    assert {r.text: sorted(tuple(c) for c in r.copies) for r in found if r.text == "many"} == {"many": [("a", 4), ("b", 2)]}
    single = [r for r in found if r.text != "many"]
    assert len(single) == 40
    assert all(r.text.startswith(f"{r.task} ") and r.copies == [("a", 1)] for r in single)
