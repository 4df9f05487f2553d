"""Hash trees against a plain one over all rows."""

import random
from hashlib import sha256
from zlib import crc32

from pyspark.sql import functions as F

from carveout.llm import merkle_manifest as merkle
from carveout.sources.scratch import Scratch

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def reduce(nodes):
    """Root of some nodes, and for each the siblings on its way, by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 2
            paths[i].append((nodes[first:place], nodes[place + 1 : first + 2]))
            at[i] = place // 2
        nodes = [H(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def fold(node, path):
    for left, right in path:
        node = H(*left, node, *right)
    return node


def brute(rows):
    """``rows``: id, source, lang, n_chars, text."""
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[lang] = own, *reduce([leaf(r) for r in own])
    root, above = reduce([trees[lang][1] for lang in langs])
    out = []
    for lang, over in zip(langs, above):
        own, subroot, paths = trees[lang]
        for r, path in zip(own, paths):
            path = path + over
            proof = H(*[d for left, right in path for d in left + right])
            tampered = r[0] is not None and crc32(str(r[0]).encode()) % 7 == 0 and r[3] is not None
            folded = fold(leaf((*r[:3], r[3] + 1, r[4])) if tampered else leaf(r), path)
            out.append((r[0], leaf(r), subroot, root, proof, folded, folded == root))
    return out


def corpus():
    rng = random.Random(3)
    langs = ["en"] * 60 + ["de"] * 9 + ["é", "Z", "", None, None]
    rows = [(i * 3 - 40, rng.choice(["a", None, ""]), rng.choice(langs), rng.choice([0, 7, None]), rng.choice(["tëxt", "", None])) for i in range(150)]
    return [*rows, (5000, "x", "alone", 1, "y" * 100_000), (None, None, None, None, None), rows[0], rows[0], (rows[1][0], "other", *rows[1][2:])]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def proofs(spark, docs):
    """Proofs of all documents; some lengths are falsified for the test."""
    now = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    rows = merkle.digested(docs.withColumn("now", now), "lang", "doc_id", ["doc_id", "source", "lang", "n_chars", "text"], {"n_chars": "now"})
    return [tuple(r) for r in merkle.manifest(rows, Scratch(spark)).collect()]


def test_proofs_equal_those_of_one_plain_tree(spark):
    rows = corpus()
    got = proofs(spark, spark.createDataFrame(rows, SCHEMA).select("text", "n_chars", "lang", "doc_id", "source"))
    assert sorted(got, key=str) == sorted(brute(rows), key=str)


def test_a_part_of_several_blocks(spark):
    n = merkle.FAN_OUT**merkle.LEVELS * 2 + 5
    text = F.col("id").cast("string")
    found = F.sha2(F.when(F.col("id") % 7 == 0, F.concat(text, F.lit("!"))).otherwise(text), 256)
    rows = spark.range(n).select(F.lit("en").alias("part"), F.col("id").alias("key"), F.sha2(text, 256).alias("leaf"), found.alias("found"))
    got = merkle.manifest(rows, Scratch(spark)).orderBy("key").collect()
    leaves = [H(str(i)) for i in range(n)]
    root, paths = reduce(leaves)
    assert len(got) == n and {(r.subroot, r.root) for r in got} == {(root, root)}
    for i in [0, 1, 77, n // 2, n - 2, n - 1]:
        assert got[i].proof_sha256 == H(*[d for left, right in paths[i] for d in left + right])
        assert got[i].folded_root == fold(H(f"{i}!") if i % 7 == 0 else leaves[i], paths[i])
    assert all(r.verified == (r.key % 7 != 0) for r in got)


def test_no_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "s", "en", 3, "abc", "x", 9)], SCHEMA + ", root string, pos int")
    ((_, leaf, subroot, root, proof, _, verified),) = proofs(spark, docs)
    assert leaf == subroot == root and proof == H() and verified
    assert proofs(spark, docs.limit(0)) == []
