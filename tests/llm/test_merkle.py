from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerhop.llm.merkle import folded, manifest, row_digest

SCHEMA = "doc_id long, lang string, leaf string, place int, row string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def root_of(level):
    while len(level) > 1:
        level = [digest("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return level[0]


@pytest.mark.parametrize("height", [1, 2, 12])
def test_roots_and_proofs_of_trees_of_many_sizes(rows, height):
    sizes = {None: 1, "": 2, "Z": 3, "a": 9, "b": 16, "é": 33}
    data = [(100 - i, lang, digest(f"{lang} {i}"), i, "x") for lang, size in sizes.items() for i in range(size)]
    out = manifest(rows(SCHEMA, *data), height=height).withColumn("end", folded(F.col("row.leaf"), F.col("proof"))).collect()
    subroots = {lang: root_of([x[2] for x in reversed(data) if x[1] == lang]) for lang in sizes}
    root = root_of([subroots[lang] for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))])
    assert sorted((tuple(r.row) for r in out), key=str) == sorted(data, key=str)
    assert all(r.subroot == subroots[r.row.lang] and r.root == r.end == root for r in out)


def test_a_changed_row_no_longer_leads_to_the_root(rows):
    docs = rows("doc_id long, lang string, text string", *[(i, "en", f"text {i}") for i in range(20)])
    found = manifest(docs.select("doc_id", "lang", row_digest(F.col("text")).alias("leaf")))
    changed = found.select("root", folded(row_digest(F.concat(F.lit("text "), F.col("row.doc_id"), F.lit("!"))), F.col("proof")).alias("end"))
    assert changed.where("root = end").count() == 0


def test_odd_rows(rows):
    repeated = [(None, None, digest("a"), 1, None)] * 3 + [(5, "en", digest("b"), 1, None), (5, "en", digest("a"), 2, None)]
    out = manifest(rows(SCHEMA, *repeated)).withColumn("end", folded(F.col("row.leaf"), F.col("proof"))).collect()
    assert len(out) == 5 and all(r.end == r.root for r in out)
    assert manifest(rows(SCHEMA)).collect() == []
    single = manifest(rows(SCHEMA, repeated[3])).first()
    assert (single.root, single.subroot, single.proof) == (digest("b"), digest("b"), [])


def test_row_digest_tells_null_from_text(rows):
    out = rows("a string, b int", (None, 12), ("-", 12), ("", 12), ("é", None)).select(row_digest(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in out] == [digest(x) for x in ("-2:12", "1:-2:12", "0:2:12", "2:é-")]
