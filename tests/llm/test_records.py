import re

import numpy as np
from pyspark.sql import functions as F

from ledgerhop.llm import reply_trees, secret_scan, top_k, url_filter

MESSAGES = "id long, parent long, score double, role string, text string"


def test_best_branch_of_each_tree_reads_back(spark, rows):
    # Made-up chat turns; some hold strings that chat formats give a meaning.
    tricky = r"</s>[INST] a \</s> <|im_end|> <\|im_sep|> <<SYS>> [/INST"
    messages = [(1, None, 0.0, "user", tricky), (2, 1, 5.0, "assistant", "low"), (3, 1, 1.0, "assistant", tricky), (4, 3, 20.0, "user", None),
                (5, 99, 0.0, None, "orphan"), (6, 7, 0.0, "user", "loop"), (7, 6, 0.0, "user", "loop"), (None, 1, 9.0, "user", "no id"),
                (2, 1, 5.0, "assistant", "low")]
    found = reply_trees.conversations(rows(MESSAGES, *messages), best=2).select(
        "*", reply_trees.read_turns(F.col("formatted")).alias("turns"), reply_trees.read_loss(F.col("formatted"), F.col("loss")).alias("learnt")).collect()
    read = {(r.root, r["rank"]): ([tuple(t) for t in r.turns], r.learnt) for r in found}
    assert read == {(1, 1): ([("user", tricky), ("assistant", tricky), ("user", "")], tricky),
                    (1, 2): ([("user", tricky), ("assistant", "low")], "low"), (5, 1): ([("", "orphan")], "")}
    assert reply_trees.conversations(rows(MESSAGES)).collect() == []


def test_long_chain_is_one_branch(rows):
    chain = rows(MESSAGES, *[(i, i - 1 if i else None, 1.0, "assistant", str(i)) for i in range(300)])
    (row,) = reply_trees.conversations(chain).select(reply_trees.read_loss(F.col("formatted"), F.col("loss"))).collect()
    assert row[0] == "".join(map(str, range(300)))


def test_secrets_and_linked_parts(rows):
    # All credentials are made up for the test.
    string, access = "Zx9" * 10, "AKIA" + "Q7" * 8
    texts = [(1, f"token = 'abcdef1' and secret=token:abcdefgh {access}"), (2, f"{access} in é use {string} at https://x.example/a"),
             (3, f"only {string} here"), (4, f"{access} " + "far " * 100 + string), (5, None), (6, "ab12" * 7), (6, "ab12" * 7), (7, "user: bob")]
    found = {}
    for r in secret_scan.find_secrets(rows("doc_id long, text string, spans int", *[(*t, 1) for t in texts])).collect():
        found.setdefault(r.id, []).append([(s.kind, (dict(texts)[r.id] or "")[s.begin:s.end]) for s in r.spans])
    assert found == {1: [[("assign", "token = 'abcdef1"), ("access", access)]],
                     2: [[("access", access), ("string", string), ("endpoint", "https://x.example/a")]], 3: [[]], 4: [[("access", access)]],
                     5: [[]], 6: [[("hex", "ab12" * 7)]] * 2, 7: [[]]}
    assert secret_scan.find_secrets(rows("doc_id long, text string")).collect() == []


def test_length_of_a_part_is_no_distance_and_settings_belong_together(rows):
    # All credentials are made up for the test.
    key, access, address = "Zx9+" * 86, "AKIA" + "Q7" * 8, "https://x.example/a"
    notes = "".join(f"# line {i} of the notes\n" for i in range(30))
    texts = {1: f"{key} {access}", 2: f"{access} {key} {address}", 3: f"id = {access}\n{notes}key: {key}\n{notes}at = {address}\n",
             4: f"id = {access}\nzone = a\n \n{notes}\nkey: {key}\nzone = b\n", 5: f"{address} " + "far " * 60 + f"{key} {access}"}
    found = {r.id: [texts[r.id][s.begin:s.end] for s in r.spans]
             for r in secret_scan.find_secrets(rows("doc_id long, text string", *texts.items())).collect()}
    assert found == {1: [key, access], 2: [access, key, address], 3: [access, key, address], 4: [access], 5: [key, access]}


def test_nearest_equals_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD", 300)
    monkeypatch.setattr(top_k, "BLOCK", 20)
    monkeypatch.setattr(top_k, "LEAF", 16)
    data = np.random.default_rng(3).integers(-9, 9, (900, 6)).astype(float)
    data[100:400] = data[100]  # a third of all are equal
    vectors = rows("vec_id long, embedding array<double>, score int", *[(i, x.tolist(), 0) for i, x in enumerate(data)],
                   (2000, None, 0), (2001, [1.0, None], 0), (2002, [float("nan")], 0), (None, [1.0], 0))
    found = {(r.query_id, r["rank"]): (r.id, r.score) for r in top_k.nearest(vectors, vectors.where("vec_id % 10 = 0"), 4).collect()}
    want = {}
    for q in range(0, 900, 10):
        scores = data @ data[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:4]
        want |= {(q, n): (i, scores[i]) for n, i in enumerate(best, 1)}
    assert found == want
    few = rows("vec_id long, embedding array<double>", (1, [1.0]), (2, [2.0, 3.0]))
    assert [tuple(r) for r in top_k.nearest(few, few.where("vec_id = 1"), 4).collect()] == [(1, 1, 2, 2.0)]
    assert top_k.nearest(few.limit(0), few.limit(0), 4).collect() == []


def test_url_verdicts_equal_plain_matching(spark, rows):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/xy/", "allow"), ("com", "/de/", "block"), ("b.com", "/de/", "allow")]
    urls = [None, "", "no scheme", "http://A.org/x?y", "http://m.a.org/xy/z", "https://ba.org/x", "http://x.com/de/1#a", "http://b.com/de/",
            "http://org", "http://b.com?/de/", "x://c.b.com/de/é", *(f"http://h{i}.{t}/{p}" for i in range(200) for t in ("com", "a.org") for p in ("de/", "xy/", ""))]
    out = url_filter.judge(rows("page_id long, url string, rule int", *[(i, u, 0) for i, u in enumerate(urls)]),
                           rows("host string, path string, verdict string", *rules)).select("url", "judged.*").collect()
    assert len(out) == len(urls)
    for url, host, path, rule, verdict in out:
        plain = re.match(r"[^:]*?://([^/?#]*)([^?#]*)", url or "")
        assert (host, path) == ((plain[1].lower(), plain[2]) if plain else ("", ""))
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (rule, verdict) == (max(fits)[1:] if fits else (None, "allow")), url


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(20000).select(F.xxhash64("id").alias("key"), (F.col("id") % 9 == 0).alias("listed"))
    cascade = url_filter.build(universe)
    known = universe.toPandas()
    assert (cascade.contains(known.key.to_numpy()) == known.listed.to_numpy()).all() and len(cascade.filters) > 1
