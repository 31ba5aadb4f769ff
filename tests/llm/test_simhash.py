import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerhop.llm import components
from ledgerhop.llm.components import connected_components
from ledgerhop.llm.simhash import close_links, codewords, fingerprint, near_duplicates


def reachable(nodes, linked):
    """Smallest node that each node reaches, by plain search."""
    out = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += [x for x in nodes if linked(node, x)]
    return out


def test_every_word_is_within_three_bits_of_its_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 5000)
    own, near = codewords(words)
    assert near.shape == (5000, 23)
    again, _ = codewords(words ^ 1)
    assert all(again == near[:, 0])
    assert len(np.unique(own)) > 2500 and own.max() < 4096
    assert max(len(set(row)) for row in np.column_stack([own, near]).tolist()) <= 6


@pytest.mark.parametrize("task_edges", [10, 500_000])
def test_components_of_chains_stars_and_loops(spark, rows, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (200, 200), (50, 39), (None, 3)]
    found = dict(connected_components(rows("a long, b long", *edges)).collect())
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 1, **{x: 100 for x in range(100, 130)}}
    assert connected_components(rows("a long, b long")).collect() == []


@pytest.mark.parametrize("at_once", [3, 20_000])
def test_links_connect_what_brute_force_connects(spark, rows, at_once):
    if at_once == 3:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")  # so that keys are cut into parts
    random.seed(3)
    prints = set()
    for _ in range(60):
        base = random.getrandbits(64)
        for _ in range(12):  # chains that drift away from where they began
            prints.add(base)
            for bit in random.sample(range(64), random.choice((1, 2, 3, 4, 4, 5, 6))):
                base ^= 1 << bit
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    for bits in (2, 4):
        want = reachable(signed, lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1") <= bits)
        found = dict(connected_components(close_links(rows("fingerprint long", *[(p,) for p in signed]), bits, at_once)).collect())
        assert {p: found.get(p, p) for p in signed} == want
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_fingerprint_follows_its_definition():
    def plain(text, k):
        words = text.encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(words[i:i + k]), 42) for i in range(max(1, len(words) - k + 1))] if words else []
        value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        return value - (1 << 64) if value >> 63 else value

    for text in ("", " \n ", "one", "One two three", "a b c d", "a b c d e", "x " * 50, "Le café\tÉTÉ noir et blanc " * 3):
        assert fingerprint(text, 4) == plain(text, 4)
    assert fingerprint(None, 4) == 0


def test_groups_of_near_copies_and_odd_rows(spark, rows):
    random.seed(5)
    words = [f"w{i}" for i in range(3000)]
    base = [random.choice(words) for _ in range(900)]
    near = base[:]
    near[450] = "changed"
    texts = [(9, " ".join(base), "x"), (4, " ".join(near), None), (5, None, "x"), (6, "", "x"), (7, "quite another text", "y"),
             (7, "quite another text", "y"), (8, " ".join(base).upper(), "x"), (None, "no id at all here", "x")]
    out = near_duplicates(rows("doc_id long, text string, fingerprint string", *texts)).collect()
    assert sorted((r.id or 0, r.component) for r in out) == [(0, None), (4, 4), (5, 5), (6, 5), (7, 7), (7, 7), (8, 4), (9, 4)]
    assert near_duplicates(rows("doc_id long, text string")).collect() == []
