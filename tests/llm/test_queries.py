"""Query functions over small folders of tables, against plain Python versions.

All texts, keys and conversations here are made up for the tests.
"""

import random
import re
from hashlib import sha256

import pytest

from ledgerhop.llm import queries

SPACE = "\x20\x09-\x0d"
DOCS = "doc_id long, text string, source string, lang string, n_chars int, spans string"


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture
def folder(rows, tmp_path):
    def write(texts, sources=lambda i: "s"):
        data = [(i, text, sources(i), "en", 1, "clash") for i, text in enumerate(texts)]
        rows(DOCS, *data).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path), data
    return write


def test_exact_copies(spark, folder):
    random.seed(1)
    base = ["", None, " ", "a b", "a  b", "a\tb\n", "A b", "é x", "é x", "long " * 30_000, "long  " * 30_000]
    base += [" ".join(random.choice("abc") for _ in range(3)) for _ in range(60)]
    path, data = folder(base)
    texts = {i: re.sub(f"[{SPACE}]+", " ", text or "") for i, text, *_ in data}
    groups = {}
    for i, text in texts.items():
        groups.setdefault(text, []).append(i)
    want = {(i, min(groups[t]), len(groups[t]), i == min(groups[t]), digest(t)) for i, t in texts.items()}
    out = queries.exact_duplicate_groups(spark, path).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in out.collect()} == want


def plain_targets(sizes):
    """Word targets by source: weights 1, 2, 3 share all words, none above three times a source's own."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    total, full = sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in full]
        left, share = total - sum(full.values()), sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / share > 3 * sizes[s]]
        if not over:
            return full | {s: left * weight[s] / share for s in open_}
        full |= {s: 3 * sizes[s] for s in over}


def test_source_mix(spark, folder):
    random.seed(2)
    names = ["b", "a", "é", None, "Z", ""]
    texts = [random.choice(("word ", "two\twords\n")) * random.randrange(1, 40) for _ in range(3000)] + [None, "", "x " * 50_000]
    path, data = folder(texts, lambda i: names[min(5, int(random.expovariate(0.8)))])
    size = {i: len(re.findall(f"[^{SPACE}]+", text or "")) for i, text, *_ in data}
    sizes = {}
    for i, _, source, *_ in data:
        sizes[source] = sizes.get(source, 0) + size[i]
    targets, taken = plain_targets(sizes), dict.fromkeys(sizes, 0)
    source = {row[0]: row[2] for row in data}
    out = queries.source_mix(spark, path).collect()
    assert len(out) == len(data)
    for r in out:
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[source[r.doc_id]])
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert 0 <= r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
        taken[source[r.doc_id]] += r.taken
    longest = max(size.values())
    assert all(abs(taken[s] - targets[s]) <= 0.2 * targets[s] + longest for s in sizes)
    assert sorted(queries.source_mix(spark, path).collect()) == sorted(out)


def plain_secrets(text):
    patterns = (("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
                ("access", "(AKIA[A-Z0-9]+)", 1, 20), ("hex", "([0-9a-f]+)", 1, 24))
    found = [(m.start(), kind, name, m.end()) for kind, (name, pattern, group, least) in enumerate(patterns)
             for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return [f"{name}:{start}:{end}" for start, _, name, end in sorted(found)]


def test_secret_spans(spark, folder):
    random.seed(3)
    parts = ["password", "PassWd", "api_key", "apikey", "token", '"', "'", ":", "=", " ", "  ", "hunter22", "a1b2", "AKIA", "ABCDEFGHIJ234567",
             "0123456789abcdef", "deadbeefdeadbeef", "é", "𝄞", "\n", "secret: ", "x.y/z+w"]
    path, data = folder(["".join(random.choice(parts) for _ in range(random.randrange(40))) for _ in range(400)]
                        + [None, "", "word " * 40_000 + "token=abcdef1"])
    out = {r.doc_id: r for r in queries.secret_spans(spark, path).collect()}
    assert len(out) == len(data)
    for i, text, *_ in data:
        spans = plain_secrets(text or "")
        assert out[i].base_sha256 == digest(",".join(spans))
        assert [out[i].n_assign, out[i].n_access, out[i].n_hex] == [sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")]
        assert set(spans) <= set(out[i].spans.split(",")) | {""}


def test_formatted_conversations_read_back(rows):
    random.seed(4)
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "\\", "&lt;", " ", "\n", "ok", "é", "<", ">"]
    chats = {i: [(t, "user" if t % 2 == 0 else "assistant", "".join(random.choice(parts) for _ in range(random.randrange(9))) or None)
                 for t in range(random.randrange(1, 7))] for i in range(60)}
    chats[99] = [(0, "user", "x " * 100_000), (1, "assistant", "y " * 100_000)]
    data = [(i, *turn, "clash") for i, turns in chats.items() for turn in turns]
    random.shuffle(data)
    out = {r.conv_id: r for r in queries.conversation_digests(rows("conv_id long, turn int, role string, text string, formatted string", *data)).collect()}
    assert out.keys() == chats.keys()
    for i, turns in chats.items():
        learnt = "".join(text or "" for _, role, text in turns if role == "assistant")
        assert (out[i].n_turns, out[i].turns_sha256) == (len(turns), digest("".join(f"{role}\n{text or ''}\n" for _, role, text in turns)))
        assert (out[i].loss_chars, out[i].loss_sha256) == (len(learnt), digest(learnt))
