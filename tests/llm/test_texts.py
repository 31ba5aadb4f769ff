import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerhop.llm import bpe, exact_dedup, language_model, mixing, quality, queries

DOCS = "doc_id long, text string, source string, n_chars long"


def test_tokens_equal_the_library_and_decode(rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    random.seed(1)
    letters = "ab hé'stΣ日1!?-\n\t\u00a0\u0301İ"
    texts = [None, "", " ", "a" * 5000, "hahahahahaha " * 3, "I'll it's WE'VE", "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
             *("".join(random.choices(letters, k=random.randint(1, 80))) for _ in range(300))]
    out = bpe.encode_decode(rows("doc_id long, text string, ids string", *[(i, t, "x") for i, t in enumerate(texts)]), queries.vocabulary())
    for row in out.collect():
        want = library.encode(texts[row.id] or "", add_special_tokens=False).ids
        assert row.ids == want and row.decoded == library.decode(want, skip_special_tokens=False), texts[row.id]
    assert bpe.encode_decode(rows("doc_id long, text string"), queries.vocabulary()).collect() == []


def test_exact_copies_and_odd_rows(rows):
    long = " ".join(f"word{i}" for i in range(20000))
    texts = [(5, long), (3, long.replace(" ", "\n \t")), (4, long + "."), (7, None), (6, ""), (8, " "), (2, "é"), (2, "é"), (None, "é")]
    out = exact_dedup.exact_duplicates(rows("doc_id long, text string, recipe int", *[(*t, 1) for t in texts])).collect()
    assert sorted((r.id or 0, r.keep_id, r.group_size, r.kept) for r in out) == [
        (0, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True), (3, 3, 2, True), (4, 4, 1, True), (5, 3, 2, False), (6, 6, 2, True),
        (7, 6, 2, False), (8, 8, 1, True)]
    assert {r.text_sha256 for r in out if r.id in (3, 5)} == {hashlib.sha256(long.encode()).hexdigest()}
    assert exact_dedup.exact_duplicates(rows("doc_id long, text string")).collect() == []


def test_chunks_hold_all_bytes_and_follow_the_content():
    random.seed(2)
    data = random.randbytes(200_000)
    for sample in (b"", b"x", data, b"a" * 100_000):
        parts = exact_dedup.chunks(sample)
        assert b"".join(parts) == sample and all(len(p) <= exact_dedup.LONGEST for p in parts)
    assert len(set(exact_dedup.chunks(data)) & set(exact_dedup.chunks(b"new beginning" + data))) > 20


def test_identifiers_stand_for_one_chunk_each(rows):
    texts = rows("doc_id long, text string", (1, "one"), (2, "two"), (3, "one"), (4, None))
    assert exact_dedup.ambiguous(texts, 0).isEmpty()
    assert exact_dedup._identifier(b"one", 0) != exact_dedup._identifier(b"one", 1)


def test_mix_reaches_targets(rows):
    docs = [(i, "w " * (1 + i % 7), ("a", "b", "c", None)[i % 4], 0) for i in range(4000)] + [(9000, None, "empty", 0), (9001, "x", "", 0)]
    out = mixing.mix(rows(DOCS, *docs)).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in out:
        taken[r.source] += r.mix.copies * r.mix.size
        size[r.source] += r.mix.size
        target[r.source] = r.mix.target
        assert 0 <= r.mix.copies <= 3
    assert len(out) == len(docs) and math.isclose(sum(target.values()), sum(size.values()))
    assert target[""] == 3 and target["empty"] == 0 and math.isclose(target["a"] * 3, target[None] * 2)  # "", a, b, c, empty, NULL
    assert all(abs(taken[s] - target[s]) < 0.1 * target[s] for s in ("a", "b", "c", None))
    assert mixing.repeated(mixing.mix(rows(DOCS, *docs))).count() == sum(r.mix.copies for r in out)
    assert mixing.mix(rows(DOCS)).collect() == []


def test_model_predicts_held_out_text_better_than_counts(rows):
    random.seed(4)
    tongues = [[f"{a}{b}{end}" for a in "bcdfg" for b in "aeiou"] for end in "nrst"]
    docs = [(i, " ".join(random.choices(tongues[i % 4], k=200)), None, 0) for i in range(300)]
    docs += [(900, None, None, 0), (901, "", None, 0), (902, "Never seen", None, 0), (902, "Never seen", None, 0)]
    out = {}
    for r in language_model.score_texts(rows(DOCS, *docs), F.col("doc_id") % 5 != 2).collect():
        out.setdefault(r.id, []).append(r)
    words = {i: [*(t or "").lower().split(), None] for i, t, *_ in docs}
    counts = Counter(w for i, t in words.items() if i % 5 != 2 for w in t)
    total = sum(counts.values())
    for i, found in out.items():
        want = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words[i])
        assert all((r.n_tokens, r.n_known, r.train_tokens) == (len(words[i]), sum(counts[w] > 0 for w in words[i]), total) for r in found)
        assert all(math.isclose(r.base_score, want, rel_tol=1e-9) and r.score < 0 for r in found)
    assert len(out[902]) == 2
    held = [r[0] for r in out.values() if r[0].held_out and r[0].id < 300]
    assert sum(r.score for r in held) > 0.9 * sum(r.base_score for r in held)
    assert language_model.score_texts(rows(DOCS), F.lit(True)).collect() == []


def test_context_decides_between_rare_words(rows):
    random.seed(8)
    pairs = [(f"a{i}x", f"b{i}x") for i in range(300)]   # all of one class, so most have no slot of their own
    fixed = lambda n: " ".join(" ".join(pair) for pair in random.choices(pairs, k=n))
    docs = [(i, fixed(400), None, 0) for i in range(150)]
    likely = [random.choice(pairs) for _ in range(300)]
    seconds = [b for _, b in likely]
    docs += [(1000, " ".join(f"{a} {b}" for a, b in likely), None, 0),
             (1001, " ".join(f"{a} {b}" for (a, _), b in zip(likely, seconds[1:] + seconds[:1])), None, 0)]
    found = {r.id: r for r in language_model.score_texts(rows(DOCS, *docs), F.col("doc_id") < 1000).where("held_out").collect()}
    assert math.isclose(found[1000].base_score, found[1001].base_score)
    assert found[1000].score - found[1001].score > 0.2 * 300


def test_gradients_are_summed_by_row():
    draw = np.random.default_rng(5)
    for row in (draw.integers(0, 9000, 5000), np.minimum(draw.zipf(1.3, 5000), 1 << 30), np.full(5000, 7), np.arange(3)):
        values = draw.normal(size=(len(row), 6)).astype(np.float32)
        found, total = language_model.sums_by_row(row, values)
        want = np.zeros((len(found), 6))
        np.add.at(want, np.argsort(found)[np.searchsorted(np.sort(found), row)], values)
        assert sorted(found.tolist()) == sorted(set(row.tolist())) and np.allclose(total, want, atol=1e-3)


def test_tokens_do_not_depend_on_the_parts_in_which_texts_are_split(monkeypatch):
    texts = pa.array(["One two", None, "", "three " * 50, "four", " ", "Two one."])
    whole = language_model.tokens(texts)
    monkeypatch.setattr(language_model, "WORD_BYTES", 8)
    assert all((a == b).all() for a, b in zip(whole, language_model.tokens(texts)))
    assert whole[1].tolist() == [0] * 3 + [1, 2] + [3] * 51 + [4] * 2 + [5] + [6] * 3


def test_findings_on_tokens_travel_compactly():
    draw = np.random.default_rng(3)
    found = [np.arange(0, 60_000, 3), draw.integers(0, 200, 20_000), draw.normal(size=20_000)]
    packed = language_model._packed(found, language_model._FOUND)
    text, count, own = language_model._unpacked(packed, language_model._FOUND)
    assert (text == found[0]).all() and (count == found[1]).all() and np.allclose(own, found[2])
    assert len(pa.compress(packed, codec="lz4_raw", asbytes=True)) < 7 * len(text)   # of 16 bytes a token


def test_quality_of_unseen_texts(rows):
    random.seed(6)
    words = [a + b + c for a in "bdfg" for b in "aeiou" for c in "lmnr"]
    def text(good):
        chosen = random.choices(words, k=60)
        return " ".join(chosen) if good else " ".join(w.upper() + "!!" for w in chosen)
    docs = [(i, text(i % 3 > 0), i % 3 > 0) for i in range(600)]
    table = rows("doc_id long, text string, quality int", *[(i, t, int(q)) for i, t, q in docs])
    model = quality.fit(table.where("doc_id < 400"), "quality")
    unseen = table.where("doc_id >= 400").select("quality", quality.quality(model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in unseen]) > 0.98
    odd = rows("text string, n_chars double", (None, None), ("", float("nan")), ("x" * 3_000_000, 1.0))
    scores = [r[0] for r in odd.select(quality.quality(quality.FactorisationMachine(1), metadata=("n_chars",))).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores) and scores[0] == pytest.approx(scores[1])
