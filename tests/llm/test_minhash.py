import random

from pyspark.sql import functions as F

from ledgerhop.llm.minhash import as_text, fingerprint, likeness


def shared(a, b):
    """Share of five-word runs that both texts have, counted plainly."""
    def runs(text):
        words = text.lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    a, b = runs(a), runs(b)
    return len(a & b) / len(a | b)


def likenesses(rows, pairs):
    found = rows("a string, b string", *pairs).select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))))
    return [r[0] for r in found.collect()]


def test_likeness_follows_shared_runs_for_short_and_long_texts(rows):
    random.seed(2)
    pairs = []
    for size in (6, 12, 30, 80, 300, 1000, 3000):
        for kept in (0, 0.5, 0.8, 0.95, 1):
            for _ in range(6):
                words = [f"w{random.randrange(10 ** 6)}" for _ in range(size)]
                cut = int(size * kept)
                pairs.append((" ".join(words), " ".join(words[:cut] + [f"x{random.randrange(10 ** 6)}" for _ in range(size - cut)])))
    errors = [found - shared(a, b) for found, (a, b) in zip(likenesses(rows, pairs), pairs)]
    assert max(map(abs, errors)) < 0.16
    assert abs(sum(errors) / len(errors)) < 0.02


def test_odd_texts(rows):
    texts = [None, "", " \n\t ", "one", "One", "one two three four", "a " * 200_000, "a b c d e", "Été à la mer", "a b c d e"]
    out = [r[0] for r in rows("text string", *[(t,) for t in texts]).select(as_text(fingerprint(F.col("text")))).collect()]
    assert all(len(x) == 256 for x in out)
    assert out[0] == out[1] == out[2] and out[3] == out[4] and out[7] == out[9]
    assert len(set(out)) == 6
    assert likenesses(rows, [("", None), ("one", "ONE")]) == [1.0, 1.0]
    assert max(likenesses(rows, [("", "one"), ("one", "two"), (None, "a b c d e f")])) < 0.2
    assert rows("text string").select(fingerprint(F.col("text"))).collect() == []
