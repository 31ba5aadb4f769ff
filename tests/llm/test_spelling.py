import random

import pytest
from pyspark.sql import functions as F

from ledgerhop.llm import spelling

WORDS = "word string, n long"


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(counts, times=2):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= times * counts[word]:
            form[word] = best
    out = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(out)


def found(rows, counts, **options):
    return sorted(map(tuple, spelling.variants(rows(WORDS, *counts.items()), **options).collect()))


@pytest.mark.parametrize("most_blocks", [4, spelling.MOST_BLOCKS])
def test_variants_equal_brute_force(rows, monkeypatch, most_blocks):
    monkeypatch.setattr(spelling, "MOST_BLOCKS", most_blocks)  # a full filter lets everything through to the join
    random.seed(4)
    counts = {}
    for _ in range(60):
        word = "".join(random.choice("abcé") for _ in range(random.randrange(1, 9)))
        for n in (1000, 300, 300, 90, 20, 3):
            counts[word] = n
            place = random.randrange(len(word))
            word = word[:place] + random.choice(("", "a", "é", word[place] * 2)) + word[place + 1:] or "b"
    assert found(rows, counts) == plain(counts)


def test_chains_ties_and_long_words(rows):
    long = "x" * 5000
    counts = {"aaaaa": 1, "aaaab": 2, "aaabb": 4, "aabbb": 8, "abbbb": 16, "bbbbb": 32, "tiezz": 2, "tieza": 4, "tiezb": 4,
              long: 5, long + "x": 10, long[:-1] + "𝄞": 1}
    assert found(rows, counts) == plain(counts)
    assert found(rows, {}) == []
    assert found(rows, {"alone": 3}) == [("alone", None, "alone", 3, 0, None)]
    with pytest.raises(ValueError):
        spelling.variants(rows(WORDS), times=1)


def test_vocabulary_of_texts(rows):
    docs = rows("text string, word string", ("Über ÜBER über-all, naïve NAÏVE naïve×2", "z"), ("naïve", None), (None, "z"), ("", "z"))
    words = docs.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    assert sorted(r.word for r in words.collect()) == sorted(["Über", "Über", "über", "all", "naïve", "naÏve", "naïve×", "naïve"])
    out = spelling.vocabulary(words, min_length=4, min_count=2).collect()
    assert {r.word: r.n for r in out}["naïve"] == 2
