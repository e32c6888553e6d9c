"""Near words found by tree search against those found by trying every pair, on words made up for the tests."""

import random

import numpy as np
import pytest

from tallyspark.llm import spelling_variants

COLUMNS = "word string, n bigint"


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def vocabulary():
    draw, words = random.Random(11), set()
    while len(words) < 400:
        word = "".join(draw.choice("aabnét") for _ in range(draw.randrange(6, 10)))
        at = draw.randrange(len(word))
        words |= {word, word[:at] + word[at + 1:] + "b", word[:at] + "z" + word[at:], word[:at] + "ü" + word[at + 1:]}
    return {w: draw.choice([5, 6, 30, 31, 200, 5000]) for w in sorted(words)}


@pytest.mark.parametrize(("leaf", "block"), [(800, 4000), (8, 5)])
def test_forms_and_roots_equal_all_pairs(spark, monkeypatch, leaf, block):
    monkeypatch.setattr(spelling_variants, "LEAF", leaf)
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    counts, form = vocabulary(), {}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling_variants.variants(spark.createDataFrame(list(counts.items()), COLUMNS))
    assert {tuple(r) for r in found.collect()} == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[w] and form[form[w]] for w in counts)


def test_a_tree_deals_near_points_to_a_common_leaf():
    codes = spelling_variants.letters(np.array([w for w in vocabulary() if len(w) == 8]))
    found = spelling_variants.points(codes)
    tree = spelling_variants.fitted(found, 4, iter(range(1000)))
    home = {row: leaf for leaf, rows in spelling_variants.reached(tree, found, 0, 0) for row in rows}
    assert sorted(home) == list(range(len(found))) and len(set(home.values())) > 20
    reach = {(row, leaf) for leaf, rows in spelling_variants.reached(tree, found, 1, 1) for row in rows}
    for a, b in np.argwhere(np.abs(found[:, None] - found[None]).sum(2) <= 2):
        assert (a, home[b]) in reach
    assert len(reach) < len(found) * len(set(home.values())) / 2


def test_words_of_texts(spark):
    texts = ["Colour colour COLOUR, colouR colour's COLOUR", "color " * 4, None, "", "12 -- 漢字", "color", "Ångström " * 5]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, word string, n int")
    counted = spelling_variants.vocabulary(spelling_variants.word_runs(docs), min_length=5)
    assert {tuple(r) for r in counted.collect()} == {("colour", 6), ("color", 5), ("Ångström", 5)}
    found = {r["word"]: r for r in spelling_variants.variants(counted, times=1.2).collect()}
    assert (found["color"]["form"], found["color"]["n_near"], found["Ångström"]["form"], found["Ångström"]["n_near"]) == ("colour", 1, None, 0)
    assert spelling_variants.variants(counted.limit(0)).count() == 0
