"""Mixing sources to target weights."""

from collections import defaultdict

import pytest

from crashlens.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, key int"


def documents(spark, rows):
    """Rows with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, t, s, "x", 1) for i, t, s in rows], SCHEMA)


def plain_targets(sizes, weights, total, repeats):
    """Shares by weight; what is above a source's limit is shared again."""
    target, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), float(total)
    while open_:
        level = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if weights[s] * level >= repeats * sizes[s]}
        for s in above or open_:
            target[s] = repeats * sizes[s] if above else weights[s] * level
        left -= sum(target[s] for s in above)
        if not above:
            break
        open_ -= above
    return target


def test_every_source_gives_its_budget_to_the_word(spark):
    sizes = {"a": [3, 900, 40], "b": [1], "c": [7] * 60, "é": [11] * 9, None: [5, 0, 0], "z": []}
    rows = [(10 * i + n % 7, "w " * size if size else None, s) for i, s in enumerate(sizes) for n, size in enumerate(sizes[s])]
    rows += [(1, "twice  here\n", "c")] * 2 + [(None, " \t", "b"), (None, " ", "b")]
    docs = documents(spark, rows)
    weights = mixing.weights_in_turn(docs, (5, 2, 1))
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5, "b": 2, "c": 1, "é": 5, None: 2}
    got = mixing.mix_sources(docs, weights).collect()
    assert len(got) == len(rows)
    assert sorted(r.size for r in got) == sorted(len((t or "").replace(" ", "x").split()) for _, t, _ in rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert target == pytest.approx(plain_targets(size, {r.source: r.weight for r in weights.collect()}, sum(size.values()), 3))
    assert all(abs(taken[s] - target[s]) <= 0.5 and r.source_size == size[r.source] for s in target for r in got)
    # No document is read twice more often than another of its source.
    for r in got:
        if r["size"]:
            passes = target[r.source] // size[r.source]
            assert passes * r["size"] <= r.taken <= (passes + 1) * r["size"]


def test_mix_is_the_same_in_any_order_and_changes_with_the_seed(spark):
    rows = [(i, "word " * (i % 9 + 1), f"s{i % 2}") for i in range(300)]
    docs = documents(spark, rows)
    weights = spark.createDataFrame([("s0", 1.0)], "source string, weight double")
    first = {r.doc_id: r.taken for r in mixing.mix_sources(docs, weights, words=500).collect()}
    again = {r.doc_id: r.taken for r in mixing.mix_sources(documents(spark, rows[::-1]).repartition(7), weights, words=500).collect()}
    other = {r.doc_id: r.taken for r in mixing.mix_sources(docs, weights, words=500, seed=1).collect()}
    assert first == again != other
    assert sum(first.values()) == sum(other.values()) == 500
    assert not any(first[i] for i in range(1, 300, 2))


def test_training_rows_hold_the_words_taken(spark):
    docs = documents(spark, [(i, f" a{i}\n b{i}  c{i} ", "s") for i in range(20)] + [(99, "", "s")])
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    mix = mixing.mix_sources(docs, weights, words=100, keep_text=True)
    rows = mixing.training_rows(mix).collect()
    assert sum(len(r.text.split()) for r in rows) == 100
    whole = [r for r in rows if r.text == f" a{r.doc_id}\n b{r.doc_id}  c{r.doc_id} "]
    assert len(whole) == 33 and sum(r.text.split() == [f"a{r.doc_id}"] for r in rows) == 1


def test_tables_without_rows_or_words(spark):
    docs = documents(spark, [(1, None, None), (2, "", "a")])
    weights = mixing.weights_in_turn(docs, (5, 2, 1))
    assert [(r.taken, r.target) for r in mixing.mix_sources(docs, weights).collect()] == [(0, 0.0)] * 2
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0
