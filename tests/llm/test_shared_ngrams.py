"""Documents linked by shared n-grams, against a comparison of all pairs."""

import random

import numpy as np
import pytest

from churnwise.llm import shared_ngrams


def plain_components(rows: list[tuple]) -> dict:
    """Size and smallest reachable id of every document, from all pairs of whole shingle sets."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if x == group[i] else x for x in group]
    first = {x: min(row[0] for row, own in zip(rows, group) if own == x) for x in set(group)}
    return {row[0]: (len(own), first[x]) for row, own, x in zip(rows, sets, group)}


def odd_documents() -> list[tuple]:
    dice = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    passage = [dice.choice(words) for _ in range(60)]  # part of many documents
    texts = [None, "", " \n ", "One two", "one  TWO", "one two three four five", "one two three four five six", "x " * 50, "x " * 70]
    for _ in range(25):
        text = [dice.choice(words) for _ in range(dice.choice([9, 40, 150]))]
        if dice.random() < 0.6:
            text[5:5] = passage
        for _ in range(dice.choice([1, 2, 9])):  # copies that drift away from the first
            texts.append(" ".join(text))
            for _ in range(dice.randint(0, 3)):
                text[dice.randrange(len(text))] = dice.choice(words)
    texts += [texts[-1], " ".join(dice.choice(words) for _ in range(20_000))]
    dice.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("tree_size", [shared_ngrams.TREE_SIZE, 700])
def test_components_match_all_pairs(spark, tmp_path, monkeypatch, tree_size):
    monkeypatch.setattr(shared_ngrams, "TREE_SIZE", tree_size)  # the small one cuts neighbourhoods into blocks
    rows = odd_documents()
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = shared_ngrams.similar_documents(spark, str(tmp_path)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == plain_components(rows)
    assert len(found) == len(rows)


def test_tables_without_texts_and_rows_without_keys(spark):
    schema = "doc_id bigint, text string"
    assert shared_ngrams.linked_documents(spark.createDataFrame([], schema)).collect() == []
    text = "one two three four five six seven"
    rows = spark.createDataFrame([(None, text), (4, text), (4, text), (None, None), (None, None)], schema)
    found = sorted(map(tuple, shared_ngrams.linked_documents(rows).collect()), key=str)
    assert found == sorted([(None, 3, 4), (4, 3, 4), (4, 3, 4), (None, 0, None), (None, 0, None)], key=str)


def test_tree_walk_links_what_all_pairs_link(monkeypatch):
    monkeypatch.setattr(shared_ngrams, "TABLE_CELLS", 300)  # several walks over one tree
    dice = np.random.default_rng(2)
    for _ in range(60):
        base = np.arange(30)
        paths = [np.sort(dice.choice(base, dice.integers(18, 31), replace=False)) for _ in range(25)]
        sizes = np.array([len(path) + dice.integers(0, 3) for path in paths])
        group, want = np.arange(25), np.arange(25)
        for a, b in shared_ngrams.tree_links(paths, sizes):
            group[group == group[a]] = group[b]
        for i in range(25):
            for j in range(i):
                both = len(np.intersect1d(paths[i], paths[j]))
                if 100 * both >= 80 * (sizes[i] + sizes[j] - both):
                    want[want == want[i]] = want[j]
        assert ((group[:, None] == group) == (want[:, None] == want)).all()
