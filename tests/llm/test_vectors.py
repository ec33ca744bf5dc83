"""Vector codes and clusters over small tables with odd rows, against plain loops over all entries."""

import hashlib
import math
import random

import numpy as np
import pytest

from churnwise.llm import centroids, vector_codes


def vectors(count: int) -> list[tuple]:
    dice = random.Random(5)
    centres = [[dice.gauss(0, 0.3) for _ in range(64)] for _ in range(5)]
    rows = [(i * 3, [x + dice.gauss(0, 0.05) for x in dice.choice(centres)], dice.choice([0, 1, None])) for i in range(count)]
    rows += [(900 + i, rows[i % 7][1], 1) for i in range(9)]  # repeated vectors
    odd = [None, [], [0.5] * 63, [math.nan] + [0.1] * 63, [math.inf] * 64, [None] + [0.1] * 63]
    return rows + [(2000 + i, vector, 0) for i, vector in enumerate(odd)] + [rows[0], (None, rows[1][1], 2)]


def plain_means(points, entries, chosen):
    for entry in range(len(entries)):
        own = [point for point, own in zip(points, chosen) if own == entry]
        if own:
            entries[entry] = [sum(column) // len(own) for column in zip(*own)]


def plain_nearest(point, entries):
    return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(entries))


def whole(row, scale):
    return [math.floor(scale * float(np.float32(x))) for x in row[1]]


@pytest.mark.parametrize("count", [0, 3, 150])
def test_codes_match_a_plain_search(spark, tmp_path, count):
    rows = vectors(count) if count > 3 else vectors(9)[:count]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    kept = [row for row in rows if row[1] and len(row[1]) == 64 and all(x is not None and math.isfinite(x) for x in row[1])]
    kept.sort(key=lambda row: (row[0] is None, row[0] or 0))
    points = [whole(row, 256) for row in kept]
    codes, errors, numbers = [""] * len(kept), [0] * len(kept), []
    for part in range(16):
        own = [point[part * 4 : part * 4 + 4] for point in points]
        entries = [list(x) for x in own[:64]]
        for _ in range(2):
            plain_means(own, entries, [plain_nearest(x, entries)[1] for x in own])
        for i, x in enumerate(own):
            error, entry = plain_nearest(x, entries)
            codes[i] += f"{entry:02x}"
            errors[i] += error
        numbers += [x for entry in entries for x in entry]
    digest = hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
    by_label = {label: sum(e for e, row in zip(errors, kept) if row[2] == label) for label in (0, 1, 2, None)}
    want = [(row[0], code, error, by_label[row[2]], digest) for row, code, error in zip(kept, codes, errors)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_search_finds_the_lowest_of_equal_entries():
    dice = np.random.default_rng(1)
    for _ in range(30):
        entries, points = dice.integers(-3, 4, (20, 2)), dice.integers(-4, 5, (200, 2))
        found, errors = vector_codes.nearest_entries(points, entries)
        distances = ((points[:, None] - entries) ** 2).sum(axis=2)
        assert (found == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()


@pytest.mark.parametrize("count", [0, 3, 150])
def test_clusters_match_plain_rounds(spark, tmp_path, count):
    rows = vectors(count) if count > 3 else vectors(9)[:count]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = centroids.embedding_clusters(spark, str(tmp_path)).collect()
    kept = [row for row in rows if row[1] and len(row[1]) == 64 and all(x is not None and math.isfinite(x) for x in row[1])]
    kept.sort(key=lambda row: hashlib.sha256(f"3:{'' if row[0] is None else row[0]}".encode()).hexdigest())
    points = [whole(row, 1024) for row in kept]
    entries = [list(x) for x in points[:8]]
    for _ in range(10):
        plain_means(points, entries, [plain_nearest(x, entries)[1] for x in points])
    near = [plain_nearest(x, entries) for x in points]
    digests = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in entries]
    want = [
        (row[0], cluster, distance, sum(d for d, c in near if c == cluster), sum(d for d, _ in near), digests[cluster])
        for row, (distance, cluster) in zip(kept, near)
    ]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_too_large_components_fail_clearly(spark):
    table = spark.createDataFrame([(1, [1e30] * 64)], "vec_id bigint, vector array<double>")
    with pytest.raises(OverflowError, match="too large"):
        centroids.cluster_vectors(table)
