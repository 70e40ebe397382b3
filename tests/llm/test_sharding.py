from collections import Counter

import numpy as np

from screenlake.llm.sharding import CommunicationMatrix, hypergeometric, shuffle_into_shards


def test_exact_shards_of_every_row(documents):
    rows = [(i % 50 or None, None if i % 7 == 0 else f"t{i % 9}") for i in range(1003)]
    shards = shuffle_into_shards(documents(rows).repartition(5), 10, bucket_rows=30).collect()
    assert Counter((r["doc_id"], r["text"]) for r in shards) == Counter(rows)
    sizes = Counter(r["shard"] for r in shards)
    assert sorted(sizes.values()) == [100] * 7 + [101] * 3
    assert all(sorted(r["slot"] for r in shards if r["shard"] == s) == list(range(n)) for s, n in sizes.items())


def test_fewer_rows_than_shards(documents):
    assert sorted(r["slot"] for r in shuffle_into_shards(documents([(1, "a"), (1, "a")]), 5).collect()) == [0, 0]
    assert shuffle_into_shards(documents([]), 5).count() == 0


def test_matrix_has_exact_margins_in_any_order():
    rows, capacities = np.array([5, 0, 40, 17]), np.array([20, 20, 22])
    matrix = CommunicationMatrix(rows, capacities, seed=1)
    drawn = {p: matrix.row(p) for p in (2, 0, 3, 1)}
    assert [drawn[p].sum() for p in range(4)] == rows.tolist()
    assert sum(drawn.values()).tolist() == capacities.tolist()


def test_draws_for_large_populations():
    rng = np.random.default_rng(1)
    draws = [hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    expected = rng.hypergeometric(30, 70, 20, 4000)
    assert abs(np.mean(draws) - expected.mean()) < 0.15 and abs(np.std(draws) - expected.std()) < 0.15
    big = [hypergeometric(rng, 10**10, 3 * 10**10, 10**6) for _ in range(50)]
    assert abs(np.mean(big) - 250_000) < 500
