"""Best unknown products against scores of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.recommend import best_unknown


def test_lists_equal_those_from_all_pairs(spark):
    rng = np.random.default_rng(5)
    # Made-up factors in whole numbers, so that many scores are equal.
    users, products = rng.integers(0, 4, (300, 3)), rng.integers(0, 9, (5_000, 3))
    known = {(u, int(p)) for u in range(0, 300, 2) for p in rng.integers(0, 5_000, 1 + 12 * u)}
    known |= {(0, p) for p in range(5_000) if p not in (7, 4_000)}
    frame = lambda rows: spark.createDataFrame([(i, list(map(float, r))) for i, r in enumerate(rows)], "id int, features array<float>")
    got = best_unknown(frame(users), frame(products), spark.createDataFrame(sorted(known), "user int, item int"), 4)
    lists = {r.user: [tuple(x) for x in r.best] for r in got.groupBy("user").agg(F.sort_array(F.collect_list(F.struct("rank", "item", "score"))).alias("best")).collect()}
    scores = (users @ products.T).astype(float)
    for u in range(300):
        free = [p for p in np.lexsort((np.arange(5_000), -scores[u])) if (u, p) not in known][:4]
        assert lists[u] == [(n, p, scores[u, p]) for n, p in enumerate(free, 1)]
