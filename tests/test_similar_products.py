"""Similar products against a comparison of all pairs, with shared accounts of every size."""

import random
from collections import defaultdict

import pytest

from starling.operators.similar_products import similar_products


def all_pairs(likes, k):
    fans = defaultdict(set)
    for user, product in likes:
        fans[product].add(user)
    found = set()
    for p, users in fans.items():
        near = [(-len(users & others) / len(users | others), -len(users & others), q) for q, others in fans.items() if q != p and users & others]
        found |= {(p, rank, q, -similarity, -common) for rank, (similarity, common, q) in enumerate(sorted(near)[:k], 1)}
    return found


def random_likes(seed):
    """Few users like much: some all products, some half of them, most only a few; many products have the same users."""
    rng = random.Random(seed)
    products = rng.sample(range(-(2**31), 2**31), 120) + [-(2**31), 2**31 - 1]
    likes = [(u, p) for u, share in enumerate((1, 0.7, 0.5, 0.2)) for p in products if rng.random() < share]
    likes += [(rng.randrange(10, 60), rng.choice(products[: rng.choice((5, 60))])) for _ in range(80)]
    return likes + likes[:20]


@pytest.mark.parametrize("few", [0, 3, 1000])
@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed, few):
    likes = random_likes(seed)
    rows = similar_products(spark.createDataFrame(likes, "user_id int, product_id int"), k=4, few=few).collect()
    assert {tuple(r) for r in rows} == all_pairs(likes, 4)
    assert len(rows) == len({(r.product_id, r.rank) for r in rows})


def test_products_without_common_users_give_no_row(spark):
    for likes in ([], [(1, 1), (2, 2), (2, 2)]):
        assert similar_products(spark.createDataFrame(likes, "user_id int, product_id int")).count() == 0
