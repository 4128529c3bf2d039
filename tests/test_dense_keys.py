"""The stored dictionary of keys: gapless, unique and never changed."""

import tempfile

from starling.operators import ingest
from starling.plans import jobs
from tests.helpers import review_rows


def test_numbers_are_gapless_and_never_change(spark):
    # Made-up keys; "Aa" and "BB" have the same hash, and case and white space tell keys apart.
    first = [{"id": i, "asins": a, "review_rating": "5"} for i, a in [("Aa", "p"), ("BB", "p "), ("Aa", "P"), (None, "q"), ("", None)]]
    more = [{"id": f"u{i % 70}", "asins": f"p{i % 30}", "review_rating": str(1 + i % 5)} for i in range(200)]
    out = tempfile.mkdtemp(prefix="starling-keys-")
    keys = lambda found: {(r.role, r.text): r.key for r in found.collect()}
    run = lambda name, rows, *others: keys(jobs.assign_dense_keys(jobs.Run(spark, out, name), review_rows(spark, rows), *others))

    one = run("1", first)
    assert sorted(one.values()) == [0, 0, 1, 1, 2, 2, 3] and len(one) == 7
    others = spark.createDataFrame([("new", "p"), ("Aa", "p0")], "id string, asins string")
    two = run("2", first + more, others)
    assert one.items() <= two.items()
    for role, n in (("user", 3 + 70 + 1), ("product", 4 + 30)):
        assert sorted(key for (r, _), key in two.items() if r == role) == list(range(n))
    assert run("3", more + first) == two  # the same rows in another order add nothing

    stored = jobs.Run(spark, out, "2").read("dense_ratings").collect()
    texts = {(role, key): text for (role, text), key in two.items()}
    usable = [(r["id"], r["asins"], float(r["review_rating"])) for r in first + more if r["id"] is not None and r["asins"] is not None]
    assert sorted((texts["user", r.user_id], texts["product", r.product_id], r.rating) for r in stored) == sorted(usable)
    assert len(stored) == ingest.load_ratings(review_rows(spark, first + more)).count()
