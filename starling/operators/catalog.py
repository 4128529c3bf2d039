"""Keeping the stored product catalog equal to the catalog of all rows seen."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starling.operators.ingest import load_products, smallest_variant


def merge_catalog(stored: DataFrame, new_reviews: DataFrame) -> DataFrame:
    """Upsert the products of newly arrived review rows into the stored catalog.

    Per product, the smaller of the stored and incoming ``(name, categories)``
    wins and new products are inserted.  Taking a minimum is commutative and
    idempotent, so merging a batch twice, or batches in any order, gives the
    catalog of all rows seen.
    """
    incoming = load_products(new_reviews)
    cols = ["product_id", "name", "categories"]
    return smallest_variant(stored.select(*cols).unionByName(incoming.select(*cols)))
