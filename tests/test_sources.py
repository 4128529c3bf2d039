"""Reading the feed: the fixed text schema, and CSV copies that read back exactly."""

import tempfile

from starling.operators import ingest
from starling.sources.reviews import CRAWLED_HEADER, REVIEW_COLUMNS, read_reviews, read_reviews_csv, write_reviews_csv
from tests.helpers import bag, review_rows

# Made-up rows with awkward text: quotes, commas, line breaks, padding, Unicode.
ODD = [
    {"id": "u1", "name": '7" Tab, black', "asins": "A1", "primary_categories": "a, b,,c,,", "review_rating": "5",
     "review_text": 'He said ""fine"", then left,\nnew line', "source_urls": "x"},
    {"id": "u2", "name": "  padded  ", "asins": "A1,A2", "primary_categories": ",,", "review_rating": " 4\n",
     "review_text": "émoji 😀 ＦＵＬＬ", "source_urls": "x"},
    {"id": "u3", "name": None, "asins": None, "primary_categories": None, "review_rating": None, "source_urls": "x"},
    {"id": "u3", "name": "", "asins": "A3", "primary_categories": "", "review_rating": "", "source_urls": "x"},
]


def test_parquet_read_is_all_strings_in_order(spark, data_root):
    df = read_reviews(spark, f"{data_root}/sf0.001/reviews.parquet")
    assert df.columns == list(REVIEW_COLUMNS)
    assert all(t == "string" for _, t in df.dtypes)


def test_csv_round_trip_keeps_every_value(spark):
    feed = review_rows(spark, ODD)
    folder = tempfile.mkdtemp(prefix="starling-csv-")
    write_reviews_csv(feed, f"{folder}/feed")
    back = read_reviews_csv(spark, f"{folder}/feed")
    assert back.columns == list(REVIEW_COLUMNS)
    assert bag(back.collect()) == bag(feed.collect())


def test_doubled_quote_field_is_one_value(spark):
    folder = tempfile.mkdtemp(prefix="starling-csv-")
    header = ",".join(REVIEW_COLUMNS)
    fields = ['"u1"', '""', '""', '"7"" Tab, black"', '"A1"'] + ['""'] * 13 + ['"5"'] + ['""'] * 5
    with open(f"{folder}/feed.csv", "w", encoding="utf-8") as f:
        f.write(header + "\n" + ",".join(fields) + "\n")
    rows = read_reviews_csv(spark, f"{folder}/feed.csv").collect()
    assert len(rows) == 1 and rows[0]["name"] == '7" Tab, black' and rows[0]["review_rating"] == "5"


def test_every_row_is_rated_or_quarantined(spark):
    feed = review_rows(spark, ODD)
    assert ingest.load_ratings(feed).count() + ingest.review_quarantine(feed).count() == len(ODD)
    reasons = sorted(r.reason for r in ingest.review_quarantine(feed).collect())
    assert reasons == ["missing asins", "not a number"]


def test_csv_columns_are_matched_by_the_crawled_header_in_any_order(spark):
    feed = review_rows(spark, ODD)
    folder = tempfile.mkdtemp(prefix="starling-csv-")
    crawled = feed.toDF(*CRAWLED_HEADER).select(*[f"`{c}`" for c in reversed(CRAWLED_HEADER)])
    options = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": '""'}
    crawled.coalesce(1).write.options(header=True, escape='"', **options).csv(f"{folder}/feed")
    assert bag(read_reviews_csv(spark, f"{folder}/feed").collect()) == bag(feed.collect())


def test_current_reviews_keep_the_latest_crawl(spark):
    # Made-up crawls of three reviews.
    rows = [
        {"review_id": "1", "review_date_seen": "2018-01,2017-05", "review_num_helpful": "9", "name": "old"},
        {"review_id": "1", "review_date_seen": "2017-01,2019-05", "review_num_helpful": "x", "name": "b"},
        {"review_id": "1", "review_date_seen": "2019-05", "review_num_helpful": "10", "name": "c"},
        {"review_id": "1", "review_date_seen": "2019-05", "review_num_helpful": "9", "name": "d"},
        {"review_id": None, "name": "same", "review_num_helpful": "1"},
        {"review_id": None, "name": "same", "review_num_helpful": "2"},
        {"review_id": None, "name": "other"},
    ]
    kept = ingest.current_reviews(review_rows(spark, rows))
    assert sorted((r["name"], r.review_num_helpful or "") for r in kept.collect()) == [("c", "10"), ("other", ""), ("same", "2")]
    assert bag(ingest.current_reviews(kept).collect()) == bag(kept.collect())
