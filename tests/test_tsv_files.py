from pyspark.sql import functions as F

from compare import tables_dir
from reviewlens.functions.text import WHITESPACE_CLASS
from reviewlens.sources.tables import REVIEW_COLUMNS, load_reviews
from reviewlens.sources.tsv import read_reviews, write_reviews_tsv


def test_stray_quote_keeps_columns_aligned(spark, tmp_path):
    header = "\t".join(REVIEW_COLUMNS)
    # Made-up review records; the first body opens a quote it never closes.
    first = ["US", "1", "R1", "B01", "9", "T", "Music", "5", "0", "0", "N", "Y", "H",
             '"Loud and proud', "2012-01-01"]
    second = ["US", "2", "R2", "B02", "9", "T", "Music", "1", "0", "0", "N", "Y", "H",
              "Bad.", "2012-01-02"]
    path = tmp_path / "reviews.tsv"
    path.write_text("\n".join([header, "\t".join(first), "\t".join(second)]) + "\n")
    rows = {r.review_id: r for r in read_reviews(spark, str(path)).collect()}
    assert rows["R1"].review_body == '"Loud and proud' and rows["R1"].review_date == "2012-01-01"
    assert rows["R2"].star_rating == "1"


def test_round_trip_through_tsv_files(spark, tmp_path):
    reviews = load_reviews(spark, tables_dir("odd"))
    flat = reviews.select(*[F.regexp_replace(F.col(c), f"{WHITESPACE_CLASS}+", " ").alias(c)
                            if c in ("review_body", "product_title", "review_headline")
                            else F.col(c) for c in REVIEW_COLUMNS])
    out = str(tmp_path / "tsv")
    write_reviews_tsv(flat, out)
    back = read_reviews(spark, out)
    def rows(df):
        return sorted(tuple("" if v is None else v for v in r) for r in df.select(*REVIEW_COLUMNS).collect())
    assert rows(back) == rows(flat)


def test_statistics_job_from_tsv_files(spark, tmp_path):
    from reviewlens.plans.statistics import statistics_report, statistics_report_from_tsv
    reviews = load_reviews(spark, tables_dir("odd"))
    flat = reviews.select(*[F.regexp_replace(F.col(c), f"{WHITESPACE_CLASS}+", " ").alias(c)
                            if c in ("review_body", "product_title", "review_headline")
                            else F.col(c) for c in REVIEW_COLUMNS])
    out = str(tmp_path / "tsv")
    write_reviews_tsv(flat, out)
    from_files = statistics_report_from_tsv(spark, out)
    from_table = statistics_report(flat)
    assert from_files.summary.collect() == from_table.summary.collect()
    assert from_files.top_customers.collect() == from_table.top_customers.collect()
    top = from_files.top_products.collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert top == from_table.top_products.collect()
