import pytest

from carelens.operators import rules
from carelens.plans import loads, quality
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (loads.load_rate_files, loads.LOAD_RATE_FILES_SQL),
    (loads.upsert_rate_corrections, loads.UPSERT_RATE_CORRECTIONS_SQL),
    (loads.sql_over_named_tables, loads.SQL_OVER_NAMED_TABLES_SQL),
    (quality.rate_quality_report, quality.RATE_QUALITY_REPORT_SQL),
    (quality.validate_plan_reviews, quality.VALIDATE_PLAN_REVIEWS_SQL),
    (quality.review_metal_summary, quality.REVIEW_METAL_SUMMARY_SQL),
    (quality.screen_rate_quotes, quality.SCREEN_RATE_QUOTES_SQL),
    (quality.review_terms_by_metal, quality.REVIEW_TERMS_BY_METAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf001, odd, job, sql, which):
    root = sf001 if which == "sf0.01" else odd
    got = job(spark, root)
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(root), sql), got.columns)


def test_merge_touches_only_batch_buckets_and_is_order_free(spark, sf001, scratch_dir):
    import os

    from pyspark.sql import functions as F

    rates = loads.read_table(spark, sf001, "rate_quotes").select(*loads.QUOTE_COLUMNS)
    batch = F.pmod(F.xxhash64("source_file"), F.lit(3))
    batches = [rates.where(batch == i) for i in range(3)]
    forward, backward = os.path.join(scratch_dir, "fwd"), os.path.join(scratch_dir, "bwd")
    for b in batches:
        loads.merge_into_table(spark, forward, b)
    for b in reversed(batches):
        loads.merge_into_table(spark, backward, b)
    loads.merge_into_table(spark, backward, batches[0])
    want = rows_of_duck(duck(sf001), loads.UPSERT_RATE_CORRECTIONS_SQL)
    for path in (forward, backward):
        got = loads.merged_table(spark, path).select(*loads.QUOTE_COLUMNS)
        assert_same_rows(rows_of_spark(got), want, got.columns)


def test_merge_that_breaks_off_leaves_the_table_as_it_was(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/table"
    old = spark.range(1000).selectExpr("id AS quote_id", "1 AS loaded_at")
    new = spark.range(500, 1500).selectExpr("id AS quote_id", "2 AS loaded_at")
    loads.merge_into_table(spark, path, old, buckets=4)

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as broken:
        broken.setattr(loads, "_switch_slots", stop)
        with pytest.raises(RuntimeError):
            loads.merge_into_table(spark, path, new)
    assert sorted(map(tuple, loads.merged_table(spark, path).collect())) == [(i, 1) for i in range(1000)]
    for _ in range(2):  # the second is a replay, with another number of buckets asked for
        loads.merge_into_table(spark, path, new, buckets=16)
        got = sorted(map(tuple, loads.merged_table(spark, path).collect()))
        assert got == [(i, 1 if i < 500 else 2) for i in range(1500)]


def test_own_rules_and_quarantine(spark):
    """Rows made up for the test."""
    rows = [("a@b.c", "12", "x", "x"), ("a b@c.d", " 7 ", "x", "X"), (None, "1.5", None, None), (" ", "", "yy", "yy")]
    df = spark.createDataFrame(rows, "mail string, n string, a string, b string")
    own = [rules.required("mail"), rules.email("mail"), rules.whole("n"), rules.min_length("n", 2), rules.equal("a", "b", "differs")]
    got = [(r["violations"], r["valid"]) for r in rules.checked_rows(df, own).collect()]
    assert got == [([], True), (["mail_invalid", "n_too_short", "differs"], False),
                   (["mail_required", "n_not_whole", "differs"], False), (["mail_required"], False)]
    assert rules.checked_rows(df, []).where("valid and size(violations) = 0").count() == 4


def test_words_of_any_script_count_once_per_review(spark):
    """Reviews made up for the test."""
    rows = [("Gold", "Très très BON, e\u0301te\u0301 \u0939\u093f\u0928\u094d\u0926\u0940 x1y"), (" gold ", "bon"), ("Silver", "BON!"), ("Steel", "bon"), ("Gold", "12 !"), ("Gold", None)]
    df = spark.createDataFrame(rows, "metal_level string, comment string")
    got = {(r["metal"], r["word"]): (r["reviews"], r["share"], r["lift"]) for r in quality.terms_by_tier(df).collect()}
    assert got[("Gold", "bon")] == (2, 1.0, 1.0) and got[("Silver", "bon")] == (1, 1.0, 1.0)
    assert got[("Gold", "tr\u00e8s")] == (1, 0.5, 1.5)
    assert {w for _, w in got} == {"bon", "tr\u00e8s", "e\u0301te\u0301", "\u0939\u093f\u0928\u094d\u0926\u0940", "x", "y"}
