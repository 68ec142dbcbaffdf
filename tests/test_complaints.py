from tallyhouse.reports.complaints import review_complaint_terms
from tests.compare import assert_same_rows
from tests.marketplace import review, write_exports


def test_terms_are_normalized_and_counted_once_per_review(spark, tmp_path):
    reviews = [
        review("r1", "o1", "1", title="CAF\u00c9", message="cafe\u0301, cafe 2x"),
        review("r1", "o2", "1", title="CAF\u00c9", message="cafe\u0301, cafe 2x"),
        review("r2", "o3", "5", title="N/A", message="Caf\u00e9"),
        review("r3", "o4", "10", message="off the scale"),
        review("r4", "o5", "2", title="null", message="123 \u0301"),
    ]
    terms_df = review_complaint_terms(
        spark, write_exports(tmp_path, {"order_reviews": reviews})
    )
    assert_same_rows(
        terms_df.collect(),
        [("caf\u00e9", 2, 1, 1.0), ("cafe", 1, 1, 2.0), ("x", 1, 1, 2.0)],
    )
