"""Tests for predicting business categories from text."""

from highstreet.models.categories import business_category_inference
from tests.support.comparing import rows, fetch_sql_rows
from tests.support.tables import listing, tip


def test_most_predictions_match_a_labelled_category(spark, sample_dir):
    labels = set(fetch_sql_rows("FROM business_categories", sample_dir))
    labelled_df = business_category_inference(spark, sample_dir).filter(
        "has_categories"
    )
    hits = [
        pair in labels
        for pair in rows(labelled_df, "business_id", "predicted_category")
    ]
    assert len(hits) >= 300
    assert sum(hits) / len(hits) >= 0.9


def test_own_labels_do_not_leak_into_prediction(spark, tables):
    data_dir = tables(
        businesses=[
            listing("labelled", categories="Pizza"),
            listing("labelled", categories="Tacos"),
            listing("blank", categories=" , "),
            listing("wordless", categories="Bars"),
        ],
        tips=[
            tip("pizza", business_id="labelled"),
            tip("haircut", business_id="blank"),
            tip("10/10", business_id="wordless"),
            tip("pizza", business_id="unlisted"),
        ],
    )
    assert rows(business_category_inference(spark, data_dir)) == [
        ("blank", False, "Pizza"),
        ("labelled", True, None),
    ]
