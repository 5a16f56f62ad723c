"""Tests for the sentiment scorers, using synthetic text."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from highstreet.functions.sentiment import python_scorer, sentiment_class
from highstreet.operators.sentiment import WordList, with_sentiment
from highstreet.reports import inputs
from highstreet.reports.opinions import (
    tip_sentiment_custom_scorer,
    tip_sentiment_full_english,
)
from highstreet.sources.readers import read_table
from tests.support.comparing import rows
from tests.support.tables import make_df, tip

HAND_LABELLED = {
    1: """Super!|The patio is pretty|loving it|Never disappoints|Not bad at all|I really like it
        |The kids enjoyed every minute|She recommends the soup|We couldn't be happier|This place <3
        |Not only tasty but cheap|I can't recommend them enough|No complaints|No wait, great pizza
        |The view impresses everyone|Never had a bad meal here|Friendliest barista in town
        |Pretty good for the price|They exceeded it all, brilliantly|I appreciated the help
        |It wasn't cheap but it was wonderful|Staff are super and the beer is too""",
    -1: """not really very good|I don't think it was good|It sucks|I didn't like the sauce
        |We wouldn't call the staff friendly|The bathroom stinks|They overcharged us again
        |Nothing here is fresh|Pretty awful|super slow|Hardly worth the drive|Couldn't be worse
        |The noise ruins it|Not tasty or fresh|I can't say I enjoyed it|He kept ignoring us
        |The fish doesn't taste very fresh|Would not recommend|Regretting this one|cold fries :(
        |It was never particularly clean|The pump failed twice""",
    0: """wait was <3 minutes|It looks like a bank|Open until nine|The room is pretty small
        |I don't think they deliver|Parking is behind the building|Tickets <3.50 on Mondays
        |We watched the Super Bowl|Not on Sundays|Ask for the set menu""",
}


def collect_polarities(spark, scorer, texts):
    scored_df = with_sentiment(make_df(spark, "text string", zip(texts)), scorer)
    return rows(scored_df, "text", "polarity")


def test_polarity_at_threshold_is_neutral(spark):
    polarity_df = make_df(spark, "polarity double", zip([None, -0.11, -0.1, 0.1, 0.11]))
    classified_rows = rows(
        polarity_df.withColumn("class", sentiment_class(F.col("polarity")))
    )
    assert [label for _, label in classified_rows] == [0, -1, 0, 0, 1]


@pytest.mark.parametrize("inline_limit", [10, 1], ids=["inlined", "joined"])
@pytest.mark.parametrize(("negation", "negated"), [(False, 0.5), (True, -0.25)])
def test_inlined_and_joined_lexicons_give_same_scores(
    spark, inline_limit, negation, negated
):
    words_df = make_df(
        spark, "word string, polarity double", [("good", 0.5), ("bad", -0.25)]
    )
    expected = [
        (None, 0.0),
        ("", 0.0),
        ("GOOD good, bad", 0.25),
        ("GOOD good, bad", 0.25),
        ("good, not", 0.5),
        ("goodness", 0.0),
        ("not... good", negated),
    ]
    texts = [text for text, _ in expected]
    assert (
        collect_polarities(spark, WordList(words_df, negation, inline_limit), texts)
        == expected
    )


def test_custom_scorer_accepts_python_function(spark, tables):
    data_dir = tables(tips=[tip("yes!"), tip("no"), tip(None)])
    scorer = python_scorer(lambda text: 0.9 if text.endswith("!") else -0.1)
    scored_df = tip_sentiment_custom_scorer(spark, data_dir, scorer)
    assert rows(scored_df, "text", "sentiment_score") == [("no", 0), ("yes!", 1)]


def test_python_scorer_raises_on_out_of_range_polarity(spark):
    with pytest.raises(PythonException, match="between -1 and 1"):
        collect_polarities(spark, python_scorer(len), ["too long"])


def test_english_scorer_handles_modifiers_negation_and_emoticons(spark, tables):
    expected = {
        "good": 0.5,
        "VERY good": 0.65,
        "good!": 0.625,
        "not good": -0.25,
        "it wasn't a good day": -0.25,
        "not very good": -0.25 / 1.3,
        "not here. good": 0.5,
        "absolutely perfect!": 1.0,
        "beautifully done": 0.75,
        "see you :)": 0.5,
        "closed :(": -0.75,
        "👍": 0.5,
        "http://example.org": 0.0,
        "": 0.0,
        "and " * 5000 + "good": 0.5,
    }
    scored_df = tip_sentiment_full_english(spark, tables(tips=map(tip, expected)))
    assert dict(rows(scored_df, "text", "polarity")) == pytest.approx(expected)


def test_english_scorer_matches_hand_labelled_classes(spark, tables):
    expected = {
        sentence.strip(): label
        for label, sentences in HAND_LABELLED.items()
        for sentence in sentences.split("|")
    }
    scored_df = tip_sentiment_full_english(spark, tables(tips=map(tip, expected)))
    assert len(expected) >= 50
    assert dict(rows(scored_df, "text", "sentiment_score")) == expected
