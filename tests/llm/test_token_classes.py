import numpy as np
import pytest

from tallyhouse.llm.token_classes import TokenClasses, count_tokens

CLASS_OF = np.array([0, 0, 1, 1, 1, 1, 2])
END_TOKEN = len(CLASS_OF) - 1

# Token 2 follows 0 and token 3 follows 1. Token 4 is rare, and 5 never occurs.
TEXTS = [bytes([0, 2, 1, 3])] * 50 + [bytes([4]), b"", None]


def fitted(spark, texts, own_slots):
    encoded_df = spark.createDataFrame(
        [(text,) for text in texts], "ids binary"
    ).repartition(3)
    return TokenClasses.fit(
        encoded_df, count_tokens(encoded_df, END_TOKEN), CLASS_OF, own_slots
    )


def in_class_probability(classes, prev_token, token):
    return 2 ** classes.log2_shares(np.array([prev_token, token, END_TOKEN]))[1]


@pytest.mark.parametrize(
    ("texts", "own_slots"), [(TEXTS, 0), (TEXTS, 3), (TEXTS, 99), ([], 3)]
)
def test_in_class_probabilities_sum_to_one_for_any_previous_token(
    spark, texts, own_slots
):
    classes = fitted(spark, texts, own_slots)
    for prev_token in range(END_TOKEN + 1):
        probabilities = [
            in_class_probability(classes, prev_token, token)
            for token in range(END_TOKEN + 1)
        ]
        assert min(probabilities) > 0
        assert np.bincount(CLASS_OF, probabilities) == pytest.approx(1, rel=1e-5)


def test_observed_bigrams_have_high_probability(spark):
    classes = fitted(spark, TEXTS, own_slots=5)
    assert (
        min(
            in_class_probability(classes, 0, 2),
            in_class_probability(classes, 1, 3),
            in_class_probability(classes, END_TOKEN, 0),
        )
        > 0.95
    )
    assert in_class_probability(classes, 0, 4) > in_class_probability(classes, 0, 5)
