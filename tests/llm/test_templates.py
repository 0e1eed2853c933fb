"""Tests for normalising texts to a shared template. All sentences are synthetic."""

from spinledger.llm.templates import with_template
from tests.llm.corpora import create_df


def test_digits_and_number_words_map_to_same_placeholder(spark):
    texts = [
        "Three boxes weigh twelve pounds",
        "7 boxes weigh 1.5 kg",
        "FORTY boxes weigh one ton",
    ]
    rows = with_template(create_df(spark, "text string", zip(texts))).collect()
    expected = "<number> boxes weigh <number> <unit>".split()
    assert [row.template for row in rows] == [expected] * len(texts)
