"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    transform,
    upper,
    when,
    zip_with,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

# Matches a Chinese or Japanese character, a word, a number with its separators, or a unit symbol.
TOKEN_PATTERN = r"[\x{3040}-\x{9FFF}]|[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°]"

# Units of length, mass, volume, time, currency and proportion, split by whether the plural adds "s".
_UNIT_WORDS = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile "
    "milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre pint gallon "
    "second minute hour day week month year cent dollar euro rupee peso degree"
).split()
_OTHER_UNITS = (
    "inch inches foot feet yen percent mm cm km ft mg kg lb lbs oz ml mph $ € £ ¥ % °"
)
UNITS = (*_UNIT_WORDS, *(f"{word}s" for word in _UNIT_WORDS), *_OTHER_UNITS.split())

# Numbers that are written as one English word.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion"
).split()

# Gendered pronouns, which may change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself".split()

# Common words that are capitalized at the start of a sentence but are not names.
SENTENCE_STARTERS = (
    "after an and at before but each find for how if in it of on the then there they this to we "
    "what when where which who why you"
).split()


def with_template(df: DataFrame, units: Sequence[str] = UNITS) -> DataFrame:
    """Replace ``text`` with two arrays: ``words`` (lowercased tokens) and their ``template``.

    Whitespace and punctuation are dropped. Any mixed-case word other than a common sentence starter
    is treated as a name. False positives are harmless because both sides of a comparison are
    normalized the same way.
    """

    def normalize_token(token: Column, word: Column) -> Column:
        is_name = (
            (token != word) & (token != upper(token)) & ~word.isin(*SENTENCE_STARTERS)
        )
        placeholder = when(word.isin(*PRONOUNS), PRONOUN).when(
            word.isin(*NUMBER_WORDS), NUMBER
        )
        # Digits sort just before the colon.
        starts_with_digit = (word < ":") & (word >= "0")
        return (
            when(starts_with_digit, NUMBER)
            .when(
                word.isin(*units, *PRONOUNS, *NUMBER_WORDS), placeholder.otherwise(UNIT)
            )
            .when(is_name, NAME)
            .otherwise(word)
        )

    return (
        df.withColumn("tokens", regexp_extract_all("text", lit(TOKEN_PATTERN), 0))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", normalize_token))
        .drop("text", "tokens")
    )


def is_placeholder(token: Column) -> Column:
    return token.startswith("<")
