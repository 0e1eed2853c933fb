"""Unicode normalisation and rolling hashes, which Spark has no built-in functions for."""

import re
import unicodedata
from collections.abc import Callable
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_ACCENTS = re.compile("[̀-ͯ]")

_BASE, _MODULUS = 0x1F3D5B79A1C3E5F7, 2**61 - 1


def _apply_text_udf(convert: Callable[[str], str], text: Column | str) -> Column:
    @pandas_udf("string")
    def normalise(texts: pd.Series) -> pd.Series:
        return texts.map(convert, na_action="ignore")

    return normalise(text)


def canonicalize_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces, lowercase the text and normalise it to NFC."""
    return _apply_text_udf(
        lambda value: unicodedata.normalize("NFC", value.strip(" ").lower()), text
    )


def fold_text(text: Column | str) -> Column:
    """Normalise text to NFKD, strip accents and case-fold it for fuzzy matching."""

    def fold(value: str) -> str:
        return _ACCENTS.sub("", unicodedata.normalize("NFKD", value)).casefold()

    return _apply_text_udf(fold, text)


def deletion_hashes(text: Column | str) -> Column:
    """Hash a string and each of its single-character deletions, in time linear in its length.

    Two strings share a hash if one character was inserted, deleted, substituted or moved.
    """

    def compute_hashes(value: str) -> list[int]:
        prefixes = [
            0,
            *accumulate(map(ord, value), lambda h, c: (h * _BASE + c) % _MODULUS),
        ]
        hashes, power = {prefixes[-1]}, 1
        for end in range(len(value), 0, -1):
            hashes.add(
                (prefixes[-1] + (prefixes[end - 1] - prefixes[end]) * power) % _MODULUS
            )
            power = power * _BASE % _MODULUS
        return list(hashes)

    @pandas_udf("array<long>")
    def hash_all(texts: pd.Series) -> pd.Series:
        return texts.map(compute_hashes, na_action="ignore")

    return hash_all(text)
