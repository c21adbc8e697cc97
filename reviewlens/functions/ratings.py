"""Star ratings and the sentiment classes built on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import WHITESPACE_CLASS

POSITIVE = "positive"
NEGATIVE = "negative"


_RATING_PATTERN = rf"^{WHITESPACE_CLASS}*([1-5]){WHITESPACE_CLASS}*\z"

# Sentiment of each valid rating digit.
_SENTIMENT_OF_DIGIT = {"1": NEGATIVE, "2": NEGATIVE, "4": POSITIVE, "5": POSITIVE}


def rating_digit(c="star_rating") -> Column:
    """The digit 1..5 when the text, white space at both ends removed, is exactly that
    digit; otherwise the empty string (one regular-expression pass)."""
    return F.regexp_extract(F.col(c) if isinstance(c, str) else c, _RATING_PATTERN, 1)


def rating(c="star_rating") -> Column:
    """The rating 1..5 when the stripped text is exactly one of those digits, else null.

    '4.5', 'five', '0', '6', full-width digits, empty and null give null; ' 5' gives 5.
    """
    return rating_digit(c).try_cast("int")


def sentiment_of(rating_col: Column, min_positive: int = 4, max_negative: int = 2) -> Column:
    """'positive' for ratings >= min_positive, 'negative' for <= max_negative, else null."""
    return (F.when(rating_col >= min_positive, F.lit(POSITIVE))
            .when(rating_col <= max_negative, F.lit(NEGATIVE)))


def sentiment(c="star_rating") -> Column:
    """Sentiment class straight from the raw star rating text (4-5 positive, 1-2
    negative, anything else null)."""
    lookup = F.create_map(*[F.lit(x) for kv in _SENTIMENT_OF_DIGIT.items() for x in kv])
    return F.try_element_at(lookup, rating_digit(c))
