"""Column expressions shared by the operators."""

from reviewlens.functions.ratings import NEGATIVE, POSITIVE, rating, sentiment, sentiment_of
from reviewlens.functions.text import (WHITESPACE_CLASS, full_stop_pieces, is_blank,
                                       lower_sentences, split_keep_all, split_words,
                                       strip_bom, strip_cr, ustrip)

__all__ = [
    "NEGATIVE", "POSITIVE", "WHITESPACE_CLASS",
     "full_stop_pieces", "is_blank", "lower_sentences",
    "rating", "sentiment", "sentiment_of", "split_keep_all", "split_words",
    "strip_bom", "strip_cr", "ustrip",
]
