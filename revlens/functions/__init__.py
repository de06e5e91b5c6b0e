"""Column expressions shared across operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it stays inside Spark's generated code and never calls Python per row.
"""

from revlens.functions.lists import list_length, split_trimmed
from revlens.functions.times import calendar_date, calendar_time, is_recent
from revlens.functions.words import review_words, sentiment_of
from revlens.functions.stopwords import ENGLISH_STOP_WORDS
from revlens.functions.hashing import split_fraction, split_side, train_test_split

__all__ = [
    "list_length", "split_trimmed", "calendar_date", "calendar_time", "is_recent",
    "review_words", "sentiment_of", "ENGLISH_STOP_WORDS", "split_fraction", "split_side", "train_test_split",
]
