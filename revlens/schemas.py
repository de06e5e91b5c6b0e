"""Declared schemas of the four raw tables, limited to the columns the jobs use.

Times and lists are stored as strings and parsed by ``revlens.functions``.
"""

from pyspark.sql import types as T

BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
])

CHECKIN = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("date", T.StringType()),
])

REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("date", T.StringType()),
    T.StructField("text", T.StringType()),
])

REVIEWER = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("yelping_since", T.StringType()),
    T.StructField("friends", T.StringType()),
])

# Table name -> declared schema. "reviewer" is the member table; "user" is an alias.
TABLES = {"business": BUSINESS, "checkin": CHECKIN, "review": REVIEW, "reviewer": REVIEWER, "user": REVIEWER}


def _columns(strings: str = "", longs: str = "", doubles: str = "") -> T.StructType:
    kinds = {T.StringType(): strings, T.LongType(): longs, T.DoubleType(): doubles}
    return T.StructType([T.StructField(name, kind) for kind, names in kinds.items() for name in names.split()])


# All columns of the site's exports, for importing whole tables.
EXPORTS = {
    "business": _columns("business_id name city state categories", "review_count is_open", "latitude longitude stars"),
    "checkin": _columns("business_id date"),
    "review": _columns("review_id user_id business_id text date", "useful funny cool", "stars"),
    "reviewer": _columns("user_id name yelping_since friends", "review_count useful fans", "average_stars"),
}
