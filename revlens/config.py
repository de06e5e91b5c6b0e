"""Defaults shared by the reports, analytics and models."""

from __future__ import annotations

import datetime as _dt

# Snapshot date of the review tables these jobs were built for. Recency reports
# ("trending") are measured against an explicit date, never the wall clock, so
# results are reproducible; pass ``as_of`` to analyse another snapshot.
DEFAULT_AS_OF = _dt.date(2024, 7, 1)

# Recency windows and cut-offs of the trending report.
REVIEW_MONTHS = 13
REVIEW_MORE_THAN = 50
CHECKIN_MONTHS = 12
CHECKIN_MORE_THAN = 5

# Sentiment: a review is positive when rated above this many stars.
POSITIVE_ABOVE = 3.0

# Train/test split: share of rows that train, and the seed of the keyed hash.
TRAIN_SHARE = 0.8
SPLIT_SEED = 42

# Classifier settings.
NUM_FEATURES = 5000
MIN_TOKEN_LENGTH = 4
MIN_DOC_FREQ = 5
LR_MAX_ITER = 80

# Recommender settings.
ALS_RANK = 10
ALS_MAX_ITER = 8
ALS_REG_PARAM = 0.2
ALS_SEED = 42
