"""Streaming reports as runnable queries over a table folder.

Each function streams a table of ``tables_dir`` (the review or check-in rows),
runs until everything available is processed, and returns the result table.
Running aggregates write only the groups each batch changed and are merged on
read; the trending stream also rewrites its (small) report after every batch,
and row-wise streams append to a file sink.
Pass the same ``work`` folder again to resume from the checkpoint: rows already
counted are not counted twice, and new files are picked up. Without ``work`` a
fresh folder under the session's checkpoint root is used.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.config import DEFAULT_AS_OF, REVIEW_MORE_THAN
from revlens.operators.reports import attach_city
from revlens.operators.sentiment import with_total
from revlens.plans import tables
from revlens.schemas import CHECKIN, REVIEW
from revlens.session import work_dir
from revlens.sources.tables import table_path
from revlens.streaming import queries as q
from revlens.streaming.runner import read_latest, read_result, read_stream, run, start_append, start_update

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


POSITIVE_COUNTS = _schema(("business_id", _S), ("positive_reviews", _L))
WORD_COUNTS = _schema(("sentiment", _S), ("word", _S), ("count", _L))
CLASS_BALANCE = _schema(("positive", _D), ("count", _L))
SCORES = _schema(("review_id", _S), ("probability", _D), ("prediction", _D))
TRENDING = _schema(("business_id", _S), ("name", _S), ("city", _S), ("positive_reviews", _L), ("checkins", _L))
TIME_MODES = _schema(("business_id", _S), ("year", _I), ("month", _I), ("day", _I), ("hour", _I))
RECENT_CHECKINS = _schema(("business_id", _S), ("checkins", _L))


def _folders(spark: SparkSession, name: str, work: str | None) -> tuple[str, str]:
    base = (work or work_dir(spark, f"stream-{name}")).rstrip("/")
    return f"{base}/checkpoint", f"{base}/result"


def _reviews(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    return read_stream(spark, table_path(tables_dir, "review"), REVIEW, max_files)


def _checkins(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    return read_stream(spark, table_path(tables_dir, "checkin"), CHECKIN, max_files)


def stream_recent_positive_reviews(spark: SparkSession, tables_dir: str, work: str | None = None,
                                   as_of: _dt.date = DEFAULT_AS_OF, max_files: int | None = None,
                                   snapshot_every: int | None = 20) -> DataFrame:
    """Running recent positive reviews per business, over every review that has arrived."""
    ckpt, out = _folders(spark, "recent-positive-reviews", work)
    counts = q.positive_review_counts(_reviews(spark, tables_dir, max_files), as_of)
    run(start_update(counts, out, ckpt, ["business_id"], snapshot_every))
    return read_latest(spark, out, POSITIVE_COUNTS, ["business_id"])


def stream_review_word_counts(spark: SparkSession, tables_dir: str, work: str | None = None,
                              max_files: int | None = None, snapshot_every: int | None = 20) -> DataFrame:
    """Running word counts per sentiment."""
    ckpt, out = _folders(spark, "review-word-counts", work)
    run(start_update(q.word_counts(_reviews(spark, tables_dir, max_files)), out, ckpt, ["sentiment", "word"],
                     snapshot_every))
    return read_latest(spark, out, WORD_COUNTS, ["sentiment", "word"])


def stream_class_balance(spark: SparkSession, tables_dir: str, work: str | None = None,
                         max_files: int | None = None, snapshot_every: int | None = 20) -> DataFrame:
    """Running review counts per sentiment label, plus the total."""
    ckpt, out = _folders(spark, "class-balance", work)
    run(start_update(q.label_counts(_reviews(spark, tables_dir, max_files)), out, ckpt, ["positive"], snapshot_every))
    return with_total(read_latest(spark, out, CLASS_BALANCE, ["positive"]))


def stream_score_reviews(spark: SparkSession, tables_dir: str, work: str | None = None,
                         model_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Scores of arriving reviews from a saved classifier (trained and saved first when no folder is given)."""
    if model_dir is None:
        from revlens.plans.sentiment import fit_and_save

        _, model_dir = fit_and_save(spark, tables_dir)
    model = PipelineModel.load(model_dir)
    ckpt, out = _folders(spark, "score-reviews", work)
    run(start_append(q.scored_reviews(model, _reviews(spark, tables_dir, max_files)), out, ckpt))
    return read_result(spark, out, SCORES)


def stream_trending_businesses(spark: SparkSession, tables_dir: str, work: str | None = None,
                               as_of: _dt.date = DEFAULT_AS_OF, max_files: int | None = None,
                               snapshot_every: int | None = 20) -> DataFrame:
    """The trending report kept current as reviews arrive; check-ins and businesses are static.

    Counts only grow, so a business above the cut-off stays above it: the
    stream emits only businesses above the cut-off whose counts changed, and
    after every batch rewrites the report table from those rows and the
    static tables.
    """
    business, checkin = tables.business(spark, tables_dir), tables.checkin(spark, tables_dir)
    ckpt, out = _folders(spark, "trending-businesses", work)
    report = f"{out}/report"
    counts = q.positive_review_counts(_reviews(spark, tables_dir, max_files), as_of)
    above = counts.filter(F.col("positive_reviews") > REVIEW_MORE_THAN)

    def publish(session: SparkSession, batch_id: int | None) -> None:
        current = read_latest(session, f"{out}/counts", POSITIVE_COUNTS, ["business_id"], upto=batch_id)
        q.trending_from_counts(current, checkin, business, as_of).write.mode("overwrite").parquet(report)

    run(start_update(above, f"{out}/counts", ckpt, ["business_id"], snapshot_every, publish=publish))
    # Rebuild once more from everything stored, so that changed check-in or business tables show even
    # when no new review arrived.
    publish(spark, None)
    return read_result(spark, report, TRENDING).orderBy(F.desc_nulls_last("checkins"), F.desc("positive_reviews"))


def stream_checkin_modes(spark: SparkSession, tables_dir: str, work: str | None = None,
                         max_files: int | None = None, snapshot_every: int | None = 20) -> DataFrame:
    """Modal check-in times per business kept current as check-in rows arrive; businesses are static."""
    business = tables.business(spark, tables_dir)
    ckpt, out = _folders(spark, "checkin-modes", work)
    run(start_update(q.checkin_time_modes(_checkins(spark, tables_dir, max_files)), out, ckpt, ["business_id"],
                     snapshot_every))
    return attach_city(read_latest(spark, out, TIME_MODES, ["business_id"]), business)


def stream_recent_checkins(spark: SparkSession, tables_dir: str, work: str | None = None,
                           as_of: _dt.date = DEFAULT_AS_OF, max_files: int | None = None) -> DataFrame:
    """Recent check-in counts of arriving check-in rows, one output row per qualifying row."""
    ckpt, out = _folders(spark, "recent-checkins", work)
    run(start_append(q.recent_checkin_rows(_checkins(spark, tables_dir, max_files), as_of), out, ckpt))
    return read_result(spark, out, RECENT_CHECKINS)
