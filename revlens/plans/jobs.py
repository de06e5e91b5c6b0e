"""The report job, the exploratory-analysis job and the CSV round trip.

``review_report_job`` reads the four raw tables with declared schemas, builds
the nine standard reports and writes each as one headed CSV file in its own
folder, in the report's row order. ``review_eda_job`` builds the analysis
tables behind the exploratory charts from the same reports and writes them as
Parquet. Both return one row per output with its row count. Each output is
persisted while it is written, and counted from that copy, so no report is
computed twice.

The word counts that two reports share are persisted for the duration of the job.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlens.config import DEFAULT_AS_OF
from revlens.operators import insights, reports, stats
from revlens.plans import tables
from revlens.plans.stats import MEMBER_COLUMNS, MEMBER_PAIRS, TRENDING_PAIRS
from revlens.session import work_dir
from revlens.sources.files import path_exists
from revlens.sources.csv_reports import read_csv_report
from revlens.sources.csv_reports import write_csv_report as write_csv_file

# Report name (its folder) and the query it holds, in the order they are written.
REPORT_NAMES = ("businessByReviews", "businessByCity", "businessByIsOpen", "businessCheckins", "topReviews",
                "worstReviews", "userDetails", "trendingBusiness", "checkinStats")

_COUNTS = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])


#: Row order of the ordered reports: columns, each with whether it ascends.
REPORT_ORDER = {
    "businessByReviews": (("stars", False), ("review_count", False)),
    "businessByCity": (("count", False),),
    "businessCheckins": (("checkin_count", False),),
    "topReviews": (("count", False), ("word", True)),
    "worstReviews": (("count", False), ("word", True)),
    "trendingBusiness": (("checkins", False), ("positive_reviews", False)),
}


def _write_counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write ``df`` and return its row count, computing it once.

    The count runs first, so the report (sort included) is computed with full
    parallelism into a persisted copy; a single-file write then only streams
    the sorted partitions, in order, through its one writer task.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = kept.count()
        write(kept)
        return rows
    finally:
        kept.unpersist()


def standard_reports(business: DataFrame, checkin: DataFrame, review: DataFrame, reviewer: DataFrame,
                     as_of: _dt.date = DEFAULT_AS_OF, words: DataFrame | None = None) -> dict[str, DataFrame]:
    """The nine reports as lazy DataFrames, keyed by report name.

    Both word reports come from one table of word counts per sentiment
    (``words``, computed here when not given), so the texts are read once.
    """
    words = reports.word_counts(review) if words is None else words
    return {
        "businessByReviews": reports.business_ranking(business),
        "businessByCity": reports.business_count_by_city(business),
        "businessByIsOpen": reports.business_count_by_open(business),
        "businessCheckins": reports.business_checkin_counts(business, checkin),
        "topReviews": reports.top_words(words, "positive"),
        "worstReviews": reports.top_words(words, "negative"),
        "userDetails": reports.user_details(reviewer, as_of),
        "trendingBusiness": reports.trending_businesses(business, checkin, review, as_of),
        "checkinStats": reports.checkin_modes(business, checkin),
    }


def _inputs(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> tuple[DataFrame, ...]:
    """The tables as pruned scans, and the shared word counts persisted."""
    business, checkin = tables.business(spark, tables_dir, fmt), tables.checkin(spark, tables_dir, fmt)
    review = tables.review(spark, tables_dir, fmt)
    words = reports.word_counts(review).persist(StorageLevel.MEMORY_AND_DISK)
    return business, checkin, review, tables.reviewer(spark, tables_dir, fmt), words


def _release(*dfs: DataFrame) -> None:
    for df in dfs:
        df.unpersist()


def review_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      as_of: _dt.date = DEFAULT_AS_OF, overwrite: bool = False, fmt: str = "parquet",
                      single_file: bool = True) -> DataFrame:
    """Write the nine standard reports as CSV folders under ``out_dir``; return ``(report, rows)``.

    Fails before writing anything if a report folder exists, unless ``overwrite``.
    ``fmt`` is the format of the raw tables (``parquet`` or ``json``). Each
    report is one CSV file; with ``single_file=False`` the large reports are
    written by many tasks instead, as part files whose names follow the
    report's order.
    """
    out_dir = (out_dir or work_dir(spark, "reports")).rstrip("/")
    if not overwrite:
        taken = [n for n in REPORT_NAMES if path_exists(spark, f"{out_dir}/{n}")]
        if taken:
            raise FileExistsError(f"report folders already exist under {out_dir}: {taken}")
    inputs = _inputs(spark, tables_dir, fmt)
    built = standard_reports(*inputs[:4], as_of=as_of, words=inputs[4])
    counts = []
    try:
        for name in REPORT_NAMES:
            path = f"{out_dir}/{name}"
            rows = _write_counted(built[name], lambda df: write_csv_file(df, path, single_file=single_file, overwrite=overwrite,
                                                                         order=REPORT_ORDER.get(name, ())))
            counts.append((name, rows))
    finally:
        _release(*inputs)
    return spark.createDataFrame(counts, _COUNTS)


def eda_tables(reports_by_name: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """The exploratory analyses over the nine reports, keyed by analysis name."""
    r = reports_by_name

    def trending_series() -> DataFrame:
        imputed = stats.impute_mean(r["trendingBusiness"], ["checkins"])
        return (stats.long_form(imputed, ["positive_reviews", "checkins"])
                .unionByName(stats.long_form(r["userDetails"], ["review_count", "average_stars", "friends",
                                                                 "yelping_for"])))

    def moments() -> DataFrame:
        return (stats.pair_moments(r["trendingBusiness"], TRENDING_PAIRS)
                .unionByName(stats.pair_moments(r["userDetails"], MEMBER_PAIRS)))

    return {
        "top_cities_by_businesses": lambda: insights.top_cities_by_businesses(r["businessByCity"]),
        "top_cities_by_reviews": lambda: insights.top_cities_by_reviews(r["businessByReviews"]),
        "best_rated_cities": lambda: insights.best_rated_cities(r["businessByReviews"]),
        "worst_rated_cities": lambda: insights.worst_rated_cities(r["businessByReviews"]),
        "open_closed_share": lambda: insights.open_closed_share(r["businessByIsOpen"]),
        "top_cities_by_checkins": lambda: insights.top_cities_by_checkins(r["businessCheckins"]),
        "open_closed_averages": lambda: insights.open_closed_averages(r["businessCheckins"]),
        "word_weights_positive": lambda: insights.word_weights(r["topReviews"]),
        "word_weights_negative": lambda: insights.word_weights(r["worstReviews"]),
        "trending_high_checkins": lambda: insights.trending_high_checkins(r["trendingBusiness"]),
        "trending_high_reviews": lambda: insights.trending_high_reviews(r["trendingBusiness"]),
        "impute_trending_checkins": lambda: stats.impute_mean(r["trendingBusiness"], ["checkins"]),
        "value_histograms": lambda: stats.histogram(trending_series()),
        "value_densities": lambda: stats.kernel_density(trending_series()),
        "user_correlation_matrix": lambda: stats.correlation_matrix(r["userDetails"], MEMBER_COLUMNS),
        "linear_fits": lambda: stats.linear_fit(moments()),
        "regression_bands": lambda: stats.regression_band(moments()),
        "peak_time_profile": lambda: insights.peak_time_profile(r["checkinStats"]),
    }


def review_eda_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   as_of: _dt.date = DEFAULT_AS_OF, fmt: str = "parquet") -> DataFrame:
    """Build every exploratory table from the nine reports and write each as Parquet.

    The reports that several analyses share are persisted once. Returns
    ``(report, rows)`` with one row per analysis table.
    """
    out_dir = (out_dir or work_dir(spark, "eda")).rstrip("/")
    inputs = _inputs(spark, tables_dir, fmt)
    built = {k: v.persist(StorageLevel.MEMORY_AND_DISK)
             for k, v in standard_reports(*inputs[:4], as_of=as_of, words=inputs[4]).items()}
    counts = []
    try:
        for name, make in eda_tables(built).items():
            path = f"{out_dir}/{name}"
            counts.append((name, _write_counted(make(), lambda df: df.write.mode("errorifexists").parquet(path))))
    finally:
        _release(*inputs, *built.values())
    return spark.createDataFrame(counts, _COUNTS)


RANKING_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("city", T.StringType()),
                               T.StructField("stars", T.DoubleType()), T.StructField("review_count", T.LongType())])


def write_csv_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     overwrite: bool = False) -> DataFrame:
    """Write the business ranking as one headed CSV file in a new folder and read it back."""
    path = out_dir or work_dir(spark, "business-ranking-csv")
    write_csv_file(reports.business_ranking(tables.business(spark, tables_dir)), path, overwrite=overwrite,
                   order=REPORT_ORDER["businessByReviews"])
    return read_csv_report(spark, path, RANKING_SCHEMA)
