from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, date_trunc, trim, when

from tests import samples
from tests.comparing import assert_same_rows
from threadmill.plans import profiling as plans
from threadmill.profiling import raw, roundtrip, tables
from threadmill.sources.manifest import FORUM_TABLES
from threadmill.sources.tables import read_table, create_small_dataframe


def test_string_columns_use_numeric_mean_and_lexicographic_min_max(spark):
    df = create_small_dataframe(
        spark,
        [("10", True), ("9", None), ("x", None), (None, None)],
        "`a.b` string, flag boolean",
    )
    assert_same_rows(
        tables.build_summary_profile({"t": df}),
        [("t", "a.b", 3, 9.5, 0.5**0.5, "10", "x")],
    )


def test_summary_profile_matches_describe(spark, small_forum):
    users = read_table(spark, small_forum, "users")
    describe_stats = {row.summary: row for row in users.describe().collect()}
    profile = tables.build_summary_profile({"users": users}).collect()
    assert [row.column_name for row in profile] == list(
        describe_stats["count"].asDict()
    )[1:]
    for row in profile:
        count, mean, stddev, min_value, max_value = (
            statistic[row.column_name] for statistic in describe_stats.values()
        )
        assert (row["count"], row.min, row.max) == (int(count), min_value, max_value)
        assert (row.mean, row.stddev) == pytest.approx(
            (mean and float(mean), stddev and float(stddev))
        )


def test_roundtrip_audit_detects_changed_columns(spark):
    awarded_at = datetime(2021, 3, 14, 2, 30, 0, 250_000)
    badges = [
        {"id": 1, "user_id": user_id, "name": " a", "date": awarded_at, "class": 1}
        for user_id in (1, 2, 9)
    ]
    source_df = samples.table(spark, "badges", badges)
    modified_df = source_df.drop("tag_based").withColumns(
        {
            "user_id": when(col("user_id") == 2, 3).otherwise(col("user_id")),
            "name": trim("name"),
            "date": date_trunc("second", "date"),
            "class": col("class").cast("bigint"),
        }
    )
    audit = roundtrip.compare_profiles(
        *(
            roundtrip.build_typed_profile({"badges": df})
            for df in (source_df, modified_df)
        )
    )
    columns = {row.column_name: row for row in audit.collect()}
    assert {name: row.matches for name, row in columns.items()} == {
        name: name == "id" for name in source_df.columns
    }
    assert columns["date"].source_min == "2021-03-14 02:30:00.250000"


def test_preview_finds_rows_after_many_malformed_lines(spark):
    run_date = date(2024, 5, 1)
    # Synthetic corruption: one file starts with far more malformed lines than the preview initially parses.
    files = {
        (run_date, "Tidy"): samples.make_export_lines(
            '<row A="1" />', '<row A="1" />', '<row A="3" />'
        ),
        (run_date, "Buried"): [
            '<row A="first" />',
            *["junk"] * 500,
            '<row B="" />',
            '<row A="third" />',
        ],
        (run_date, "Rowless"): samples.make_export_lines(),
    }
    assert_same_rows(
        raw.preview_rows(spark.createDataFrame(samples.make_line_archive(files))),
        [
            ("Tidy", 1, "A", "1"),
            ("Tidy", 2, "A", "1"),
            ("Buried", 1, "A", "first"),
            ("Buried", 2, "B", ""),
        ],
    )


def test_arbitrary_length_integers_compare_numerically(spark):
    values = ["9", "1" + "0" * 40, "+0011", "0", "-5", "-" + "2" * 50, "-0" + "3" * 50]
    files = {(date(2024, 5, 1), "Big"): [f'<row N="{value}" />' for value in values]}
    profile = raw.profile_attributes(
        spark.createDataFrame(samples.make_line_archive(files))
    )
    assert_same_rows(profile.select("min", "max"), [(values[-1], values[1])])


def test_distinct_estimates_are_close_to_exact_counts(spark, any_forum):
    profile = {
        tuple(row[:2]): row[2:]
        for row in plans.approx_distinct_profile(spark, any_forum).collect()
    }
    assert len(profile) == 75
    for table_name, spec in FORUM_TABLES.items():
        rows = samples.read_table_rows(any_forum, table_name)
        for column in spec.column_names:
            values = [row[column] for row in rows if row[column] is not None]
            assert profile[table_name, column] == (
                len(values),
                pytest.approx(len(set(values)), rel=0.03),
            )


def test_frequent_id_estimates_are_close_to_exact_counts(spark, any_forum):
    frequent_ids = plans.approx_frequent_ids(spark, any_forum).collect()
    for table_name in ("votes", "comments", "post_history"):
        rows = samples.read_table_rows(any_forum, table_name)
        for column in ("post_id", "user_id"):
            exact_counts = Counter(
                row[column] for row in rows if row[column] is not None
            )
            error_bound = exact_counts.total() / 1000
            estimates = {
                row.value: row.estimated_rows
                for row in frequent_ids
                if row[:2] == (table_name, column)
            }
            assert estimates.keys() >= {
                value
                for value, count in exact_counts.items()
                if count >= 2 * error_bound
            }
            assert estimates.keys() <= {
                value for value, count in exact_counts.items() if count >= error_bound
            }
            assert all(
                abs(estimate - exact_counts[value]) <= error_bound
                for value, estimate in estimates.items()
            )
