from datetime import date
from itertools import product

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.functions import lists, measures, periods, text
from tests.builders import collect_by_key, create_df, values


@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)), st.integers(0, 40))
def test_month_ends_are_consecutive_last_days(start_date, num_months):
    months = periods.month_ends(
        start_date, periods.end_of_month(start_date, num_months - 1)
    )
    assert len(months) == num_months
    assert all(date.fromordinal(month.toordinal() + 1).day == 1 for month in months)
    assert all(
        28 <= (later - earlier).days <= 31 for earlier, later in zip(months, months[1:])
    )


def test_last_closed_month_excludes_current_month():
    assert periods.last_closed_month(date(2024, 3, 31)) == date(2024, 2, 29)
    assert periods.last_closed_month(date(2025, 1, 1)) == date(2024, 12, 31)


def test_fiscal_year_starts_in_july(spark):
    dates_df = create_df(
        spark, "day date", ("2025-06-30",), ("2025-07-01",), ("2025-12-31",)
    )
    assert values(dates_df.withColumn("y", periods.fiscal_year("day")), "y") == [
        2025,
        2026,
        2026,
    ]


def test_clamps_months_outside_fiscal_year_and_preserves_null(spark):
    months_df = create_df(
        spark, "m date", (None,), ("2024-05-31",), ("2025-01-31",), ("2025-08-31",)
    )
    clamped_df = months_df.withColumn(
        "c", periods.clamp_to_fiscal_year(F.col("m"), F.lit(2025))
    )
    expected = [None, date(2024, 7, 31), date(2025, 1, 31), date(2025, 6, 30)]
    assert values(clamped_df, "c", "m") == expected


def test_is_true_parses_string_flags(spark):
    expected = {
        " TRUE ": True,
        "y": True,
        "1": True,
        "0": False,
        "": False,
        None: False,
    }
    flags_df = create_df(spark, "flag string", *((flag,) for flag in expected))
    assert (
        collect_by_key(flags_df.withColumn("on", text.is_true("flag")), "flag", "on")
        == expected
    )


def test_extract_path_level_matches_python_split(spark):
    paths = {"".join(parts) for parts in product(["", "é", " : ", ": ", " "], repeat=5)}
    levels = F.array(
        *(text.extract_path_level("path", " : ", level) for level in (1, 2, 3))
    )
    result_df = create_df(
        spark, "path string", *((path,) for path in paths)
    ).withColumn("l", levels)
    assert collect_by_key(result_df, "path", "l") == {
        path: [level or None for level in [*path.split(" : "), "", ""][:3]]
        for path in paths
    }


def test_quoted_handles_dots_spaces_and_backticks(spark):
    name = "Account ID.`Owner` Name"
    assert spark.range(1).toDF(name).select(text.quoted(name)).columns == [name]


def test_measures_distinguish_null_from_zero(spark):
    df = create_df(spark, "x int, none int", (4, None), (4, None), (0, None))
    result_df = df.agg(
        measures.sum_if(F.col("x") < 0, "x"),
        measures.sum_or_zero("none"),
        measures.unique_value_or_null("x"),
        measures.unique_value_or_null(measures.allocate_evenly("x", F.lit(8))),
        measures.safe_divide(F.max("x"), F.min("x")),
    )
    assert tuple(result_df.first()) == (None, 0, None, 0.5, None)


def test_array_lookups_skip_null_elements_and_return_first_on_tie(spark):
    df = create_df(
        spark,
        "name string, items array<struct<rank: int, tag: string>>",
        (
            "tie",
            [{"rank": 1, "tag": "a"}, {"rank": 2, "tag": "b"}, {"rank": 2, "tag": "c"}],
        ),
        ("nulls", [None, {"tag": "d"}, None]),
        ("empty", []),
        ("missing", None),
    )
    max_element_df = df.withColumn("tag", lists.get_max_element("items", "rank")["tag"])
    expected = {"tie": "b", "nulls": "d", "empty": None, "missing": None}
    assert collect_by_key(max_element_df, "name", "tag") == expected

    first_match_df = df.withColumn(
        "tag", lists.find_first_match(F.col("items"), "rank", F.lit(2))["tag"]
    )
    assert collect_by_key(first_match_df, "name", "tag") == expected | {"nulls": None}
