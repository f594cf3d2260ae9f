"""Tests for column functions on boundary values and against Python references. Malformed CSV text is synthetic."""

import csv
import hashlib
import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, unix_seconds, when

from tests.archives import at, day, make_df
from wattledger.functions import cleaning, csv_text, dates, exact, hashing, measures
from wattledger.rules import FleetThresholds


@pytest.fixture
def check(spark):
    """Return a function that checks a column expression against `(*inputs, expected)` test cases."""

    def assert_expression(expression, ddl, *cases):
        input_df = make_df(spark, ddl, [case[:-1] for case in cases])
        assert [
            tuple(row) for row in input_df.select("*", expression).collect()
        ] == list(cases)

    return assert_expression


def round_half_up(value, scale):
    return float(value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP))


def test_trims_and_normalizes_case_of_names_and_ids(check):
    check(
        cleaning.trim_and_title_case("x"),
        "x string",
        ("  élan o'NEIL-mc  coy ", "Élan O'neil-mc  Coy"),
        (None, None),
    )
    check(cleaning.trim_and_uppercase("x"), "x string", (" ppa ", "PPA"), (None, None))
    check(cleaning.normalize_id("x"), "x string", (" plt-00é1", "PLT001"))


def test_default_replaces_only_null_or_blank_strings(check):
    cases = [(None, "Here"), ("", "Here"), ("  ", "Here"), (" West ", " West ")]
    check(cleaning.default_if_blank("x", "Here"), "x string", *cases)


def test_cap_and_floor_preserve_nulls(check):
    cases = [
        (70.0, 66.0, 66.0),
        (60.0, 66.0, 60.0),
        (None, 66.0, None),
        (70.0, None, 70.0),
    ]
    check(cleaning.cap_at("x", "y"), "x double, y double", *cases)
    check(
        cleaning.floor_at_zero("x"), "x double", (-1.0, 0.0), (2.0, 2.0), (None, None)
    )


def test_out_of_range_values_become_null_and_bounds_are_inclusive(check):
    check(
        cleaning.null_if_out_of_range("x", (48, 52)),
        "x double",
        (47.99, None),
        (48.0, 48.0),
        (52.0, 52.0),
        (52.01, None),
    )
    check(cleaning.null_if_negative("x"), "x double", (-0.01, None), (0.0, 0.0))
    check(cleaning.null_if_not_positive("x"), "x double", (0.0, None), (0.01, 0.01))


def test_status_matching_ignores_case_but_not_whitespace(check):
    check(
        measures.standardize_severity("x"),
        "x string",
        ("info", "INFO"),
        (" info", "UNKNOWN"),
        (None, "UNKNOWN"),
    )
    check(
        measures.standardize_payment_status("x"),
        "x string",
        ("PAID", "Paid"),
        ("paid ", "Unknown"),
        (None, "Unknown"),
    )
    check(
        measures.availability_flag("x"),
        "x string",
        ("offline", 0),
        ("OFFLINE ", 1),
        (None, 1),
    )


def test_load_profile_thresholds_are_inclusive(check):
    profiles = {
        90.0: "PEAK",
        89.99: "MID",
        70.0: "MID",
        69.99: "BASE",
        0.0: "OFFLINE",
        -1.0: "OFFLINE",
        None: "OFFLINE",
    }
    check(measures.load_profile("x"), "x double", *profiles.items())


def test_measures_use_custom_fleet_thresholds(check):
    thresholds = FleetThresholds(
        reading_hours=0.25, peak_load_pct=80, contracted_availability=0.5
    )
    check(measures.interval_energy("x", thresholds), "x double", (10.0002, 2.5001))
    check(measures.load_profile("x", thresholds), "x double", (80.0, "PEAK"))
    check(
        measures.annual_revenue("x", "y", thresholds),
        "x double, y double",
        (1.0, 2.0, 8760.0),
    )


def test_contract_measures(check):
    as_of = day("2024-07-01")
    check(
        measures.annual_revenue("x", "y"),
        "x double, y double",
        (40.0, 101.25, 31_930_200.0),
        (None, 1.0, None),
    )
    check(
        measures.years_between("x", "y"),
        "x date, y date",
        (day("2020-01-01"), as_of, 4.5),
        (as_of, None, None),
    )
    check(
        measures.months_until("x", as_of),
        "x date",
        (day("2025-07-01"), 12.0),
        (day("2024-06-15"), -0.5),
    )
    status_cases = [
        (True, day("2020-01-01"), "Active"),
        (False, day("2024-06-30"), "Expired"),
        (False, as_of, "Superseded"),
        (False, None, "Superseded"),
    ]
    check(measures.contract_status("x", "y", as_of), "x boolean, y date", *status_cases)


def test_only_critical_alarms_cause_downtime(check):
    cases = [
        ("critical", 100, 1.667),
        ("CRITICAL", -5, -0.083),
        ("CRITICAL", None, None),
        ("INFO", None, 0.0),
    ]
    check(measures.downtime_hours("x", "y"), "x string, y int", *cases)


def test_invoice_is_overdue_from_day_after_due_date(check):
    cases = [
        ("outstanding", day("2024-03-02"), False),
        ("outstanding", day("2024-03-01"), True),
        ("outstanding", None, False),
        ("PAID", day("2020-01-01"), False),
    ]
    check(measures.is_overdue("x", "y", day("2024-04-01")), "x string, y date", *cases)


def test_products_and_ratios_match_decimal_rounding(check):
    rng = random.Random(0)
    tie_pairs = [
        (Decimal(5 * step) / 1000, Decimal(factor))
        for step in range(-301, 301, 2)
        for factor in (1, 3, 100)
    ]
    random_pairs = [
        tuple(Decimal(rng.randrange(1, 10**7)) / 10**scale for scale in (4, 2))
        for _ in range(1000)
    ]
    pairs = tie_pairs + random_pairs
    ddl = "x double, y double"
    check(
        exact.exact_product("x", "y", 2),
        ddl,
        *((float(x), float(y), round_half_up(x * y, 2)) for x, y in pairs),
    )
    check(
        exact.percent("x", "y", 2),
        ddl,
        *((float(x), float(y), round_half_up(100 * x / y, 2)) for x, y in pairs),
    )


@pytest.mark.parametrize("digits", [7, 9, 10, 11, 13])
def test_results_near_rounding_ties_round_correctly(check, digits):
    rng = random.Random(digits)
    ddl = "x double, y double"
    products, ratios = [], []
    for _ in range(200):
        # Operands are integer multiples of 0.0001, chosen so that the result ends in 499..9, 500..0 or 500..1.
        offset = rng.choice([-1, 0, 1])
        sign = rng.choice([-1, 1])
        right = rng.randrange(10**3) * 10 + 3
        left = (
            rng.randrange(10 ** (digits - 6)) * 10**6
            + (500_000 + offset) * pow(right, -1, 10**6) % 10**6
        )
        products.append((Decimal(sign * left) / 10**4, Decimal(right) / 10**4))
        scaled_tie = rng.randrange(2000) * 10 + 3
        denominator = (
            rng.randrange(1, 10 ** (digits - 5)) * 20_000
            + offset * pow(scaled_tie, -1, 20_000) % 20_000
        )
        ratios.append(
            (
                Decimal(sign * (denominator * scaled_tie - offset) // 20_000) / 10**4,
                Decimal(denominator) / 10**4,
            )
        )
    check(
        exact.exact_product("x", "y", 2),
        ddl,
        *((float(x), float(y), round_half_up(x * y, 2)) for x, y in products),
    )
    check(
        exact.percent("x", "y", 2),
        ddl,
        *((float(x), float(y), round_half_up(100 * x / y, 2)) for x, y in ratios),
    )


def test_division_by_zero_returns_null(check):
    check(exact.exact_ratio("x", "y", 2), "x double, y double", (1.0, 0.0, None))
    check(exact.percent("x", "y"), "x double, y double", (1.0, 0.0, None))


@pytest.mark.parametrize("partitions", [1, 2, 7])
def test_large_total_is_exact_regardless_of_partitioning(spark, partitions):
    cents_df = spark.range(10**9, 10**9 + 37 * 1_200_001, 37, partitions)
    total = cents_df.agg(exact.total(col("id") / 100)).first()[0]
    assert total == sum(range(10**9, 10**9 + 37 * 1_200_001, 37)) / 100 > 1e13


def test_totals_have_no_floating_point_error(spark):
    amounts_df = make_df(
        spark, "x double", [(0.1,)] * 1000 + [(1e9,), (-1e9,), (None,)]
    )
    assert tuple(
        amounts_df.agg(exact.total("x"), exact.total(when(lit(False), 1.0))).first()
    ) == (100.0, None)


def test_hashes_match_hashlib_on_concatenated_values(check):
    values = ("Élan", None, 1e7, day("2024-02-29"))
    ddl = "a string, b string, c double, d date"
    hash_input = "Élan||||1.0E7||2024-02-29".encode()
    check(
        hashing.row_hash(*"abcd"), ddl, (*values, hashlib.md5(hash_input).hexdigest())
    )
    check(
        hashing.surrogate_key(*"abcd"),
        ddl,
        (*values, hashlib.sha256(hash_input).hexdigest()),
    )


def test_rows_differ_is_sensitive_to_null_position(spark):
    df = make_df(
        spark,
        "k int, a string, b string",
        [(1, "x", None), (1, None, "x"), (2, "x", None), (2, "x", None)],
    )
    assert dict(df.groupBy("k").agg(hashing.rows_differ(["a", "b"])).collect()) == {
        1: True,
        2: False,
    }


def test_parse_year_month_requires_exact_format(check):
    invalid_values = [
        "2024-13",
        "2024-3",
        "2024-03\n",
        " 2024-03",
        "2024-03-01",
        "",
        None,
    ]
    check(
        dates.parse_year_month("x"),
        "x string",
        ("2024-03", day("2024-03-01")),
        *((text, None) for text in invalid_values),
    )


def test_event_times_ignore_daylight_saving_time(check):
    before_dst = at("2024-03-10 01:00")
    after_dst = at("2024-03-10 04:00:00.000001")
    check(
        dates.micros_between("x", "y"),
        "x timestamp_ntz, y timestamp_ntz",
        (before_dst, after_dst, 10_800_000_001),
    )
    slot_cases = [
        (at("2024-03-10 02:30"), at("2024-03-10")),
        (at("1969-12-31 23:59"), at("1969-12-31 21:00")),
    ]
    check(dates.slot_start(dates.slot_number("x")), "x timestamp_ntz", *slot_cases)
    check(
        dates.to_positive_micros("x"),
        "x timestamp_ntz",
        (at("0001-01-01"), dates.duration_to_micros(timedelta(days=366))),
    )


def test_load_timestamps_are_in_utc(check):
    check(
        unix_seconds(dates.scheduled_load_timestamp("x")),
        "x date",
        (day("1970-01-02"), 26 * 3600),
    )
    check(
        dates.load_date(dates.scheduled_load_timestamp("x")),
        "x date",
        (day("2024-07-01"), day("2024-07-01")),
    )


def test_field_splitting_matches_stdlib_csv_for_all_short_lines(check):
    lines = [
        "".join(characters)
        for length in range(1, 7)
        for characters in product('a,"', repeat=length)
    ]
    # A line with an unclosed quote is parsed together with the next line as a single record.
    records = {line: list(csv.reader([line, "next"])) for line in lines}
    complete_records = {
        line: parsed[0] for line, parsed in records.items() if len(parsed) == 2
    }
    check(
        csv_text.has_unclosed_quote("x"),
        "x string",
        *((line, line not in complete_records) for line in lines),
    )
    check(csv_text.split_fields("x"), "x string", *complete_records.items())
    check(
        csv_text.count_fields("x"),
        "x string",
        *((line, len(fields)) for line, fields in complete_records.items()),
    )


def test_very_long_quoted_field_is_parsed_intact(check):
    text = 'a,"' * 50_000
    line = '1,"' + text.replace('"', '""') + '"'
    check(csv_text.split_fields("x"), "x string", (line, ["1", text]))
    check(
        csv_text.has_unclosed_quote("x"), "x string", (line, False), (line[:-1], True)
    )


def test_parse_strict_returns_null_for_unsupported_formats(check):
    invalid_values = ["", "1e3", ".5", "5.", " 5", "NaN", "5d"]
    check(
        csv_text.parse_strict(col("x"), "double"),
        "x string",
        ("+4", 4.0),
        ("-3.50", -3.5),
        *((x, None) for x in invalid_values),
    )
    timestamp_cases = [
        ("2024-02-29T23:59:59", at("2024-02-29 23:59:59")),
        ("2023-02-29 00:00:00", None),
        ("2024-01-01", None),
    ]
    check(
        csv_text.parse_strict(col("x"), "timestamp_ntz"), "x string", *timestamp_cases
    )
