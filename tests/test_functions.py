"""Test column functions on varied input formats and boundary values."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import df_from_records, rows, settings
from watchlake.functions import clock, display, metrics, parsing, run_ids
from watchlake.sources.schemas import DOUBLE, TIMESTAMP, LONG, STRING, columns


@pytest.fixture(
    params=[("UTC", "true"), ("America/Sao_Paulo", "false")], ids=["utc", "elsewhere"]
)
def apply(spark, request):
    """Yield a helper that applies a column function to values, under two time zone/ANSI configs."""

    def run(column_fn, data_type, values) -> list:
        records = [{"no": i, "value": value} for i, value in enumerate(values)]
        df = df_from_records(spark, columns(no=LONG, value=data_type), *records)
        return [
            row[1]
            for row in rows(df.select("no", column_fn(F.col("value")).alias("out")))
        ]

    time_zone, ansi_enabled = request.param
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.ansi.enabled": ansi_enabled,
        },
    ):
        yield run


def assert_function_cases(apply, column_fn, data_type, cases: dict) -> None:
    assert dict(zip(cases, apply(column_fn, data_type, cases), strict=True)) == cases


def test_counter_parsing(apply):
    valid = dict.fromkeys(
        ["12", " 12\t", "+12", "0012", "12.0", "12.", "1.2e1", "120E-1"], 12
    )
    valid |= {
        "1e3": 1000,
        "-5": -5,
        "0.0": 0,
        "0e9": 0,
        "-0": 0,
        ".5e1": 5,
        "100.00": 100,
    }
    valid |= {str(n): n for n in (2**53 + 1, 2**63 - 1, -(2**63))}
    valid[f"{2**53 + 1}.0"] = 2**53 + 1
    invalid = [
        None,
        "",
        " ",
        "n/a",
        "12.5",
        "0.1",
        "9.5",
        "inf",
        "NaN",
        "1,200",
        "9" * 20,
        "1d",
    ]
    invalid += [
        str(2**63),
        "1e19",
        "1e-30",
        "1e-999999999",
        "1.0000000000000000000001",
        "١٢",
    ]
    invalid += ["-0.1", " 0.1", "0x10", "1_000", "\x1c12", "12\xa0", ".", "e3", "+"]
    assert_function_cases(
        apply, parsing.counter, STRING, valid | dict.fromkeys(invalid)
    )


def test_counter_parsing_matches_decimal_arithmetic(apply):
    rng = random.Random(7)

    def generate_digits() -> str:
        return "".join(rng.choices("00019", k=rng.randint(1, 12)))

    texts = [
        f"{rng.choice('+-')}{generate_digits()}.{generate_digits()}e{rng.randint(-6, 14)}"
        for _ in range(999)
    ]
    decimals = [Decimal(text) for text in texts]
    expected = [
        int(v) if v == int(v) and -(2**63) <= v < 2**63 else None for v in decimals
    ]
    assert apply(parsing.counter, STRING, texts) == expected


def test_timestamp_parsing(apply):
    noon_strings = [
        "2026-03-02T12:00:00Z",
        "2026-03-02T12:00:00+00:00",
        "2026-03-02T09:00:00-03:00",
        "2026-03-02 09:00:00.000-0300",
        "2026-03-02T14:00+02",
        " 2026-03-02 12:00:00\n",
        "2026-03-02T12:00",
    ]
    valid = dict.fromkeys(noon_strings, datetime(2026, 3, 2, 12))
    valid["2026-03-02"] = datetime(2026, 3, 2)
    valid["2026-03-02T12:00:01.1234569Z"] = datetime(2026, 3, 2, 12, 0, 1, 123456)
    invalid = [
        None,
        "",
        "unknown",
        "2026",
        "2026-13-01",
        "2026-02-30",
        "2026-3-2",
        "now",
    ]
    invalid += ["12:00:00", "2026-03-02T25:00:00Z", "2026-03-02T12:00:00 Europe/Paris"]
    assert_function_cases(
        apply, parsing.instant, STRING, valid | dict.fromkeys(invalid)
    )


@pytest.mark.parametrize("second", [0, 7, 45])
def test_timestamp_prefilter_accepts_equivalent_formats(apply, second):
    timestamp = datetime(2026, 3, 1, 0, 0, second, tzinfo=timezone.utc)
    zones = [
        timezone(timedelta(minutes=minutes)) for minutes in (-1080, -570, 0, 345, 1080)
    ]
    iso_strings = [timestamp.astimezone(zone).isoformat() for zone in zones]
    iso_strings += ["2026-03-01", "2026-03-01T00Z"] if second == 0 else []
    target = clock.instant_of(int(timestamp.timestamp()) * clock.SECOND)
    cases = dict.fromkeys(iso_strings, True) | {
        "2026-03-04T00:00:07Z": False,
        "": False,
    }
    assert_function_cases(
        apply, lambda text: parsing.might_match_timestamp(text, target), STRING, cases
    )


def test_duration_parsing(apply):
    valid = {
        "PT1H2M3S": 3723,
        "PT3S": 3,
        "PT": 0,
        "PT2H": 7200,
        "PT1H3S": 3603,
        "PT90M": 5400,
    }
    valid[f"PT{2**63 - 1}S"] = 2**63 - 1
    invalid = [
        None,
        "",
        "P1DT2H",
        "P0D",
        "PT4.5S",
        "pt3m",
        " PT3S",
        "PT3S\n",
        "PT3S2M",
        "PTS",
    ]
    invalid += [f"PT1M{2**63 - 1}S", f"PT{'9' * 30}H"]
    assert_function_cases(
        apply, parsing.duration_seconds, STRING, valid | dict.fromkeys(invalid)
    )


def test_whitespace_stripping_matches_python(apply):
    texts = [f"{chr(code_point)}a {chr(code_point)}" for code_point in range(1, 0x3100)]
    assert apply(parsing.stripped, STRING, texts) == [text.strip() for text in texts]


def test_handle_slug(apply):
    assert_function_cases(
        apply,
        parsing.handle_slug,
        STRING,
        {"@@AbC": "abc", "y": "y", "@É@x": "é@x", "@": ""},
    )


def test_day_and_hour_truncation_uses_utc_before_and_after_epoch(apply):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    post_epoch = datetime(2026, 3, 2, 0, 30)
    assert_function_cases(
        apply,
        clock.utc_day,
        TIMESTAMP,
        {pre_epoch: date(1969, 12, 31), post_epoch: date(2026, 3, 2)},
    )
    hour_cases = {
        pre_epoch: datetime(1969, 12, 31, 23),
        post_epoch: datetime(2026, 3, 2),
    }
    assert_function_cases(
        apply,
        lambda timestamp: clock.truncate_to_period(timestamp, clock.HOUR),
        TIMESTAMP,
        hour_cases,
    )


def test_elapsed_time_rounds_half_to_even(apply):
    def to_seconds(micros):
        return clock.elapsed(
            clock.instant_of(0), F.timestamp_micros(micros), clock.SECOND, 3
        )

    assert_function_cases(
        apply, to_seconds, LONG, {1_000_500: 1.0, 1_001_500: 1.002, 1_000_501: 1.001}
    )


def test_rank_labels(spark):
    cases = [
        (1, None, "novo", "novo"),
        (None, None, "novo", "novo"),
        (None, 2, None, None),
        (5, 6, "subiu", "entrou"),
        (6, 5, "desceu", "saiu"),
        (2, 2, "estavel", "permaneceu"),
        (6, 9, "subiu", "fora"),
    ]
    ranks_df = spark.createDataFrame(
        [case[:2] for case in cases], "rank long, previous long"
    )
    labelled_df = ranks_df.select(
        "*",
        metrics.rank_movement(ranks_df.rank, ranks_df.previous),
        metrics.top_five_status(ranks_df.rank, ranks_df.previous),
    )
    assert set(rows(labelled_df)) == set(cases)


def test_compact_and_signed_number_formatting(apply):
    compact_cases = {
        None: "—",
        0: "0",
        999: "999",
        1000: "1 mil",
        1150: "1.1 mil",
        1250: "1.2 mil",
    }
    compact_cases |= {999_990: "1000 mil", -2_500_000: "-2.5 mi", 5 * 10**12: "5000 bi"}
    assert_function_cases(apply, display.compact_text, LONG, compact_cases)
    signed_cases = {None: None, 0: "+0", 1234: "+1.234", -1_234_567: "-1.234.567"}
    assert_function_cases(apply, display.signed_text, LONG, signed_cases)


def test_decimal_formatting_matches_python_float_rounding(apply):
    rates = [n / 100_000 for n in range(0, 20_000, 5)]
    assert apply(display.percent_text, DOUBLE, rates) == [
        f"{rate:.2%}" for rate in rates
    ]
    weekly_rates = [n / 100 for n in range(0, 5_000, 5)]
    formatted = apply(
        lambda rate: display.format_one_decimal(rate, "/sem"), DOUBLE, weekly_rates
    )
    assert formatted == [f"{rate:.1f}/sem" for rate in weekly_rates]


def test_timestamp_formatting_truncates_fractional_seconds(apply):
    timestamp = datetime(2026, 3, 5, 14, 7, 9, 999_999)
    assert_function_cases(
        apply,
        display.time_text,
        TIMESTAMP,
        {timestamp: "05/03/2026 14:07:09 UTC", None: "—"},
    )


def test_run_ids(apply):
    started_at = parsing.instant(F.lit("2026-03-05T14:07:09.9Z"))
    (generated_id,) = apply(
        lambda source: run_ids.generate_run_id(started_at, source), STRING, ["a.json"]
    )
    valid = {generated_id: True, "20260305T140709-0123abcd": True}
    invalid = [
        "20260305T140709-0123ABCD",
        "20260305T170709-0123abcd",
        f"{generated_id}\n",
        "",
    ]
    cases = valid | dict.fromkeys(invalid, False)
    assert_function_cases(
        apply, lambda run_id: run_ids.is_valid_run_id(run_id, started_at), STRING, cases
    )
    assert_function_cases(
        apply,
        run_ids.run_day,
        STRING,
        {generated_id: date(2026, 3, 5), "20261399T0": None, "x": None},
    )
