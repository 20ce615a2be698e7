import calendar
import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, TimestampNTZType

from sparkprep.functions import casts, dates, ids, text
from sparkprep.functions.columns import case_when, sql_text
from tests import brute_force


@pytest.fixture
def check(table):
    """Return a helper asserting that an expression on the column `odd. name` maps each input to its expected output."""

    def assert_cases(build_expr, cases, data_type="string"):
        df = table([(value,) for value in cases], f"`odd. name` {data_type}")
        actual = (
            df.select(build_expr("odd. name").alias("result"))
            .toArrow()["result"]
            .to_pylist()
        )
        assert dict(zip(cases, actual)) == cases

    return assert_cases


def test_strict_date_accepts_only_valid_dates_in_exact_format(check):
    invalid = [
        "29/02/2023",
        "31/04/2024",
        "1/2/2024",
        "2024-02-01",
        "01-02-2024",
        " 01/02/2024",
        "01/02/2024\n",
    ]
    invalid += [
        "01/02/24",
        "00/00/0000",
        "01/01/0000",
        "01/02/20245",
        "٠١/٠٢/٢٠٢٤",
        "",
        None,
    ]
    check(
        dates.strict_date,
        {
            "29/02/2024": date(2024, 2, 29),
            "31/12/9999": date.max,
            **dict.fromkeys(invalid),
        },
    )


def test_strict_date_validates_month_lengths_and_leap_years(check):
    def is_valid(day, month, year):
        return (
            year > 0
            and 1 <= month <= 12
            and 1 <= day <= calendar.monthrange(year, month)[1]
        )

    days = [
        *itertools.product(range(40), range(20), (2023, 2024)),
        *((29, 2, year) for year in range(10_000)),
    ]
    check(
        dates.strict_date,
        {
            f"{d:02}/{m:02}/{y:04}": date(y, m, d) if is_valid(d, m, y) else None
            for d, m, y in days
        },
    )


def test_list_strict_date_strings_uses_strict_date_format():
    assert dates.list_strict_date_strings(date(2024, 2, 28), date(2024, 3, 1)) == [
        "28/02/2024",
        "29/02/2024",
        "01/03/2024",
    ]


def test_month_bounds_and_run_window():
    assert dates.month_bounds(date(2024, 2, 10)) == (
        date(2024, 2, 1),
        date(2024, 2, 29),
    )
    assert dates.month_bounds(date(2023, 12, 31)) == (
        date(2023, 12, 1),
        date(2023, 12, 31),
    )
    assert dates.resolve_run_window(end=date(2024, 3, 1)) == (
        date(2024, 2, 29),
        date(2024, 3, 1),
    )
    with pytest.raises(ValueError, match="after its end"):
        dates.resolve_run_window(date(2024, 3, 2), date(2024, 3, 1))


def test_timestamps_ignore_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_start_date = F.lit(date(2024, 3, 10))
    cases = {
        "02:30": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(["24:00", "9:05", "14h30", "10:60", "", None]),
    }
    check(lambda col: dates.combine_date_time(dst_start_date, col), cases)
    start = F.lit("2024-03-10 01:00:00.5").cast("timestamp_ntz")
    elapsed_cases = {
        datetime(2024, 3, 10, 4): 10_799,
        datetime(2024, 3, 10, 0, 59, 59): -1,
        None: None,
    }
    check(lambda col: dates.seconds_between(start, col), elapsed_cases, "timestamp_ntz")


@pytest.mark.parametrize(
    "pattern, good",
    [
        ("dd/MM/yyyy", "01/02/2024"),
        ("yyyyMMdd", "20240201"),
        ("d MMM yyyy", "1 Feb 2024"),
    ],
)
def test_parse_datetime_returns_null_for_invalid_input(check, pattern, good):
    invalid = dict.fromkeys(["1/2/2024", "31/02/2024", good + " later", "", None])
    check(
        lambda col: dates.parse_datetime(col, pattern),
        {good: date(2024, 2, 1), **invalid},
    )


def test_report_labels(check):
    day = date(2024, 3, 5)
    check(
        dates.month_name,
        {day: "Março", date(2023, 12, 1): "Dezembro", None: None},
        "date",
    )
    check(dates.report_path, {day: "2024/Março/05-03-2024.xlsx", None: None}, "date")
    date_range_cases = {day: "2024/Março/2024-02-29_2024-03-05.xlsx"}
    check(
        lambda col: dates.report_path(col, F.lit(date(2024, 2, 29))),
        date_range_cases,
        "date",
    )
    check(
        lambda col: dates.report_subject("Title", col), {day: "Title05_03_2024"}, "date"
    )


def test_money_rounds_half_away_from_zero_and_rejects_invalid_input(check):
    valid = {
        " 12.305 ": "12.31",
        "-0.005": "-0.01",
        "+7": "7.00",
        "9999999999.994": "9999999999.99",
        "0." + "4" * 60: "0.44",
    }
    invalid = [
        "12,30",
        "R$ 12.30",
        "#N/D",
        "1e3",
        "12.",
        ".5",
        "\t1",
        "9999999999.995",
        "9" * 60,
        "",
        None,
    ]
    check(
        casts.money,
        {
            **{raw: Decimal(value) for raw, value in valid.items()},
            **dict.fromkeys(invalid),
        },
    )


def test_try_cast_text_is_stricter_than_builtin_cast(check):
    integer_cases = {
        "0101": 101,
        "-5": -5,
        **dict.fromkeys(["1.0", " 1", "2147483648", "#1"]),
    }
    check(lambda col: casts.try_cast_text(col, IntegerType()), integer_cases)
    timestamp_cases = dict.fromkeys(
        [
            "2024-03-01",
            "2024-03-01T10:00:00",
            "2024-03-01 24:00:00",
            "2024-02-30 10:00:00",
        ]
    )
    timestamp_cases["2024-03-01 10:00:07"] = datetime(2024, 3, 1, 10, 0, 7)
    check(lambda col: casts.try_cast_text(col, TimestampNTZType()), timestamp_cases)


def test_tax_ids(check):
    check(
        ids.normalize_id,
        {
            "001.200.300-40": "120030040",
            "000.000.000-00": "",
            "#N/D": "#N/D",
            " 01": " 01",
            None: None,
        },
    )
    check(
        ids.format_id,
        {
            "120030040": "001.200.300-40",
            **dict.fromkeys(["123456789012", "12#", "", None]),
        },
    )


def test_starts_with_any_ignores_case_but_not_spaces(check):
    cases = {
        "diretora": True,
        "PRESTADOR": True,
        "VICE-PRESIDENTE": False,
        " DIRETOR": False,
        "": False,
        None: False,
    }
    check(lambda col: text.starts_with_any(col, ["Dir", "PRES"]), cases)
    check(lambda col: text.starts_with_any(col, [""]), {"": True, None: False})


def test_cleanse_text(check):
    options = {"strip_digits": True, "strip_punctuation": True, "case": "upper"}
    check(
        lambda col: text.cleanse_text(col, **options),
        {"\t d'Ávila  (2)\n": "DÁVILA", "a\u00a0 b": "A\u00a0 B", None: ""},
    )
    check(
        lambda col: text.cleanse_text(col, collapse_spaces=True, **options),
        {"\u00a0a - \tb«": "A B«"},
    )
    check(
        lambda col: text.cleanse_text(col, case="title"), {" ana LIMA 2": "Ana Lima 2"}
    )


def test_text_helpers(check):
    check(text.is_empty, {"": True, None: True, " ": False})
    check(
        lambda col: text.pad_left(col, 3, "0"), {"7": "007", "1234": "1234", None: None}
    )
    check(
        lambda col: text.regex_replace(col, "(ç)a", "$1", ignore_case=True),
        {"ÇA ça": "Ç ç"},
    )
    check(
        lambda col: text.composite_key([col, F.lit(1), col], "|"),
        {"a": "a|1|a", None: "|1|"},
    )
    check(text.escape_markup, {'<a href="x">&lt;': '&lt;a href="x"&gt;&amp;lt;'})
    check(
        lambda col: case_when(
            [(text.is_empty(col), "empty"), (F.lit(None).cast("boolean"), "never")],
            "full",
        ),
        {"": "empty", "a": "full"},
    )


def test_snake_case_is_consistent_for_values_and_column_names(check):
    cases = {
        "Gestor(a) E-mail": "gestor_a_e_mail",
        " Data de Admissa\u0303o ": "data_de_admissao",
        "Nº 1": "n_1",
        "#": "",
    }
    cases |= {
        "LoginAD": "loginad",
        "SERVIÇOS": "servicos",
        "already_done": "already_done",
    }
    check(text.snake_case, cases)
    assert {header: text.snake_case_name(header) for header in cases} == cases


def test_sound_key_follows_american_soundex(check):
    names = [
        "Ashcraft",
        "Tymczak",
        "Pfister",
        "Honeyman",
        "Érica d'Ávila",
        "Conceic\u0327a\u0303o",
        "Whwh b-b",
        "Lee2x",
    ]
    assert [brute_force.sound_key(name) for name in names[:4]] == [
        "A261",
        "T522",
        "P236",
        "H555",
    ]
    check(
        text.sound_key,
        {
            **{name: brute_force.sound_key(name) for name in names},
            "123": None,
            "": None,
            None: None,
        },
    )


def test_sql_text_escapes_quotes_and_backslashes(spark):
    assert spark.sql(f"SELECT {sql_text(chr(92) + chr(39) + 'n')}").first()[0] == "\\'n"
