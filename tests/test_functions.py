import pytest
from pyspark.sql import functions as F

from batchloom.functions import (
    decimal_or_null,
    fields,
    fixed,
    integer_or_null,
    parse_date,
    render,
    strip,
    tokens,
    utf16_length,
    weekday_label,
    exclusive_prefix_sums,
)


def one(spark, expr, value, type_name="string"):
    return spark.createDataFrame([(value,)], f"v {type_name}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("", []),
        (" to  café be ", ["to", "café", "be"]),
        ("x\ty\n", ["x", "y"]),
        ("a\x0bb  c\fd\re", ["a\x0bb", " c", "d", "e"]),
        ("\x0b", ["\x0b"]),
    ],
)
def test_tokens_split_on_five_whitespace_characters(spark, text, expected):
    assert one(spark, tokens, text) == expected


@pytest.mark.parametrize(
    "text, sep, expected",
    [
        ("", "|", [""]),
        ("|||", "|", []),
        ("a||b||", "|", ["a", "", "b"]),
        ("|a", "|", ["", "a"]),
        (" a  b ", " ", ["", "a", "", "b"]),
        ("   ", " ", []),
        ("x\ty", " ", ["x\ty"]),
        ("a:::", "::", ["a", ":"]),
        ("a::::", "::", ["a"]),
        ("1::T: x (1990)::Drama|", "::", ["1", "T: x (1990)", "Drama|"]),
        ("::", "::", []),
    ],
)
def test_fields_drop_only_trailing_empty_pieces(spark, text, sep, expected):
    assert one(spark, lambda c: fields(c, sep), text) == expected


def test_fields_of_null_is_null(spark):
    assert one(spark, lambda c: fields(c, ","), None) is None


def test_strip_removes_control_characters_and_spaces(spark):
    assert one(spark, strip, "\t\x0b x\x01y \x1f") == "x\x01y"
    assert one(spark, strip, "\x0b") == ""


def test_utf16_length_counts_astral_characters_twice(spark):
    assert one(spark, utf16_length, "a\U0001F600é") == 4
    assert one(spark, utf16_length, "") == 0


@pytest.mark.parametrize(
    "text, expected",
    [("42", 42), ("+7", 7), ("-3", -3), (" 5", None), ("4,200,000", None), ("4.2e6", None),
     ("3500000.00", None), ("-", None), ("n/a", None), ("99999999999999999999", None)],
)
def test_integer_or_null_is_strict(spark, text, expected):
    assert one(spark, integer_or_null, text) == expected


def test_integer_range_follows_the_target_type(spark):
    assert one(spark, lambda c: integer_or_null(c, "int"), "2147483648") is None
    assert one(spark, lambda c: integer_or_null(c, "int"), "-2147483648") == -2147483648


@pytest.mark.parametrize("text, expected", [("4.5", 4.5), ("5", 5.0), ("N/A", None), ("", None), (".5", None), ("4.", None), ("-4.25", -4.25)])
def test_decimal_or_null(spark, text, expected):
    assert one(spark, decimal_or_null, text) == expected


@pytest.mark.parametrize(
    "text, ok",
    [("1/1/2015", True), ("01/08/2015", True), ("2/30/2015", False), ("13/02/2015", False),
     ("2015-01-01", False), ("1/1/2015 ", False), ("", False), ("1/1/15", False)],
)
def test_parse_date_is_strict(spark, text, ok):
    assert (one(spark, parse_date, text) is not None) == ok


def test_weekday_labels_use_thr_for_thursday(spark):
    df = spark.createDataFrame([("2015-01-01",), ("2015-01-04",), ("2015-01-02",)], "d string")
    got = [r[0] for r in df.select(weekday_label(F.to_date("d"))).collect()]
    assert got == ["THR", "SUN", "FRI"]


def test_fixed_rounds_half_up(spark):
    assert one(spark, fixed, 0.03125, "double") == "0.0313"
    assert one(spark, fixed, 1234567.5, "double") == "1234567.5000"


def test_render_keeps_null_positions(spark):
    df = spark.createDataFrame([(1, None, "x")], "a int, b string, c string")
    assert df.select(render("|", "a", "b", "c")).first()[0] == "1||x"
    assert df.select(render("|", "a", "b", "c", null_text="null")).first()[0] == "1|null|x"


@pytest.mark.parametrize("n", [0, 1, 2, 63, 64, 65, 129, 1000])
def test_exclusive_prefix_sums(spark, n):
    values = [(i * 7) % 11 for i in range(n)]
    df = spark.createDataFrame([(values,)], "a array<long>")
    got = df.select(exclusive_prefix_sums("a").alias("p")).first()["p"]
    expected, total = [], 0
    for v in values:
        expected.append(total)
        total += v
    assert got == expected


def test_text_files_with_crlf_read_like_lf(spark, tmp_path):
    from batchloom.sources import read_lines, read_lines_with_offsets

    (tmp_path / "a.txt").write_bytes(b"K1|x\r\n\r\nB1,1/1/2015,10,100\r\n")
    assert [r.line for r in read_lines(spark, str(tmp_path)).collect()] == ["K1|x", "", "B1,1/1/2015,10,100"]
    found = [(r.line_offset, r.line) for r in read_lines_with_offsets(spark, str(tmp_path)).collect()]
    assert sorted(found) == [(0, "K1|x"), (6, ""), (8, "B1,1/1/2015,10,100")]


def test_line_breaks_inside_columns_are_kept_apart(spark):
    from pyspark.sql import functions as F

    from batchloom.functions import fields
    from batchloom.functions.numbers import decimal_or_null, integer_or_null

    for end in ("\r", "\u0085", "\u2028", "\n"):
        row = spark.range(1).select(
            fields(F.lit("foo  " + end), " ").alias("pieces"), integer_or_null(F.lit("100" + end)).alias("i"), decimal_or_null(F.lit("4.5" + end)).alias("d")
        ).first()
        assert row.pieces == ["foo", "", end] and row.i is None and row.d is None
