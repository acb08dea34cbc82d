"""Test column expressions for collations, digests, type conversions and JSON comparison."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftless import database_collation, sync_keyed
from driftless.functions.collation import LOCALES
from driftless.functions.conversion import try_convert
from driftless.functions.digests import row_digest
from driftless.functions.json_values import compare_json
from tests.support import counts, table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("collation", "left", "right", "equal"),
    [
        ("SQL_Latin1_General_CP1_CI_AS", "Résumé  ", "rÉsumé", True),
        ("Latin1_General_CI_AS", "resume", "résumé", False),
        ("Latin1_General_CI_AS", "é", "e\N{COMBINING ACUTE ACCENT}", True),
        ("Latin1_General_CI_AS", " a", "a", False),
        ("Latin1_General_100_CI_AI_SC_UTF8", "Straße", "STRASSE", True),
        ("Latin1_General_CS_AI", "É", "E", True),
        ("Latin1_General_CS_AI", "É", "e", False),
        ("Latin1_General_CI_AI", "ä", "a", True),
        ("Finnish_Swedish_CI_AI", "ä", "a", False),
        ("Turkish_CI_AS", "I", "ı", True),
        ("Turkish_CI_AS", "I", "i", False),
        ("Latin1_General_CS_AS", "Ａb", "Ab", True),
        ("Latin1_General_CI_AS_WS", "Ａb", "ab", False),
        ("Latin1_General_CI_AS_WS", "Ａb", "ａB ", True),
        ("Japanese_CS_AS", "カナ", "かな", True),
        ("Japanese_CI_AS_KS", "カナ", "かな", False),
        ("Japanese_CS_AS", "ｶﾞｱ", "があ", True),
        ("Japanese_CI_AS", "ｶﾞ", "カ", False),
        ("Japanese_CI_AS_WS", "ｱ", "ア", False),
        ("Japanese_CI_AS_WS", "ア", "あ", True),
        ("Japanese_CI_AS_KS", "ｶﾞｱ", "ガア", True),
        ("Japanese_CI_AS_KS", "ｱ", "あ", False),
        ("Latin1_General_CI_AS_WS", "éＡ", "e\N{COMBINING ACUTE ACCENT}Ａ", True),
        ("Latin1_General_BIN2", "a ", "a", True),
        ("Latin1_General_BIN2", "A", "a", False),
    ],
)
def test_database_collations(collation, left, right, equal):
    collate = database_collation(collation)
    df = table("a string, b string", (left, right))
    assert df.select(collate(F.col("a")) == collate(F.col("b"))).first()[0] == equal


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["French_CI_AI", "French_CI_AI_WS"])
def test_collated_keys_match_after_shuffle(name):
    source_df = table("k string", *[(f"Élève {i} ",) for i in range(40)])
    destination_df = table("k string", *[(f"eleve {i}",) for i in range(41)])
    result = sync_keyed(
        source_df, destination_df, ["k"], collation=database_collation(name)
    )
    assert counts(result.outcome) == (0, 0, 0, 1)


def test_all_locales_support_case_insensitive_comparison(spark):
    collations = [database_collation(f"{language}_CI_AS") for language in LOCALES]
    assert all(
        spark.range(1)
        .select([collate(F.lit("Ö")) == collate(F.lit("ö")) for collate in collations])
        .first()
    )


def test_unknown_collations_are_rejected():
    with pytest.raises(ValueError, match="Unknown collation"):
        database_collation("Martian_CI_AS")


@pytest.mark.parametrize(
    ("left", "right", "equal"),
    [
        ("'a', null", "null, 'a'", False),
        ("'ab', 'c'", "'a', 'bc'", False),
        ("'', 1", "null, 1", False),
        ("0D, double('NaN')", "-0D, double('NaN')", True),
        ("array(1, null), 1", "array(null, 1), 1", False),
        ("array(array(1), array(2)), 1", "array(array(1, 2)), 1", False),
        ("map('a', 1, 'b', 2), 1", "map('b', 2, 'a', 1), 1", True),
        ("map('a', 1, 'b', 2), 1", "map('a', 2, 'b', 1), 1", False),
    ],
)
def test_digests_match_only_for_equal_rows(spark, left, right, equal):
    df = spark.sql(f"SELECT * FROM VALUES ({left}), ({right})")
    left_digest, right_digest = df.select(row_digest(df.schema)).collect()
    assert (left_digest == right_digest) == equal


@pytest.mark.parametrize(
    ("value", "target", "max_length", "expected"),
    [
        ("' 42 '", "int", None, 42),
        ("'4x'", "int", None, None),
        ("3000000000", "int", None, None),
        ("-2.9D", "int", None, -2),
        ("1.005", "decimal(4,2)", None, Decimal("1.01")),
        ("99.995", "decimal(4,2)", None, None),
        ("1e300", "float", None, None),
        ("2", "boolean", None, True),
        ("TIMESTAMP_NTZ '2025-01-02 23:59:59'", "date", None, date(2025, 1, 2)),
        ("'2025-02-30'", "date", None, None),
        ("'2025-02-03 tbc'", "date", None, None),
        ("'2025'", "timestamp_ntz", None, None),
        ("'1d'", "double", None, None),
        ("'1e999'", "double", None, None),
        ("double('-inf')", "float", None, float("-inf")),
        ("'ab   '", "string", 3, "ab "),
        ("1234", "string", 3, None),
    ],
)
def test_conversions(spark, value, target, max_length, expected):
    [field] = StructType.fromDDL(f"c {target}")
    assert (
        spark.range(1).select(try_convert(F.expr(value), field, max_length)).first()[0]
        == expected
    )


def test_compare_json_parses_strictly_and_compares_exact_values():
    def nest_deeply(value):
        return '{"a":[' * 12_000 + value + "]}" * 12_000

    # The malformed documents are synthetic test data.
    cases = [
        ('{"a":{"x":1,"y":[1e2]}}', ' {"a": {"y": [100.0], "x": 1}}\n', "same_value"),
        ('{"a":-0}', '{"a":0.0}', "same_value"),
        ('{"a":"\\ud83d\\ude42"}', '{"a":"🙂"}', "same_value"),
        ('{"a":0.1}', '{"a":0.10000000000000000000000000000000001}', "different"),
        ('{"a":1}', '{"a":true}', "different"),
        ('{"a":1}', '{"a":"1"}', "different"),
        ('{"a":1}', '{"a":[1]}', "different"),
        ('{"a":null}', "{}", "different"),
        ('{"a":NaN}', "{}", "unreadable"),
        ('{"a":01}', "{}", "unreadable"),
        ('{"a":"\t"}', "{}", "unreadable"),
        ("{}{}", "{}", "unreadable"),
        ("null", "{}", "unreadable"),
        ('{"a":1e99999999999999999999}', '{"a":10e99999999999999999998}', "same_value"),
        (nest_deeply("1"), nest_deeply("1.0"), "same_value"),
        (nest_deeply("1"), nest_deeply("2"), "different"),
        *[
            (text, "{}", "unreadable")
            for text in ['{"a":1,}', '{"a"}', "{1:2}", '{"a":[1}}', "[]"]
        ],
        *[
            (text, "{}", "unreadable")
            for text in ["", ",", "{},", '{"a"::1}', '{"a":[1:2]}', "{"]
        ],
        (None, "{", "one_null"),
    ]
    df = table("a string, b string, expected string", *cases)
    assert df.select("a", "b", compare_json(F.col("a"), F.col("b"))).collect() == cases
