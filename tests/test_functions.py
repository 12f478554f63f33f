"""Column functions against plain-Python statements of the same rules."""

import random

from clickloom.functions.parsing import ad_message, id_list, id_list_has_bad_entry, money, parse_log_time
from clickloom.functions.text import code_point_slice, prefixed, scaled_hash, space_tokens, utf16_hash


def java_hash(s: str) -> int:
    units = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) % 2 ** 32
    return h - 2 ** 32 if h >= 2 ** 31 else h


def java_split_space(s: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_id_list_keeps_valid_entries_in_order(spark):
    rows = [("1, 2,,x,3,",), ("null",), (None,), ("7",), (" ",), ("-4,99999999999999999999",), ("1 2,3",),
            ("5,\n",), ("", ), (" 8 , 9 ,",), ("-",)]
    df = spark.createDataFrame(rows, "s string")
    got = [tuple(r) for r in df.select(id_list("s"), id_list_has_bad_entry("s")).collect()]
    assert got == [([1, 2, 3], True), (None, False), (None, False), ([7], False), ([], False), ([-4], True),
                   ([3], True), ([5], True), ([], False), ([8, 9], False), ([], True)]


def test_ad_message_needs_exactly_five_fields_and_integers(spark):
    rows = [("1709251295434 Southwest Zenmar 10129 50",), ("NaN East G 1 2",), ("1 North  C 1 2",),
            ("1 North C 1 2 ",), ("",), (None,), ("1 a b 2",), ("-5 a b -2 3",)]
    df = spark.createDataFrame(rows, "v string").select(ad_message("v").alias("m"))
    valid = [r["m"]["is_valid"] for r in df.collect()]
    assert valid == [True, False, False, False, False, False, False, True]


def test_space_tokens_follow_java_split(spark):
    rng = random.Random(7)
    alphabet = ["a", "b", " ", "é", "\t"]
    texts = ["", " ", "   ", "a", " a", "a ", "a  b", "  a b  "] + [
        "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(200)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(space_tokens("t")).collect()]
    assert got == [java_split_space(t) for t in texts]


def test_code_point_slice_clamps(spark):
    df = spark.createDataFrame([("héllo wörld",), ("ab",), ("",), (None,), ("😀x😀y",)], "t string")
    got = [tuple(r) for r in df.select(code_point_slice("t", 0, 5), code_point_slice("t", 3, 1),
                                       code_point_slice("t", -2, 2)).collect()]
    assert got == [("héllo", "", "hé"), ("ab", "", "ab"), ("", "", ""), (None, None, None), ("😀x😀y", "", "😀x")]


def test_utf16_hash_matches_string_hash(spark):
    # Made-up names, including characters outside the basic plane, for the test.
    names = ["hello", "", "istlü_2582", "😀smile", "Zürich", "a" * 300, "日本語テキスト"]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "n string")
    got = [tuple(r) for r in df.select(utf16_hash("n"), scaled_hash("n", 12)).collect()]
    want = [(java_hash(n), ((java_hash(n) * 12 + 2 ** 31) % 2 ** 32) - 2 ** 31) for n in names] + [(None, None)]
    assert got == want
    assert got[0][1] == 1189947864


def test_prefixed_and_money_and_log_time(spark):
    df = spark.createDataFrame([("ann", "12.50", "01/03/2024:00:12:24"), (None, "N/A", "1/03/2024:00:12:24"),
                                ("b", "", "31/02/2024:00:00:00")], "n string, m string, t string")
    got = [tuple(r) for r in df.select(prefixed("n"), money("m").cast("string"),
                                       parse_log_time("t").cast("string")).collect()]
    assert got == [("Name: ann", "12.50", "2024-03-01 00:12:24"), ("Name: null", None, None), ("Name: b", None, None)]
