"""Tests for decoding loosely typed JSON into typed columns. The malformed lines are synthetic."""

import json
import random
from datetime import datetime

import pytest

from starloom.plans.ingest import decode
from tests.awkward import LONG_MAX
from tests.support import assert_same_rows, make_df, to_tuples


def make_raw_lines_df(spark, **lines_by_file):
    rows = [
        (f"{name.replace('_', '-')}.json.gz", line_no, datetime(2024, 4, 1), line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(spark, rows, "raw_lines")


def decode_values(spark, field, column, json_literals):
    lines_df = make_raw_lines_df(
        spark, meta_review_Ohio=[f'{{"{field}": {v}}}' for v in json_literals]
    )
    decoder = (
        decode.decode_reviews
        if field in decode.REVIEW_FIELDS
        else decode.decode_businesses
    )
    decoded_df = decoder(lines_df, "line_no").orderBy("line_no").select(column)
    return dict(
        zip(json_literals, [value for (value,) in to_tuples(decoded_df)], strict=True)
    )


def test_decodes_numbers(spark):
    expected = {
        "5": 5,
        "4.5": 4.5,
        "1e2": 100,
        "true": 1,
        '"0"': 0,
        '" -.5e1 "': -5,
        '"+4."': 4,
    }
    invalid_values = ["0", "-0.0", "0e5", "false", "null", "[4]"]
    invalid_values += ['""', '"five"', '"4d"', '"NaN"', '"0x1"']
    expected |= dict.fromkeys(invalid_values)
    assert decode_values(spark, "rating", "rating", expected) == expected


def test_decodes_integers(spark):
    expected = {"3": 3, "-0": 0, str(LONG_MAX): LONG_MAX}
    expected |= dict.fromkeys([str(LONG_MAX + 1), '"3"', "3.0", "3.5", "3e0", "true"])
    assert decode_values(spark, "time", "review_time", expected) == expected


def test_decodes_strings(spark):
    expected = {
        '"\\u00e9\\ud83d\\ude00\\n"': "é😀\n",
        '""': "",
        "null": None,
        "true": "true",
    }
    expected |= {"3.0": "3.0", "123456789012345678901": "123456789012345678901"}
    expected |= {'{"z": [1, null], "a": "é"}': '{"z":[1,null],"a":"é"}'}
    assert decode_values(spark, "name", "name", expected) == expected


def test_decodes_boolean_flags(spark):
    falsy = ["null", "false", "0", "0.0", "-0.0", "0e0", '""', "[]", "{}"]
    truthy = [
        "true",
        "1",
        "1e-9",
        '" "',
        '"0"',
        '"false"',
        '"[]"',
        "[null]",
        '{"a":null}',
    ]
    expected = dict.fromkeys(falsy, False) | dict.fromkeys(truthy, True)
    assert decode_values(spark, "pics", "has_picture", expected) == expected
    responses = {f'{{"text": {value}}}': flag for value, flag in expected.items()}
    responses |= {
        '"thanks"': False,
        '[{"text":"hi"}]': False,
        '{"text":"hi","text":""}': False,
    }
    assert decode_values(spark, "resp", "has_response", responses) == responses


def test_decodes_categories_and_hours(spark):
    categories = {
        '["x","y"]': "x, y",
        '"abc"': "abc",
        '["x",null,1.0]': "x, 1.0",
        '["",""]': ", ",
    }
    categories |= dict.fromkeys(["[]", "[null]", '""', "3", '{"a":"b"}'])
    assert decode_values(spark, "category", "category", categories) == categories
    hours = {"[]": [], '[["Monday",null],[]]': [["Monday", None], []], "[null]": [None]}
    hours |= dict.fromkeys(['["Monday"]', '[["Monday",9]]', '"daily"', "[[[]]]"])
    assert decode_values(spark, "hours", "hours", hours) == hours


def test_json_is_parsed_once_without_python_udfs(spark, small_tables, capsys):
    decode.review_projection(spark, small_tables).filter("rating > 3").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        plan.count("parseJson") + plan.count("from_json") == 1 and "Python" not in plan
    )


def test_malformed_lines_cannot_spoof_sentinel_field(spark):
    malformed_lines = [
        '{"_seal":"1"}}',
        '{"a":{"b":1}',
        '{"a":"}',
        '[{"a":1}',
        '{"a":[1,]}',
        "{,}",
        "}",
    ]
    malformed_lines += [
        '{"text":tru}',
        '{"unknown":"\\x"}',
        '{"unknown":[NaN]}',
        '{"pics":{"a" 1}}',
    ]
    valid_lines = [
        '{"_seal":[1],"broken":2}',
        '{"resp":{"a":1,"a":2}}',
        " { \t} \r",
        '{"a":"é}"}',
    ]
    lines_df = make_raw_lines_df(spark, review_Ohio=malformed_lines + valid_lines)
    records_df = decode.decode_reviews(lines_df, "line_text").select("line_text")
    assert_same_rows(records_df, [(line,) for line in valid_lines])


def test_skip_reason_matches_stdlib_parser_on_fuzzed_lines(spark):
    def get_expected_skip_reason(line):
        try:
            value = json.loads(line, parse_constant=int)
        except ValueError:
            return "malformed"
        return None if isinstance(value, dict) else "not_object"

    rng = random.Random(5)
    review = {
        "name": 'é"}',
        "time": 10,
        "x": [{"y": "\\"}, -1.5e-9],
        "resp": {"text": True},
    }
    seed_lines = [json.dumps(review, ensure_ascii=False), "{}", "[{}]", "null"]
    fuzzed_lines = []
    for line in rng.choices(seed_lines, [9, 1, 1, 1], k=5000):
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(line))
            inserted = rng.choice(["", "", "NaN", *"{}[]\",:\\' \t\x0c0.e-"])
            line = (
                line[:start] + inserted + line[start + rng.choice([0, 1, 1, 9, 99]) :]
            )
        fuzzed_lines.append(line)
    parsed_df = decode.with_fields_struct(
        make_raw_lines_df(spark, review_Ohio=fuzzed_lines)
    )
    expected = [(line, get_expected_skip_reason(line)) for line in fuzzed_lines]
    assert_same_rows(parsed_df.select("line_text", decode.skip_reason()), expected)


@pytest.fixture
def mixed_files(spark):
    valid_line = json.dumps({"name": "kept"})
    invalid_line = json.dumps({"name": "lost", "time": 1.5, "rating": "x"})
    return make_raw_lines_df(
        spark,
        review_Iowa=[valid_line, "{"],
        review_Ohio=[valid_line, invalid_line, "3"],
        meta_Iowa=[valid_line],
    )
