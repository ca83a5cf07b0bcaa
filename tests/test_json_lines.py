"""Test JSON parsing against Python's json module. All input is synthetic and any corruption is intentional."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.types import LongType, StructType

from tests.support import create_df
from tierline.functions.columns import as_schema
from tierline.operators.json_lines import infer_schema, parse_lines
from tierline.sources.schemas import delivered_name, evolve_schema

TYPE_VALIDATORS = {
    "n": lambda value: type(value) is int and -(2**63) <= value < 2**63,
    "x": lambda value: type(value) in (int, float),
    "b": lambda value: type(value) is bool,
    "s": lambda value: type(value) is str,
    "a": lambda value: type(value) is list,
    "o": lambda value: type(value) is dict,
}
JSON_VALUES = [
    *(
        "1",
        "-0",
        "1.0",
        "2.5e1",
        "9223372036854775807",
        "9223372036854775808",
        "true",
        "null",
        '""',
        '"1"',
        '"NaN"',
    ),
    *('"a\\"}"', "[]", "[1,2]", '[1,"x",{"n":[3]},4]'),
    *("{}", '{"n":5}', '{"n":"x","a":[1]}', '{"a":[true,{"n":8}],"n":6}'),
]


def generate_json_lines(count: int) -> list[str]:
    rng = random.Random(7)
    lines = [
        "{}",
        "{ }\r",
        '{"n":NaN}',
        '{"n":1,}',
        '{"n":01}',
        '{"n":1}]',
        '{"n":1},1]',
        '{"n":1}],"x":[2',
        "[]",
    ]
    lines += ['{"s":-1E+30}', '{"s":"é😀"} \t', "{}}", "{} {}"]
    for _ in range(count):
        names = rng.choices([*TYPE_VALIDATORS, "N", "other"], k=rng.randrange(6))
        line = (
            "{"
            + ",".join(f'"{name}":{rng.choice(JSON_VALUES)}' for name in names)
            + "}"
        )
        offset = rng.randrange(len(line) + 1)
        corrupted = line[:offset] + rng.choice('{}[],:" x') + line[offset:]
        lines.append(rng.choice([line, line, corrupted, line[:offset] + "}"]))
    return lines


def parse_reference_object(line: str) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("strict_strings", [False, True])
def test_parse_lines_matches_python_parser(spark, strict_strings):
    nested_ddl = "a array<bigint>, o struct<n: bigint, a: array<bigint>>"
    schema = as_schema(f"n bigint, x double, b boolean, s string, {nested_ddl}")
    lines_df = create_df(
        spark, "line string", [(line,) for line in generate_json_lines(4000)]
    ).repartition(2)
    for row in parse_lines(lines_df, "line", schema, strict_strings).collect():
        expected = parse_reference_object(row.line)
        fields = {
            name: value
            for name, value in (expected or {}).items()
            if name in TYPE_VALIDATORS and value is not None
        }
        mismatches = sorted(
            name
            for name in fields
            if not TYPE_VALIDATORS[name](fields[name])
            and (name != "s" or strict_strings)
        )
        valid_fields = {
            name: value for name, value in fields.items() if name not in mismatches
        }
        assert (row._malformed, row._misfit_fields) == (
            expected is None,
            mismatches or None,
        ), row
        assert {name for name in TYPE_VALIDATORS if row[name] is not None} == set(
            valid_fields
        ), row
        assert (row.n, row.b, row.x or 0) == (
            valid_fields.get("n"),
            valid_fields.get("b"),
            float(valid_fields.get("x", 0)),
        ), row
        assert (
            row.s == valid_fields.get("s") or json.loads(row.s) == valid_fields["s"]
        ), row
        assert len(row.a or []) == len(valid_fields.get("a", [])), row
        if "o" in valid_fields:
            assert row.o.n == (
                valid_fields["o"]["n"]
                if TYPE_VALIDATORS["n"](valid_fields["o"].get("n"))
                else None
            ), row
        if expected is None or mismatches:
            assert row._rescued_text == row.line


def test_strict_strings_rejects_number_outside_double_range(spark):
    lines_df = create_df(spark, "line string", [('{"s":1e999}',), ('{"s":"1e999"}',)])
    parsed_df = parse_lines(
        lines_df, "line", as_schema("s string"), strict_strings=True
    )
    assert [(row.s, row._misfit_fields) for row in parsed_df.collect()] == [
        (None, ["s"]),
        ("1e999", None),
    ]


def test_string_columns_preserve_number_formatting(spark):
    literals = [
        "1.50",
        "1e3",
        "1e999",
        "12345678901234567890.12",
        "-0",
        "true",
        '[1.50,"2.50 \\" 1e3",{"a":1E+2}]',
    ]
    lines_df = create_df(
        spark,
        "line string",
        [(f'{{"s":{text},"o":{{"s":{text}}},"a":[{text}]}}',) for text in literals],
    )
    parsed = parse_lines(
        lines_df, "line", as_schema("s string, o struct<s: string>, a array<string>")
    ).collect()
    assert [(row.s, row.o.s, row.a, row._rescued_text) for row in parsed] == [
        (t, t, [t], None) for t in literals
    ]


def test_duplicate_nested_field_uses_last_value(spark):
    devices = [
        '"build":3,"build":"x"',
        '"build":"x","build":3',
        '"build":3,"build":"4"',
        '"build":3,"build":4.0',
    ]
    lines_df = create_df(
        spark,
        "line string",
        [(f'{{"device":{{{fields},"ok":true}}}}',) for fields in devices],
    )
    parsed = parse_lines(
        lines_df, "line", as_schema("device struct<build: bigint, ok: boolean>")
    ).collect()
    assert [tuple(row.device) for row in parsed] == [
        (None, True),
        (3, True),
        (None, True),
        (None, True),
    ]


def test_nested_type_mismatch_rescues_raw_line(spark):
    lines_df = create_df(
        spark, "line string", [('{"o":{"n":"x"}}',), ('{"o":{"n":1}}',), ("{}",)]
    )
    rescued = (
        parse_lines(lines_df, "line", as_schema("o struct<n: bigint>"))
        .select("_rescued_text")
        .collect()
    )
    assert [row[0] for row in rescued] == ['{"o":{"n":"x"}}', None, None]


def test_schema_inference_widens_numbers_and_falls_back_to_string(spark):
    lines = [
        '{"i":1,"w":1,"m":1,"v":null,"OBJECT<":[{"a":1}]}',
        '{"i":2,"w":1.0,"m":"x","OBJECT<":[{"b":true}]}',
    ]
    inferred_schema = infer_schema(
        create_df(spark, "line string", [(line,) for line in [*lines, "oops"]]), "line"
    )
    assert inferred_schema == as_schema(
        "`OBJECT<` array<struct<a: bigint, b: boolean>>, i bigint, m string, v string, w double"
    )


@pytest.mark.parametrize(
    "line", ['{"id":1, \t"ids":2}', '{ "ids":2,"id":1}', '{"id":"\\"","\\u0069ds":2}']
)
def test_schema_inference_detects_new_field_among_lines_with_known_fields(spark, line):
    lines_df = create_df(spark, "line string", [('{"id":1}',), (line,), ('{"id":2}',)])
    stored_schema = as_schema("id bigint")
    assert evolve_schema(
        stored_schema, infer_schema(lines_df, "line", stored_schema), {}
    ) == as_schema("id bigint, ids bigint")


def test_schema_inference_detects_new_nested_fields_despite_mismatched_scalars(spark):
    lines_df = create_df(
        spark,
        "line string",
        [('{"o":5}',), ('{"o":{"l":[1,{"new":true}]}}',), ('{"o":{"l":"x"}}',)],
    )
    stored_schema = as_schema("o struct<l: array<struct<old: bigint>>>")
    evolved_schema = evolve_schema(
        stored_schema, infer_schema(lines_df, "line", stored_schema), {}
    )
    assert evolved_schema == as_schema(
        "o struct<l: array<struct<old: bigint, new: boolean>>>"
    )


def test_schema_evolution_preserves_existing_types_and_applies_hints(spark):
    evolved_schema = evolve_schema(
        as_schema("a bigint"),
        as_schema("a string, b double, c_id string"),
        {"*_id": LongType()},
    )
    assert evolved_schema == as_schema("a bigint, b double, c_id bigint")


def test_colliding_column_names_are_renamed_reversibly(spark):
    inferred_schema = as_schema("A bigint, a bigint, path bigint, _2_A bigint")
    evolved_schema = evolve_schema(StructType(), inferred_schema, {}, reserved=["path"])
    assert len({name.lower() for name in evolved_schema.names} - {"path"}) == 4
    assert "a" in evolved_schema.names
    assert sorted(map(delivered_name, evolved_schema.names)) == sorted(
        inferred_schema.names
    )
    assert (
        evolve_schema(evolved_schema, inferred_schema, {}, reserved=["path"])
        == evolved_schema
    )
