"""Tests for the source readers. All input files are synthetic; many are deliberately malformed."""

import csv
import io
import json
import random
from collections import Counter
from decimal import Decimal

import pytest

from tallymill.errors import DataError
from tallymill.schemas import ORDER_COLUMNS, SALES
from tallymill.session import session_settings
from tallymill.sources.csv_files import (
    scan_csv,
    scan_csv_files,
    scan_csv_raw,
    split_csv_files,
)
from tallymill.sources.csv_records import MAX_RECORD_BYTES
from tallymill.sources.json_arrays import (
    scan_json_array,
    split_json_arrays,
    split_json_files,
)
from tallymill.sources.json_chunks import smaller_arrays
from tallymill.sources.json_lines import (
    classify_json_lines,
    flatten_json_lines,
    scan_jsonl,
)
from tallymill.sources.tables import load_table, scan_parquet
from tests.frames import row_multiset, make_df, rows, write
from tests.plain_python import parse_order_fields

SALES_HEADER = "date,product,category,quantity,price\n"


def _random_cell(rng: random.Random) -> str:
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\n",
        "\r\n",
        "\\",
        "NA",
        "é",
        "\ufeff",
        "\u2028",
        "#",
    ]
    return "".join(rng.choices(tokens, k=rng.randrange(4)))


def _override_block_size(spark, block_bytes: int):
    settings = {
        "spark.sql.files.maxPartitionBytes": str(block_bytes),
        "spark.sql.files.maxPartitionNum": "4",
    }
    return session_settings(
        spark, {**settings, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )


@pytest.mark.usefixtures("any_split_size")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_resolves_columns_by_name(spark, tmp_path, line_end):
    lines = [
        "\ufeffprice,note,quantity,category,product,date",
        '2.5,x,3.0,NA,"Lamp, 12"" arm\nwhite", d',
        "",
        '1e1,,-2,"",Cable 3\\4',
    ]
    path = write(tmp_path / "sales.csv", line_end.join(lines))
    assert rows(scan_csv(spark, path, SALES), "price") == [
        (" d", 'Lamp, 12" arm\nwhite', None, 3, Decimal("2.5")),
        (None, "Cable 3\\4", None, -2, Decimal(10)),
    ]


def test_csv_raises_on_missing_columns(spark, tmp_path):
    with pytest.raises(DataError, match="lacks the columns category, price"):
        scan_csv(spark, write(tmp_path / "sales.csv", "date,product,quantity\n"), SALES)


@pytest.mark.usefixtures("any_split_size")
@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("d,p,c,two,1", "quantity .* is no bigint: two"),
        ("d,p,c,2.5,1", "quantity .* is no bigint: 2.5"),
        ("d,p,c,2,inf", "price .* is no decimal"),
        ("d,p,c,2,0.0000004", "price .* is no decimal"),
        ('d,"p,q",c,2,1,more', "surplus cells"),
    ],
)
def test_csv_raises_on_malformed_record_despite_column_pruning(
    spark, tmp_path, record, complaint, multiline
):
    path = write(
        tmp_path / "sales.csv", f'{SALES_HEADER}d,p,c,1,1\nd,"p,p,p,p,p"\n{record}\n'
    )
    with pytest.raises(Exception, match=complaint):
        scan_csv(spark, path, SALES, multiline=multiline).select("date").collect()


@pytest.mark.usefixtures("any_split_size")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_fields(spark, tmp_path, line_end):
    rng, expected = random.Random(6), []
    for name in ("one.csv", "two.csv"):
        records = [
            (_random_cell(rng) + "\n" * (n % 3) + ".", _random_cell(rng) + ".")
            for n in range(60)
        ]
        buffer = io.StringIO(newline="")
        csv.writer(buffer, lineterminator=line_end).writerows([("a", "b"), *records])
        write(tmp_path / name, buffer.getvalue())
        expected += records
    assert row_multiset(scan_csv_raw(spark, str(tmp_path), ["a", "b"])) == Counter(
        expected
    )


@pytest.mark.usefixtures("any_split_size")
@pytest.mark.parametrize("cell", ["10", '"1\n0"'])
def test_csv_raises_on_mismatched_headers(spark, tmp_path, cell):
    write(tmp_path / "one.csv", f"a,b\n{cell},20\n")
    write(tmp_path / "two.csv", "b,a\n20,10\n")
    with pytest.raises(Exception, match="header"):
        scan_csv_raw(spark, str(tmp_path), ["a", "b"]).collect()


@pytest.mark.parametrize("line_ends", [("\r\n", "\n"), ("\n", "\r\n")])
def test_csv_allows_different_line_endings_across_files(spark, tmp_path, line_ends):
    write(tmp_path / "long.csv", line_ends[0].join(["a,b", '1,"2"', "3,4", "5,6", ""]))
    write(tmp_path / "short.csv", line_ends[1].join(["a,b", "7,8", ""]))
    raw_df = scan_csv_raw(spark, str(tmp_path), ["b"])
    assert rows(raw_df, "b") == [("2",), ("4",), ("6",), ("8",)]


@pytest.mark.usefixtures("any_split_size")
def test_csv_raises_on_extra_fields_in_multiline_record(spark, tmp_path):
    path = write(tmp_path / "one.csv", 'a,b\n"1\n0",20,30\n')
    with pytest.raises(Exception, match="surplus cells"):
        scan_csv_raw(spark, path, ["a"]).collect()


@pytest.mark.usefixtures("any_split_size")
@pytest.mark.parametrize("text", [',a,b\n0,1,"x\ny"\n', 'a,c,C,b,,\n1,2,3,"x\ny",,\n'])
def test_csv_allows_unnamed_and_duplicate_extra_columns(spark, tmp_path, text):
    assert rows(scan_csv_raw(spark, write(tmp_path / "one.csv", text), ["a", "b"])) == [
        ("1", "x\ny")
    ]


@pytest.mark.usefixtures("any_split_size")
def test_csv_parsing_is_independent_of_split_size_and_sibling_files(spark, tmp_path):
    files = {
        'a,b\n1,12" pizza\n2,"x\ny"\n': [("1", '12" pizza'), ("2", "x\ny")],
        'a,b\r\n12" pizza,"x\ny"': [('12" pizza', "x\ny")],
        'a,b\r\n3,"x\r\ny"\r\n': [("3", "x\r\ny")],
        "\n\r\na,b\n  \n\n4,lone\rreturn\n": [("  ", None), ("4", "lone\rreturn")],
        'a,b\n"5"th,"\n\n"\n': [("5th", "\n\n")],
    }
    for index, text in enumerate(files):
        write(tmp_path / f"{index}.csv", text)
    raw_df = scan_csv_raw(spark, str(tmp_path), ["a", "b"], place_column="place")
    actual = sorted(rows(raw_df), key=lambda row: [*row[0].values()])
    assert [row[1:] for row in actual] == [
        row for expected in files.values() for row in expected
    ]


@pytest.mark.parametrize("block_bytes", [13, 90, 10**8])
def test_csv_parsing_matches_stdlib_for_random_quotes_and_line_endings(
    spark, tmp_path, block_bytes
):
    rng = random.Random(4)
    columns = [f"c{n}" for n in range(20)]
    body = "".join(rng.choices(["a", "é", ",", '"', '"', "\n", "\r\n"], k=2000))
    body += '\n",x",x\n'
    path = write(tmp_path / "one.csv", f"{','.join(columns)}\n{body}")
    records = [fields for fields in csv.reader(io.StringIO(body, newline="")) if fields]
    with _override_block_size(spark, block_bytes):
        actual = row_multiset(scan_csv_raw(spark, path, columns[:3]))
    assert actual == Counter(
        tuple(field or None for field in [*fields, "", ""][:3]) for fields in records
    )


@pytest.mark.usefixtures("any_split_size")
@pytest.mark.parametrize("rest", ["never\nclosed\n", 'far\ntoo\nlong a cell"\n2\n'])
def test_csv_raises_on_quote_not_closed_within_max_record_bytes(spark, tmp_path, rest):
    path = write(tmp_path / "one.csv", f'a\n1\n"{rest}')
    with session_settings(spark, {MAX_RECORD_BYTES: "16"}), pytest.raises(
        Exception, match="not closed"
    ):
        scan_csv_raw(spark, path, ["a"]).collect()


def test_scan_csv_files_resolves_headers_per_file(spark, tmp_path):
    write(tmp_path / "one.csv", "a,b\n1,2\n")
    write(tmp_path / "two.csv", '\ufeff"b",c\r\n3,4\r\n5,6,7')
    write(tmp_path / "empty.csv", "")
    lenient_df = scan_csv_files(spark, str(tmp_path), ["a", "b"], drop_surplus=True)
    assert rows(lenient_df.drop("file_name"), "b") == [
        ("1", "2"),
        (None, "3"),
        (None, "5"),
    ]
    with pytest.raises(Exception, match="surplus cells in .*two.csv"):
        scan_csv_files(spark, str(tmp_path), ["a", "b"]).collect()


def _random_csv(rng: random.Random) -> str:
    buffer = io.StringIO(newline="")
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(rng.sample([*ORDER_COLUMNS, "note"], rng.randint(1, 7)))
    for _ in range(rng.randrange(6)):
        num_fields = rng.randrange(9)
        writer.writerow([_random_cell(rng) for _ in range(num_fields)])
    return rng.choice(["", "\ufeff"]) + rng.choice(
        [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
    )


def test_split_csv_files_matches_stdlib(spark, data_dir):
    rng = random.Random(2)
    stored_bodies = [
        body
        for (body,) in rows(
            load_table(spark, data_dir, "order_csv_files").select("body")
        )
    ]
    long_field_csv = 'product\n"' + 'say ""hi"",\n' * 5000 + '"'
    bodies = [
        *stored_bodies,
        "",
        "\ufeff",
        long_field_csv,
        *(_random_csv(rng) for _ in range(500)),
    ]
    files_df = make_df(spark, "file_id long, body string", enumerate(bodies))
    records_df = split_csv_files(files_df, ORDER_COLUMNS).filter("is_record")
    expected = Counter(
        (n, *fields)
        for n, body in enumerate(bodies)
        for fields in parse_order_fields(body)
    )
    assert row_multiset(records_df.select("file_id", *ORDER_COLUMNS)) == expected


def test_json_line_is_record_only_if_single_valid_object(spark):
    lines_by_kind = {
        "record": [
            "{}",
            '\u3000{"a": 1}\r',
            '{"a":{"b":1,"b":2}}',
            '{"fault":1,"value":2}',
        ],
        "blank": ["", " \t", None],
        "not_an_object": ["42", "null", '"{}"', '""', "true", '[{"a":1}]', "[]"],
        "malformed_json": [
            *(
                '{"a":1}{"a":2}',
                '{"a":1},',
                '{"a":1}}',
                '{"a":1',
                '{"a":"x',
                '{},"other":{}',
            ),
            *(
                "{'a':1}",
                "{a:1}",
                '{"a":NaN}',
                '{"b":01}',
                '{"b":"\\q"}',
                '{"b":[1,]}',
                '{"a":1,}',
            ),
            *('{"b":"tab\there"}', '{},"seal":"0"}', "-- rotated --", "1 2", "{},{}"),
            *('{}],"other":[{}', '{},{"_seal":"0"}]}'),
        ],
    }
    expected = {line: kind for kind, lines in lines_by_kind.items() for line in lines}
    classified_df = classify_json_lines(
        make_df(spark, "line string", zip(expected)), ["a"]
    )
    assert dict(rows(classified_df.select("line", "line_kind"))) == expected


def _generate_mutations(text: str, count: int) -> list[str]:
    rng = random.Random(9)
    tokens = ["", "", *'{}[]",:\\ 0-.e', "null", "{}", '"a":', "},{", "],[", "NaN", "'"]

    def mutate(text: str) -> str:
        start = rng.randrange(len(text) + 1)
        end = rng.choice([start, start + 1, rng.randint(start, len(text))])
        return text[:start] + rng.choice(tokens) + text[end:]

    return sorted({mutate(rng.choice([text, mutate(text)])) for _ in range(count)})


def _parse_strict_json(text: str) -> object:
    try:
        return json.loads(text, parse_constant=int)
    except ValueError as error:
        return error


def test_fuzzed_json_line_classification_matches_stdlib(spark):
    def get_expected_kind(line: str) -> str:
        value = _parse_strict_json(line)
        if isinstance(value, ValueError):
            return "malformed_json" if line.strip() else "blank"
        return "record" if isinstance(value, dict) else "not_an_object"

    lines = _generate_mutations(
        '{"a":-1.5e3,"b":{"a":["x\\n",{"c":null}]},"d":"y"}', 20000
    )
    classified_df = classify_json_lines(
        make_df(spark, "line string", zip(lines)), ["a", "d"]
    )
    assert dict(rows(classified_df.select("line", "line_kind"))) == {
        line: get_expected_kind(line) for line in lines
    }


def test_fuzzed_json_array_validation_matches_stdlib(spark):
    def get_expected_rows(body: str) -> list[tuple[str, bool]]:
        value = _parse_strict_json(body)
        is_valid = isinstance(value, list) and all(
            isinstance(item, dict) for item in value
        )
        return [(body, False)] * len(value) if is_valid else [(body, True)]

    bodies = _generate_mutations(
        '[{"price":-1.5e1,"till":[{"n":2}]},{"product":"a\\":1","quantity":10}]', 20000
    )
    files_df = make_df(spark, "name string, body string", zip(bodies, bodies))
    actual = row_multiset(
        split_json_arrays(files_df, SALES).select("name", "is_malformed")
    )
    assert actual == Counter(row for body in bodies for row in get_expected_rows(body))


def test_json_fields_are_read_as_strings(spark):
    expected = {
        '{"a":200}': "200",
        '{"a":" caf\\u00e9 "}': " café ",
        '{"a":true}': "true",
        '{"a":[1, {"b": "x"}]}': '[1,{"b":"x"}]',
        '{"a":1,"a":2}': "2",
        '{"a":"{\\"b\\":1}"}': '{"b":1}',
        '{"a":{},"a":"{id}"}': "{id}",
        '{"a":"{id}","a":{}}': None,
        '{"a":{"b":1}}': None,
        '{"a":1,"a":null}': None,
        '{"A":1,"b":{"a":1}}': None,
    }
    classified_df = classify_json_lines(
        make_df(spark, "line string", zip(expected)), ["a"]
    )
    assert dict(rows(classified_df.select("line", "a"))) == expected


@pytest.mark.parametrize("line", ['{"a":', "[1]"])
def test_jsonl_raises_on_malformed_line_unless_skipped(spark, tmp_path, line):
    path = write(tmp_path / "log.jsonl", f'\ufeff{{"a":1}}\r\n\n{line}\n{{"a":\r2}}')
    assert rows(scan_jsonl(spark, path, ["a"], skip_malformed=True)) == [("1",), ("2",)]
    with pytest.raises(Exception, match="no JSON object"):
        scan_jsonl(spark, path, ["a"]).collect()


def test_flattening_traverses_only_json_objects(spark):
    expected = {
        '{"c":{"v":4.0,"g":{"z":"z1"}},"t":["a", "b"]}': (
            None,
            "4.0",
            "z1",
            '["a","b"]',
        ),
        '{"c":"{\\"v\\":1}"}': ('{"v":1}', None, None, None),
        '{"c":[{"v":1}],"t":{}}': ('[{"v":1}]', None, None, None),
        '{"c":{"v":{},"g":"flat"},"c.v":1,"c_v":2}': (None, None, None, None),
        '{"c":{"v":1},"c":{"g":{"z":1,"z":false}}}': (None, None, "false", None),
    }
    lines_df = make_df(spark, "n long, line string", enumerate([*expected, "[]", "{"]))
    flat_df = flatten_json_lines(lines_df, ["c", "c.v", "c.g.z", "t"])
    assert flat_df.columns == ["n", "c", "c_v", "c_g_z", "t"]
    assert [row[1:] for row in rows(flat_df, "n")] == list(expected.values())


def test_flattening_preserves_numeric_literals(spark):
    numbers = [
        "1e999",
        "0.0001",
        "12345678.5",
        "1.10",
        "-0",
        "0.12345678901234567890123",
        "2E+3",
    ]
    lines = [
        f'{{"c": {{"v": {n}}}, "t": [{n}, "{n}", {{"1": [{n} ]}}], "s": "\\"{n}"}}'
        for n in numbers
    ]
    malformed = ["{1: 2}", '{"s": 01}', '{"s": 1.}', '{"s": -}', '{"s": 1 2}']
    flat_df = flatten_json_lines(
        make_df(spark, "line string", zip(lines + malformed)), ["c.v", "t", "s"]
    )
    assert rows(flat_df) == [
        (n, f'[{n},"{n}",{{"1":[{n}]}}]', f'"{n}') for n in numbers
    ]


def test_chunked_json_read_matches_whole_file_read(spark, tmp_path):
    valid_json = '[ {"product":"}\\\\","till":{"n":[{}]}} ,\n'
    valid_json += '{"product":"\\"},{é","price":1.5},{"quantity":3} ]\n'
    bodies = [
        valid_json,
        "",
        "[]",
        "[{}]}",
        "[{},]",
        "[{}][{}]",
        "[{}],{}]",
        "\ufeff[{}]",
        *_generate_mutations(valid_json, 150),
    ]
    for index, body in enumerate(bodies):
        write(tmp_path / f"{index}.json", body)
    whole_file_rows = row_multiset(split_json_files(spark, str(tmp_path), SALES))
    assert {
        row[1] for row in whole_file_rows if row[0].endswith(("/1.json", "/3.json"))
    } == {True}
    with _override_block_size(spark, 20):
        assert (
            row_multiset(split_json_files(spark, str(tmp_path), SALES))
            == whole_file_rows
        )


def test_large_json_array_is_split_into_bounded_chunks(spark, tmp_path):
    path = write(
        tmp_path / "large.json", json.dumps([{"quantity": n} for n in range(100_000)])
    )
    with smaller_arrays(spark.read.text(path, lineSep="}")) as chunks_df:
        chunks = [json.loads(body) for _, body in rows(chunks_df)]
    assert max(map(len, chunks)) <= 10_000
    assert sorted(record["quantity"] for chunk in chunks for record in chunk) == [
        *range(100_000)
    ]


def test_json_arrays_preserve_numeric_precision(spark):
    body = """[
        {"price": 123456789012.123456, "quantity": 9007199254740993, "product": "a\\":1 \\u00e9"},
        {"price": "3.50", "quantity": "2.0", "till": {"price": 9, "n": [1, 2]}, "date": 20240101},
        {"price": 25e-1, "quantity" : -1E2, "Product": "x"},
        {"price": 0.1234567, "quantity": 1.00000000000000000001},
        {"price": true, "quantity": [1]}
    ]"""
    records_df = split_json_arrays(make_df(spark, "body string", [(body,)]), SALES)
    assert rows(records_df.select("date", "product", "quantity", "price")) == [
        (None, 'a":1 é', 9007199254740993, Decimal("123456789012.123456")),
        ("20240101", None, 2, Decimal("3.5")),
        (None, None, -100, Decimal("2.5")),
        (None, None, None, None),
        (None, None, None, None),
    ]


def test_json_numbers_within_double_precision_parse_exactly(spark):
    rng = random.Random(8)
    prices = [
        Decimal(rng.randrange(10 ** rng.randint(1, 14))).scaleb(-rng.randint(2, 6))
        for _ in range(20000)
    ]
    body = "[" + ",".join(f'{{"price":{price:f}}}' for price in prices) + "]"
    records_df = split_json_arrays(make_df(spark, "body string", [(body,)]), SALES)
    assert rows(records_df.select("price")) == list(zip(prices))


def test_malformed_json_file_yields_no_partial_records(spark):
    malformed = [
        '[{"price":1},{',
        "[{}]]",
        "[{}][{}]",
        "{}",
        "[{},1]",
        "[{},null]",
        "[[{}]]",
        "null",
        "",
    ]
    malformed += [
        '[{"price":01}]',
        '[{"price":1.}]',
        "[{1:2}]",
        '[{"price":+1}]',
        '[{"price":1 2}]',
    ]
    files_df = make_df(
        spark,
        "name string, body string",
        [(b, b) for b in [*malformed, " [ ] ", "[{}]"]],
    )
    actual = row_multiset(
        split_json_arrays(files_df, SALES).select("name", "is_malformed")
    )
    assert actual == Counter([*((body, True) for body in malformed), ("[{}]", False)])


def test_malformed_json_file_raises_with_file_name_unless_skipped(spark, tmp_path):
    write(tmp_path / "good.json", '[{"quantity": 1}]')
    write(tmp_path / "cut.json", '[{"quantity": 2},')
    with pytest.raises(Exception, match="cut.json is no complete JSON array"):
        scan_json_array(spark, str(tmp_path), SALES).collect()
    lenient_df = scan_json_array(spark, str(tmp_path), SALES, skip_malformed=True)
    assert rows(lenient_df) == [(None, None, None, 1, None)]


def test_external_parquet_is_cast_to_declared_schema(spark, tmp_path):
    schema = "price double, quantity int, date date, product string, category string"
    make_df(spark, schema, [(1.1, 2, "2024-01-02", "p", "c")]).write.parquet(
        str(tmp_path / "sales")
    )
    sales_df = scan_parquet(spark, str(tmp_path / "sales"), SALES)
    assert rows(sales_df) == [("2024-01-02", "p", "c", 2, Decimal("1.1"))]
