import csv
import json
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest

from fxlake import schemas
from fxlake.plans import ingest, publish
from fxlake.queries import sql
from fxlake.queries.files import rebuild_snapshots
from fxlake.sources.csv_files import (
    parse_quote_lines,
    parse_multiline_quotes,
    read_zone_lines,
)
from fxlake.sources.documents import read_documents, write_documents
from fxlake.sources.lake import read_run_dates
from fxlake.sources.task_folder import SerializableFolder
from tests.support import (
    INF,
    NAN,
    assert_rows,
    at,
    get_file_mtimes,
    march,
    run_duckdb_query,
    session_settings,
    table,
)

DOCUMENT_SCHEMA = "run_date date, name string, content string"
EDGE_CASE_QUOTES = [
    (march(12), at(12, seconds=0.000001), " A ", 'B,"C"', NAN),
    (march(12), None, None, "line\r\nbreak\\", INF),
    (march(12), None, None, "line\r\nbreak\\", INF),
    (march(14), at(13), "#Ð", "null", 1e-300),
]


def test_documents_are_stored_byte_for_byte(folder):
    rows = [(march(12), "a.json", '{\r\n "é": 1}'), (march(13), "a.json", "x")]
    for _ in range(2):
        write_documents(table(DOCUMENT_SCHEMA, rows), folder)
    assert_rows(read_documents(folder), rows)
    assert len(get_file_mtimes(folder.path)) == 2


def test_document_names_cannot_cause_hidden_files_or_path_traversal(folder):
    names = ["../../up.json", "_hidden", ".dot", "a:b*", "", "x" * 300, "x._COPYING_"]
    write_documents(
        table(DOCUMENT_SCHEMA, [(march(12), name, f"<{name}>") for name in names]),
        folder,
    )
    assert_rows(
        read_documents(folder).select("content"), [(f"<{name}>",) for name in names]
    )


def test_validated_zone_preserves_edge_case_values(lake):
    lake.validated.replace(table(schemas.BATCH_QUOTE_SCHEMA, EDGE_CASE_QUOTES))
    assert_rows(lake.validated.read(), EDGE_CASE_QUOTES)
    assert_rows(
        read_run_dates(lake.validated, march(13), march(20)), EDGE_CASE_QUOTES[3:]
    )
    assert read_run_dates(lake.validated, march(13)).isEmpty()


def generate_random_codes(alphabet):
    rng = Random(4)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(60_000)]


def test_csv_quoting_round_trips_across_parser_buffer_boundaries(lake):
    rows = [
        (march(12), None, *pair, 1.0)
        for pair in pairwise(generate_random_codes('aÐ ,"\\\r\n\t#'))
    ]
    lake.validated.replace(table(schemas.BATCH_QUOTE_SCHEMA, rows))
    assert_rows(lake.validated.read(), rows)


@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_reads_all_rows_of_large_file_with_mixed_line_endings(folder, header_end):
    codes = generate_random_codes('aÐ ,"\\\t#')
    lines = [',"{}",B,1'.format(code.replace('"', '""')) for code in codes]
    line_endings = Random(1).choices(["\n", "\r\n", "\r\n\r\n"], k=len(lines))
    content = f"date,base,currency,rate{header_end}" + "".join(
        map(str.__add__, lines, line_endings)
    )
    write_documents(table(DOCUMENT_SCHEMA, [(march(12), "a.csv", content)]), folder)
    parsed_df = parse_quote_lines(read_zone_lines(folder)).select("base", "rate")
    assert_rows(parsed_df, [(code, 1.0) for code in codes])


def test_publish_merges_part_files_into_one_file_per_run_date(spark, folder):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        publish.publish_daily_csv(
            table(schemas.BATCH_QUOTE_SCHEMA, EDGE_CASE_QUOTES), folder
        )
    assert sorted(folder.names()) == ["rates_2024-03-12.csv", "rates_2024-03-14.csv"]
    with open(
        Path(folder.path, "rates_2024-03-12.csv"), newline="", encoding="utf-8"
    ) as file:
        header, *records = csv.reader(file)
    assert header == ["date", "base", "currency", "rate"]
    assert sorted(record[2] for record in records) == [
        row[3] for row in EDGE_CASE_QUOTES[:3]
    ]
    assert_rows(publish.read_daily_csv(folder).drop("file_name"), EDGE_CASE_QUOTES)


def test_republish_overwrites_only_affected_run_date(folder):
    publish.publish_daily_csv(
        table(schemas.BATCH_QUOTE_SCHEMA, EDGE_CASE_QUOTES), folder
    )
    mtimes_before = get_file_mtimes(folder.path)
    publish.publish_daily_csv(
        table(schemas.BATCH_QUOTE_SCHEMA, EDGE_CASE_QUOTES[:1]), folder
    )
    changed_files = [
        file.name
        for file, mtime in get_file_mtimes(folder.path).items()
        if mtime != mtimes_before[file]
    ]
    assert changed_files == ["rates_2024-03-12.csv"]
    assert publish.read_daily_csv(folder, last=march(13)).count() == 1


def test_large_published_file_is_read_in_multiple_partitions(spark, folder):
    rows = [
        (march(12), None, *pair, 1.0)
        for pair in pairwise(generate_random_codes('aÐ ,"\r\n')[:5000])
    ]
    publish.publish_daily_csv(table(schemas.BATCH_QUOTE_SCHEMA, rows), folder)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert (
            publish.read_published_lines(folder, [march(12)]).rdd.getNumPartitions()
            > 10
        )
        assert_rows(publish.read_daily_csv(folder).drop("file_name"), rows)


def test_unclosed_quote_does_not_consume_rest_of_file(folder):
    # The first data line is intentionally malformed.
    content = 'date,base,currency,rate\n,"A,B,1\n' + ",A,B,1\n" * 2000
    write_documents(table(DOCUMENT_SCHEMA, [(march(12), "a.csv", content)]), folder)
    parsed_df = parse_multiline_quotes(read_zone_lines(folder)).select("bad_line")
    assert_rows(parsed_df, [(',"A,B,1',)] + [(None,)] * 2000)


def test_failed_write_preserves_existing_file_and_leaves_no_partial_output(folder):
    target = SerializableFolder.created(folder)
    with target.open_new("a.csv") as stream:
        stream.write(b"whole")
    with pytest.raises(OSError, match="lost"), target.open_new("a.csv") as stream:
        stream.write(b"half")
        raise OSError("the connection was lost")
    assert [file.read_text() for file in get_file_mtimes(folder.path)] == ["whole"]


def test_malformed_line_does_not_affect_adjacent_lines(folder):
    # These lines are intentionally malformed.
    malformed_lines = [
        '2024-03-12,"A,B,1',
        "2024-03-12,A,B",
        "2024-03-12,A,B,1,",
        "  ",
        "x,A,B,1",
        ",A,B,x",
    ]
    content = "\r\n".join(
        [
            "date,base,currency,rate",
            *malformed_lines,
            "",
            '2024-03-12," A","B,""C""",inf',
        ]
    )
    write_documents(table(DOCUMENT_SCHEMA, [(march(12), "a.csv", content)]), folder)
    expected = [(None, None, None, None, line) for line in malformed_lines]
    expected.append((at(12), " A", 'B,"C"', INF, None))
    assert_rows(
        parse_quote_lines(read_zone_lines(folder)).drop("run_date", "file"), expected
    )


def test_reads_dated_archive_files_as_responses(folder):
    folder.create()
    for name in ("my_feed_2024-03-12.json", "my_feed_2024-03-20.json", "notes.json"):
        Path(folder.path, name).write_text("{\n}")
    responses_df = ingest.read_dated_files(folder, last=march(15))
    assert_rows(
        responses_df.drop("request_id", "fetched_at"),
        [(march(12), "my_feed", 200, "{\n}")],
    )


def test_published_snapshots_unpivot_to_daily_rates(spark, awkward_data):
    actual = {}
    for row in rebuild_snapshots(spark, awkward_data).collect():
        document = json.loads(row.body)
        assert list(document) == ["date", "base", "rates"]
        assert (document["date"], document["base"]) == (str(row.date), row.base)
        assert (
            list(document["rates"]) == sorted(document["rates"]) == row.codes.split("|")
        )
        assert row.entries == len(document["rates"])
        actual |= {
            (row.date, row.base, code): rate for code, rate in document["rates"].items()
        }
    daily_rates = run_duckdb_query(
        f"WITH {sql.DAILY_RATES_CTE} FROM daily", awkward_data
    ).to_pylist()
    assert actual == pytest.approx(
        {(r["date"], r["base"], r["currency"]): r["rate"] for r in daily_rates}
    )
