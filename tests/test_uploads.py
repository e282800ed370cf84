"""Tests for CSV uploads against a character-by-character reference parser and a sequential file-by-file load."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from cytolake.operators.uploads import find_upload_errors, parse_upload_records
from cytolake.plans import loading, streams
from cytolake.schema import ENTITIES, FLAT_COLUMNS, POPULATIONS
from cytolake.sources.inputs import read_upload_files
from tests.by_hand import can_load, id_of, number_of, records_of
from tests.support import to_csv_text, line, table, collect_sorted_tuples, upload

HEADER = ",".join(FLAT_COLUMNS)


def read_records_by_file(data_dir):
    rows = (
        pq.read_table(f"{data_dir}/count_files.parquet").sort_by("file_id").to_pylist()
    )
    return {row["file_id"]: records_of(row["content"]) for row in rows}


def flatten_file_records(records_by_file):
    return [
        (file_id, record_no, *record.values())
        for file_id, records in records_by_file.items()
        for record_no, record in enumerate(records or [], 1)
    ]


def test_records_match_reference_parser(case):
    assert collect_sorted_tuples(
        loading.read_count_files(*case)
    ) == flatten_file_records(read_records_by_file(case[1]))


def test_parses_csv_syntax_edge_cases(spark):
    # The malformed files are synthetic test data.
    examples = {
        f'{HEADER}\n"a,""b""\r\nc",d\\': [('a,"b"\r\nc', "d\\")],
        f"\N{BYTE ORDER MARK}\n{HEADER}\r\n\r\n a \n\n,b": [(" a ", None), (None, "b")],
        f'{HEADER}\n""\n"NA",5" tube': [(None, None), (None, '5" tube')],
        f"subject,{HEADER}\nfirst,p,second": [("p", "first")],
        f"{HEADER}\nlone\rreturn\r": [("lone\rreturn\r", None)],
        f"{HEADER}\nfine\n{HEADER},extra": [],
        f'{HEADER}\nfine\n"never closed': [],
        f'{HEADER}\nfine\n"closed" early': [("fine", None), ("closed early", None)],
        f'{HEADER}\n"a"b"c,d': [('ab"c', "d")],
        f"{HEADER.replace('age', 'Age')}\nfine": [],
        "": [],
    }
    actual = collect_sorted_tuples(
        parse_upload_records(
            table(spark, "count_files", map(upload, range(len(examples)), examples))
        )
    )
    for file_id, expected in enumerate(examples.values()):
        assert [row[2:4] for row in actual if row[0] == file_id] == expected


def test_fuzzed_input_matches_reference_parser(spark):
    rng = Random(1)
    tokens = [
        "a",
        "a",
        ",",
        ",",
        '"',
        '""',
        '"x"',
        "\n",
        "\r\n",
        "\r",
        "NA",
        "\N{BYTE ORDER MARK}",
        "😀",
    ]
    contents = [
        HEADER + "\n" + "".join(rng.choices(tokens, k=rng.randint(0, 12)))
        for _ in range(3000)
    ]
    uploads = table(spark, "count_files", map(upload, range(len(contents)), contents))
    records_by_file = dict(enumerate(map(records_of, contents)))
    assert collect_sorted_tuples(parse_upload_records(uploads)) == flatten_file_records(
        records_by_file
    )
    assert collect_sorted_tuples(find_upload_errors(uploads), "file_id") == [
        (file_id,) for file_id in records_by_file if records_by_file[file_id] is None
    ]


def test_errors_are_reported_with_record_and_line_numbers(spark):
    # The malformed files are synthetic test data.
    contents = [
        f'\n{HEADER}\r\n"two\nlines"\n\n{"," * 15}\nshort\n{"," * 20}"open\n,,',
        HEADER.replace("sex", "age"),
        '\n"project\n',
        "\r\n",
        HEADER,
    ]
    assert collect_sorted_tuples(
        find_upload_errors(table(spark, "count_files", map(upload, range(5), contents)))
    ) == [
        (0, 2, "long_record", None, 6, True),
        (0, 4, "unclosed_quote", None, 8, True),
        (1, 0, "missing_column", "sex", 1, True),
        (1, 0, "repeated_column", "age", 1, False),
        (2, 0, "unclosed_quote", None, 2, True),
        *((3, 0, "missing_column", name, None, True) for name in sorted(FLAT_COLUMNS)),
    ]


def test_files_with_fatal_errors_are_exactly_the_unparseable_files(case):
    rejected = collect_sorted_tuples(
        loading.refuse_malformed_csv(*case).filter("fatal").select("file_id").distinct()
    )
    assert rejected == [
        (file_id,)
        for file_id, records in read_records_by_file(case[1]).items()
        if records is None
    ]


def test_large_fields_and_files_are_parsed_intact_across_partitions(spark):
    long_text = 'say "hi",\n' * 100_000
    content = to_csv_text([line(0, condition=long_text), *map(line, range(1, 30_000))])
    records = parse_upload_records(table(spark, "count_files", [upload(1, content)]))
    records = records.withColumn("task", F.spark_partition_id()).toArrow()
    assert records.num_rows == 30_000 and len(records["task"].unique()) == 8
    assert records.sort_by("record_no")["condition"][0].as_py() == long_text


def test_load_report_matches_sequential_load(case):
    existing_ids = {
        entity: set(
            pq.read_table(f"{case[1]}/{entity.table}.parquet")[entity.key].to_pylist()
        )
        for entity in ENTITIES
    }
    expected = []
    for file_id, records in read_records_by_file(case[1]).items():
        status = (
            "unreadable"
            if records is None
            else "loaded" if all(map(can_load, records)) else "refused"
        )
        insert_counts = []
        for entity, ids in existing_ids.items():
            new_ids = (
                {id_of(record[entity.name], entity.prefix) for record in records} - ids
                if status == "loaded"
                else set()
            )
            insert_counts.append(len(new_ids))
            ids |= new_ids
        expected.append(
            (file_id, status, None if records is None else len(records), *insert_counts)
        )
    assert {row[1] for row in expected} == {"unreadable", "refused", "loaded"}
    assert collect_sorted_tuples(loading.load_count_files(*case)) == expected


def test_file_ids_are_assigned_in_path_order(spark, tmp_path):
    contents = {
        "a 100%.csv": to_csv_text([line(1)]),
        "b.csv": "",
        "c.csv": to_csv_text([line(2)], FLAT_COLUMNS[::-1]),
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content, newline="")
    uploads = read_upload_files(spark, str(tmp_path))
    assert collect_sorted_tuples(uploads, "file_id", "content") == list(
        enumerate(contents.values(), 1)
    )


def test_streamed_frequencies_use_first_valid_record_per_sample(case):
    first_records = {}
    for file_id, records in read_records_by_file(case[1]).items():
        for record in records if records and all(map(can_load, records)) else []:
            counts = [number_of(record[population]) for population in POPULATIONS]
            first_records.setdefault(
                id_of(record["sample"], "sample"), (file_id, counts)
            )
    expected = []
    for sample_id, (file_id, counts) in first_records.items():
        total = None if None in counts else float(np.add.accumulate(counts)[-1])
        for population, count in zip(POPULATIONS, counts):
            expected.append(
                (
                    sample_id,
                    total,
                    population,
                    count,
                    np.round(count * 100 / total, 2) if total else None,
                    file_id,
                )
            )
    assert collect_sorted_tuples(streams.stream_frequencies(*case)) == sorted(
        expected, key=lambda row: (row[0], row[2])
    )
