"""Tests for readers and writers. All file contents, including the corrupt ones, are synthetic."""

import gzip
from datetime import datetime

import pytest

from ablens.sources import schemas
from ablens.sources.archives import UnusableArchiveError, read_archive_csv, unpack_csv
from ablens.sources.batch_table import AppendOnlyTable, UpsertTable
from ablens.sources.csv_files import export_csv, read_csv
from ablens.sources.json_lines import infer_fields, read_json
from ablens.sources.order_export import load_orders, parse_order_lines
from ablens.sources.text_files import read_lines
from tests.helpers import assert_rows, create_df, rows
from tests.samples import make_tar_gz, write_gzip

HEADER = "customer_id,is_target"


def test_read_csv_keeps_rows_with_invalid_values_or_wrong_field_counts(spark, tmp_path):
    header = "name,visits,score,open,since"
    write_gzip(
        tmp_path / "a.csv.gz",
        [
            header,
            '"Zé, ""o"" Grande",3,4.5,TRUE,2024-01-05T01:00:00-03:00',
            "",
            " a\\b ,-1",
            '"",,,,',
            "",
        ],
    )
    write_gzip(
        tmp_path / "b.csv.gz",
        [header, "#x,2.0,1d,yes,2024,extra", "y,99999999999,NaN,False,unknown"],
    )
    assert_rows(
        read_csv(
            spark,
            str(tmp_path),
            "name string, visits int, score double, open boolean, since timestamp_ntz",
        ),
        [
            ('Zé, "o" Grande', 3, 4.5, True, datetime(2024, 1, 5, 4)),
            (" a\\b ", -1, None, None, None),
            (None, None, None, None, None),
            ("#x", None, None, None, None),
            ("y", None, None, False, None),
        ],
    )


def test_schema_is_inferred_when_not_provided(spark, tmp_path):
    write_gzip(tmp_path / "a.csv.gz", ["id,price,open", "a,1.5,true"])
    csv_df = read_csv(spark, str(tmp_path / "a.csv.gz"))
    assert csv_df.dtypes == [("id", "string"), ("price", "double"), ("open", "boolean")]
    write_gzip(
        tmp_path / "a.json.gz", ['{"id": "a", "items": [{"n": 2}]}', '{"id": "b"}']
    )
    assert_rows(
        read_json(spark, str(tmp_path / "*.json.gz")).select("id", "items.n"),
        [("a", [2]), ("b", None)],
    )


def test_export_csv_preserves_special_characters_and_overwrites_previous_export(
    spark, tmp_path
):
    texts = [
        'a,"b"',
        "two\nlines",
        "cr\rlf\r\nend\r",
        " edge ",
        " ",
        "back\\",
        '\\"',
        '""',
        "#",
        "é́😀",
        "text",
    ]
    records = [
        (text, amount) for text in texts for amount in (0.1 + 0.2, -1e21, None)
    ] + [(None, None)]
    export_dir = str(tmp_path / "export")
    export_csv(
        create_df(spark, [("stale", 1.0)], "text string, amount double"), export_dir
    )
    exported_df = export_csv(
        create_df(spark, [*records, ("", 1.0)], "text string, amount double"),
        export_dir,
    )
    assert sorted(rows(exported_df), key=repr) == sorted(
        [*records, (None, 1.0)], key=repr
    )
    assert {
        file.read_bytes().split(b"\n")[0]
        for file in (tmp_path / "export").glob("*.csv")
    } == {b"text,amount"}


def test_export_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes, draft.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes, draft.txt"):
        with pytest.raises(
            FileExistsError, match="notes, draft.txt is no earlier output"
        ):
            export_csv(spark.range(1), str(path))
    assert (tmp_path / "notes, draft.txt").read_text() == "keep me"


def test_load_orders_quarantines_malformed_lines_and_skips_blank_lines(spark, tmp_path):
    valid_lines = [
        '{"order_total_amount": 5, "order_id": "a\\u00e9", "order_created_at": "2024-01-05T01:00:00Z", "new": {}}',
        ' {"order_id": "", "basket": [], "order_created_at": "soon"}\r',
        '{"basket": [{"quantity": 2, "dish": "pie"}, null], "order_total_amount": null}',
        "{}",
    ]
    malformed_lines = [
        '{"order_id": "cut',
        "504",
        "null",
        '"text"',
        '[{"order_id": "a"}]',
        "{'order_id': 'a'}",
        '{"order_id": "a"}{"order_id": "b"}',
        '{"order_id": "a"},{}',
        '{"order_id": "a"} and more',
        "{}]",
        '{"order_total_amount": "12.5"}',
        '{"order_total_amount": "NaN"}',
        '{"order_total_amount": NaN}',
        '{"basket": "pie"}',
        '{"basket": [{"quantity": 1.5}]}',
        '{"basket": [{"dish": {"a": 1}}]}',
        '{"order_id":"b"}],"x":[{"order_id":"c"}',
        '{"order_id":"a"}],"closed":true} junk',
    ]
    write_gzip(
        tmp_path / "in" / "orders.json.gz", [*valid_lines, "", " \t", *malformed_lines]
    )
    loaded = load_orders(read_lines(spark, str(tmp_path / "in")), str(tmp_path / "out"))
    assert_rows(loaded.quarantine, list(zip(malformed_lines)))
    assert_rows(
        loaded.orders.select(
            "order_id", "order_total_amount", "ordered_at", "basket.quantity"
        ),
        [
            ("aé", 5.0, datetime(2024, 1, 5, 1), None),
            ("", None, None, []),
            (None, None, None, [2, None]),
            (None,) * 4,
        ],
    )


def test_invalid_basket_loads_with_raw_line_when_basket_is_not_required(spark):
    lines = [
        '{"order_id": "a", "basket": 1, "order_total_amount": 2}',
        '{"basket": 1, "order_total_amount": ""}',
        "{}",
    ]
    parsed_df = parse_order_lines(
        create_df(spark, zip(lines), "line_text string"), require_basket=False
    )
    expected = [
        ("loaded", 2.0, True, lines[0]),
        ("quarantined", None, False, lines[1]),
        ("loaded", None, False, None),
    ]
    assert (
        rows(parsed_df, "status", "order_total_amount", "unfit_basket", "line_text")
        == expected
    )
    assert rows(parsed_df, "basket") == [(None,)] * 3


def test_single_conflicting_value_widens_inferred_type(spark):
    lines = [
        '{"whole": 1, "real": 1, "huge": 1, "mixed": 1, "flag": true, "list": [], "nest": {"a": 1, "a": 2}}',
        '{"whole": -2, "real": 1.0, "huge": 9223372036854775808, "mixed": "1", "twice": "x", "tw\\u0069ce": 2}',
        "{}",
        '{"void": null}',
        '{"cut": 1',
        "[1]",
        "",
    ]
    assert_rows(
        infer_fields(create_df(spark, zip(lines), "line_text string")),
        [
            ("whole", "bigint", 2, 4),
            ("real", "double", 2, 4),
            ("huge", "double", 2, 4),
            ("mixed", "string", 2, 4),
            ("flag", "boolean", 1, 4),
            ("list", "array", 1, 4),
            ("nest", "struct", 1, 4),
            ("void", "string", 0, 4),
            ("twice", "bigint", 1, 4),
        ],
    )


def test_single_large_gzip_file_is_repartitioned_across_cores(
    spark, as_if_large, tmp_path
):
    write_gzip(tmp_path / "only.gz", [str(i) for i in range(100)])
    lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.count() == 100
    assert lines_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism / 2


def test_unpack_csv_reads_first_csv_data_file_in_each_archive(spark):
    large_csv_body = "".join(f"customer{i},control\r\n" for i in range(60_000))
    archives = {
        "nested": make_tar_gz(
            {
                "._a.csv": "junk",
                "d.csv": None,
                "d/._a.csv": "junk",
                "A.CSV": "junk",
                "a.csv.bak": "junk",
                "../d/a.csv": f'{HEADER}\r\na, target\r\n\r\n,\r\n"b,c",',
                "b.csv": f"{HEADER}\ndraft,draft",
            }
        ),
        "large": make_tar_gz({"a.csv": f"{HEADER}\r\n{large_csv_body}"}),
        "header only": make_tar_gz({"a.csv": HEADER}),
        "notes": make_tar_gz({"notes.txt": "nothing here"}),
        "text": b"download failed",
        "empty": b"",
        "no tar": gzip.compress(b"plain text"),
        "cut off": make_tar_gz({"a.csv": f"{HEADER}\n{large_csv_body}"})[:-5000],
    }
    contents = unpack_csv(
        create_df(spark, archives.items(), schemas.ARCHIVE_SCHEMA.toDDL()),
        schemas.ASSIGNMENT_SCHEMA,
    )
    expected = [
        ("nested", "a", " target"),
        ("nested", None, None),
        ("nested", "b,c", None),
    ]
    assert_rows(
        contents.rows,
        expected + [("large", f"customer{i}", "control") for i in range(60_000)],
    )
    assert {name: reason.split(":")[0] for name, reason in rows(contents.unusable)} == {
        "notes": "holds no CSV file",
        **dict.fromkeys(["text", "empty", "no tar", "cut off"], "cannot be opened"),
    }


def test_read_archive_csv_infers_schema_and_rejects_unusable_archives(spark, tmp_path):
    (tmp_path / "1.tar.gz").write_bytes(make_tar_gz({"a.csv": "﻿id,score\n1,2\n"}))
    (tmp_path / "2.tar.gz").write_bytes(make_tar_gz({"b.csv": "id,score\n3,4.5\n"}))
    csv_df = read_archive_csv(spark, str(tmp_path))
    assert csv_df.dtypes == [("id", "int"), ("score", "double")]
    assert_rows(csv_df, [(1, 2.0), (3, 4.5)])
    (tmp_path / "3.tar.gz").write_bytes(make_tar_gz({"notes.txt": ""}))
    with pytest.raises(UnusableArchiveError, match="3.tar.gz: holds no CSV file"):
        read_archive_csv(spark, str(tmp_path))


def test_read_archive_csv_reads_hidden_files_and_rejects_empty_files_or_header_mismatches(
    spark, tmp_path
):
    (tmp_path / "_b.tar.gz").write_bytes(make_tar_gz({"a.csv": f"{HEADER}\na,target"}))
    assert rows(read_archive_csv(spark, str(tmp_path), schemas.ASSIGNMENT_SCHEMA)) == [
        ("a", "target")
    ]
    (tmp_path / "swapped.tgz").write_bytes(
        make_tar_gz({"a.csv": "is_target,customer_id\ntarget,a"})
    )
    with pytest.raises(
        UnusableArchiveError, match="swapped.tgz: has the header is_target,customer_id"
    ):
        read_archive_csv(spark, str(tmp_path), schemas.ASSIGNMENT_SCHEMA)
    (tmp_path / "empty.tar.gz").touch()
    with pytest.raises(UnusableArchiveError, match="empty.tar.gz: cannot be opened"):
        read_archive_csv(spark, f"{tmp_path}/*.tar.gz", schemas.ASSIGNMENT_SCHEMA)


def test_read_csv_can_validate_header_against_schema(spark, tmp_path):
    write_gzip(tmp_path / "a.csv.gz", ["is_target,customer_id", "target,a"])
    with pytest.raises(Exception, match="header does not conform"):
        rows(
            read_csv(
                spark, str(tmp_path), schemas.ASSIGNMENT_SCHEMA, check_headers=True
            )
        )


def test_batch_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))
    table.commit(0, spark.range(2))
    table.commit(1, spark.range(90, 99))
    next(tmp_path.glob("batch=1/*/_SUCCESS")).unlink()
    assert table.batch_ids() == [0]
    table.commit(1, spark.range(2, 3))
    assert rows(table.commit(1, spark.range(50))) == [(2,)]
    assert_rows(table.read(), [(0, 0), (1, 0), (2, 1)])


def test_upsert_keeps_latest_value_per_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    expected = {}
    for batch_id, keys in zip(
        range(0, 12, 2),
        [["a", None, "z"], ["b"], [None], [], ["a", "c"], ["b"]],
        strict=True,
    ):
        table.upsert(
            batch_id,
            create_df(
                spark, [(key, batch_id) for key in keys], "key string, value int"
            ),
        )
        expected.update(dict.fromkeys(keys, batch_id))
        assert_rows(table.read(), list(expected.items()))
    assert all("snapshots" in file for file in table.read().inputFiles())
    with pytest.raises(ValueError, match="too late"):
        table.upsert(3, table.read())
