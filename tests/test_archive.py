"""Tests for ingesting files from disk, using synthetic statements and workbooks (some corrupt)."""

import io
import zipfile
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from cashtally.books import Books
from cashtally.jobs.daily import daily_run, month_to_date_run
from cashtally.jobs.landing import (
    MissingStatementError,
    UnreadableStatementError,
    land_workbooks,
    statement_backfill,
    statement_landing,
    statement_rejects,
)
from cashtally.sources.archive import Archive
from cashtally.sources.statements import Layout
from cashtally.streaming.statements import stream_statement_landing
from tests.support.compare import (
    assert_matches_sql_definition,
    collect_sorted_rows,
    run_sql,
)
from tests.support.tables import money

STATEMENT_PATH = "2022/08/03/statement_20220802.xlsx"
HEADER = '<row r="1"><c r="A1" t="inlineStr"><is><t>Any words</t></is></c></row>'


def workbook(*rows, shared=(), settings=""):
    """Build an XLSX file with a header and `rows` in its first sheet, stored at a non-default path."""
    main_namespace = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    sheets = (
        '<sheets><sheet name="A" r:id="rId7"/><sheet name="B" r:id="rId1"/></sheets>'
    )
    parts = {
        "xl/workbook.xml": f"<workbook {main_namespace} {rels_namespace}>{settings}{sheets}</workbook>",
        "xl/_rels/workbook.xml.rels": (
            '<Relationships><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId7" Target="/xl/worksheets/first.xml"/></Relationships>'
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_namespace}/>",
        "xl/worksheets/first.xml": (
            f"<worksheet {main_namespace}><sheetData>{HEADER}{''.join(rows)}</sheetData></worksheet>"
        ),
        "xl/sharedStrings.xml": f"<sst {main_namespace}>{''.join(f'<si>{s}</si>' for s in shared)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, text in parts.items():
            zip_file.writestr(name, text)
    return buffer.getvalue()


def make_archive_books(spark, archive_dir, contents, suffix):
    for name, content in contents.items():
        (archive_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / name).write_bytes(content)
    return Books(spark, archive=Archive(str(archive_dir), suffix))


def test_text_files_split_across_partitions_match_sql_definitions(
    spark, messy, tmp_path
):
    contents = defaultdict(bytes)
    for path, _, text in collect_sorted_rows(run_sql(messy, "FROM statement_lines")):
        contents[path] += f"{text}\r\n".encode()
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    books = make_archive_books(session, tmp_path, contents, ".txt")
    assert_matches_sql_definition(
        statement_rejects(session, books), "statement_rejects", messy
    )
    assert_matches_sql_definition(
        statement_landing(session, books), "statement_landing", messy
    )
    assert_matches_sql_definition(
        stream_statement_landing(session, books), "stream_statement_landing", messy
    )


def test_stream_ingests_workbooks_exactly_once_across_restart(spark, tmp_path, out_dir):
    content = workbook('<row><c r="D2"><v>100</v></c><c><v>44775</v></c></row>')
    second_path = STATEMENT_PATH.replace(".xlsx", "_2.xlsx")
    for name in (STATEMENT_PATH, second_path):
        books = make_archive_books(spark, tmp_path, {name: content}, ".xlsx")
        landed_df = stream_statement_landing(spark, books, out_dir=out_dir)
    assert collect_sorted_rows(landed_df, "file_path", "landed_amount") == [
        (STATEMENT_PATH, 100),
        (second_path, 100),
    ]


def test_empty_archive_raises_missing_statement_error(spark, tmp_path):
    with pytest.raises(MissingStatementError):
        statement_landing(spark, make_archive_books(spark, tmp_path, {}, ".xlsx"))


def test_all_cell_types_are_parsed_as_displayed(spark, tmp_path):
    content = workbook(
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2" t="s"><v>0</v></c>'
        '<c r="C2"><v>6.75471319689E11</v></c><c r="D2"><f>1+1</f><v>1200.5999999999999</v></c>'
        '<c r="E2"><v>44775.500005787035</v></c><c r="F2" t="d"><v>2022-08-03</v></c>'
        '<c r="G2"><v>0.5</v></c><c r="AA2"/></row>',
        '<row r="3"><c r="A3"/></row>',
        '<row r="9"><c r="B9" t="str"><v>a_x000D_b</v></c><c r="E9"><v>44775</v></c></row>',
        shared=["<t>007</t>", "<r><t>Q</t></r><r><t>1</t></r><rPh><t>kyu</t></rPh>"],
    )
    landed_df = statement_landing(
        spark, make_archive_books(spark, tmp_path, {STATEMENT_PATH: content}, ".xlsx")
    )
    deposited_at = datetime(2022, 8, 2, 12, 0, 0, 500_000)
    posted_at = datetime(2022, 8, 3)
    assert collect_sorted_rows(landed_df) == [
        (None, "a\rb", None, None, datetime(2022, 8, 2), None, None, STATEMENT_PATH),
        (
            "Q1",
            "007",
            "675471319689",
            money("1200.60"),
            deposited_at,
            posted_at,
            "12:00:00",
            STATEMENT_PATH,
        ),
    ]


def test_workbook_ingestion_quarantines_corrupt_files_and_rows(spark, out_dir):
    content = workbook(
        '<row><c r="E2"><v>43313</v></c></row>',
        '<row><c t="str"><v>Total</v></c><c><v>5</v></c></row>',
        '<row><c r="D4" t="e"><v>#REF!</v></c><c><v>43313</v></c></row>',
        '<row><c r="E5"><v>1e30</v></c></row>',
        settings='<workbookPr date1904="1"/>',
    )
    files = [
        (STATEMENT_PATH, content),
        (STATEMENT_PATH.replace(".xlsx", "_cut.xlsx"), content[:200]),
    ]
    workbooks_df = spark.createDataFrame(files, "file_path string, content binary")
    landed_df = land_workbooks(workbooks_df, out_dir)
    assert collect_sorted_rows(landed_df, "transaction_date", "business_date") == [
        (datetime(2022, 8, 2), date(2022, 8, 2))
    ]
    rejects_df = spark.read.parquet(f"{out_dir}/statement_archive_rejects")
    assert collect_sorted_rows(rejects_df, "line_no", "reason") == [
        (0, "unreadable_file"),
        (3, "field_count"),
        (4, "transaction_amount"),
        (5, "transaction_date"),
    ]


def test_ingestion_preserves_precision_of_large_numbers_and_fractions(spark, tmp_path):
    def make_row_xml(*values):
        return f"<row>{''.join(f'<c><v>{value}</v></c>' for value in values)}</row>"

    content = workbook(
        make_row_xml(
            "1.0",
            4111111111111111,
            9999999999999999998,
            "1234567890123456.78",
            "44775.50001157",
        ),
        make_row_xml(
            "2",
            4111111111111112,
            9999999999999999999,
            "0.30000000000000004",
            "44775.5000347222",
        ),
    )
    landed_df = statement_landing(
        spark, make_archive_books(spark, tmp_path, {STATEMENT_PATH: content}, ".xlsx")
    )
    assert collect_sorted_rows(landed_df, *landed_df.columns[:4]) == [
        ("1", "4111111111111111", "9999999999999999998", money("1234567890123456.78")),
        ("2", "4111111111111112", "9999999999999999999", money("0.30")),
    ]
    expected_times = [
        datetime(2022, 8, 2, 12, 0, 0, 999_648),
        datetime(2022, 8, 2, 12, 0, 3),
    ]
    assert collect_sorted_rows(landed_df, "transaction_date") == [
        (time,) for time in expected_times
    ]


@pytest.mark.parametrize(
    ("job", "damaged", "size"),
    [
        (daily_run, "2022/08/03/statement_20220802_2.xlsx", 200),
        (daily_run, "2022/08/03/statement_20220802_2.xlsx", 0),
        (month_to_date_run, "2022/08/01/statement_20220731.xlsx", 200),
    ],
)
def test_run_writes_nothing_if_workbook_is_truncated(
    spark, source, tmp_path, job, damaged, size
):
    books = make_archive_books(
        spark,
        tmp_path,
        {STATEMENT_PATH: workbook(), damaged: workbook()[:size]},
        ".xlsx",
    )
    books = replace(books, location=source())
    out_dir = str(tmp_path / "out")
    with pytest.raises(UnreadableStatementError, match=damaged):
        job(spark, books, run_date=date(2022, 8, 3), out_dir=out_dir)
    assert not Path(out_dir).exists()


CONTENTS = {
    ".txt": b"header\n|||100|||\n",
    ".xlsx": workbook('<row><c r="D2"><v>100</v></c><c><v>44775</v></c></row>'),
}


@pytest.mark.parametrize("suffix", CONTENTS)
def test_single_day_backfill_skips_files_for_other_dates(spark, tmp_path, suffix):
    target_path, other_path = (
        f"2022/08/03/statement_2022080{day}{suffix}" for day in (2, 1)
    )
    # An invalid checksum makes any read of the other file fail.
    invalid_checksum = {
        f"2022/08/03/.statement_20220801{suffix}.crc": b"crc\0\0\0\2\0" + bytes(64)
    }
    books = make_archive_books(
        spark,
        tmp_path,
        dict.fromkeys([target_path, other_path], CONTENTS[suffix]),
        suffix,
    )
    make_archive_books(spark, tmp_path, invalid_checksum, suffix)
    landed_df = statement_backfill(spark, books, first_date=date(2022, 8, 2))
    assert collect_sorted_rows(landed_df, "file_path") == [(target_path,)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        statement_backfill(spark, books)


@pytest.mark.parametrize("suffix", CONTENTS)
def test_layout_supports_custom_prefix_and_subdirectories(spark, tmp_path, suffix):
    custom_path = f"2022/08/03/cash/in/MIS.cdm-20220802_1{suffix}"
    contents = dict.fromkeys(
        [custom_path, f"2022/08/03/statement_20220802{suffix}"], CONTENTS[suffix]
    )
    books = make_archive_books(spark, tmp_path, contents, suffix)
    books = replace(books, layout=Layout("MIS.cdm-", "cash/in"))
    for job in (statement_landing, statement_backfill, stream_statement_landing):
        assert collect_sorted_rows(job(spark, books), "file_path") == [(custom_path,)]
