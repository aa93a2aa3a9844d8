import csv
import io
import random
import tracemalloc

import pyarrow as pa
import pytest
from ledgerhound.sources import csv_blocks, csv_extracts
from tests.support import session_settings

CUSTOMER_HEADER = "CUST_ID,AUM_AMT,DATE_OF_BIRTH,YEARLYINCOMELEVEL,CNTY_CD"


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("encoding", "line_end"), [("utf-8-sig", "\n"), ("big5", "\r\n")]
)
def test_reads_multiline_records_across_file_splits(
    spark, tmp_path, encoding, line_end
):
    remarks = [
        "plain",
        "兩\n行",
        "a\r\n\r\nb",
        '"\n"',
        "功,\n" * 900,
        " spaces ",
        'say "hi"',
        "ends\n",
        "back\\",
    ]
    rows = [(f"A{i}", *random.Random(i).choices(remarks, k=2)) for i in range(400)]
    with (tmp_path / "sheet.csv").open("w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [[], ["ACCT_NBR", "one", "two"], *rows[:9], [], *rows[9:]]
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16384"}):
        records_df = csv_extracts.read_extract(
            spark, f"{tmp_path}/sheet.csv", {"acct_nbr": "string"}
        )
    assert records_df.orderBy(csv_extracts.FILE_ORDER).collect() == [
        (*row, i) for i, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize(
    ("split_bytes", "block_bytes"), [(2**27, 2**16), (450, 1), (700, 40)]
)
def test_parsing_is_independent_of_split_and_block_size(
    spark, tmp_path, monkeypatch, split_bytes, block_bytes
):
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", block_bytes)
    # Synthetic fragments that deliberately produce malformed CSV.
    fragments = [
        '5" disk',
        '"',
        '""',
        ",",
        ",",
        ',"',
        '",',
        "\n",
        "\n",
        "\r\n",
        "功",
        "許 ",
    ]
    expected = {}
    for seed in (0, 1, 2, 11, 12):
        text = "".join(random.Random(seed).choices(fragments, k=seed * 40)) + "end"
        (tmp_path / f"{seed}.csv").write_bytes(
            text.encode(["utf-8-sig", "big5"][seed % 2])
        )
        header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected[f"{seed}.csv"] = [name.strip() for name in header], list(
            enumerate(records, 1)
        )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        _, chunks_df = csv_extracts.read_extract_chunks(spark, str(tmp_path), "notes")
    actual = {}
    for chunk in chunks_df.orderBy("records_before").collect():
        _, records = actual.setdefault(
            chunk.file_id.rpartition("/")[2], (chunk.header, [])
        )
        records += enumerate(chunk.records, chunk.records_before + 1)
    assert actual == expected


def test_integer_dates_are_preserved_as_epoch_days(spark, tmp_path):
    (tmp_path / "days.csv").write_text(
        "TX_DATE\n20241201\n99999999\n-800000\n1970-01-03\n"
    )
    days_df = csv_extracts.read_extract(
        spark, str(tmp_path), {"tx_date": "int"}
    ).orderBy(csv_extracts.FILE_ORDER)
    assert [row.tx_date for row in days_df.collect()] == [
        20241201,
        99999999,
        -800000,
        2,
    ]


def test_splitting_large_block_batch_uses_bounded_memory():
    block = {
        "split": 0,
        "starts_inside": False,
        "encoding": "big5",
        "lines": "1,功\n".encode("big5") * 1_000,
    }
    batch = pa.RecordBatch.from_pylist([block | {"part": part} for part in range(300)])
    expected = pa.array([["1,功"] * 1_000])
    tracemalloc.start()
    parts = [
        result["part"][0].as_py()
        for result in csv_blocks._split_block_batches(iter([batch]))
        if result["pieces"].equals(expected)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert parts == list(range(300))
    assert peak_bytes < batch.nbytes / 2
