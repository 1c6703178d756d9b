"""Tests for reading CSV deliveries. All files are synthetic, and many are deliberately corrupt."""

import bz2
import gzip
import random

import pytest
from pyspark.sql import functions as F

from molinete.columns import RAW_TRIP_COLUMNS
from molinete.errors import InvalidInputError
from molinete.plans import extraction
from molinete.session import overridden
from molinete.sources import trip_files
from molinete.sources.trip_folder import read_folder
from tests.support import plain
from tests.support.lakes import HEADER, read_rows, table, make_trip_file, write_lake
from tests.support.rows import assert_same_rows

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
SHORT_HEADER = "DIA_TRANSPORTE;Provincia;cantidad"
COMPRESSORS = {"csv": bytes, "csv.gz": gzip.compress, "csv.bz2": bz2.compress}

FILES = {
    "zero_bytes": (b"", "utf-8", "empty", 0),
    "lone_return": (
        f"{SHORT_HEADER}\n1/1/2025;Río;5\r".encode(),
        "utf-8",
        "bad_quantity",
        0,
    ),
    "utf8": (f"{SHORT_HEADER}\n1/1/2025;Río;1\n".encode(), "utf-8", "ok", 1),
    "marked": (
        BYTE_ORDER_MARK + f"{SHORT_HEADER}\r\n\r\n1/1/2025;Río;-3.9".encode(),
        "utf-8",
        "ok",
        1,
    ),
    "latin1": (
        f"\n{SHORT_HEADER}\n1/1/2025;Río;1e3".encode("latin1"),
        "latin1",
        "ok",
        1,
    ),
    "spoilt": (
        BYTE_ORDER_MARK + f"{SHORT_HEADER}\n1/1/2025;Río;4\n".encode() + b"x;\xf1;NA",
        "latin1",
        "ok",
        2,
    ),
    "quoted": (
        f'{SHORT_HEADER}\n"1/1/2025";"a;""b""";"5"\nx;6" pipe'.encode(),
        "utf-8",
        "ok",
        2,
    ),
    "header_only": (b"wrong;header\n\n", "utf-8", "empty", 0),
    "blank": (b"\n\r\n\n", "utf-8", "empty", 0),
    "commas": (b"dia_transporte,cantidad\n1/1/2025,1", "utf-8", "bad_header", 0),
    "name_twice": (
        f"{SHORT_HEADER};PROVINCIA\n1/1/2025".encode(),
        "utf-8",
        "bad_header",
        0,
    ),
    "broken_off": (
        f'{SHORT_HEADER}\n1;2;3;4\n1/1/2025;"Rí'.encode(),
        "utf-8",
        "bad_quote",
        0,
    ),
    "long": (f"{SHORT_HEADER}\n1/1/2025;Río;many;".encode(), "utf-8", "long_row", 0),
    "wordy": (
        f"{SHORT_HEADER}\n1/1/2025;Río;1\n1/1/2025;Río; 2".encode(),
        "utf-8",
        "bad_quantity",
        0,
    ),
    "header_again": (
        f"{SHORT_HEADER}\n{SHORT_HEADER}".encode(),
        "utf-8",
        "bad_quantity",
        0,
    ),
    "names_as_data": (b"dia_transporte;linea\ndia_transporte;linea", "utf-8", "ok", 1),
}
RECORDS = [
    ("1/1/2025", "Río", 1.0),
    ("1/1/2025", "Río", -3.9),
    ("1/1/2025", "Río", 1000.0),
    ("1/1/2025", "RÃ\xado", 4.0),
    ("x", "ñ", None),
    ("1/1/2025", 'a;"b"', 5.0),
    ("x", '6" pipe', None),
    ("dia_transporte", None, None),
]


def with_file_basenames(validation_df):
    return validation_df.withColumn(
        "file_name", F.substring_index("file_name", "/", -1)
    )


def assert_matches_reference_reader(spark, lake):
    expected_files = {
        file["file_id"]: plain.read_trip_file(file["content"])
        for file in read_rows(lake, "trip_files")
    }
    assert_same_rows(
        extraction.trip_file_validation(spark, lake),
        [
            (file_id, file.encoding, file.status, len(file.records))
            for file_id, file in expected_files.items()
        ],
    )
    assert_same_rows(
        extraction.trip_file_rows(spark, lake),
        [
            (file_id, row_number, *record.values())
            for file_id, file in expected_files.items()
            for row_number, record in enumerate(file.records, start=1)
        ],
    )
    return {file.status for file in expected_files.values()}


@pytest.mark.parametrize("lake", ["odd_lake", "medium_lake"])
def test_deliveries_match_reference_reader(spark, request, lake):
    assert_matches_reference_reader(spark, request.getfixturevalue(lake))


def generate_random_contents(n_files, max_pieces):
    rng = random.Random(3)
    headers = [
        f"{SHORT_HEADER}\n",
        f"{HEADER}\r\n",
        '"dia_transporte";"li\nnea";linea\n',
        "",
    ]
    tokens = ['"', '""', ";", ";", "\n", "\r\n", "7", "1.5", "NA", "ñ", " "]
    texts = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(max_pieces)))
        for _ in range(n_files)
    ]
    return [text.encode(rng.choice(["utf-8", "utf-8-sig", "latin1"])) for text in texts]


def test_random_files_read_in_small_chunks_match_reference_reader(spark, tmp_path):
    contents = generate_random_contents(300, max_pieces=50)
    for file_id, content in enumerate(contents):
        (tmp_path / str(file_id)).write_bytes(content)
    delivery = read_folder(spark, str(tmp_path), piece_size=12)
    expected_files = [plain.read_trip_file(content) for content in contents]
    assert_same_rows(
        with_file_basenames(delivery.verdicts),
        [
            (str(file_id), file.encoding, file.status, len(file.records))
            for file_id, file in enumerate(expected_files)
        ],
    )
    assert delivery.records.columns == [*RAW_TRIP_COLUMNS, "li\nnea", "source_file"]
    assert_same_rows(
        delivery.records.select(*RAW_TRIP_COLUMNS),
        [record.values() for file in expected_files for record in file.records],
    )


def test_random_files_match_reference_reader(spark, tmp_path):
    files = [
        make_trip_file(*id_and_content)
        for id_and_content in enumerate(generate_random_contents(3000, max_pieces=14))
    ]
    assert (
        len(
            assert_matches_reference_reader(
                spark, write_lake(tmp_path, trip_files=files)
            )
        )
        == 6
    )


def test_long_quoted_field_is_not_truncated():
    long_value = 'a "b"; c\n' * 50_000
    escaped = long_value.replace('"', '""')
    files_df = table(
        "trip_files", make_trip_file(1, f'{SHORT_HEADER}\n1/1/2025;"{escaped}";1')
    )
    assert trip_files.read_records(files_df).first().provincia == long_value


@pytest.mark.parametrize("piece_size", [10_000, 7], ids=["whole", "in_pieces"])
def test_validation_results_are_independent_of_compression(spark, tmp_path, piece_size):
    for name, (content, *_) in FILES.items():
        for extension, compress in COMPRESSORS.items():
            (tmp_path / f"{name}.{extension}").write_bytes(
                content and compress(content)
            )
    delivery = read_folder(spark, str(tmp_path), piece_size)
    assert_same_rows(
        with_file_basenames(delivery.verdicts),
        [
            (f"{name}.{extension}", *expected)
            for name, (_, *expected) in FILES.items()
            for extension in COMPRESSORS
        ],
    )
    records_df = delivery.records.select("dia_transporte", "provincia", "cantidad")
    assert_same_rows(records_df, RECORDS * len(COMPRESSORS))


def test_corrupt_archives_and_hidden_files_are_reported_without_failing(
    spark, tmp_path
):
    valid_content = FILES["latin1"][0]
    cases = {
        "a b%20ñ.csv": (valid_content, "latin1", "ok", 1),
        "cut.csv.gz": (gzip.compress(valid_content)[:-5], None, "bad_archive", 0),
        "cut.csv.bz2": (bz2.compress(valid_content)[:-5], None, "bad_archive", 0),
        "plain.csv.gz": (valid_content, None, "bad_archive", 0),
        "_upload.csv": (valid_content, None, "hidden", 0),
    }
    for name, (content, *_) in cases.items():
        (tmp_path / name).write_bytes(content)
    delivery = read_folder(spark, str(tmp_path))
    validation_df = with_file_basenames(delivery.verdicts)
    assert_same_rows(
        validation_df, [(name, *expected) for name, (_, *expected) in cases.items()]
    )
    assert delivery.records.count() == 1


def test_missing_path_raises_invalid_input_error(spark, tmp_path):
    with pytest.raises(InvalidInputError, match="nowhere.csv"):
        read_folder(spark, str(tmp_path / "nowhere.csv"))


def test_preserves_extra_columns_from_accepted_files():
    contents = (
        f"Ramal;{SHORT_HEADER}\nnorte;1/1/2025;;1",
        f"{SHORT_HEADER};\n1/1/2025;;2;nota",
        f"{SHORT_HEADER};otra\n1/1/2025;;muchos;x",
    )
    files_df = table(
        "trip_files",
        *[make_trip_file(*id_and_content) for id_and_content in enumerate(contents)],
    )
    delivery = trip_files.read_delivery(files_df)
    assert delivery.records.columns[9:] == ["ramal", "unnamed: 3"]
    assert_same_rows(
        delivery.records.select("cantidad", "ramal", "unnamed: 3"),
        [(1.0, "norte", None), (2.0, None, "nota")],
    )
    assert_same_rows(
        delivery.rejected().select("file_id", "status"), [(2, "bad_quantity")]
    )


def test_preserves_all_columns_of_wide_file():
    column_names = [f"c{index:04d}" for index in range(1500)]
    content = (
        f"dia_transporte;{';'.join(column_names)}\n1/1/2025;{';'.join(column_names)}"
    )
    record = trip_files.read_delivery(
        table("trip_files", make_trip_file(1, content))
    ).records.first()
    assert {name: record[name] for name in record.__fields__[9:]} == dict(
        zip(column_names, column_names)
    )


def test_small_files_are_coalesced_into_few_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for index in range(96 * cores):
        (tmp_path / f"{index}.csv").write_text(
            f"{SHORT_HEADER}\n1/1/2025;Salta;{index}"
        )
    (tmp_path / "not yet + 5%.csv").touch()
    with overridden(spark, {"spark.sql.files.openCostInBytes": "4m"}):
        delivery = read_folder(spark, str(tmp_path))
    assert len(delivery.records.inputFiles()) <= cores + 1
    assert_same_rows(
        delivery.records.select("cantidad"), [(float(n),) for n in range(96 * cores)]
    )
    rejected_df = delivery.rejected().select("file_name", "status")
    assert_same_rows(rejected_df, [(f"file:{tmp_path}/not yet + 5%.csv", "empty")])
