"""Tests for reading and loading landing files. All malformed files are synthetic."""

import random
from codecs import BOM_UTF8

import pytest

from cartilha.functions.csv_text import Dialect
from cartilha.plans.ingest import inventory, manifest, revisions
from cartilha.sources.delivery import CsvSource, Delivery, parse_records
from cartilha.sources.landing import Folder, open_landing
from cartilha.sources.layouts import BRONZE_LAYOUTS, positional_layout
from cartilha.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    read_landing_files,
    to_landing_lines,
    assert_same_rows,
    assert_same_table,
    get_final_plan,
    make_sheet_row,
    stated,
    collect_tuples,
    write_files,
    write_tables,
)


@pytest.fixture
def lines_of(spark, tmp_path_factory):
    def create_landing(files):
        folder = write_tables(
            tmp_path_factory.mktemp("lines"), landing_lines=to_landing_lines(files)
        )
        return open_landing(spark, folder)

    return create_landing


@pytest.mark.parametrize("name", ["metas_ufs", "aeeb_ts_item"])
def test_parsing_random_lines_matches_csv_module(lines_of, name):
    source = manifest.SOURCES[name]
    rng = random.Random(11)
    delimiter = source.dialect.delimiter.encode()
    tokens = (
        [delimiter] * 5
        + [b'"'] * 4
        + [b'""', b"a", b"1", b" ", b"\\", b"#", b"\t", b"\0"]
    )
    tokens += [b",", b";", b"'", b"\xe9", "é".encode(), "\uffff\u2028".encode()]
    lines = [b"".join(rng.choices(tokens, k=rng.randrange(10))) for _ in range(6000)]
    files = {
        f"{name}/a.csv": b"\r\n".join([delimiter.join([b"A", b'"B,;"', b"C"]), *lines])
    }
    valid_records, bad_records = brute_force.read_source(
        files, name, positional_layout(3)
    )

    delivery = Delivery(lines_of(files), [source])
    assert_same_rows(
        collect_tuples(
            inventory.find_bad_records(delivery), "file_path", "line_no", "reason"
        ),
        bad_records,
    )
    parsed_df = parse_records(
        delivery.records().filter("reason IS NULL"),
        source.dialect,
        positional_layout(3),
    )
    assert_same_rows(parsed_df, [tuple(row.values()) for _, row in valid_records])


def test_single_edge_case_value_determines_inferred_type(lines_of):
    values_by_type = {
        "bigint": [" -12 ", '"7"', str(2**63 - 1), "0" * 30 + "1"],
        "double": [str(2**63), "1.", ".5e-3", "12E10", "1e999"],
        "string": ["1,5", "1e", "e1", "NaN", "1 2", "1-2", " ", '"1;2"', "1ee2", "é"],
    }
    cells = [
        (cell, dtype) for dtype, values in values_by_type.items() for cell in values
    ]
    rows = [
        ["C"] * len(cells),
        ["1"] * len(cells),
        [cell for cell, _ in cells],
        [""] * len(cells),
    ]
    text = "\n".join(";".join(row) + ';""' for row in rows)
    delivery = Delivery(
        lines_of({"aeeb_ts_item/a.csv": text.encode("latin-1")}), manifest.MANIFEST
    )
    types_df = inventory.infer_column_types(delivery).orderBy("column_no")
    expected = [("C", dtype, 2) for _, dtype in cells] + [(None, "string", 0)]
    assert (
        collect_tuples(types_df, "column_name", "inferred_type", "n_values") == expected
    )


def test_long_quoted_field_is_not_truncated(spark, lines_of):
    long_text = 'ver "anexo"; ' * 50_000
    files = {
        "notes/a.csv": ('id;text\n1;"' + long_text.replace('"', '""') + '"').encode()
    }
    source = CsvSource(
        "notes", Dialect("latin-1", ";"), {"id": "bigint", "text": "string"}
    )
    loaded_df = manifest.load_with_declared_schema(
        lines_of(files), source, Warehouse.scratch(spark)
    )
    assert collect_tuples(loaded_df) == [(1, long_text)]


def test_line_numbers_are_preserved_across_file_splits(
    spark, awkward_data, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 9000,
            "spark.sql.files.openCostInBytes": 100,
        }
    )
    files = {
        path: content.removeprefix(BOM_UTF8)
        for path, content in read_landing_files(awkward_data).items()
    }
    files["censo_escola/100% a+b.csv"] = b"x\n\ny"
    lines_df = Folder(spark, write_files(tmp_path / "new delivery", files)).lines(
        "**", numbered=True
    )
    assert_same_rows(
        lines_df, [tuple(line.values()) for line in to_landing_lines(files)]
    )


@pytest.mark.parametrize(
    "job", [inventory.folder_scan, inventory.preview, manifest.csv_untyped]
)
def test_landing_folder_and_archive_give_same_results(
    spark, awkward_data, tmp_path, settings, job
):
    (tmp_path / "landing").mkdir()
    assert job(spark, str(tmp_path)).isEmpty()

    settings(
        {
            "spark.sql.files.maxPartitionBytes": 9000,
            "spark.sql.files.openCostInBytes": 100,
        }
    )
    write_files(tmp_path / "landing", read_landing_files(awkward_data))
    assert_same_table(job(spark, str(tmp_path)), stated(awkward_data, job.__name__))


def test_preview_decoding_matches_python_for_arbitrary_bytes(lines_of):
    rng = random.Random(4)
    byte_values = b"a\x80\xa0\xbf\xc0\xc3\xe0\xe3\xed\xef\xf0\xf4\xff"
    records = [
        bytes(rng.choices(byte_values, k=rng.randrange(1, 6))) for _ in range(900)
    ]
    content = b"\r\n".join([b"header", *records])
    preview_df = inventory.first_records(
        lines_of({"metas_a.csv": content, "b.csv": content}), n=900
    )
    expected = [
        (path, record_no, record.decode(charset, "replace"))
        for path, charset in [("metas_a.csv", "utf-8"), ("b.csv", "latin-1")]
        for record_no, record in enumerate(records, 1)
    ]
    assert_same_rows(preview_df, expected)


def test_preview_skips_long_runs_of_blank_lines(lines_of):
    landing = lines_of({"a.csv": b"header\nfirst" + b"\r\n" * 500 + b"second"})
    expected = [("a.csv", 1, "first"), ("a.csv", 2, "second")]
    assert_same_rows(inventory.first_records(landing), expected)


def test_census_load_matches_python_reference(spark, any_data):
    valid_records, _ = brute_force.read_source(
        read_landing_files(any_data), "censo_escola", BRONZE_LAYOUTS["censo_escola"]
    )
    loaded_df = manifest.csv_load(spark, any_data)
    assert dict(loaded_df.dtypes) == BRONZE_LAYOUTS["censo_escola"]
    assert_same_rows(loaded_df, [tuple(row.values()) for _, row in valid_records])


def test_bad_records_are_unchanged_without_broadcast_index(
    spark, awkward_data, as_on_a_cluster
):
    bad_records_df = inventory.csv_bad_records(spark, awkward_data)
    assert "Broadcast" not in get_final_plan(bad_records_df)
    assert_same_table(bad_records_df, stated(awkward_data, "csv_bad_records"))


def test_manifest_load_reports_status_per_source(spark, any_data):
    files, expected = read_landing_files(any_data), []
    for name in manifest.SOURCES:
        valid_records, bad_records = brute_force.read_source(files, name, {})
        should_load = not bad_records and any(
            path.startswith(f"{name}/") for path in files
        )
        outcome = ("loaded", len(valid_records)) if should_load else ("failed", None)
        expected.append((name, *outcome, not should_load))
    outcomes = collect_tuples(manifest.manifest_load(spark, any_data))
    assert [(*outcome, bool(error)) for *outcome, error in outcomes] == expected


def test_schema_is_inferred_when_source_has_no_layout(spark, lines_of):
    files = {
        "named/a.csv": BOM_UTF8 + b'Ano|"Meta, %"|ano|\n2025|1.5|007x|',
        "bare/a.csv": b"1|a\n2|",
    }
    pipe_dialect = Dialect("utf8", "|")
    sources = [
        CsvSource("named", pipe_dialect),
        CsvSource("bare", pipe_dialect, header=False),
    ]
    warehouse = Warehouse.scratch(spark)
    manifest.load_sources(lines_of(files), warehouse, sources)
    assert warehouse.read("bronze", "named").dtypes == [
        ("ano", "bigint"),
        ("meta", "double"),
        ("ano_2", "string"),
        ("field_3", "string"),
    ]
    assert_same_rows(warehouse.read("bronze", "bare"), [(1, "a"), (2, None)])


def test_bad_record_fails_load_and_preserves_existing_table(spark, lines_of):
    source = manifest.SOURCES["aeeb_ts_item"]
    warehouse = Warehouse.scratch(spark)
    manifest.load_with_declared_schema(
        lines_of({"aeeb_ts_item/a.csv": b"A;B\n1;2"}), source, warehouse
    )
    malformed_landing = lines_of(
        {"aeeb_ts_item/a.csv": b"A;B\n3;4", "aeeb_ts_item/b.csv": b"A;B\n5"}
    )
    assert manifest.load_with_declared_schema(
        malformed_landing, source, warehouse
    ).isEmpty()
    assert (
        manifest.load_sources(malformed_landing, warehouse, [source])[0].status
        == "failed"
    )
    assert collect_tuples(warehouse.read("bronze", "aeeb_ts_item"), "co_item") == [(1,)]


@pytest.mark.parametrize("charset, delimiter", [("utf-16", ","), ("utf-8", '"')])
def test_unsupported_dialects_are_rejected(charset, delimiter):
    with pytest.raises(ValueError):
        Dialect(charset, delimiter)


def test_revision_upsert_is_idempotent(spark, awkward_data, tmp_path):
    first_run_rows = collect_tuples(
        revisions.sheet_revision_upsert(spark, awkward_data, Warehouse(spark, tmp_path))
    )
    rerun_df = revisions.sheet_revision_upsert(
        spark, awkward_data, Warehouse(spark, tmp_path)
    )
    assert_same_rows(rerun_df, first_run_rows)


def test_revision_diff_after_upsert_reports_only_removed_keys(
    spark, awkward_data, tmp_path
):
    revisions.sheet_revision_upsert(spark, awkward_data, Warehouse(spark, tmp_path))
    (tmp_path / "landing_lines.parquet").symlink_to(
        f"{awkward_data}/landing_lines.parquet"
    )
    changes_df = revisions.sheet_revision_diff(spark, str(tmp_path))
    assert set(collect_tuples(changes_df, "change_type")) == {("removed",)}


def test_failed_revision_load_preserves_existing_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        metas_municipios=[make_sheet_row("2025", "11", "AV", "1", "Vila")],
        landing_lines=to_landing_lines(
            {"metas_municipios/a.csv": b"a,b,c,d,e\n2025,11,AV,1,Nova\n\xff"}
        ),
    )
    merged_df = revisions.sheet_revision_upsert(spark, data_dir)
    assert collect_tuples(merged_df, "no_municipio", "origem") == [("Vila", "kept")]


def test_drift_reports_null_rate_changes_and_dropped_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        aeeb_ts_item=[
            {"co_item": 1, "nu_ano_avaliacao": 2025, "co_bloco": 1},
            {"co_bloco": 1},
        ],
        landing_lines=to_landing_lines(
            {"aeeb_ts_item/a.csv": b"A;B\n1;\n2;\n3;\n4;2025\nshort"}
        ),
    )
    drift = {
        row[:2]: row[2:]
        for row in collect_tuples(revisions.delivery_drift(spark, data_dir))
    }
    assert len(drift) == sum(map(len, BRONZE_LAYOUTS.values()))
    assert drift["aeeb_ts_item", "co_item"] == (2, 4, 50, 0, -50, False)
    assert drift["aeeb_ts_item", "nu_ano_avaliacao"] == (2, 4, 50, 75, 25, False)
    assert drift["aeeb_ts_item", "co_bloco"] == (2, 4, 0, 100, 100, False)
    assert drift["censo_escola", "co_uf"] == (0, None, None, None, None, False)


def test_drift_distinguishes_empty_delivery_from_missing_delivery(spark, tmp_path):
    files = {"aeeb_ts_item/a.csv": b"A;B\n", "aeeb_ts_estado/a.csv": b"A\n2025\n"}
    data_dir = write_tables(
        tmp_path, aeeb_ts_item=[{"co_item": 1}], landing_lines=to_landing_lines(files)
    )
    drift = {
        row[:2]: row[2:]
        for row in collect_tuples(revisions.delivery_drift(spark, data_dir))
    }
    assert drift["aeeb_ts_item", "co_item"] == (1, 0, 0, 100, 100, True)
    assert drift["aeeb_ts_estado", "nu_ano_avaliacao"] == (0, 1, None, 0, None, True)


def test_control_characters_nullify_numbers_but_are_preserved_in_strings(
    spark, lines_of
):
    layout = {"a": "bigint", "b": "bigint", "c": "bigint", "text": "string"}
    landing = lines_of({"t/a.csv": b"A,B,C,D\n12\x00,\x1a7,\t5 ,x\x00y"})
    loaded_df = manifest.load_with_declared_schema(
        landing, CsvSource("t", Dialect(), layout), Warehouse.scratch(spark)
    )
    assert collect_tuples(loaded_df) == [(None, None, 5, "x\x00y")]


def test_hidden_files_are_listed_and_fail_their_source_load(spark, tmp_path):
    files = {
        f"aeeb_ts_item/{name}": b"A\n1\n"
        for name in ("a.csv", "_b.csv", ".c.csv", "_d.tmp")
    }
    write_files(tmp_path / "landing", files | {"aeeb_ts_estado/a.csv": b"A\n1\n"})
    listing_df = inventory.folder_scan(spark, str(tmp_path)).filter(
        "folder = 'aeeb_ts_item'"
    )
    expected = [("a.csv", 4, 1), ("_b.csv", 4, None), (".c.csv", 4, None)]
    assert_same_rows(
        collect_tuples(listing_df, "file_name", "size_bytes", "n_rows"), expected
    )
    errors = dict(
        collect_tuples(
            manifest.manifest_load(spark, str(tmp_path)), "table_name", "error"
        )
    )
    assert "_b.csv" in errors["aeeb_ts_item"] and ".c.csv" in errors["aeeb_ts_item"]
    assert errors["aeeb_ts_estado"] is None


def get_local_io_bytes(spark) -> tuple[int, int]:
    """Return the cumulative bytes this JVM has read from and written to local files."""
    counters = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    return counters.getLong("bytesRead"), counters.getLong("bytesWritten")


@pytest.mark.parametrize(
    "job, readings", [(inventory.preview, 0.25), (manifest.manifest_load, 2.25)]
)
def test_landing_folder_is_scanned_at_most_twice_and_never_copied(
    spark, tmp_path, job, readings
):
    rng = random.Random(1)
    records = (
        b"1;;;;;;ab%s\n" % rng.randbytes(20).hex().encode() for _ in range(1_000_000)
    )
    content = b"A;B;C;D;E;F;UNUSED\n" + b"".join(records)
    write_files(
        tmp_path / "landing",
        {"aeeb_ts_item/a.csv": content, "aeeb_ts_item/a.bak": content},
    )
    Folder(spark, str(tmp_path))
    baseline_io = get_local_io_bytes(spark)
    assert job(spark, str(tmp_path)).collect()
    bytes_read, bytes_written = (
        after - before for after, before in zip(get_local_io_bytes(spark), baseline_io)
    )
    assert bytes_read < readings * len(content) and bytes_written < len(content) / 100


def test_header_check_reports_first_matching_status(spark, tmp_path):
    files = {
        "aeeb_ts_item/a.csv": BOM_UTF8
        + b'" CO_Item ";CO_BLOCO;x;nu_posicao;NU_POSICAO;;X\r\nbad',
        "aeeb_ts_item/b.csv": ";".join(BRONZE_LAYOUTS["aeeb_ts_item"]).encode(),
        "aeeb_ts_item/c.bak": b"other",
    }
    result_df = inventory.csv_header_check(
        spark, write_tables(tmp_path, landing_lines=to_landing_lines(files))
    )
    rows = collect_tuples(
        result_df, "file_path", "column_name", "expected_no", "found_no", "status"
    )
    assert [row[-1] for row in rows if row[0] != "aeeb_ts_item/a.csv"] == ["ok"] * 6
    assert_same_rows(
        [row[1:] for row in rows if row[0] == "aeeb_ts_item/a.csv"],
        [
            ("co_item", 1, 1, "ok"),
            ("nu_ano_avaliacao", 2, None, "missing"),
            ("co_bloco", 3, 2, "moved"),
            ("nu_posicao", 4, 4, "repeated"),
            ("tx_gabarito", 5, None, "missing"),
            ("ds_habilidade", 6, None, "missing"),
            ("x", None, 3, "extra"),
            ("", None, 6, "extra"),
        ],
    )
