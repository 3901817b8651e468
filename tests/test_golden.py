"""A five-row sheet worked through every layer, and edge cases of the
reshaping and cleaning helpers. All inputs are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from scorelake.operators import clean, marts, reshape

LC, PN = "Label Capaian 2025", "Perubahan Nilai Capaian dari Tahun Lalu"
GRID = {
    6: [None, None, "A.1 Literasi", None, "D.4 Iklim Keamanan", None],
    7: ["Kabupaten/Kota", "Jenis Satuan Pendidikan", LC, PN, LC, PN],
    8: ["Kab. A", "SD", "Baik", "Naik", "Kurang", None],
    9: ["Kab. A", "SD", "Sedang", "Turun", "Baik", "Turun"],
    10: [" KAB. A ", "SMP", " RENDAH ", "Turun", "N/A", None],
    11: [None, "SD", "Baik", "Naik", "Baik", "Naik"],
    12: ["Kota B", "SD", None, "Naik", "Tinggi", "Naik"],
}


def golden_cells(spark, sheet="Jawa Barat", grid=GRID):
    rows = []
    for r, cells in grid.items():
        for c, v in enumerate(cells):
            if v is not None or r < 8:
                rows.append((1, sheet, r, c, v))
    return spark.createDataFrame(rows, "file_id bigint, sheet string, row_idx int, col_idx int, cell string")


def test_golden_sheet_through_every_layer(spark):
    bronze = reshape.to_bronze(golden_cells(spark))
    got = sorted(tuple(r) for r in bronze.select("kabupaten_kota", "jenis_satuan_pendidikan", "indikator",
                                                 "kode_indikator", "label_capaian", "perubahan_capaian",
                                                 "provinsi").collect())
    assert got == sorted([
        ("Kab. A", "SD", "A.1 Literasi", "A.1", "Baik", "Naik", "Jawa Barat"),
        ("Kab. A", "SD", "D.4 Iklim Keamanan", "D.4", "Kurang", "Turun", "Jawa Barat"),
        (" KAB. A ", "SMP", "A.1 Literasi", "A.1", " RENDAH ", "Turun", "Jawa Barat"),
        ("Kota B", "SD", "A.1 Literasi", "A.1", None, "Naik", "Jawa Barat"),
        ("Kota B", "SD", "D.4 Iklim Keamanan", "D.4", "Tinggi", "Naik", "Jawa Barat"),
    ])
    silver = clean.to_silver(bronze)
    labels = sorted(r[0] for r in silver.select("label_capaian").collect())
    assert labels == ["baik", "kurang", "rendah", "tidak diketahui", "tinggi"]
    perf = sorted(tuple(r) for r in marts.region_performance(silver).drop("provinsi").collect())
    assert perf == [("kab. a", 3, 1, 2, 33.33333333333333), ("kota b", 2, 0, 0, 0.0)]
    crit = sorted(tuple(r) for r in marts.critical_issues(silver).drop("provinsi").collect())
    assert crit == [("kab. a", "A.1", "A.1 Literasi", 1), ("kab. a", "D.4", "D.4 Iklim Keamanan", 1)]
    dist = sorted(tuple(r) for r in marts.label_distribution(silver).drop("provinsi").collect())
    assert dist == [("SD", "baik", 1), ("SD", "kurang", 1), ("SD", "tidak diketahui", 1), ("SD", "tinggi", 1),
                    ("SMP", "rendah", 1)]


def test_blank_lower_header_and_newline_and_tab(spark):
    grid = {6: [None, None, "A.1 X", None, None], 7: ["Kab/\nKota", "Jenis", LC, None, "Nilai 2025 Akhir\t"],
            8: ["K", "SD", "Baik", "1", "2"]}
    headers = reshape.sheet_headers(golden_cells(spark, grid=grid)).orderBy("col_idx").collect()
    assert [(h.col_idx, h.column_name) for h in headers] == [(0, "kab_kota"), (1, "jenis"),
                                                           (2, "label_capaian"), (4, "nilai__akhir")]


def test_collision_and_numeric_headers_fail_the_sheet(spark):
    collide = {6: [None, "A.1 X", None], 7: ["Kab", "Nilai", "Nilai 2025"], 8: ["K", "1", "2"]}
    numeric = {6: [None, "A.1 X"], 7: ["Kab", "2025"], 8: ["K", "1"]}
    cells = golden_cells(spark, "S1", collide).unionByName(golden_cells(spark, "S2", numeric))
    got = sorted((r.sheet, r.reason) for r in reshape.failed_sheets(cells).collect())
    assert got == [("S1", "name_collision"), ("S2", "numeric_header")]
    good, failed = reshape.isolate_errors(cells.unionByName(golden_cells(spark)))
    assert {r.sheet for r in good.select("sheet").distinct().collect()} == {"Jawa Barat"}


def test_own_province_column_wins_and_missing_columns_are_null(spark):
    grid = {6: [None, None, "A.1 X"], 7: ["Provinsi", "Kabupaten/Kota", LC], 8: ["Bali", "K", "Baik"]}
    row = reshape.to_bronze(golden_cells(spark, grid=grid)).collect()[0]
    assert row.provinsi == "Bali" and row.jenis_satuan_pendidikan is None and row.nilai_capaian is None


def test_school_rows_travel_as_single_records(spark):
    import re
    # Far rows with the same ids, cells out of order, and two columns for one metric.
    change = "Perubahan Capaian"
    grid = {6: [None, "A.1 X", None, None, "B.1 Y"], 7: ["Kabupaten/Kota", LC, PN, change, "Catatan"],
            8: ["K", None, "3", "2"], 9: ["L", None, None, None, "seen"], 10: [None, "Baik", "1", "1", "1"],
            5000: ["K", "Baik", "1", "1"], 9000: ["K", "Kurang", "0", "0"]}
    cells = golden_cells(spark, grid=grid).orderBy("cell")
    bronze = reshape.to_bronze(cells)
    got = sorted((r.kabupaten_kota, r.indikator, r.label_capaian, r.perubahan_capaian) for r in bronze.collect())
    assert got == [("K", "A.1 X", "Baik", "2"), ("L", "B.1 Y", None, None)]
    # Ids don't travel once for every indicator.
    plan = bronze._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\([^)]*ids#\d+[^)]*indikator", plan)


def test_sheet_without_ids_gives_first_values(spark):
    grid = {6: ["A.1 X", None], 7: [LC, PN]} | {r: ["Baik" if r > 2000 else None, str(r)] for r in range(8, 3000)}
    row, = reshape.to_bronze(golden_cells(spark, grid=grid)).collect()
    assert (row.provinsi, row.label_capaian, row.perubahan_capaian) == ("Jawa Barat", "Baik", "8")


def test_wide_table_helpers(spark):
    wide = spark.createDataFrame([("K", "Baik", 1.5, 0), ("K", None, 2.0, 1)],
                                 "kab string, `A.1 X|label` string, `A.1 X|nilai` double, ord int")
    long = reshape.unpivot(wide, ["kab", "ord"], ["A.1 X|label", "A.1 X|nilai"])
    split = reshape.split_column(long, "indikator_metrik")
    assert {(r.indikator, r.metrik) for r in split.collect()} == {("A.1 X", "label"), ("A.1 X", "nilai")}
    first = reshape.pivot_first(split, ["kab", "indikator"], "metrik", "nilai", "ord", ["label", "nilai"]).collect()
    assert [(r.label, r.nilai) for r in first] == [("Baik", "1.5")]
    assert reshape.split_column(spark.createDataFrame([("A.1 X|a|b",)], "c string"), "c").first()[1] == "a|b"
    with pytest.raises(ValueError):
        reshape.normalize_names(spark.createDataFrame([(1, 2)], "`Nilai` int, `Nilai 2025` int"))
    merged = reshape.union_by_name([spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([(2,)], "b int")])
    assert merged.columns == ["a", "b"] and merged.count() == 2


def test_cleaning_edge_cases(spark):
    bronze = spark.createDataFrame(
        [("01", "\\tKab", "SD", " BAIK"), ("01", "\\tKab", "sd", "Baik"), (None, "x", "SD", "baik"),
         ("Tidak Diketahui", "x", "SD", "baik")],
        "provinsi string, kabupaten_kota string, jenis_satuan_pendidikan string, label_capaian string")
    silver = clean.to_silver(bronze)
    assert sorted(r.provinsi for r in silver.collect()) == ["01", "01"]
    assert {r.kabupaten_kota for r in silver.collect()} == {"\\tkab"}
    assert marts.label_distribution(silver).count() == 2
    with pytest.raises(clean.MissingColumnsError):
        clean.to_silver(bronze.drop("provinsi"))
    with pytest.raises(clean.EmptyLayerError):
        clean.require_rows(silver.where(F.lit(False)))
