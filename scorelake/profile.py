"""The fixed vocabulary of a scorecard run, gathered in one frozen object.

Defaults describe the Indonesian education report card: which workbook rows
hold the headers, which sheets to skip, which cell texts mean "missing", which
columns silver cleans, and which labels count as good or bad.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Missing-value tokens recognised in workbook cells, matched exactly and
# case-sensitively (the spreadsheet reader's default list, empty text included).
MISSING_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The ten delivered text columns of bronze, in table order.
BRONZE_TEXT_COLUMNS: tuple[str, ...] = (
    "provinsi", "kabupaten_kota", "jenis_satuan_pendidikan", "npsn",
    "nama_satuan_pendidikan", "indikator", "kode_indikator", "label_capaian",
    "nilai_capaian", "perubahan_capaian",
)


@dataclass(frozen=True)
class Profile:
    """Everything a run hard-codes; defaults reproduce the report-card rules."""

    upper_header_row: int = 6
    lower_header_row: int = 7
    first_data_row: int = 8
    # Sheet names skipped when their lower-cased (untrimmed) name matches.
    excluded_sheets: tuple[str, ...] = ("metadata", "referensi", "cover", "nasional")
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    # Year deleted from normalised column names.
    drop_from_names: tuple[str, ...] = ("2025",)
    renames: tuple[tuple[str, str], ...] = (
        ("perubahan_nilai_capaian_dari_tahun_lalu", "perubahan_capaian"),
    )
    text_columns: tuple[str, ...] = BRONZE_TEXT_COLUMNS
    # Columns silver trims and lower-cases.
    cleaned_columns: tuple[str, ...] = (
        "provinsi", "kabupaten_kota", "nama_satuan_pendidikan", "label_capaian",
    )
    unknown: str = "tidak diketahui"
    province_column: str = "provinsi"
    good_labels: tuple[str, ...] = ("baik",)
    bad_labels: tuple[str, ...] = ("kurang", "rendah")
    mart_columns: tuple[str, ...] = field(default=(
        "provinsi", "kabupaten_kota", "jenis_satuan_pendidikan", "indikator",
        "kode_indikator", "label_capaian",
    ))


DEFAULT_PROFILE = Profile()
