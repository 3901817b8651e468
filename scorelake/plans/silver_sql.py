"""SQL shared by the silver-based jobs: silver in standard SQL over
the ``bronze_rows`` table (deduplicate raw rows, then clean and filter)."""

TEXT_COLUMNS_SQL = (
    "provinsi, kabupaten_kota, jenis_satuan_pendidikan, npsn, nama_satuan_pendidikan, "
    "indikator, kode_indikator, label_capaian, nilai_capaian, perubahan_capaian"
)


def clean_key_sql(col: str) -> str:
    return f"coalesce(nullif(lower(trim({col}, ' ')), ''), 'tidak diketahui')"


SILVER_SQL = f"""
SELECT {clean_key_sql('provinsi')} AS provinsi,
       {clean_key_sql('kabupaten_kota')} AS kabupaten_kota,
       jenis_satuan_pendidikan, npsn,
       {clean_key_sql('nama_satuan_pendidikan')} AS nama_satuan_pendidikan,
       indikator, kode_indikator,
       {clean_key_sql('label_capaian')} AS label_capaian,
       nilai_capaian, perubahan_capaian
FROM (SELECT DISTINCT {TEXT_COLUMNS_SQL} FROM bronze_rows) AS distinct_rows
WHERE {clean_key_sql('provinsi')} <> 'tidak diketahui'
"""


def number_sql(col: str) -> str:
    """The score reading rule in SQL: strip white space, resolve separators,
    accept sign, digits and at most one decimal mark."""
    stripped = (f"regexp_replace({col}, '^[\\s\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}"
                f"\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}\\x{{1c}}-\\x{{1f}}]+|"
                f"[\\s\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}"
                f"\\x{{202f}}\\x{{205f}}\\x{{3000}}\\x{{1c}}-\\x{{1f}}]+$', '', 'g')")
    normal = (f"(CASE WHEN strpos({stripped}, ',') > 0 "
              f"THEN replace(replace({stripped}, '.', ''), ',', '.') ELSE {stripped} END)")
    return (f"(CASE WHEN regexp_full_match({normal}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN TRY_CAST({normal} AS DOUBLE) END)")

WHITESPACE_SQL = ("[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}"
                  "\\x{3000}\\x{1c}-\\x{1f}]")


def strip_sql(col: str) -> str:
    """Strip outer Unicode white space."""
    return f"regexp_replace({col}, '^{WHITESPACE_SQL}+|{WHITESPACE_SQL}+$', '', 'g')"


def normalize_name_sql(col: str) -> str:
    """Header text to column name: lower-case, separators to '_', year deleted,
    outer underscores stripped."""
    return f"regexp_replace(replace(translate(lower({col}), ' /-', '___'), '2025', ''), '^_+|_+$', '', 'g')"


MISSING_TOKENS_SQL = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
                      "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")
