"""Workbook jobs: which upload of each path is current, how each sheet's
headers resolve, which sheets fail, and the reshaping of current workbooks
into bronze, with the catalogues and reports around it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelake.functions.text import indicator_code
from scorelake.functions.tokens import is_missing_token
from scorelake.operators import reshape
from scorelake.operators.joins import join_small
from scorelake.operators.reshape import SHEET
from scorelake.plans.workbook_sql import BRONZE_CTE, CURRENT_CTE, HEADERS_CTE, LATEST_SQL
from scorelake.plans.silver_sql import MISSING_TOKENS_SQL
from scorelake.profile import DEFAULT_PROFILE, Profile
from scorelake.sources.tables import read_workbook_cells, read_workbook_files

log = logging.getLogger(__name__)


class NoRowsError(RuntimeError):
    """Raised, before anything is written, when no sheet yields bronze rows."""


# ------------------------------------------------------------- uploads

def latest_versions(files: DataFrame) -> DataFrame:
    """The current upload per path: greatest uploaded_at, then file_id."""
    order = F.struct("uploaded_at", "file_id")
    return (files.groupBy("path")
            .agg(F.max_by("file_id", order).alias("file_id"),
                 F.max_by("uploaded_at", order).alias("uploaded_at"),
                 F.max_by("modified_at", order).alias("modified_at"),
                 F.count(F.lit(1)).alias("uploads"),
                 F.max("modified_at").alias("_newest"))
            .withColumn("stale", F.col("modified_at") < F.col("_newest"))
            .drop("_newest"))


def latest_workbook_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every workbook path, the upload the object store holds (landed last)."""
    return latest_versions(read_workbook_files(spark, base_dir))


LATEST_WORKBOOK_VERSIONS_SQL = LATEST_SQL


def upload_audit(files: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Classify uploads as first, resend, stale or revision, flag late ones
    and the current one. The window runs per path over its few uploads."""
    by_path = Window.partitionBy("path").orderBy("uploaded_at", "file_id")
    prev_sha = F.lag("content_sha1").over(by_path)
    prev_mod = F.lag("modified_at").over(by_path)
    is_first = F.row_number().over(by_path) == 1
    kind = (F.when(is_first, F.lit("first")).when(F.col("content_sha1") == prev_sha, F.lit("resend"))
            .when(F.col("modified_at") < prev_mod, F.lit("stale")).otherwise(F.lit("revision")))
    late = F.col("uploaded_at") > F.col("modified_at") + F.make_dt_interval(F.lit(late_after_days))
    current = F.lead("file_id").over(by_path).isNull()
    return files.select("file_id", "path", "uploaded_at", kind.alias("kind"), late.alias("late"),
                        current.alias("current"))


def workbook_upload_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every workbook upload as first, revision, re-send or stale copy."""
    return upload_audit(read_workbook_files(spark, base_dir))


WORKBOOK_UPLOAD_AUDIT_SQL = """
SELECT file_id, path, uploaded_at,
       CASE WHEN row_number() OVER w = 1 THEN 'first'
            WHEN content_sha1 = lag(content_sha1) OVER w THEN 'resend'
            WHEN modified_at < lag(modified_at) OVER w THEN 'stale' ELSE 'revision' END AS kind,
       uploaded_at > modified_at + INTERVAL 7 DAY AS late,
       lead(file_id) OVER w IS NULL AS current
FROM workbook_files WINDOW w AS (PARTITION BY path ORDER BY uploaded_at, file_id)
"""


def current_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of the current upload of every path (semi-join on file_id)."""
    current = latest_versions(read_workbook_files(spark, base_dir)).select("file_id")
    return join_small(read_workbook_cells(spark, base_dir), current, "file_id", "left_semi")


# -------------------------------------------------------------- sheets

def sheet_catalog(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every sheet of every upload: skipped or not, cells, data rows, width."""
    cells = read_workbook_cells(spark, base_dir)
    data_row = F.when(F.col("row_idx") >= profile.first_data_row, F.col("row_idx"))
    return (cells.groupBy(*SHEET)
            .agg(F.count(F.lit(1)).alias("cells"), F.countDistinct(data_row).alias("data_rows"),
                 (F.max("col_idx") + 1).cast("int").alias("width"))
            .select(*SHEET, reshape.is_excluded("sheet", profile).alias("excluded"), "cells", "data_rows", "width"))


SHEET_CATALOG_SQL = """
SELECT file_id, sheet, lower(sheet) IN ('metadata', 'referensi', 'cover', 'nasional') AS excluded,
       count(*) AS cells, count(DISTINCT row_idx) FILTER (WHERE row_idx >= 8) AS data_rows,
       CAST(max(col_idx) + 1 AS INTEGER) AS width
FROM workbook_cells GROUP BY file_id, sheet
"""


def isolate_failed_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sheets that would be skipped whole, with the reason."""
    return reshape.failed_sheets(reshape.exclude_sheets(read_workbook_cells(spark, base_dir)))


ISOLATE_FAILED_SHEETS_SQL = f"WITH {HEADERS_CTE} SELECT file_id, sheet, reason FROM failed WHERE reason IS NOT NULL"


def resolve_sheet_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names of every loadable sheet: id or indicator-metric columns."""
    return reshape.sheet_headers(read_workbook_cells(spark, base_dir))


RESOLVE_SHEET_HEADERS_SQL = f"WITH {HEADERS_CTE} SELECT file_id, sheet, col_idx, is_value, indikator, column_name FROM headers"


def _current_headers(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    cells = reshape.exclude_sheets(current_cells(spark, base_dir))
    return cells, reshape.sheet_headers(cells)


def unpivot_sheet_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long table of the non-missing value cells of every current sheet."""
    cells, headers = _current_headers(spark, base_dir)
    return reshape.unpivot_cells(cells, headers).drop("col_idx")


CURRENT_HEADERS_CTE = f"""{CURRENT_CTE}, {HEADERS_CTE},
cur AS (SELECT * FROM current_cells WHERE lower(sheet) NOT IN ('metadata', 'referensi', 'cover', 'nasional')),
cur_headers AS (SELECT * FROM headers WHERE file_id IN (SELECT file_id FROM latest))"""

UNPIVOT_SHEET_CELLS_SQL = f"""WITH {CURRENT_HEADERS_CTE}
SELECT c.file_id, c.sheet, c.row_idx, h.indikator, h.column_name AS metrik, c.cell AS nilai
FROM cur c JOIN cur_headers h USING (file_id, sheet, col_idx)
WHERE h.is_value AND c.row_idx >= 8 AND c.cell IS NOT NULL AND c.cell NOT IN ({MISSING_TOKENS_SQL})
"""


# -------------------------------------------------------------- bronze

def workbook_bronze(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows of every current workbook (lazy, no write)."""
    return reshape.to_bronze(current_cells(spark, base_dir), keep=keep)


def write_bronze(bronze: DataFrame, path: str) -> DataFrame:
    """Replace bronze at ``path``; refuse to write when there are no rows.

    Bronze is persisted for the emptiness check and the write, so it is
    computed once; a lost executor only recomputes its own partitions.
    """
    bronze = bronze.persist()
    try:
        if bronze.isEmpty():
            raise NoRowsError("no sheet yielded bronze rows; previous bronze left in place")
        bronze.write.mode("overwrite").parquet(path)
    finally:
        bronze.unpersist()
    return bronze.sparkSession.read.schema(bronze.schema).parquet(path)


def write_sheets_bronze(cells: DataFrame, path: str, report_path: str) -> DataFrame:
    """Reshape all sheets of ``cells`` and replace bronze at ``path``.

    Failing sheets are skipped whole and listed at ``report_path``. Bronze comes
    first: without any row it raises, and both earlier tables stay as they were.
    """
    spark, cells = cells.sparkSession, reshape.exclude_sheets(cells)
    headers, failed, cached = reshape.prepare_sheets(cells)
    try:
        bronze = write_bronze(reshape.to_bronze(cells, headers=headers), path)
        failed.write.mode("overwrite").parquet(report_path)
        log.warning("sheets skipped as unreadable: %d", spark.read.schema(failed.schema).parquet(report_path).count())
        return bronze
    finally:
        for df in cached:
            df.unpersist()


def write_current_bronze(spark: SparkSession, base_dir: str, path: str, report_path: str) -> DataFrame:
    """Bronze of the current workbooks, see ``write_sheets_bronze``."""
    return write_sheets_bronze(current_cells(spark, base_dir), path, report_path)


def workbook_to_bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current workbooks' province sheets to one long bronze table, written
    to the bronze layer; failing sheets are reported and skipped."""
    from scorelake.workspace import output_path
    return write_current_bronze(spark, base_dir, output_path(spark, "bronze", "workbook_rows"),
                                output_path(spark, "bronze", "failed_sheets"))


BRONZE_COLUMNS_SQL = ("provinsi, kabupaten_kota, jenis_satuan_pendidikan, npsn, nama_satuan_pendidikan, "
                      "indikator, kode_indikator, label_capaian, nilai_capaian, perubahan_capaian")

WORKBOOK_TO_BRONZE_SQL = f"""WITH {CURRENT_HEADERS_CTE}, {BRONZE_CTE}
SELECT {BRONZE_COLUMNS_SQL} FROM bronze
"""


def sheet_preview(spark: SparkSession, base_dir: str, sheet: str = "Tanah Kencana", n: int = 5) -> DataFrame:
    """Bronze rows built from the first ``n`` data rows of one named sheet in
    every current workbook, with the upload they come from."""
    return reshape.preview_sheet(current_cells(spark, base_dir), sheet, n)


# ------------------------------------------------------------- reports

def sheet_layout_signatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current sheets grouped by their exact column layout."""
    _, headers = _current_headers(spark, base_dir)
    token = F.when(F.col("is_value"), F.concat(indicator_code("indikator"), F.lit(":"), F.col("column_name"))) \
        .otherwise(F.col("column_name"))
    per_sheet = (headers.groupBy(*SHEET)
                 .agg(F.array_sort(F.collect_list(F.struct("col_idx", token.alias("t")))).alias("cols"))
                 .select(*SHEET, F.array_join(F.col("cols.t"), ",").alias("layout")))
    return (per_sheet.groupBy("layout")
            .agg(F.count(F.lit(1)).alias("sheets"), F.countDistinct("file_id").alias("files")))


SHEET_LAYOUT_SIGNATURES_SQL = f"""WITH {CURRENT_HEADERS_CTE},
sheet_layouts AS (
  SELECT file_id, sheet,
         string_agg(CASE WHEN is_value THEN split_part(indikator, ' ', 1) || ':' || column_name ELSE column_name END,
                    ',' ORDER BY col_idx) AS layout
  FROM cur_headers GROUP BY ALL)
SELECT layout, count(*) AS sheets, count(DISTINCT file_id) AS files FROM sheet_layouts GROUP BY layout
"""


def missing_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value cells that read as missing, per metric and token spelling."""
    cells, headers = _current_headers(spark, base_dir)
    long = reshape.unpivot_cells(cells, headers, keep_missing=True)
    return (long.where(is_missing_token("nilai"))
            .groupBy("metrik", F.col("nilai").alias("token")).agg(F.count(F.lit(1)).alias("cells")))


MISSING_TOKEN_COUNTS_SQL = f"""WITH {CURRENT_HEADERS_CTE}
SELECT h.column_name AS metrik, c.cell AS token, count(*) AS cells
FROM cur c JOIN cur_headers h USING (file_id, sheet, col_idx)
WHERE h.is_value AND c.row_idx >= 8 AND c.cell IN ({MISSING_TOKENS_SQL})
GROUP BY ALL
"""


def indicator_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator codes in current headers, their spellings and sheet counts."""
    _, headers = _current_headers(spark, base_dir)
    values = headers.where(F.col("is_value")).withColumn("kode", indicator_code("indikator"))
    return (values.groupBy("kode")
            .agg(F.sort_array(F.collect_set("indikator")).alias("names"),
                 F.countDistinct("file_id", "sheet").alias("sheets"))
            .withColumn("conflicting", F.size("names") > 1))


INDICATOR_CATALOG_SQL = f"""WITH {CURRENT_HEADERS_CTE}
SELECT split_part(indikator, ' ', 1) AS kode, list_sort(list_distinct(list(indikator))) AS names,
       count(DISTINCT (file_id, sheet)) AS sheets, count(DISTINCT indikator) > 1 AS conflicting
FROM cur_headers WHERE is_value GROUP BY 1
"""


def id_completeness_report(spark: SparkSession, base_dir: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per current sheet: data rows, rows missing an id, rows with no value,
    and rows repeating an earlier row's ids."""
    cells, headers = _current_headers(spark, base_dir)
    loaded = headers.select(*SHEET).distinct()
    data = reshape.data_cells(cells, profile).join(loaded, SHEET, "left_semi")
    rows = data.select(*SHEET, "row_idx").distinct()
    ids = reshape.row_ids(cells, headers, profile).select(*SHEET, "row_idx", "ids", "complete")
    has_value = (reshape.unpivot_cells(cells, headers, profile).select(*SHEET, "row_idx").distinct()
                 .withColumn("has_value", F.lit(True)))
    per_row = (rows.join(ids, [*SHEET, "row_idx"], "left").join(has_value, [*SHEET, "row_idx"], "left")
               .join(headers.where(~F.col("is_value")).groupBy(*SHEET).agg(F.count(F.lit(1)).alias("n_ids")),
                     SHEET, "left"))
    complete = F.coalesce(F.col("complete"), F.coalesce(F.col("n_ids"), F.lit(0)) == 0)
    id_key = F.coalesce(F.col("ids"), F.array())
    per_ids = (per_row.where(complete).groupBy(*SHEET, id_key.alias("ids"))
               .agg(F.count(F.lit(1)).alias("n")).groupBy(*SHEET)
               .agg(F.sum(F.col("n") - 1).cast("bigint").alias("repeated_ids")))
    counts = (per_row.groupBy(*SHEET)
              .agg(F.count(F.lit(1)).alias("data_rows"), F.count_if(~complete).alias("missing_id"),
                   F.count_if(complete & F.col("has_value").isNull()).alias("no_values")))
    return (loaded.join(counts, SHEET, "left").join(per_ids, SHEET, "left")
            .select(*SHEET, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("data_rows", "missing_id", "no_values", "repeated_ids")]))


ID_COMPLETENESS_REPORT_SQL = f"""WITH {CURRENT_HEADERS_CTE},
loaded AS (SELECT DISTINCT file_id, sheet FROM cur_headers),
data_rows AS (SELECT DISTINCT c.file_id, c.sheet, c.row_idx FROM cur c JOIN loaded USING (file_id, sheet)
              WHERE c.row_idx >= 8),
id_cols AS (SELECT file_id, sheet, col_idx, column_name FROM cur_headers WHERE NOT is_value),
n_ids AS (SELECT file_id, sheet, count(*) AS n FROM id_cols GROUP BY ALL),
id_vals AS (SELECT c.file_id, c.sheet, c.row_idx,
                   list_sort(list(struct_pack(column_name := i.column_name, cell := c.cell))) AS ids, count(*) AS k
            FROM cur c JOIN id_cols i USING (file_id, sheet, col_idx)
            WHERE c.row_idx >= 8 AND c.cell IS NOT NULL AND c.cell NOT IN ({MISSING_TOKENS_SQL})
            GROUP BY c.file_id, c.sheet, c.row_idx),
valued AS (SELECT DISTINCT c.file_id, c.sheet, c.row_idx FROM cur c JOIN cur_headers h USING (file_id, sheet, col_idx)
           WHERE h.is_value AND c.row_idx >= 8 AND c.cell IS NOT NULL AND c.cell NOT IN ({MISSING_TOKENS_SQL})),
per_row AS (SELECT r.file_id, r.sheet, r.row_idx, coalesce(v.k, 0) = coalesce(n.n, 0) AS complete,
                   coalesce(v.ids, []) AS ids, w.row_idx IS NOT NULL AS has_value
            FROM data_rows r LEFT JOIN id_vals v USING (file_id, sheet, row_idx)
            LEFT JOIN n_ids n USING (file_id, sheet) LEFT JOIN valued w USING (file_id, sheet, row_idx)),
repeats AS (SELECT file_id, sheet, sum(n - 1) AS repeated_ids
            FROM (SELECT file_id, sheet, ids, count(*) AS n FROM per_row WHERE complete GROUP BY ALL) GROUP BY ALL),
counts AS (SELECT file_id, sheet, count(*) AS data_rows, count(*) FILTER (WHERE NOT complete) AS missing_id,
                  count(*) FILTER (WHERE complete AND NOT has_value) AS no_values
           FROM per_row GROUP BY ALL)
SELECT l.file_id, l.sheet, coalesce(c.data_rows, 0) AS data_rows, coalesce(c.missing_id, 0) AS missing_id,
       coalesce(c.no_values, 0) AS no_values, CAST(coalesce(r.repeated_ids, 0) AS BIGINT) AS repeated_ids
FROM loaded l LEFT JOIN counts c USING (file_id, sheet) LEFT JOIN repeats r USING (file_id, sheet)
"""

_PREVIEW_CUR = """cur AS (
  SELECT c.* FROM current_cells c
  WHERE c.sheet = 'Tanah Kencana' AND (c.row_idx < 8 OR (c.file_id, c.row_idx) IN (
    SELECT (file_id, row_idx) FROM (
      SELECT file_id, row_idx, row_number() OVER (PARTITION BY file_id ORDER BY row_idx) AS k
      FROM (SELECT DISTINCT file_id, row_idx FROM current_cells
            WHERE sheet = 'Tanah Kencana' AND row_idx >= 8)) WHERE k <= 5)))"""

SHEET_PREVIEW_SQL = (f"WITH {CURRENT_HEADERS_CTE}, {BRONZE_CTE} SELECT {BRONZE_COLUMNS_SQL}, file_id FROM bronze"
                     .replace("cur AS (SELECT * FROM current_cells WHERE lower(sheet) NOT IN "
                              "('metadata', 'referensi', 'cover', 'nasional'))", _PREVIEW_CUR))


MART_ROW_COUNTS_SQL = """
SELECT 'label_distribution' AS layer, count(*) AS rows
FROM (SELECT DISTINCT provinsi, jenis_satuan_pendidikan, label_capaian FROM silver)
UNION ALL SELECT 'critical_issues', count(*)
FROM (SELECT DISTINCT provinsi, kabupaten_kota, kode_indikator, indikator FROM silver
      WHERE label_capaian IN ('kurang', 'rendah'))
UNION ALL SELECT 'region_performance', count(*) FROM (SELECT DISTINCT provinsi, kabupaten_kota FROM silver)
"""
