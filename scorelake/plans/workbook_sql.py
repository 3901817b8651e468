"""SQL statements of the workbook jobs: current uploads, header resolution,
failing sheets and the cell-to-bronze reshaping, in standard SQL over the
``workbook_files`` and ``workbook_cells`` tables."""

from scorelake.plans.silver_sql import MISSING_TOKENS_SQL, normalize_name_sql, strip_sql

LATEST_SQL = """
SELECT path, arg_max(file_id, (uploaded_at, file_id)) AS file_id,
       arg_max(uploaded_at, (uploaded_at, file_id)) AS uploaded_at,
       arg_max(modified_at, (uploaded_at, file_id)) AS modified_at,
       count(*) AS uploads,
       arg_max(modified_at, (uploaded_at, file_id)) < max(modified_at) AS stale
FROM workbook_files GROUP BY path
"""

# Id columns: lower cell without line breaks; value columns: the metric text.
ID_NAME_SQL = "regexp_replace(lower, '[\\r\\n]', '', 'g')"
ID_OR_METRIC = f"CASE WHEN f IS NOT NULL THEN {strip_sql('lower')} ELSE {strip_sql(ID_NAME_SQL)} END"

HEADERS_CTE = f"""
usable_cells AS (
  SELECT * FROM workbook_cells
  WHERE lower(sheet) NOT IN ('metadata', 'referensi', 'cover', 'nasional')),
grid AS (
  SELECT file_id, sheet, col_idx,
         max(cell) FILTER (WHERE row_idx = 6) AS upper, max(cell) FILTER (WHERE row_idx = 7) AS lower,
         max(CASE WHEN row_idx = 6 THEN 1 ELSE 0 END) AS has_upper,
         max(CASE WHEN row_idx = 7 THEN 1 ELSE 0 END) AS has_lower
  FROM usable_cells WHERE row_idx IN (6, 7) GROUP BY ALL),
filled AS (
  SELECT *, last_value(CASE WHEN upper IS NOT NULL AND {strip_sql('upper')} <> '' THEN upper END IGNORE NULLS)
              OVER (PARTITION BY file_id, sheet ORDER BY col_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM grid),
headers_all AS (
  SELECT file_id, sheet, col_idx, f IS NOT NULL AS is_value,
         CASE WHEN f IS NOT NULL THEN {strip_sql('f')} END AS indikator,
         {normalize_name_sql(ID_OR_METRIC)} AS column_name,
         has_lower = 1 AND lower IS NOT NULL AND {strip_sql('lower')} <> '' AS usable,
         upper, lower, has_upper, has_lower
  FROM filled),
sheets AS (SELECT DISTINCT file_id, sheet FROM usable_cells),
per_sheet AS (
  SELECT file_id, sheet, max(has_upper) AS has_upper, max(has_lower) AS has_lower,
         max(CASE WHEN regexp_full_match({strip_sql("coalesce(upper, '')")}, '[0-9]+')
                    OR regexp_full_match({strip_sql("coalesce(lower, '')")}, '[0-9]+') THEN 1 ELSE 0 END) AS numeric
  FROM headers_all GROUP BY ALL),
collisions AS (
  SELECT DISTINCT file_id, sheet FROM (
    SELECT file_id, sheet, is_value, indikator, column_name, count(*) AS n
    FROM headers_all WHERE usable GROUP BY ALL) WHERE n > 1),
failed AS (
  SELECT s.file_id, s.sheet,
         CASE WHEN coalesce(p.has_upper, 0) = 0 OR coalesce(p.has_lower, 0) = 0 THEN 'no_header'
              WHEN p.numeric = 1 THEN 'numeric_header'
              WHEN c.file_id IS NOT NULL THEN 'name_collision' END AS reason
  FROM sheets s LEFT JOIN per_sheet p USING (file_id, sheet)
  LEFT JOIN collisions c USING (file_id, sheet)),
headers AS (
  SELECT h.file_id, h.sheet, h.col_idx, h.is_value, h.indikator, h.column_name
  FROM headers_all h
  WHERE h.usable AND NOT EXISTS (
    SELECT 1 FROM failed f WHERE f.reason IS NOT NULL AND f.file_id = h.file_id AND f.sheet = h.sheet))
"""

CURRENT_CTE = f"""
latest AS ({LATEST_SQL}),
current_cells AS (SELECT c.* FROM workbook_cells c WHERE c.file_id IN (SELECT file_id FROM latest))
"""

BRONZE_CTE = f"""
id_cols AS (SELECT file_id, sheet, col_idx, column_name FROM headers WHERE NOT is_value),
id_count AS (SELECT file_id, sheet, count(*) AS n FROM id_cols GROUP BY ALL),
row_id_cells AS (
  SELECT c.file_id, c.sheet, c.row_idx, i.column_name, c.cell
  FROM cur c JOIN id_cols i USING (file_id, sheet, col_idx)
  WHERE c.row_idx >= 8 AND c.cell IS NOT NULL AND c.cell NOT IN ({MISSING_TOKENS_SQL})),
complete_rows AS (
  SELECT r.file_id, r.sheet, r.row_idx,
         list_sort(list(struct_pack(column_name := r.column_name, cell := r.cell))) AS ids,
         map_from_entries(list(struct_pack(k := r.column_name, v := r.cell))) AS id_map,
         count(*) AS n, any_value(x.n) AS needed
  FROM row_id_cells r JOIN id_count x USING (file_id, sheet)
  GROUP BY r.file_id, r.sheet, r.row_idx
  HAVING count(*) = any_value(x.n)),
vals AS (
  SELECT c.file_id, c.sheet, c.row_idx, h.indikator,
         CASE WHEN h.column_name = 'perubahan_nilai_capaian_dari_tahun_lalu' THEN 'perubahan_capaian'
              ELSE h.column_name END AS metrik, c.cell AS nilai
  FROM cur c JOIN headers h USING (file_id, sheet, col_idx)
  WHERE h.is_value AND c.row_idx >= 8 AND c.cell IS NOT NULL AND c.cell NOT IN ({MISSING_TOKENS_SQL})),
grouped AS (
  SELECT v.file_id, v.sheet, r.ids, any_value(r.id_map) AS id_map, v.indikator,
         arg_min(v.nilai, v.row_idx) FILTER (WHERE v.metrik = 'label_capaian') AS label_capaian,
         arg_min(v.nilai, v.row_idx) FILTER (WHERE v.metrik = 'nilai_capaian') AS nilai_capaian,
         arg_min(v.nilai, v.row_idx) FILTER (WHERE v.metrik = 'perubahan_capaian') AS perubahan_capaian
  FROM vals v JOIN complete_rows r USING (file_id, sheet, row_idx)
  GROUP BY v.file_id, v.sheet, r.ids, v.indikator),
bronze AS (
  SELECT coalesce(id_map['provinsi'], sheet) AS provinsi, id_map['kabupaten_kota'] AS kabupaten_kota,
         id_map['jenis_satuan_pendidikan'] AS jenis_satuan_pendidikan, id_map['npsn'] AS npsn,
         id_map['nama_satuan_pendidikan'] AS nama_satuan_pendidikan, indikator,
         CASE WHEN strpos(indikator, ' ') > 0 THEN substr(indikator, 1, strpos(indikator, ' ') - 1)
              ELSE indikator END AS kode_indikator,
         label_capaian, nilai_capaian, perubahan_capaian, file_id
  FROM grouped)
"""
