"""Reshaping spreadsheet cells into the long bronze table.

A workbook arrives as a cell table ``(file_id, sheet, row_idx, col_idx,
cell)``. Everything here is a DataFrame plan over all sheets of all uploads
at once: header rows are resolved with windows over header cells only (a
few dozen per sheet), then joined back to the data cells, so a sheet is
never materialised as a whole wide frame in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions.text import indicator_code, normalize_name, strip_unicode
from scorelake.functions.tokens import is_missing_token
from scorelake.profile import DEFAULT_PROFILE, Profile

SHEET = ["file_id", "sheet"]
ROW = [*SHEET, "row_idx"]

# Rows of a sheet that are gathered in the same task.
BLOCK_ROWS = 1024

# Columns of the bronze table produced from workbooks: ids then metrics.
ID_COLUMNS = ("provinsi", "kabupaten_kota", "jenis_satuan_pendidikan", "npsn", "nama_satuan_pendidikan")
METRIC_COLUMNS = ("label_capaian", "nilai_capaian", "perubahan_capaian")


# ---------------------------------------------------------------- sheets

def is_excluded(sheet: Column | str = "sheet", profile: Profile = DEFAULT_PROFILE) -> Column:
    """Sheet names skipped by their lower-cased, untrimmed name."""
    c = F.col(sheet) if isinstance(sheet, str) else sheet
    return F.coalesce(F.lower(c).isin(*profile.excluded_sheets), F.lit(False))


def exclude_sheets(cells: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Drop cells of excluded sheets; the predicate reaches the Parquet scan."""
    return cells.where(~is_excluded("sheet", profile))


def null_tokens(df: DataFrame, cols: Iterable[str], tokens: tuple[str, ...] = DEFAULT_PROFILE.missing_tokens) -> DataFrame:
    """Read missing-value tokens as NULL in the listed columns."""
    return df.withColumns({c: F.when(~is_missing_token(c, tokens), F.col(c)) for c in cols})


# --------------------------------------------------------------- headers

def _is_blank(c: Column) -> Column:
    return c.isNull() | (strip_unicode(c) == F.lit(""))


def header_grid(cells: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """One row per (file_id, sheet, col_idx) of the two header rows, with the
    upper and lower cell and whether each row holds a cell at that column."""
    up, low = profile.upper_header_row, profile.lower_header_row
    head = cells.where(F.col("row_idx").isin(up, low))
    return (head.groupBy(*SHEET, "col_idx")
            .agg(F.max(F.when(F.col("row_idx") == up, F.col("cell"))).alias("upper"),
                 F.max(F.when(F.col("row_idx") == low, F.col("cell"))).alias("lower"),
                 F.max((F.col("row_idx") == up).cast("int")).alias("has_upper"),
                 F.max((F.col("row_idx") == low).cast("int")).alias("has_lower")))


def resolve_headers(cells: DataFrame, profile: Profile = DEFAULT_PROFILE, grid: DataFrame | None = None) -> DataFrame:
    """Resolve merged two-row headers into typed column names.

    A blank upper cell takes the nearest non-blank upper cell to its left
    (a merged indicator group); columns with no upper text at all are id
    columns. Returns (file_id, sheet, col_idx, is_value, indikator,
    column_name, has_lower) for every header column, before any check.
    """
    grid = header_grid(cells, profile) if grid is None else grid
    left = Window.partitionBy(*SHEET).orderBy("col_idx").rowsBetween(Window.unboundedPreceding, 0)
    upper_text = F.when(~_is_blank(F.col("upper")), F.col("upper"))
    filled = grid.withColumn("filled", F.last(upper_text, ignorenulls=True).over(left))
    is_value = F.col("filled").isNotNull()
    id_name = strip_unicode(F.regexp_replace(F.col("lower"), r"[\r\n]", ""))
    metric = strip_unicode(F.col("lower"))
    return filled.select(
        *SHEET, "col_idx", is_value.alias("is_value"),
        F.when(is_value, strip_unicode(F.col("filled"))).alias("indikator"),
        normalize_name(F.when(is_value, metric).otherwise(id_name), profile.drop_from_names).alias("column_name"),
        (F.col("has_lower") == 1).alias("has_lower"),
        (~_is_blank(F.col("lower"))).alias("lower_present"),
        "upper", "lower", "has_upper",
    )


def flatten_headers(headers: DataFrame, sep: str = "|") -> DataFrame:
    """One flat text name per header column: the id name, or
    ``indikator<sep>metric`` for value columns."""
    return headers.withColumn(
        "flat_name",
        F.when(F.col("is_value"), F.concat_ws(sep, F.col("indikator"), F.col("column_name")))
        .otherwise(F.col("column_name")))


def classify_columns(headers: DataFrame, sep: str = "|") -> DataFrame:
    """Tell value columns (a name holding ``sep``) from id columns."""
    return headers.withColumn("is_value", F.col("flat_name").contains(sep))


def failed_sheets(cells: DataFrame, profile: Profile = DEFAULT_PROFILE, headers: DataFrame | None = None,
                  include_headerless: bool = True) -> DataFrame:
    """Sheets that cannot be reshaped, with the first reason that applies:
    'no_header', 'numeric_header' or 'name_collision'.

    ``headers`` may pass already resolved headers; ``include_headerless``
    adds sheets without any header cell (this needs one pass over all cells
    to list the sheets, which reshaping itself does not).
    """
    headers = resolve_headers(cells, profile) if headers is None else headers
    numeric = strip_unicode(F.coalesce(F.col("upper"), F.lit(""))).rlike(r"^[0-9]+$") | \
        strip_unicode(F.coalesce(F.col("lower"), F.lit(""))).rlike(r"^[0-9]+$")
    # Resolved names of the columns that load; two equal names collide.
    name = F.when(F.col("has_lower") & F.col("lower_present"), F.struct("is_value", "indikator", "column_name"))
    sheets = (headers.groupBy(*SHEET)
              .agg(F.max("has_upper").alias("has_upper"), F.max(F.col("has_lower").cast("int")).alias("has_lower"),
                   F.max(numeric.cast("int")).alias("numeric"),
                   (F.count(name) > F.countDistinct(name)).alias("collision")))
    if include_headerless:
        all_sheets = exclude_sheets(cells, profile).select(*SHEET).distinct()
        sheets = all_sheets.join(sheets, SHEET, "left")
    reason = (F.when(F.coalesce(F.col("has_upper"), F.lit(0)) == 0, F.lit("no_header"))
              .when(F.coalesce(F.col("has_lower"), F.lit(0)) == 0, F.lit("no_header"))
              .when(F.col("numeric") == 1, F.lit("numeric_header"))
              .when(F.col("collision"), F.lit("name_collision")))
    return sheets.select(*SHEET, reason.alias("reason")).where(F.col("reason").isNotNull())


def sheet_headers(cells: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Resolved headers of the sheets that load: excluded and failing sheets
    are removed, and only columns with a non-blank lower cell remain.

    One pass over the header rows; failing sheets are derived from the same
    resolved headers (a sheet without header cells has no columns anyway).
    """
    usable = exclude_sheets(cells, profile)
    resolved = resolve_headers(usable, profile)
    failed = failed_sheets(usable, profile, headers=resolved, include_headerless=False)
    return (resolved.where(F.col("has_lower") & F.col("lower_present"))
            .join(failed, SHEET, "left_anti")
            .select(*SHEET, "col_idx", "is_value", "indikator", "column_name"))


def materialize_headers(headers: DataFrame) -> DataFrame:
    """Compute the (small) header table once and keep it, so later joins and
    reports read it instead of re-resolving the header rows. Persisted
    partitions lost with an executor are recomputed from the header rows."""
    headers = headers.persist()
    headers.count()
    return headers


def prepare_sheets(cells: DataFrame, profile: Profile = DEFAULT_PROFILE) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Resolve every sheet's headers once.

    Returns the materialised headers of loadable sheets, the failing sheets
    with their reasons (sheets without header rows included, for the
    report), and the persisted tables to release once the caller is done.
    """
    usable = exclude_sheets(cells, profile)
    resolved = materialize_headers(resolve_headers(usable, profile))
    with_header = failed_sheets(usable, profile, headers=resolved, include_headerless=False)
    headers = materialize_headers(
        resolved.where(F.col("has_lower") & F.col("lower_present")).join(with_header, SHEET, "left_anti")
        .select(*SHEET, "col_idx", "is_value", "indikator", "column_name"))
    return headers, failed_sheets(usable, profile, headers=resolved), [resolved, headers]


# --------------------------------------------------------------- values

def data_cells(cells: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return cells.where(F.col("row_idx") >= profile.first_data_row)


def unpivot_cells(cells: DataFrame, headers: DataFrame, profile: Profile = DEFAULT_PROFILE,
                  keep_missing: bool = False) -> DataFrame:
    """Long table of value cells: (file_id, sheet, row_idx, indikator,
    metrik, nilai). Missing-value tokens are dropped unless ``keep_missing``.

    The header side is small (sheets x columns); adaptive execution
    broadcasts it when its measured size allows and otherwise joins by
    (file_id, sheet, col_idx), splitting skewed keys.
    """
    values = headers.where(F.col("is_value")).select(*SHEET, "col_idx", "indikator",
                                                     F.col("column_name").alias("metrik"))
    long = data_cells(cells, profile).join(values, [*SHEET, "col_idx"])
    if not keep_missing:
        long = long.where(~is_missing_token("cell", profile.missing_tokens) & F.col("cell").isNotNull())
    return long.select(*SHEET, "row_idx", "col_idx", "indikator", "metrik", F.col("cell").alias("nilai"))


def row_ids(cells: DataFrame, headers: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per data row, its non-missing id values and whether every id column of
    its sheet holds one: (file_id, sheet, row_idx, ids, complete)."""
    id_cols = headers.where(~F.col("is_value")).select(*SHEET, "col_idx", "column_name")
    per_sheet = id_cols.groupBy(*SHEET).agg(F.count(F.lit(1)).alias("id_columns"))
    present = (data_cells(cells, profile).join(id_cols, [*SHEET, "col_idx"])
               .where(F.col("cell").isNotNull() & ~is_missing_token("cell", profile.missing_tokens)))
    rows = (present.groupBy(*SHEET, "row_idx")
            .agg(F.array_sort(F.collect_list(F.struct("column_name", "cell"))).alias("ids"),
                 F.count(F.lit(1)).alias("id_count")))
    return (rows.join(per_sheet, SHEET)
            .withColumn("complete", F.col("id_count") == F.col("id_columns"))
            .drop("id_count"))


def _pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring cells of one row as one record with a list of columns and
    one of values. Rows that are cut or scattered give several records."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch["file_id"], batch["sheet"].dictionary_encode().indices, batch["row_idx"]]
        new = np.zeros(batch.num_rows, dtype=bool)
        new[0] = True
        for key in keys:
            values = key.to_numpy(zero_copy_only=False)
            new[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(new)
        offsets = pa.array(np.append(starts, batch.num_rows), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, batch[name]) for name in ("col_idx", "cell")]
        yield pa.RecordBatch.from_arrays([*[batch[name].take(pa.array(starts)) for name in ROW], *lists], [*ROW, "cols", "cells"])


def _cell_at(cols: Column, cells: Column, col_idx: Column) -> Column:
    """The first cell of column ``col_idx``, NULL when there is none."""
    return F.get(cells, (F.array_position(cols, col_idx) - 1).cast("int"))


def _first_cells(parts: DataFrame) -> DataFrame:
    """Merge ``parts``, lists of (at, cols, cells): each column keeps its cell of
    the lowest ``at``."""
    parts = parts.withColumn("parts", F.when(F.size("parts") > 1, F.array_sort("parts")).otherwise(F.col("parts")))
    flat = parts.withColumns({"cols": F.flatten("parts.cols"), "cells": F.flatten("parts.cells")})
    several = F.size("parts") > 1
    once = F.transform(F.array_distinct("cols"), lambda c: _cell_at(F.col("cols"), F.col("cells"), c))
    return (flat.withColumn("cells", F.when(several, once).otherwise(F.col("cells")))
            .withColumn("cols", F.when(several, F.array_distinct("cols")).otherwise(F.col("cols"))).drop("parts"))


def _sheet_layouts(headers: DataFrame, profile: Profile) -> tuple[DataFrame, DataFrame]:
    """Two tables with one row per sheet: its id columns, and its indicators with
    the column of each metric. Of columns that give the same metric, the first
    stands for all; ``same`` leads from the others to it."""
    name = F.col("column_name")
    for old, new in profile.renames:
        name = F.when(name == old, F.lit(new)).otherwise(name)
    alike = Window.partitionBy(*SHEET, "is_value", "indikator", "name")
    named = headers.withColumn("name", name).withColumn("first", F.min("col_idx").over(alike))
    others = F.col("is_value") & (F.col("first") != F.col("col_idx"))
    ids = (named.groupBy(*SHEET)
           .agg(F.array_sort(F.collect_list(F.when(~F.col("is_value"), F.struct("col_idx", "name")))).alias("id"),
                F.map_from_entries(F.collect_list(F.when(others, F.struct("col_idx", "first")))).alias("same")))
    metrics = [F.min(F.when(F.col("name") == m, F.col("first"))).alias(m) for m in METRIC_COLUMNS]
    rest = F.collect_set(F.when(~F.col("name").isin(*METRIC_COLUMNS), F.col("first"))).alias("rest")
    indicators = (named.where("is_value").groupBy(*SHEET, "indikator").agg(*metrics, rest)
                  .groupBy(*SHEET).agg(F.collect_list(F.struct("indikator", *METRIC_COLUMNS, "rest")).alias("indicators")))
    return (ids.select(*SHEET, F.col("id.col_idx").alias("id_columns"), "same"),
            indicators.join(ids.select(*SHEET, F.col("id.name").alias("id_names")), SHEET))


def school_results(cells: DataFrame, profile: Profile = DEFAULT_PROFILE, headers: DataFrame | None = None) -> DataFrame:
    """Results of each school in each sheet: one row per (file, sheet, id values),
    with a list of (indikator, metrics) for the indicators that have a value.

    Each metric takes the non-missing value of the lowest row_idx in that group,
    so one output row may combine source rows. A data row counts only when every
    id column of its sheet is filled.

    Plan: a school row travels as one record of column numbers and values, once
    to gather its cells and once to meet rows with the same ids. Header names
    come last. Rows are dealt in blocks, so that many rows with the same ids, or
    with none, are merged within their block before they meet.
    """
    from scorelake.operators.joins import MAX_BROADCAST_BYTES, measured_bytes

    cells = exclude_sheets(cells, profile)
    if headers is None:
        headers = sheet_headers(cells, profile)
    # A sheet's layout holds each name once, so it takes about a quarter of its header rows.
    small = F.broadcast if measured_bytes(headers) <= 4 * MAX_BROADCAST_BYTES else lambda df: df
    ids, indicators = _sheet_layouts(headers, profile)
    present = data_cells(cells, profile).where(
        F.col("cell").isNotNull() & ~is_missing_token("cell", profile.missing_tokens))
    kinds = dict(cells.dtypes)
    packed = present.select(*ROW, "col_idx", "cell").mapInArrow(
        _pack_runs, ", ".join([*[f"{name} {kinds[name]}" for name in ROW], f"cols array<{kinds['col_idx']}>", "cells array<string>"]))
    rows = (packed.withColumn("block", F.floor(F.col("row_idx") / BLOCK_ROWS)).repartition(*SHEET, "block")
            .groupBy(*SHEET, "block", "row_idx").agg(F.collect_list(F.struct("cols", "cells")).alias("parts"))
            .select(*SHEET, "block", "row_idx", F.flatten("parts.cols").alias("cols"), F.flatten("parts.cells").alias("cells"))
            .join(small(ids), SHEET))

    def cells_of(columns: Column) -> Column:
        return F.transform(columns, lambda c: _cell_at(F.col("cols"), F.col("cells"), c))

    complete = rows.withColumn("ids", cells_of(F.col("id_columns"))).where(~F.exists("ids", lambda value: value.isNull()))
    values = complete.withColumn("value_cols", F.array_except("cols", "id_columns"))
    values = values.withColumn("value_cells", cells_of(F.col("value_cols")))
    # Where several columns give one metric, the least of their values in a row counts.
    joint = F.array_sort(F.transform(F.arrays_zip("value_cols", "value_cells"), lambda x: F.struct(
        F.coalesce(F.try_element_at("same", x["value_cols"]), x["value_cols"]).alias("cols"), x["value_cells"].alias("cells"))))
    values = values.withColumn("joint", F.when(F.size("same") > 0, joint))
    part = F.struct(F.col("row_idx").alias("at"), F.coalesce("joint.cols", "value_cols").alias("cols"),
                    F.coalesce("joint.cells", "value_cells").alias("cells"))
    blocks = _first_cells(values.groupBy(*SHEET, "block", "ids").agg(F.collect_list(part).alias("parts")))
    part = F.struct(F.col("block").alias("at"), "cols", "cells")
    schools = _first_cells(blocks.repartition(*SHEET, "ids").groupBy(*SHEET, "ids").agg(F.collect_list(part).alias("parts")))

    found = F.transform("indicators", lambda x: F.struct(
        x["indikator"].alias("indikator"), *[_cell_at(F.col("cols"), F.col("cells"), x[m]).alias(m) for m in METRIC_COLUMNS],
        F.arrays_overlap(F.col("cols"), x["rest"]).alias("other")))
    id_values = {c: _cell_at(F.col("id_names"), F.col("ids"), F.lit(c)) for c in ID_COLUMNS}
    id_values["provinsi"] = F.coalesce(id_values["provinsi"], F.col("sheet"))
    valued = F.filter(found, lambda x: F.coalesce(*[x[m] for m in METRIC_COLUMNS]).isNotNull() | x["other"])
    results = F.transform(valued, lambda x: F.struct(*[x[name].alias(name) for name in ("indikator", *METRIC_COLUMNS)]))
    return schools.join(small(indicators), SHEET).select(*SHEET, *[id_values[c].alias(c) for c in ID_COLUMNS], results.alias("results"))


def to_bronze(cells: DataFrame, profile: Profile = DEFAULT_PROFILE, keep: Sequence[str] = (),
              headers: DataFrame | None = None) -> DataFrame:
    """Workbook cells to bronze rows: one per school of a sheet and indicator, see
    ``school_results``. ``keep`` lists sheet columns to return too (e.g. ``file_id``)."""
    out = school_results(cells, profile, headers).select(*ID_COLUMNS, *keep, F.inline("results"))
    return out.withColumn("kode_indikator", indicator_code("indikator")).select(*profile.text_columns, *keep)


def preview_sheet(cells: DataFrame, sheet: str, n: int = 5, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Bronze rows built from the first ``n`` data rows of one named sheet in
    each upload; a failing sheet gives no rows."""
    from scorelake.operators.topk import top_k_per_group

    named = cells.where(F.col("sheet") == sheet)
    rows = data_cells(named, profile).select("file_id", "row_idx").distinct()
    first = top_k_per_group(rows, ["file_id"], [F.asc("row_idx")], n, bucket_cols=["row_idx"])
    picked = named.where(F.col("row_idx") < profile.first_data_row).unionByName(
        named.join(first.select("file_id", "row_idx"), ["file_id", "row_idx"], "left_semi"))
    failed = failed_sheets(exclude_sheets(named, profile), profile).select(*SHEET)
    return to_bronze(picked.join(failed, SHEET, "left_anti"), profile, keep=("file_id",))


def isolate_errors(cells: DataFrame, profile: Profile = DEFAULT_PROFILE) -> tuple[DataFrame, DataFrame]:
    """Split cells into those of loadable sheets and the failing sheets with
    their reasons; failing sheets are dropped whole, the others continue."""
    failed = failed_sheets(exclude_sheets(cells, profile), profile)
    return cells.join(failed.select(*SHEET), SHEET, "left_anti"), failed


# ------------------------------------------------------- wide-table helpers

def normalize_names(df: DataFrame, drop: tuple[str, ...] = DEFAULT_PROFILE.drop_from_names) -> DataFrame:
    """Rename DataFrame columns by the header-name rule; collisions raise."""
    def norm(name: str) -> str:
        out = name.lower().replace(" ", "_").replace("/", "_").replace("-", "_")
        for token in drop:
            out = out.replace(token, "")
        return out.strip("_")
    names = [norm(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalising: {names}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename present columns; absent names are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str],
            variable: str = "indikator_metrik", value: str = "nilai") -> DataFrame:
    """One row per (input row, value column), nulls kept; values become text
    so mixed label and number columns melt into one column."""
    cast = df.select(*ids, *[F.col(f"`{v}`").cast("string").alias(v) for v in values])
    return cast.unpivot(list(ids), [F.col(f"`{v}`") for v in values], variable, value)


def split_column(df: DataFrame, col: str, into: tuple[str, str] = ("indikator", "metrik"), sep: str = "|") -> DataFrame:
    """Split at the first ``sep`` into two columns and drop the original."""
    parts = F.split(F.col(col), "[" + sep + "]", 2)
    return df.withColumns({into[0]: F.get(parts, 0), into[1]: F.get(parts, 1)}).drop(col)


def pivot_first(df: DataFrame, keys: Sequence[str], pivot: str, value: str, order: str,
                names: Sequence[str]) -> DataFrame:
    """One row per key and one column per pivot name, holding the non-null
    value with the lowest ``order``; rows with a null key or value are
    dropped first. Conditional ``min`` over (order, value) structs keeps the
    aggregate partial and map-side."""
    clean = df.dropna(subset=[*keys, value])
    firsts = [F.min(F.when(F.col(pivot) == n, F.struct(order, value)))[value].alias(n) for n in names]
    return clean.groupBy(*keys).agg(*firsts)


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name; missing columns become NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def default_column(df: DataFrame, name: str, source: str) -> DataFrame:
    """Fill ``name`` from ``source`` when the frame lacks the column."""
    return df if name in df.columns else df.withColumn(name, F.col(source))


def extract_code(df: DataFrame, col: str = "indikator", into: str = "kode_indikator") -> DataFrame:
    """Text before the first space of ``col``."""
    return df.withColumn(into, indicator_code(col))
