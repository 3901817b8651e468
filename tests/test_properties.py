"""Laws of the cleaning and mart operators on generated bronze rows (made-up
values, including nulls, blanks, padding, case variants and copies)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scorelake.operators import clean, marts, reshape
from scorelake.profile import BRONZE_TEXT_COLUMNS

TEXT = st.sampled_from([None, "", " ", "Jawa Barat", " jawa barat ", "JAWA BARAT", "Bali", "Tidak Diketahui",
                        "\tBali", "Bali "])
LABEL = st.sampled_from([None, "", "Baik", " BAIK", "baik", "Kurang", "rendah ", "RENDAH", "Sedang", "n/a"])
ROW = st.tuples(TEXT, st.sampled_from([None, "Kab. A", "kab. a ", "Kota B"]), st.sampled_from([None, "SD", "sd"]),
                st.sampled_from([None, "001", "002"]), st.sampled_from([None, "SD 1", " SD 1"]),
                st.sampled_from([None, "A.1 X", "B.2 Y"]), st.sampled_from([None, "A.1", "B.2"]), LABEL,
                st.sampled_from([None, "70", "63,05", "x"]), st.sampled_from([None, "Naik", "-1.5"]))
SCHEMA = ", ".join(f"{c} string" for c in BRONZE_TEXT_COLUMNS)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _bronze(spark, rows, copies):
    data = [r for r, n in zip(rows, copies) for _ in range(n)]
    return spark.createDataFrame(data, SCHEMA)


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=30), copies=st.lists(st.integers(1, 3), min_size=30, max_size=30))
def test_mart_laws(spark, rows, copies):
    silver = clean.to_silver(_bronze(spark, rows, copies)).cache()
    n = silver.count()
    dist = marts.label_distribution(silver).agg(F.sum("jumlah_indikator")).first()[0] or 0
    perf = marts.region_performance(silver).agg(F.sum("total_indikator"), F.sum("indikator_buruk")).first()
    crit = marts.critical_issues(silver).agg(F.sum("jumlah_isu_kritis")).first()[0] or 0
    assert dist == n and (perf[0] or 0) == n and crit == (perf[1] or 0)
    cleaned = silver.select("provinsi", "kabupaten_kota", "nama_satuan_pendidikan", "label_capaian").collect()
    assert all(v not in (None, "") for r in cleaned for v in r)
    silver.unpersist()


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=30), copies=st.lists(st.integers(1, 3), min_size=30, max_size=30))
def test_normalise_is_idempotent_and_partitioning_free(spark, rows, copies):
    bronze = _bronze(spark, rows, copies)
    once = clean.normalize_text(bronze)
    twice = clean.normalize_text(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    one = sorted(map(str, marts.region_performance(clean.to_silver(bronze.coalesce(1))).collect()))
    many = sorted(map(str, marts.region_performance(clean.to_silver(bronze.repartition(7))).collect()))
    assert one == many


@SETTINGS
@given(values=st.lists(st.tuples(st.text(min_size=1, max_size=5), st.text(max_size=5)), min_size=1, max_size=12,
                       unique_by=lambda t: t[0]))
def test_unpivot_then_pivot_restores_the_input(spark, values):
    wide = spark.createDataFrame([(k, v, v + "!") for k, v in values], "k string, `I|a` string, `I|b` string")
    long = reshape.split_column(reshape.unpivot(wide, ["k"], ["I|a", "I|b"]), "indikator_metrik")
    back = reshape.pivot_first(long.withColumn("o", F.lit(0)), ["k", "indikator"], "metrik", "nilai", "o", ["a", "b"])
    assert sorted((r.k, r.a, r.b) for r in back.collect()) == sorted((k, v, v + "!") for k, v in values)
