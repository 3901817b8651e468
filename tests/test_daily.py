import pytest


def test_run_without_rows_leaves_earlier_outputs(spark, sf001, tmp_path):
    import pytest
    from pyspark.sql import functions as F
    from scorelake.plans.workbooks import write_current_bronze
    for name in ("workbook_files", "workbook_cells"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        # Made-up input: without the header rows no sheet can be read.
        (table if name == "workbook_files" else table.where(F.col("row_idx") < 3)).write.parquet(f"{tmp_path}/{name}.parquet")
    bronze, report = f"{tmp_path}/out/bronze", f"{tmp_path}/out/failed"
    write_current_bronze(spark, sf001, bronze, report)
    before = [spark.read.parquet(path).count() for path in (bronze, report)]
    with pytest.raises(Exception, match="no sheet yielded"):
        write_current_bronze(spark, str(tmp_path), bronze, report)
    assert [spark.read.parquet(path).count() for path in (bronze, report)] == before


def test_jdbc_properties_come_from_the_session(spark):
    from scorelake.sinks.writers import default_jdbc_properties
    assert default_jdbc_properties(spark) == {}
    # Made-up credentials.
    spark.conf.set("scorelake.jdbc.user", "reporter")
    spark.conf.set("scorelake.jdbc.password", "not-a-password")
    try:
        assert default_jdbc_properties(spark) == {"user": "reporter", "password": "not-a-password"}
    finally:
        spark.conf.unset("scorelake.jdbc.user")
        spark.conf.unset("scorelake.jdbc.password")
