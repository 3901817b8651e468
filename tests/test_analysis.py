import pytest

from scorelake.plans import analysis

ANALYSIS = ["label_crosstab_cube", "performance_rollup", "change_direction_summary", "score_statistics",
            "label_share_by_indicator", "schools_most_critical", "district_school_coverage",
            "percent_good_histogram", "label_score_ranges", "top_bottom_regions", "red_label_ranking",
            "school_type_performance", "indicator_critical_share", "province_performance_rank",
            "district_inequality_index", "indicator_gap_within_province", "district_trend", "label_drift_by_day"]


def test_means_keep_all_digits(spark, tmp_path):
    # Made-up scores, tiny and huge.
    from scorelake.plans import analysis
    from scorelake.sources.tables import BRONZE_SCHEMA
    row = {f.name: "x" for f in BRONZE_SCHEMA.fields} | {"loaded_at": None, "label_capaian": "Baik"}
    for name, scores, mean in (("tiny", ("0.0000004", "0.0000003"), 3.5e-7), ("huge", ("1" + "0" * 33, "3" + "0" * 33), 2e33)):
        rows = [row | {"nilai_capaian": score} for score in scores]
        spark.createDataFrame([tuple(r[f.name] for f in BRONZE_SCHEMA.fields) for r in rows], BRONZE_SCHEMA).write.parquet(f"{tmp_path}/{name}/bronze_rows.parquet")
        for job in (analysis.score_statistics, analysis.label_score_ranges):
            assert abs(job(spark, f"{tmp_path}/{name}").first()["mean"] / mean - 1) < 1e-9
