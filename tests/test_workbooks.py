import pytest

from scorelake.plans import workbooks
from tests.oracle import assert_same

NAMES = ["latest_workbook_versions", "workbook_upload_audit", "sheet_catalog", "isolate_failed_sheets",
         "resolve_sheet_headers", "unpivot_sheet_cells", "workbook_to_bronze", "sheet_layout_signatures",
         "missing_token_counts", "indicator_catalog", "id_completeness_report", "sheet_preview"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    job = getattr(workbooks, name)
    assert_same(job(spark, base), base, getattr(workbooks, f"{name.upper()}_SQL"))
