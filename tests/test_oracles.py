"""Each job against its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from pricelink import jobs
from pricelink.plans import accounts, linkage
from pricelink.plans import panel as panel_plan
from pricelink.plans import sales

CASES = [
    ("realized_monthly_prices", sales.REALIZED_MONTHLY_PRICES_SQL, ["date", "symbol"]),
    ("priced_invoice_lines", sales.PRICED_INVOICE_LINES_SQL, ["doc_no", "line_seq", "item", "location", "uom", "qty", "revenue"]),
    ("price_revisions", sales.PRICE_REVISIONS_SQL, ["date", "symbol", "known_on"]),
    ("account_for_input_rows", accounts.ACCOUNT_FOR_INPUT_ROWS_SQL, ["source", "outcome"]),
    ("unmapped_units", sales.UNMAPPED_UNITS_SQL, ["uom", "item"]),
    ("export_high_water_mark", sales.EXPORT_HIGH_WATER_MARK_SQL, ["last_date"]),
    ("incremental_price_export", sales.INCREMENTAL_PRICE_EXPORT_SQL, ["date", "symbol"]),
    ("restated_price_export", sales.RESTATED_PRICE_EXPORT_SQL, ["date", "symbol"]),
    ("parse_price_feed", panel_plan.PARSE_PRICE_FEED_SQL, ["seq"]),
    ("daily_last_price", panel_plan.DAILY_LAST_PRICE_SQL, ["ts", "symbol"]),
    ("business_day_calendar", panel_plan.BUSINESS_DAY_CALENDAR_SQL, ["step"]),
    ("prepare_panel", panel_plan.PREPARE_PANEL_SQL, ["kind", "symbol", "step"]),
    ("panel_from_wide_export", panel_plan.PREPARE_PANEL_SQL, ["kind", "symbol", "step"]),
    ("asof_aligned_panel", panel_plan.ASOF_ALIGNED_PANEL_SQL, ["kind", "symbol", "step"]),
    ("backward_filled_panel", panel_plan.BACKWARD_FILLED_PANEL_SQL, ["kind", "symbol", "step"]),
    ("unfilled_panel", panel_plan.UNFILLED_PANEL_SQL, ["kind", "symbol", "step"]),
    ("month_end_panel", panel_plan.MONTH_END_PANEL_SQL, ["kind", "symbol", "step"]),
    ("alignment_losses", panel_plan.ALIGNMENT_LOSSES_SQL, ["kind", "symbol"]),
    ("infer_base_frequency", panel_plan.INFER_BASE_FREQUENCY_SQL, ["n_dates"]),
    ("panel_metadata", panel_plan.PANEL_METADATA_SQL, ["rows"]),
    ("pearson_by_pair", linkage.PEARSON_BY_PAIR_SQL, ["chem", "future"]),
    ("monthly_pearson_by_pair", linkage.MONTHLY_PEARSON_BY_PAIR_SQL, ["chem", "future"]),
    ("spearman_by_pair", linkage.SPEARMAN_BY_PAIR_SQL, ["chem", "future"]),
    ("lead_lag_correlation", linkage.LEAD_LAG_CORRELATION_SQL, ["chem", "future", "lag"]),
    ("peak_lead_lag", linkage.PEAK_LEAD_LAG_SQL, ["chem", "future"]),
    ("top_linked_pairs", linkage.TOP_LINKED_PAIRS_SQL, ["rank"]),
    ("top_futures_per_target", linkage.TOP_FUTURES_PER_TARGET_SQL, ["chem", "rank"]),
    ("rolling_correlation_top_pairs", linkage.ROLLING_CORRELATION_TOP_PAIRS_SQL, ["chem", "future", "step"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, tables_mid, name, sql, key):
    got = getattr(jobs, name)(spark, tables_mid)
    want = duck(tables_mid, sql)
    assert_same_rows(got, want, key)


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, tables_odd, name, sql, key):
    """Tables with NULLs, repeated rows and repeated keys."""
    got = getattr(jobs, name)(spark, tables_odd)
    want = duck(tables_odd, sql)
    assert_same_rows(got, want, key)
