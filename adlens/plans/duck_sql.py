"""Shared text of the DuckDB reference queries used to test the jobs.

``AD_ROWS_CTE`` derives, in plain SQL, the same row-level fields as
``adlens.operators.derive``: NaN as NULL, the calendar date of month and
day in 2024, and the guarded cost per conversion.
"""

# Calendar date of a row of ``ad_m`` (month_no from the month name), or NULL.
DATE_EXPR = """CASE WHEN month_no IS NOT NULL AND day BETWEEN 1
              AND day(last_day(make_date(2024, month_no, 1)))
         THEN make_date(2024, month_no, 1) + (day - 1) END"""

AD_ROWS_CTE = """
WITH ad_m AS (
  SELECT *,
    CASE month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3
      WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7
      WHEN 'August' THEN 8 WHEN 'September' THEN 9 WHEN 'October' THEN 10
      WHEN 'November' THEN 11 WHEN 'December' THEN 12 END AS month_no
  FROM ad_performance
),
ad_rows AS (
  SELECT month, day, campaign_number, user_engagement, banner, placement, displays,
    CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
    clicks,
    CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
    post_click_conversions,
    CASE WHEN isnan(post_click_sales_amount) THEN NULL ELSE post_click_sales_amount END
      AS post_click_sales_amount,
    received_at,
    DATE_EXPR AS date,
    CASE WHEN post_click_conversions > 0
         THEN (CASE WHEN isnan(cost) THEN NULL ELSE cost END) / post_click_conversions
         ELSE 0.0 END AS romi
  FROM ad_m
)
""".replace("DATE_EXPR", DATE_EXPR)
