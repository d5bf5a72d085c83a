-- uses: daily_sales_report
SELECT * EXCLUDE (order_count, spent_7_days) FROM daily_sales_report
