-- DuckDB divides decimals as doubles, so the ratios are worked out on whole cents.
SELECT year_month, gmv, order_count, canceled_orders, late_orders,
       ((20000 * canceled_orders + order_count) // (2 * order_count) * 0.0001)::DECIMAL(20, 4) AS cancel_rate,
       ((20000 * late_orders + order_count) // (2 * order_count) * 0.0001)::DECIMAL(20, 4) AS late_rate,
       gmv_cumulative, gmv_prev_month,
       ((sign(gain) * sign(base) * ((20000 * abs(gain) + abs(base)) // (2 * abs(base))))::BIGINT * 0.0001)
           ::DECIMAL(20, 4) AS gmv_mom_growth
FROM (
    SELECT *, ((gmv - gmv_prev_month) * 100)::HUGEINT AS gain, nullif((gmv_prev_month * 100)::HUGEINT, 0) AS base
    FROM (
        SELECT *, (sum(gmv) OVER w)::DECIMAL(20, 2) AS gmv_cumulative, lag(gmv) OVER w AS gmv_prev_month
        FROM monthly_totals WINDOW w AS (ORDER BY year_month NULLS LAST)
    )
)
