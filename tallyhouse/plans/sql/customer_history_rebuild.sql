WITH snapshot_times AS (SELECT (date_day + 1)::TIMESTAMP AS valid_from FROM dim_dates)
SELECT * FROM ($scd_customers)
