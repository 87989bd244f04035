-- Days from creation to load, per creation month.
WITH lagged AS (
    SELECT strftime(order_created_date, '%Y-%m') AS report_period,
           CAST(load_dttm AS DATE) - order_created_date AS lag
    FROM f_order
)
SELECT report_period,
       CAST(count(*) AS BIGINT) AS orders,
       avg(lag) AS mean_lag,
       quantile_cont(lag, 0.5) AS median_lag,
       CAST(max(lag) AS INTEGER) AS max_lag,
       count_if(lag > 30) / count(*) AS late_share
FROM lagged
GROUP BY report_period
