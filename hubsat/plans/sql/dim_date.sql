-- Every day of the calendar; the newest order snapshot tells the current month.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date_day, year(d) AS year, quarter(d) AS quarter_of_year, month(d) AS month_of_year,
    day(d) AS day_of_month, isodow(d) AS day_of_week_num, dayofyear(d) AS day_of_year, week(d) AS week_of_year,
    strftime(d, '%a') AS day_name, strftime(d, '%b') AS month_name, isodow(d) >= 6 AS is_weekend,
    coalesce(date_trunc('month', d) = (SELECT date_trunc('month', max(snapshot_ts)) FROM order_snapshots), false) AS is_current_month
FROM (SELECT DATE '2020-01-01' + CAST(n AS INTEGER) AS d FROM range(2190) t(n))
ORDER BY date_key
