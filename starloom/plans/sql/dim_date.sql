-- Calendar of the distinct non-blank sale dates.
SELECT
    CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
    d AS full_date,
    CAST(year(d) AS SMALLINT) AS year,
    CAST(quarter(d) AS SMALLINT) AS quarter,
    CAST(month(d) AS SMALLINT) AS month,
    CAST(day(d) AS SMALLINT) AS day,
    CAST(isodow(d) AS SMALLINT) AS day_of_week
FROM (
    SELECT DISTINCT CAST(strptime(sale_date, '%m/%d/%Y') AS DATE) AS d
    FROM raw
    WHERE sale_date IS NOT NULL AND sale_date <> ''
)
