-- Calendar fields, durations and review dates of projects.
-- The hour is rebuilt from its day because date_trunc would pass through the session's time zone.
SELECT
    research_id,
    trunc(started_on, 'MONTH') AS month_start,
    quarter(started_on) AS quarter_no,
    weekofyear(started_on) AS iso_week,
    weekday(started_on) + 1 AS iso_weekday,
    add_months(started_on, 6) AS review_on,
    datediff(ended_on, started_on) AS duration_days,
    timestampadd(HOUR, hour(updated_at), CAST(date(updated_at) AS timestamp_ntz)) AS updated_hour
FROM research
WHERE started_on IS NOT NULL
