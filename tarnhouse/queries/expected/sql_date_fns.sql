SELECT
    research_id,
    date_trunc('month', started_on)::DATE AS month_start,
    quarter(started_on)::INTEGER AS quarter_no,
    weekofyear(started_on)::INTEGER AS iso_week,
    isodow(started_on)::INTEGER AS iso_weekday,
    (started_on + INTERVAL 6 MONTHS)::DATE AS review_on,
    (ended_on - started_on)::INTEGER AS duration_days,
    date_trunc('hour', updated_at) AS updated_hour
FROM research
WHERE started_on IS NOT NULL
