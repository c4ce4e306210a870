SELECT * REPLACE (
    CASE WHEN regexp_full_match(project_code, '[+-]?[0-9]+') THEN TRY_CAST(project_code AS BIGINT) END AS project_code,
    nullif(title, '') AS title,
    nullif(discipline, '') AS discipline,
    nullif(stage, '') AS stage,
    spend::DOUBLE AS spend,
    nullif(notes, '') AS notes
)
FROM research
