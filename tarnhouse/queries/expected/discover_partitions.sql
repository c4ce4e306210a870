WITH partitions AS (
    SELECT
        string_split(object_key, '/')[1] AS dataset,
        string_split(object_key, '/')[2:-2] AS segments,
        count(*) AS n_files,
        sum(size_bytes)::BIGINT AS total_bytes
    FROM lake_objects
    WHERE zone_name = 'gold' AND object_key LIKE '%/%/%.parquet' AND NOT regexp_matches(object_key, '(^|/)[._]')
    GROUP BY ALL
),
levels AS (
    SELECT *, unnest(segments) AS segment, generate_subscripts(segments, 1)::INTEGER AS level
    FROM partitions
    WHERE list_min([strpos(name, '=') FOR name IN segments]) > 1
)
SELECT
    dataset,
    array_to_string(segments, '/') AS partition_path,
    level,
    split_part(segment, '=', 1) AS col_name,
    CASE WHEN written <> '__HIVE_DEFAULT_PARTITION__' THEN coalesce(array_to_string([
        CASE WHEN piece LIKE '\%__' ESCAPE '\' THEN chr(('0x' || piece[2:])::INTEGER) ELSE piece END
        FOR piece IN regexp_extract_all(written, '(?s)%[0-9A-Fa-f]{2}|.')
    ], ''), '') END AS col_value,
    n_files,
    total_bytes
FROM (SELECT *, substr(segment, strpos(segment, '=') + 1) AS written FROM levels)
