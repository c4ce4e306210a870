SELECT
    file_path AS object_key,
    octet_length(file_bytes) AS size_bytes,
    (len(segments) - 1)::INTEGER AS depth,
    CASE WHEN contains(substr(segments[-1], 2), '.') THEN lower(string_split(file_path, '.')[-1]) END AS extension
FROM (SELECT *, string_split(file_path, '/') AS segments FROM local_files)
WHERE NOT list_has_any(segments, ['', '.', '..'])
