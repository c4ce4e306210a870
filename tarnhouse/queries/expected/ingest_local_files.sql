SELECT
    string_split(file_path, '/')[-1] AS object_key,
    file_path AS source_path,
    count(*) OVER (PARTITION BY object_key) AS n_sources,
    octet_length(file_bytes) AS size_bytes,
    sha256(file_bytes) AS sha256
FROM local_files
WHERE object_key NOT IN ('', '.', '..')
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC, file_path DESC) = 1
