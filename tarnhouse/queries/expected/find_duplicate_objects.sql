SELECT
    etag,
    size_bytes,
    count(*) AS n_copies,
    count(DISTINCT zone_name)::INTEGER AS n_zones,
    size_bytes * (count(*) - 1) AS wasted_bytes,
    first(zone_name ORDER BY modified_at NULLS LAST, zone_name, object_key) AS first_zone,
    first(object_key ORDER BY modified_at NULLS LAST, zone_name, object_key) AS first_key
FROM lake_objects
WHERE etag IS NOT NULL AND size_bytes > 0
GROUP BY etag, size_bytes
HAVING count(*) > 1
