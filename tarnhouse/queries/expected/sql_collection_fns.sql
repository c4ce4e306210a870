WITH listed AS (
    SELECT
        oid,
        swatch.finish AS finish,
        lower(trim(unnest(tag_list), ' ')) AS tag,
        generate_subscripts(tag_list, 1) AS place
    FROM colors
),
tagged AS (
    SELECT oid, finish, tag, min(place) = min(min(place)) OVER (PARTITION BY oid) AS is_first
    FROM listed
    WHERE tag <> ''
    GROUP BY oid, finish, tag
),
partners AS (
    SELECT own.tag, other.tag AS top_partner, count(*) AS n_shared
    FROM tagged own JOIN tagged other ON own.oid = other.oid AND own.tag <> other.tag
    GROUP BY own.tag, other.tag
    QUALIFY row_number() OVER (PARTITION BY own.tag ORDER BY count(*) DESC, other.tag) = 1
)
SELECT
    tag,
    count(*) AS n_colors,
    count(*) FILTER (is_first) AS n_first,
    list_sort(list_distinct(list(finish))) AS finishes,
    any_value(top_partner) AS top_partner,
    coalesce(any_value(n_shared), 0) AS n_shared
FROM tagged LEFT JOIN partners USING (tag)
GROUP BY tag
