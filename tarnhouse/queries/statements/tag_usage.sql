-- How each tag of the colours is used, and the tag that it goes with most.
-- Partners are read off each colour's own short list, once per distinct list; colours are never joined to colours.
WITH tagged AS (
    SELECT array_distinct(filter(transform(tag_list, tag -> lower(trim(tag))), tag -> tag <> '')) AS tags, swatch.finish
    FROM colors
    WHERE size(tag_list) > 0
),
usage AS (
    SELECT tag, count(*) AS n_colors, count_if(place = 0) AS n_first, sort_array(collect_set(finish)) AS finishes
    FROM tagged
    LATERAL VIEW posexplode(tags) AS place, tag
    GROUP BY tag
),
shared AS (
    SELECT tag, partner, sum(n) AS n_shared
    FROM (SELECT sort_array(tags) AS tags, count(*) AS n FROM tagged GROUP BY ALL)
    LATERAL VIEW explode(tags) AS tag
    LATERAL VIEW explode(array_remove(tags, tag)) AS partner
    GROUP BY tag, partner
),
best AS (
    SELECT tag, min_by(partner, struct(-n_shared, partner)) AS top_partner, max(n_shared) AS n_shared
    FROM shared
    GROUP BY tag
)
SELECT tag, n_colors, n_first, finishes, top_partner, coalesce(n_shared, 0) AS n_shared
FROM usage LEFT JOIN best USING (tag)
