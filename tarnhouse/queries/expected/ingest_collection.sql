SELECT
    oid,
    color,
    hex_value AS value,
    tag_list AS tags,
    swatch.finish AS finish,
    swatch.opacity AS opacity,
    uses,
    strftime(added_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS added_text
FROM colors
