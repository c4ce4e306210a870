-- Typed fields of each firm's JSON profile, and a compact JSON summary of them.
-- A field of another JSON type is null. Spark's parser ignores what follows a value, so a profile is read as the
-- first element of an array whose second is its own hash, which only a clean end can reach.
WITH sealed AS (
    SELECT
        firm_id,
        xxhash64(profile_json) AS seal,
        from_json(
            '[' || profile_json || ',' || string(seal) || ']',
            'array<variant>',
            map(
                'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                'maxStringLen', '2147483647', 'maxNestingDepth', '2147483647', 'maxNumLen', '2147483647'
            )
        ) AS pair
    FROM firms
),
profiles AS (
    SELECT firm_id, IF(try_cast(get(pair, 1) AS bigint) = seal, get(pair, 0), NULL) AS profile FROM sealed
),
fields AS (
    SELECT
        firm_id,
        coalesce(schema_of_variant(profile) LIKE 'OBJECT%', false) AS is_object,
        variant_get(profile, '$.listed') AS listed_value,
        variant_get(profile, '$.contact.site') AS site_value,
        try_variant_get(profile, '$.markets', 'array<variant>') AS markets
    FROM profiles
)
SELECT
    firm_id,
    is_object,
    IF(schema_of_variant(listed_value) = 'BOOLEAN', try_cast(listed_value AS boolean), NULL) AS listed,
    IF(schema_of_variant(site_value) = 'STRING', string(site_value), NULL) AS site,
    array_size(markets) AS n_markets,
    IF(schema_of_variant(get(markets, 0)) = 'STRING', string(get(markets, 0)), NULL) AS first_market,
    to_json(struct(firm_id AS id, listed AS listed, n_markets AS markets), map('ignoreNullFields', 'false'))
        AS summary_json
FROM fields
