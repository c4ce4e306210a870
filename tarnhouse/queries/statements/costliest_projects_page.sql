-- One page of the projects by falling spend: :page_size rows after the first :skipped.
-- Each task keeps only its best rows up to the end of the page, and only the page itself is numbered.
WITH page AS (
    SELECT research_id, firm_id, title, spend
    FROM research
    ORDER BY spend DESC NULLS LAST, research_id
    LIMIT :page_size OFFSET :skipped
)
SELECT :skipped + row_number() OVER (ORDER BY spend DESC NULLS LAST, research_id) AS place, * FROM page
