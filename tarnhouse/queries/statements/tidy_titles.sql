-- Tidied project titles, and the first grant number in the notes.
SELECT
    research_id,
    trim(regexp_replace(lower(title), r'[ \t\r\n]+', ' ')) AS clean_title,
    length(clean_title) AS title_chars,
    IF(title_chars = 0, 0, 1 + title_chars - length(replace(clean_title, ' '))) AS n_words,
    substring_index(clean_title, ' ', 1) AS first_word,
    nullif(regexp_extract(notes, 'GR-([0-9]{5})(?![0-9])', 1), '') AS grant_no,
    translate(left(notes, 20), '\r\n', '  ') AS note_start
FROM research
