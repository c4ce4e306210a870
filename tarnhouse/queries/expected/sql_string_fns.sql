SELECT
    research_id,
    trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g'), ' ') AS clean_title,
    length(clean_title)::INTEGER AS title_chars,
    (CASE WHEN clean_title = '' THEN 0 ELSE len(string_split(clean_title, ' ')) END)::INTEGER AS n_words,
    string_split(clean_title, ' ')[1] AS first_word,
    nullif(regexp_extract(notes, 'GR-([0-9]{5})([^0-9]|$)', 1), '') AS grant_no,
    regexp_replace(substr(notes, 1, 20), '[\r\n]', ' ', 'g') AS note_start
FROM research
