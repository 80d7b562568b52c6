-- Rows of every CSV upload under the upload prefix (DuckDB dialect).
WITH csv AS (
    SELECT * FROM landed_lines WHERE starts_with(path, 'gs://grocery-landing-test/uploads/') AND path LIKE '%.csv'
), headers AS (
    SELECT path, string_split(value, ',') AS header FROM csv WHERE line_no = 1
)
SELECT c.path, c.line_no,
    string_split(c.value, ',')[list_position(h.header, 'vendor')] AS vendor,
    string_split(c.value, ',')[list_position(h.header, 'gln')] AS gln
FROM csv c JOIN headers h USING (path)
WHERE c.line_no > 1 AND c.value <> ''
