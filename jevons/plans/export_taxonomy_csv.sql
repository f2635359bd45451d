-- Parsed catalogue rows as exported, NULL parent as empty text.
WITH lines AS (
  SELECT doc_id, CAST(i AS INTEGER) AS line_no, string_split(text, chr(10))[i] AS line
  FROM taxonomy_docs, range(1, len(string_split(text, chr(10))) + 1) r(i)),
kept AS (
  SELECT doc_id, line_no, line, regexp_replace(line, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS tl FROM lines
  WHERE regexp_replace(line, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') <> '' AND NOT contains(line, '续表') AND regexp_matches(line, '[0-9]{8}')),
fields AS (
  SELECT doc_id, line_no, line,
         rpad(regexp_extract(line, '([0-9]{8,10})', 1), 10, '0') AS code,
         regexp_split_to_array(tl, '[\s\x{0B}\x{85}\p{Z}]{2,}') AS parts
  FROM kept),
rows1 AS (
  SELECT doc_id, line_no, code,
         regexp_replace(regexp_replace(parts[1], '\([0-9]+\)', '', 'g'), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS name,
         regexp_replace(replace(coalesce(parts[2], ''), '　', ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS unit,
         coalesce(TRY_CAST(nullif(regexp_extract(parts[1], '\(([0-9]+)\)', 1), '') AS INTEGER), 0) AS required,
         CASE WHEN code LIKE '%00000000' THEN 1 WHEN code LIKE '%000000' THEN 2
              WHEN code LIKE '%0000' THEN 3 WHEN code LIKE '%00' THEN 4 ELSE 5 END AS level
  FROM fields),
parsed AS (
  SELECT r.*, (
    SELECT CASE WHEN q.level = r.level - 1 THEN q.code END FROM rows1 q
    WHERE q.doc_id = r.doc_id AND q.line_no < r.line_no AND q.level < r.level
    ORDER BY q.line_no DESC LIMIT 1) AS parent_code
  FROM rows1 r)
SELECT code, name, unit, required, level, coalesce(parent_code, '') AS parent_code FROM parsed ORDER BY doc_id, line_no
