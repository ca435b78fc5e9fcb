-- Each document's group of near copies, by listing every pair that shares a shingle. Ids are taken to be distinct.
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest([words[i + 1:i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
  FROM worded WHERE len(words) > 0
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
  SELECT a.doc_id, b.doc_id AS other
  FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable AS (
  SELECT doc_id, doc_id AS other FROM documents
  UNION
  SELECT r.doc_id, l.other FROM reachable r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id,
  (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
  min(other) AS component_id,
  (SELECT count(*) FROM links l WHERE l.doc_id = r.doc_id) AS n_links
FROM reachable r GROUP BY doc_id
