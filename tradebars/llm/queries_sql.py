"""DuckDB SQL equivalents of two queries in :mod:`tradebars.llm.queries`."""

SUBSTRING_DEDUP = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20),
repeats AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

DECONTAMINATION = f"""
WITH items AS (
    SELECT item_id, words, least(len(words), 10) AS width,
           unnest(range(1, greatest(len(words) - 8, 2))) AS place
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0),
wanted AS (SELECT item_id, width, words[place:place + width - 1] AS phrase FROM items),
split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS following
    FROM placed),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM (SELECT *, following[:width] AS phrase FROM ahead, (SELECT DISTINCT width FROM wanted))
    JOIN wanted USING (width, phrase)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id)
"""
