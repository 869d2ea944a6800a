"""The corpus queries that DuckDB SQL can state over the input tables. The tests compare the two."""

from pedalcast.llm.url_filter import VOCABULARY, Term

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(bare) AS text_sha256
FROM (SELECT *, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS bare FROM documents)
WINDOW preferred AS (PARTITION BY bare ORDER BY length(whole) DESC, doc_id NULLS LAST)"""


def _term_weight_sql(term: Term) -> str:
    found = (
        f"regexp_matches(plain, '{'|'.join(term.forms)}')"
        if term.anywhere
        else f"words && {list(term.forms)}"
    )
    return f"IF({found}, {term.weight}, 0)::DOUBLE"


URL_VERDICTS_SQL = rf"""
WITH parts AS (
    SELECT page_id, coalesce(url, '') AS address, regexp_extract(address, '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(address, '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           lower(coalesce(try(url_decode(address)), address)) AS plain, regexp_extract_all(plain, '\pL+') AS words
    FROM pages),
judged AS (
    SELECT *, [{", ".join(map(_term_weight_sql, VOCABULARY))}] AS weights,
           CASE WHEN '.' || host LIKE '%.example.org' AND path LIKE '/en/1%' THEN ['example.org/en/1', 'block']
                WHEN '.' || host LIKE '%.example.org' AND path LIKE '/es/%' THEN ['example.org/es/', 'block']
                WHEN '.' || host LIKE '%.org' AND path LIKE '/%' THEN ['org/', 'allow']
                WHEN '.' || host LIKE '%.com' AND path LIKE '/fr/%' THEN ['com/fr/', 'allow']
                WHEN '.' || host LIKE '%.com' AND path LIKE '/de/%' THEN ['com/de/', 'block'] END AS ruling
    FROM parts)
SELECT page_id, host, path, ruling[1] AS rule,
       coalesce(ruling[2], IF(list_sum(weights) >= 1, 'block', 'allow')) AS verdict,
       len([weight FOR weight IN weights IF weight >= 1])::INTEGER AS strict_hits,
       len([weight FOR weight IN weights IF weight > 0 AND weight < 1])::INTEGER AS soft_hits,
       list_sum(weights) AS term_weight
FROM judged"""

SOURCE_SIZES_SQL = r"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size, source
FROM (SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)"""
