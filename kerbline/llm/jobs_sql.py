"""DuckDB SQL for the exactly specified columns of three corpus jobs. Their model outputs have no SQL equivalent."""

_WORD = r"'[^\x20\x09-\x0D]+'"

# Bitwise CRC-32 of the id's digits, because DuckDB has no built-in CRC-32 function.
_ID_CHECKSUM = """xor(4294967295, list_reduce(
    [4294967295] || flatten([[ascii(digit) >> n & 1 FOR n IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, next: xor(crc >> 1, xor(crc & 1, next) * 3988292384)))"""


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, {_ID_CHECKSUM} % 10 = 0 AS held_out,
        unnest(regexp_extract_all({_ascii_lower("coalesce(text, '')")}, {_WORD}) || [' ']) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1e0) / (n + 0.1e0 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n"""

# Water-filling: each step caps the sources that would exceed the epoch limit at the previous allocation per weight.
MIX_TARGETS = f"""
WITH RECURSIVE
sized AS (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), {_WORD})) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
filling (step, level) AS (
    SELECT 0, 0e0
    UNION ALL
    SELECT step + 1, (1.5e0 * sum(source_size) - sum(if(2 * source_size < weight * level, 2 * source_size, 0)))
        / sum(if(2 * source_size < weight * level, 0, weight))
    FROM filling, sources GROUP BY step HAVING step <= count(*)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM filling)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

URL_RULE_MATCHES = f"""
WITH rules (domain, prefix) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')),
addresses AS (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^?#]*)', 1) AS address FROM pages),
parts AS (
    SELECT page_id, {_ascii_lower("split_part(address, '/', 1)")} AS host, address[length(host) + 1:] AS path
    FROM addresses
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path"""
