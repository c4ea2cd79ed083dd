"""Brute-force DuckDB SQL reference implementations of some of ``queries``, without indexes, fingerprints or filters."""

from string import ascii_lowercase, ascii_uppercase

_TEXTS = "texts AS (SELECT doc_id, coalesce(max(text), '') AS text FROM documents WHERE doc_id IS NOT NULL GROUP BY 1)"
_LOWERED = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DEDUP = rf"""
WITH {_TEXTS}
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(normalized) AS text_sha256
FROM (SELECT doc_id, regexp_replace(text, '[\x20\x09-\x0D]+', ' ', 'g') AS normalized FROM texts)
WINDOW copies AS (PARTITION BY normalized)"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE {_TEXTS},
split AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM texts),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst FROM sized a JOIN sized b USING (shingle)
    GROUP BY 1, 2, a.n_shingles, b.n_shingles HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, dst FROM reached JOIN links ON other = src)
SELECT doc_id, n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL"""

BENCHMARK_CONTAMINATION = f"""
WITH {_TEXTS},
split AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM texts),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
    SELECT doc_id, place, list(word) OVER ten AS run FROM placed
    WINDOW ten AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
windows AS (
    SELECT item_id::varchar AS item, words[start : start + 9] AS wanted
    FROM (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
         unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(wanted))) AS place
    FROM runs JOIN windows ON run[1] = wanted[1] AND run[1 : len(wanted)] = wanted),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_hit, n_items, items_sha256, n_hit > 0 AS contaminated
FROM split JOIN totals USING (doc_id)"""

# DuckDB has no CRC-32 function, so the checksum is computed bit by bit using the reversed polynomial.
IMPORTANCE_SAMPLE = f"""
WITH {_TEXTS},
words AS (SELECT doc_id, unnest({_ALPHANUMERIC_WORDS}) AS word FROM texts),
wanted AS (SELECT unnest({_ALPHANUMERIC_WORDS}) AS word FROM benchmark),
digits AS (SELECT word, hex(encode(word)) AS hex FROM (SELECT word FROM words UNION SELECT word FROM wanted)),
bits AS (
    SELECT word,
           [(('0x' || hex[n // 8 * 2 + 1 : n // 8 * 2 + 2])::bigint >> n % 8) & 1 FOR n IN range(4 * len(hex))] AS bits
    FROM digits),
buckets AS (
    SELECT word, xor(4294967295, list_reduce(
        [4294967295] || bits, lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384))) % 10000 AS bucket
    FROM bits),
in_corpus AS (SELECT bucket, count(*) AS s FROM words JOIN buckets USING (word) GROUP BY 1),
in_target AS (SELECT bucket, count(*) AS t FROM wanted JOIN buckets USING (word) GROUP BY 1),
gains AS (
    SELECT bucket, floor(1000 * ln((coalesce(t, 0) + 1)::double * (SELECT count(*) + 10000 FROM words)
                                   / ((s + 1)::double * (SELECT count(*) + 10000 FROM wanted)))) AS gain
    FROM in_corpus LEFT JOIN in_target USING (bucket)),
weights AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::bigint AS weight
    FROM texts LEFT JOIN (FROM words JOIN buckets USING (word) JOIN gains USING (bucket)) USING (doc_id) GROUP BY 1),
scores AS (
    SELECT *, weight + floor(
        -1000 * ln(-ln((('0x' || sha256('2024:' || doc_id)[:8])::bigint + 0.5::double) / 4294967296)))::bigint AS score
    FROM weights),
drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank FROM scores WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10)
FROM scores LEFT JOIN drawn USING (doc_id)"""
