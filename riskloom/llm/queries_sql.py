"""DuckDB reference implementations of the corpus queries expressible in SQL, for cross-checking on small tables."""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_TERMS = rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_DEDUP = f"""
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, {_LOWER_CASED} AS normalised FROM documents)
WINDOW same_text AS (PARTITION BY normalised)
"""

QUALITY_RULES = f"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM numbered WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
), checked AS (
    SELECT doc_id, source, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 10 * n_symbols > n_words OR 20 * n_dup_lines > n_words
               OR word_chars NOT BETWEEN 2 * n_words AND 12 * n_words AS rule_failed
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS n, count(*) FILTER (rule_failed) AS failures
    FROM checked WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT avg(failures / n) AS mean,
           (var_pop(failures / n) / (mean * (1 - mean)) - avg(1 / n)) / (1 - avg(1 / n)) AS correlation,
           if(isfinite(correlation) AND correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS weight
    FROM hosts
), shrunk AS (
    SELECT source, (failures + mean * weight) / (n + weight) AS host_failure_rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept, rule_failed, host_failure_rate
FROM checked LEFT JOIN shrunk USING (source)
"""

NEAR_DEDUP = f"""
WITH RECURSIVE numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_CASED}, {_WORD}) AS words FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM numbered WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY here, there, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, there FROM reachable JOIN links ON here = other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id)
GROUP BY doc_id
"""

# DuckDB has no CRC-32 function, so compute it bit by bit with the reversed polynomial 0xEDB88320.
_CRC32_OF_WORD = f"""xor({2**32 - 1}, list_reduce(
    [('0x' || hex(encode(word))[2 * i + 1 : 2 * i + 2])::BIGINT FOR i IN range(strlen(word))],
    lambda crc, byte: list_reduce(
        range(8), lambda bits, step: xor(bits >> 1, (bits & 1) * {0xEDB88320}), xor(crc, byte)),
    {2**32 - 1}))"""

IMPORTANCE_RESAMPLING = f"""
WITH words AS (
    SELECT doc_id, false AS in_target, unnest({_TERMS}) AS word FROM documents
    UNION ALL
    SELECT NULL, true, unnest({_TERMS}) FROM benchmark
), features AS (
    FROM words JOIN (SELECT word, {_CRC32_OF_WORD} % 10000 AS bucket FROM words GROUP BY word) USING (word)
), counts AS (
    SELECT bucket, count(*) FILTER (in_target)::DOUBLE AS t, count(*) FILTER (NOT in_target)::DOUBLE AS s
    FROM features GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), weights AS (
    SELECT doc_id, count(*) AS n, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM features JOIN gains USING (bucket) WHERE NOT in_target GROUP BY doc_id
), scored AS (
    SELECT doc_id, coalesce(n, 0) AS n_features, coalesce(mean_gain, 0) AS weight,
           (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform,
           weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score
    FROM documents LEFT JOIN weights USING (doc_id)
), drawn AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20 QUALIFY rank <= 10 * count(*) OVER () // 100
)
SELECT doc_id, n_features, weight, score, rank FROM scored LEFT JOIN drawn USING (doc_id)
"""

LEXICAL_SEARCH = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, unnest({_TERMS}) AS term FROM documents) GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings
), impacts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT AS weight,
           weight * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * n_documents // n_terms))) AS impact
    FROM postings, corpus
), scores AS (
    SELECT item_id, doc_id, sum(impact)::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_TERMS}) AS term FROM benchmark) JOIN impacts USING (term)
    GROUP BY item_id, doc_id HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 50
"""
