"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""


def crc32_sql(text: str) -> str:
    """Return a SQL expression that computes the CRC-32 of the UTF-8 bytes of ``text``, bit by bit."""
    hex_bytes = f"regexp_extract_all(hex(encode({text})), '..')"
    round_inputs = f"flatten([[('0x' || pair)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR pair IN {hex_bytes}])"
    reducer = f"lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * {0xEDB88320})"
    return f"xor(list_reduce({round_inputs}, {reducer}, {0xFFFFFFFF}), {0xFFFFFFFF})"


WITHOUT_BOILERPLATE = r"""
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text, count(*) OVER (PARTITION BY source) AS host_pages
    FROM documents
), lines AS (
    SELECT page, source, host_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM pages)
), marked AS (
    SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AND holders >= 3 AND holders / host_pages > 0.01 AS removed
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, line) AS holders FROM lines)
), cleaned AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') AS text,
        count(*) FILTER (removed) AS n_lines_removed
    FROM marked GROUP BY page
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM pages LEFT JOIN cleaned USING (page)
"""

QUALITY_VERDICTS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT page, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM (SELECT page, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW onward AS (PARTITION BY page ORDER BY place)
), repeats AS (
    SELECT page, count(DISTINCT place + step) AS covered
    FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY page, phrase) > 1),
        range(3) AS steps(step)
    GROUP BY page
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
        base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * len(lines)
            OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS rule_failed
    FROM split LEFT JOIN repeats USING (page)
), hosts AS (
    SELECT host, count(*) AS host_docs, count(*) FILTER (rule_failed) AS failures FROM measured GROUP BY host
), prior AS (
    SELECT mean, (variance / nullif(mean * (1 - mean), 0) - chance) / nullif(1 - chance, 0) AS correlation,
        CASE WHEN correlation > 0 THEN least(greatest(1 / correlation - 1, 2), 1000) ELSE 1000 END AS strength
    FROM (
        SELECT avg(failures / host_docs) AS mean, var_samp(failures / host_docs) AS variance,
            avg(1 / host_docs) AS chance
        FROM hosts
    )
), rates AS (
    SELECT host, host_docs, round((failures + mean * strength) / (host_docs + strength), 10) AS host_failure_rate
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND host_failure_rate <= 0.5 AS kept, rule_failed, measured.host, host_docs, host_failure_rate
FROM measured JOIN rates ON measured.host IS NOT DISTINCT FROM rates.host
"""

NEAREST_VECTORS = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.row_no, query.vec_id AS query_id, other.vec_id,
        list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.row_no <> other.row_no WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

IMPORTANCE_SAMPLE = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS page, *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_target FROM documents UNION ALL SELECT NULL, text, true FROM benchmark)
), features AS MATERIALIZED (
    SELECT page, is_target, feature FROM (
        SELECT page, is_target, unnest([word, word || ' ' || following]) AS feature
        FROM (SELECT page, is_target, unnest(words) AS word, unnest(words[2:]) AS following FROM texts)
    ) WHERE feature IS NOT NULL
), hashed AS MATERIALIZED (
    SELECT page, is_target, bucket FROM features JOIN (
        SELECT feature, {crc32_sql("feature")} % 10000 AS bucket FROM (SELECT DISTINCT feature FROM features)
    ) USING (feature)
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000)::DOUBLE / ((s + 1) * (sum(t) OVER () + 10000)::DOUBLE))) AS gain
    FROM (SELECT bucket, count(*) FILTER (NOT is_target) AS s, count(*) FILTER (is_target) AS t FROM hashed GROUP BY 1)
), weights AS (
    SELECT page, count(*) AS features, floor(sum(gain) / count(*))::BIGINT AS mean
    FROM hashed JOIN gains USING (bucket) GROUP BY page
), scored AS (
    SELECT doc_id, coalesce(features, 0) AS n_features, coalesce(mean, 0) AS weight, len(words) >= 20 AS eligible,
        ('0x' || sha256(concat('7:', doc_id))[:8])::BIGINT::DOUBLE AS draw,
        weight + floor(-1000 * ln(-ln((draw + 0.5) / 4294967296)))::BIGINT AS score
    FROM texts LEFT JOIN weights USING (page) WHERE NOT is_target
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY eligible ORDER BY score DESC, doc_id NULLS LAST) AS place,
        25 * count(*) OVER (PARTITION BY eligible) // 100 AS quota
    FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN eligible AND place <= quota THEN place END AS rank FROM placed
"""
