"""DuckDB reference queries used by the tests to verify the results expressible in SQL."""

from kithbook.llm.quality_rules import STOP_WORDS

_STOP_WORD_LITERALS = ", ".join(
    f"'{word}', '{word.capitalize()}'" for word in sorted(STOP_WORDS)
)

RULE_VERDICTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
words AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT row, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS run
    FROM words WINDOW own AS (PARTITION BY row ORDER BY place)),
repeated AS (FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row, run) > 1),
covered AS (
    SELECT row, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY row),
tallies AS (
    SELECT row, sum(length(word)) AS chars, count_if(word IN ({_STOP_WORD_LITERALS})) AS stop_words
    FROM words GROUP BY row),
counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        coalesce(stop_words, 0) AS n_stop_words,
        len(regexp_extract_all(body, '!')) AS n_exclamations,
        len(lines) AS n_lines,
        len([l FOR l IN lines IF regexp_matches(l, '^[\x20\x09-\x0D]*[-*•‣◦▪]')]) AS n_bullets,
        len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[ \r]*$')]) AS n_ellipses
    FROM texts LEFT JOIN covered USING (row) LEFT JOIN tallies USING (row)),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'n_words' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeat_word_ratio' END,
        CASE WHEN word_chars NOT BETWEEN 3 * greatest(n_words, 1) AND 10 * n_words
            THEN 'mean_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbol_ratio' END,
        CASE WHEN 4 * n_exclamations > n_words THEN 'exclamation_ratio' END,
        CASE WHEN 25 * n_stop_words < greatest(n_words, 1) THEN 'stop_word_ratio' END,
        CASE WHEN 10 * n_dup_lines > 3 * n_lines THEN 'dup_line_ratio' END,
        CASE WHEN 10 * n_bullets > 9 * n_lines THEN 'bullet_line_ratio' END,
        CASE WHEN 10 * n_ellipses > 3 * n_lines THEN 'ellipsis_line_ratio' END) AS failed_rules
    FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM judged
"""
