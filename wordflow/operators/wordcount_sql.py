"""Reference SQL (DuckDB dialect) for the word-count reports.

Each constant states, in plain SQL over a ``text_lines`` view, what the
matching function of :mod:`wordflow.operators.wordcount` returns. The tests run
both and compare. ``LINE_WORDS`` spells out the word rules once: drop one
trailing CR, split at single spaces keeping leading and inner empty pieces but
not trailing ones, keep ASCII letters, lower-case.
"""

LINE_WORDS = r"""
lines AS (
    SELECT *, regexp_replace(value, '\r$', '') AS t FROM text_lines
),
tokens AS (
    SELECT *, unnest(CASE WHEN t = '' THEN ['']
                          WHEN rtrim(t, ' ') = '' THEN []::VARCHAR[]
                          ELSE string_split(rtrim(t, ' '), ' ') END) AS token
    FROM lines
),
words AS (
    SELECT *, lower(regexp_replace(token, '[^a-zA-Z]', '', 'g')) AS word FROM tokens
)
"""

WORD_COUNT_SQL = f"""
WITH {LINE_WORDS}
SELECT word, count(*)::BIGINT AS cnt FROM words GROUP BY word
"""

WORD_COUNT_PER_FILE_SQL = f"""
WITH {LINE_WORDS}
SELECT path, word, count(*)::BIGINT AS cnt FROM words GROUP BY path, word
"""

WORD_COUNT_BY_LANDING_DAY_SQL = f"""
WITH {LINE_WORDS}
SELECT CAST(landed_ts AS DATE) AS day, word, count(*)::BIGINT AS cnt
FROM words GROUP BY 1, 2
"""

TOP_WORDS_SQL = f"""
WITH {LINE_WORDS},
counts AS (SELECT word, count(*)::BIGINT AS cnt FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM counts QUALIFY rank <= 100
"""

TOP_WORDS_PER_FILE_SQL = f"""
WITH {LINE_WORDS},
counts AS (SELECT path, word, count(*)::BIGINT AS cnt FROM words GROUP BY path, word)
SELECT path,
       CAST(row_number() OVER (PARTITION BY path ORDER BY cnt DESC, word) AS INTEGER) AS rank,
       word, cnt
FROM counts QUALIFY rank <= 10
"""

DOCUMENT_FREQUENCY_SQL = f"""
WITH {LINE_WORDS}
SELECT word, count(DISTINCT path)::BIGINT AS files, count(*)::BIGINT AS cnt
FROM words GROUP BY word
"""

TFIDF_PER_FILE_SQL = f"""
WITH {LINE_WORDS},
counts AS (SELECT path, word, count(*) AS cnt FROM words GROUP BY path, word),
file_words AS (SELECT path, sum(cnt) AS total FROM counts GROUP BY path),
doc_freq AS (SELECT word, count(*) AS files FROM counts GROUP BY word),
n AS (SELECT count(DISTINCT path) AS n FROM text_lines)
SELECT c.path, c.word,
       c.cnt / f.total AS tf,
       ln(n.n / d.files) AS idf,
       (c.cnt / f.total) * ln(n.n / d.files) AS tfidf
FROM counts c JOIN file_words f USING (path) JOIN doc_freq d USING (word), n
"""

DISTINCT_WORD_COUNT_SQL = f"""
WITH {LINE_WORDS}
SELECT count(DISTINCT word)::BIGINT AS words, count(*)::BIGINT AS tokens FROM words
"""

HEAVY_HITTER_WORDS_SQL = f"""
WITH {LINE_WORDS},
counts AS (SELECT word, count(*)::BIGINT AS cnt FROM words GROUP BY word)
SELECT word, cnt AS est_cnt FROM counts
WHERE cnt >= 0.002 * (SELECT sum(cnt) FROM counts)
"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
WITH {LINE_WORDS}
SELECT CAST(length(word) AS INTEGER) AS length, count(DISTINCT word)::BIGINT AS words,
       count(*)::BIGINT AS cnt
FROM words GROUP BY 1
"""

CLEANING_LOSS_REPORT_SQL = f"""
WITH {LINE_WORDS}
SELECT token, lower(regexp_replace(token, '[^a-zA-Z]', '', 'g')) AS cleaned,
       count(*)::BIGINT AS cnt
FROM tokens WHERE regexp_matches(token, '[^a-zA-Z]') GROUP BY token
"""

#: The non-empty cleaned words of every line, in order.
LINE_LISTS = r"""
lines AS (SELECT line_id, path, line_no, regexp_replace(value, '\r$', '') AS t FROM text_lines),
line_lists AS (
    SELECT line_id, path, line_no,
           list_filter(
               list_transform(CASE WHEN t = '' THEN ['']
                                   WHEN rtrim(t, ' ') = '' THEN []::VARCHAR[]
                                   ELSE string_split(rtrim(t, ' '), ' ') END,
                              lambda x: lower(regexp_replace(x, '[^a-zA-Z]', '', 'g'))),
               lambda w: w <> '') AS ws
    FROM lines
)
"""

BIGRAM_COUNTS_SQL = f"""
WITH {LINE_LISTS},
pairs AS (
    SELECT ws[i] AS first, ws[i + 1] AS second
    FROM line_lists, range(1, len(ws)) AS r(i)
)
SELECT first, second, count(*)::BIGINT AS cnt FROM pairs GROUP BY first, second
"""

WORD_POSITION_INDEX_SQL = f"""
WITH {LINE_LISTS},
words AS (SELECT ws[i] AS word, line_id, path, line_no, i::INT AS place FROM line_lists, range(1, len(ws) + 1) AS r(i))
SELECT word, line_id, path, line_no, list(place ORDER BY place) AS positions FROM words GROUP BY ALL
"""

VOCABULARY_GROWTH_SQL = f"""
WITH {LINE_WORDS},
day_words AS (SELECT DISTINCT CAST(landed_ts AS DATE) AS day, word FROM words),
first_day AS (SELECT word, min(day) AS day FROM day_words GROUP BY word),
days AS (SELECT DISTINCT CAST(landed_ts AS DATE) AS day FROM text_lines),
per_day AS (
    SELECT d.day,
           (SELECT count(*) FROM day_words w WHERE w.day = d.day)::BIGINT AS words,
           (SELECT count(*) FROM first_day f WHERE f.day = d.day)::BIGINT AS new_words
    FROM days d
)
SELECT day, words, new_words,
       sum(new_words) OVER (ORDER BY day)::BIGINT AS vocabulary
FROM per_day
"""

DUPLICATE_LINES_SQL = r"""
SELECT regexp_replace(value, '\r$', '') AS text, count(*)::BIGINT AS occurrences,
       count(DISTINCT path)::BIGINT AS files, min(line_id) AS first_line_id
FROM text_lines GROUP BY 1 HAVING count(*) >= 2
"""

FILE_LINE_STATS_SQL = r"""
WITH lines AS (SELECT *, regexp_replace(value, '\r$', '') AS t FROM text_lines)
SELECT path, min(landed_ts) AS landed_ts, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE t = '')::BIGINT AS empty_lines,
       count(*) FILTER (WHERE t <> '' AND rtrim(t, ' ') = '')::BIGINT AS blank_lines,
       count(*) FILTER (WHERE ends_with(value, chr(13)))::BIGINT AS crlf_lines,
       sum(CASE WHEN t = '' THEN 1 WHEN rtrim(t, ' ') = '' THEN 0
                ELSE len(string_split(rtrim(t, ' '), ' ')) END)::BIGINT AS tokens,
       sum(length(t))::BIGINT AS chars,
       CAST(max(length(t)) AS INTEGER) AS max_line_chars
FROM lines GROUP BY path
"""

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS rows FROM text_lines"

ROWS_PER_PARTITION_SQL = """
SELECT CAST(r.p AS INTEGER) AS partition, count(l.line_id)::BIGINT AS rows
FROM range(8) AS r(p) LEFT JOIN text_lines l ON l.line_id % 8 = r.p
GROUP BY r.p
"""

DOCUMENT_WORD_COUNT_SQL = r"""
WITH lines AS (
    SELECT unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS t FROM documents
),
tokens AS (
    SELECT unnest(CASE WHEN t = '' THEN ['']
                       WHEN rtrim(t, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(t, ' '), ' ') END) AS token
    FROM lines
)
SELECT lower(regexp_replace(token, '[^a-zA-Z]', '', 'g')) AS word, count(*)::BIGINT AS cnt
FROM tokens GROUP BY 1
"""

QUANTITY_BY_RETURN_FLAG_SQL = """
SELECT l_returnflag, count(*)::BIGINT AS rows, sum(l_quantity) AS total
FROM lineitem GROUP BY l_returnflag
"""
