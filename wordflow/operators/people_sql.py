"""Reference SQL (DuckDB dialect) for the people and users reports.

Views: ``people`` (person_id, name, age, salary; some rows loaded twice) and
``users`` (user_id, name, team, scores, profile).
"""

DISTINCT_PEOPLE = "(SELECT DISTINCT person_id, name, age, salary FROM people)"

PEOPLE_SALARY_FILTER_SQL = "SELECT * FROM people WHERE salary > 3500"

PEOPLE_DEDUP_SQL = f"SELECT * FROM {DISTINCT_PEOPLE}"

CONFORM_PERSON_SCHEMA_SQL = "SELECT name, CAST(salary AS FLOAT) AS salary FROM people"

FIRST_ROWS_SQL = "SELECT * FROM people ORDER BY person_id LIMIT 100"

TOP_EARNERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY salary DESC, person_id) AS INTEGER) AS rank,
       person_id, name, salary
FROM {DISTINCT_PEOPLE} WHERE salary IS NOT NULL
QUALIFY rank <= 100
"""

SALARY_BY_AGE_BAND_SQL = f"""
SELECT CASE WHEN age BETWEEN 0 AND 120 THEN CAST(10 * floor(age / 10) AS INTEGER) END AS band,
       count(*)::BIGINT AS people, count(salary)::BIGINT AS with_salary,
       avg(salary) AS avg_salary, min(salary) AS min_salary, max(salary) AS max_salary
FROM {DISTINCT_PEOPLE} GROUP BY 1
"""

COLUMN_PROFILE_SQL = """
SELECT 'person_id' AS "column", count(*)::BIGINT AS rows, (count(*) - count(person_id))::BIGINT AS nulls,
       count(DISTINCT person_id)::BIGINT AS distinct_values FROM people
UNION ALL
SELECT 'name', count(*), count(*) - count(name), count(DISTINCT name) FROM people
UNION ALL
SELECT 'age', count(*), count(*) - count(age), count(DISTINCT age) FROM people
UNION ALL
SELECT 'salary', count(*), count(*) - count(salary), count(DISTINCT salary) FROM people
"""

PEOPLE_USERS_LEFT_JOIN_SQL = """
SELECT p.person_id, p.name, p.age, p.salary, u.name AS right_name, u.user_id, u.team, u.scores, u.profile
FROM people p LEFT JOIN users u ON p.name = u.name
"""

PEOPLE_USERS_JOIN_NORMALIZED_SQL = f"""
WITH p AS (
    SELECT person_id, name,
           nullif(lower(regexp_replace(trim(name, ' '), ' +', ' ', 'g')), '') AS k
    FROM {DISTINCT_PEOPLE}
),
u AS (
    SELECT user_id, name AS user_name, team,
           nullif(lower(regexp_replace(trim(name, ' '), ' +', ' ', 'g')), '') AS k
    FROM users
)
SELECT p.person_id, p.name, u.user_id, u.user_name, u.team FROM p LEFT JOIN u ON p.k = u.k
"""

PEOPLE_WITHOUT_USERS_SQL = f"""
SELECT * FROM {DISTINCT_PEOPLE} p
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.name = p.name)
"""

TEAM_SCORE_STATS_SQL = """
WITH s AS (SELECT user_id, team, unnest(scores) AS score FROM users)
SELECT u.team, count(*)::BIGINT AS users,
       (SELECT count(s.score) FROM s WHERE s.team IS NOT DISTINCT FROM u.team)::BIGINT AS scores,
       (SELECT avg(s.score) FROM s WHERE s.team IS NOT DISTINCT FROM u.team) AS avg_score,
       (SELECT min(s.score) FROM s WHERE s.team IS NOT DISTINCT FROM u.team) AS min_score,
       (SELECT max(s.score) FROM s WHERE s.team IS NOT DISTINCT FROM u.team) AS max_score
FROM users u GROUP BY u.team
"""

USER_SCORES_FLAT_SQL = """
SELECT user_id, CAST(i AS INTEGER) AS pos, scores[i] AS score
FROM users, range(1, len(scores) + 1) AS r(i)
WHERE scores IS NOT NULL
"""

PARQUET_SCAN_USERS_SQL = "SELECT * FROM users"

SQL_TEAM_SALARY_REPORT_SQL = """
SELECT u.team, count(*)::BIGINT AS pairs, avg(p.salary) AS avg_salary, max(p.salary) AS max_salary
FROM people p JOIN users u ON p.name = u.name
GROUP BY u.team
"""

COLUMN_TOTAL_SQL = "SELECT sum(salary)::BIGINT AS total, count(*)::BIGINT AS rows FROM people"
