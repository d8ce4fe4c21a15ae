WITH raw AS (
    SELECT *, [c_ab, d_ab, c_ba, d_ba, s_ab, s_ba] AS counters FROM interactions
), good AS (
    SELECT *, [c_ab, d_ab, c_ba, d_ba, s_ab, s_ba] AS counters FROM valid_rows
), counts(rule, n_rows) AS (
    SELECT 'null_id', count(*) FROM raw WHERE a IS NULL OR b IS NULL
    UNION ALL
    SELECT 'null_group', count(*) FROM raw WHERE x_a IS NULL OR x_b IS NULL
    UNION ALL
    SELECT 'bad_group', count(*) FROM raw WHERE x_a NOT BETWEEN 0 AND 4 OR x_b NOT BETWEEN 0 AND 4
    UNION ALL
    SELECT 'null_counter', count(*) FROM raw WHERE list_count(counters) < 6
    UNION ALL
    SELECT 'bad_counter', count(*) FROM raw
    WHERE list_bool_or([isnan(n) OR n < 0 OR n >= 2147483648 FOR n IN counters])
    UNION ALL
    SELECT 'invalid', (SELECT count(*) FROM raw) - count(*) FROM good
    UNION ALL
    SELECT 'fractional', count(*) FROM good WHERE list_bool_or([n <> trunc(n) FOR n IN counters])
    UNION ALL
    SELECT 'silent', count(*) FROM good WHERE list_max(counters) = 0
    UNION ALL
    SELECT 'loop', count(*) FROM good WHERE a = b
    UNION ALL
    SELECT 'repeated_row', count(*) - count(DISTINCT (a, b, x_a, x_b, counters)) FROM good
    UNION ALL
    SELECT 'repeated_pair', count(*) - count(DISTINCT (least(a, b), greatest(a, b))) FROM good
)
SELECT *, n_rows / nullif((SELECT count(*) FROM raw), 0) AS share
FROM counts
