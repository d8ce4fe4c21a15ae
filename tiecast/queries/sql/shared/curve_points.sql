-- Each scorer's distinct scores from the top, with counts at and above them.
WITH counts AS (
    SELECT scorer, score, sum(label)::BIGINT AS pos, sum(1 - label)::BIGINT AS neg
    FROM trials
    GROUP BY ALL
)
SELECT *, (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
       (sum(pos) OVER whole)::BIGINT AS all_pos, (sum(neg) OVER whole)::BIGINT AS all_neg,
       ((row_number() OVER down - 1) // greatest(1, count(*) OVER whole // 100) + 1)::INT AS bin
FROM counts
WINDOW whole AS (PARTITION BY scorer), down AS (PARTITION BY scorer ORDER BY score DESC)
