SELECT group_id, count(*) AS size
FROM voted_groups
GROUP BY group_id
