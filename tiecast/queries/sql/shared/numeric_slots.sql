SELECT (generate_subscripts(names, 1) - 1)::INT AS slot, unnest(names) AS feature
FROM (
    SELECT ['degree_a', 'degree_b', 'preferential_attachment', 'common_neighbors', 'adamic_adar',
            'jaccard', 'degree_weighted_adamic_adar', 'links', 'potential', 'group_link_odds',
            'total_messages_a', 'total_messages_b', 'total_calls_a', 'total_calls_b',
            'total_files_a', 'total_files_b'] AS names
)
