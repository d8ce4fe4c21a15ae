SELECT pair.node_a, pair.node_b, pair.label,
       if(
           min(COLUMNS(* EXCLUDE (pair))) OVER () = max(COLUMNS(* EXCLUDE (pair))) OVER (),
           0,
           (COLUMNS(* EXCLUDE (pair)) - avg(COLUMNS(* EXCLUDE (pair))) OVER ())
               / stddev_samp(COLUMNS(* EXCLUDE (pair))) OVER ()
       ),
       (pair.group_a = 0)::DOUBLE AS group_a_0, (pair.group_a = 1)::DOUBLE AS group_a_1,
       (pair.group_a = 2)::DOUBLE AS group_a_2, (pair.group_a = 3)::DOUBLE AS group_a_3,
       (pair.group_a = 4)::DOUBLE AS group_a_4,
       (pair.group_b = 0)::DOUBLE AS group_b_0, (pair.group_b = 1)::DOUBLE AS group_b_1,
       (pair.group_b = 2)::DOUBLE AS group_b_2, (pair.group_b = 3)::DOUBLE AS group_b_3,
       (pair.group_b = 4)::DOUBLE AS group_b_4
FROM (
    SELECT struct_pack(node_a, node_b, label, group_a, group_b) AS pair,
           * EXCLUDE (node_a, node_b, label, group_a, group_b, shard)
    FROM examples
)
