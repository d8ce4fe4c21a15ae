"""A test graph of ten nodes and ten edges, with hand-computed expected results.

Each node's true group is its id modulo 5; the fourth row reports a wrong group for node 1.
"""

CSV = """\
A,B,x_A,x_B,c_AB,d_AB,c_BA,d_BA,s_AB,s_BA
0,1,0,1,1,10,2,20,0,1
2,0,2,0,3,30,4,40,1,0
1,2,1,2,5,50,0,0,2,0
1,3,4,3,1,5,1,5,0,0
3,2,3,2,2,15,6,60,0,3
3,4,3,4,7,70,1,10,1,1
1,5,1,0,2,20,3,30,0,2
6,5,1,0,4,40,1,10,1,0
7,8,2,3,1,10,1,10,0,0
9,8,4,3,2,25,0,0,4,0
"""

ROWS = [tuple(map(int, line.split(","))) for line in CSV.splitlines()[1:]]

# Columns: node, group, messages, calls, files, degree
PROFILES = [
    (0, 0, 5, 50, 0, 2),
    (1, 1, 10, 95, 3, 4),
    (2, 2, 9, 90, 4, 3),
    (3, 3, 10, 90, 1, 3),
    (4, 4, 1, 10, 1, 1),
    (5, 0, 4, 40, 2, 2),
    (6, 1, 4, 40, 1, 1),
    (7, 2, 1, 10, 0, 1),
    (8, 3, 1, 10, 0, 2),
    (9, 4, 2, 25, 4, 1),
]

# Columns: node_a, node_b, common neighbors, Adamic-Adar, Jaccard, degree product,
# degree-weighted Adamic-Adar and group odds (both using integer arithmetic), label
CANDIDATES = [
    (0, 1, 1, 0.910239, 0.2, 8, 0, 3, 1),
    (0, 2, 1, 0.721348, 0.25, 6, 0, 0, 1),
    (0, 3, 2, 1.631587, 0.666667, 6, 0, 0, 0),
    (0, 5, 1, 0.721348, 0.333333, 4, 0, 0, 0),
    (1, 2, 2, 2.352934, 0.4, 12, 0, 0, 1),
    (1, 3, 1, 0.910239, 0.166667, 12, 0, 0, 1),
    (1, 4, 1, 0.910239, 0.25, 4, 0.455120, 0, 0),
    (1, 6, 1, 1.442695, 0.25, 4, 0.721348, 0, 0),
    (2, 3, 1, 0.721348, 0.2, 9, 0, 1, 1),
    (2, 4, 1, 0.910239, 0.333333, 3, 0.455120, 0, 0),
    (2, 5, 1, 0.721348, 0.25, 6, 0, 0, 0),
    (3, 5, 1, 0.721348, 0.25, 6, 0, 0, 0),
    (7, 9, 1, 1.442695, 1.0, 1, 1.442695, 0, 0),
]

# Ranked by Adamic-Adar. Node 0 gets no list but appears as a candidate; node 8 has no candidates.
LINES = ["1,6,4", "2,4,5", "3,0,5", "4,1,2", "5,0,2,3", "6,1", "7,9", "9,7"]
