"""Graph analyses of film credits and festivals.

Both are modeled as bipartite graphs, such as people and films. They are never projected into a
full person-to-person graph, where a single large crew would produce too many edges.
"""
