"""DataFrame operators: text statistics, graphs, shortest paths, set similarity, sketches."""
