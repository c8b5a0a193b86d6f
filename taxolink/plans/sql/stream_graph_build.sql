{graph_build}
