"""DataFrame operators: aliases, statistics, sketches, matrix sums, factor models."""
