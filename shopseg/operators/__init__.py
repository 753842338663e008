"""DataFrame-in, DataFrame-out operators: lines, catalogue, embeddings, values, segments, dashboard."""
