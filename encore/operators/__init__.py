"""DataFrame-to-DataFrame building blocks: cleaning, ranking, decoding, documents, sessions, graph, neighbours."""
