"""DataFrame-to-DataFrame operators: cleaning, vectors, top-k search, the relevance gate and audits."""
