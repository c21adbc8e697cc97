"""DataFrame-to-DataFrame operators: statistics (``stats``), review filters and joins
(``reviews``), data quality (``quality``), sentences (``sentences``), centrality in
embedding space (``centrality``), the tag index (``tags``), embeddings (``embedding``)
and distributed ranking (``ranking``). Column names and group keys are parameters."""
