"""Text corpus preparation for language model training.

================== ==========================================================================
Module             Operator
================== ==========================================================================
``url_rules``      Allow or block URLs by pattern rules, indexed by their rarest token
``language``       Identify languages with a byte-level convolutional network
``toxicity``       Score toxicity from character n-grams scaled by naive Bayes ratios
``boilerplate``    Remove lines that occur on many different sites
``repeated_spans`` Remove spans duplicated from an earlier document, using suffix arrays
``near_copies``    Cluster near-duplicate documents by Jaccard similarity of word shingles
``near_vectors``   Cluster embeddings by cosine similarity
``top_k``          Run exact top-k inner product search
``mixing``         Upsample or downsample documents to match target source weights
``packing``        Split tokenized texts into batches with minimal padding
================== ==========================================================================

These modules define how the work is distributed across the cluster; the array code that runs
inside a task is in ``kernels``. ``queries`` applies each operator to its table.
"""
