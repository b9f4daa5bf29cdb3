"""Text corpus preparation for language model training.

- ``warc``, ``replicas``, ``fixity``: web archives and integrity checks on their replicas.
- ``language``: language identification.
- ``repetition``, ``periodic``, ``licenses``, ``secret_scan``: detecting content unfit for training.
- ``jaccard``, ``decontamination``: near-duplicate and benchmark contamination detection.
- ``token_counts``, ``chat``, ``packing``, ``sharding``: converting text to training examples.
- ``trie``: shared conversation prefixes.
- ``jobs``: jobs that apply these operators to the tables in a data directory.

Document operators read the ``doc_id`` and ``text`` columns and treat null text as empty. Reporting
operators ignore all other columns. Operators that return documents pass other columns through,
unless an output column has the same name. Empty input produces empty output.

Nothing else in the library depends on this package.
"""
