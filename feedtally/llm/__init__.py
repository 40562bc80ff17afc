"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator with its own interface; :mod:`queries` applies
them to the tables of a folder.

* ``packing``    - token pieces packed into fixed-length training sequences.
* ``mixing``     - sources sampled to target weights.
* ``warc``       - web archives written and read back.
* ``vectors``    - near-duplicate embeddings.
* ``language``   - language identification.
* ``sharding``   - even shards that keep groups together.
* ``simhash``    - near-duplicate texts by fingerprint bits.
* ``ordered``    - order-sensitive text fingerprints.
* ``repeats``    - long passages that occur more than once.
* ``urls``       - host and path rules for page URLs.
* ``merges``     - byte-pair encoding by checked guesses, and decoding.
* ``periods``    - stretches of text that repeat with a period.
* ``filters``    - what quality filters remove under every order.
* ``tables``     - stored intermediate tables, distributed numbering and
  connected components, shared by the operators.
"""
