"""Training-data operators: from raw documents to packed token sequences.

``quality`` scores documents, ``simhash`` finds near copies, ``pii`` finds
personal data, ``mixing`` repeats or thins sources to target weights and
``packing`` lays documents into token sequences. ``language``, ``sketches``,
``secrets``, ``warc`` and ``topk`` predict languages, fingerprint documents,
scan for credentials, archive web pages and search vectors. ``conversations``
repairs chat transcripts, ``whitening`` decorrelates embeddings and ``bpe``
encodes and decodes text as a stream. ``queries`` runs them over the tables of
a data folder.
"""
