"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text`` and any
further columns); ``queries`` applies them to a source folder.

- ``compression``      quality rules from zstandard ratios
- ``line_templates``   drops lines whose template recurs across documents
- ``near_duplicates``  groups documents with similar sets of word shingles
- ``decontamination``  finds benchmark passages, also with a few edits
- ``bpe``              byte-pair encoding and decoding as streams
- ``repeated_words``   removes word sequences that occurred earlier in the corpus
- ``repeated_bytes``   removes byte strings that occurred in an earlier document
- ``training_order``   writes token sequences in a keyed random order
- ``secret_scan``      finds credentials, scanning each distinct text once
- ``licenses``         recognises license notices
- ``filter_audit``     counts what quality filters remove together and alone
- ``whitening``        uncorrelated components of embeddings
- ``toxicity``         scores documents by the toxic words in them
"""
